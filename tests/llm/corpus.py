"""Small synthetic corpora with many edge-case rows."""

import hashlib
from random import Random

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " \t\r\n",
        "\n\n",
        "one",
        "ONE",
        "Two words",
        "É é İ ı ſ K",
        "苔 🌿 é",
    ],
    *[
        "nul\x00 and\x1cseparator\x85 or no-break space",
        "tab\tvertical\x0bfeed\x0creturn\r",
    ],
    "long " * 30_000,
    "x" * 100_000,
]

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "position",
    "words",
    "term",
    "counts",
    "_salt",
    "a.b",
    "c`d",
]


def prose(seed, n_words=60):
    rng = Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "an", "der"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_documents():
    """Return rows with edge-case texts, plus a duplicate row, duplicate ids and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, -3))
    return [
        *rows,
        rows[5],
        (50, prose(1)),
        (50, prose(2)),
        (None, prose(1)),
        (None, prose(3)),
    ]


def create_documents_df(spark, rows, partitions=3):
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def add_conflicting_columns(df, *extra_names):
    """Add columns whose names may collide with an operator's internal columns."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]),
    )


def assert_conflicting_columns_preserved(row):
    assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == CONFLICTING_COLUMN_NAMES
    assert len(set(row.__fields__)) == len(row)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()
