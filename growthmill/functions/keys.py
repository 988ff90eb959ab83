"""Composite keys and row hashes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, struct

from growthmill.functions.documents import to_lossless_json


def surrogate_key(*columns: str, null_text: str = "_null_") -> Column:
    """Return the MD5 hash of the hyphen-joined values, replacing nulls with ``null_text``."""
    values = [coalesce(col(name).cast("string"), lit(null_text)) for name in columns]
    return md5(concat_ws("-", *values))


def pattern_key() -> Column:
    """Return the purchase pattern key: frequency, recency and age joined by underscores."""
    return concat_ws("_", "x", "tx", "n").alias("x_tx_n")


def row_fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an MD5 hash that matches for two rows exactly when all ``columns`` are equal.

    Values are hashed as a JSON object to distinguish nulls from strings and preserve column
    boundaries. Adding zero normalizes -0.0 to 0.0.
    """
    dtypes = dict(df.dtypes)
    values = [
        (
            (col(name) + 0.0).alias(name)
            if dtypes[name] in ("float", "double")
            else col(name)
        )
        for name in columns
    ]
    return md5(to_lossless_json(struct(*values)))
