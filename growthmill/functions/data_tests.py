"""Extract metadata from the generated names of warehouse data tests."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    position,
    regexp_replace,
    when,
)

# Maps generic test name prefixes to the type labels shown in reports.
TEST_TYPES = {
    "unique_": "Unique",
    "not_null_": "Not Null",
    "accepted_values_": "Accepted Values",
    "relationships_": "Relationships",
}
OTHER_TEST_TYPE = "Custom"


def classify_test(test_name: Column) -> Column:
    """Return the test type based on the prefix of the test name."""
    matches = [
        when(test_name.startswith(prefix), label)
        for prefix, label in TEST_TYPES.items()
    ]
    return coalesce(*matches, lit(OTHER_TEST_TYPE))


def tested_table_name(test_name: Column, column_name: Column) -> Column:
    """Extract the table from a test name of the form ``<type>_<table>_<column>__<arguments>``.

    The column name is matched literally. If it is null or not found, only the prefix is stripped.
    """
    unprefixed = regexp_replace(test_name, rf"\A(?:{'|'.join(TEST_TYPES)})", "")
    suffix = concat(lit("_"), column_name)
    suffix_pos = position(concat(suffix, lit("__")), unprefixed)
    return (
        when(suffix_pos > 0, left(unprefixed, suffix_pos - 1))
        .when(
            unprefixed.endswith(suffix),
            left(unprefixed, length(unprefixed) - length(suffix)),
        )
        .otherwise(unprefixed)
    )
