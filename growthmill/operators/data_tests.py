"""The four standard data tests, each returning the failing rows of a table.

Nulls fail only ``not_null``. Strings are compared exactly, and empty strings are not null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from growthmill.functions.data_tests import TEST_TYPES
from growthmill.operators.joins import semi_join_keys, measured


@dataclass(frozen=True)
class DataTest:
    """A data quality test on a single column.

    ``accepted_values`` requires ``values``. ``relationships`` requires ``parent``, the referenced
    ``table.column`` in which every value must exist.
    """

    kind: Literal["unique", "not_null", "accepted_values", "relationships"]
    table: str
    column: str
    values: Sequence = ()
    parent: str = ""

    def __post_init__(self):
        if f"{self.kind}_" not in TEST_TYPES:
            raise ValueError(f"{self.kind!r} is not a kind of data test")
        if bool(self.values) != (self.kind == "accepted_values"):
            raise ValueError(
                "a test has values if, and only if, it is of accepted values"
            )
        if ("." in self.parent) != (self.kind == "relationships"):
            raise ValueError(
                "a test has a parent column if, and only if, it is of relationships"
            )

    @property
    def test_type(self) -> str:
        """The test type label used in the monitoring tables."""
        return TEST_TYPES[f"{self.kind}_"]

    @property
    def name(self) -> str:
        """The test name, formatted so that monitoring can parse the test type and table from it."""
        suffix = self.parent and f"__{self.parent.replace('.', '_')}"
        return f"{self.kind}_{self.table}_{self.column}{suffix}"


def failing_rows(test: DataTest, read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the rows that fail a test, including duplicates. ``read_table`` loads a table by name.

    Cross-row tests first reduce the column to its distinct values and join back only the failing
    ones, so neither skewed keys nor the table's other columns inflate that shuffle.
    """
    df = read_table(test.table)
    value = col(test.column)
    if test.kind == "not_null":
        return df.filter(value.isNull())
    if test.kind == "accepted_values":
        return df.filter(value.isNotNull() & ~value.isin(*test.values).eqNullSafe(True))
    non_null = df.filter(value.isNotNull())
    if test.kind == "unique":
        failing = (
            non_null.groupBy(value)
            .agg(count("*").alias("_rows"))
            .filter(col("_rows") > 1)
        )
    else:
        table, _, column = test.parent.rpartition(".")
        parent_keys = (
            read_table(table).select(col(column).alias(test.column)).distinct()
        )
        failing = (
            non_null.select(value)
            .distinct()
            .join(parent_keys, test.column, "left_anti")
        )
    return semi_join_keys(non_null, measured(failing.select(value)), test.column)
