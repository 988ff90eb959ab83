"""General-purpose DataFrame and column utilities."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, nullif, when
from pyspark.sql.types import ArrayType, StructType

from growthmill.functions.documents import nested_literal
from growthmill.functions.times import PACIFIC, local_time, parse_iso_utc, time_literal

# Maps boolean flags in warehouse exports to the values that destinations expect.
FLAG_VALUE_MAP = {"t": "true", "f": "false"}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_constants(
    df: DataFrame, constants: Sequence[Mapping], schema: str
) -> DataFrame:
    """Cross join a DataFrame with a small list of constant rows."""
    return df.select(
        "*", inline(nested_literal(constants, ArrayType(StructType.fromDDL(schema))))
    )


def select_and_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns in ``mapping`` order, skipping any that do not exist."""
    existing = set(df.columns)
    return df.select(
        *(col(old).alias(new) for old, new in mapping.items() if old in existing)
    )


def normalize_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map ``t``/``f`` to ``true``/``false`` in the given string columns, keeping other values."""
    return df.replace(FLAG_VALUE_MAP, subset=list(columns)) if columns else df


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: nullif(col(name), lit("")) for name in string_cols})


def non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: when(F.abs(name) < float("inf"), col(name)) for name in float_cols}
    )


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Sum money as decimals first to keep it exact."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def round_and_fill(
    df: DataFrame, amount_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Round amounts to two decimal places and fill null amounts and counts with zero."""
    return df.withColumns(
        {name: coalesce(F.round(name, 2), lit(0)) for name in amount_cols}
        | {name: coalesce(name, lit(0)) for name in count_cols}
    )


def add_local_times(
    df: DataFrame, columns: Sequence[str], zone: str = PACIFIC
) -> DataFrame:
    """Parse ISO 8601 string columns as UTC and add a local-time ``_pt`` column for each."""
    parsed = df.withColumns({name: parse_iso_utc(col(name)) for name in columns})
    return parsed.withColumns(
        {f"{name}_pt": local_time(col(name), zone) for name in columns}
    )


def add_load_timestamp(
    df: DataFrame, loaded_at: datetime, zone: str = PACIFIC
) -> DataFrame:
    """Add ``updated_at_pt``, the UTC timestamp ``loaded_at`` converted to local time."""
    return df.withColumn("updated_at_pt", local_time(time_literal(loaded_at), zone))
