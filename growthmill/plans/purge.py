"""Jobs that purge rows soft-deleted by a source system."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from growthmill.operators.frames import union_all
from growthmill.runtime import run_concurrently
from growthmill.sources.catalog import delete_where
from growthmill.sources.tables import Warehouse

SOFT_DELETE_TAG = "has_soft_deletes"
SOFT_DELETE_FLAG = "_soft_deleted"

Tags = Mapping[str, Collection[str]]


def is_purgeable(df: DataFrame, table_tags: Collection[str]) -> bool:
    """Return whether a table has both the soft-delete tag and the soft-delete flag column."""
    return SOFT_DELETE_TAG in table_tags and SOFT_DELETE_FLAG in df.columns


def without_soft_deletes(df: DataFrame) -> DataFrame:
    """Return the rows whose soft-delete flag is false or null."""
    return df.filter(~col(SOFT_DELETE_FLAG).eqNullSafe(True))


def purge_soft_deletes(warehouse: Warehouse, tags: Tags) -> list[str]:
    """Purge soft-deleted rows from each table that has both the tag and the flag column.

    ``tags`` maps table names to their tags. Returns the names of the eligible tables. Only tables
    with soft-deleted rows are rewritten, so a rerun after an interruption rewrites just the
    remaining ones.
    """
    purgeable = [
        name for name in tags if is_purgeable(warehouse.table(name).read(), tags[name])
    ]
    for table in map(warehouse.table, purgeable):
        if not table.read().filter(col(SOFT_DELETE_FLAG)).isEmpty():
            table.replace(without_soft_deletes(table.read()), table.notes())
    return purgeable


def purge_named_tables(spark: SparkSession, table_names: Sequence[str]) -> list[str]:
    """Purge soft-deleted rows from catalog tables and return the names of the modified tables.

    Skips views, as well as tables without the flag column.
    """

    def purge_table(name: str) -> bool:
        is_view = spark.catalog.getTable(name).tableType in ("VIEW", "TEMPORARY")
        has_flag = SOFT_DELETE_FLAG in spark.table(name).columns
        return has_flag and not is_view and delete_where(spark, name, SOFT_DELETE_FLAG)

    table_names = list(dict.fromkeys(table_names))
    return [
        name
        for name, changed in zip(
            table_names, run_concurrently(spark, purge_table, table_names)
        )
        if changed
    ]


def purge_with_report(warehouse: Warehouse, tags: Tags) -> DataFrame:
    """Purge soft-deleted rows and return before and after row counts for each table."""
    before = {name: warehouse.table(name).read() for name in tags}
    purged = purge_soft_deletes(warehouse, tags)
    return union_all(
        _count_rows(before[name], warehouse.table(name).read()).select(
            lit(name).alias("table_name"), lit(name in purged).alias("purged"), "*"
        )
        for name in tags
    )


def _count_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    is_post_purge = col("_is_left")
    n_flagged = n_null_flags = lit(None).cast("long")
    if SOFT_DELETE_FLAG in after.columns:
        n_flagged = count_if(is_post_purge & col(SOFT_DELETE_FLAG))
        n_null_flags = count_if(is_post_purge & col(SOFT_DELETE_FLAG).isNull())
    combined = before.withColumn("_is_left", lit(False)).unionByName(
        after.withColumn("_is_left", lit(True))
    )
    return combined.agg(
        count_if(~is_post_purge).alias("rows_before"),
        count_if(is_post_purge).alias("rows_after"),
        n_flagged.alias("flagged_left"),
        n_null_flags.alias("null_flags_left"),
    )
