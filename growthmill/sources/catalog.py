"""Read and write tables registered in the Spark catalog.

Overwriting a file-based table deletes its data before the new rows are written. To avoid data loss,
updates write to a new directory and then atomically switch the table location. Old files are left
for a retention policy to clean up. Transactional formats use their native commands.
"""

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, expr, lit, md5, to_json
from pyspark.sql.types import StructType

from growthmill.operators.joins import semi_join_keys
from growthmill.runtime import materialize, scratch_scope
from growthmill.sources import files

FILE_FORMATS = ("parquet", "orc", "csv", "json", "avro")

_SESSION_CATALOG = "spark_catalog"
_PARTITION_DIR_COLUMN = "partition_folder"


def require_tables(spark: SparkSession, table_names: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` if any of the tables is missing from the catalog."""
    if missing := [name for name in table_names if not spark.catalog.tableExists(name)]:
        raise FileNotFoundError(f"the catalog has no table {', '.join(missing)}")


def read_catalog_table(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """Read a table or view, casting it to ``schema`` and filling missing columns with nulls."""
    df = spark.table(name)
    columns_by_name = {column.lower(): df[column] for column in df.columns}
    return df.select(
        *(
            columns_by_name.get(field.name, lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def _to_sql_literal(value: str | None) -> str:
    return (
        "null"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _get_namespace(spark: SparkSession, name: str):
    return spark.catalog.getDatabase(
        name.rpartition(".")[0] or spark.catalog.currentDatabase()
    )


def _generate_table_location(spark: SparkSession, name: str) -> str:
    unqualified_name = name.rpartition(".")[2].strip("`")
    return f"{_get_namespace(spark, name).locationUri}/{unqualified_name}-{uuid.uuid4().hex}"


def _file_table(spark: SparkSession, name: str) -> Mapping | None:
    """Return catalog metadata for a file-based table, or ``None`` for any other table type."""
    if _get_namespace(spark, name).catalog != _SESSION_CATALOG:
        return None
    table_info = dict(
        spark.sql(f"describe extended {name}").select("col_name", "data_type").collect()
    )
    if table_info.get("Provider", "").lower() not in FILE_FORMATS:
        return None
    if "Num Buckets" in table_info:
        raise ValueError(
            f"{name} is bucketed, which a new folder of files would not be"
        )
    return json.loads(spark.sql(f"describe extended {name} as json").first()[0])


def _create_table_writer(df: DataFrame, metadata: Mapping) -> DataFrameWriter:
    properties = metadata.get("storage_properties", {})
    options = {
        name: value for name, value in properties.items() if name.lower() != "path"
    }
    return df.write.format(metadata["provider"]).options(**options)


def overwrite_catalog_table(df: DataFrame, name: str) -> DataFrame:
    """Atomically create or overwrite a table, and return it as read back from the catalog.

    An existing file-based table keeps its format. Raises ``ValueError`` if it is partitioned or
    its schema differs, since neither case can be handled in a single atomic step.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if not exists and _get_namespace(spark, name).catalog == _SESSION_CATALOG:
        location = _generate_table_location(spark, name)
        df.write.parquet(location)
        schema_ddl = df.schema.toNullable().toDDL()
        spark.sql(
            f"create table {name} ({schema_ddl}) using parquet location {_to_sql_literal(location)}"
        )
    elif exists and (metadata := _file_table(spark, name)):
        if metadata.get("partition_columns") or spark.table(name).dtypes != df.dtypes:
            raise ValueError(
                f"{name} is partitioned or has other columns; drop it first"
            )
        location = _generate_table_location(spark, name)
        _create_table_writer(df, metadata).save(location)
        spark.sql(f"alter table {name} set location {_to_sql_literal(location)}")
    elif _get_namespace(spark, name).catalog == _SESSION_CATALOG:
        df.writeTo(name).overwrite(lit(True))
    else:
        df.writeTo(name).createOrReplace()
    return spark.table(name)


def delete_where(spark: SparkSession, name: str, condition: str) -> bool:
    """Delete rows matching a SQL condition, and return whether any matched.

    For a partitioned file-based table, only the affected partitions are rewritten. Their locations
    are updated one at a time, so rerunning after an interruption completes the remaining ones.
    """
    df = spark.table(name)
    if df.filter(condition).isEmpty():
        return False
    retained_df = df.filter(~expr(condition).eqNullSafe(True))
    if not (metadata := _file_table(spark, name)):
        spark.sql(f"delete from {name} where {condition}")
    elif metadata.get("partition_columns"):
        with scratch_scope():
            _replace_partitions(name, metadata, df.filter(condition), retained_df)
    else:
        overwrite_catalog_table(retained_df, name)
    return True


def _replace_partitions(
    name: str, metadata: Mapping, deleted_df: DataFrame, retained_df: DataFrame
) -> None:
    spark = retained_df.sparkSession
    partition_columns = metadata["partition_columns"]
    values_col = array(*(col(column).cast("string") for column in partition_columns))
    hash_col = md5(to_json(values_col))
    affected_df = materialize(
        deleted_df.select(
            values_col.alias("values"), hash_col.alias(_PARTITION_DIR_COLUMN)
        ).distinct()
    )
    rewrite_df = semi_join_keys(
        retained_df.withColumn(_PARTITION_DIR_COLUMN, hash_col),
        affected_df,
        _PARTITION_DIR_COLUMN,
    ).drop(*partition_columns)
    output_dir = _generate_table_location(spark, name)
    _create_table_writer(rewrite_df, metadata).partitionBy(_PARTITION_DIR_COLUMN).save(
        output_dir
    )
    for partition_values, partition_hash in affected_df.toLocalIterator():
        spec = ", ".join(
            f"`{key}` = {_to_sql_literal(value)}"
            for key, value in zip(partition_columns, partition_values)
        )
        files.make_dir(
            spark, location := f"{output_dir}/{_PARTITION_DIR_COLUMN}={partition_hash}"
        )
        spark.sql(
            f"alter table {name} partition ({spec}) set location {_to_sql_literal(location)}"
        )
