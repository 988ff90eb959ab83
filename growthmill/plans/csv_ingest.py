"""A recurring job that incrementally loads CSV files from a landing folder into a table.

Alongside the table ``<name>``, it maintains ``<name>_rejects``, the bad records in each file's
latest version, and ``<name>_files``, a ledger of that version's load status.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.types import StructType

from growthmill.operators.joins import KEY_COUNT_COLUMN, lookup_join
from growthmill.runtime import materialize, scratch_scope
from growthmill.sources.csv_checks import validate_files, validate_records
from growthmill.sources.delimited import PART_BYTES
from growthmill.sources.folders import list_files_recursive
from growthmill.sources.tables import Warehouse, day_partition_expr

LEDGER_SCHEMA = (
    "object_key string, last_modified_utc timestamp_ntz, file_bytes bigint, status string, "
    "n_records bigint, n_bad bigint, error string"
)

_SOURCE_FILE_COLUMNS = ["object_key", "last_modified_utc"]
_FILE_METADATA_COLUMNS = [*_SOURCE_FILE_COLUMNS, "file_bytes"]


def file_ledger(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the latest load status of each file: ``loaded``, or ``refused`` with an ``error``."""
    return warehouse.table(f"{table_name}_files").read(LEDGER_SCHEMA)


def _build_ledger_rows(
    validated_files: DataFrame, records: DataFrame, max_bad_ratio: float
) -> DataFrame:
    """Build one ledger row per file from the validation results."""
    counts = records.groupBy("object_key").agg(
        count("*").alias("n_records"), count("problem").alias("n_bad")
    )
    exceeds_threshold = col("n_bad") > max_bad_ratio * col("n_records")
    error = coalesce("error", when(exceeds_threshold, "too many bad records"))
    status = when(error.isNull(), "loaded").otherwise("refused")
    return (
        validated_files.join(counts, "object_key", "left")
        .fillna(0, ["n_records", "n_bad"])
        .select(
            *_FILE_METADATA_COLUMNS,
            status.alias("status"),
            "n_records",
            "n_bad",
            error.alias("error"),
        )
    )


def _store(
    warehouse: Warehouse, table_name: str, records: DataFrame, ledger_rows: DataFrame
) -> None:
    key_counts = ledger_rows.withColumnRenamed("n_records", KEY_COUNT_COLUMN)
    joined = lookup_join(records, ledger_rows, on="object_key", sample_from=key_counts)
    is_loaded = col("status") == "loaded"
    is_valid = col("problem").isNull()
    valid_rows = joined.filter(is_loaded & is_valid).select(
        "row.*", *_SOURCE_FILE_COLUMNS
    )
    rejects = joined.filter(~is_valid).select(
        *_SOURCE_FILE_COLUMNS, "problem", "record"
    )
    partitioning = day_partition_expr("last_modified_utc")
    warehouse.table(table_name, partitioning).upsert(
        valid_rows, "object_key", replaced=ledger_rows.filter(is_loaded)
    )
    warehouse.table(f"{table_name}_rejects", partitioning).upsert(
        rejects, "object_key", replaced=ledger_rows
    )
    warehouse.table(f"{table_name}_files", partitioning).upsert(
        ledger_rows, "object_key"
    )


def ingest_csv(
    warehouse: Warehouse,
    table_name: str,
    folder: str,
    schema: StructType | str,
    max_bad_ratio: float = 0.0,
    delimiter: str = ",",
    part_bytes: int = PART_BYTES,
) -> dict[str, int]:
    """Load new and changed files, mapping columns by header, and return file counts by status.

    Rows include their file's ``object_key`` and ``last_modified_utc``. A file whose modification
    time or size has changed replaces its existing rows. A whole file is refused if it is unreadable,
    has an invalid header, or its fraction of bad records exceeds ``max_bad_ratio``. A refused file
    does not block other files, keeps any previously loaded rows, and is retried on the next run.
    Rows from deleted files are retained. The ledger is written last, so an interrupted run is safe
    to retry. Very large files are parsed in parallel, in splits of about ``part_bytes``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if conflicts := {column.lower() for column in schema.names}.intersection(
        _SOURCE_FILE_COLUMNS
    ):
        raise ValueError(
            f"the columns {sorted(conflicts)} are reserved for a row's origin"
        )
    if not 0 <= max_bad_ratio <= 1:
        raise ValueError("max_bad_share must be between 0 and 1")
    status_counts = {"loaded": 0, "refused": 0}
    with scratch_scope():
        loaded_files = file_ledger(warehouse, table_name).filter(
            col("status") == "loaded"
        )
        pending_files = materialize(
            list_files_recursive(warehouse.spark, folder).join(
                loaded_files, _FILE_METADATA_COLUMNS, "left_anti"
            )
        )
        if pending_files.isEmpty():
            return status_counts
        validated_files = materialize(validate_files(pending_files, schema, delimiter))
        records = materialize(
            validate_records(validated_files, folder, schema, delimiter, part_bytes)
        )
        ledger_rows = materialize(
            _build_ledger_rows(validated_files, records, max_bad_ratio)
        )
        _store(warehouse, table_name, records, ledger_rows)
        return status_counts | dict(ledger_rows.groupBy("status").count().collect())
