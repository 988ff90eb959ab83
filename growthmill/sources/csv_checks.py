"""Validate untrusted CSV files, reporting errors as column values instead of raising."""

import csv
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    struct,
    to_csv,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from growthmill.runtime import register_module_by_value
from growthmill.sources.delimited import PART_BYTES
from growthmill.sources.feed import BYTES_PER_TASK, CHUNK_BYTES
from growthmill.sources.folders import TaskFileSystem, repartition_listing
from growthmill.sources.staging import (
    map_header_to_columns,
    read_header,
    scan_by_header,
)

_FILE_VALIDATION_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "last_modified_utc": pa.timestamp("us"),
        "file_bytes": pa.int64(),
        "uri": pa.string(),
        "header": pa.list_(pa.string()),
        "line_end": pa.string(),
        "error": pa.string(),
    }
)
_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

register_module_by_value(__name__)


def _validate_file(task_fs: TaskFileSystem, file_info: dict, delimiter: str) -> dict:
    try:
        with task_fs.read(file_info["uri"]) as stream:
            # Detecting truncation or corruption requires decompressing the entire file.
            if isinstance(stream, pa.CompressedInputStream):
                if not file_info["file_bytes"]:
                    raise OSError("the file is empty, which no compressed file is")
                while stream.read(CHUNK_BYTES):
                    pass
        return file_info | read_header(task_fs, file_info["uri"], delimiter)
    except (OSError, csv.Error) as error:
        return file_info | {"error": str(error)}


def validate_files(
    listing_df: DataFrame, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Add each listed file's ``header``, ``line_end`` and any ``error`` that prevents loading.

    A file is invalid if it is unreadable, or if its header contains no column from ``schema`` or
    repeats one. An empty uncompressed file has a null header and a null error.
    """

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs = TaskFileSystem()
        for batch in batches:
            results = [
                _validate_file(task_fs, file_info, delimiter)
                for file_info in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _FILE_VALIDATION_SCHEMA)

    n_files, n_bytes = listing_df.agg(
        count("*"), zeroifnull(F.sum("file_bytes"))
    ).first()
    repartitioned_df = repartition_listing(
        listing_df, n_files, n_bytes // BYTES_PER_TASK
    )
    validated_df = repartitioned_df.mapInArrow(
        validate_batches,
        from_arrow_schema(_FILE_VALIDATION_SCHEMA, prefer_timestamp_ntz=True),
    )
    matched_columns = F.filter(
        "header", lambda cell: cell.isin([name.lower() for name in schema.names])
    )
    no_match_error = when(
        array_size(matched_columns) == 0, "the header names no column of the table"
    )
    duplicate_error = when(
        array_distinct(matched_columns) != matched_columns,
        "the header names a column twice",
    )
    return validated_df.withColumn(
        "error", coalesce("error", no_match_error, duplicate_error)
    )


def validate_records(
    validated_files_df: DataFrame,
    folder: str,
    schema: StructType,
    delimiter: str = ",",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Parse files that passed ``validate_files`` into an ``object_key`` and typed ``row`` per record.

    Invalid records also have their text in ``record`` and an error code in ``problem``: either
    ``cell_count`` or ``bad_value:<column>`` for the first failed cast. Failed casts produce nulls.
    """

    def build_validation_columns(
        header: Sequence[str], sample_file: str
    ) -> list[Column]:
        values = []
        errors = [when(col("malformed").isNotNull(), "cell_count")]
        for cell, field in zip(
            map_header_to_columns(header, schema, sample_file), schema
        ):
            value = cell.try_cast(field.dataType)
            values.append(value.alias(field.name))
            errors.append(
                when(cell.isNotNull() & value.isNull(), f"bad_value:{field.name}")
            )
        first_error = coalesce(*errors)
        cells = struct(*(f"cell{index}" for index in range(len(header))))
        record_text = when(
            first_error.isNotNull(),
            coalesce("malformed", to_csv(cells, _VERBATIM_CSV_OPTIONS)),
        )
        row = struct(*values).alias("row")
        return [
            col("object_key"),
            row,
            first_error.alias("problem"),
            record_text.alias("record"),
        ]

    result_schema = StructType.fromDDL(
        "object_key string, problem string, record string"
    )
    return scan_by_header(
        validated_files_df.where(col("error").isNull() & col("header").isNotNull()),
        folder,
        build_validation_columns,
        result_schema.add("row", schema.toNullable()),
        part_bytes=part_bytes,
        sep=delimiter,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="malformed",
    )
