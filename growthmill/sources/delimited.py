"""Exchange snapshots with external systems as quoted, pipe-delimited gzip text.

The format does not distinguish nulls from empty strings, so both are read back as null. All other
values round-trip exactly.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from growthmill.functions.documents import MICROSECOND_FORMAT
from growthmill.operators.joins import estimated_bytes
from growthmill.runtime import create_scratch_dir, register_module_by_value
from growthmill.sources import files
from growthmill.sources.folders import TaskFileSystem, repartition_listing

# Limit file size, since each multiline CSV file is read by a single task.
ROWS_PER_FILE = 1_000_000
# Target uncompressed part size for large external files, which are split one chunk at a time.
PART_BYTES = 32 << 20
CHUNK_BYTES = 1 << 20
LONGEST_RECORD_BYTES = 512 << 20

LOSSLESS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": MICROSECOND_FORMAT,
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}
_SNAPSHOT = {**LOSSLESS, "sep": "|", "quoteAll": "true", "compression": "gzip"}

register_module_by_value(__name__)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Export a DataFrame as quoted, pipe-delimited gzip text, replacing the directory's contents.

    The export is staged next to the target and swapped in when complete. The previous export moves
    to ``<path>.replaced`` for a retention policy to clean up. Raises ``FileExistsError`` if the
    target contains non-export files.
    """
    spark = df.sparkSession
    path = files.qualify_path(spark, path)
    if not all(name.endswith(".csv.gz") for name in files.list_names(spark, path)):
        raise FileExistsError(f"{path} holds files that are not part of an export")
    backup_path = f"{path}.replaced/{uuid.uuid4().hex}"
    df.write.options(**_SNAPSHOT).csv(f"{backup_path}-next")
    if files.exists(spark, path):
        files.rename(spark, path, backup_path)
    files.rename(spark, f"{backup_path}-next", path)


def compile_record_patterns(
    delimiter: str, line_end: str
) -> tuple[re.Pattern, re.Pattern]:
    """Return regexes matching one complete record and zero or more consecutive complete records.

    A quote only opens a value at the start of a field. Quoted line breaks do not end the record.
    """
    newline = line_end[-1]
    field_start = f"(?:(?<![^{newline}])|(?<={re.escape(delimiter)}))"
    record_regex = f'(?:[^"{newline}]++|{field_start}"(?:[^"]++|"")*+"|(?!{field_start})")*+{newline}'
    return re.compile(record_regex.encode()), re.compile(
        f"(?:{record_regex})*+".encode()
    )


def split_records(
    stream: pa.NativeFile, part_bytes: int, delimiter: str = "|", line_end: str = "\n"
) -> Iterator[bytes]:
    """Split a stream at record boundaries into parts that each start with the header."""
    record_pattern, multi_record_pattern = compile_record_patterns(delimiter, line_end)
    header = remainder = b""
    # A partial record is rescanned after each read, so increase the read size for very long records.
    while chunk := stream.read(max(part_bytes, len(remainder) // 8)):
        buffer = remainder + chunk
        end = multi_record_pattern.match(buffer).end()
        if end:
            yield header + buffer[:end]
            header = header or record_pattern.match(buffer)[0]
        if len(remainder := buffer[end:]) > LONGEST_RECORD_BYTES:
            raise ValueError("the export has a quoted value that does not end")
    if remainder:
        yield header + remainder


def stream_parts(
    stream: pa.NativeFile, part_bytes: int, delimiter: str = "|", line_end: str = "\n"
) -> Iterator[Iterator[bytes]]:
    """Split like ``split_records``, but stream each part in chunks to limit memory use.

    Each part must be fully consumed before advancing to the next.
    """
    record_pattern, _ = compile_record_patterns(delimiter, line_end)
    chunks = split_records(stream, min(part_bytes, CHUNK_BYTES), delimiter, line_end)

    def iter_part_chunks(chunk: bytes) -> Iterator[bytes]:
        size = len(chunk)
        yield chunk
        while size + CHUNK_BYTES <= part_bytes and (chunk := next(chunks, b"")):
            without_header = chunk[record_pattern.match(chunk).end() :]
            size += len(without_header)
            yield without_header

    return map(iter_part_chunks, chunks)


def _split_files(large_files_df: DataFrame, n_files: int, part_bytes: int) -> str:
    """Split the file at each ``path`` on an executor, and return the scratch directory of parts."""
    scratch_dir = create_scratch_dir(large_files_df.sparkSession, "parts")

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs = TaskFileSystem()
        for batch in batches:
            for path in batch["path"].to_pylist():
                path_hash = hashlib.sha256(path.encode()).hexdigest()
                with task_fs.read(path) as stream:
                    for part_id, chunks in enumerate(stream_parts(stream, part_bytes)):
                        with task_fs.create(
                            f"{scratch_dir}/{path_hash}-{part_id}.csv"
                        ) as part_file:
                            part_file.writelines(chunks)
            yield batch

    repartition_listing(large_files_df, n_files, min_tasks=n_files).mapInArrow(
        write_parts, large_files_df.schema
    ).count()
    return scratch_dir


def read_snapshot(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read a snapshot export, or an externally produced file in the same format.

    Neither gzip nor multiline CSV is splittable in Spark. Files larger than both ``part_bytes`` and
    the average input size per core are therefore decompressed and split at record boundaries first.
    Splitting is much cheaper than parsing, which can then run in parallel.
    """
    reader = spark.read.options(**_SNAPSHOT).schema(schema)
    df = reader.csv(path)
    n_bytes = estimated_bytes(df)
    if n_bytes <= part_bytes:
        return df
    size_threshold = max(part_bytes, n_bytes // spark.sparkContext.defaultParallelism)
    is_large = col("_metadata.file_size") > size_threshold
    large_files_df = (
        spark.read.format("binaryFile").load(path).filter(is_large).select("path")
    )
    if not (n_files := large_files_df.count()):
        return df
    return df.filter(~is_large).unionByName(
        reader.csv(_split_files(large_files_df, n_files, part_bytes))
    )
