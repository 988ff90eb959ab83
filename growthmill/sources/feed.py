"""Read the event feed, a directory of gzipped JSON Lines files.

Executors list the files and then read them from the listing DataFrame. This keeps path lists out of
the query plan and isolates read errors, so an unreadable file does not fail the job.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from growthmill.operators.frames import union_all
from growthmill.runtime import register_module_by_value, get_shuffle_partitions
from growthmill.sources.folders import (
    TaskFileSystem,
    repartition_listing,
    list_files_recursive,
)

LISTING_SCHEMA = (
    "object_key string, last_modified_utc timestamp_ntz, file_bytes bigint, uri string"
)

# Target sizes: compressed bytes read per task, and uncompressed bytes emitted per chunk.
BYTES_PER_TASK = 32 << 20
CHUNK_BYTES = 1 << 20
MIN_SPREAD_BYTES = 1 << 20

_CHUNK = pa.schema(
    {
        "object_key": pa.string(),
        "last_modified_utc": pa.timestamp("us"),
        "first_line": pa.int64(),
        "lines": pa.list_(pa.binary()),
        "error": pa.string(),
    }
)

register_module_by_value(__name__)


@dataclass(frozen=True)
class FeedFolder:
    """Landing directory for feed files.

    A file's ``object_key`` is its path relative to the directory, which may be a glob. For a mirror
    that escapes keys in its file names, ``key_of`` decodes the relative path back to the key.
    """

    spark: SparkSession
    path: str
    key_of: Callable[[str], str] = str

    def list_files(self, after_key: str = "") -> DataFrame:
        """List key, UTC mtime, size and ``uri`` for files after ``after_key``, without opening them."""
        return list_files_recursive(self.spark, self.path, after_key, self.key_of)


def _iter_line_chunks(stream: pa.NativeFile) -> Iterator[list[bytes]]:
    """Yield batches of lines, splitting only on LF because CR may appear inside a JSON object."""
    line_fragments = []
    while chunk := stream.read(CHUNK_BYTES):
        *lines, remainder = chunk.split(b"\n")
        if lines:
            yield [b"".join([*line_fragments, lines[0]]), *lines[1:]]
            line_fragments.clear()
        line_fragments.append(remainder)
    if last_line := b"".join(line_fragments):
        yield [last_line]


def _read_file(task_fs: TaskFileSystem, file: dict) -> Iterator[dict]:
    first_line = 1
    try:
        if not file["file_bytes"] and file["uri"].endswith(".gz"):
            raise OSError("the file is empty, which no gzip file is")
        with task_fs.read(file["uri"]) as stream:
            for lines in _iter_line_chunks(stream):
                yield file | {"first_line": first_line, "lines": lines}
                first_line += len(lines)
    except OSError as error:
        yield file | {"lines": [None], "error": str(error)}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task_fs = TaskFileSystem()
    for batch in batches:
        for file in batch.to_pylist():
            for chunk in _read_file(task_fs, file):
                yield pa.RecordBatch.from_pylist([chunk], _CHUNK)


def read_lines(listing_df: DataFrame, large_file_bytes: int | None = None) -> DataFrame:
    """Return each ``raw_line`` of the listed files with its ``line_no``, object key and file mtime.

    A file that cannot be fully read, or fails its checksum, produces an extra row with ``error``
    set. Other rows from that file must not be trusted.

    A gzip file must be decompressed by a single task, but the much slower parsing can run in
    parallel, so lines from large files are repartitioned. ``large_file_bytes`` defaults to the
    average input size per core, with a minimum of ``MIN_SPREAD_BYTES``.
    """
    spark = listing_df.sparkSession
    file_size = col("file_bytes")
    aggregates = count("*"), zeroifnull(F.sum(file_size)), zeroifnull(F.max(file_size))
    n_files, n_bytes, max_file_bytes = listing_df.agg(*aggregates).first()
    bytes_per_core = n_bytes // spark.sparkContext.defaultParallelism
    size_threshold = large_file_bytes or max(bytes_per_core, MIN_SPREAD_BYTES)

    def read_chunks(files_df: DataFrame) -> DataFrame:
        repartitioned_df = repartition_listing(
            files_df, n_files, math.ceil(n_bytes / BYTES_PER_TASK)
        )
        return repartitioned_df.mapInArrow(
            _read_files, from_arrow_schema(_CHUNK, prefer_timestamp_ntz=True)
        )

    chunk_dfs = [read_chunks(listing_df.where(file_size < size_threshold))]
    if max_file_bytes >= size_threshold:
        large_file_chunks_df = read_chunks(
            listing_df.where(file_size >= size_threshold)
        )
        chunk_dfs.append(
            large_file_chunks_df.repartition(
                get_shuffle_partitions(spark), "object_key", "first_line"
            )
        )
    lines_df = union_all(chunk_dfs).select("*", posexplode("lines"))
    return lines_df.select(
        "object_key",
        "last_modified_utc",
        (col("first_line") + col("pos")).alias("line_no"),
        col("col").cast("string").alias("raw_line"),
        "error",
    )
