"""Split large CSV files at record boundaries so they can be parsed in parallel.

Spark reads a multiline CSV file in a single task, since a task starting mid-file cannot tell whether
it is inside a quoted field. This module scans each byte range of an uncompressed file under both
assumptions. A window over one row per range then resolves the actual quote state (the two-pass
method in Ge et al., "Speculative distributed CSV data parsing for big data analytics", 2019), so no
task reads the whole file. A compressed file must be streamed by a single task, which only splits it
and leaves parsing to downstream tasks.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    md5,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from growthmill.functions.documents import evaluate_once
from growthmill.runtime import materialize, create_scratch_dir, register_module_by_value
from growthmill.sources.delimited import compile_record_patterns, stream_parts
from growthmill.sources.folders import TaskFileSystem

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4)\z"
_READ_BYTES = 1 << 20
# A range's first record offset and final quote state, for each possible initial quote state.
_SCAN_RESULT_TYPE = pa.struct({"cut": pa.int64(), "ends_quoted": pa.bool_()})
_SCAN_BY_QUOTE_STATE_TYPE = pa.struct(
    {"unquoted": _SCAN_RESULT_TYPE, "quoted": _SCAN_RESULT_TYPE}
)

register_module_by_value(__name__)


def _read_chunks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    return (
        file.read_at(min(_READ_BYTES, end - offset), offset)
        for offset in range(start, end, _READ_BYTES)
    )


def _read_complete_lines(
    file: pa.NativeFile, start: int, end: int, newline: bytes
) -> tuple[int, bytes]:
    """Return the starting offset and full contents of the lines that begin within a byte range."""
    read_start = max(start - 1, 0)
    text = file.read_at(end - read_start, read_start)
    if start:
        text = text.partition(newline)[2]
    fragments = [text]
    if text and not text.endswith(newline):
        for chunk in _read_chunks(file, end, file.size()):
            line_tail, separator, _ = chunk.partition(newline)
            fragments += [line_tail, separator]
            if separator:
                break
    return end - len(text), b"".join(fragments)


def scan_record_boundaries(
    file: pa.NativeFile, start: int, end: int, delimiter: str, line_end: str
) -> dict:
    """Scan the lines that begin in a byte range under both possible initial quote states."""
    record_pattern, multi_record_pattern = compile_record_patterns(delimiter, line_end)
    offset, text = _read_complete_lines(
        file, start, min(end, file.size()), line_end[-1].encode()
    )
    quoted_text = b'"' + text
    continuation_match = record_pattern.match(quoted_text)
    ends_quoted = multi_record_pattern.match(text).end() < len(text)
    # Once both scans reach the same record boundary, they parse the remaining text identically.
    converged = continuation_match and multi_record_pattern.fullmatch(
        text, 0, continuation_match.end() - 1
    )
    return {
        "unquoted": (offset if text else None, ends_quoted),
        "quoted": (
            offset + continuation_match.end() - 1 if continuation_match else None,
            (
                ends_quoted
                if converged
                else multi_record_pattern.match(quoted_text).end() < len(quoted_text)
            ),
        ),
    }


def compute_record_ranges(
    uncompressed_df: DataFrame, delimiter: str, part_bytes: int, n_tasks: int
) -> DataFrame:
    """Return one row per record-aligned byte range ``[start, end)`` of each listed file."""

    @arrow_udf(from_arrow_type(_SCAN_BY_QUOTE_STATE_TYPE))
    def scan_ranges(uris: pa.Array, starts: pa.Array, line_ends: pa.Array) -> pa.Array:
        task_fs, results = TaskFileSystem(), []
        for uri, offset, line_end in zip(
            uris.to_pylist(), starts.to_pylist(), line_ends.to_pylist()
        ):
            with task_fs.read_anywhere(uri) as file:
                results.append(
                    scan_record_boundaries(
                        file, offset, offset + part_bytes, delimiter, line_end
                    )
                )
        return pa.array(results, _SCAN_BY_QUOTE_STATE_TYPE)

    offsets = sequence(lit(0), col("file_bytes") - 1, lit(part_bytes))
    ranges_df = uncompressed_df.withColumn("offset", explode(offsets)).repartition(
        n_tasks
    )
    scanned_df = ranges_df.withColumn(
        "both", evaluate_once(scan_ranges("uri", "offset", "line_end"))
    )
    scan_results_df = materialize(scanned_df.select(*ranges_df.columns, "both.*"))

    # Each range preserves the quote state, flips it, or resets it regardless of the initial state.
    end_if_unquoted = col("unquoted.ends_quoted")
    end_if_quoted = col("quoted.ends_quoted")
    file_window = Window.partitionBy("uri").orderBy("offset")
    flip_count = count_if(end_if_unquoted & ~end_if_quoted).over(file_window)
    reset_state = when(
        end_if_unquoted == end_if_quoted, end_if_unquoted.cast("int") + col("flips")
    )
    quote_state = zeroifnull(
        last(reset_state, ignorenulls=True).over(file_window)
    ) + col("flips")
    starts_quoted = lag("state", default=0).over(file_window) % 2 == 1
    split_offset = when(starts_quoted, col("quoted.cut")).otherwise(col("unquoted.cut"))
    return (
        scan_results_df.withColumn("flips", flip_count)
        .withColumn("state", quote_state)
        .withColumn("start", split_offset)
        .dropna(subset="start")
        .withColumn("end", coalesce(lead("start").over(file_window), "file_bytes"))
        .where(col("start") < col("end"))
        .select(*uncompressed_df.columns, "start", "end")
    )


def _iter_parts(
    task_fs: TaskFileSystem, split: dict, delimiter: str, part_bytes: int
) -> Iterator[tuple[int, Iterable[bytes]]]:
    """Yield ``(part_id, chunks)`` for each part of a compressed file, or for one uncompressed range."""
    if split["start"] is None:
        with task_fs.read(split["uri"]) as stream:
            yield from enumerate(
                stream_parts(stream, part_bytes, delimiter, split["line_end"])
            )
        return

    def iter_range_chunks() -> Iterator[bytes]:
        if split["start"]:
            quoted_names = (
                '"' + name.replace('"', '""') + '"' for name in split["header"]
            )
            yield (delimiter.join(quoted_names) + split["line_end"]).encode()
        with task_fs.read_anywhere(split["uri"]) as file:
            yield from _read_chunks(file, split["start"], split["end"])

    yield split["start"], iter_range_chunks()


def split_csv_files(
    large_files_df: DataFrame, delimiter: str, part_bytes: int
) -> tuple[str, DataFrame]:
    """Copy files into parts of about ``part_bytes``, each with a header and complete records.

    ``large_files_df`` has each file's ``object_key``, ``file_bytes``, ``uri``, ``header`` and
    ``line_end``. Returns a scratch directory with each file's parts stored under its key, and a
    DataFrame with the same columns and one row per part, where ``uri`` points to the part.
    Records are never split, regardless of length.
    """
    spark = large_files_df.sparkSession
    scratch_dir = create_scratch_dir(spark, "parts")

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs = TaskFileSystem()
        for batch in batches:
            for split in batch.to_pylist():
                for part_id, chunks in _iter_parts(
                    task_fs, split, delimiter, part_bytes
                ):
                    uri = f"{scratch_dir}/{split['object_key']}/{split['stem']}-{part_id}.csv"
                    with task_fs.create(uri) as part_file:
                        part_file.writelines(chunks)
                    yield pa.RecordBatch.from_pylist(
                        [split | {"uri": uri}], batch.schema
                    )

    is_compressed = col("uri").rlike(_COMPRESSED_SUFFIX_PATTERN)
    n_splits = when(is_compressed, 1).otherwise(ceil(col("file_bytes") / part_bytes))
    n_tasks = large_files_df.agg(F.sum(n_splits)).first()[0] or 1
    ranges_df = compute_record_ranges(
        large_files_df.where(~is_compressed), delimiter, part_bytes, n_tasks
    )
    splits_df = ranges_df.unionByName(
        large_files_df.where(is_compressed), allowMissingColumns=True
    )
    # Name parts by URI hash: with a glob, files in different directories can share an object key.
    named_splits_df = splits_df.withColumn("stem", md5("uri")).repartition(n_tasks)
    return scratch_dir, materialize(
        named_splits_df.mapInArrow(write_parts, named_splits_df.schema).select(
            large_files_df.columns
        )
    )
