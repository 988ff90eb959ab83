"""A deterministic, sharded WARC writer and a reader for its committed archives.

Records are range-partitioned and sorted by URL into shards. One task writes each shard, rolling
over to a new file by compressed size. Range bounds come from exact sizes rather than a sample, and
the output does not depend on the clock or on randomness. The same pages therefore produce identical
bytes regardless of input partitioning, and task retries are idempotent.

Each file is written under a temporary name and renamed when complete. The manifest, a Parquet table
of all files, is renamed into place last. Until that commit, the archive is not visible to readers.
"""

import base64
import gzip
import hashlib
import math
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    when,
    year,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthmill.llm import warc_records
from growthmill.llm.frames import limit_arrow_batches
from growthmill.llm.text import or_empty, utf8
from growthmill.llm.warc_records import (
    Capture,
    parse_records,
    response_record,
    revisit_record,
)
from growthmill.operators.joins import lookup_join
from growthmill.operators.ordering import exclusive_cumulative_sum
from growthmill.runtime import (
    materialize,
    scratch_scope,
    register_module_by_value,
    get_shuffle_partitions,
)
from growthmill.sources import files

SHARD_BYTES = 64 << 20
FILE_BYTES = 1 << 30
# Caps the number of range bounds collected and sent to executors. Larger inputs get larger shards.
MAX_SHARDS = 50_000

MANIFEST_SCHEMA = """
    file string, shard int, n_records bigint, n_bytes bigint, sha256 string, first_url string,
    last_url string"""
RECORD_SCHEMA = """
    page_id bigint, url string, fetched_at timestamp_ntz, record_id string, record_type string,
    refers_to bigint, refers_to_record string, payload_bytes bigint, payload_digest string,
    payload binary, file string"""

_SORT_COLUMNS = ["url", "page_id", "fetched_at", "sha1"]
_UNKNOWN_TIME = datetime(1970, 1, 1)
_HEADER_BYTES = 500
_GZIP_OPTIONS = {"level": 6, "wbits": 31}
_READ_BATCH_BYTES = 4 << 20

register_module_by_value(__name__)
register_module_by_value(warc_records.__name__)


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop folder URI to an Arrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


def _prepare_captures(pages: DataFrame) -> DataFrame:
    has_time = (
        dict(pages.dtypes)
        .get("fetched_at", "")
        .startswith(("timestamp", "date", "string"))
    )
    parsed_time = (col("fetched_at") if has_time else lit(None)).try_cast(
        "timestamp_ntz"
    )
    fetched_at = when(
        year(parsed_time).between(datetime.min.year, datetime.max.year), parsed_time
    )
    default_time = lit(_UNKNOWN_TIME.isoformat()).cast("timestamp_ntz")
    return pages.select(
        make_valid_utf8(or_empty("url")).alias("url"),
        col("page_id").cast("bigint").alias("page_id"),
        coalesce(fetched_at, default_time).alias("fetched_at"),
        sha1(utf8("html")).alias("sha1"),
        length(utf8("html")).cast("bigint").alias("payload_bytes"),
        utf8("html").alias("payload"),
    )


def _find_original_captures(metadata: DataFrame) -> DataFrame:
    """For each duplicated payload, select the capture to write as its response record."""
    original = F.max(struct(*Capture._fields)).alias("original")
    payload_groups = metadata.groupBy("sha1").agg(original, count("*").alias("n"))
    return materialize(payload_groups.where(col("n") > 1).drop("n"))


def _sort_key(url: str, page_id: int | None, *rest) -> tuple:
    return url, -math.inf if page_id is None else page_id, *rest


def _shard_bounds(metadata: DataFrame, shard_bytes: int) -> list[tuple]:
    """Return the last sort key of each shard that reaches the target size."""
    record_bytes = col("payload_bytes") + _HEADER_BYTES
    key_sizes = metadata.groupBy(*_SORT_COLUMNS).agg(F.sum(record_bytes).alias("size"))
    total_bytes = metadata.agg(F.sum(record_bytes)).first()[0] or 0
    target_bytes = max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))
    is_boundary = col("offset") % target_bytes + col("size") >= target_bytes
    bounds = exclusive_cumulative_sum(
        key_sizes, _SORT_COLUMNS, col("size"), "offset"
    ).where(is_boundary)
    return sorted(_sort_key(*row) for row in bounds.select(*_SORT_COLUMNS).collect())


def _shard_number(bounds: list[tuple]) -> Column:
    @arrow_udf("int")
    def assign_shard(
        urls: pa.Array, ids: pa.Array, times: pa.Array, hashes: pa.Array
    ) -> pa.Array:
        keys = map(
            _sort_key, *(column.to_pylist() for column in (urls, ids, times, hashes))
        )
        return pa.array([bisect_left(bounds, key) for key in keys], pa.int32())

    return assign_shard(*_SORT_COLUMNS)


def _build_gzip_members(rows: Iterable[dict]) -> Iterator[tuple[str, bytes]]:
    """Yield the URL and gzip member of each record, in input order."""
    for _, rows_for_key in groupby(rows, itemgetter(*_SORT_COLUMNS)):
        for duplicate_index, row in enumerate(rows_for_key):
            capture = Capture(row["page_id"], row["url"], row["fetched_at"])
            if row["payload"] is not None and not duplicate_index:
                record = response_record(capture, row["payload"])
            else:
                original = Capture(**row["original"]) if row["original"] else capture
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                record = revisit_record(
                    capture, original, digest, row["payload_bytes"], duplicate_index
                )
            yield capture.url, zlib.compress(record, **_GZIP_OPTIONS)


def _assign_file_numbers(
    members: Iterable[tuple[str, bytes]], file_bytes: int
) -> Iterator[tuple]:
    """Prefix each member with a file number. Only single-record files may exceed ``file_bytes``."""
    file_number = current_bytes = 0
    for url, member in members:
        if current_bytes and current_bytes + len(member) > file_bytes:
            file_number, current_bytes = file_number + 1, 0
        current_bytes += len(member)
        yield file_number, url, member


def _write_file(folder: str, file_name: str, members: Iterable[tuple]) -> dict:
    """Write one file atomically and return its manifest entry."""
    filesystem, path = _open_store(folder)
    temp_path = f"{path}/_{file_name}.{uuid.uuid4().hex}.open"
    entry = {"file": file_name, "n_records": 0, "n_bytes": 0}
    checksum = hashlib.sha256()
    filesystem.create_dir(path)
    output = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with output:
            for _, url, member in members:
                output.write(member)
                checksum.update(member)
                entry.setdefault("first_url", url)
                entry["last_url"] = url
                entry["n_records"] += 1
                entry["n_bytes"] += len(member)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{path}/{file_name}")
    return entry | {"sha256": checksum.hexdigest()}


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        for file_number, members in groupby(
            _assign_file_numbers(_build_gzip_members(shard_rows), file_bytes),
            itemgetter(0),
        ):
            entry = _write_file(
                folder, f"pages-{shard:05d}-{file_number:05d}.warc.gz", members
            )
            yield pa.RecordBatch.from_pylist([entry | {"shard": shard}], schema)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least
    ``min_revisit_bytes`` bytes are deduplicated: the highest ``page_id`` is written as the response
    and the others as revisit records. A null id ranks lowest, and URL and fetch time break ties.
    Exact duplicates of a row are always written as revisits.

    An optional ``fetched_at`` column gives the fetch time in UTC. Missing or invalid timestamps
    default to the Unix epoch.

    A null or empty URL is written as ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Other columns are ignored. ``shard_bytes`` is measured before compression and
    ``file_bytes`` after. Empty input produces an archive with no WARC files. Raises
    ``FileExistsError`` if the folder already contains an archive.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if "manifest" in files.list_names(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")
    limit_arrow_batches(spark)
    captures = _prepare_captures(pages)
    schema = StructType.fromDDL(MANIFEST_SCHEMA)
    write_partition = partial(
        _write_shards,
        folder=folder,
        file_bytes=file_bytes,
        schema=to_arrow_schema(schema),
    )
    temp_manifest_path = f"{folder}/_manifest.{uuid.uuid4().hex}.open"
    with scratch_scope():
        metadata = materialize(captures.drop("payload"))
        originals = _find_original_captures(
            metadata.where(col("payload_bytes") >= min_revisit_bytes)
        )
        bounds = _shard_bounds(metadata, shard_bytes)
        is_original = col("original").isNull() | (
            col("original") == struct(*Capture._fields)
        )
        (
            lookup_join(
                captures,
                originals,
                on="sha1",
                spread_by="page_id",
                sample_from=metadata,
            )
            .withColumn("payload", when(is_original, col("payload")))
            .withColumn("shard", _shard_number(bounds))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("shard", *_SORT_COLUMNS)
            .mapInArrow(write_partition, schema)
            .write.parquet(temp_manifest_path)
        )
    files.rename(spark, temp_manifest_path, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per file. An uncommitted archive raises a path-not-found error."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _read_file(folder: str, entry: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    filesystem, path = _open_store(folder)
    records, buffered_bytes, n_records = [], 0, 0
    with filesystem.open_input_stream(
        f"{path}/{entry['file']}", compression=None
    ) as compressed:
        for n_records, record in enumerate(parse_records(gzip.open(compressed)), 1):
            records.append(record | {"file": entry["file"]})
            buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
            if buffered_bytes >= _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    if n_records != entry["n_records"]:
        raise ValueError(
            f"{entry['file']} has {n_records} of {entry['n_records']} records"
        )
    yield pa.RecordBatch.from_pylist(records, schema)


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the files listed in an archive's manifest into records with ``RECORD_SCHEMA``.

    Digests and record counts are verified, and corrupt data raises an error. A revisit has the size
    and digest of the full payload but a null ``payload``. If ``payloads`` is false, that column is
    omitted.
    """
    folder = files.qualify_path(spark, folder)
    fields = StructType.fromDDL(RECORD_SCHEMA).fields
    schema = StructType(
        [field for field in fields if payloads or field.name != "payload"]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(folder, entry, arrow_schema)

    manifest = read_manifest(spark, folder).select("file", "n_records")
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_files, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in revisit payloads in ``read_archive`` output from the responses they reference."""
    records = materialize(records)
    responses = records.where(col("record_type") == "response")
    payloads = responses.select(col("record_id").alias("refers_to_record"), "payload")
    revisits = records.where(col("record_type") == "revisit").drop("payload")
    return responses.unionByName(
        lookup_join(revisits, payloads, on="refers_to_record", spread_by="record_id")
    )
