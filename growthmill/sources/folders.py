"""Executor-side file operations: recursive listing, reading and writing.

Python workers have no JVM access, so this module uses Arrow file systems, which support local and
mounted disks, HDFS, S3, GCS and Azure.
"""

import math
import os
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.pandas.types import from_arrow_schema

from growthmill.operators.frames import union_all
from growthmill.runtime import create_literal_df, materialize, register_module_by_value
from growthmill.sources import files

# Maximum subdirectories one task traverses. The rest are distributed across tasks in the next job.
DIRS_PER_TASK = 16
FILES_PER_TASK = 1000

_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "root": pa.string(),
        "path": pa.string(),
        "object_key": pa.string(),
        "last_modified_utc": pa.timestamp("us"),
        "file_bytes": pa.int64(),
    }
)

register_module_by_value(__name__)


def open_store(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and a path within it."""
    if path.startswith("/"):
        path = f"file:{path}"
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


class TaskFileSystem:
    """Opens files by URI, caching the file system connection per directory."""

    def __init__(self):
        self._open_store = lru_cache(DIRS_PER_TASK)(open_store)

    def read(self, uri: str) -> pa.NativeFile:
        """Open an input stream, decompressing it based on the file extension."""
        folder, _, name = uri.rpartition("/")
        fs, base_path = self._open_store(folder)
        return fs.open_input_stream(f"{base_path}/{name}")

    def read_anywhere(self, uri: str) -> pa.NativeFile:
        """Open a file for random access, without decompression."""
        folder, _, name = uri.rpartition("/")
        fs, base_path = self._open_store(folder)
        return fs.open_input_file(f"{base_path}/{name}")

    @contextmanager
    def create(self, uri: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it on success. Retries overwrite the target."""
        folder, _, name = uri.rpartition("/")
        fs, base_path = self._open_store(folder)
        fs.create_dir(base_path)
        temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            yield stream
        fs.move(temp_path, f"{base_path}/{name}")


def repartition_listing(
    listing_df: DataFrame, n_files: int, min_tasks: int = 1
) -> DataFrame:
    """Repartition a file listing to use all cores and keep individual tasks short."""
    n_cores = listing_df.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(n_cores, min_tasks, math.ceil(n_files / FILES_PER_TASK))
    return listing_df.repartition(max(1, min(n_files, target_partitions)))


def _iter_dir_entries(folder: str) -> Iterator[FileInfo]:
    """Yield directory entries, using ``os.scandir`` on local or mounted disks as Arrow lists eagerly."""
    fs, base_path = open_store(folder)
    if isinstance(fs, LocalFileSystem):
        with suppress(FileNotFoundError), os.scandir(base_path) as entries:
            yield from (fs.get_file_info(entry.path) for entry in entries)
    else:
        yield from fs.get_file_info(FileSelector(base_path, allow_not_found=True))


def _list_dir(
    root: str, prefix: str, after_key: str, path_to_key: Callable[[str], str]
) -> Iterator[dict]:
    """Yield files with keys after ``after_key``, and subdirectories that may contain such files."""
    for info in _iter_dir_entries(f"{root}/{prefix}"):
        if info.base_name.startswith(("_", ".")):
            continue
        if info.type == FileType.Directory:
            key = path_to_key(path := f"{prefix}{info.base_name}/")
            if key >= after_key[: len(key)]:
                yield {"root": root, "path": path}
        elif (
            info.is_file
            and (key := path_to_key(path := prefix + info.base_name)) > after_key
        ):
            values = root, path, key, info.mtime_ns // 1000, info.size
            yield dict(zip(_ENTRY_SCHEMA.names, values))


def _walk_subdirs(
    pending_dirs: deque[dict], after_key: str, path_to_key: Callable[[str], str]
) -> Iterator[dict]:
    """Traverse one task's directories, yielding files and any subdirectories deferred to other tasks."""
    dir_budget = DIRS_PER_TASK
    while pending_dirs:
        entries = _list_dir(*pending_dirs.popleft().values(), after_key, path_to_key)
        subdirs = []
        for entry in entries:
            if "object_key" in entry or len(subdirs) > dir_budget:
                yield entry
            else:
                subdirs.append(entry)
        if len(subdirs) <= dir_budget:
            dir_budget -= len(subdirs)
            pending_dirs += subdirs
        else:
            yield from subdirs


def list_files_recursive(
    spark: SparkSession,
    folder: str,
    after_key: str = "",
    path_to_key: Callable[[str], str] = str,
) -> DataFrame:
    """List files under a directory or glob with keys after ``after_key``, without opening them.

    Each row has ``object_key`` (``path_to_key`` applied to the relative path), ``uri``,
    ``last_modified_utc`` and ``file_bytes``. Names starting with ``_`` or ``.`` are skipped, and
    directories whose keys all sort before ``after_key`` are pruned. The listing runs on executors
    and is materialized, so no process holds more than one directory's entries in memory, or one
    batch of entries for local or mounted disks.
    """

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_dirs = deque(row for batch in batches for row in batch.to_pylist())
        for entries in batched(
            _walk_subdirs(pending_dirs, after_key, path_to_key), _ENTRIES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(entries), _ENTRY_SCHEMA)

    roots = [{"root": root, "path": ""} for root in files.glob_dirs(spark, folder)]
    frontier_df = create_literal_df(spark, roots, "root string, path string")
    level_dfs = []
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    is_dir = col("object_key").isNull()
    while True:
        level_dfs.append(materialize(frontier_df.mapInArrow(list_dirs, schema)))
        frontier_df = level_dfs[-1].where(is_dir).select("root", "path")
        if not (n_dirs := frontier_df.count()):
            break
        frontier_df = repartition_listing(
            frontier_df, n_dirs, math.ceil(n_dirs / DIRS_PER_TASK)
        )
    uri = concat_ws("/", "root", "path")
    return (
        union_all(level_dfs).where(~is_dir).withColumn("uri", uri).drop("root", "path")
    )
