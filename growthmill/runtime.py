"""Spark session configuration and shared scratch storage for intermediate results."""

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthmill.sources import files

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Record skewed block sizes accurately in the compressed statistics of very wide shuffles.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Let streaming jobs reuse generated code across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the cluster configuration or command line.
SQL_DEFAULTS = {
    # Allow AQE to split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Use RocksDB on clusters, where streaming state is too large for the heap.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

CONCURRENT_JOBS = 6

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# In local mode, using more tasks than cores for shuffles or file listing only adds overhead.
_PARALLELISM_CONF_KEYS = (
    _SHUFFLE_PARTITIONS,
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized: WeakSet[DataFrame] = WeakSet()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a SparkSession with the recommended settings. Jobs also run on any other session."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("growthmill").config(map=options).getOrCreate()
    local_defaults = dict.fromkeys(
        _PARALLELISM_CONF_KEYS, spark.sparkContext.defaultParallelism
    )
    defaults = SQL_DEFAULTS | (local_defaults if _is_local(spark) else CLUSTER_DEFAULTS)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="growthmill-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory under the shared directory.

    It is removed when the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    """
    temp_dir = files.TemporaryFolder(spark, get_shared_dir(spark), label)
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch directories on exit so long-running jobs do not leak them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory so it is computed only once.

    This truncates lineage, tolerates executor loss and gives the optimizer accurate size
    statistics. The result is bound to ``spark``, which defaults to the input's session.
    """
    if frame in _materialized:
        return frame
    spark = spark or frame.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that is inlined in the query plan and needs no Python tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``job`` for each item in a thread pool so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
