"""Deduplicate lines shared by many documents, such as menus, footers and licence notices.

Line hashes are stored in an LSM tree of levelled, sorted runs (O'Neil et al., "The log-structured
merge-tree", 1996). A run is a bucketed Parquet table. Each batch is shuffled into the same buckets
and sort-merge anti-joined with every run, so existing runs need no shuffle. The unmatched hashes
are new and become the batch's run. For hashes already indexed, only the document count is
recorded. When a level is full, its runs are compacted into one run at the next level.

Lines are identified by a 128-bit hash, so the probability of a collision among a trillion lines is
below one in a hundred trillion. All data processing uses built-in Spark functions.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from growthmill.llm.frames import enrich_by_key, constant_table, ensure_parallelism
from growthmill.llm.text import WHITE_SPACE, ascii_lower, or_empty
from growthmill.operators.joins import lookup_join
from growthmill.runtime import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_shuffle_partitions,
)
from growthmill.sources import files

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
RUNS_PER_LEVEL = 3
BATCHES = 4
# Each bucket is merged by a single task and uses at most 32 bytes per line.
LINES_PER_BUCKET = 8_000_000

_HASH_COLUMNS = ["hash_high", "hash_low"]
_LINE_COUNT_SCHEMA = "hash_high:bigint,hash_low:bigint,n_documents:bigint,owner:bigint"
_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def _row_key() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64("text").alias("text")
    )


def _split_lines(text: Column | str) -> Column:
    return split(or_empty(text), "\n")


def hash_lines(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return the document ``key``, ``position`` and hash of each line that meets ``min_length``.

    Lines are normalised first by trimming ASCII whitespace and lowercasing ASCII letters.
    """
    keyed = ensure_parallelism(documents).select(_row_key().alias("key"), "text")
    lines = keyed.select(
        "key", posexplode(_split_lines("text")).alias("position", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    return (
        lines.filter(length(trimmed) >= min_length)
        .withColumn("line", ascii_lower(trimmed))
        .select(
            "key",
            "position",
            *(xxhash64(lit(name), "line").alias(name) for name in _HASH_COLUMNS),
        )
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _sum_document_counts(line_counts: DataFrame) -> DataFrame:
    return line_counts.groupBy(*_HASH_COLUMNS).agg(
        F.sum("n_documents").alias("n_documents")
    )


@dataclass(frozen=True)
class _Manifest:
    """A committed snapshot of the index. ``levels`` maps each active run's id to its level."""

    buckets: int
    min_length: int
    batches: Sequence[str] = ()
    levels: Mapping[str, int] = field(default_factory=dict)


class LineIndex:
    """An incremental index of line hashes, persisted in a folder for reuse across sessions.

    A line's owner is the highest ``doc_id`` containing it in the first batch where it appears. Each
    document must belong to a single batch, and concurrent writers are not supported. ``buckets``
    defaults to the shuffle partition count and is fixed once the first batch is added.

    Opening an index enables output ordering for bucketed scans, unless the session already sets
    that option. Without it, Spark would re-sort every run for each sort-merge join.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        runs_per_level: int = RUNS_PER_LEVEL,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        if spark.conf.get(_BUCKET_ORDERING_CONF, None) is None:
            spark.conf.set(_BUCKET_ORDERING_CONF, True)
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._runs_per_level = runs_per_level
        self._manifest = _Manifest(buckets or get_shuffle_partitions(spark), min_length)
        if manifest_names := files.list_names(spark, f"{self._folder}/manifests"):
            manifest_json = files.read_text(
                spark, f"{self._folder}/manifests/{manifest_names[-1]}"
            )
            self._manifest = _Manifest(**json.loads(manifest_json))
        if self._manifest.min_length != min_length:
            raise ValueError(
                f"{folder} was built with min_length={self._manifest.min_length}"
            )

    def levels(self) -> list[int]:
        """Return the level of each active run, oldest first."""
        return list(self._manifest.levels.values())

    def unused_paths(self) -> list[str]:
        """Return the paths of superseded or uncommitted runs, for a retention policy to delete."""
        run_ids = files.list_names(self._spark, f"{self._folder}/runs")
        return [
            self._run_path(run) for run in run_ids if run not in self._manifest.levels
        ]

    def add(self, documents: DataFrame, batch_id: str) -> None:
        """Add a batch of documents atomically. Repeating a ``batch_id`` is a no-op."""
        self.add_lines(hash_lines(documents, self._manifest.min_length), batch_id)

    def add_lines(self, lines: DataFrame, batch_id: str) -> None:
        """Add the output of ``hash_lines`` as a batch, with the same guarantees as ``add``."""
        if batch_id in self._manifest.batches:
            return
        levels = self._compacted({**self._manifest.levels, self._write_batch(lines): 0})
        manifest = replace(
            self._manifest, batches=[*self._manifest.batches, batch_id], levels=levels
        )
        filename = f"{len(manifest.batches):010d}.json"
        manifest_json = json.dumps(asdict(manifest))
        files.publish_text(
            self._spark, f"{self._folder}/manifests", filename, manifest_json
        )
        self._manifest = manifest

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Return the rows whose line hash is not yet indexed."""
        for run in self._manifest.levels:
            hashes = hashes.join(
                self._first_seen(run).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        return hashes

    def shared_lines(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Return the hash, ``n_documents`` and ``owner`` of lines that meet ``min_documents``."""
        runs = self._manifest.levels
        if not runs:
            return constant_table(self._spark, [], _LINE_COUNT_SCHEMA)
        counts = _union(map(self._seen_again, runs)).repartition(
            self._manifest.buckets, *_HASH_COLUMNS
        )
        repeat_counts = _sum_document_counts(counts).toDF(*_HASH_COLUMNS, "n_later")
        return (
            _union(
                self._first_seen(run).join(repeat_counts, _HASH_COLUMNS, "left")
                for run in runs
            )
            .withColumn("n_documents", col("n_documents") + zeroifnull("n_later"))
            .filter(col("n_documents") >= min_documents)
            .drop("n_later")
        )

    def clean(
        self, documents: DataFrame, min_documents: int = MIN_DOCUMENTS
    ) -> DataFrame:
        """Deduplicate lines like ``dedupe_lines``, using the counts and owners in this index."""
        lines = materialize(hash_lines(documents, self._manifest.min_length))
        return _drop_shared(documents, lines, self.shared_lines(min_documents))

    def _write_batch(self, lines: DataFrame) -> str:
        line_counts = lines.groupBy(*_HASH_COLUMNS).agg(
            count_distinct(struct("key.id")).alias("n_documents"),
            F.max("key.id").alias("owner"),
        )
        run = uuid.uuid4().hex
        line_counts = line_counts.repartition(self._manifest.buckets, *_HASH_COLUMNS)
        if not self._manifest.levels:
            self._write_sorted(line_counts, f"{self._run_path(run)}/first_seen")
            self._write_counts(line_counts.limit(0), run)
            return run
        with scratch_scope():
            staging_path = f"{create_scratch_dir(self._spark, 'lines')}/tally"
            self._write_sorted(line_counts, staging_path)
            line_counts = self._read_sorted(staging_path)
            self._write_sorted(
                self.unseen(line_counts), f"{self._run_path(run)}/first_seen"
            )
            repeat_counts = line_counts.join(
                self._first_seen(run).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
            self._write_counts(repeat_counts, run)
        return run

    def _compacted(self, levels: dict[str, int]) -> dict[str, int]:
        """Compact each full level into one run at the next level and return the active runs."""
        level = 0
        while (
            len(input_runs := [run for run in levels if levels[run] == level])
            >= self._runs_per_level
        ):
            merged_run, level = uuid.uuid4().hex, level + 1
            # Read as plain files, since a union of bucketed tables would be copied but not merged.
            reader = self._spark.read.schema(_LINE_COUNT_SCHEMA.replace(":", " "))
            line_counts = reader.parquet(
                *(f"{self._run_path(run)}/first_seen" for run in input_runs)
            )
            repartitioned = line_counts.repartition(
                self._manifest.buckets, *_HASH_COLUMNS
            )
            self._write_sorted(
                repartitioned, f"{self._run_path(merged_run)}/first_seen"
            )
            self._write_counts(
                _sum_document_counts(_union(map(self._seen_again, input_runs))),
                merged_run,
            )
            levels = {run: levels[run] for run in levels if run not in input_runs} | {
                merged_run: level
            }
        return levels

    def _run_path(self, run: str) -> str:
        return f"{self._folder}/runs/{run}"

    def _first_seen(self, run: str) -> DataFrame:
        return self._read_sorted(f"{self._run_path(run)}/first_seen")

    def _seen_again(self, run: str) -> DataFrame:
        reader = self._spark.read.schema(
            "hash_high bigint, hash_low bigint, n_documents bigint"
        )
        return reader.parquet(f"{self._run_path(run)}/seen_again")

    def _write_counts(self, line_counts: DataFrame, run: str) -> None:
        counts = line_counts.select(*_HASH_COLUMNS, "n_documents").hint("rebalance")
        counts.write.parquet(f"{self._run_path(run)}/seen_again")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary external table name, as Spark keeps bucket metadata only in its catalog."""
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write_sorted(self, line_counts: DataFrame, path: str) -> None:
        writer = line_counts.write.bucketBy(
            self._manifest.buckets, *_HASH_COLUMNS
        ).sortBy(*_HASH_COLUMNS)
        with self._table_name() as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path)

    def _read_sorted(self, path: str) -> DataFrame:
        schema_ddl = _LINE_COUNT_SCHEMA.replace(":", " ")
        bucket_key = ", ".join(_HASH_COLUMNS)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({bucket_key}) "
                f"SORTED BY ({bucket_key}) INTO {self._manifest.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)


def estimate_bucket_count(spark: SparkSession, n_lines: int) -> int:
    """Return a bucket count for ``n_lines``: at least the shuffle partition count, up to Spark's limit."""
    n_buckets = max(get_shuffle_partitions(spark), -(-n_lines // LINES_PER_BUCKET))
    return min(n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def _drop_shared(
    documents: DataFrame, lines: DataFrame, shared_lines: DataFrame
) -> DataFrame:
    owners = materialize(shared_lines.select(*_HASH_COLUMNS, "owner"))
    duplicate_positions = materialize(
        lookup_join(lines, owners, on=_HASH_COLUMNS, how="inner", spread_by="key")
        .filter(~col("key.id").eqNullSafe(col("owner")))
        .groupBy("key")
        .agg(collect_set("position").alias("positions"))
    )

    def rebuild_text(text_lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(text_lines) - 1), "positions"
        )
        return array_join(
            transform(retained_positions, lambda position: text_lines[position]), "\n"
        )

    # Bind the lines to a lambda argument so that each text is split only once.
    deduped_text = transform(array(_split_lines("row.text")), rebuild_text)[0]
    output_columns = {
        "text": when(col("positions").isNull(), col("row.text")).otherwise(
            deduped_text
        ),
        "n_lines": size(_split_lines("row.text")).cast("bigint"),
        "n_dropped": zeroifnull(array_size("positions")).cast("bigint"),
    }
    return enrich_by_key(
        documents, _row_key(), duplicate_positions, output_columns, sample_from=lines
    )


def dedupe_lines(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    A line of at least ``min_length`` code points found in at least ``min_documents`` documents is
    retained only in the highest ``doc_id``, including any repeats there. The corpus is added to a
    ``LineIndex`` in up to ``batches`` descending id ranges; the batch count never affects the result.

    Null or empty text counts as one empty line and is left unchanged. Text with every line removed
    becomes empty. Rows with the same id count as one document, as do all rows with a null id, which
    ranks lowest.
    """
    spark = documents.sparkSession
    lines = materialize(hash_lines(documents, min_length))
    probabilities = [i / batches for i in range(batches)]
    n_lines, quantiles = lines.agg(
        count("*"), percentile_approx("key.id", probabilities)
    ).first()
    boundaries = sorted(set(quantiles or ()))[1:]
    folder = create_scratch_dir(spark, "line-index")
    index = LineIndex(
        spark, folder, min_length, buckets=estimate_bucket_count(spark, n_lines)
    )
    pending_lines = lines
    for lower_bound in reversed(boundaries):
        meets_bound = (col("key.id") >= lower_bound).eqNullSafe(True)
        index.add_lines(pending_lines.filter(meets_bound), f"from-{lower_bound}")
        pending_lines = lines.filter(~meets_bound)
    index.add_lines(pending_lines, "lowest")
    return _drop_shared(documents, lines, index.shared_lines(min_documents))
