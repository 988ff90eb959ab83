"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new data, and cannot read the table it is
replacing. Instead, each write goes to a new folder and is committed by publishing a small JSON
manifest of the table's current folders. A job that fails before the commit leaves the table
unchanged. Files are never deleted, and a table supports only one writer at a time.

Incrementally updated tables are partitioned. An update rewrites only the affected partitions
(copy-on-write), so a read is always a plain scan.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from growthmill.operators.frames import union_all
from growthmill.operators.joins import bloom_filter_rows, anti_join_keys, upsert_by_key
from growthmill.runtime import (
    create_literal_df,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from growthmill.sources import files

# Dates are clamped to this range so that outliers cannot create an unbounded number of partitions.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2100, 1, 1)

_PARTITION_COLUMN = "table_partition"
_UPSERT_KEY_COLUMN = "_upsert_key"

logger = logging.getLogger(__name__)


def day_partition_expr(column: str) -> str:
    """Return a SQL expression that partitions a table by the date of a timestamp column."""
    return f"least(greatest(date({column}), date'{FIRST_DAY}'), date'{LAST_DAY}')"


def day_partition_value(day: date) -> str:
    """Return the partition value that ``day_partition_expr`` produces for a date."""
    return min(max(day, FIRST_DAY), LAST_DAY).isoformat()


def range_partition_expr(
    column: str, width: int = 1 << 22, max_partitions: int = 1024
) -> str:
    """Return a SQL expression that partitions a table by id range, modulo ``max_partitions``."""
    return f"pmod(ifnull({column}, 0) div {width}, {max_partitions})"


@dataclass(frozen=True)
class _TableVersion:
    """Manifest of a committed table version."""

    number: int = 0
    schema: str = ""
    folders: Sequence[str] = ()
    notes: Mapping = field(default_factory=dict)
    partition_by: str | None = None


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


class Table:
    """A table stored in a folder, optionally partitioned by the SQL expression ``partition_by``.

    If ``partition_by`` is omitted, every write except ``replace`` keeps the existing partitioning.
    Writes accept ``notes``, a small amount of JSON metadata committed atomically with the data.
    Incremental jobs use it to track their progress.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist."""

        def is_missing(number: int) -> bool:
            return not files.exists(
                self.spark, f"{self.path}/versions/{number:010d}.json"
            )

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1

    def notes(self) -> Mapping:
        """Return the latest value of each metadata key since the table was last replaced."""
        return self._current().notes

    def partitions(self) -> list[str]:
        """Return the partition values sorted as strings, or ``[""]`` if unpartitioned."""
        return sorted(set(map(_parse_partition_value, self._current().folders)))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {name for (name,) in df.select(self._partition()).distinct().collect()}

    def paths(self) -> list[str]:
        """Return the data folders of the current version, for external readers."""
        return [f"{self.path}/data/{folder}" for folder in self._current().folders]

    def unused_paths(self) -> list[str]:
        """Return the data folders not in the current version, for a retention policy to remove."""
        all_paths = set()
        for name in files.list_names(self.spark, f"{self.path}/data"):
            path = f"{self.path}/data/{name}"
            partition_folders = filter(
                _parse_partition_value, files.list_names(self.spark, path)
            )
            all_paths |= {f"{path}/{folder}" for folder in partition_folders} or {path}
        return sorted(all_paths - set(self.paths()))

    def read(
        self,
        empty_schema: StructType | str | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes.

        If the table does not exist, return an empty DataFrame with ``empty_schema``, or raise
        ``FileNotFoundError`` if no schema is given.
        """
        current = self._current()
        if not current.number and empty_schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        folders = (
            current.folders
            if partitions is None
            else self._folders(current, partitions)
        )
        return self._scan(current.schema or empty_schema, folders)

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Overwrite the table's data, schema and metadata, and return the stored rows."""
        self._publish(_TableVersion(self.version()), (), df, notes)
        return self.read()

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``df`` in new folders. Its columns must match the table's."""
        target = self.read(df.schema, partitions=())
        if set(df.columns) != set(target.columns):
            raise ValueError(
                f"{self.path} has the columns {target.columns}, not {df.columns}"
            )
        self.replace_partitions((), target.unionByName(df), notes)

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, notes: Mapping | None = None
    ) -> None:
        """Remove the rows that ``read`` returns for ``partitions`` and append ``df``.

        The new rows may belong to any partition. New columns are added to the table schema, and
        columns missing from ``df`` are filled with null.
        """
        current = self._current()
        self._publish(current, self._folders(current, partitions), df, notes)

    def upsert(
        self,
        df: DataFrame,
        key: str,
        replaced: DataFrame | None = None,
        precedence: str | None = None,
        keys_move: bool = True,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert ``df`` into the table, matching rows on the SQL expression ``key``.

        Applies ``upsert_by_key`` to the affected partitions only. Existing rows whose key is in
        ``replaced`` are deleted even if ``df`` has no replacement. Finding the affected partitions
        scans the stored keys but does not shuffle them. If keys never change partition, pass
        ``keys_move=False`` to skip that scan.
        """
        if not self.version():
            self.replace_partitions((), df, notes)
            return

        def add_key(input_df: DataFrame) -> DataFrame:
            return input_df.withColumn(_UPSERT_KEY_COLUMN, expr(key))

        with scratch_scope():
            batch = changes = add_key(materialize(df))
            if replaced is not None:
                changes = union_all([batch, add_key(replaced)])
            affected_partitions = self.partitions_of(batch if keys_move else changes)
            if keys_move and (affected_partitions or replaced is not None):
                affected_partitions |= self._partitions_holding(
                    add_key(self.read()), changes.select(_UPSERT_KEY_COLUMN)
                )
            existing = add_key(self.read(partitions=affected_partitions))
            if replaced is not None:
                existing = anti_join_keys(
                    existing, add_key(replaced), _UPSERT_KEY_COLUMN
                )
            merged = upsert_by_key(
                existing, batch, _UPSERT_KEY_COLUMN, precedence
            ).drop(_UPSERT_KEY_COLUMN)
            self.replace_partitions(affected_partitions, merged, notes)

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite partitions that appends have fragmented across more than ``max_folders``."""
        counts = Counter(map(_parse_partition_value, self._current().folders))
        if fragmented := {
            name for name, count in counts.items() if count > max_folders
        }:
            self.replace_partitions(fragmented, self.read(partitions=fragmented))

    def _current(self) -> _TableVersion:
        if not (number := self.version()):
            return _TableVersion()
        text = files.read_text(self.spark, f"{self.path}/versions/{number:010d}.json")
        return _TableVersion(**json.loads(text))

    def _partition(self) -> Column:
        partition_by = self.partition_by or self._current().partition_by or "''"
        return expr(partition_by).cast("string").alias(_PARTITION_COLUMN)

    def _partitions_holding(self, existing: DataFrame, keys: DataFrame) -> set[str]:
        candidates = bloom_filter_rows(
            existing.select(_UPSERT_KEY_COLUMN, self._partition()),
            keys,
            _UPSERT_KEY_COLUMN,
        ).distinct()
        matched = candidates.join(
            keys.distinct(), _UPSERT_KEY_COLUMN, "left_semi"
        ).select(_PARTITION_COLUMN)
        return {name for (name,) in matched.distinct().collect()}

    def _folders(
        self, version: _TableVersion, partitions: Collection[str]
    ) -> Sequence[str]:
        """Return the folders of ``partitions``, or all folders if the partitioning has changed."""
        if self.partition_by not in (None, version.partition_by):
            return version.folders
        return [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) in partitions
        ]

    def _scan(self, schema: StructType | str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = (f"{self.path}/data/{folder}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, partition_by: str | None) -> list[str]:
        write_id = uuid.uuid4().hex
        path = f"{self.path}/data/{write_id}"
        if partition_by is None:
            df.write.parquet(path)
            return [write_id]
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced = df.withColumn(_PARTITION_COLUMN, expr(partition_by)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return [f"{write_id}/{folder}" for folder in files.list_names(self.spark, path)]

    def _publish(
        self,
        previous: _TableVersion,
        removed_folders: Sequence[str],
        df: DataFrame,
        notes: Mapping | None,
    ) -> None:
        existing_schema = (
            StructType.fromDDL(previous.schema) if previous.schema else StructType()
        )
        schema = StructType(
            [*existing_schema, *df.drop(*existing_schema.names).schema.toNullable()]
        )
        partition_by = self.partition_by or previous.partition_by
        new_folders = self._write(
            df.to(schema) if previous.schema else df, partition_by
        )
        version = _TableVersion(
            number=previous.number + 1,
            schema=schema.toDDL(),
            folders=[
                *sorted(set(previous.folders).difference(removed_folders)),
                *new_folders,
            ],
            notes={**previous.notes, **(notes or {})},
            partition_by=partition_by,
        )
        name = f"{version.number:010d}.json"
        text = json.dumps(asdict(version))
        files.publish_text(self.spark, f"{self.path}/versions", name, text)
        logger.info("published version %d of %s", version.number, self.path)


@dataclass(frozen=True)
class Warehouse:
    """A root folder that contains tables."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", partition_by)
