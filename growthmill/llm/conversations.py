"""Group conversations into sorted arrays of turns, split into segments that fit in one task.

Most conversations fit in one segment and are collected with a single shuffle. Oversized
conversations are range-partitioned and sorted instead, distributing each across tasks and rows.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from growthmill.operators.joins import lookup_join, measured
from growthmill.operators.ordering import number_rows
from growthmill.runtime import materialize, register_module_by_value

SEGMENT_TURNS = 1024
SEGMENT_BYTES = 4 << 20

# Segment key columns. ``conversation`` wraps ``conv_id`` in a struct to make joins null-safe.
SEGMENT = ["conversation", "segment"]

register_module_by_value(__name__)


class Segments(NamedTuple):
    """DataFrames with ``conversation``, ``segment`` (0-based), ``is_last`` and a ``turns`` array.

    ``whole`` holds single-segment conversations. ``cut`` holds multi-segment conversations, or is
    ``None`` if there are none.
    """

    whole: DataFrame
    cut: DataFrame | None


def collect_turn_segments(
    df: DataFrame, turn: Column, size: Column, segment_turns: int = SEGMENT_TURNS
) -> Segments:
    """Collect the ``turn`` structs per ``conv_id``, sorted by their fields with nulls first.

    A segment has at most ``segment_turns`` turns, whose total ``size`` exceeds ``SEGMENT_BYTES`` by
    at most one turn. Segment boundaries in long conversations may vary between runs.
    """
    if segment_turns < 1:
        raise ValueError("a segment must be able to hold a turn")
    sized_turns = df.select(
        struct("conv_id").alias("conversation"), turn.alias("turn"), size.alias("size")
    )
    is_long = (count("*") > segment_turns) | (F.sum("size") > SEGMENT_BYTES)
    length_flags = sized_turns.groupBy("conversation").agg(is_long.alias("is_long"))
    long_conversations = materialize(
        length_flags.where("is_long").select("conversation")
    )
    split_segments = None
    if not long_conversations.isEmpty():
        split_segments = _number_segments(
            _pack_turns(
                lookup_join(
                    sized_turns, long_conversations, on="conversation", how="semi"
                ),
                segment_turns,
            )
        )
        sized_turns = lookup_join(
            sized_turns, long_conversations, on="conversation", how="anti"
        )
    single_segments = sized_turns.groupBy("conversation").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    segment_columns = lit(0).cast("bigint").alias("segment"), lit(True).alias("is_last")
    return Segments(
        single_segments.select("conversation", *segment_columns, "turns"),
        split_segments,
    )


def _pack_turns(sized_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Materialize consecutive turns as arrays, with increasing but non-consecutive ``place`` ids."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["conversation"].field("conv_id")
            sizes = batch["size"].to_numpy()
            group_keys = [
                pc.dictionary_encode(ids, null_encoding="encode").indices.to_numpy(),
                np.arange(len(sizes)) // segment_turns,
                (sizes.cumsum() - sizes) // SEGMENT_BYTES,
            ]
            starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
            turns = pa.ListArray.from_arrays(
                np.append(starts, len(sizes)), batch["turn"]
            )
            conversations = batch["conversation"].take(starts)
            yield pa.record_batch({"conversation": conversations, "turns": turns})

    # Use the input partition id as the last sort key so that even identical rows are distributed.
    sort_keys = "conversation", "turn", "origin"
    schema = sized_turns.select(
        "conversation", array("turn").alias("turns")
    ).schema.toNullable()
    return materialize(
        sized_turns.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_batches, schema)
        .withColumn("place", monotonically_increasing_id())
    )


def _number_segments(packed: DataFrame) -> DataFrame:
    positions = materialize(
        number_rows(packed.select("conversation", "place"), ["place"])
    )
    bounds = positions.groupBy("conversation").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    segment_indices = lookup_join(positions, bounds, on="conversation").select(
        "place",
        (col("position") - col("first")).alias("segment"),
        (col("position") == col("last")).alias("is_last"),
    )
    return lookup_join(packed, measured(segment_indices), on="place").select(
        *SEGMENT, "is_last", "turns"
    )


def _merge_segment_results(
    segment_rows: Iterator[dict],
    sum_columns: Sequence[str],
    joined: Sequence[str],
    hash_columns: Sequence[str],
) -> dict:
    sums = dict.fromkeys(sum_columns, 0)
    texts = {name: [] for name in joined}
    hashers = {name: hashlib.sha256() for name in hash_columns}
    for row in segment_rows:
        for name in sum_columns:
            sums[name] += np.inf if row[name] is None else row[name]
        for name in joined:
            texts[name].append(row[name])
        for name in hash_columns:
            hashers[name].update(row[name])
    return (
        {name: total if total < 2**63 else None for name, total in sums.items()}
        | {name: "".join(chunks) for name, chunks in texts.items()}
        | {name: hasher.hexdigest() for name, hasher in hashers.items()}
    )


def aggregate_by_conversation(
    segments: DataFrame,
    sum_columns: Sequence[str],
    hash_inputs: Mapping[str, Column],
    joined: Sequence[str] = (),
) -> DataFrame:
    """Aggregate segment results per ``conv_id``, in segment order.

    ``sum_columns`` are summed; a sum is null if any input is null or it overflows a long. The
    ``joined`` columns are concatenated. Each text in ``hash_inputs`` produces the SHA-256 of its
    concatenated values, computed incrementally. Single-segment conversations are not shuffled.
    """
    hash_columns = list(hash_inputs)
    typed_segments = segments.withColumns(
        {name: col(name).cast("long") for name in sum_columns}
        | {name: text.cast("binary") for name, text in hash_inputs.items()}
    )
    is_single_segment = (col("segment") == 0) & col("is_last")
    digests = (sha2(name, 256).alias(name) for name in hash_columns)
    single_segments = typed_segments.where(is_single_segment).select(
        "conv_id", *sum_columns, *joined, *digests
    )
    schema = single_segments.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, segment_rows in groupby(rows, itemgetter("conv_id")):
            row = {
                "conv_id": conv_id,
                **_merge_segment_results(
                    segment_rows, sum_columns, joined, hash_columns
                ),
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    sorted_segments = (
        typed_segments.where(~is_single_segment)
        .select("segment", *single_segments.columns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return single_segments.unionByName(
        sorted_segments.mapInArrow(merge_partition, schema)
    )
