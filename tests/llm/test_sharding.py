"""Tests for consistent-hash sharding against a sequential simulation of the hash ring."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql.functions import create_map, encode

from growthmill.llm import queries, sharding
from growthmill.llm.tables import read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    edge_case_documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def assert_balanced_without_gaps(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_corpus_is_evenly_sharded_with_correct_checksums(spark, data_dir):
    rows = queries.document_shards(spark, data_dir).collect()
    assert_balanced_without_gaps(rows, 24)
    texts = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", encode("text", "utf-8")
    )
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert sorted(row[:4] for row in rows) == expected


@pytest.mark.parametrize("slack", [0, 0.05, 100])
def test_assigns_keys_to_next_shard_on_ring_with_capacity(spark, large_scale, slack):
    keys = spark.range(1003).withColumn("position", sharding.ring_position("id"))
    nodes = sharding.ring_nodes(7, 3)
    capacities = sharding.shard_capacities(1003, 7, slack)
    sorted_keys = collect_sorted_rows(keys, "position", "id")
    pending = deque(
        (key, bisect_left(nodes, (position, 0))) for position, key in sorted_keys
    )
    expected, loads = [], Counter()
    while pending:
        key, node_idx = pending.popleft()
        _, shard = nodes[node_idx % len(nodes)]
        if loads[shard] < capacities[shard]:
            expected.append((key, shard, loads[shard]))
            loads[shard] += 1
        else:
            pending.append((key, node_idx + 1))
    assigned = sharding.assign_shards(
        keys.repartition(5), 7, "id", slack, virtual_nodes=3
    )
    assert collect_sorted_rows(assigned, "id", "shard", "slot") == sorted(expected)


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    def get_assignments(n_rows, n_shards):
        assigned = sharding.assign_shards(spark.range(n_rows), n_shards, "id")
        return set(collect_sorted_rows(assigned, "id", "shard"))

    baseline = get_assignments(20_000, 24)
    assert len(baseline - get_assignments(20_000, 25)) < 0.1 * len(baseline)
    assert len(baseline - get_assignments(21_000, 24)) < 0.03 * len(baseline)


def test_balances_edge_case_rows_and_skewed_keys(spark, large_scale, tmp_path):
    rows = (
        edge_case_documents()
        + [(7, "copy")] * 100
        + [(None, str(n)) for n in range(100)]
    )
    documents = add_conflicting_columns(
        create_documents_df(spark, rows), "shard", "slot", "start"
    )
    assigned = sharding.assign_shards(
        documents.withColumn("tags", create_map("key", "row")), 5
    )
    sharding.write_shards(assigned, f"{tmp_path}/shards")
    result = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert_balanced_without_gaps(result, 5)
    assert_conflicting_columns_preserved(result[0])


@pytest.mark.parametrize("n_rows", [0, 1, 5])
def test_fewer_rows_than_shards(spark, n_rows):
    rows = sharding.assign_shards(spark.range(n_rows), 24, "id").collect()
    assert len(rows) == n_rows
    assert_balanced_without_gaps(rows, 24)
