"""Tests for versioned tables, scratch directories and delimited file I/O."""

import csv
import gzip
import io
import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, sha2, spark_partition_id, when

from growthmill import runtime
from growthmill.sources import delimited, files
from growthmill.sources.tables import Table, day_partition_expr, range_partition_expr
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import (
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    tasks_hold_at_most,
    unreadable,
)

SCHEMA = "id int, text string"


@pytest.fixture
def table(warehouse):
    return warehouse.table("things")


def test_missing_table_raises_unless_schema_is_given(table):
    assert table.read(SCHEMA).columns == ["id", "text"] and table.read(SCHEMA).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_can_read_from_same_table(spark, table):
    original_df = table.replace(create_df(spark, SCHEMA, [(1, "a")]))
    table.replace(table.read().withColumn("id", col("id") + 1))
    assert collect_sorted_rows(table.read()) == [(2, "a")]
    assert collect_sorted_rows(original_df) == [(1, "a")]
    assert len(table.unused_paths()) == 1 and table.unused_paths() != table.paths()


@pytest.mark.parametrize(
    "write",
    [
        Table.replace,
        Table.append,
        lambda table, df: table.upsert(df, "id"),
        lambda table, df: table.upsert(df, "id", replaced=table.read()),
    ],
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(create_df(spark, SCHEMA, [(1, "a")]))
    failing_col = when(col("id") == 9, raise_error("lost")).otherwise("b").alias("text")
    with pytest.raises(PySparkException):
        write(table, spark.range(10).select(col("id").cast("int"), failing_col))
    assert (table.version(), collect_sorted_rows(table.read())) == (1, [(1, "a")])


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, warehouse):
    table = warehouse.table("things", range_partition_expr("id", width=10))
    df = spark.range(0, 40, numPartitions=4).select(col("id").cast("int"), lit("old"))
    table.replace(df.toDF("id", "text"))
    unaffected_paths = table.paths()[2:]
    with unreadable(unaffected_paths):
        for key in (5, 5, 15, 99):
            table.upsert(
                create_df(spark, SCHEMA, [(key, "new")]), "id", keys_move=False
            )
    expected = [
        (key, "new" if key in (5, 15, 99) else "old") for key in [*range(40), 99]
    ]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(*table.paths()))
        == expected
    )
    assert set(unaffected_paths) < set(table.paths()) and table.partitions() == list(
        "01239"
    )
    assert len(table.unused_paths()) == 3
    assert not re.search("Join|Exchange", get_physical_plan(table.read()))


@pytest.mark.parametrize("partition_by", [None, range_partition_expr("id", 2), "text"])
def test_upsert_result_is_independent_of_partitioning(spark, warehouse, partition_by):
    table = warehouse.table("things", partition_by)
    batches = [[(1, "m"), (2, "m")], [(1, "a"), (None, "a")]]
    batches += [[(2, "z"), (2, "z")], [(2, "y"), (None, "b")]]
    for batch in batches:
        table.upsert(
            create_df(spark, SCHEMA, batch), "id", precedence="text", notes={"kept": 1}
        )
    assert collect_sorted_rows(table.read()) == [
        (None, "a"),
        (None, "b"),
        (1, "m"),
        (2, "z"),
        (2, "z"),
    ]
    assert len(table.paths()) == len(table.partitions())
    assert "Join" not in get_physical_plan(table.read()) and table.notes() == {
        "kept": 1
    }


def test_new_partitioning_persists_across_writes(spark, warehouse, table):
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    partitioned_table = warehouse.table("things", range_partition_expr("id", 1))
    partitioned_table.upsert(
        create_df(spark, SCHEMA, [(2, "c")]), "id", keys_move=False
    )
    table.append(create_df(spark, SCHEMA, [(2, "d")]))
    first_path = table.paths()[0]
    table.compact()
    assert collect_sorted_rows(table.read(partitions=["2"])) == [(2, "c"), (2, "d")]
    assert (
        len(table.paths()) == 2
        and first_path in table.paths()
        and table.read().count() == 3
    )


def test_null_and_out_of_range_dates_use_boundary_partitions(spark, warehouse):
    timestamps = [
        None,
        *map(at, ["1500-01-01", "1970-01-01", "2022-03-13 23:59", "9999-12-31"]),
    ]
    table = warehouse.table("things", day_partition_expr("time"))
    rows = [(ts,) for ts in timestamps]
    assert (
        collect_sorted_rows(table.replace(create_df(spark, "time timestamp_ntz", rows)))
        == rows
    )
    assert table.partitions() == ["2000-01-01", "2022-03-13", "2100-01-01"]


def test_upsert_can_delete_a_key(spark, table):
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (None, "c")]))
    table.upsert(
        create_df(spark, SCHEMA, []),
        "id",
        replaced=create_df(spark, "id int", [(1,), (None,)]),
    )
    assert collect_sorted_rows(table.read()) == [(None, "c"), (2, "b")]


def test_upsert_can_add_a_column(spark, table):
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    table.upsert(create_df(spark, "size double, id int", [(0.5, 2)]), "id")
    assert collect_sorted_rows(table.read()) == [(1, "a", None), (2, None, 0.5)]


def test_version_returns_latest_published_version(spark, table):
    for version in range(1, 20):
        files.publish_text(
            spark, f"{table.path}/versions", f"{version:010d}.json", "{}"
        )
        assert table.version() == version


def test_append_matches_columns_by_name_and_merges_notes(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "a")]), {"kept": 1, "changed": 1})
    table.append(create_df(spark, "text string, id int", [("b", 2)]), {"changed": 2})
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert table.notes() == {"kept": 1, "changed": 2}
    with pytest.raises(ValueError, match="columns"):
        table.append(create_df(spark, "id int", [(3,)]))


def test_published_file_is_never_overwritten(spark, tmp_path):
    files.publish_text(spark, str(tmp_path), "note", "première")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, str(tmp_path), "note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "première"


def test_scratch_scope_removes_only_its_own_dirs(spark):
    def create_scratch_path():
        return Path(runtime.create_scratch_dir(spark, "test").removeprefix("file:"))

    with runtime.scratch_scope():
        outer_dir = create_scratch_path()
        with runtime.scratch_scope():
            inner_dir = create_scratch_path()
        assert outer_dir.exists() and not inner_dir.exists()
    assert create_scratch_path().exists() and not outer_dir.exists()


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = runtime.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in runtime.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_snapshot_overwrites_previous_and_preserves_special_characters(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_STRINGS, "\ufeffmark", "nul\x00"]))
    delimited.write_snapshot(create_df(spark, SCHEMA, [(-1, "earlier")]), str(tmp_path))
    delimited.write_snapshot(create_df(spark, SCHEMA, rows), str(tmp_path))
    snapshot_df = delimited.read_snapshot(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(snapshot_df) == [
        (row_id, text or None) for row_id, text in rows
    ]


def test_external_reader_sees_only_last_successful_export(spark, tmp_path):
    export_dir = tmp_path / "export"
    delimited.write_snapshot(create_df(spark, SCHEMA, [(1, "first")]), str(export_dir))
    delimited.write_snapshot(create_df(spark, SCHEMA, [(2, "second")]), str(export_dir))
    with pytest.raises(PySparkException):
        delimited.write_snapshot(
            spark.sql("select int(raise_error('lost'))"), str(export_dir)
        )
    texts = [
        gzip.decompress(path.read_bytes()).decode() for path in export_dir.rglob("*.gz")
    ]
    rows = [
        row
        for text in texts
        for row in csv.DictReader(text.splitlines(), delimiter="|")
    ]
    assert rows == [{"id": "2", "text": "second"}]


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "letter.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        delimited.write_snapshot(create_df(spark, SCHEMA, []), str(tmp_path))


def test_snapshot_files_are_quoted_pipe_delimited_gzip(spark, tmp_path):
    delimited.write_snapshot(create_df(spark, SCHEMA, [(1, 'a|"b"')]), str(tmp_path))
    (path,) = tmp_path.rglob("part-*.gz")
    assert gzip.decompress(path.read_bytes()) == b'"id"|"text"\n"1"|"a|""b"""\n'
    assert collect_sorted_rows(delimited.read_snapshot(spark, str(path), SCHEMA)) == [
        (1, 'a|"b"')
    ]


@given(
    st.lists(st.lists(st.text('a"|\n\r'), min_size=2, max_size=2)), st.integers(1, 40)
)
def test_export_is_split_only_at_record_boundaries(records, part_bytes):
    def parse_csv(text):
        return list(csv.reader(io.StringIO(text, newline=""), delimiter="|"))

    export = io.StringIO()
    writer = csv.writer(
        export, delimiter="|", quoting=csv.QUOTE_ALL, lineterminator="\n"
    )
    writer.writerows([["i\nd", "text"], *records])
    export.write('unquoted|5" disk\n"no"|"line\nend"')
    parts = delimited.split_records(io.BytesIO(export.getvalue().encode()), part_bytes)
    parsed_parts = [parse_csv(part.decode()) for part in parts]
    assert all(header == ["i\nd", "text"] for header, *_ in parsed_parts)
    assert [row for _, *rows in parsed_parts for row in rows] == parse_csv(
        export.getvalue()
    )[1:]


def test_large_export_is_parsed_by_multiple_tasks(spark, tmp_path):
    rows = [(row_id, EDGE_CASE_STRINGS[row_id % 22]) for row_id in range(5000)]
    delimited.write_snapshot(
        create_df(spark, SCHEMA, rows).coalesce(1), f"{tmp_path}/an export"
    )
    (tmp_path / "an export/small.csv.gz").write_bytes(
        gzip.compress(b"id|text\n-1|small\n")
    )
    snapshot_df = delimited.read_snapshot(
        spark, f"{tmp_path}/an export", SCHEMA, part_bytes=4096
    )
    assert collect_sorted_rows(snapshot_df) == [
        (-1, "small"),
        *((row_id, text or None) for row_id, text in rows),
    ]
    partition_counts_df = snapshot_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < len(rows) * 0.7


def test_splitting_export_does_not_buffer_entire_part_in_memory(spark, tmp_path):
    df = spark.range(160_000).select(
        "id", sha2(col("id").cast("string"), 512).alias("text")
    )
    delimited.write_snapshot(df.coalesce(1), f"{tmp_path}/export")
    with tasks_hold_at_most(spark, megabytes=10):
        snapshot_df = delimited.read_snapshot(
            spark, f"{tmp_path}/export", df.schema, 10 << 20
        )
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(df)


@given(st.lists(st.text('a"|\n', max_size=40)), st.integers(1, 50), st.integers(1, 300))
def test_streamed_part_has_one_header_and_complete_records(
    texts, chunk_bytes, part_bytes
):
    header = ["i\nd", "text"]
    records = [[str(row_id), text] for row_id, text in enumerate(texts)]
    export = io.StringIO()
    writer = csv.writer(
        export, delimiter="|", quoting=csv.QUOTE_ALL, lineterminator="\n"
    )
    max_record_length = max(map(writer.writerow, [header, *records]))
    unterminated_stream = io.BytesIO(export.getvalue()[:-1].encode())
    with patch.object(delimited, "CHUNK_BYTES", chunk_bytes):
        parts = [
            b"".join(part)
            for part in delimited.stream_parts(unterminated_stream, part_bytes)
        ]
    parsed_parts = [
        list(csv.reader(io.StringIO(part.decode()), delimiter="|")) for part in parts
    ]
    assert all(parsed_part[0] == header for parsed_part in parsed_parts)
    assert [row for _, *rows in parsed_parts for row in rows] == records
    assert max(map(len, parts)) <= part_bytes + 3 * max_record_length
