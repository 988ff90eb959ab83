"""Tests for feed file ingestion. The malformed lines and corrupt files are synthetic."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from growthmill.operators.feed import FEED_FIELDS, list_new_files
from growthmill.plans import ingest
from growthmill.plans.marketing import rebuild_feed_touches
from growthmill.sources import feed as feed_source
from growthmill.sources.feed import FeedFolder, read_lines
from tests.support import (
    Stopped,
    at,
    make_event_line,
    create_df,
    write_feed_file,
    collect_sorted_rows,
    fail_before_publish,
)

EXPECTED_EVENTS = [
    (None, "a.gz"),
    (None, "b.gz"),
    ("1", "a.gz"),
    ("2", "b.gz"),
    ("2", "b.gz"),
]


@pytest.fixture
def folder(tmp_path):
    folder = tmp_path / "the feed"
    write_feed_file(
        folder / "a.gz",
        make_event_line("1"),
        make_event_line("2"),
        make_event_line(None),
        "",
        "{cut",
    )
    write_feed_file(
        folder / "b.gz", make_event_line("2"), make_event_line(2), make_event_line(None)
    )
    return folder


@pytest.fixture
def feed(spark, folder):
    return FeedFolder(spark, str(folder))


def read_stored_events(warehouse):
    return collect_sorted_rows(ingest.read_events(warehouse), "event_id", "object_key")


def assert_loaded_once(warehouse):
    assert read_stored_events(warehouse) == EXPECTED_EVENTS
    quarantine_df = warehouse.table(ingest.QUARANTINE_TABLE).read()
    assert collect_sorted_rows(quarantine_df.drop("last_modified_utc")) == [
        ("a.gz", 5, "{cut", "not_an_object")
    ]
    ledger_df = warehouse.table(ingest.LEDGER_TABLE).read()
    assert collect_sorted_rows(ledger_df, "object_key") == [("a.gz",), ("b.gz",)]


def test_upsert_prefers_last_file_and_keeps_its_duplicates(warehouse, feed):
    assert ingest.ingest_events(warehouse, feed) == 2
    assert ingest.ingest_events(warehouse, feed) == 0
    assert_loaded_once(warehouse)


@pytest.mark.parametrize("table", [ingest.EVENT_TABLE, ingest.LEDGER_TABLE])
def test_retry_after_interrupted_load_is_idempotent(warehouse, feed, table):
    with fail_before_publish(table), pytest.raises(Stopped):
        ingest.ingest_events(warehouse, feed)
    assert warehouse.table(ingest.LEDGER_TABLE).version() == 0
    ingest.ingest_events(warehouse, feed)
    assert_loaded_once(warehouse)


def test_upserts_late_file_without_rereading_loaded_files(warehouse, feed, folder):
    ingest.ingest_events(warehouse, feed)
    (folder / "a.gz").write_bytes(b"no longer gzip")
    write_feed_file(folder / "0 early/é+%41.gz", make_event_line("2"))
    assert ingest.ingest_events(warehouse, feed) == 1
    assert read_stored_events(warehouse) == [
        *EXPECTED_EVENTS[:3],
        ("2", "0 early/é+%41.gz"),
    ]


def test_backlog_loads_in_one_upsert_rewriting_only_affected_partitions(
    warehouse, feed, folder
):
    write_feed_file(folder / "b2.gz", make_event_line("kept", eventtime=1647138600000))
    ingest.ingest_events(warehouse, feed)
    for name in "edc":
        write_feed_file(
            folder / f"{name}[1]*.gz", make_event_line("2", eventtime=1700000000000)
        )
    event_table = warehouse.table(ingest.EVENT_TABLE)
    affected_path, unaffected_path = event_table.paths()
    assert ingest.ingest_events(warehouse, feed) == 3
    assert event_table.version() == 2 and event_table.unused_paths() == [affected_path]
    assert unaffected_path in event_table.paths()
    assert read_stored_events(warehouse) == [
        *EXPECTED_EVENTS[:3],
        ("2", "e[1]*.gz"),
        ("kept", "b2.gz"),
    ]


def test_corrupt_file_loads_no_rows_until_repaired(
    warehouse, feed, folder, monkeypatch
):
    monkeypatch.setattr(feed_source, "CHUNK_BYTES", 100_000)
    write_feed_file(
        folder / "c.gz",
        "{bad",
        *(make_event_line(event_id) for event_id in range(1, 50_000)),
    )
    valid_gzip = (folder / "c.gz").read_bytes()
    (folder / "c.gz").write_bytes(valid_gzip[:-100])
    assert read_lines(feed.list_files("b.gz")).filter("error is null").count() > 1000
    assert ingest.ingest_events(warehouse, feed) == 2
    assert ingest.ingest_events(warehouse, feed) == 0
    assert_loaded_once(warehouse)
    assert ingest.read_event_feed(feed).count() == 6
    ((key, error),) = collect_sorted_rows(
        ingest.read_corrupt_files(warehouse), "object_key", "error"
    )
    assert key == "c.gz" and "Truncated" in error

    (folder / "c.gz").write_bytes(valid_gzip)
    assert collect_sorted_rows(ingest.ingest_with_report(warehouse, feed)) == [
        ("a.gz", "skipped", 1, 1, 1),
        ("b.gz", "skipped", 1, 0, 1),
        ("c.gz", "loaded", 49_999, 1, 1),
    ]
    assert ingest.read_corrupt_files(warehouse).isEmpty()


def test_read_lines_detects_corrupt_and_missing_files(spark, tmp_path):
    valid_gzip = gzip.compress(f"{make_event_line('1')}\n".encode())
    valid_files = {
        "whole": valid_gzip,
        "two members": 2 * valid_gzip,
        "no lines": gzip.compress(b""),
    }
    invalid_files = {
        f"cut at {length}": valid_gzip[:length] for length in range(len(valid_gzip))
    }
    invalid_files |= {
        "checksum": valid_gzip[:-8] + bytes(4) + valid_gzip[-4:],
        "text": b"unavailable",
    }
    invalid_files |= {
        "second member": valid_gzip + valid_gzip[:-1],
        "vanished": valid_gzip,
    }
    for name, content in (valid_files | invalid_files).items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    listing_df = FeedFolder(spark, str(tmp_path)).list_files()
    (tmp_path / "vanished.gz").unlink()
    lines = collect_sorted_rows(read_lines(listing_df), "object_key", "error")
    assert {key for key, error in lines if error} == {
        f"{name}.gz" for name in invalid_files
    }
    assert lines.count(("two members.gz", None)) == 2


def test_scheduled_run_resumes_from_cursor_and_sweep_loads_missed_files(
    warehouse, feed, folder
):
    staging = ingest.StagingConfig(f"{warehouse.path}/staged", prefix="")
    assert ingest.scheduled_run(warehouse, feed, staging=staging) == 2
    assert_loaded_once(warehouse)
    staged_files = sorted(path.name for path in Path(staging.folder).glob("*/*"))
    assert staged_files == ["_manifest", "a.csv", "b.csv"]
    write_feed_file(folder / "a-late.gz", make_event_line("2"), make_event_line(""))
    assert ingest.scheduled_run(warehouse, feed) == 0
    assert ingest.scheduled_run(warehouse, feed, sweep=True) == 1
    assert read_stored_events(warehouse) == [
        (None, "a-late.gz"),
        *EXPECTED_EVENTS[:3],
        ("2", "a-late.gz"),
    ]


def test_file_and_table_inputs_parse_lines_consistently(spark, warehouse, tmp_path):
    lines = ["\ufeff" + make_event_line("first"), '{"eventid":"cr",\r"eventtime":2}\r']
    lines += ["junk\r" + make_event_line("ghost"), "\ufeff" + make_event_line("later")]
    write_feed_file(tmp_path / "feed/a.gz", *lines)
    write_feed_file(tmp_path / "feed/b.gz", "\ufeff{}")
    ingest.ingest_events(warehouse, FeedFolder(spark, str(tmp_path / "feed")))
    assert read_stored_events(warehouse) == [("cr", "a.gz"), ("first", "a.gz")]
    rows = [
        *(("a.gz", None, *line) for line in enumerate(lines, 1)),
        ("b.gz", None, 1, "\ufeff{}"),
    ]
    rejected_rows = collect_sorted_rows(
        ingest.validate_feed(warehouse, create_df(spark, "feed_lines", rows))
    )
    assert len(rejected_rows) == 3 and rejected_rows[-1] == (
        "b.gz",
        1,
        "\ufeff{}",
        "missing_time",
    )
    quarantine_df = warehouse.table(ingest.QUARANTINE_TABLE).read()
    assert collect_sorted_rows(quarantine_df.drop("last_modified_utc")) == rejected_rows


def test_string_fields_preserve_numeric_literals(spark, warehouse, tmp_path):
    ids = [
        "12345678901234567890.5",
        "12345678901234567891.5",
        "1e400",
        "1.50",
        "-0",
        '[1.0,"2.0"]',
    ]
    lines = [
        f'{{"note":"\\" 3.0","eventid":{value},"eventtime":1}}'
        for value in [*ids, '"2.50"']
    ]
    write_feed_file(tmp_path / "feed/a.gz", *lines)
    ingest.ingest_events(warehouse, FeedFolder(spark, str(tmp_path / "feed")))
    assert [event_id for event_id, _ in read_stored_events(warehouse)] == sorted(
        [*ids, "2.50"]
    )


def test_supports_schema_evolution_between_loads(warehouse, feed, folder):
    write_feed_file(
        folder / "c.gz",
        *(make_event_line(name, pagepath="/", carttotal=1) for name in "xy"),
    )
    ingest.ingest_events(warehouse, feed)
    totals = {"y": "2.5", "quoted": '"2.5"', "vast": "1e999", "whole": "3"}
    line_template = '{{"eventid":"{}","eventtime":1,"pagepath":"/","carttotal":{}}}'
    write_feed_file(
        folder / "d.gz", *(line_template.format(*item) for item in totals.items())
    )
    fields = {
        name: column for name, column in FEED_FIELDS.items() if name != "pagepath"
    }
    ingest.ingest_events(warehouse, feed, fields | {"carttotal": "cart_total:double"})
    events_df = ingest.read_events(warehouse).filter("object_key > 'c'")
    assert collect_sorted_rows(events_df, "event_id", "page_path", "cart_total") == [
        ("quoted", None, None),
        ("vast", None, None),
        ("whole", None, 3.0),
        ("x", "/", None),
        ("y", None, 2.5),
    ]


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("distinct_lines", [2000, 1])
def test_large_file_is_split_across_partitions(
    feed, folder, monkeypatch, distinct_lines
):
    monkeypatch.setattr(feed_source, "CHUNK_BYTES", 20)
    input_lines = [make_event_line(index % distinct_lines) for index in range(2000)]
    write_feed_file(folder / "c.gz", *input_lines)
    lines_df = read_lines(feed.list_files(), large_file_bytes=150)
    partitions_by_file = (
        lines_df.select("object_key", spark_partition_id())
        .distinct()
        .groupBy("object_key")
    )
    assert collect_sorted_rows(partitions_by_file.count()) == [
        ("a.gz", 1),
        ("b.gz", 1),
        ("c.gz", 8),
    ]
    large_file_rows = collect_sorted_rows(
        lines_df.filter("object_key = 'c.gz'"), "line_no", "raw_line"
    )
    assert large_file_rows == list(enumerate(input_lines, 1))


def test_listing_does_not_read_file_contents(spark, feed, folder):
    for name in ("a.gz", "b.gz"):
        (folder / name).write_bytes(b"no longer gzip")
        os.utime(folder / name, (0, 1647138600.5))
    modified_at = at("2022-03-13 02:30:00.5")
    ledger_df = create_df(spark, "feed_ledger", [("ab.gz", modified_at)])
    assert collect_sorted_rows(
        list_new_files(feed.list_files(), ledger_df, prefix="a")
    ) == [
        ("a.gz", modified_at, ".csv", False),
        ("b.gz", modified_at, "b.csv", True),
    ]
    assert collect_sorted_rows(feed.list_files(after_key="a.gz"), "object_key") == [
        ("b.gz",)
    ]
    without_cursor_df = list_new_files(feed.list_files(), ledger_df.limit(0))
    assert collect_sorted_rows(without_cursor_df, "after_cursor") == [(True,), (True,)]


def test_supports_custom_field_mapping(spark, warehouse, tmp_path):
    write_feed_file(
        tmp_path / "feed/a.gz",
        '{"id": "x", "at": 5, "cart.size": 3, "eventname": "buy"}',
    )
    fields = {"id": "event_id", "at": "event_time", "cart.size": "items"}
    feed = FeedFolder(spark, str(tmp_path / "feed"))
    ingest.ingest_events(warehouse, feed, fields)
    expected = [("x", at("1970-01-01 00:00:00.005"), "3", "a.gz")]
    assert collect_sorted_rows(ingest.read_events(warehouse, fields)) == expected
    assert collect_sorted_rows(ingest.read_event_feed(feed, fields)) == expected


def test_feed_touches_break_ties_by_query_string(spark, warehouse, tmp_path):
    hits = [
        ("b", "utm_term=1"),
        ("a", "utm_term=3"),
        ("a", "utm_term=2"),
        (None, "utm_source=x"),
    ]
    write_feed_file(
        tmp_path / "feed/a.gz",
        *(make_event_line(event_id, querystring=query) for event_id, query in hits),
    )
    ingest.ingest_events(warehouse, FeedFolder(spark, str(tmp_path / "feed")))
    stitching_df = create_df(spark, "visitor_stitching", [])
    touches_df = rebuild_feed_touches(
        warehouse, ingest.read_events(warehouse), stitching_df
    )
    assert collect_sorted_rows(touches_df, "event_id", "utm_term") == [("a", "2")]
