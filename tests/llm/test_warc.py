"""Round-trip tests for WARC archives. The pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, PythonException

from growthmill.llm import queries, queries_sql, warc
from growthmill.llm.tables import read_table
from growthmill.llm.warc_records import Capture, parse_records, response_record
from growthmill.sources import files
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
SMALL_SIZE_LIMITS = {"shard_bytes": 20_000, "file_bytes": 4000}

EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "http://a.example/é b\r\nWARC-Type: forged", ""),
    (3, "http://a.example/", "\r\n\r\nWARC/1.1\r\n\x00🌿"),
    (3, "http://a.example/", "\r\n\r\nWARC/1.1\r\n\x00🌿"),
    (None, "http://a.example/", "same"),
    (4, "http://b.example/", "same"),
    (5, "http://a.example/", "long " * 100_000),
]
MANY_PAGES = [
    (n, f"http://host.example/{n % 3 and n}", prose(n % 4 and n))
    for n in range(10, 130)
]


def read_archive_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_sample_pages_match_reference(spark, data_dir):
    records = queries.archived_pages(spark, data_dir)
    assert_matches_sql(records, data_dir, queries_sql.ARCHIVED_PAGES)
    pages = collect_sorted_rows(read_table(spark, data_dir, "pages"), "page_id", "html")
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    response_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}

    def build_expected_record(page_id, payload):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response_id = response_id_by_payload[payload]
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        return page_id, len(payload), digest, *type_and_reference

    assert collect_sorted_rows(records) == [
        build_expected_record(*page) for page in payloads.items()
    ]


@pytest.mark.parametrize("time", ["'last week'", "'+20000-01-01'", "array(1)"])
def test_invalid_fetch_time_defaults_to_epoch(spark, tmp_path, time):
    pages = create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:1]).selectExpr(
        "*", f"{time} as fetched_at"
    )
    warc.write_archive(pages, str(tmp_path))
    assert collect_sorted_rows(
        warc.read_archive(spark, str(tmp_path)), "fetched_at"
    ) == [(at("1970-01-01"),)]


@pytest.mark.parametrize(
    "min_revisit_bytes, revisits", [(0, [(None, 4), (1, 2), (3, 3)]), (5, [(3, 3)])]
)
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes, revisits):
    folder = f"{tmp_path}/an archive%20"
    pages = add_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES), "payload", "shard"
    )
    warc.write_archive(pages, folder, min_revisit_bytes, **SMALL_SIZE_LIMITS)
    records = warc.resolve_revisits(warc.read_archive(spark, folder))
    assert (
        collect_sorted_rows(
            records.filter("record_type = 'revisit'"), "page_id", "refers_to"
        )
        == revisits
    )
    rows = records.collect()
    payloads = [
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    ]
    assert_same_rows([(row.page_id, row.payload) for row in rows], payloads)
    assert len({row.record_id for row in rows}) == len(rows)
    assert {row.url for row in rows} > {
        None,
        "http://a.example/é%20b%0D%0AWARC-Type:%20forged",
    }
    for row in rows:
        assert row.payload_bytes == len(row.payload)
        assert (
            base64.b32decode(row.payload_digest) == hashlib.sha1(row.payload).digest()
        )


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path, large_scale
):
    shuffled = create_df(spark, PAGES_SCHEMA, MANY_PAGES[::-1]).repartition(7)
    warc.write_archive(shuffled, f"{tmp_path}/b", **SMALL_SIZE_LIMITS)
    manifest = warc.write_archive(
        create_df(spark, PAGES_SCHEMA, MANY_PAGES), f"{tmp_path}/a", **SMALL_SIZE_LIMITS
    )
    archive_files = read_archive_files(tmp_path / "a")
    assert archive_files == read_archive_files(tmp_path / "b")
    assert {path.name for path in (tmp_path / "a").iterdir()} == {
        "manifest",
        *archive_files,
    }
    assert collect_sorted_rows(manifest, "file", "n_bytes", "sha256") == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in archive_files.items()
    ]
    assert 4 < manifest.select("shard").distinct().count() < len(archive_files)
    assert max(map(len, archive_files.values())) <= SMALL_SIZE_LIMITS["file_bytes"]

    record_keys = []
    remaining = b"".join(archive_files.values())
    while remaining:
        decompressor = zlib.decompressobj(31)
        (record,) = parse_records(io.BytesIO(decompressor.decompress(remaining)))
        record_keys.append((record["url"], record["page_id"]))
        remaining = decompressor.unused_data
    assert record_keys == sorted((url, page_id) for page_id, url, _ in MANY_PAGES)


def test_archive_is_visible_only_after_manifest_commit(spark, tmp_path):
    fetched_at = at("2024-03-10 02:30")
    pages = create_df(
        spark, f"{PAGES_SCHEMA}, fetched_at timestamp_ntz", [(1, "u", "a", fetched_at)]
    )
    with patch.object(files, "rename", side_effect=Stopped), pytest.raises(Stopped):
        warc.write_archive(
            create_df(spark, PAGES_SCHEMA, MANY_PAGES),
            str(tmp_path),
            **SMALL_SIZE_LIMITS,
        )
    with pytest.raises(AnalysisException):
        warc.read_archive(spark, str(tmp_path))
    warc.write_archive(pages, str(tmp_path))
    assert collect_sorted_rows(
        warc.read_archive(spark, str(tmp_path)), "fetched_at"
    ) == [(fetched_at,)]
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, str(tmp_path))

    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(gzip.compress(b""))
    with pytest.raises(PythonException, match="0 of 1 records"):
        warc.read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data.replace(b"<p>", b"<b>"),
        lambda data: data[:-6],
        lambda data: data[1:],
    ],
)
def test_corrupt_record_raises_error(damage):
    record = response_record(Capture(1, "http://a.example/", at("2024-01-01")), b"<p>")
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    with pytest.raises(ValueError, match="record"):
        list(parse_records(io.BytesIO(damage(record))))


def test_empty_input(spark, tmp_path):
    assert warc.write_archive(
        create_df(spark, PAGES_SCHEMA, []), str(tmp_path)
    ).isEmpty()
    assert warc.read_archive(spark, str(tmp_path)).collect() == []
