"""Tests for splitting large CSV files at record boundaries. All malformed records are synthetic."""

import csv
import gzip
import io
from itertools import accumulate
from random import Random

import pytest

from growthmill.plans.csv_ingest import file_ledger, ingest_csv
from growthmill.sources.csv_parts import compute_record_ranges
from growthmill.sources.staging import MAX_HEADER_LENGTH, load_staged_csv, read_headers
from tests.support import collect_sorted_rows

SCHEMA = "id int, note string"
# Out of context, these fragments can be mistaken for records or field boundaries.
CSV_FRAGMENTS = [
    '"',
    '""',
    "\n",
    "\n",
    ",",
    ";",
    "7,fake\n",
    '\n8,"',
    "苔",
    " ",
    "word",
]


def notes(seed, count):
    random = Random(seed)
    return [
        "".join(random.choices(CSV_FRAGMENTS, k=random.randrange(12)))
        for _ in range(count)
    ]


def record(fields, delimiter=",", line_end="\n"):
    csv.writer(buffer := io.StringIO(), delimiter=delimiter).writerow(fields)
    return (buffer.getvalue().removesuffix("\r\n") + line_end).encode()


@pytest.mark.parametrize("part_bytes", [1, 7, 100])
def test_ranges_cover_each_file_and_align_with_record_boundaries(
    spark, tmp_path, part_bytes
):
    offsets_by_file = {}
    for seed, line_end in enumerate(["\n", "\r\n", "\r"]):
        rows = [
            ("id", "note"),
            *zip(notes(seed, 80), notes(-seed - 9, 80)),
            (0, "line\n" * 90),
        ]
        records = [record(row, line_end=line_end) for row in rows]
        records += [f'1,a 5" disk{line_end}'.encode(), b"2,no line end"]
        (tmp_path / f"{seed}.csv").write_bytes(b"".join(records))
        offsets_by_file[f"{seed}.csv"] = list(accumulate(map(len, records), initial=0))
    ranges_df = compute_record_ranges(
        read_headers(spark, str(tmp_path)), ",", part_bytes, n_tasks=4
    )
    actual_ranges = collect_sorted_rows(ranges_df, "object_key", "start", "end")
    for name, offsets in offsets_by_file.items():
        starts, ends = zip(
            *sorted((start, end) for key, start, end in actual_ranges if key == name)
        )
        assert (*starts, offsets[-1]) == (0, *ends) and set(starts) <= set(offsets)
        assert {offset // part_bytes for offset in starts} == {
            offset // part_bytes for offset in offsets[:-1]
        }


def test_large_files_load_in_parts_and_keep_source_file_names(spark, tmp_path):
    line_ends = {
        "a [1]/b+c.csv": "\n",
        "dos.csv": "\r\n",
        "mac.csv": "\r",
        "d.csv.gz": "\r\n",
    }
    expected = [(1, "whole", "small.csv")]
    (tmp_path / "small.csv").write_text("id,note\n1,whole\n")
    (tmp_path / "a [1]").mkdir()
    for seed, (name, line_end) in enumerate(line_ends.items()):
        texts = notes(seed, 900 if name.endswith(".gz") else 300)
        rows = [
            ("Note", "left\nout", "id"),
            *((text, "", n) for n, text in enumerate(texts)),
        ]
        content = b"".join(record(row, line_end=line_end) for row in rows)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        expected += [(n, text or None, name) for n, text in enumerate(texts)]
    loaded_df = load_staged_csv(spark, str(tmp_path), SCHEMA, "name", part_bytes=2000)
    assert sorted(collect_sorted_rows(loaded_df), key=str) == sorted(expected, key=str)
    if spark.sparkContext.defaultParallelism >= 8:
        assert len(loaded_df.inputFiles()) > 3 * len(line_ends)


def test_malformed_records_are_counted_across_all_parts_of_a_file(warehouse, tmp_path):
    rows = [(n if n % 50 else "x", text) for n, text in enumerate(notes(0, 400))]
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "a.csv").write_bytes(
        b"".join(record(row, ";") for row in [("id", "note"), *rows])
    )
    (inbox / "endless.csv").write_bytes(b"id;" * MAX_HEADER_LENGTH)
    totals = ingest_csv(
        warehouse, "leads", str(inbox), SCHEMA, 0.02, ";", part_bytes=1000
    )
    assert totals == {"loaded": 1, "refused": 1}
    stored_rows = collect_sorted_rows(
        warehouse.table("leads").read(), "id", "note", "object_key"
    )
    assert sorted(stored_rows) == [
        (n, text or None, "a.csv") for n, text in rows if n != "x"
    ]
    ledger = {row.object_key: row for row in file_ledger(warehouse, "leads").collect()}
    assert (ledger["a.csv"].n_records, ledger["a.csv"].n_bad) == (400, 8)
    assert "does not end" in ledger["endless.csv"].error
