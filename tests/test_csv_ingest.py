"""Tests for incremental CSV ingestion. All malformed records and corrupt files are synthetic."""

import gzip

import pytest

from growthmill.cli import main
from growthmill.plans.csv_ingest import file_ledger, ingest_csv
from tests.support import Stopped, collect_sorted_rows, fail_before_publish

SCHEMA = "id int, note string"


@pytest.fixture
def inbox(tmp_path):
    (folder := tmp_path / "in box").mkdir()
    return folder


def read_stored_leads(warehouse):
    return collect_sorted_rows(
        warehouse.table("leads").read(), "id", "note", "object_key"
    )


def test_errors_are_isolated_per_record_or_file(warehouse, inbox):
    compressed = gzip.compress(
        b"note,id\n" + b"".join(b"n%d,%d\n" % (n, n) for n in range(50_000))
    )
    contents = {
        "a+b.csv": b'id,note\n1,"two\nlines"\n2,\n2,\nx," q,"\n3\n4,too,many\n',
        "mostly bad.csv": b"NOTE,id,other\r\nfine,5,\r\nbig,99999999999,\r\nodd,y,\r\n",
        "cut.csv.gz": compressed[: len(compressed) // 2],
        "nothing.csv.gz": b"",
        "headless.csv": b"6,note6\n",
        "twice.csv": b"id,ID\n7,7\n",
        "empty.csv": b"",
    }
    for name, content in contents.items():
        (inbox / name).write_bytes(content)
    assert ingest_csv(warehouse, "leads", str(inbox), SCHEMA, 0.5) == {
        "loaded": 2,
        "refused": 5,
    }
    assert read_stored_leads(warehouse) == [
        (1, "two\nlines", "a+b.csv"),
        *[(2, None, "a+b.csv")] * 2,
    ]
    assert set(
        collect_sorted_rows(
            warehouse.table("leads_rejects").read(), "problem", "record"
        )
    ) == {
        ("bad_value:id", 'x," q,"'),
        ("cell_count", "3"),
        ("cell_count", "4,too,many"),
        ("bad_value:id", "big,99999999999,"),
        ("bad_value:id", "odd,y,"),
    }
    loaded_files_df = file_ledger(warehouse, "leads").filter("error is null")
    counts = collect_sorted_rows(loaded_files_df, "object_key", "n_records", "n_bad")
    assert counts == [("a+b.csv", 6, 3), ("empty.csv", 0, 0)]


def test_redelivered_files_replace_rows_exactly_once_after_failure(warehouse, inbox):
    def write_and_ingest(**contents):
        for name, text in contents.items():
            (inbox / f"{name}.csv").write_text(f"id,note\n{text}")
        return ingest_csv(warehouse, "leads", str(inbox), SCHEMA)

    assert write_and_ingest(a="1,a\n2,a", b="3,b", c="x,c", d="5,d") == {
        "loaded": 3,
        "refused": 1,
    }
    with fail_before_publish("leads_files"), pytest.raises(Stopped):
        write_and_ingest(a="1,new", b="spoilt,b", c="4,mended", d="")
    assert write_and_ingest() == {"loaded": 3, "refused": 1}
    assert read_stored_leads(warehouse) == [
        (1, "new", "a.csv"),
        (3, "b", "b.csv"),
        (4, "mended", "c.csv"),
    ]
    assert collect_sorted_rows(warehouse.table("leads_rejects").read(), "record") == [
        ("spoilt,b",)
    ]
    (inbox / "b.csv").unlink()
    assert write_and_ingest() == {"loaded": 0, "refused": 0}


def test_command_accepts_custom_delimiter(warehouse, inbox, capsys):
    (inbox / "a.csv").write_text("note;id\n1,5 kg;1\n")
    options = ["--folder", str(inbox), "--schema", SCHEMA, "--delimiter", ";"]
    main(["ingest-csv", "leads", "--warehouse", warehouse.path, *options])
    assert "files loaded: 1, refused: 0" in capsys.readouterr().out
    assert read_stored_leads(warehouse) == [(1, "1,5 kg", "a.csv")]


@pytest.mark.parametrize("schema, share", [("Object_Key string", 0), (SCHEMA, 2)])
def test_rejects_invalid_settings(warehouse, inbox, schema, share):
    with pytest.raises(ValueError):
        ingest_csv(warehouse, "leads", str(inbox), schema, share)
