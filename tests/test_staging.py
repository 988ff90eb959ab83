"""Tests for staging CSV files and for loading staged and external files by header."""

import csv
import gzip
from random import Random

import pytest
from pyspark.sql.functions import col

from growthmill.operators.feed import (
    FEED_PREFIX,
    feed_file_report,
    inspect_feed_lines,
    unique_staged_name,
)
from growthmill.plans.ingest import StagingConfig, stage_and_load
from growthmill.sources.inputs import scan_table
from growthmill.sources.staging import load_staged_csv, stage_csv, read_staging_manifest
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import at, create_df, get_physical_plan, collect_sorted_rows

LAYOUT_SCHEMA = "file int, staged_name string, column_list string, n_rows int"


def test_each_feed_file_is_staged_with_its_name_and_columns(
    spark, warehouse, data_dir, tmp_path
):
    lines = scan_table(spark, data_dir, "feed_lines")
    stage_and_load(warehouse, lines, staging=StagingConfig(f"{tmp_path}/stage"))
    (run_dir,) = (tmp_path / "stage").iterdir()
    headers = {
        path.name: path.read_text().partition("\n")[0] for path in run_dir.glob("*.csv")
    }
    assert {path.name for path in run_dir.iterdir()} == {*headers, "_manifest"}
    report = feed_file_report(inspect_feed_lines(lines)).filter("n_good > 0")
    assert len(set(headers.values())) > 1
    assert headers == {
        key.removeprefix(FEED_PREFIX).replace(".gz", ".csv"): column_list
        for key, column_list in collect_sorted_rows(report, "object_key", "column_list")
    }


def test_large_file_is_split_into_parts_and_strings_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, "\ufeffmark", "nul\x00", '""', '","']
    input_rows = [(1, row_id, text) for row_id, text in enumerate(texts)] + [
        (2, 0, "left out")
    ]
    input_df = create_df(spark, "file int, id int, text string", input_rows)
    names = ["a [1]/b+c%20.csv", "small.csv"]
    layouts = create_df(
        spark,
        LAYOUT_SCHEMA,
        [(1, names[0], "id,text", len(texts)), (2, names[1], "id", 1)],
    )
    assert (
        stage_csv(input_df, layouts, str(tmp_path), "file", "id", rows_per_part=10) == 4
    )
    parts = sorted(path.name for path in (tmp_path / "a [1]").iterdir())
    assert parts == [f"b+c%20~part-{part_index}.csv" for part_index in range(3)]
    loaded = load_staged_csv(
        spark, str(tmp_path), "id int, text string", name_column="name"
    )
    expected = [(row_id, text or None, names[0]) for row_id, text in enumerate(texts)]
    assert set(collect_sorted_rows(loaded)) == {
        *expected,
        (0, None, names[1]),
    } and loaded.count() == len(input_rows)
    with pytest.raises(FileExistsError):
        stage_csv(input_df, layouts, str(tmp_path), "file", "id")


def test_manifest_verification_requires_complete_staging(spark, tmp_path):
    def load_and_verify():
        return load_staged_csv(spark, str(tmp_path), "id int", verify=True)

    with pytest.raises(FileNotFoundError, match="no staging has finished"):
        load_and_verify()
    input_df = create_df(spark, "file int, id int", [(n % 3, n) for n in range(7)])
    layouts = create_df(
        spark, LAYOUT_SCHEMA, [(n, f"{n}.csv", "id", 3) for n in range(3)]
    )
    stage_csv(input_df, layouts, str(tmp_path), "file", "id")
    manifest = sorted(collect_sorted_rows(read_staging_manifest(spark, str(tmp_path))))
    assert manifest == [("0.csv", 15, 3), ("1.csv", 11, 2), ("2.csv", 11, 2)]
    assert load_and_verify().count() == 7
    (tmp_path / "0.csv").write_text('id\n"0"\n')
    (tmp_path / "2.csv").rename(tmp_path / "stray.csv")
    with pytest.raises(ValueError, match=r"\['0.csv', '2.csv', 'stray.csv'\]"):
        load_and_verify()


@pytest.mark.parametrize("files_per_scan", [2, 100])
def test_external_csv_files_are_loaded_by_header(spark, tmp_path, files_per_scan):
    columns = [f"measure_{i}" for i in range(50)]
    rng = Random(0)
    expected = []
    layouts = [columns, columns[::-1], rng.sample(columns, 7)]
    for file_index in range(9):
        header, path = (
            layouts[file_index % 3],
            tmp_path / f"day={file_index // 4}" / f"{file_index}.csv",
        )
        path.parent.mkdir(exist_ok=True)
        row = {name: rng.randrange(1000) for name in header}
        opener_and_path = (gzip.open, f"{path}.gz") if file_index == 4 else (open, path)
        with opener_and_path[0](
            opener_and_path[1], "wt", newline="", encoding="utf-8-sig"
        ) as csv_file:
            writer = csv.DictWriter(
                csv_file, header, lineterminator="\r\n" if file_index % 3 else "\n"
            )
            writer.writeheader()
            writer.writerow(row)
        expected.append(tuple(map(row.get, columns)))
    (tmp_path / "empty.csv").touch()
    (tmp_path / "_SUCCESS").write_text("not a table")
    schema = ", ".join(f"{name} int" for name in columns)
    loaded = load_staged_csv(
        spark, str(tmp_path), schema, files_per_scan=files_per_scan
    )
    assert sorted(collect_sorted_rows(loaded), key=str) == sorted(expected, key=str)
    assert get_physical_plan(loaded).count("FileScan csv") == (
        3 if files_per_scan == 100 else 0
    )


def test_logs_unknown_columns_and_rejects_invalid_headers(spark, tmp_path, caplog):
    schema = "id int, seen timestamp_ntz"
    assert load_staged_csv(spark, str(tmp_path), schema).collect() == []
    (tmp_path / "a.csv").write_text('"Seen",note, ID\n2022-03-13 02:30:00.123,x,7')
    loaded = load_staged_csv(spark, str(tmp_path), schema)
    assert (
        collect_sorted_rows(loaded) == [(7, at("2022-03-13 02:30:00.123"))]
        and "'note'" in caplog.text
    )
    for header in ("id,id", "7,2022-03-13"):
        (tmp_path / "b.csv").write_text(f"{header}\n")
        with pytest.raises(ValueError, match="b.csv"):
            load_staged_csv(spark, str(tmp_path), schema)


def test_staged_names_are_unique_per_object_key(spark):
    keys = [
        "in/a.gz",
        "in/2022/03/a.gz",
        "a.gz",
        "in/a.csv",
        "in/a.csv/b.gz",
        "in/a~part-1.gz",
    ]
    keys += ["in/_a.gz", "in/10:00.gz", f"in/{'苔' * 80}.gz"]
    keys_df = create_df(spark, "key string", [(key,) for key in keys])
    names = dict(keys_df.select("key", unique_staged_name(col("key"), "in/")).collect())
    assert [names.pop(key) for key in keys[:2]] == ["a.csv", "2022/03/a.csv"]
    assert len(set(names.values())) == len(names)
    assert all(name.isascii() and not set(name) & set("/:_") for name in names.values())
