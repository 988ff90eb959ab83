"""Tests for recursive file listing on the executors."""

from urllib.parse import unquote

import pytest
from pyspark.sql.functions import input_file_name

from growthmill.sources.folders import list_files_recursive
from tests.support import collect_sorted_rows, tasks_hold_at_most

KEYS = [f"2022/{day:02d}/{hour}/é.gz" for day in range(1, 31) for hour in (0, 1)]
KEYS += ["2022/20.gz", "2022/20-a/b.gz", "2022/200/b.gz", "top.gz"]


@pytest.fixture
def tree(tmp_path):
    for key in [*KEYS, "_temporary/a.gz", "2022/.a.gz.crc"]:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(b"x" * len(key))
    return tmp_path


def test_lists_wide_directory_tree_in_parallel(spark, tree):
    listing_df = list_files_recursive(spark, str(tree))
    expected = sorted((key, len(key), f"file:{tree}/{key}") for key in KEYS)
    assert (
        collect_sorted_rows(listing_df, "object_key", "file_bytes", "uri") == expected
    )
    assert listing_df.select(input_file_name()).distinct().count() > 2


def test_lists_flat_directory_with_bounded_task_memory(spark, tmp_path):
    keys = [f"{number:0200d}.gz" for number in range(50_000)]
    for key in keys:
        (tmp_path / key).touch()
    with tasks_hold_at_most(spark, megabytes=16):
        listing_df = list_files_recursive(spark, str(tmp_path))
    assert collect_sorted_rows(listing_df, "object_key") == [(key,) for key in keys]


@pytest.mark.parametrize("cursor", ["2022/20/0/é.gz", "2022/20-b", "u"])
def test_prunes_directories_before_cursor(spark, tree, cursor):
    def fail_on_pruned_path(path):
        assert not (path.startswith(("2022/0", "2022/1")) and path.count("/") > 2), path
        return path

    listing_df = list_files_recursive(spark, str(tree), cursor, fail_on_pruned_path)
    assert collect_sorted_rows(listing_df, "object_key") == sorted(
        (key,) for key in KEYS if key > cursor
    )


def test_handles_globs_escaped_keys_and_missing_directories(spark, tree):
    (tree / "2022/30/10%3A00.gz").touch()
    keys = collect_sorted_rows(
        list_files_recursive(spark, f"{tree}/*/3*", "1/é.gz", unquote), "object_key"
    )
    assert keys == [("10:00.gz",)]
    assert list_files_recursive(spark, f"{tree}/1999*").isEmpty()
    with pytest.raises(FileNotFoundError):
        list_files_recursive(spark, f"{tree}/1999")
