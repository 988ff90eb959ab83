"""Tests for the command-line interface."""

import pytest

from growthmill.cli import main
from tests.support import make_event_line, write_feed_file


@pytest.fixture
def run(warehouse, odd_dir, capsys):
    def run_job(name, *options):
        main(
            [name, "--warehouse", warehouse.path, "--data", odd_dir, *map(str, options)]
        )
        return capsys.readouterr().out

    return run_job


def test_lists_queries_and_saves_query_output(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "\ncac_payback: How many months" in capsys.readouterr().out
    main(
        ["query", "last_loaded_file", "--data", odd_dir, "--output", f"{tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1


def test_marketing_then_touches(run, warehouse):
    run("marketing", "--start", "2020-01-01", "--as-of", "2020-03-15")
    run("touches")
    assert warehouse.table("performance_by_source").read().count() == 2 * 4
    assert warehouse.table("utm_touches").version() == 2


def test_scoring_uses_stored_parameters(run, warehouse):
    with pytest.raises(SystemExit, match="run lifetime-value first"):
        run("score")
    assert "gamma=3.0" in run("lifetime-value", "--params", 1, 2, 3, 4)
    run("score")
    assert not warehouse.table("customer_scores").read().isEmpty()


def test_ingest_then_show(warehouse, tmp_path, capsys):
    write_feed_file(tmp_path / "feed/a.gz", make_event_line("first", total=2.5))
    field_args = ["--field", "total=cart_total:double", "--drop-field", "pagepath"]
    main(
        [
            "ingest",
            "--warehouse",
            warehouse.path,
            "--feed",
            f"{tmp_path}/feed",
            *field_args,
        ]
    )
    main(["show", "--warehouse", warehouse.path, "feed_events"])
    output = capsys.readouterr().out
    assert "files loaded: 1" in output and "first" in output
    assert "cart_total" in output and "page_path" not in output


def test_staged_feed_files_can_be_reloaded(warehouse, tmp_path, capsys):
    write_feed_file(tmp_path / "feed/a.gz", make_event_line("1"), make_event_line("2"))
    # Simulate a corrupt gzip file.
    (tmp_path / "feed/b.gz").write_text("unavailable")
    warehouse_args = ["--warehouse", warehouse.path]
    staging_dir = f"{tmp_path}/stage"
    main(
        ["feed", *warehouse_args, "--feed", f"{tmp_path}/feed", "--stage", staging_dir]
    )
    main(
        [
            "load-csv",
            *warehouse_args,
            "ids",
            "--folder",
            staging_dir,
            "--schema",
            "event_id int",
        ]
    )
    assert "files loaded: 1, damaged: 1\nrows loaded: 2" in capsys.readouterr().out


def test_sync_profiles_dry_run_then_send(run, tmp_path):
    token_file = tmp_path / "token"
    token_file.write_text("made-up\n")
    assert "new|  110" in run("sync-profiles", "--dry-run")
    output = run(
        "sync-profiles", "--outbox", tmp_path / "out box", "--token-file", token_file
    )
    assert (
        "sent: 110 profiles" in output
        and len(list(tmp_path.glob("out box/*.json"))) == 1
    )


def test_profiles_are_built_and_sent_once(run, tmp_path):
    token_file = tmp_path / "token"
    token_file.write_text("made-up\n")
    options = (
        "--outbox",
        tmp_path / "outbox",
        "--token-file",
        token_file,
        "--senders",
        2,
    )
    assert "rev_actual_cuml" in run("forecast")
    assert "sent: 150 profiles" in run("profiles", *options)
    assert "nothing_to_send" in run("profiles", *options)


def test_single_run_audit_does_not_modify_dashboard_tables(run, warehouse):
    run("audit")
    run("audit", "--run-id", 3, "--tests-table", "chosen")
    tables = [
        "audit_models",
        "audit_tests",
        "source_freshness",
        "inspected_models",
        "chosen",
    ]
    assert [warehouse.table(name).version() for name in tables] == [1] * 5


def test_audit_populates_history_tables(run, warehouse):
    run("audit", "--history")
    assert not warehouse.table("audit_models_history").read().isEmpty()
    assert not warehouse.table("audit_tests_history").read().isEmpty()


@pytest.mark.parametrize(
    "job, source, table",
    [
        ("mart", "app_orders", "performance_by_source"),
        ("models", "run_responses", "audit_models_history"),
    ],
)
def test_stream_processes_available_data_and_terminates(
    run, warehouse, odd_dir, job, source, table
):
    run("stream", job, "--inbox", f"{odd_dir}/{source}*")
    assert not warehouse.table(table).read().isEmpty()
