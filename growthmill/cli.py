"""Run jobs and built-in queries from the command line."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from growthmill.functions.bgbb import Params
from growthmill.operators.data_tests import DataTest
from growthmill.operators.delivery import DeliveryPolicy
from growthmill.operators.feed import FEED_FIELDS, FEED_PREFIX
from growthmill.operators.mart import performance_by_source
from growthmill.operators.orders import first_order_times
from growthmill.operators.periods import HOLDOUT_PERIODS
from growthmill.operators.scoring import DISCOUNT_RATE
from growthmill.operators.spend import label_spend
from growthmill.plans import audit, data_tests, ingest, lifetime, marketing, sync
from growthmill.plans.csv_ingest import ingest_csv
from growthmill.plans.named_build import Sources, Targets, build_warehouse
from growthmill.queries.catalog import QUERIES
from growthmill.queries.marketing import mart_inputs
from growthmill.queries.settings import FIRST_COHORT, MART_START
from growthmill.runtime import build_session
from growthmill.sources import files
from growthmill.sources.feed import FeedFolder
from growthmill.sources.inputs import scan_table, scan_tables, stream_table
from growthmill.sources.spend import read_spend_tables
from growthmill.sources.staging import load_staged_csv
from growthmill.sources.tables import Warehouse
from growthmill.sources.transports import HttpTransport, Outbox
from growthmill.streaming.audit import stream_audit_history
from growthmill.streaming.feed import (
    publish_file_notifications,
    read_file_notifications,
    stream_event_feed,
    watch_feed,
)
from growthmill.streaming.lifetime import stream_lifetime_value
from growthmill.streaming.mart import stream_performance_by_source
from growthmill.streaming.touches import (
    LIVE_TOUCH_TABLE,
    flush_touches,
    get_skipped_event_counts,
    stream_touches,
)

_DATA_HELP = "folder of the input tables, or catalog:SCHEMA for named tables"


def _utc_today() -> date:
    return datetime.now(UTC).date()


def _run_marketing(warehouse: Warehouse, args: Namespace) -> None:
    """Purge soft deletes, then rebuild combined ad spend, touches and the performance mart."""
    overrides = args.spend and {
        "ad_spend": read_spend_tables(warehouse.spark, args.spend)
    }
    if args.refresh:
        report_df = marketing.refresh_run(
            warehouse, args.data, args.start, args.as_of, overrides
        )
        print(f"cells restated: {report_df.filter('is_restated').count()}")
    else:
        marketing.production_run(
            warehouse, args.data, args.start, args.as_of, given=overrides
        )


def _test(warehouse: Warehouse, args: Namespace) -> None:
    """Run data tests on the input tables and store the failing rows."""
    tests = data_tests.SOURCE_TESTS
    if args.tests:
        tests = [DataTest(**entry) for entry in json.loads(args.tests.read_text())]
    read_table = partial(scan_table, warehouse.spark, args.data)
    results_df = data_tests.run_data_tests(warehouse, read_table, tests)
    results_df.show(len(tests), truncate=False)
    if args.strict and (n_failed := results_df.filter("state != 'pass'").count()):
        raise ValueError(f"{n_failed} of {len(tests)} data tests did not pass")


def _run_build(spark: SparkSession, args: Namespace) -> None:
    sources = Sources.in_schema(spark, args.sources)
    targets = Targets.in_schema(args.targets)
    totals_df = build_warehouse(
        spark, sources, targets, args.start, args.as_of, Params(*args.params)
    )
    totals_df.groupBy("model").sum("n_rows", "amount").orderBy("model").show(
        truncate=False
    )


def _run_touches(warehouse: Warehouse, args: Namespace) -> None:
    """Update the campaign touch table."""
    job = marketing.rebuild_touches if args.full_refresh else marketing.update_touches
    job(
        warehouse,
        *scan_tables(warehouse.spark, args.data, "web_events", "visitor_stitching"),
    )


def _run_lifetime_value(warehouse: Warehouse, args: Namespace) -> None:
    """Fit the lifetime value model and score the training customers."""
    orders = scan_table(warehouse.spark, args.data, "app_orders")
    params = args.params and Params(*args.params)
    lifetime.lifetime_value(
        warehouse, orders, args.first_cohort, args.holdout, args.rate, params
    )
    print(lifetime.read_params(warehouse) or "there are no training customers")


def _run_forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Fit the model and value multipliers, then backtest the revenue forecast."""
    orders = scan_table(warehouse.spark, args.data, "app_orders")
    lifetime.learnt_value_forecast(
        warehouse, orders, args.first_cohort, args.holdout, args.rate
    )
    warehouse.table(lifetime.MONTHLY_FORECAST_TABLE).read().orderBy("horizon").show()


def _load_params(warehouse: Warehouse) -> Params:
    params = lifetime.read_params(warehouse)
    if params is None:
        raise ValueError("no parameters are stored yet; run lifetime-value first")
    return params


def _run_score(warehouse: Warehouse, args: Namespace) -> None:
    """Score every customer's full history with the stored parameters."""
    orders = scan_table(warehouse.spark, args.data, "app_orders")
    multipliers = (
        warehouse.table(lifetime.MULTIPLIER_TABLE).read()
        if args.learnt_values
        else None
    )
    lifetime.score_customers(
        warehouse, orders, _load_params(warehouse), args.rate, multipliers
    )


def _parse_field_mapping(args: Namespace) -> dict[str, str]:
    base_fields = {
        name: column
        for name, column in FEED_FIELDS.items()
        if name not in args.drop_field
    }
    extra_fields = (entry.partition("=") for entry in args.field)
    return base_fields | {name: column or name for name, _, column in extra_fields}


def _run_ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Load feed files not yet recorded in the ingestion ledger."""
    feed = FeedFolder(warehouse.spark, args.feed)
    _print_file_counts(
        warehouse, ingest.ingest_events(warehouse, feed, _parse_field_mapping(args))
    )


def _run_feed(warehouse: Warehouse, args: Namespace) -> None:
    """Stage feed files as CSV and load them incrementally, starting after the last loaded file."""
    feed = FeedFolder(warehouse.spark, args.feed)
    staging = ingest.StagingConfig(args.stage, args.prefix)
    n_loaded = ingest.scheduled_run(
        warehouse, feed, _parse_field_mapping(args), staging, args.sweep
    )
    _print_file_counts(warehouse, n_loaded)


def _print_file_counts(warehouse: Warehouse, n_loaded: int) -> None:
    print(
        f"files loaded: {n_loaded}, damaged: {ingest.read_corrupt_files(warehouse).count()}"
    )


def _run_load_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a table with the CSV files under a directory, using each file's own header."""
    staged_df = load_staged_csv(
        warehouse.spark, args.folder, args.schema, verify=args.verify
    )
    print(f"rows loaded: {warehouse.table(args.table).replace(staged_df).count()}")


def _run_ingest_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Load new and changed CSV files into a table, quarantining invalid records and files."""
    file_counts = ingest_csv(
        warehouse,
        args.table,
        args.folder,
        args.schema,
        args.max_bad_share,
        args.delimiter,
    )
    print(f"files loaded: {file_counts['loaded']}, refused: {file_counts['refused']}")


def _build_receiver(spark: SparkSession, args: Namespace) -> sync.Receiver:
    if args.token_file is None:
        raise ValueError("sending profiles needs --token-file")
    transport = (
        HttpTransport(args.url)
        if args.url
        else Outbox(files.qualify_path(spark, args.outbox))
    )
    token = args.token_file.read_text().strip()
    return sync.Receiver(transport, token, DeliveryPolicy(senders=args.senders))


def _report_sync_result(result: sync.SyncResult) -> None:
    print(f"{result.outcome}: {result.n_due} profiles due, {result.n_batches} batches")
    result.raise_on_failure()


def _seed_and_read_snapshot(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.last_sent:
        sync.seed_state(warehouse, args.last_sent)
    return scan_table(warehouse.spark, args.data, "profile_snapshot")


def _run_sync_profiles(warehouse: Warehouse, args: Namespace) -> None:
    """Send new and changed profiles from a snapshot and persist the sync state."""
    snapshot = _seed_and_read_snapshot(warehouse, args)
    if args.dry_run:
        sync.dry_run(warehouse, snapshot, args.update_all).groupBy(
            "action"
        ).count().show()
    else:
        receiver = _build_receiver(warehouse.spark, args)
        _report_sync_result(
            sync.sync_profiles(warehouse, snapshot, receiver, args.update_all)
        )


def _run_profiles(warehouse: Warehouse, args: Namespace) -> None:
    """Build user profiles with the stored parameters and sync the changed profiles."""
    receiver = _build_receiver(warehouse.spark, args)
    params = _load_params(warehouse)
    snapshot = _seed_and_read_snapshot(warehouse, args)
    spend, users, orders, mapping = mart_inputs(warehouse.spark, args.data)
    first_orders = first_order_times(orders)
    mart = performance_by_source(
        spend, users, orders, mapping, args.start, args.as_of, first_orders
    )
    sync.build_user_profiles(
        warehouse, users, orders, mart, snapshot, params, first_orders
    )
    _report_sync_result(
        sync.sync_built_profiles(
            warehouse, receiver, datetime.now(UTC), args.update_all
        )
    )


def _run_audit(warehouse: Warehouse, args: Namespace) -> None:
    """Load the audit tables for models, data tests and source freshness."""
    now = datetime.now(UTC)
    if args.history:
        runs, responses = scan_tables(
            warehouse.spark, args.data, "job_runs", "run_responses"
        )
        for kind in audit.AUDIT_LAYOUTS:
            audit.load_audit_history(warehouse, runs, responses, kind, now)
        return
    overrides = {
        kind: getattr(args, f"{kind}_table") for kind in audit.DASHBOARD_TABLES
    }
    is_inspection = args.job_id is not None or args.run_id is not None
    targets = audit.INSPECTION_TABLES if is_inspection else audit.DASHBOARD_TABLES
    targets = targets | {kind: name for kind, name in overrides.items() if name}
    audit.monitoring_run(warehouse, args.data, now, targets, args.job_id, args.run_id)


def _run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in the inbox directory."""
    spark = warehouse.spark
    read_static = partial(scan_table, spark, args.data)
    read_stream = partial(stream_table, spark, args.inbox)
    match args.job:
        case "feed":
            feed = FeedFolder(spark, args.inbox)
            if args.every:
                watch_feed(warehouse, feed).trigger(processingTime=args.every).start()
            else:
                publish_file_notifications(warehouse, feed)
            writer = stream_event_feed(
                warehouse,
                read_file_notifications(warehouse),
                _parse_field_mapping(args),
            )
        case "touches":
            writer = stream_touches(
                warehouse, read_stream("web_events"), read_static("visitor_stitching")
            )
        case "scores":
            orders = read_stream("app_orders")
            params = _load_params(warehouse)
            writer = stream_lifetime_value(
                warehouse, orders, params, skip_deleted=args.skip_deleted
            )
        case "mart":
            writer = stream_performance_by_source(
                warehouse,
                spend=lambda: label_spend(
                    read_static("ad_spend"), read_static("source_mapping")
                ),
                users=partial(read_static, "app_users"),
                orders=read_stream("app_orders"),
                mapping=partial(read_static, "source_mapping"),
                start=args.start,
                as_of=args.as_of or _utc_today,
            )
        case kind:
            runs = read_static("job_runs")
            responses = read_stream("run_responses")
            writer = stream_audit_history(warehouse, runs, responses, kind)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    query = writer.trigger(**trigger).start()
    if args.every:
        spark.streams.awaitAnyTermination()
    query.awaitTermination()
    if args.job == "touches":
        print(f"left out: {dict(get_skipped_event_counts(query))}")
        if args.flush and warehouse.table(LIVE_TOUCH_TABLE).version():
            flush_touches(warehouse)


def _run_show(warehouse: Warehouse, args: Namespace) -> None:
    """Show the first rows of a published table."""
    warehouse.table(args.table).read().show()


def _run_compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a table's appended data and list its unreferenced directories."""
    table = warehouse.table(args.table)
    table.compact()
    print(*table.unused_paths(), sep="\n")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="growthmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_job(
        name: str, handler: Callable, reads_inputs: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--warehouse", required=True, help="folder of the published tables"
        )
        if reads_inputs:
            command.add_argument("--data", required=True, help=_DATA_HELP)
        return command

    def add_mart_date_args(command: ArgumentParser, as_of: date | None) -> None:
        command.add_argument("--start", type=date.fromisoformat, default=MART_START)
        command.add_argument("--as-of", type=date.fromisoformat, default=as_of)

    def add_rate_arg(command: ArgumentParser) -> None:
        command.add_argument(
            "--rate", type=float, default=DISCOUNT_RATE, help="discount a period"
        )

    def add_backtest_args(command: ArgumentParser) -> None:
        command.add_argument(
            "--first-cohort", type=date.fromisoformat, default=FIRST_COHORT
        )
        command.add_argument(
            "--holdout",
            type=int,
            default=HOLDOUT_PERIODS,
            help="number of test periods",
        )
        add_rate_arg(command)

    def add_field_args(command: ArgumentParser) -> None:
        add_repeatable_arg = partial(command.add_argument, action="append", default=[])
        add_repeatable_arg(
            "--field", metavar="FIELD=COLUMN[:TYPE]", help="also keep this feed field"
        )
        add_repeatable_arg(
            "--drop-field", metavar="FIELD", help="no longer keep this feed field"
        )

    def add_receiver_args(command: ArgumentParser, allow_dry_run: bool) -> None:
        target_group = command.add_mutually_exclusive_group(required=True)
        target_group.add_argument("--url", help="where to post the batches")
        target_group.add_argument(
            "--outbox", help="folder to save the batches in instead"
        )
        if allow_dry_run:
            target_group.add_argument(
                "--dry-run", action="store_true", help="preview the next state"
            )
        command.add_argument(
            "--token-file", type=Path, help="file that holds the project token"
        )
        command.add_argument(
            "--update-all", action="store_true", help="send every profile"
        )
        command.add_argument(
            "--last-sent", help="export to start from if no state is stored"
        )
        command.add_argument(
            "--senders",
            type=int,
            default=DeliveryPolicy.senders,
            help="most requests at once",
        )

    command = add_job("marketing", _run_marketing)
    add_mart_date_args(command, _utc_today())
    command.add_argument("--spend", help="folder with a spend table per source")
    command.add_argument(
        "--refresh", action="store_true", help="report changes to the last run"
    )

    add_job("touches", _run_touches).add_argument("--full-refresh", action="store_true")

    command = add_job("lifetime-value", _run_lifetime_value)
    add_backtest_args(command)
    command.add_argument(
        "--params", type=float, nargs=4, help="use these instead of fitting"
    )

    add_backtest_args(add_job("forecast", _run_forecast))

    command = add_job("score", _run_score)
    command.add_argument(
        "--learnt-values", action="store_true", help="use forecast's multipliers"
    )
    add_rate_arg(command)

    command = add_job("ingest", _run_ingest, reads_inputs=False)
    command.add_argument(
        "--feed", required=True, help="folder of the gzip JSON-lines files"
    )
    add_field_args(command)

    command = add_job("feed", _run_feed, reads_inputs=False)
    command.add_argument(
        "--feed", required=True, help="folder of the gzip JSON-lines files"
    )
    command.add_argument("--stage", help="folder in which to keep the staged CSV files")
    command.add_argument(
        "--prefix", default=FEED_PREFIX, help="left out of the staged names"
    )
    command.add_argument(
        "--sweep", action="store_true", help="also load late and mended files"
    )
    add_field_args(command)

    def add_csv_job(name: str, handler: Callable) -> ArgumentParser:
        command = add_job(name, handler, reads_inputs=False)
        command.add_argument("table")
        command.add_argument("--folder", required=True, help="folder of the CSV files")
        command.add_argument(
            "--schema", required=True, help="such as 'id bigint, name string'"
        )
        return command

    command = add_csv_job("load-csv", _run_load_csv)
    command.add_argument(
        "--verify", action="store_true", help="require a whole staging"
    )
    command = add_csv_job("ingest-csv", _run_ingest_csv)
    command.add_argument(
        "--max-bad-share", type=float, default=0.0, help="of a file's records"
    )
    command.add_argument("--delimiter", default=",")

    command = add_job("test", _test)
    command.add_argument("--tests", type=Path, help="JSON list of tests to run instead")
    command.add_argument(
        "--strict", action="store_true", help="fail unless every test passes"
    )

    command = subparsers.add_parser(
        "build", help="Build the models from and into named tables."
    )
    command.add_argument("--sources", required=True, help="schema of the source tables")
    command.add_argument(
        "--targets", required=True, help="schema to publish the models in"
    )
    command.add_argument(
        "--params", required=True, type=float, nargs=4, help="of the BG/BB model"
    )
    add_mart_date_args(command, _utc_today())

    add_receiver_args(add_job("sync-profiles", _run_sync_profiles), allow_dry_run=True)

    command = add_job("profiles", _run_profiles)
    add_receiver_args(command, allow_dry_run=False)
    add_mart_date_args(command, _utc_today())

    command = add_job("audit", _run_audit)
    for kind in audit.DASHBOARD_TABLES:
        command.add_argument(f"--{kind}-table", help=f"another table for the {kind}")
    scope_group = command.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--job-id", type=int, help="only this job's latest scheduled run"
    )
    scope_group.add_argument("--run-id", type=int, help="only this run")
    scope_group.add_argument("--history", action="store_true", help="all runs")

    command = add_job("stream", _run_stream, reads_inputs=False)
    command.add_argument(
        "job", choices=["feed", "touches", "scores", "mart", *audit.AUDIT_LAYOUTS]
    )
    command.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    command.add_argument(
        "--data", default=".", help="folder of the job's other input tables"
    )
    command.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    command.add_argument(
        "--flush", action="store_true", help="then emit the pending touches"
    )
    command.add_argument(
        "--skip-deleted", action="store_true", help="score no deleted order"
    )
    add_mart_date_args(command, None)
    add_field_args(command)

    add_job("compact", _run_compact, reads_inputs=False).add_argument("table")
    add_job("show", _run_show, reads_inputs=False).add_argument("table")

    command = subparsers.add_parser("query", help="Run a ready-made query.")
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument("--data", required=True, help=_DATA_HELP)
    command.add_argument("--output", help="new folder for the result, as Parquet")

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with a message and status 1 on invalid input or delivery failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("growthmill").setLevel(logging.INFO)
    try:
        if args.command == "list":
            for name, query in QUERIES.items():
                print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        elif args.command == "query":
            _run_query(build_session(), args)
        elif args.command == "build":
            _run_build(build_session(), args)
        else:
            args.run(Warehouse(build_session(), args.warehouse), args)
    except (
        AnalysisException,
        ValueError,
        FileNotFoundError,
        sync.DeliveryError,
    ) as exc:
        raise SystemExit(f"growthmill: {exc}") from exc
