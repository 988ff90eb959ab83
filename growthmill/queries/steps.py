"""Queries that expose intermediate job results, for tracing report metrics to their inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, when

from growthmill.functions.bgbb import PATTERN_COLUMNS, Model
from growthmill.operators import (
    audit,
    backtest,
    customers,
    joins,
    mart,
    orders,
    periods,
    profiles,
    scoring,
    spend,
    touches,
)
from growthmill.operators.frames import empty_as_null, money_as_double
from growthmill.plans import lifetime, marketing
from growthmill.queries.audit import run_history
from growthmill.queries.settings import FIRST_COHORT, PUBLISHED_PARAMS
from growthmill.queries.touches import read_clickstream
from growthmill.sources.inputs import scan_table, scan_tables
from growthmill.sources.tables import Warehouse


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "app_orders")


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchases(_read_orders(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> periods.Split:
    return lifetime.split_orders(_read_orders(spark, data_dir), FIRST_COHORT)


def _read_snapshot_and_sent(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = scan_tables(spark, data_dir, "profile_snapshot", "profile_sent")
    return [empty_as_null(table) for table in tables]


def label_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of the combined spend table, rounded to cents, with source and channel."""
    ad_spend, mapping = scan_tables(spark, data_dir, "ad_spend", "source_mapping")
    return money_as_double(spend.label_spend(ad_spend, mapping))


def spend_by_month_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend by month and source, including rows excluded from the mart."""
    labelled = spend.label_spend(
        *scan_tables(spark, data_dir, "ad_spend", "source_mapping")
    )
    return money_as_double(spend.spend_by_month_source(labelled))


def registrations_by_month_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by month and recorded source, including rows excluded from the mart."""
    return mart.registrations_by_month_source(scan_table(spark, data_dir, "app_users"))


def orders_by_month_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new, repeat and failed orders by month and source, without the mart's filters."""
    attributed = orders.attribute_orders(
        *scan_tables(spark, data_dir, "app_orders", "app_users")
    )
    return money_as_double(mart.orders_by_month_source(attributed))


def flag_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag first orders by comparing each order's timestamp to the user's first received order."""
    return orders.flag_first_order(_read_orders(spark, data_dir)).select(
        "order_id", "user_id", "submitted_at_utc", "first_order_at", "is_first_order"
    )


def filter_utm_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw events to campaign hits."""
    return touches.filter_utm_hits(scan_table(spark, data_dir, "web_events"))


def incremental_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events an incremental run would reprocess immediately after a full rebuild."""
    events, stitching = read_clickstream(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    marketing.rebuild_touches(warehouse, events, stitching)
    cutoff = marketing.lookback_cutoff(warehouse.table(marketing.TOUCH_TABLE))
    return marketing.incremental_lookback(events, cutoff)


def successful_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the lifetime value model counts as purchases."""
    return money_as_double(
        customers.purchases(_read_orders(spark, data_dir), "order_id")
    )


def customer_period_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchase amounts per customer and active month."""
    return money_as_double(
        customers.customer_period_activity(_load_purchases(spark, data_dir))
    )


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cohort by month of first purchase."""
    return customers.assign_cohorts(_load_purchases(spark, data_dir))


def period_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period number and holdout split role of each month with purchases."""
    purchases = _load_purchases(spark, data_dir)
    index = periods.period_index(purchases)
    split = periods.split_periods(index, FIRST_COHORT)
    role = when(split.training.covers("month"), "training")
    role = role.when(split.test.covers("month"), "test").otherwise("unused")
    return purchases.groupBy("month").agg(
        index.number("month").alias("period"),
        role.alias("role"),
        count("*").alias("n_purchases"),
    )


def recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer frequency, recency and age over months with a purchase by any customer."""
    return lifetime.summarise_customers(_read_orders(spark, data_dir)).select(
        "user_id", *customers.FEATURE_COLUMNS
    )


def attach_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test set by joining each training customer's features to their holdout months."""
    purchases = _load_purchases(spark, data_dir)
    split = _split(spark, data_dir)
    test_activity = customers.customer_period_activity(
        purchases.filter(split.test.covers("month"))
    )
    training = customers.holdout_split(purchases, split)
    return money_as_double(customers.attach_customer_features(test_activity, training))


def holdout_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active months and revenue in the holdout period by training pattern."""
    training = lifetime.training_customers(_read_orders(spark, data_dir), FIRST_COHORT)
    return money_as_double(backtest.holdout_activity(training))


def holdout_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue from training customers for each holdout month."""
    purchases = _load_purchases(spark, data_dir)
    split = _split(spark, data_dir)
    training = customers.holdout_split(purchases, split)
    return money_as_double(backtest.holdout_revenue(purchases, training, split))


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's probability of purchasing in the next period."""
    features = lifetime.summarise_customers(_read_orders(spark, data_dir)).select(
        "user_id", *PATTERN_COLUMNS
    )
    purchase_probability = Model(PUBLISHED_PARAMS).expected_transactions(lit(1))
    return scoring.attach_scores(features, {"p_buys_next": purchase_probability})


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose profiles need to be synced, with the reason."""
    return profiles.snapshot_diff(*_read_snapshot_and_sent(spark, data_dir)).select(
        "user_id", "reason"
    )


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-sent profiles that the next sync will overwrite."""
    last_sent = scan_table(spark, data_dir, "profile_sent")
    return joins.semi_join_keys(last_sent, snapshot_diff(spark, data_dir), "user_id")


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshot into the last-sent profiles, retaining users absent from the snapshot."""
    snapshot, last_sent = scan_tables(
        spark, data_dir, "profile_snapshot", "profile_sent"
    )
    return joins.upsert_by_key(last_sent, snapshot, "user_id")


def resolve_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run used in the audit tables for each job."""
    return audit.resolve_run(scan_table(spark, data_dir, "job_runs"))


def attach_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest usable models response with the run's job, URL and start time."""
    runs, responses = run_history(spark, data_dir)
    latest_responses = audit.latest_usable_responses(responses, "models").drop(
        "elements"
    )
    return audit.add_run_metadata(latest_responses, runs)


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the data tests in each run's latest usable response, including unknown runs."""
    latest_responses = audit.latest_usable_responses(
        scan_table(spark, data_dir, "run_responses"), "tests"
    )
    return audit.flatten_responses(latest_responses, "tests")
