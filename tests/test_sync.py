"""Tests for profiles, payloads, delivery and sync. The token and URL are dummy values."""

import json
import math
import urllib.error
import urllib.request
from contextlib import nullcontext
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnotnull, lit, repeat

from growthmill.operators import payloads
from growthmill.operators.delivery import (
    DeliveryPolicy,
    deliver_batches,
    post_with_retries,
)
from growthmill.plans import sync
from growthmill.queries import profiles as queries
from growthmill.queries.profiles_sql import CHANGED_BY_VALUE, USER_PROFILE_VALUES
from growthmill.queries.settings import PUBLISHED_PARAMS
from growthmill.sources.delimited import write_snapshot
from growthmill.sources.inputs import scan_table
from growthmill.sources.transports import HttpTransport, Outbox
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    collect_sorted_rows,
    tasks_hold_at_most,
    unreadable,
)

PROFILE_SCHEMA = "user_id bigint, row_hash string, is_customer string"
SENT_PROFILES = [(1, "a", "t"), (2, "b", "f"), (4, "d", "t")]
CURRENT_PROFILES = [(1, "a", "f"), (2, "z", "t"), (3, "c", "f")]
NEXT_STATE = [(1, "a", "t"), (2, "z", "t"), (3, "c", "f"), (4, "d", "t")]


def make_receiver(transport):
    return sync.Receiver(
        transport, "made-up", DeliveryPolicy(sleep=lambda _: None), batch_size=1
    )


@pytest.fixture
def outbox(tmp_path):
    return Outbox(str(tmp_path / "outbox"))


@pytest.fixture
def state(spark, warehouse):
    table = sync.state_table(warehouse)
    table.replace(create_df(spark, PROFILE_SCHEMA, SENT_PROFILES))
    return table


@pytest.mark.parametrize(
    "answers, delivered, backoffs",
    [
        ([200], True, []),
        ([429, 503, 200], True, [1, 2]),
        ([None, 200], True, [1]),
        ([400], False, []),
        ([500, 204], False, [1]),
        ([500] * 6, False, [1, 2, 4, 8, 16]),
    ],
)
def test_retries(answers, delivered, backoffs):
    statuses, delays = iter(answers), []

    def transport(_body):
        if status := next(statuses):
            return status
        raise TimeoutError

    receipt = post_with_retries("[]", transport, DeliveryPolicy(sleep=delays.append))
    assert receipt == {
        "attempts": len(answers),
        "last_status": answers[-1],
        "delivered": delivered,
        "backoff_seconds": sum(backoffs),
        "waited_seconds": sum(delays),
    }
    assert all(
        1 <= delay - backoff <= 5
        for delay, backoff in zip(delays, backoffs, strict=True)
    )


def test_backoff_is_capped_at_one_minute():
    delays = []
    policy = DeliveryPolicy(max_attempts=9, jitter_seconds=(0, 0), sleep=delays.append)
    post_with_retries("[]", lambda _body: 429, policy)
    assert delays == [1, 2, 4, 8, 16, 32, 60, 60]


def test_sender_does_not_buffer_all_request_bodies(spark):
    def transport(body):
        return 200 if body == "aé🙂" * 100_000 else 400

    batches = spark.range(1, 81).select(
        col("id").alias("batch_no"),
        lit(7).alias("n_profiles"),
        repeat(lit("aé🙂"), 100_000).alias("body"),
    )
    with tasks_hold_at_most(spark, megabytes=32):
        receipts = collect_sorted_rows(
            deliver_batches(batches, transport, DeliveryPolicy(senders=1))
        )
    assert receipts == [(batch_no, 7, 1, 200, True, 0, 0) for batch_no in range(1, 81)]


@pytest.mark.parametrize("status", [200, 302, 429])
def test_http_transport_returns_status_code(monkeypatch, status):
    def fake_open(_opener, request, timeout):
        assert (request.method, request.data, timeout) == ("POST", '["é"]'.encode(), 60)
        assert request.get_header("Content-type") == "application/json"
        if status != 200:
            raise urllib.error.HTTPError(request.full_url, status, "", {}, None)
        return nullcontext(SimpleNamespace(status=status))

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", fake_open)
    assert HttpTransport("https://receiver.example/profiles")('["é"]') == status


@pytest.mark.parametrize("count", [0, 2000, 2001, 9000])
def test_batches_are_filled_in_user_id_order(spark, large_scale, count):
    users = spark.range(count).select((col("id") * 7919 % 9001).alias("user_id"))
    batches = payloads.batch_payloads(payloads.profile_payloads(users, "made-up"))
    sorted_ids = sorted(i * 7919 % 9001 for i in range(count))
    expected = [sorted_ids[start : start + 2000] for start in range(0, count, 2000)]
    for batch_no, (batch, ids) in enumerate(
        zip(collect_sorted_rows(batches), expected, strict=True), 1
    ):
        assert batch[:4] == (batch_no, len(ids), ids[0], ids[-1])
        assert [update["$distinct_id"] for update in json.loads(batch[4])] == ids


def test_payloads_include_all_properties_by_display_name(spark, tables):
    def to_payload_value(name, value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds")
        if value == "" or (isinstance(value, float) and not math.isfinite(value)):
            return None
        return (
            {"t": "true", "f": "false"}.get(value, value)
            if name == "is_customer"
            else value
        )

    display_names = payloads.DISPLAY_NAMES
    profiles = sorted(scan_table(spark, tables, "profile_snapshot").collect())
    results = sorted(queries.profile_payloads(spark, tables).collect())
    for profile, result in zip(profiles, results, strict=True):
        expected = {
            display_name: to_payload_value(name, profile[name])
            for name, display_name in display_names.items()
        }
        envelope = {"$token": "demo-token", "$distinct_id": profile.user_id, "$ip": "0"}
        assert json.loads(result.payload) == envelope | {"$set": expected}
        assert result[2:] == (
            expected["$name"],
            expected["Is Customer"],
            12,
            [*expected.values()].count(None),
        )

    bodies = [
        json.loads(row[-1])
        for row in collect_sorted_rows(queries.batch_payloads(spark, tables))
    ]
    assert [update for body in bodies for update in body] == [
        json.loads(r[1]) for r in results
    ]


def test_fingerprints_detect_exactly_the_changed_profiles(spark, tables):
    changes = queries.row_fingerprint(spark, tables).select("user_id", "is_changed")
    assert_matches_sql(changes, tables, CHANGED_BY_VALUE)


def test_build_user_profiles(spark, tables):
    profiles = queries.build_user_profiles(spark, tables)
    assert_matches_sql(profiles.drop("row_hash"), tables, USER_PROFILE_VALUES)
    hashes = profiles.filter(col("row_hash").rlike("^[0-9a-f]{32}$")).select("row_hash")
    assert hashes.distinct().count() == profiles.count()


@pytest.mark.parametrize("has_orders", [True, False])
def test_profiles_handle_null_user_ids_duplicates_and_incomplete_orders(
    spark, warehouse, has_orders
):
    january = at("2024-01-05")
    february = at("2024-02-05")
    users = create_df(
        spark,
        "app_users",
        [(user_id, january, "Search") for user_id in (None, 1, 2, 3, 3, 4)],
    )
    orders = [
        *[(1, 1, january, january, Decimal(20), "received", "success")] * 2,
        (2, 1, february, february, None, "received", "success"),
        (3, 2, None, january, Decimal(5), "failed", "success"),
        (4, 3, february, None, Decimal(7), "received", "success"),
        (5, None, january, january, Decimal(9), "received", "success"),
    ]
    costs = [(date(2024, 1, 1), "Search", 10.0), (date(2024, 2, 1), "Search", 30.0)]
    profiles = sync.build_user_profiles(
        warehouse,
        users,
        create_df(spark, "app_orders", orders if has_orders else []),
        create_df(spark, "month date, source string, cac double", costs),
        create_df(spark, "profile_snapshot", []),
        PUBLISHED_PARAMS,
    )
    defaults = ("f", 0, None, 0.0, None, False)
    expected_by_user = {
        1: ("t", 3, february, 40.0, 10.0, True),
        2: ("t", 1, None, 5.0, None, True),
        3: ("f", 0, None, 0.0, 30.0, False),
    }
    columns = [
        "is_customer",
        "n_purchases",
        "last_purchase_utc",
        "total_revenue",
        "cac",
    ]
    assert collect_sorted_rows(profiles, "user_id", *columns, isnotnull("clv")) == [
        (
            user_id,
            *(expected_by_user.get(user_id, defaults) if has_orders else defaults),
        )
        for (user_id,) in collect_sorted_rows(users, "user_id")
    ]


def test_sync_sends_pending_profiles_once(spark, warehouse, state, outbox):
    snapshot = create_df(spark, PROFILE_SCHEMA, CURRENT_PROFILES)
    first_sync = sync.sync_profiles(warehouse, snapshot, make_receiver(outbox))
    assert (first_sync.outcome, first_sync.n_due, first_sync.n_batches) == (
        "sent",
        2,
        2,
    )
    received = payloads.unpack_bodies(outbox.bodies(spark), snapshot.schema)
    assert collect_sorted_rows(received) == [(2, "true"), (3, "false")]
    assert collect_sorted_rows(state.read()) == NEXT_STATE

    assert (
        sync.sync_profiles(warehouse, snapshot, make_receiver(outbox)).outcome
        == "nothing_to_send"
    )
    assert state.version() == 2


def test_one_failed_batch_leaves_state_unchanged(spark, warehouse, state, outbox):
    snapshot = create_df(spark, PROFILE_SCHEMA, CURRENT_PROFILES)
    failing_receiver = make_receiver(
        lambda body: 500 if '"$distinct_id":2' in body else 200
    )
    assert sync.sync_profiles(warehouse, snapshot, failing_receiver).outcome == "failed"
    receipts = warehouse.table(sync.RECEIPT_TABLE).read()
    assert collect_sorted_rows(receipts, "batch_no", "attempts", "delivered") == [
        (1, 6, False),
        (2, 1, True),
    ]
    assert collect_sorted_rows(state.read()) == SENT_PROFILES

    assert sync.sync_profiles(warehouse, snapshot, make_receiver(outbox)).n_due == 2
    assert collect_sorted_rows(state.read()) == NEXT_STATE


def test_update_all_syncs_new_property_for_all_profiles(
    spark, warehouse, state, outbox
):
    snapshot = create_df(spark, PROFILE_SCHEMA, CURRENT_PROFILES).withColumn(
        "tier", lit("gold")
    )
    assert (
        sync.sync_profiles(
            warehouse, snapshot, make_receiver(outbox), update_all=True
        ).n_due
        == 3
    )
    assert collect_sorted_rows(state.read()) == [
        *((*row, "gold") for row in CURRENT_PROFILES),
        (4, "d", "t", None),
    ]


def test_update_all_reads_state_only_for_reason_column(spark, warehouse, state, outbox):
    snapshot = create_df(spark, PROFILE_SCHEMA, CURRENT_PROFILES)
    previous_state = state.read()
    with unreadable(state.paths()):
        result = sync.send_pending_profiles(
            warehouse, snapshot, previous_state, make_receiver(outbox), True
        )
    assert (result.outcome, result.n_due, outbox.bodies(spark).count()) == (
        "sent",
        3,
        3,
    )
    assert collect_sorted_rows(result.due, "user_id", "reason") == [
        (1, "changed"),
        (2, "changed"),
        (3, "new"),
    ]


def test_update_all_keeps_reasons_for_edge_case_profiles_after_state_update(
    spark, warehouse, state, outbox
):
    snapshot = create_df(
        spark, PROFILE_SCHEMA, [(1, None, ""), (3, "", None), (5, "e", " ")]
    )
    result = sync.sync_profiles(
        warehouse, snapshot, make_receiver(outbox), update_all=True
    )
    sent = [(1, None, None), (3, None, None), (5, "e", " ")]
    assert collect_sorted_rows(state.read()) == [
        sent[0],
        SENT_PROFILES[1],
        sent[1],
        SENT_PROFILES[2],
        sent[2],
    ]
    assert collect_sorted_rows(result.due) == [
        (*sent[0], "changed"),
        (*sent[1], "new"),
        (*sent[2], "new"),
    ]


def test_update_all_with_empty_snapshot_leaves_state_unchanged(
    spark, warehouse, state, outbox
):
    snapshot = create_df(spark, PROFILE_SCHEMA, [])
    result = sync.sync_profiles(
        warehouse, snapshot, make_receiver(outbox), update_all=True
    )
    assert (result.outcome, collect_sorted_rows(result.due), state.version()) == (
        "nothing_to_send",
        [],
        1,
    )


@pytest.mark.parametrize("user", [None, 1])
@pytest.mark.parametrize("faulty", ["the snapshot", "the last-sent state"])
def test_update_all_rejects_null_and_duplicate_user_ids(
    spark, warehouse, state, outbox, faulty, user
):
    valid_df = create_df(spark, PROFILE_SCHEMA, CURRENT_PROFILES)
    invalid_df = create_df(spark, PROFILE_SCHEMA, [*SENT_PROFILES, (user, "x", "t")])
    snapshot, previous_state = (
        (invalid_df, valid_df) if faulty == "the snapshot" else (valid_df, invalid_df)
    )
    state.replace(previous_state)
    with pytest.raises(ValueError, match=f"{faulty} has"):
        sync.sync_profiles(warehouse, snapshot, make_receiver(outbox), update_all=True)
    assert (state.version(), warehouse.table(sync.RECEIPT_TABLE).version()) == (2, 0)


def test_initial_sync_runs_without_existing_state(spark, warehouse, outbox):
    snapshot = create_df(spark, PROFILE_SCHEMA, CURRENT_PROFILES)
    assert sync.sync_profiles(warehouse, snapshot, make_receiver(outbox)).n_due == 3


@pytest.mark.parametrize("user", [None, 1])
def test_sync_rejects_null_and_duplicate_user_ids(
    spark, warehouse, state, outbox, user
):
    snapshot = create_df(spark, PROFILE_SCHEMA, [*CURRENT_PROFILES, (user, "x", "t")])
    with pytest.raises(ValueError, match="user_id"):
        sync.sync_profiles(warehouse, snapshot, make_receiver(outbox))
    assert state.version() == 1


def test_dry_run_only_writes_review_tables(spark, warehouse, state):
    preview = sync.dry_run(
        warehouse, create_df(spark, PROFILE_SCHEMA, CURRENT_PROFILES)
    )
    assert collect_sorted_rows(preview.drop("action")) == NEXT_STATE
    assert [row[1] for row in collect_sorted_rows(preview)] == [
        "unchanged",
        "changed",
        "new",
        "retained",
    ]
    assert (
        collect_sorted_rows(warehouse.table(f"{sync.REVIEW_FOLDER}/present").read())
        == SENT_PROFILES
    )
    assert state.version() == 1


def test_last_sent_file_seeds_state_only_when_state_is_missing(
    spark, warehouse, outbox, tmp_path
):
    write_snapshot(create_df(spark, PROFILE_SCHEMA, SENT_PROFILES), f"{tmp_path}/sent")
    assert sync.seed_state(warehouse, f"{tmp_path}/sent", PROFILE_SCHEMA)
    snapshot = create_df(spark, PROFILE_SCHEMA, CURRENT_PROFILES)
    assert sync.sync_profiles(warehouse, snapshot, make_receiver(outbox)).n_due == 2
    assert not sync.seed_state(warehouse, f"{tmp_path}/sent", PROFILE_SCHEMA)
    assert collect_sorted_rows(sync.state_table(warehouse).read()) == NEXT_STATE


def test_built_profiles_are_compared_by_value(spark, warehouse, state, outbox):
    profiles = [(1, "another hash", "t"), (2, "b", "t"), (3, "c", "")]
    warehouse.table(sync.PROFILE_TABLE).replace(
        create_df(spark, PROFILE_SCHEMA, profiles)
    )
    first_sync = sync.sync_built_profiles(
        warehouse, make_receiver(outbox), at("2024-01-01")
    )
    assert collect_sorted_rows(first_sync.due, "user_id", "reason") == [
        (2, "changed"),
        (3, "new"),
    ]
    assert collect_sorted_rows(
        state.read().filter("updated_at_utc is null"), "user_id"
    ) == [(1,), (4,)]
    assert (
        sync.sync_built_profiles(
            warehouse, make_receiver(outbox), at("2024-01-02")
        ).n_due
        == 0
    )


def test_large_delivery_is_split_into_multiple_rounds(spark, warehouse, outbox):
    policy = DeliveryPolicy(senders=2, batches_per_task=1)
    receiver = sync.Receiver(outbox, "made-up", policy, batch_size=1)
    assert (
        sync.sync_profiles(
            warehouse, create_df(spark, PROFILE_SCHEMA, CURRENT_PROFILES), receiver
        ).outcome
        == "sent"
    )
    assert collect_sorted_rows(
        warehouse.table(sync.RECEIPT_TABLE).read(), "batch_no"
    ) == [(1,), (2,), (3,)]
    assert outbox.bodies(spark).count() == 3
