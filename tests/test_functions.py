"""Tests for column expressions and DataFrame column utilities."""

import hashlib
import json
from datetime import date, datetime
from decimal import Decimal
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from growthmill.functions import data_tests, documents, keys, series, times, utm
from growthmill.operators import frames
from tests.support import at, create_df, collect_sorted_rows


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression over the ``value`` column and map each input to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


def test_is_utm_hit_requires_utm_followed_by_a_character(spark):
    expected = {
        "utmx=1": True,
        "a=utm_": True,
        "utm\n": True,
        "a=utm": False,
        "UTM_a": False,
    }
    expected |= {"": False, None: None}
    assert (
        evaluate_expression(spark, utm.is_utm_hit(col("value")), expected) == expected
    )


def test_url_parameter_returns_raw_value_of_first_match(spark):
    expected = {
        "utm_source=a&utm_source=b": "a",
        "old_utm_source=a%20+": "a%20+",
        "🌿=é&utm_source= b ": " b ",
        "utm_source=utm_source=a": "utm_source=a",
        "utm_source=&utm_source=b": None,
        "utm_source": None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, utm.url_parameter(col("value"), "utm_source"), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    "earlier, later, boundary, elapsed",
    [
        ("2024-01-01 10:59", "2024-01-02 10:01", 24, 23),
        ("2022-03-12 02:30", "2022-03-13 02:30", 24, 24),
        ("2024-01-01 10:00:00.000001", "2024-01-02 10:00", 24, 23),
        ("1969-12-31 23:59", "1970-01-01 00:00", 1, 0),
    ],
)
def test_hour_gap(spark, earlier, later, boundary, elapsed):
    endpoints = times.time_literal(at(earlier)), times.time_literal(at(later))
    gaps_df = spark.range(1).select(
        times.hour_gap(*endpoints), times.hour_gap(*endpoints, "elapsed")
    )
    assert collect_sorted_rows(gaps_df) == [(boundary, elapsed)]


def test_hour_gap_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="gap_mode"):
        times.hour_gap(col("value"), col("value"), "daily")


def test_parse_iso_utc_accepts_only_iso_timestamps(spark):
    valid = ["2022-03-13 02:30:00", "2022-03-13T02:30Z", "2022-03-13T02:30"]
    valid += [
        "2022-03-13T04:00:00.000+01:30",
        "2022-03-12 18:30-08",
        "2022-03-13 03:30:00+0100",
    ]
    invalid = [
        None,
        "",
        "NaT",
        "now",
        "2022-03-13",
        "2022-02-30 00:00",
        "2022-03-13 02:30\n",
    ]
    expected = dict.fromkeys(valid, at("2022-03-13 02:30")) | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, times.parse_iso_utc(col("value")), expected)
        == expected
    )


def test_add_local_times_handles_daylight_saving(spark):
    rows = [("2024-03-10T09:59:00Z",), ("2024-03-10T10:00:00Z",), ("NaT",)]
    localized_df = frames.add_local_times(
        create_df(spark, "seen string", rows), ["seen"]
    )
    assert collect_sorted_rows(localized_df, "seen_pt") == [
        (None,),
        (at("2024-03-10 01:59"),),
        (at("2024-03-10 03"),),
    ]


def test_add_load_timestamp_accepts_timezone_aware_datetime(spark):
    load_time = datetime(2022, 3, 21, 9, tzinfo=ZoneInfo("Asia/Tokyo"))
    assert collect_sorted_rows(
        frames.add_load_timestamp(spark.range(1), load_time)
    ) == [(0, at("2022-03-20 17"))]


def test_epoch_millis_to_utc_preserves_precision(spark):
    expected = {
        0: at("1970-01-01"),
        1704067200123: at("2024-01-01 00:00:00.123"),
        253402300799999: at("9999-12-31 23:59:59.999"),
    }
    converted = times.epoch_millis_to_utc(col("value"))
    assert evaluate_expression(spark, converted, expected, "bigint") == expected


@pytest.mark.parametrize(
    "as_of, months", [((2024, 3, 15), 2), ((2024, 1, 31), 0), ((2023, 1, 1), 0)]
)
def test_date_spine_has_only_complete_months(spark, as_of, months):
    spine = (
        spark.range(1)
        .select(times.date_spine(date(2024, 1, 1), date(*as_of)))
        .first()[0]
    )
    assert spine == [date(2024, month + 1, 1) for month in range(months)]


def test_parses_test_type_and_table_from_data_test_name(spark):
    cases = [
        ("unique_users_id", "id", "Unique", "users"),
        ("not_null_orders_order_id", "order_id", "Not Null", "orders"),
        ("accepted_values_orders_status__a__b", "status", "Accepted Values", "orders"),
        (
            "relationships_orders_user_id__id__ref_users_",
            "user_id",
            "Relationships",
            "orders",
        ),
        ("not_null_unique_visits_id", "id", "Not Null", "unique_visits"),
        ("unique_t_aXb", "a.b", "Unique", "t_aXb"),
        ("finance_check", None, "Custom", "finance_check"),
        (None, "id", "Custom", None),
    ]
    name, column = col("name"), col("column")
    parsed_df = create_df(spark, "name string, column string", cases).select(
        "*", data_tests.classify_test(name), data_tests.tested_table_name(name, column)
    )
    assert set(collect_sorted_rows(parsed_df)) == set(cases)


def test_surrogate_key(spark):
    df = create_df(
        spark, "month date, source string", [(date(2024, 1, 1), "Café"), (None, "")]
    )
    digests = {
        hashlib.md5(text.encode()).hexdigest()
        for text in ("2024-01-01-Café", "_null_-")
    }
    assert {
        key for (key,) in collect_sorted_rows(df, keys.surrogate_key("month", "source"))
    } == digests


def test_row_fingerprints_match_only_for_equal_rows(spark):
    distinct_rows = [
        ("a", None),
        (None, "a"),
        ("", "a"),
        ("NULL", "a"),
        ("a", ""),
        ("A", ""),
    ]
    distinct_rows += [("a", "", 0.0), ("a", "", 0.0, at("2024-01-01 00:00:00.000001"))]
    distinct_rows += [("a", "", 0.0, at("2024-01-01 00:00:00.000002"))]
    schema = "a string, b string, c double, d timestamp_ntz"
    df = create_df(spark, schema, [*distinct_rows, ("a", "", -0.0)])
    fingerprints_df = df.select(keys.row_fingerprint(df, df.columns))
    assert fingerprints_df.distinct().count() == len(distinct_rows)


def test_period_increments_inverts_running_total(spark):
    totals_df = create_df(
        spark, "step int, value int", [(2, 5), (1, 3), (3, -1)]
    ).withColumn("total", series.running_total("value", "step"))
    actual = collect_sorted_rows(
        totals_df, "step", "total", series.period_increments("total", "step")
    )
    assert actual == [(1, 3, 3), (2, 8, 5), (3, 7, -1)]


def _is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_parse_json_object_matches_strict_parser(spark):
    # Fuzz the parser with randomly corrupted synthetic documents.
    rng = Random(0)
    valid_json = '{"a":"x\\"y","b":[1,{"c":null}],"d":-1.5e3,"e":{"f":"g"}}'
    mutations = [*'{}[]",:\\ \t0.-', "", "'", "NaN", "null", "}]", "},{", "/**/"]
    texts = {valid_json + suffix for suffix in mutations} | {
        "",
        "null",
        "[]",
        f"{valid_json},{valid_json}",
    }
    while len(texts) < 4000:
        text = valid_json
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + rng.choice(mutations)
                + text[offset + rng.randrange(3) :]
            )
        texts.add(text)
    is_parsed = documents.parse_json_object(
        col("value"), "a: string, e: string"
    ).isNotNull()
    assert evaluate_expression(spark, is_parsed, texts) == {
        text: _is_json_object(text) for text in texts
    }


def test_select_and_rename_skips_missing_columns(spark):
    df = create_df(spark, "b int, a int, unwanted int", [(2, 1, 0)])
    selected_df = frames.select_and_rename(
        df, {"a": "first", "absent": "x", "b": "second"}
    )
    assert (
        selected_df.first().asDict() == {"first": 1, "second": 2}
        and selected_df.columns[0] == "first"
    )


def test_normalize_flags_replaces_only_exact_matches_in_flag_columns(spark):
    df = create_df(
        spark, "name string, flag string", zip("tuvw", ["t", "f", "T", "tf"])
    )
    expected = [("t", "true"), ("u", "false"), ("v", "T"), ("w", "tf")]
    assert collect_sorted_rows(frames.normalize_flags(df, ["flag"])) == expected


def test_half_cents_round_away_from_zero(spark):
    amounts = [(Decimal("1.005"), 1), (Decimal("-1.005"), 1), (None, None)]
    filled_df = frames.round_and_fill(
        create_df(spark, "amt decimal(9,4), n int", amounts), ["amt"], ["n"]
    )
    assert collect_sorted_rows(frames.money_as_double(filled_df)) == [
        (-1.01, 1),
        (0.0, 0),
        (1.01, 1),
    ]
