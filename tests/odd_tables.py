"""Small input tables with many nulls, ties, duplicates, skewed keys and edge-case strings.

All names, addresses and malformed lines are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthmill.sources.inputs import SCHEMAS

EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        " padded ",
        "NULL",
        "null",
        "t",
        "f",
        "#hash",
        "\\N",
        "é",
        "e\u0301",
        "苔🌿",
    ],
    *[
        "a|b",
        "a,b",
        '"',
        '"quoted" word',
        "back\\",
        '\\"\t',
        "two\nlines",
        "a\r\nb",
        "cr\r",
    ],
    "long " * 3000,
]

_USER_IDS = range(1, 161)
_VISITOR_IDS = [None, "", "7", "V1", *(f"v{number}" for number in range(40))]


def _generate_source_mapping(_random):
    return [
        ("search", "Search", "Paid"),
        ("search_shop", "Search", "Affiliate"),
        ("café", "Café", None),
        ("social", "Social", "Paid"),
        ("unused", "Unused", "Print"),
    ]


def _generate_ad_spend(random):
    names = ["search", "search_shop", "café", "social", "Search", "search ", "", "a/b"]
    months = [
        None,
        date(2017, 12, 1),
        date(2020, 3, 15),
        date(2022, 3, 1),
        date(2018, 1, 1),
    ]
    months += [date(2020, month, 1) for month in range(1, 8)]
    amounts = [None, *map(Decimal, ["1.005", "-1.005", "0", "0.0049", "12.345", "80"])]
    for _ in range(200):
        yield *map(random.choice, (names, months, amounts)), "brand", _random_flag(
            random
        )


def _random_flag(random):
    return random.choice([True, False, False, None])


def _generate_app_users(random):
    sources = [
        "Search",
        "Search",
        "Search",
        "Café",
        "Social",
        "search",
        " Social",
        "",
        None,
    ]
    for user_id in _USER_IDS[:-10]:
        registered_at = random.choice([datetime(2020, 1, 1), datetime(2021, 12, 28)])
        registered_at += timedelta(days=random.randrange(90))
        yield user_id, random.choice([registered_at] * 9 + [None]), random.choice(
            sources
        ), _random_flag(random)


def _generate_order_times(random):
    """Cover churned customers, one account with a third of the orders, guests and outlier years."""
    for user_id in _USER_IDS:
        order_time = datetime(2019, 10, 1, 3) + timedelta(days=random.randrange(700))
        while order_time < datetime(2022, 3, 20):
            yield from [(user_id, order_time)] * random.choice([1, 1, 2])
            order_time += timedelta(days=random.choice([10, 31, 31, 62, 1000]))
    for day in range(0, 900, 3):
        yield random.choice([7, 7, 7, 7, None]), datetime(2019, 10, 1, 3) + timedelta(
            days=day
        )
    yield from [(8, datetime(1969, 12, 31, 23)), (9, None), (10, None)] * 3


def _generate_app_orders(random):
    statuses = ["received"] * 6 + ["failed", "failed", "pending", "Received", None]
    payment_statuses = ["success"] * 8 + ["declined", "success ", None]
    for order_id, (user_id, order_time) in enumerate(_generate_order_times(random)):
        local_time = order_time and order_time - timedelta(hours=8)
        total = Decimal(random.randrange(-500, 9000)) / 100
        total = random.choice([total] * 8 + [None, Decimal(0)])
        synced_at = (order_time or datetime(2021, 1, 1)) + timedelta(
            days=random.choice([0, 0, 0, 400])
        )
        status = random.choice(statuses)
        payment_status = random.choice(payment_statuses)
        if not local_time or (local_time.year, local_time.month) != (2020, 9):
            yield order_id, user_id, order_time, local_time, total, status, payment_status, synced_at, _random_flag(
                random
            )


def _random_query_string(random):
    source = random.choice(
        ["search", "search", "search", "social", "Search", "caf%C3%A9", "café"]
    )
    valid_query = (
        f"utm_source={source}&utm_medium=cpc&utm_campaign=c{random.randrange(3)}"
    )
    edge_cases = [
        None,
        "",
        "utm",
        "utm\n",
        "utmx=1",
        "UTM_SOURCE=a",
        "q=1",
        "utm_source=&utm_term=🌿 x",
    ]
    edge_cases += [
        "old_utm_source=a&utm_source=b",
        "utm_source=utm_source=a",
        "x" * 5000 + "&" + valid_query,
    ]
    return valid_query if random.random() < 0.7 else random.choice(edge_cases)


def _generate_web_events(random):
    starts = [datetime(2021, 12, 27), datetime(2022, 2, 25), datetime(2022, 3, 11, 2)]
    jitters = [timedelta(microseconds=m) for m in (0, 0, 1, -1)] + [
        timedelta(minutes=59)
    ]
    delays = [timedelta(hours=h) for h in (0, 0, 1, 23, 24, 24.000001, 200, -100)]
    for event_id in random.sample(range(10_000), 900):
        event_time = random.choice(
            starts * 10 + [datetime(1969, 12, 29)]
        ) + random.choice(jitters)
        event_time += timedelta(
            days=random.randrange(7), hours=random.choice([0, 0, 1, 12, 23])
        )
        visitor_id = "kiosk" if random.random() < 0.3 else random.choice(_VISITOR_IDS)
        row = (
            event_id,
            visitor_id,
            event_time,
            _random_query_string(random),
            event_time + random.choice(delays),
        )
        yield from [row] * random.choice([1] * 20 + [2, 9])


def _generate_visitor_stitching(random):
    yield from (("kiosk", user_id) for user_id in _USER_IDS[20:60])
    yield from ((f"chain{edge // 2}", 900 - (edge + 1) // 2) for edge in range(30))
    yield from [("v1", 7), ("v1", 7), ("v2", 7), ("nobody", None), ("nobody", None)]
    for _ in range(35):
        yield random.choice(_VISITOR_IDS[6:34]), random.choice(
            [None, *_USER_IDS[:25], *_USER_IDS[-5:]]
        )


_FEED_KEYS = [
    *(f"feed/main/events/2022030{day}-00.gz" for day in range(1, 5)),
    *[
        "feed/main/events/a b+c%20.gz",
        "feed/main/events/é[1]*.gz",
        "feed/main/events/10:00.gz",
    ],
    *["feed/main/events/_hidden.gz", "other/feed/main/events/x.gz.gz", "Plain"],
]

_MALFORMED_LINES = [
    *[
        "",
        " \t",
        "null",
        "[]",
        "{}",
        "5",
        "restarted",
        '{"eventid":"cut',
        '[{"eventtime":1}]',
    ],
    *[
        '{"eventtime":1} x',
        '{"eventtime":1}{"eventtime":2}',
        '{"EVENTTIME":1}',
        "{'eventtime':1}",
    ],
    *(
        f'{{"eventtime":{event_time}}}'
        for event_time in ("null", '"1"', "1.0", "1e3", -1, 253402300800000)
    ),
    *[
        'junk\r{"eventtime":1}',
        '\ufeff{"eventtime":1}',
        "\r",
        '{"eventtime":{"a":1,"a":2}}',
    ],
]


def _generate_feed_lines(random):
    event_ids = [None, "", 17, "17", True, *(f"e{number}" for number in range(60))]
    event_times = [
        0,
        253402300799999,
        *(1647138600123 + hour * 3_600_000 for hour in range(0, 200, 23)),
    ]
    for file_index, key in enumerate(_FEED_KEYS):
        optional_fields = random.sample(
            ["eventname", "pagepath", "extra"], file_index % 3
        )
        for line_no in range(1, 31):
            record = {
                name: random.choice([*EDGE_CASE_STRINGS, {"a": [1]}])
                for name in optional_fields
            }
            record |= {
                "eventid": random.choice(event_ids),
                "eventtime": random.choice(event_times),
            }
            record |= {"visitorid": random.choice(_VISITOR_IDS[:8])}
            record |= {"querystring": _random_query_string(random)}
            is_malformed = file_index == 2 or random.random() < 0.2
            line = (
                random.choice(_MALFORMED_LINES)
                if is_malformed
                else f" {json.dumps(record)}"
            )
            yield key, datetime(2022, 3, 13, 2, file_index, line_no % 2), line_no, line


def _generate_feed_ledger(_random):
    loaded_keys = [
        _FEED_KEYS[0],
        _FEED_KEYS[3],
        _FEED_KEYS[3],
        _FEED_KEYS[4],
        "expired.gz",
    ]
    return [(key, datetime(2022, 3, 13, 2, 30)) for key in loaded_keys]


def _generate_profiles(random):
    timestamps = [
        None,
        datetime(2022, 3, 13, 2, 30, 0, 123456),
        datetime(1500, 1, 1),
        datetime.max,
    ]
    floats = [
        None,
        0.0,
        -0.0,
        0.1 + 0.2,
        1e300,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    flags = [None, "", "t", "f", "T", "true"]
    counts = [None, 0, 2**62 + 1]
    choices = [
        EDGE_CASE_STRINGS,
        EDGE_CASE_STRINGS,
        timestamps,
        flags,
        counts,
        timestamps,
    ]
    choices += [floats, floats, floats, EDGE_CASE_STRINGS, timestamps]
    for user_id in random.sample(range(-5, 120), 110):
        user_random = Random(user_id) if user_id % 3 else random
        yield user_id, random.choice(["a", "a", "a", "A", "", None]), *map(
            user_random.choice, choices
        )


def _random_timestamp_string(random):
    timestamp = random.choice([datetime(2021, 11, 7, 7), datetime(2022, 3, 13, 8)])
    timestamp += timedelta(minutes=30 * random.randrange(8))
    valid_strings = [
        f"{timestamp}+00:00",
        f"{timestamp.isoformat()}.000001Z",
        str(timestamp),
        f"{timestamp}-08:00",
    ]
    return random.choice(
        valid_strings * 3 + ["NaT", "", "2022-03-13", "2022-02-30 00:00:00"]
    )


def _generate_job_runs(random):
    for run_id in range(80):
        timestamps = [_random_timestamp_string(random)]
        timestamps += [
            random.choice([_random_timestamp_string(random)] * 9 + [None])
            for _ in range(2)
        ]
        is_scheduled = random.choice([True, True, False, None])
        yield run_id, random.choice(
            [1, 1, 1, 2, 3, 10 + run_id]
        ), f"runs/{run_id}", *timestamps, is_scheduled


def _random_response_element(random, kind):
    names = [
        None,
        "",
        "unique_users_id",
        "not_null_a_id_b_id",
        "not_null_unique_t_a.b__x",
        "check",
    ]
    names += [
        "accepted_values_t_id__a_id__b",
        "relationships_t_aXb",
        "Unique_t_id",
        "unique__id",
    ]
    choices = {
        "name": names,
        "error": [None, "", "bad\nquery"],
        "skip": [True, False, False, None],
    }
    if kind == "tests":
        choices |= {
            "columnName": [None, "id", "id", "a.b", "", "\\E("],
            "state": ["pass", None],
        }
        choices |= {"fail": [True, True, False, None], "warn": [True, False, None, 0]}
    else:
        choices |= {
            "uniqueId": [None, "a", "a", "b"],
            "executionTime": [None, 0, 1, 1, 2.5, "12"],
        }
        choices |= {"status": ["success"] * 4 + ["error", None], "runId": [-1]}
        choices |= {
            name: [_random_timestamp_string(random)]
            for name in ("compileStartedAt", "executeStartedAt")
        }
    return {
        name: random.choice(values)
        for name, values in choices.items()
        if random.random() < 0.95
    }


def _generate_run_responses(random):
    for response_id in random.sample(range(1000), 300):
        kind = random.choice(["models", "tests"] * 8 + ["Tests"])
        elements = [
            _random_response_element(random, kind)
            for _ in range(random.choice([0, 3, 8, 8]))
        ]
        invalid_elements = random.choice([[]] * 9 + [[5, None, "text", []]])
        body = json.dumps({"data": {kind: elements + elements[:1] + invalid_elements}})
        invalid_bodies = [
            None,
            "",
            body[:-1],
            f"{body}]",
            f"[{body}]",
            "<html>",
            '{"data":[]}',
        ]
        invalid_bodies += [
            json.dumps({"data": {kind: non_array}}) for non_array in (None, {}, "[]")
        ]
        body = random.choice(invalid_bodies) if random.random() < 0.25 else body
        fetched_at = datetime(2022, 3, 20) + timedelta(
            hours=random.randrange(48), microseconds=5
        )
        yield response_id, random.randrange(85), kind, fetched_at, body


_ROW_GENERATORS = {
    "source_mapping": _generate_source_mapping,
    "ad_spend": _generate_ad_spend,
    "app_users": _generate_app_users,
    "app_orders": _generate_app_orders,
    "web_events": _generate_web_events,
    "visitor_stitching": _generate_visitor_stitching,
    "feed_lines": _generate_feed_lines,
    "feed_ledger": _generate_feed_ledger,
    "profile_snapshot": _generate_profiles,
    "profile_sent": _generate_profiles,
    "job_runs": _generate_job_runs,
    "run_responses": _generate_run_responses,
}


def write_tables(folder: Path, rows_by_table: dict) -> str:
    """Write all input tables, empty unless rows are provided. Requires an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all input tables, populated with edge-case rows."""
    rows_by_table = {
        name: generate_rows(Random(f"{name}{seed}"))
        for name, generate_rows in _ROW_GENERATORS.items()
    }
    return write_tables(folder, rows_by_table)
