"""Compare each catalog query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from growthmill.queries.catalog import QUERIES
from tests.support import LARGE_SCALE_CONF, assert_matches_sql

# Queries whose plans change the most without broadcast joins or partition coalescing.
SCALE_SENSITIVE_QUERIES = [
    "performance_by_source",
    "utm_touches",
    "touch_sessions",
    "last_touch_orders",
    "identity_clusters",
    "value_decile_lift",
    "model_timing_summary",
    "model_timing_trend",
    "failing_test_streaks",
    "run_details",
]
# Queries with special handling for empty input.
EMPTY_INPUT_QUERIES = [
    "order_matrix",
    "revenue_forecast",
    "negative_log_likelihood",
    "source_freshness",
]


def get_reference_sql(name):
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


CASES = [
    *(
        (name, setting)
        for name in QUERIES
        if get_reference_sql(name)
        for setting in ("samples", "odd")
    ),
    *((name, "odd, planned as large") for name in SCALE_SENSITIVE_QUERIES),
    *((name, "empty") for name in EMPTY_INPUT_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, value)
    settings = {
        "samples": (spark, data_dir),
        "odd": (spark, odd_dir),
        "odd, planned as large": (large_scale_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def compare_with_sql(name, setting):
        session, input_dir = settings[setting]
        assert_matches_sql(
            QUERIES[name](session, input_dir), input_dir, get_reference_sql(name)
        )

    items = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(6) as pool:
        cases = [
            (item.callspec.params["name"], item.callspec.params["setting"])
            for item in items
        ]
        yield {case: pool.submit(compare_with_sql, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, setting", CASES)
def test_query_matches_reference_sql(comparisons, name, setting):
    comparisons[name, setting].result()
