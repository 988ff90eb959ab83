"""Tests for point-in-time URL filtering against a replay of list entries. All URLs are synthetic."""

from datetime import datetime, timedelta
from random import Random

from growthmill.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    evaluate_captures,
    validity_intervals,
)
from growthmill.llm.urls import extract_host
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"


def day(offset):
    return (
        None if offset is None else datetime(2024, 3, 1, 2, 30) + timedelta(days=offset)
    )


def reference_verdict(url, fetched_at, entries):
    host, _, path = url.removeprefix("https://").partition("/")
    rules_by_pattern = {}
    sorted_entries = sorted(
        entries, key=lambda e: (e[2], ACTIONS.index(e[1]), e[3] or datetime.max)
    )
    for pattern, action, effective_at, expires_at in sorted_entries:
        domain, _, prefix = pattern.partition("/")
        matches_path = not prefix or f"{path}/".startswith(f"{prefix}/")
        matches_url = matches_path and f".{host}".endswith(f".{domain}")
        if matches_url and effective_at <= fetched_at:
            is_active = action != "remove" and (
                expires_at is None or fetched_at < expires_at
            )
            rules_by_pattern[pattern] = is_active and (
                len(domain),
                len(prefix),
                pattern,
                action,
                effective_at,
            )
    *_, pattern, action, effective_at = max(
        filter(None, rules_by_pattern.values()), default=(None,) * 3
    )
    return url, fetched_at, action == "block", pattern, action, effective_at


def test_frequent_list_updates_and_skewed_host_match_reference(spark, large_scale):
    rng = Random(0)
    hosts = ["a.example"] * 4 + [
        "x.a.example",
        "y.x.a.example",
        "xa.example",
        "example",
        "b.test",
    ]

    def random_host_path():
        return rng.choice(hosts) + rng.choice(
            ["", "", "/ads", "/ads/big", "/adsl", "/Ads"]
        )

    entries = [
        (
            random_host_path(),
            rng.choice(ACTIONS),
            day(n % 20),
            day(rng.choice([None, None, n % 23])),
        )
        for n in range(150)
    ]
    captures = [
        (f"https://{random_host_path()}", day(rng.randrange(-1, 25)))
        for _ in range(600)
    ]
    evaluated = evaluate_captures(
        create_df(spark, CAPTURES_SCHEMA, captures),
        create_df(spark, ENTRIES_SCHEMA, entries),
    )
    assert_same_rows(
        evaluated.collect(),
        [reference_verdict(*capture, entries) for capture in captures],
    )


def test_converts_entries_to_validity_intervals(spark):
    entries = [("A.example", "block", 1, None)] * 2 + [
        ("*.a.example/", "remove", 3, None)
    ]
    entries += [("a.example", "allow", 5, None), ("http://a.example", "block", 5, 7)]
    entries += [("a.example", "block", 9, 9), ("a.example", "allow", 11, None)]
    entries += [
        (None, "block", 1, None),
        ("a.example", "ban", 2, 3),
        ("b.test", "block", None, 1),
    ]
    dated_entries = [
        (pattern, action, day(start), day(end))
        for pattern, action, start, end in entries
    ]
    intervals = validity_intervals(
        add_conflicting_columns(
            create_df(spark, ENTRIES_SCHEMA, dated_entries), "domain"
        )
    )
    assert collect_sorted_rows(
        intervals, "valid_from", "valid_to", "pattern", "action"
    ) == [
        (day(1), day(3), "a.example", "block"),
        (day(5), day(7), "a.example", "block"),
        (day(11), None, "a.example", "allow"),
    ]


def test_filters_edge_case_captures(spark):
    blocked = [
        "HTTP://user:word@WWW.A.Example.:8080/x?q#f",
        " a.example",
        "//a.example?x",
    ]
    blocked += ["http://" + "deep." * 5000 + "a.example" + "/path" * 5000]
    blocked += ["http://苔.test//ads/", "[::1]:80"] * 2
    allowed = [
        None,
        "",
        "::",
        "http://a.example@b.test/",
        "b.test/a.example",
        "苔.test/?/ads",
    ]
    rows = [(url, day(1)) for url in blocked + allowed] + [("http://a.example", None)]
    patterns = ["a.example", "苔.test/ads", "[::1]"]
    entries = create_df(
        spark, ENTRIES_SCHEMA, [(pattern, "block", day(0)) for pattern in patterns]
    )
    captures = add_conflicting_columns(
        create_df(spark, CAPTURES_SCHEMA, rows), "pattern", "rule", "action"
    )
    evaluated = evaluate_captures(captures, entries).collect()
    assert len(evaluated) == len(rows)
    assert sorted(row.url for row in evaluated if row.blocked) == sorted(blocked)
    assert_conflicting_columns_preserved(evaluated[0])
    allowed_df = drop_blocked(captures, entries)
    assert (
        allowed_df.columns == captures.columns
        and allowed_df.count() == len(allowed) + 1
    )


def get_blocked_urls(spark, urls, patterns):
    captures = create_df(spark, CAPTURES_SCHEMA, [(url, day(1)) for url in urls])
    entries = create_df(
        spark, ENTRIES_SCHEMA, [(pattern, "block", day(0)) for pattern in patterns]
    )
    return {
        row.url for row in evaluate_captures(captures, entries).collect() if row.blocked
    }


def test_percent_encoded_paths_match_only_equivalent_patterns(spark):
    patterns = ["ads", "%7euser", "苔", "a+b", "x/y", "caf%E9", "100%"]
    blocked = [
        "%61ds/%zz",
        "~user",
        "%7Euser",
        "%E8%8B%94",
        "a%2Bb",
        "caf%E9",
        "100%",
        "100%25",
    ]
    allowed = ["%41ds", "%2561ds", "a%20b", "x%2Fy", "caf%E8"]
    patterns, blocked, allowed = (
        {f"a.example/{path}" for path in paths}
        for paths in (patterns, blocked, allowed)
    )
    assert get_blocked_urls(spark, blocked | allowed, patterns) == blocked


def test_blocks_equivalent_urls_after_normalization(spark):
    blocked = {
        "a.example/x/../ads/x",
        "a.example/./ads",
        "a.example/../%2e%2E/ads",
        "%62.test",
    }
    blocked |= {
        "b.test\\x",
        "https:\\\\b.test",
        "http:/b.te\nst",
        "b\u3002test",
        "b.test\\@c.test",
    }
    blocked |= {"xn--bcher-kva.test", "www.B%C3%9Ccher.test", "münchen.test"}
    allowed = {
        "a.example/ads/..",
        "a.example/x//../ads",
        "a.example/.../ads",
        "xn--bcher-kv.test",
    }
    patterns = ["a.example/ads", "b.test", "bücher.test", "XN--MNCHEN-3YA.test"]
    assert get_blocked_urls(spark, blocked | allowed, patterns) == blocked


def test_punycode_decoding_matches_standard_codec(spark):
    rng = Random(0)
    labels = ["é" + "".join(rng.choices("ab-1éüж苔🌿", k=n % 14)) for n in range(300)]
    hosts = {f"xn--{label.encode('punycode').decode()}": label for label in labels}
    hosts |= {
        host: host for host in ("xn--", "xn--a-", "xn--99", f"xn--{'9' * 50}a", "xn--é")
    }
    decoded = create_df(spark, "url string", [(host,) for host in hosts]).select(
        "url", extract_host("url")
    )
    assert dict(decoded.collect()) == hosts


def test_matches_blocked_domain_with_many_labels(spark):
    long_domain = "d." * 3000 + "example"
    assert get_blocked_urls(
        spark, [f"www.{long_domain}", long_domain[2:], "d.example"], [long_domain]
    ) == {f"www.{long_domain}"}


def test_empty_tables(spark):
    captures = create_df(spark, CAPTURES_SCHEMA, [("a.example", day(1))])
    entries = create_df(spark, ENTRIES_SCHEMA, [("a.example", "block", day(0))])
    assert collect_sorted_rows(
        evaluate_captures(captures, entries.limit(0)), "blocked"
    ) == [(False,)]
    assert evaluate_captures(captures.limit(0), entries).collect() == []
