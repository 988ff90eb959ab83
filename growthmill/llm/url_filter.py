"""Point-in-time URL filtering against blocklists and allowlists, as of each page's fetch time.

A list is a change log with ``pattern``, ``action``, ``effective_at`` and ``expires_at`` columns.
A pattern is a domain, which also matches its subdomains, optionally followed by a path prefix, as
in ``example.com/ads``. A ``block`` or ``allow`` action applies until it expires or is superseded by
the pattern's next entry, which may be a ``remove``. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    create_map,
    desc,
    explode,
    least,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    try_element_at,
)

from growthmill.functions.documents import evaluate_once
from growthmill.llm.frames import enrich_by_key, adaptive_join, exclude_keys
from growthmill.llm.urls import extract_host, path_segments
from growthmill.operators.ordering import as_of_join, trailing_aggregates
from growthmill.runtime import materialize

# In ascending precedence, for entries with the same pattern and effective time.
ACTIONS = ("remove", "allow", "block")


def _n_labels(host_col: str) -> Column:
    return size(split(host_col, r"\."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` intervals in which each pattern is blocked or allowed.

    Returns the normalized ``pattern``, its ``domain`` and path ``depth``, ``action`` and both
    bounds. ``valid_to`` is null for open-ended intervals, and a pattern's intervals never overlap.
    Ties on effective time are broken by action (``block`` over ``allow`` over ``remove``), then by
    latest expiry. Entries without a host, an effective time or a known action are ignored.
    """
    action_ranks = create_map(
        *(lit(item) for pair in zip(ACTIONS, range(3)) for item in pair)
    )
    expires_at = col("expires_at").cast("timestamp_ntz")
    ranked_action = struct(
        try_element_at(action_ranks, col("action")).alias("rank"),
        expires_at.isNull().alias("is_open"),
        expires_at.alias("expires_at"),
        "action",
    )
    changes = (
        entries.withColumn("domain", evaluate_once(extract_host("pattern")))
        .withColumn("path", path_segments("pattern"))
        .select(
            concat_ws("/", "domain", "path").alias("pattern"),
            "domain",
            size("path").alias("depth"),
            col("effective_at").cast("timestamp_ntz").alias("valid_from"),
            ranked_action.alias("claim"),
        )
        .filter(col("claim.rank").isNotNull())
        .dropna(subset=["domain", "valid_from"])
        .groupBy("pattern", "domain", "depth", "valid_from")
        .agg(F.max("claim").alias("claim"))
    )
    with_next_change = trailing_aggregates(
        changes,
        ["pattern"],
        [desc("valid_from")],
        1,
        {"next_change": F.max("valid_from")},
    )
    valid_to = least("next_change", "claim.expires_at")
    return (
        with_next_change.filter(col("claim.action") != "remove")
        .filter(valid_to.isNull() | (valid_to > col("valid_from")))
        .withColumn("valid_to", valid_to)
        .select("pattern", "domain", "depth", "claim.action", "valid_from", "valid_to")
    )


def _capture_key() -> Column:
    return struct("url", col("fetched_at").cast("timestamp_ntz").alias("fetched_at"))


def _match_listed_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each capture's ``key`` with every matching ``pattern``, regardless of validity period."""
    max_labels = lit(intervals.agg(F.max(_n_labels("domain"))).first()[0] or 1)
    suffix_lengths = sequence(lit(1), least(_n_labels("host"), max_labels))
    host_suffix = call_function("substring_index", "host", lit("."), -col("n_labels"))
    domains = (
        captures.withColumn("host", evaluate_once(extract_host("key.url")))
        .filter(col("host").isNotNull())
        .withColumn("n_labels", explode(suffix_lengths))
        .select("key", host_suffix.alias("domain"))
    )
    path_prefix = F.slice(path_segments("key.url"), 1, col("depth"))
    domain_matches = adaptive_join(
        domains, intervals.select("domain", "depth").distinct(), "domain"
    )
    candidates = domain_matches.select(
        "key", concat_ws("/", "domain", path_prefix).alias("pattern")
    )
    return adaptive_join(
        candidates, intervals.select("pattern").distinct(), "pattern", "left_semi"
    )


def _resolve_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific active ``rule`` for each capture ``key`` that matches one."""
    intervals = materialize(validity_intervals(entries))
    keys = captures.select(_capture_key().alias("key"))
    valid_keys = keys.filter(
        col("key.url").isNotNull() & col("key.fetched_at").isNotNull()
    )
    matches = (
        _match_listed_patterns(valid_keys, intervals)
        .select("pattern", "key.*")
        .distinct()
    )
    time_cols = "fetched_at", "valid_from"
    with_intervals = as_of_join(
        matches, intervals, "pattern", time_cols, ids=("url", "action")
    )
    is_expired = (col("fetched_at") >= col("valid_to")).eqNullSafe(True)
    rule = struct(length("domain"), "depth", "pattern", "action", "valid_from")
    return materialize(
        with_intervals.filter(col("action").isNotNull() & ~is_expired)
        .groupBy(_capture_key().alias("key"))
        .agg(F.max(rule).alias("rule"))
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each ``url`` against the entries that were active at its ``fetched_at``.

    Adds ``blocked`` and the applied entry's ``rule``, ``rule_action`` and ``rule_since``. The most
    specific entry applies: the longest domain, then the longest path. URLs and patterns are
    normalized by the ``urls`` module, and paths match on whole segments. A capture with no active
    matching entry, no host or no fetch time is not blocked and has a null rule. All timestamps are
    assumed to be in the same time zone.

    Captures and intervals are joined in a single range-partitioned sort to avoid skew: neither a
    host with a third of the captures nor a pattern with a long history ends up in one task.
    """
    output_columns = {
        "blocked": col("rule.action").eqNullSafe("block"),
        "rule": col("rule.pattern"),
        "rule_action": col("rule.action"),
        "rule_since": col("rule.valid_from"),
    }
    return enrich_by_key(
        captures, _capture_key(), _resolve_rules(captures, entries), output_columns
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out the captures that ``evaluate_captures`` blocks, leaving all columns unchanged."""
    blocked = _resolve_rules(captures, entries).filter(col("rule.action") == "block")
    return exclude_keys(captures, _capture_key(), blocked.select("key"))
