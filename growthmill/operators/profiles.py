"""Build user profiles and detect changes since the last sync."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from growthmill.functions.keys import row_fingerprint
from growthmill.functions.times import month_start
from growthmill.operators.frames import empty_as_null
from growthmill.operators.joins import lookup_join, measured
from growthmill.operators.mart import GRAIN_COLUMNS


def require_unique_users(profiles: DataFrame, description: str) -> None:
    """Raise if a user id is null or duplicated, as the row to sync would be ambiguous."""
    violation = (
        profiles.groupBy("user_id")
        .count()
        .filter("user_id is null or count > 1")
        .first()
    )
    if violation:
        raise ValueError(
            f"{description} has {violation['count']} rows with user_id {violation.user_id}"
        )


def snapshot_diff(
    current: DataFrame, previous: DataFrame, update_all: bool = False
) -> DataFrame:
    """Return the current profiles that need syncing, with a ``reason`` of new or changed.

    Only hashes are compared, and a null hash counts as a change. Both sides must have one row
    per user. Only the ids and hashes of the previous snapshot are shuffled.
    """
    stored_hashes = previous.select("user_id", struct("row_hash").alias("_stored"))
    joined = current.join(stored_hashes, "user_id", "left")
    if not update_all:
        hash_matches = col("row_hash") == col("_stored.row_hash")
        joined = joined.filter(~hash_matches.eqNullSafe(True))
    reason = when(col("_stored").isNull(), "new").otherwise("changed")
    return joined.select(*current.columns, reason.alias("reason"))


def update_snapshot(previous: DataFrame, sent: DataFrame) -> DataFrame:
    """Upsert sent profiles without deleting any user. New properties are null for unsent users."""
    retained = previous.join(sent.select("user_id"), "user_id", "left_anti")
    return sent.unionByName(retained, allowMissingColumns=True)


def preview_sync(
    current: DataFrame, previous: DataFrame, update_all: bool = False
) -> DataFrame:
    """Return the next snapshot with each user's ``action``: new, changed, unchanged or retained."""
    updates = snapshot_diff(current, previous, update_all).withColumnRenamed(
        "reason", "action"
    )
    current_users = current.select("user_id", lit("unchanged").alias("action"))
    existing = previous.join(current_users, "user_id", "left").fillna(
        {"action": "retained"}
    )
    snapshot = update_snapshot(existing, updates)
    return snapshot.select(
        "user_id", "action", *snapshot.drop("user_id", "action").columns
    )


def property_names(profiles: DataFrame) -> list[str]:
    """Return the profile column names, excluding ``user_id`` and ``row_hash``."""
    return [name for name in profiles.columns if name not in ("user_id", "row_hash")]


def recompute_row_hash(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Recompute ``row_hash`` from ``columns``, ignoring any that are missing from the profiles."""
    hash_columns = [name for name in columns if name in profiles.columns]
    return profiles.withColumn("row_hash", row_fingerprint(profiles, hash_columns))


def snapshot_diff_by_value(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Flag changed profiles by their column values, without relying on the upstream hash."""
    columns = ["user_id", *property_names(current)]

    def compute_fingerprints(profiles: DataFrame, alias: str) -> DataFrame:
        return profiles.select(
            "user_id", row_fingerprint(profiles, columns).alias(alias)
        )

    return (
        compute_fingerprints(current, "fingerprint")
        .join(compute_fingerprints(previous, "sent_fingerprint"), "user_id", "left")
        .withColumn(
            "is_changed", ~col("fingerprint").eqNullSafe(col("sent_fingerprint"))
        )
    )


def profile_change_report(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Count changed, filled, cleared and unchanged values per property for users in both tables."""

    def count_changes(name: str) -> Column:
        new_value = col(f"now.{name}")
        old_value = col(f"before.{name}")
        return struct(
            lit(name).alias("property"),
            count_if(new_value != old_value).alias("n_changed"),
            count_if(old_value.isNull() & new_value.isNotNull()).alias("n_filled"),
            count_if(old_value.isNotNull() & new_value.isNull()).alias("n_cleared"),
            count_if(new_value.eqNullSafe(old_value)).alias("n_same"),
        )

    new_df = empty_as_null(current).alias("now")
    old_df = empty_as_null(previous).alias("before")
    report = array(*map(count_changes, property_names(current))).alias("report")
    return new_df.join(old_df, "user_id").agg(report).select(inline("report"))


def purchase_totals() -> list[Column]:
    """Return aggregate expressions for a profile's purchase metrics. Requires ``submitted_at_utc``."""
    return [
        count("*").alias("n_purchases"),
        F.max("submitted_at_utc").alias("last_purchase_utc"),
        F.sum("amount").cast("double").alias("total_revenue"),
    ]


def build_user_profiles(
    users: DataFrame,
    buyers: DataFrame,
    first_orders: DataFrame,
    mart: DataFrame,
    user_details: DataFrame,
) -> DataFrame:
    """Build one profile per user from purchases, lifetime value and the mart's acquisition cost.

    ``buyers`` has the ``purchase_totals`` and ``residual_value`` of each user with a purchase, and
    ``first_orders`` has their ``first_order_at``. ``user_details`` supplies name, email and persona.
    """
    buyer_metrics = buyers.select(
        "user_id", "n_purchases", "last_purchase_utc", "total_revenue", "residual_value"
    )
    joined = (
        users.join(buyer_metrics, "user_id", "left")
        .join(first_orders.select("user_id", "first_order_at"), "user_id", "left")
        .join(
            user_details.select("user_id", "full_name", "email", "persona"),
            "user_id",
            "left",
        )
        .withColumns(
            {
                "month": month_start("first_order_at"),
                "source": col("first_touch_source"),
            }
        )
    )
    profiles = lookup_join(
        joined, measured(mart.select(*GRAIN_COLUMNS, "cac")), on=GRAIN_COLUMNS
    ).select(
        "user_id",
        "full_name",
        "email",
        col("registered_at_utc").alias("created_at_utc"),
        when(col("n_purchases") > 0, "t").otherwise("f").alias("is_customer"),
        coalesce("n_purchases", lit(0)).alias("n_purchases"),
        "last_purchase_utc",
        coalesce("total_revenue", lit(0.0)).alias("total_revenue"),
        col("residual_value").alias("clv"),
        "cac",
        "persona",
    )
    row_hash = row_fingerprint(profiles, profiles.columns).alias("row_hash")
    return profiles.select("user_id", row_hash, *property_names(profiles))
