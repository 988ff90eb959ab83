"""User profile and sync queries. Syncs are simulated by writing to an outbox directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, isnull, lit, map_values, size

from growthmill.operators import payloads, profiles
from growthmill.operators.mart import performance_by_source
from growthmill.operators.orders import first_order_times
from growthmill.plans import sync
from growthmill.queries.marketing import mart_inputs
from growthmill.queries.settings import (
    AS_OF,
    MART_START,
    PROFILE_TOKEN,
    PUBLISHED_PARAMS,
)
from growthmill.runtime import create_scratch_dir
from growthmill.sources.delimited import read_snapshot, write_snapshot
from growthmill.sources.inputs import SCHEMAS, scan_table, scan_tables
from growthmill.sources.tables import Warehouse
from growthmill.sources.transports import Outbox


def _read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "profile_snapshot")


def _read_snapshot_and_sent(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return scan_tables(spark, data_dir, "profile_snapshot", "profile_sent")


def create_warehouse_with_state(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with sync state seeded from an export of ``profile_sent``."""
    warehouse = Warehouse.scratch(spark)
    write_snapshot(
        scan_table(spark, data_dir, "profile_sent"), f"{warehouse.path}/last_sent"
    )
    sync.seed_state(warehouse, f"{warehouse.path}/last_sent")
    return warehouse


def read_state_with_sent_flag(warehouse: Warehouse, outbox: Outbox) -> DataFrame:
    """Read the sync state, adding ``was_sent`` to flag users with an update in the outbox."""
    state = sync.state_table(warehouse).read()
    request_bodies = outbox.bodies(warehouse.spark)
    received = payloads.unpack_bodies(request_bodies, state.select("user_id").schema)
    sent_flags = received.distinct().withColumn("was_sent", lit(True))
    return state.join(sent_flags, "user_id", "left").fillna({"was_sent": False})


def sync_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync new and changed profiles and return the delivered records with their sync reason."""
    snapshot = _read_snapshot(spark, data_dir)
    outbox = Outbox(create_scratch_dir(spark, "outbox"))
    receiver = sync.Receiver(outbox, PROFILE_TOKEN)
    result = sync.sync_profiles(
        create_warehouse_with_state(spark, data_dir), snapshot, receiver
    )
    result.raise_on_failure()
    received = payloads.unpack_bodies(outbox.bodies(spark), snapshot.schema)
    return result.due.select("user_id", "reason").join(received, "user_id", "right")


def sync_profiles_update_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync, ignoring hashes (e.g. after adding a property), and return the new state."""
    warehouse = create_warehouse_with_state(spark, data_dir)
    outbox = Outbox(create_scratch_dir(spark, "outbox"))
    receiver = sync.Receiver(outbox, PROFILE_TOKEN)
    result = sync.sync_profiles(
        warehouse, _read_snapshot(spark, data_dir), receiver, update_all=True
    )
    result.raise_on_failure()
    return read_state_with_sent_flag(warehouse, outbox)


def sync_profiles_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the post-sync state and the planned action for each user."""
    return sync.dry_run(
        create_warehouse_with_state(spark, data_dir), _read_snapshot(spark, data_dir)
    )


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last-sent profiles, overwrite them with the current snapshot and read it back."""
    snapshot, last_sent = _read_snapshot_and_sent(spark, data_dir)
    export_dir = f"{create_scratch_dir(spark, 'export')}/profiles"
    write_snapshot(last_sent, export_dir)
    write_snapshot(snapshot, export_dir)
    return read_snapshot(spark, export_dir, SCHEMAS["profile_snapshot"])


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each profile's current and last-sent values and flag whether they differ."""
    return profiles.snapshot_diff_by_value(*_read_snapshot_and_sent(spark, data_dir))


def profile_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with a changed, filled or cleared value since the last sync, per property."""
    return profiles.profile_change_report(*_read_snapshot_and_sent(spark, data_dir))


def profile_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each profile as a JSON update and parse selected fields back for validation."""
    sent_properties = col("sent")
    display_names = payloads.DISPLAY_NAMES
    return (
        payloads.profile_payloads(_read_snapshot(spark, data_dir), PROFILE_TOKEN)
        .withColumn("sent", from_json("payload", "`$set` map<string, string>")["$set"])
        .select(
            "user_id",
            "payload",
            sent_properties[display_names["full_name"]].alias("sent_name"),
            sent_properties[display_names["is_customer"]].alias("sent_is_customer"),
            size(sent_properties).alias("n_properties"),
            size(F.filter(map_values(sent_properties), isnull)).alias("n_null"),
        )
    )


def batch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch all profile updates into as few request bodies as possible."""
    updates = payloads.profile_payloads(_read_snapshot(spark, data_dir), PROFILE_TOKEN)
    return payloads.batch_payloads(updates)


def build_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user property table from users, orders, lifetime value and acquisition costs."""
    spend, users, orders, mapping = mart_inputs(spark, data_dir)
    snapshot = _read_snapshot(spark, data_dir)
    first_orders = first_order_times(orders)
    mart = performance_by_source(
        spend, users, orders, mapping, MART_START, AS_OF, first_orders
    )
    return sync.build_user_profiles(
        Warehouse.scratch(spark),
        users,
        orders,
        mart,
        snapshot,
        PUBLISHED_PARAMS,
        first_orders,
    )
