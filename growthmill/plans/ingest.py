"""Jobs that load the event feed into the warehouse."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from growthmill.operators.feed import (
    FEED_FIELDS,
    FEED_PREFIX,
    UPSERT_KEY,
    event_types,
    feed_file_report,
    field_names,
    select_valid_events,
    last_loaded_file,
    dedupe_redeliveries,
    parse_feed_lines,
    select_rejected_lines,
    unique_staged_name,
    unloaded_files,
)
from growthmill.operators.frames import union_all
from growthmill.operators.joins import KEY_COUNT_COLUMN, lookup_join, anti_join_keys
from growthmill.runtime import (
    create_literal_df,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from growthmill.sources.delimited import ROWS_PER_FILE
from growthmill.sources.feed import FeedFolder, read_lines
from growthmill.sources.inputs import SCHEMAS
from growthmill.sources.staging import load_staged_csv, read_headers, stage_csv
from growthmill.sources.tables import Warehouse, day_partition_expr

EVENT_TABLE = "feed_events"
LEDGER_TABLE = "feed_ledger"
QUARANTINE_TABLE = "feed_quarantine"
CORRUPT_FILE_TABLE = "feed_damaged_files"
REJECT_TABLE = "feed_rejects"
STAGED_TABLE = "staged_events"

CORRUPT_FILE_SCHEMA = "object_key string, last_modified_utc timestamp_ntz, error string"

# Each load appends a ledger partition and reads all of them, so compact above this threshold.
LEDGER_PARTITIONS = 32

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingConfig:
    """Settings for staging events as CSV files before loading them into a table.

    Each run uses a new subdirectory of ``folder`` or, if unset, scratch space that is cleaned up
    afterwards. Files are named after their object key with ``prefix`` removed.
    """

    folder: str | None = None
    prefix: str = FEED_PREFIX
    rows_per_part: int = ROWS_PER_FILE


def _parse(
    lines: DataFrame, fields: Mapping[str, str], for_staging: bool = False
) -> DataFrame:
    """Parse lines once and materialize the result, keeping raw text only for invalid lines."""
    parsed = parse_feed_lines(lines, fields)
    if for_staging:
        parsed = parsed.select("*", field_names())
    invalid_raw_line = when(col("event").isNull(), col("raw_line"))
    return materialize(parsed.withColumn("raw_line", invalid_raw_line))


def _split_corrupt_files(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed lines from readable files and one error row per corrupt file."""
    errors = parsed.filter(col("error").isNotNull())
    if not errors.count():
        return parsed, create_literal_df(parsed.sparkSession, [], CORRUPT_FILE_SCHEMA)
    corrupt_files = materialize(
        errors.select("object_key", "last_modified_utc", "error")
    )
    return anti_join_keys(parsed, corrupt_files, "object_key"), corrupt_files


def _stage(
    parsed: DataFrame, fields: Mapping[str, str], staging: StagingConfig
) -> tuple[str, DataFrame]:
    """Stage each file's events as CSV with only its own columns; return the path and layouts."""
    staging_dir = f"{staging.folder or create_scratch_dir(parsed.sparkSession, 'stage')}/{uuid.uuid4().hex}"
    report = feed_file_report(parsed, fields).filter(col("n_good") > 0)
    staged_name = unique_staged_name(col("object_key"), staging.prefix).alias(
        "staged_name"
    )
    n_rows = col("n_good").alias("n_rows")
    layouts = materialize(
        report.select("object_key", staged_name, "column_list", n_rows)
    )
    events = select_valid_events(parsed, "line_no")
    stage_csv(
        events, layouts, staging_dir, "object_key", "line_no", staging.rows_per_part
    )
    return staging_dir, layouts


def _stage_and_read_events(
    parsed: DataFrame, fields: Mapping[str, str], staging: StagingConfig
) -> DataFrame:
    """Stage the events and read them back, looking up ``object_key`` by staged file name."""
    spark = parsed.sparkSession
    schema = parsed.schema["event"].dataType
    staging_dir, layouts = _stage(parsed, fields, staging)
    staged = load_staged_csv(
        spark, staging_dir, schema, name_column="staged_name", verify=True
    )
    key_counts = layouts.withColumnRenamed("n_rows", KEY_COUNT_COLUMN)
    key_lookup = layouts.select("staged_name", "object_key")
    joined = lookup_join(
        staged,
        key_lookup,
        on="staged_name",
        spread_by="event_time",
        sample_from=key_counts,
    )
    return joined.select(*schema.names, "object_key")


def _store(
    warehouse: Warehouse, parsed: DataFrame, events: DataFrame, late_files_win: bool
) -> None:
    quarantine = warehouse.table(
        QUARANTINE_TABLE, day_partition_expr("last_modified_utc")
    )
    quarantine.upsert(select_rejected_lines(parsed, "last_modified_utc"), "object_key")
    precedence = None if late_files_win else "object_key"
    event_table = warehouse.table(EVENT_TABLE, day_partition_expr("event_time"))
    event_table.upsert(dedupe_redeliveries(events), UPSERT_KEY, precedence=precedence)


def read_event_feed(
    feed: FeedFolder, fields: Mapping[str, str] = FEED_FIELDS
) -> DataFrame:
    """Return all events in readable feed files, including redeliveries, without loading them."""
    parsed, _ = _split_corrupt_files(_parse(read_lines(feed.list_files()), fields))
    return select_valid_events(parsed)


def load_lines(
    warehouse: Warehouse, lines: DataFrame, fields: Mapping[str, str] = FEED_FIELDS
) -> None:
    """Load complete files from a DataFrame of their lines, bypassing the ledger. Idempotent."""
    with scratch_scope():
        parsed = _parse(lines, fields)
        _store(warehouse, parsed, select_valid_events(parsed), late_files_win=True)


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Read the ledger of loaded files, which is empty before the first load."""
    return warehouse.table(LEDGER_TABLE).read(SCHEMAS["feed_ledger"])


def read_corrupt_files(warehouse: Warehouse) -> DataFrame:
    """Return the files whose last read attempt failed, each with its ``error``."""
    return warehouse.table(CORRUPT_FILE_TABLE).read(CORRUPT_FILE_SCHEMA)


def load_files(
    warehouse: Warehouse,
    listing: DataFrame,
    fields: Mapping[str, str] = FEED_FIELDS,
    late_files_win: bool = True,
    staging: StagingConfig | None = None,
) -> int:
    """Load listed files not yet in the ledger, in key order, and return the number loaded.

    Invalid lines are quarantined, and all files are written in a single upsert. Unless
    ``late_files_win`` is set, an existing event is overwritten only by a file with an equal or
    greater object key. A file is added to the ledger after its events are written, so an
    interrupted run at worst causes it to be reloaded.

    Corrupt files are skipped entirely, even if partially readable. They are reported by
    ``read_corrupt_files`` and left out of the ledger, so they are retried whenever they are listed.
    """
    with scratch_scope():
        pending_files = materialize(unloaded_files(listing, read_ledger(warehouse)))
        if not (n_files := pending_files.count()):
            return 0
        parsed = _parse(
            read_lines(pending_files), fields, for_staging=staging is not None
        )
        parsed, corrupt_files = _split_corrupt_files(parsed)
        if n_corrupt := corrupt_files.count():
            logger.warning(
                "%d files are damaged; see the table %s", n_corrupt, CORRUPT_FILE_TABLE
            )
        corrupt_table = warehouse.table(CORRUPT_FILE_TABLE)
        if n_corrupt or corrupt_table.version():
            corrupt_table.upsert(
                corrupt_files, "object_key", replaced=pending_files, keys_move=False
            )
        if n_corrupt < n_files:
            events = select_valid_events(parsed)
            if staging:
                events = materialize(_stage_and_read_events(parsed, fields, staging))
            _store(warehouse, parsed, events, late_files_win)
            ledger = warehouse.table(LEDGER_TABLE)
            loaded_files = anti_join_keys(pending_files, corrupt_files, "object_key")
            ledger.append(loaded_files.select("object_key", "last_modified_utc"))
            ledger.compact(LEDGER_PARTITIONS)
    return n_files - n_corrupt


def ingest_events(
    warehouse: Warehouse, feed: FeedFolder, fields: Mapping[str, str] = FEED_FIELDS
) -> int:
    """List the entire feed, load files not yet in the ledger, and return the number loaded.

    If ``fields`` has changed, new columns are added to the event table and existing ones are kept.
    """
    with scratch_scope():
        return load_files(warehouse, feed.list_files(), fields)


def scheduled_run(
    warehouse: Warehouse,
    feed: FeedFolder,
    fields: Mapping[str, str] = FEED_FIELDS,
    staging: StagingConfig = StagingConfig(),
    sweep: bool = False,
) -> int:
    """Stage and load the files after the ledger's cursor, and return the number loaded.

    Directories before the cursor are not listed, so cost scales with the amount of new data. This
    misses late-arriving and previously corrupt files; set ``sweep`` to list the entire feed and
    pick them up.
    """
    cursor = None if sweep else last_loaded_file(read_ledger(warehouse)).first()
    with scratch_scope():
        listing = feed.list_files(cursor.object_key if cursor else "")
        return load_files(warehouse, listing, fields, staging=staging)


def read_events(
    warehouse: Warehouse, fields: Mapping[str, str] = FEED_FIELDS
) -> DataFrame:
    """Read the event table, adding missing ``fields`` as nulls. Empty before the first load."""
    column_types = event_types(fields)
    events = warehouse.table(EVENT_TABLE).read(
        ", ".join(map(" ".join, column_types.items()))
    )
    missing = [name for name in column_types if name not in events.columns]
    return events.withColumns(
        {name: lit(None).cast(column_types[name]) for name in missing}
    )


def stored_counts_by_file(warehouse: Warehouse) -> DataFrame:
    """Count stored events, rejected lines, ledger entries and corruption reports per file."""
    tables = {
        "n_events": EVENT_TABLE,
        "n_rejected": QUARANTINE_TABLE,
        "ledger_entries": LEDGER_TABLE,
        "damage_reports": CORRUPT_FILE_TABLE,
    }
    keys = union_all(
        warehouse.table(name)
        .read("object_key string")
        .select("object_key", lit(1).alias(metric))
        for metric, name in tables.items()
    )
    return keys.groupBy("object_key").agg(
        *(count(metric).alias(metric) for metric in tables)
    )


def ingest_with_report(
    warehouse: Warehouse, feed: FeedFolder, fields: Mapping[str, str] = FEED_FIELDS
) -> DataFrame:
    """Ingest the feed and return the ``status`` and stored row counts of each listed file.

    A file is ``skipped`` if it was already in the ledger, otherwise ``damaged`` or ``loaded``.
    """
    listing = feed.list_files()
    already_loaded = (
        read_ledger(warehouse)
        .select("object_key", lit(True).alias("skipped"))
        .distinct()
    )
    load_files(warehouse, listing, fields)
    status = (
        when(col("skipped"), "skipped")
        .when(col("damage_reports") > 0, "damaged")
        .otherwise("loaded")
    )
    return (
        listing.join(stored_counts_by_file(warehouse), "object_key")
        .join(already_loaded, "object_key", "left")
        .select(
            "object_key",
            status.alias("status"),
            "n_events",
            "n_rejected",
            "ledger_entries",
        )
    )


def validate_feed(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the reject table with all invalid lines, without loading any events."""
    return warehouse.table(REJECT_TABLE).replace(
        select_rejected_lines(parse_feed_lines(lines))
    )


def stage_feed(
    lines: DataFrame,
    fields: Mapping[str, str] = FEED_FIELDS,
    staging: StagingConfig = StagingConfig(),
) -> DataFrame:
    """Stage the feed for an external loader; return each staged file's ``uri`` and ``header``."""
    staging_dir, _ = _stage(_parse(lines, fields, for_staging=True), fields, staging)
    return read_headers(lines.sparkSession, staging_dir).select("uri", "header")


def stage_and_load(
    warehouse: Warehouse,
    lines: DataFrame,
    fields: Mapping[str, str] = FEED_FIELDS,
    staging: StagingConfig = StagingConfig(),
) -> DataFrame:
    """Stage events as CSVs named after their source files; load them into one table by header."""
    with scratch_scope():
        events = _stage_and_read_events(
            _parse(lines, fields, for_staging=True), fields, staging
        )
        return warehouse.table(STAGED_TABLE).replace(events)
