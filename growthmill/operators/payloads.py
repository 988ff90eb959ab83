"""Serialize user profiles as JSON requests for the analytics API."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from growthmill.functions.documents import to_lossless_json
from growthmill.operators.frames import (
    empty_as_null,
    non_finite_as_null,
    normalize_flags,
)
from growthmill.operators.ordering import number_rows

# Maximum number of updates the API accepts per request.
BATCH_SIZE = 2000

# Property display names in the analytics tool; "$" marks its built-in properties.
DISPLAY_NAMES = {
    "user_id": "Internal User ID",
    "full_name": "$name",
    "email": "$email",
    "created_at_utc": "Account Created at (UTC)",
    "is_customer": "Is Customer",
    "n_purchases": "Number of Purchases",
    "last_purchase_utc": "Last Purchase (UTC)",
    "total_revenue": "Total Revenue",
    "clv": "CLV",
    "cac": "Customer Acquisition Cost",
    "persona": "Marketing Persona",
    "updated_at_utc": "Updated at (UTC)",
}
FLAG_PROPERTIES = ("is_customer",)


def profile_payloads(
    profiles: DataFrame,
    token: str,
    display_names: Mapping[str, str] = DISPLAY_NAMES,
    flag_columns: Sequence[str] = FLAG_PROPERTIES,
) -> DataFrame:
    """Build an update ``payload`` for each user that sets every column except ``row_hash``.

    Columns without a display name keep their column name. Missing values are sent as null to
    clear the property. Setting ``$ip`` to "0" stops the API geolocating users by the sender's IP.
    """
    present_flags = [name for name in flag_columns if name in profiles.columns]
    normalized = normalize_flags(
        non_finite_as_null(empty_as_null(profiles)), present_flags
    )
    properties = [
        col(name).alias(display_names.get(name, name))
        for name in profiles.columns
        if name != "row_hash"
    ]
    update = struct(
        lit(token).alias("$token"),
        col("user_id").alias("$distinct_id"),
        lit("0").alias("$ip"),
        struct(*properties).alias("$set"),
    )
    return normalized.select("user_id", to_lossless_json(update).alias("payload"))


def batch_payloads(payloads: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch payloads in user ID order into the fewest JSON arrays of up to ``batch_size`` items."""
    if batch_size < 1:
        raise ValueError(f"a batch must hold at least one update, not {batch_size}")
    sorted_payloads = sort_array(collect_list(struct("position", "payload")))["payload"]
    return (
        number_rows(payloads, ["user_id"])
        .groupBy(ceil(col("position") / batch_size).alias("batch_no"))
        .agg(
            count("*").cast("int").alias("n_profiles"),
            F.min("user_id").alias("first_user_id"),
            F.max("user_id").alias("last_user_id"),
            concat(lit("["), array_join(sorted_payloads, ","), lit("]")).alias("body"),
        )
    )


def unpack_bodies(
    bodies: DataFrame,
    schema: StructType,
    display_names: Mapping[str, str] = DISPLAY_NAMES,
) -> DataFrame:
    """Parse request bodies into one row per update, using the given profile schema."""
    fields = [field for field in schema if field.name != "row_hash"]
    display_fields = [
        StructField(display_names.get(f.name, f.name), f.dataType) for f in fields
    ]
    updates = from_json(
        "body", ArrayType(StructType().add("$set", StructType(display_fields)))
    )
    return bodies.select(inline(updates["$set"])).toDF(
        *(field.name for field in fields)
    )
