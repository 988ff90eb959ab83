"""Identity resolution: clusters of devices and users connected through sign-ins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from growthmill.operators.components import connected_components, relabel
from growthmill.operators.joins import lookup_join
from growthmill.runtime import materialize


def identity_clusters(stitching: DataFrame) -> DataFrame:
    """Return the minimum user id and the user and visitor counts of each visitor's cluster.

    Edges link each visitor's other users to its minimum user id. This keeps the graph linear in the
    input size however many users share a device, and excludes the many single-user devices.
    """
    min_users = materialize(
        stitching.groupBy("visitor_id").agg(F.min("user_id").alias("cluster"))
    )
    links = stitching.filter(col("user_id").isNotNull())
    components = connected_components(
        lookup_join(links, min_users, on="visitor_id", spread_by="user_id").select(
            col("user_id").alias("a"), col("cluster").alias("b")
        )
    )
    visitors = materialize(relabel(min_users, "cluster", components))
    user_stats = components.groupBy(col("leader").alias("cluster")).agg(
        F.min("node").alias("smallest_user"), count("*").alias("n_users")
    )
    visitor_counts = visitors.groupBy("cluster").agg(count("*").alias("n_visitors"))
    return lookup_join(
        visitors, user_stats, visitor_counts, on="cluster", spread_by="visitor_id"
    ).select(
        "visitor_id",
        coalesce("smallest_user", "cluster").alias("cluster_user_id"),
        coalesce("n_users", col("cluster").isNotNull().cast("long")).alias("n_users"),
        coalesce("n_visitors", lit(1)).alias("n_visitors"),
    )
