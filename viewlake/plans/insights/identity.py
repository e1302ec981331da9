"""Identity resolution for accounts that share devices or households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.components import connected_components
from viewlake.operators.joins import lookup_join


def resolve_identity_groups(sessions: DataFrame) -> DataFrame:
    """Return the ID and size of each user's identity group.

    A group is a connected component of users linked by shared devices or households, identified by its
    minimum user ID. Each user is linked only to the minimum user ID of a device or household, so the
    edge count is linear rather than quadratic in the number of accounts that share it.
    """
    identified_sessions = sessions.filter(F.col("user_id").isNotNull())
    link_key = ["link_kind", "link_id"]
    unpivot_expr = "stack(2, 'device', device_id, 'household', household_id) as (link_kind, link_id)"
    user_links = (
        identified_sessions.selectExpr("user_id", unpivot_expr)
        .filter(F.col("link_id") != "")
        .distinct()
    )
    anchors = user_links.groupBy(*link_key).agg(F.min("user_id").alias("anchor"))
    components = connected_components(
        lookup_join(user_links, anchors, link_key, "inner").select("user_id", "anchor")
    )

    members = components.toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    users = lookup_join(
        identified_sessions.select("user_id").distinct(), members, ["user_id"]
    )
    user_groups = users.withColumn("group_id", F.coalesce("group_id", "user_id"))
    return lookup_join(user_groups, group_sizes, ["group_id"]).fillna({"group_size": 1})
