"""Groups of ids that pairs connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(ids: DataFrame, pairs: DataFrame) -> DataFrame:
    """(id, group) for every row of `ids` (id); the group is the smallest id reachable by `pairs` (a, b).

    In each step an id takes the smallest group among its own and its neighbours', then the group of that
    group, so chains shorten quickly.  Steps are checkpointed: plans stay short and a lost executor costs
    only the tasks it was running.
    """
    pairs = pairs.select("a", "b").distinct()
    links = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    linked = links.select(F.col("a").alias("id")).distinct()
    groups = linked.withColumn("group", F.col("id")).checkpoint()
    while True:
        near = links.join(groups.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "group")
        least = near.unionByName(groups).groupBy("id").agg(F.min("group").alias("group"))
        jump = groups.select(F.col("id").alias("group"), F.col("group").alias("_further"))
        after = least.join(jump, "group").select("id", F.least("group", "_further").alias("group")).checkpoint()
        before = groups.withColumnRenamed("group", "_before")
        if after.join(before, "id").where(F.col("group") != F.col("_before")).isEmpty():
            break
        groups = after
    return ids.select("id").distinct().join(groups, "id", "left").select("id", F.coalesce("group", "id").alias("group"))
