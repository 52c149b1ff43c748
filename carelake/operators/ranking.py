"""Ordered outputs: distributed global ranks and bounded top-k.

A window ordered over a whole table runs in a single task.  `global_rank`
instead range-partitions the rows on the sort key, sorts each partition,
numbers rows inside it and adds the row count of all earlier partitions
(one small row per partition, broadcast).  The partitioned rows are
checkpointed to the session's shared checkpoint folder first: range bounds
come from sampling, and a sample of shuffled input can differ between two
evaluations, so sizes and row numbers must be read from one stored copy.  `top_k` uses a bounded
take-ordered (each task keeps k rows) and ranks only those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], rank_col: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add `rank_col` = 1, 2, 3 ... in `order` (which must be a total order), rows returned in rank order."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    base = (ordered.withColumn("_part", F.spark_partition_id())
            .withColumn("_local", F.monotonically_increasing_id()
                        - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)))
    sizes = base.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    ranked = base.join(F.broadcast(offsets), "_part")
    # Partition i holds ranks below those of partition i + 1 and the broadcast join keeps each
    # partition's rows in place, so sorting inside partitions returns rank order with no shuffle.
    return (ranked.withColumn(rank_col, F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_local", "_offset")
            .sortWithinPartitions(rank_col))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str) -> DataFrame:
    """The first k rows in `order` (a total order) with their rank, in rank order."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long")).orderBy(rank_col)
