"""Connected components of links between rows, without gathering a component in one place."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.shared import stored

# Rows of a bucket that one tile compares with as many others.
TILE_ROWS = 2048


def _is_star(edges: DataFrame) -> bool:
    """True when every node has one parent and no parent has a parent."""
    shape = edges.agg(F.count(F.lit(1)).alias("edges"), F.count_distinct("u").alias("nodes")).first()
    if shape["edges"] != shape["nodes"]:
        return False
    return edges.select(F.col("v").alias("u")).join(edges, "u", "left_semi").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns a, b) that isn't its component's smallest node.

    Alternates large-star and small-star steps: each links a node's neighbours to the smallest node
    around it.  Steps are joins and minimums per node, so the neighbours of a node with very many
    links stay spread over tasks.  Each step's edges are stored, which keeps the lineage short.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = stored(pairs, "components")
    while not _is_star(pairs):
        around = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (around.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = stored(large, "components")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        pairs = stored(small, "components")
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))


def forest(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the same values as the links near[i, j] between a[i] and b[j], one per linked value."""
    if not near.any():
        return a[:0], a[:0]
    rows, cols = near.any(1), near.any(0)
    near, a, b = near[np.ix_(rows, cols)], a[rows], b[cols]
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    label, at_a, at_b = np.arange(len(values)), place[:len(a)], place[len(a):]
    while True:
        before = label.copy()
        np.minimum.at(label, at_a, np.where(near, label[at_b], len(values)).min(1))
        np.minimum.at(label, at_b, np.where(near, label[at_a][:, None], len(values)).min(0))
        label = label[label]
        if np.array_equal(before, label):
            child = label != np.arange(len(values))
            return values[child], values[label[child]]


def forest_of_close_rows(buckets: DataFrame, keys: list[str], value: str,
                         near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Edges (a, b) that connect the values of each bucket for which `near` holds.

    `buckets` has the bucket's `keys`, its number of rows `n` and a long `value`.  A bucket is dealt
    into parts of about TILE_ROWS rows and every two parts meet in one task, so no task holds a whole
    bucket, and a task returns at most one edge per row.
    """
    parts = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    dealt = buckets.withColumn("part", F.pmod(F.xxhash64(value), parts).cast("int")).withColumn("parts", parts)
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.select(*keys, value, "part", F.least("part", "other").alias("first"),
                         F.greatest("part", "other").alias("second"))

    def edges(tile: pd.DataFrame) -> pd.DataFrame:
        values, part = tile[value].to_numpy(), tile["part"].to_numpy()
        a, b = values[part == tile["first"].iat[0]], values[part == tile["second"].iat[0]]
        child, parent = forest(near(a, b), a, b)
        return pd.DataFrame({"a": child, "b": parent})

    return tiles.groupBy(*keys, "first", "second").applyInPandas(edges, "a long, b long")
