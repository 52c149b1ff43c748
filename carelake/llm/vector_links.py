"""Near-duplicate embeddings: links between vectors by cosine, exact for every pair.

Vectors are compared in tiles.  A tile's product runs on vectors quantised to 8-bit
integers; each vector's quantisation error is measured, so the product bounds every
cosine from both sides.  Only pairs whose bounds straddle the threshold are computed
again in double precision.  Equal vectors are one row with a count, and a tile returns
counts and a spanning forest, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components, forest
from carelake.llm.shared import stored

TILE_VECTORS = 2048
_RECOMPUTED_AT_ONCE = 1 << 16


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, the scale of each row, and the length of what rounding lost."""
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None])
    # The small factor covers the rounding of these sums themselves.
    return whole.astype(np.int8), scale, np.linalg.norm(unit - whole * scale[:, None], axis=1) * (1 + 1e-9) + 1e-12


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix: the cosine of a's and b's rows, taken in double precision, reaches the threshold."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    unit_a, unit_b = (x / np.abs(x).max(1, keepdims=True) for x in (a, b))
    unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (unit_a, unit_b))
    (qa, sa, ea), (qb, sb, eb) = quantise(unit_a), quantise(unit_b)
    exact = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64  # whole numbers stay exact in it
    product = qa.astype(exact) @ qb.astype(exact).T
    # |cosine - scaled product| <= ea + (1 + ea) eb; first by the tile's largest scales, then pair by pair.
    most = ea.max() + (1 + ea.max()) * eb.max()
    coarse = (threshold - most) / (sa.max() * sb.max())
    near = np.zeros(product.shape, bool)
    rows, cols = np.nonzero(product >= min(coarse * (1 - 1e-6), coarse))
    about = product[rows, cols].astype(np.float64) * sa[rows] * sb[cols]
    error = ea[rows] + (1 + ea[rows]) * eb[cols]
    sure = about - error >= threshold
    near[rows[sure], cols[sure]] = True
    open_ = np.flatnonzero(~sure & (about + error >= threshold))
    for at in range(0, len(open_), _RECOMPUTED_AT_ONCE):
        i, j = rows[open_[at:at + _RECOMPUTED_AT_ONCE]], cols[open_[at:at + _RECOMPUTED_AT_ONCE]]
        near[i, j] = np.einsum("nd,nd->n", unit_a[i], unit_b[j]) >= threshold
    return near


def link_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding): vec_id, n_links, component_id and kept.

    n_links counts the other vectors with a cosine of at least `threshold`; component_id is the smallest
    vec_id reachable over links.  Vectors that are null, empty, zero or hold null or non-finite numbers
    link with nothing, and vectors of different lengths don't link.  An empty table gives no rows.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = stored(vectors.where(usable).groupBy("embedding")
                      .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                      .withColumn("width", F.size("embedding")), "vector-values")
    parts = distinct.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / TILE_VECTORS).cast("int").alias("parts"))
    dealt = (distinct.join(parts, "width")
             .withColumn("part", F.pmod(F.xxhash64("embedding"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("width", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                     "part", "first_id", "copies", "embedding"))

    def tile(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        part, ids, copies = (rows[c].to_numpy() for c in ("part", "first_id", "copies"))
        values = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        a, b = part == rows["first"][0].as_py(), part == rows["second"][0].as_py()
        own = rows["first"][0] == rows["second"][0]
        if not (a.any() and b.any()):
            return pa.table({"id": ids[:0], "links": copies[:0], "parent": ids[:0]})
        near = close_pairs(values[a], values[b], threshold)
        if own:
            np.fill_diagonal(near, False)
        i, j = np.nonzero(near)
        found = [(ids[a], np.bincount(i, copies[b][j], a.sum()))]
        if not own:
            found.append((ids[b], np.bincount(j, copies[a][i], b.sum())))
        child, parent = forest(near, ids[a], ids[b])
        id_ = np.concatenate([x for x, _ in found])
        links = np.concatenate([x for _, x in found]).astype(np.int64)
        some = links > 0
        return pa.table({"id": np.concatenate([id_[some], child]),
                         "links": np.concatenate([links[some], np.zeros(len(child), np.int64)]),
                         "parent": np.concatenate([id_[some], parent])})

    # A fixed number of partitions: a tile's work doesn't show in its size, so small ones must not be merged.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(tasks, "width", "first", "second")
    found = stored(dealt.groupBy("width", "first", "second").applyInArrow(tile, "id long, links long, parent long"),
                   "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("id != parent").select(F.col("id").alias("a"), F.col("parent").alias("b")))
    classes = (distinct.join(links, F.col("first_id") == F.col("id"), "left")
               .join(roots, F.col("first_id") == F.col("node"), "left")
               .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component_id")))
    value = F.when(usable, F.col("embedding"))
    out = vectors.select("vec_id", value.alias("embedding")).join(classes, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
