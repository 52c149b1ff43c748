"""A Merkle manifest: one digest for a whole table, and for every row a short proof that it is part of it.

Rows are leaves of one tree per group, and the groups' roots are leaves of the tree above them.  Every
`fanout` consecutive nodes make the node over them, so any change of a row changes all digests up to the root.

A group's leaves are cut into aligned blocks, each hashed in one task.  The blocks then exchange the roots
of their subtrees as in a butterfly: in each round `fanout` blocks, which stand at the same place of
neighbouring subtrees, swap these and all hash the node above.  After the last round every block holds the
root and its own way there, so nothing has to be handed down the tree again.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from carelake.llm.shared import stored
from carelake.operators.ranking import global_rank

# Levels of the tree within a block; a block holds fanout ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
_PROOF = ArrayType(StructType().add("left", "string").add("right", "string"))


def row_digest(*columns: str | Column) -> Column:
    """Lower-case hex SHA-256 of a row: `-` for each null, else the value's length in bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to: that of the manifest, unless the row has changed."""
    return F.aggregate(proof, digest, lambda at, side: F.sha2(F.concat(side["left"], at, side["right"]).cast("binary"), 256))


def _height(leaves: int, fanout: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // fanout), levels + 1
    return levels


def _subtree(leaves: list[str], levels: int, fanout: int) -> list[list[str]]:
    """The nodes of a subtree level by level, from the leaves to `levels` above them."""
    nodes = [leaves]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return nodes


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """(tree, block, subroot, upper) from (tree, block, node, rounds): each block's root and its proof above the block."""
    # Empty blocks fill up each tree, so that every block has its partners; they hold no node until they receive one.
    room = F.pow(F.lit(fanout), F.col("rounds")).cast("long")
    sizes = blocks.groupBy("tree", "rounds").agg((F.max("block") + 1).alias("blocks"))
    fill = sizes.where(F.col("blocks") < room).select(
        "tree", F.explode(F.sequence("blocks", room - 1)).alias("block"), F.lit(None).cast("string").alias("node"), "rounds")
    at = (blocks.select("tree", "block", "node", "rounds", F.lit(True).alias("filled"))
          .unionByName(fill.withColumn("filled", F.lit(False))).withColumn("upper", F.array().cast(_PROOF)))
    for done in range(blocks.agg(F.max("rounds")).first()[0] or 0):
        width, open_ = fanout ** done, F.col("rounds") > done
        digit = F.floor(F.col("block") / width) % fanout
        first = F.col("block") - F.when(open_, digit * width).otherwise(0)  # blocks of finished trees stay by themselves
        runs = at.groupBy("tree", "rounds", first.alias("first")).agg(
            F.array_sort(F.collect_list(F.struct("block", "node", "filled", "upper"))).alias("run"))  # at most `fanout` rows
        nodes = F.array_join("run.node", "")  # leaves out the empty subtrees

        def beside(keep: Callable[[Column], Column]) -> Column:
            return F.array_join(F.transform(F.filter("run", keep), lambda r: r["node"]), "")

        sides = F.struct(beside(lambda r: r["block"] < F.col("own.block")).alias("left"),
                         beside(lambda r: r["block"] > F.col("own.block")).alias("right"))
        each = (runs.withColumn("above", F.when(nodes != "", F.sha2(nodes.cast("binary"), 256)))
                .withColumn("own", F.explode("run"))
                .select("tree", "own.block", F.when(open_, F.col("above")).otherwise(F.col("own.node")).alias("node"), "rounds",
                        "own.filled",
                        F.when(open_, F.concat("own.upper", F.array(sides))).otherwise(F.col("own.upper")).alias("upper")))
        at = stored(each, "merkle-round")  # keeps plan and lineage short
    return at.where("filled").select("tree", "block", F.col("node").alias("subroot"), "upper")


def _proved_blocks(leaves: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """(tree, block, subroot, upper) of all blocks of `leaves` (tree, size, at, block, leaf)."""

    def root(rows: pa.Table) -> pa.Table:
        height = _height(rows["size"][0].as_py(), fanout)
        levels = min(block_levels, height)
        top = _subtree(rows.sort_by("at")["leaf"].to_pylist(), levels, fanout)[-1]
        return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "node": top,
                         "rounds": pa.array([height - levels], pa.int32())})

    blocks = (leaves.select("tree", "size", "at", "block", "leaf").groupBy("tree", "block")
              .applyInArrow(root, "tree long, block long, node string, rounds int"))
    return _exchange(stored(blocks, "merkle-blocks"), fanout)


def _proved_leaves(leaves: DataFrame, blocks: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """`leaves` with the `subroot` and `root` of their block and their own `proof`."""
    kept = leaves.columns

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        levels = min(block_levels, _height(rows["size"][0].as_py(), fanout))
        left, right, places, place = [], [], [], np.arange(len(rows))
        for nodes in _subtree(rows["leaf"].to_pylist(), levels, fanout)[:-1]:
            places.append(place + len(left))
            starts = [i - i % fanout for i in range(len(nodes))]
            left += ["".join(nodes[a:i]) for i, a in enumerate(starts)]
            right += ["".join(nodes[i + 1:a + fanout]) for i, a in enumerate(starts)]
            place = place // fanout
        for side in block["upper"][0].as_py():
            places.append(np.full(len(rows), len(left)))
            left.append(side["left"])
            right.append(side["right"])
        sides = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        order = np.stack(places, axis=1).ravel() if places else np.arange(0)
        ends = np.arange(len(rows) + 1, dtype=np.int32) * len(places)
        found = {c: rows[c] for c in kept}
        for name in ("subroot", "root"):
            found[name] = pa.array([block[name][0].as_py()] * len(rows), pa.string())
        return pa.table(found | {"proof": pa.ListArray.from_arrays(ends, sides.take(pa.array(order, pa.int64())))})

    schema = StructType([*leaves.schema]).add("subroot", "string").add("root", "string").add("proof", _PROOF)
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def _blocked(leaves: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    return leaves.withColumn("block", F.floor(F.col("at") / fanout ** block_levels))


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 2,
                block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row of `rows` with the root of its group (`subroot`), the `root` of all and its `proof`.

    `leaf` holds the rows' digests.  A group's leaves stand in ascending `order`, null first, and rows equal in that
    by digest; the groups stand in ascending order too, null first.  `proof` lists, from the leaf's level up to the
    root, the digests that stand left and right of the way, so `folded_root` leads from the leaf to the root.
    Repeated rows are leaves of their own.  Columns of the three names are replaced, and an empty table gives no rows.
    """
    names = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    packed = rows.select(F.struct(*names).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"),
                         F.col(leaf).alias("leaf"))
    ranked = global_rank(packed, [F.col(c).asc_nulls_first() for c in ("group", "order", "leaf")], "rank")
    # A tree is known by the rank of its first leaf.
    trees = ranked.groupBy("group").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size"))
    trees = stored(trees.withColumnRenamed("group", "of"), "merkle-trees")
    leaves = ranked.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "row", "leaf", "tree", "size", (F.col("rank") - F.col("tree")).alias("at"))
    leaves = _blocked(leaves, fanout, block_levels)

    blocks = _proved_blocks(leaves, fanout, block_levels)
    tops = global_rank(blocks.where("block = 0").select("tree", "subroot"), [F.col("tree")], "rank")
    tops = tops.select(F.col("tree").alias("below"), F.col("subroot").alias("leaf"), F.lit(0).cast("long").alias("tree"),
                       F.lit(trees.count()).cast("long").alias("size"), (F.col("rank") - 1).alias("at"))
    tops = _blocked(tops, fanout, block_levels)
    above = _proved_blocks(tops, fanout, block_levels).withColumn("root", F.col("subroot"))
    above = _proved_leaves(tops, above, fanout, block_levels).select(F.col("below").alias("tree"), "root", "proof")
    blocks = blocks.join(above, "tree").select("tree", "block", "subroot", "root", F.concat("upper", "proof").alias("upper"))
    return _proved_leaves(leaves, blocks, fanout, block_levels).select("row.*", "subroot", "root", "proof")


def verify(proved: DataFrame, digest: str) -> DataFrame:
    """Add what the proofs of a manifest say of the rows whose present digests are in column `digest`.

    `folded_root` is the root that digest and proof lead to, and `verified` tells whether it is the manifest's: true
    unless the row has changed.  `proof_sha256` is the digest of all digests in the proof.
    """
    beside = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return (proved.withColumn("proof_sha256", F.sha2(beside.cast("binary"), 256))
            .withColumn("folded_root", folded_root(F.col(digest), F.col("proof")))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
