"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one vote per shingle of words.  Fingerprints that
differ in at most `max_distance` bits are linked.  The bits are cut into
`max_distance + 3` blocks; two linked fingerprints agree on three whole blocks
at least (pigeonhole), so fingerprints are joined on every choice of three
blocks and the Hamming distance is verified on what meets.  Equal texts and
equal fingerprints are one node, so large groups of copies cost one row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components, forest_of_close_rows
from carelake.llm.shared import stored

HASH_SEED = 42
BITS = 64
AGREEING_BLOCKS = 3
# Fingerprints of one bucket up to this number are compared by a join; larger buckets go through tiles.
JOINED_BUCKET = 32

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the whole text as an unsigned 64-bit integer; 0 where there is no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z are lowered
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, last)], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    votes = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = votes.ravel() * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of `text` as a signed 64-bit integer with the same bits."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            marks = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(marks.view(np.int64))

    return docs.withColumn(name, of_texts(F.col(text)))


def _bucket_keys(mark: Column, max_distance: int) -> Column:
    """One key per choice of the blocks that must agree: the choice's number and the bits of its blocks."""
    blocks = max_distance + AGREEING_BLOCKS
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), AGREEING_BLOCKS)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        mask -= (1 << 64) if mask >= 1 << 63 else 0
        keys.append(F.struct(F.lit(number).cast("byte").alias("choice"), mark.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def close_fingerprints(marks: DataFrame, max_distance: int = 3) -> DataFrame:
    """Edges (a, b) that connect the distinct values of `fingerprint` within `max_distance` bits.

    Buckets of up to JOINED_BUCKET fingerprints give every close pair; larger ones give a spanning
    forest of their close pairs, which connects the same fingerprints.
    """
    keyed = marks.select("fingerprint", F.explode(_bucket_keys(F.col("fingerprint"), max_distance)).alias("key"))
    keyed = keyed.select("fingerprint", "key.choice", "key.bits")
    sizes = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, ["choice", "bits"]), "simhash-buckets")
    small, large = shared.where(F.col("n") <= JOINED_BUCKET), shared.where(F.col("n") > JOINED_BUCKET)
    left = small.select("choice", "bits", F.col("fingerprint").alias("a"))
    right = small.select("choice", "bits", F.col("fingerprint").alias("b"))
    pairs = (left.join(right, ["choice", "bits"])
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # bitwise_count takes the absolute value of signed numbers, so the bits are read as unsigned.
        return np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)[None, :]) <= max_distance

    dense = forest_of_close_rows(large, ["choice", "bits"], "fingerprint", near)
    return pairs.unionByName(dense).distinct()


def _components(marked: DataFrame, row: str, max_distance: int) -> DataFrame:
    """(fingerprint, component, first) per distinct fingerprint of `marked`; first is its smallest `row`."""
    nodes = marked.groupBy("fingerprint").agg(F.min(row).alias("first"))
    roots = connected_components(close_fingerprints(nodes, max_distance))
    labelled = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return labelled.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, fingerprint and component_id.

    component_id is the smallest doc_id reachable over links, the document itself included.  Null and
    empty texts have fingerprint 0 and are linked like any other; an empty table gives no rows.
    """
    marked = stored(with_fingerprint(docs.select("doc_id", "text"), shingle_words)
                    .select("doc_id", "fingerprint"), "simhash-fingerprints")
    labelled = _components(marked, "doc_id", max_distance)
    firsts = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = labelled.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of `docs` that stand for their group: one document per component, all columns kept.

    The smallest doc_id of a component is kept, a null one only where there is no other.  Rows are told
    apart by doc_id and text, so different texts are kept also where they share a doc_id or have none.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5("text").alias("digest"))
    marked = stored(with_fingerprint(docs.select("doc_id", "text"), shingle_words)
                    .select(row.alias("row"), "fingerprint"), "simhash-fingerprints")
    kept = _components(marked, "row", max_distance).groupBy("component").agg(F.min("first").alias("_simhash_row"))
    row = row.cast(marked.schema["row"].dataType)  # of one type on both sides, the texts are shuffled once
    return (docs.withColumn("_simhash_row", row).join(kept, "_simhash_row", "left_semi")
            .dropDuplicates(["_simhash_row"]).select(docs.columns))
