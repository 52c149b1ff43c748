"""The Merkle manifest against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carelake.llm.merkle import folded_root, row_digest, verify, with_proofs


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _tree(leaves, fanout):
    """Root, and the (left, right) digests of each leaf's way there."""
    ways, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            first = i - i % fanout
            way.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + fanout])))
        at = [i // fanout for i in at]
        nodes = [_hash("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], ways


@pytest.mark.parametrize("fanout, block_levels", [(2, 0), (2, 2), (3, 1), (2, 12)])
def test_proofs_equal_plain_tree(spark, fanout, block_levels):
    sizes = {None: 1, "": 2, "B": 13, "a": 37, "é": 8}
    rows = [(i if i != 5 else None, lang, f"{lang} {i}", "old") for lang, n in sizes.items() for i in range(n)]
    rows.append(rows[10])
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string")
    table = table.withColumn("leaf", row_digest("doc_id", "lang", "text")).repartition(5)
    found = with_proofs(table, "lang", "doc_id", fanout=fanout, block_levels=block_levels).collect()

    def digest(row):
        return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (-1 if r[0] is None else r[0], digest(r)))
              for lang in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))]
    trees = [_tree([digest(r) for r in group], fanout) for group in groups]
    root, above = _tree([subroot for subroot, _ in trees], fanout)
    expected = [(*row[:3], digest(row), subroot, root, way + top) for group, (subroot, ways), top in zip(groups, trees, above)
                for row, way in zip(group, ways)]
    got = [(r["doc_id"], r["lang"], r["text"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_changed_rows_fail_and_others_pass(spark, documents):
    docs = documents(*[(i, f"text {i}", "s") for i in range(20)], (30, None), (31, ""))
    rows = docs.withColumn("leaf", row_digest("doc_id", "text"))
    changed = F.when(F.col("doc_id") % 5 == 0, row_digest("doc_id", F.concat("text", F.lit("!")))).otherwise(F.col("leaf"))
    found = verify(with_proofs(rows.withColumn("now", changed), "source", "doc_id", block_levels=2), "now").collect()
    # A null text stays null when something is appended, so row 30 hasn't changed.
    assert {r["doc_id"] for r in found if not r["verified"]} == {0, 5, 10, 15}
    assert all(r["proof_sha256"] == _hash("".join(s["left"] + s["right"] for s in r["proof"])) for r in found)


def test_stored_manifest_checks_a_later_copy(spark, documents):
    manifest = with_proofs(documents((1, "a"), (2, "b"), (3, "c")).withColumn("leaf", row_digest("doc_id", "text")), "source", "doc_id")
    later = documents((1, "a"), (2, "B")).withColumn("now", row_digest("doc_id", "text")).select("doc_id", "now")
    rows = manifest.join(later, "doc_id").select("doc_id", (folded_root(F.col("now"), F.col("proof")) == F.col("root")).alias("same"))
    assert {tuple(r) for r in rows.collect()} == {(1, True), (2, False)}


def test_empty_table_and_single_row(spark, documents):
    one = documents((1, None)).withColumn("leaf", row_digest("doc_id"))
    assert with_proofs(one.limit(0), "source", "doc_id").count() == 0
    row = with_proofs(one, "source", "doc_id").first()
    assert row["leaf"] == row["subroot"] == row["root"]
    assert row["proof"] == []
