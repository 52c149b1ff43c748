"""Vector links, SimHash groups and I-Match fingerprints against brute force on small rows."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carelake.llm import components, simhash
from carelake.llm.components import connected_components
from carelake.llm.imatch import as_text, fingerprint, lexicon, likeness
from carelake.llm.vector_links import close_pairs, link_vectors


def _roots(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    rng.shuffle(pairs)
    pairs = [p if rng.random() < 0.5 else p[::-1] for p in pairs]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = _roots({n for p in pairs for n in p}, pairs)
    assert found == {n: c for n, c in expected.items() if n != c}


def test_links_equal_brute_force_in_double_precision(spark, monkeypatch):
    monkeypatch.setattr("carelake.llm.vector_links.TILE_VECTORS", 40)
    rng = np.random.default_rng(0)
    base = rng.standard_normal((30, 16))
    x = (base[rng.integers(0, 30, 200)] + rng.standard_normal((200, 16)) * rng.uniform(0, 0.6, (200, 1))).astype(np.float32)
    x[50:80] = x[50]  # a group of equal vectors
    x[80] = x[50] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [float("inf")], [1.0] * 15 + [None], [1.0, 2.0]]
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(x)] + [(1000 + i, v, "extra") for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, links string")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    roots = _roots(range(200), zip(*np.nonzero(near)))
    for i in range(200):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (near[i].sum(), roots[i], roots[i] == i)
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i in range(1000, 1007))


def test_pairs_next_to_the_threshold_are_decided_exactly():
    rng = np.random.default_rng(1)
    a = rng.standard_normal((300, 64))
    side = rng.standard_normal((300, 64))
    side -= (side * a).sum(1, keepdims=True) / (a * a).sum(1, keepdims=True) * a
    side *= np.linalg.norm(a, axis=1, keepdims=True) / np.linalg.norm(side, axis=1, keepdims=True)
    cosine = 0.9 + np.linspace(-1e-3, 1e-3, 300)[:, None]
    b = cosine * a + np.sqrt(1 - cosine ** 2) * side
    assert np.array_equal(np.diag(close_pairs(a, b, 0.9)), cosine[:, 0] >= 0.9)


def _slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in [None, "", " \n", "One", "one two", "A b C d", "É é\u00a0x\x0b y z w", "a b c " * 50]:
        assert simhash.fingerprint(text) == _slow_fingerprint(text)


def test_groups_equal_brute_force_also_in_crowded_buckets(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "JOINED_BUCKET", 4)
    monkeypatch.setattr(components, "TILE_ROWS", 5)
    rng = random.Random(3)
    base = [rng.choice(["red", "green", "blue", "tall", "small", "old"]) + str(rng.randint(0, 30)) for _ in range(300)]
    texts = [None, "", "only", "x y", "x y"]
    for i in range(60):
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(300)] = f"new{rng.randint(0, 99)}"
        texts.append(" ".join(words))
    texts += [" ".join(rng.sample(base, 40)) for _ in range(10)]
    docs = documents(*enumerate(texts))
    marks = [simhash.fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 3]
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    expected = _roots(range(len(texts)), pairs)
    assert found == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("joined_bucket", [1, 32])
def test_the_highest_bit_counts_like_any_other(spark, monkeypatch, joined_bucket):
    monkeypatch.setattr(simhash, "JOINED_BUCKET", joined_bucket)
    half = [0, 0b11]
    other = [1 << 63 | 1 << 20, 1 << 63 | 1 << 20 | 0b11 << 40]  # only its first is close to the half above: bits 63 and 20
    marks = [*half, *other, 0b1111 << 60]  # the last differs from 0 in four bits
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    edges = simhash.close_fingerprints(spark.createDataFrame([(m,) for m in signed], "fingerprint long"))
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert {m: found.get(m, m) for m in signed} == {**dict.fromkeys(signed[:4], min(signed[:4])), signed[4]: signed[4]}


def test_different_texts_stay_where_ids_are_null_or_shared(documents):
    rng = random.Random(7)
    a, b, c, d, e = (" ".join(f"word{rng.randint(0, 999)}" for _ in range(50)) for _ in range(5))
    docs = documents((None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, e), (None, e), (3, c), (None, None))
    kept = [(r["doc_id"], r["text"]) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (1, c), (1, d), (2, e), (None, None)], key=str)


def test_imatch_tells_an_edited_text_from_another(documents):
    rng = random.Random(4)
    terms = [f"term{i}" for i in range(400)]
    texts = [" ".join(rng.sample(terms, 60)) for _ in range(80)]
    edited = [" ".join(t.split()[:45] + rng.sample(terms, 15)) for t in texts]
    docs = documents(*enumerate(texts), (100, None), (101, ""), (102, "..."), (103, "solo"))
    words = lexicon(docs, band=(0.02, 0.5))
    rows = docs.where("doc_id < 80").join(
        documents(*enumerate(edited)).select("doc_id", F.col("text").alias("edited")), "doc_id")
    mark, other = fingerprint(F.col("text"), words), fingerprint(F.col("edited"), words)
    near = rows.select(likeness(mark, other).alias("edited"), likeness(mark, mark).alias("same"),
                       likeness(mark, fingerprint(F.lit(texts[0]), words)).alias("first"), "doc_id").collect()
    assert all(r["same"] == 1 for r in near)
    assert np.mean([r["edited"] for r in near]) > 5 * np.mean([r["first"] for r in near if r["doc_id"]])
    odd = {r["doc_id"]: r["m"] for r in docs.where("doc_id >= 100").select("doc_id", as_text(mark).alias("m")).collect()}
    assert odd[100] == odd[101] == odd[102] != odd[103]
