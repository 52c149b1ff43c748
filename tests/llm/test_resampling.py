"""The importance draw against a plain version on small invented rows."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from carelake.llm import resampling


def _features(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def _expected(docs, target, percent, least, buckets, most, seed):
    def count(texts):
        counts = [0] * buckets
        for text in texts:
            for feature in _features(text, most):
                counts[zlib.crc32(feature.encode()) % buckets] += 1
        return counts

    here, there = count(t for _, t in docs), count(target)
    gain = [math.floor(1000 * math.log((t + 1) * (sum(here) + buckets) / ((s + 1) * (sum(there) + buckets))))
            for s, t in zip(here, there)]
    rows = []
    for doc_id, text in docs:
        found = _features(text, most)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(rows, key=str)


@pytest.mark.parametrize("percent, most", [(0, 1), (10, 1), (50, 2), (100, 1)])
def test_draw_equals_plain_version(spark, percent, most):
    rng = random.Random(percent)
    words = ["Alpha", "beta", "GAMMA", "délta", "e9", "É", "x_y", "it's"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 12)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "beta " * 5000), (None, "beta beta beta beta"), (7, docs[7][1]), (7, docs[7][1])]
    target = ["beta délta beta", None, "", "É e9 beta"]
    table = spark.createDataFrame([(*d, "old", 1.5) for d in docs], "doc_id long, text string, rank string, weight double")
    scored = resampling.with_score(table, spark.createDataFrame([(t,) for t in target], "text string"), 50, most, seed=9)
    found = resampling.draw(scored, percent, 4).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(list, found), key=str) == _expected(docs, target, percent, 4, 50, most, 9)


def test_ties_go_to_the_smaller_id_and_rows_alike_are_drawn_singly(spark):
    rows = [(5, 10), (3, 10), (9, 10), (None, 10), (3, 10), (1, 2), (8, 70)]
    scored = spark.createDataFrame(rows, "doc_id long, score long").withColumn("n_features", F.lit(20))
    drawn = resampling.draw(scored, percent=50).where("rank is not null").orderBy("rank").collect()
    assert [(r["doc_id"], r["rank"]) for r in drawn] == [(8, 1), (3, 2), (3, 3)]
    drawn = resampling.draw(scored, percent=29).where("rank is not null").orderBy("rank").collect()
    assert [r["doc_id"] for r in drawn] == [8, 3]


def test_draw_from_an_empty_table(spark, documents):
    docs = documents((1, "a")).limit(0)
    assert resampling.draw(resampling.with_score(docs, docs)).count() == 0


@pytest.mark.parametrize("wanted", [1, 500, 1000])
def test_smallest_from_finds_the_place_in_few_jobs(spark, wanted):
    rng = random.Random(wanted)
    values = [rng.choice([-(1 << 40), 0, 3, rng.randint(-10**9, 10**9)]) for _ in range(1000)]
    value, below = resampling.smallest_from(spark.createDataFrame([(v,) for v in values], "v long"), "v", wanted)
    assert value == sorted(values)[wanted - 1]
    assert below == sum(v < value for v in values)
