"""Draw the documents that most resemble a target corpus, by hashed word features.

Every run of words is a feature and falls into one of `buckets` buckets.  A bucket gains the logarithm
of how much more frequent it is in the target than in the documents, and a document weighs the sum of
its features' gains.  Random noise on the weights turns "the highest ones" into a weighted sample
without replacement.  Where the draw ends is found by counting rows beyond a few values at a time,
so no sort of all documents is needed; only the drawn ones are put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.shared import stored
from carelake.operators.ranking import global_rank

# Features whose bucket a worker keeps; when there are more, it forgets them all and goes on.
KEPT_FEATURES = 1_000_000
# Values that one counting job tries between the bounds known so far.
TRIED_VALUES = 32
LAST = (1 << 63) - 1
_ROW = "_draw_row"

# Letters A-Z become lower case; all ASCII characters but letters and digits separate words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


class FeatureBuckets(dict):
    """The bucket of each feature, computed when first met."""

    def __init__(self, buckets: int, max_words: int):
        self._buckets, self._max_words = buckets, max_words

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KEPT_FEATURES:
            self.clear()
        found = self[feature] = zlib.crc32(feature) % self._buckets
        return found

    def of(self, text: str | None) -> np.ndarray:
        """The buckets of all features of the whole text, repeats included; none for null."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
        runs = words + [b" ".join(words[i:i + n]) for n in range(2, self._max_words + 1)
                        for i in range(len(words) - n + 1)]
        return np.fromiter(map(self.__getitem__, runs), dtype=np.int64, count=len(runs))


def feature_counts(texts: DataFrame, buckets: int = 10_000, max_words: int = 1) -> DataFrame:
    """(bucket, n): how many features of all `text` values fall into each bucket that has any."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = FeatureBuckets(buckets, max_words), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(known.of(text), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = texts.select("text").mapInPandas(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, max_words: int = 1) -> list[int]:
    """Gain of each bucket in thousandths: the logarithm of its share in `target` over that in `docs`, rounded down.

    Each bucket counts one feature more than it has, so all logarithms exist.
    """
    counts = np.zeros((2, buckets), dtype=np.int64)
    for side, texts in enumerate((docs, target)):
        for row in feature_counts(texts, buckets, max_words).collect():  # one row per bucket at most
            counts[side, row["bucket"]] = row["n"]
    here, there = counts.tolist()
    all_here, all_there = sum(here) + buckets, sum(there) + buckets
    return [math.floor(1000 * math.log((t + 1) * all_here / ((s + 1) * all_there))) for s, t in zip(here, there)]


def with_weight(docs: DataFrame, gains: list[int], max_words: int = 1) -> DataFrame:
    """Add n_features and weight (the sum of the features' gains) of the whole `text`; both 0 for null and empty texts.

    Columns of these names are replaced.
    """
    gain = np.array(gains, dtype=np.int64)

    @F.pandas_udf("n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = FeatureBuckets(len(gain), max_words)
        for texts in batches:
            rows = [(len(found), gain[found].sum()) for found in map(known.of, texts)]
            yield pd.DataFrame(rows, columns=["n_features", "weight"], dtype="int64")

    weighed = docs.withColumn("_weighed", weigh(F.col("text")))
    return weighed.withColumns({"n_features": F.col("_weighed.n_features"), "weight": F.col("_weighed.weight")}
                               ).drop("_weighed")


def noise(seed: int, key: Column) -> Column:
    """Gumbel noise in thousandths, rounded down, from the seed and the row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def smallest_from(rows: DataFrame, value: str, wanted: int) -> tuple[int, int]:
    """The `wanted`-th smallest long in column `value`, and how many rows have a smaller one.

    Each job counts the rows below several values between the bounds, which narrows them until they meet.
    """
    low, high = (int(v) for v in rows.agg(F.min(value), F.max(value)).first())
    below = 0
    while low < high:
        step = -(-(high - low) // TRIED_VALUES)
        tried = list(range(low, high, step))
        upto = rows.agg(*[F.count_if(F.col(value) <= t).alias(str(i)) for i, t in enumerate(tried)]).first()
        reached = next((i for i, n in enumerate(upto) if n >= wanted), len(tried))
        if reached:
            below, low = upto[reached - 1], tried[reached - 1] + 1
        if reached < len(tried):
            high = tried[reached]
    return low, below


def with_score(docs: DataFrame, target: DataFrame, buckets: int = 10_000, max_words: int = 1, seed: int = 0) -> DataFrame:
    """`docs` with n_features, weight and score: how much each resembles the texts of `target`, with noise to draw by.

    Features are runs of 1 to `max_words` words.  Null and empty texts weigh 0.  Columns of the three names are replaced.
    """
    weighed = with_weight(docs, bucket_gains(docs, target, buckets, max_words), max_words)
    return weighed.withColumn("score", F.col("weight") + noise(seed, F.col("doc_id")))


def draw(scored: DataFrame, percent: int = 10, min_features: int = 20) -> DataFrame:
    """All rows of `scored` with their rank in the draw, 1, 2, 3 ... by falling score, or null if they aren't drawn.

    Drawn are `percent` per cent, rounded down, of the rows with `min_features` features or more.  Ties go to the
    smaller doc_id (an integer, null last); rows that share it too are taken in any order, each by itself.  A column
    called rank is replaced, and an empty table gives no rows.
    """
    rows = stored(scored.drop("rank").withColumn(_ROW, F.monotonically_increasing_id()), "draw")
    by = [-F.col("score"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), F.col(_ROW)]
    tied, drawn = F.col("n_features") >= min_features, F.lit(False)
    left = rows.where(tied)
    wanted = percent * left.count() // 100
    for column in by if wanted else []:
        value, below = smallest_from(left.select(column.alias("value")), "value", wanted)
        drawn, tied = drawn | (tied & (column < value)), tied & (column == value)
        left, wanted = left.where(column == value), wanted - below
        if left.count() == wanted:
            drawn = drawn | tied
            break
    taken = global_rank(rows.where(drawn), [c.asc() for c in by], "rank")
    return taken.unionByName(rows.where(~drawn).withColumn("rank", F.lit(None).cast("long"))).drop(_ROW)
