"""Mix sources to target weights by capped water-filling.

Every source gets a share of all words by its weight.  A source can be repeated
`max_epochs` times at most; what it can't fill is shared out again by weight
among the others until no source is above its limit.  A source's target is met
with whole passes over its documents and one partial pass, which takes documents
in a seeded random order up to the one nearest to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.shared import stored
from carelake.operators.ranking import global_rank

WORD = r"[^\x20\x09-\x0D]+"
# The random order is cut into so many bins per source; only the bin where the partial pass ends is ordered.
BINS = 4096
# Columns that `mix` adds; columns of these names in its input are replaced.
MIXED = ("mix_size", "mix_source_size", "mix_target", "mix_taken")


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in code point order, null last, take `weights` in turn.  The level (words per unit of
    weight) is found by repeated sums over the sources; a source is capped once the level reaches
    max_epochs times its size per unit of weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs),
                    "mix-sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, None
    while True:
        full = F.col("most") <= F.col("weight") * level
        sums = ranked.agg(F.count_if(full).alias("capped"),
                          F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)).alias("filled"),
                          F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open")).first()
        if sums["capped"] == capped or not sums["open"]:
            break
        capped, level = sums["capped"], (total - sums["filled"]) / sums["open"]
    target = F.least(F.col("weight") * level, F.col("most").cast("double"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Every row of `docs` with the words the mix takes of it.

    Added columns: mix_size (words of the text), mix_source_size, mix_target (words of its source and
    their target) and mix_taken (words taken, repeats counted).  Documents are taken whole: the partial
    pass takes the one in which it reaches the target only if that comes nearer to it than leaving it
    out.  Null and empty texts have no words and take none.  Rows alike get the same total in any order,
    and reruns agree.  Columns of the four names are replaced; all others stay as they are.
    """
    kept = F.struct(*[c for c in docs.columns if c not in MIXED]).alias("row")
    sized = (docs.select(kept, "source", "doc_id", word_count(F.col("text")).alias("size"),
                         F.xxhash64(F.lit(seed), "doc_id").alias("order"))
             .withColumn("bin", F.pmod("order", F.lit(BINS))))
    bins = stored(sized.groupBy("source", "bin").agg(F.sum("size").alias("size")), "mix-bins")
    targets = source_targets(bins.select("source", "size"), weights, max_epochs)
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("bin")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    words = F.round("target").cast("long")
    some = F.col("source_size") > 0
    plan = targets.select(F.col("source").alias("of"), "source_size", "target",
                          F.when(some, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0).alias("passes"),
                          F.when(some, words % F.col("source_size")).otherwise(0).alias("rest"))
    ends = (bins.withColumn("before", before)
            .join(plan.select("of", "rest"), F.col("source").eqNullSafe(F.col("of")))
            .where("before <= rest and rest < before + size")
            .select(F.col("source").alias("end_of"), F.col("bin").alias("end_bin"), "before"))
    plan = stored(plan.join(ends, F.col("of").eqNullSafe(F.col("end_of")), "left").drop("end_of"), "mix-plan")
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
    whole = F.col("passes") * F.col("size")
    ending = F.coalesce(F.col("bin") == F.col("end_bin"), F.lit(False))
    sure = planned.where(~ending).withColumn(
        "taken", whole + F.when(F.col("bin") < F.col("end_bin"), F.col("size")).otherwise(0))
    so_far = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("order", "doc_id", "size")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.col("rest") - F.col("before") - so_far
    last = planned.where(ending).withColumn("taken", whole + F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0))
    return sure.unionByName(last).select("row.*", F.col("size").alias("mix_size"), F.col("source_size").alias("mix_source_size"),
                                         F.col("target").alias("mix_target"), F.col("taken").alias("mix_taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                    seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of `docs` as often as the mix takes it, with the columns of `docs`.

    Texts stay as they are.  Documents without words come once.
    """
    taken = mix(docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", "text"), weights, max_epochs, seed)
    times = F.when(F.col("mix_size") == 0, 1).otherwise((F.col("mix_taken") / F.col("mix_size")).cast("int"))
    return taken.withColumn("time", F.explode(F.array_repeat(F.lit(1), times))).select("document.*")
