"""People who are registered more than once under different ids.

Registrations are compared where FIRST and LAST together differ by one changed letter at most, or
by two next to each other.  To find these without comparing everyone, both names are halved: such
a change leaves three of the four halves as they were (two letters may straddle the middle, and
are then missed), so each registration is filed under its four ways to leave one half out.

How likely two of them are one person follows from their other details.  Agreement counts for
more the less often two people agree by chance, which the table itself shows, and the more
reliably one person's details agree, which is estimated from the compared pairs (Fellegi and
Sunter's model, fitted by expectation maximisation over the counts of each kind of pair).  Names
that many share count for less in the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import id_key
from carelake.operators.groups import connected_groups

DETAILS = ("BIRTHDATE", "BIRTHPLACE", "MIDDLE", "MAIDEN", "GENDER", "RACE", "ETHNICITY")
# Registrations under a name that more than this many share must also agree in one of these to be compared:
# the remaining details together can't outweigh so common a name.
COMMON_NAME, DECISIVE = 1000, ("BIRTHDATE", "BIRTHPLACE")
MAX_LETTERS = 2
ROUNDS = 20


def _registrations(patients: DataFrame) -> DataFrame:
    """The different sets of details under which each id is registered."""
    def plain(name: str) -> Column:
        return F.nullif(F.lower(F.trim(F.col(name).cast("string"))), F.lit("")).alias(name)

    return (patients.select(id_key("Id").alias("_id"), *[plain(c) for c in ("FIRST", "LAST", *DETAILS)])
            .where("_id is not null and FIRST is not null and LAST is not null").distinct())


def _compared(people: DataFrame) -> DataFrame:
    """Pairs (_a, _b) of registrations with like names, and how many share the name by which they were found."""
    def halves(name: str) -> list[Column]:
        cut = F.floor(F.length(name) / 2).cast("int")
        return [F.substring(F.col(name), F.lit(1), cut), F.substring(F.col(name), cut + 1, F.length(name))]

    parts = halves("FIRST") + halves("LAST")
    names = F.array(*[F.xxhash64(F.lit(i), *[p for j, p in enumerate(parts) if j != i]) for i in range(4)])
    filed = people.select(F.struct(*people.columns).alias("_p"), F.explode(names).alias("_name"))
    shared = filed.groupBy("_name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    narrower = F.filter(F.array(*[F.when(F.col(f"_p.{c}").isNotNull(), F.xxhash64(F.lit(c), f"_p.{c}")) for c in DECISIVE]),
                        lambda h: h.isNotNull())
    filed = filed.join(shared, "_name").select(
        "_p", "_name", "_n", F.explode(F.when(F.col("_n") <= COMMON_NAME, F.array(F.lit(0).cast("long"))).otherwise(narrower)).alias("_also"))
    left, right = filed.withColumnRenamed("_p", "_a"), filed.select(F.col("_p").alias("_b"), "_name", "_also")
    letters = F.levenshtein("_a.FIRST", "_b.FIRST") + F.levenshtein("_a.LAST", "_b.LAST")
    pairs = left.join(right, ["_name", "_also"]).where(F.col("_a._id") < F.col("_b._id")).where(letters <= MAX_LETTERS)
    return pairs.groupBy("_a", "_b").agg(F.min("_n").alias("_n"))


def _chance(people: DataFrame) -> dict[str, float]:
    """Per detail, how likely two registrations agree by chance."""
    cells = people.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in DETAILS])).alias("_cell"))
    counts = cells.select("_cell.*").where("v is not null").groupBy("c", "v").agg(F.count(F.lit(1)).cast("double").alias("n"))
    found = counts.groupBy("c").agg((F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), F.lit(2))).alias("u")).collect()
    return {c: 0.5 for c in DETAILS} | {r["c"]: min(r["u"], 0.99) for r in found}


def _odds(kind: dict, prior: float, same: dict[str, float], chance: dict[str, float]) -> float:
    """Logarithm of the odds that a pair of this kind is one person."""
    total = math.log(prior / (1 - prior)) - kind["_others"] * math.log(2)
    for c in DETAILS:
        if kind[c] is not None:
            total += math.log(same[c] / chance[c]) if kind[c] else math.log((1 - same[c]) / (1 - chance[c]))
    return total


def _fit(kinds: list[dict], chance: dict[str, float]) -> tuple[float, dict[str, float]]:
    """Share of pairs under a rare name that are one person, and how reliably each detail of one person agrees."""
    prior, same = 0.5, {c: 0.95 for c in DETAILS}
    for _ in range(ROUNDS):
        weights = [k["n"] / (1 + math.exp(-_odds(k, prior, same, chance))) for k in kinds]
        # One pair of either outcome is added, so no share becomes 0 or 1.
        prior = (sum(weights) + 1) / (sum(k["n"] for k in kinds) + 2)
        for c in DETAILS:
            agree = sum(w for w, k in zip(weights, kinds) if k[c])
            known = sum(w for w, k in zip(weights, kinds) if k[c] is not None)
            same[c] = min(max((agree + 19) / (known + 20), 0.5), 0.999)
    return prior, same


def linked_patients(patients: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Pairs of ids (ID_A before ID_B) that are likely one person, with the probability of it.

    Case and outer spaces don't matter, missing details count neither way, and registrations without
    FIRST or LAST are linked with nothing.  An id with several sets of details is judged by the likest.
    """
    people = _registrations(patients).checkpoint()
    agree = [(F.col(f"_a.{c}") == F.col(f"_b.{c}")).alias(c) for c in DETAILS]
    others = F.round(F.log2(F.col("_n") - 1)).cast("int").alias("_others")
    pairs = _compared(people).select(F.col("_a._id").alias("ID_A"), F.col("_b._id").alias("ID_B"), others, *agree).checkpoint()
    # The kinds of pairs are few, however many pairs there are: three outcomes per detail and powers of two of the name's count.
    kinds = [r.asDict() for r in pairs.groupBy("_others", *DETAILS).agg(F.count(F.lit(1)).alias("n")).collect()]
    chance = _chance(people)
    prior, same = _fit(kinds, chance)
    odds = F.lit(math.log(prior / (1 - prior))) - F.col("_others") * math.log(2)
    for c in DETAILS:
        odds += F.when(F.col(c), math.log(same[c] / chance[c])).when(~F.col(c), math.log((1 - same[c]) / (1 - chance[c]))).otherwise(0.0)
    found = pairs.groupBy("ID_A", "ID_B").agg(F.max(1 / (1 + F.exp(-odds))).alias("PROBABILITY"))
    return found.where(F.col("PROBABILITY") >= min_probability)


def person_ids(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Every registration's id with that of its person: the first id that a chain of links leads to."""
    ids = patients.where("Id is not null").select(id_key("Id").alias("id"))
    return (connected_groups(ids, links.select(F.col("ID_A").alias("a"), F.col("ID_B").alias("b")))
            .select(F.col("id").alias("PATIENT_KEY"), F.col("group").alias("PERSON_KEY")))


def store_linked_patients(patients: DataFrame, folder: str) -> DataFrame:
    """Write the pairs to `folder`/links and every registration's person to `folder`/people; return the pairs."""
    linked_patients(patients).write.parquet(f"{folder}/links")
    links = patients.sparkSession.read.parquet(f"{folder}/links")
    person_ids(patients, links).write.parquet(f"{folder}/people")
    return links
