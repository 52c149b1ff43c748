"""Additive visit measures for pre-aggregation.

Reports over visits pre-aggregate the fact table on its grouping keys and
dimension keys before any join.  Every measure is a count or a cent sum,
so partial rows can be joined to dimensions (a duplicated dimension id
repeats the partial, exactly as it would repeat each visit) and summed
again.  A hot key - one facility or payer holding a large share of the
visits - collapses map-side into one partial row per task before the
shuffle, so no task receives a third of the table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions import cents, from_cents, mean_from_cents

PARTIALS = ("_n", "_base_c", "_base_n", "_claim_c", "_claim_n", "_cover_c", "_cover_n",
            "_unc_c", "_pair_claim_c")


def visit_partials() -> list[Column]:
    """Partial aggregates over silver visit rows."""
    _BASE, _CLAIM, _COVER = cents("BASE_ENCOUNTER_COST"), cents("TOTAL_CLAIM_COST"), cents("PAYER_COVERAGE")
    _BOTH = F.col("TOTAL_CLAIM_COST").isNotNull() & F.col("PAYER_COVERAGE").isNotNull()
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(_BASE).alias("_base_c"), F.count(_BASE).alias("_base_n"),
        F.sum(_CLAIM).alias("_claim_c"), F.count(_CLAIM).alias("_claim_n"),
        F.sum(_COVER).alias("_cover_c"), F.count(_COVER).alias("_cover_n"),
        # Uncovered cost: claim minus coverage, only over rows where both are present.
        F.sum(_CLAIM - _COVER).alias("_unc_c"),
        # Claim over the same rows, the denominator of a coverage ratio.
        F.sum(F.when(_BOTH, _CLAIM)).alias("_pair_claim_c"),
    ]


def single_visit_partials() -> list[Column]:
    """The same partial columns of one silver visit row, for logs that are summed later."""
    base, claim, cover = cents("BASE_ENCOUNTER_COST"), cents("TOTAL_CLAIM_COST"), cents("PAYER_COVERAGE")
    known = {"_base_n": base, "_claim_n": claim, "_cover_n": cover}
    both = F.col("TOTAL_CLAIM_COST").isNotNull() & F.col("PAYER_COVERAGE").isNotNull()
    values = {"_n": F.lit(1).cast("long"), "_base_c": base, "_claim_c": claim, "_cover_c": cover, "_unc_c": claim - cover,
              "_pair_claim_c": F.when(both, claim), **{n: c.isNotNull().cast("long") for n, c in known.items()}}
    return [values[name].alias(name) for name in PARTIALS]


def merge_partials() -> list[Column]:
    """Re-aggregate partial rows (after dimension joins) into the same partial columns."""
    return [F.sum(c).alias(c) for c in PARTIALS]


def ENCOUNTER_COUNT() -> Column:
    return F.col("_n").alias("ENCOUNTER_COUNT")


def AVG_BASE_COST() -> Column:
    return mean_from_cents("_base_c", "_base_n").alias("AVG_BASE_COST")


def AVG_TOTAL_CLAIM_COST() -> Column:
    return mean_from_cents("_claim_c", "_claim_n").alias("AVG_TOTAL_CLAIM_COST")


def TOTAL_CLAIM_COST() -> Column:
    return from_cents("_claim_c").alias("TOTAL_CLAIM_COST")


def TOTAL_PAYER_COVERAGE() -> Column:
    return from_cents("_cover_c").alias("TOTAL_PAYER_COVERAGE")


def TOTAL_UNCOVERED_COST() -> Column:
    return from_cents("_unc_c").alias("TOTAL_UNCOVERED_COST")


def COVERAGE_RATIO() -> Column:
    """Covered fraction over rows with both amounts: (claim - uncovered) / claim."""
    return F.when(F.col("_pair_claim_c") != 0,
                  (F.col("_pair_claim_c") - F.col("_unc_c")).cast("double")
                  / F.col("_pair_claim_c").cast("double")).alias("COVERAGE_RATIO")
