"""I-Match fingerprints of documents, in SQL functions only.

Terms are hashed to SLOTS slots, and a slot's document frequency is counted over all
documents.  A fingerprint keeps the terms whose frequency lies within a band: neither so
common that every text has them nor so rare that one edit changes them.  The lexicon is
thinned to SUBSETS random subsets; each hashes the sorted distinct terms that a text has
of it.  The more terms a text has, the thinner its subsets, so that each holds a term or
two and an edit changes only some of the hashes.  Hashes are kept at two neighbouring
degrees of thinning, which keeps texts of slightly different length comparable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
SUBSETS = 24
# Shares of the documents between which a term is kept.
BAND = (0.002, 0.1)


def term_slots(text: Column) -> Column:
    """The distinct slots of the text's terms (runs of letters and digits, lower case)."""
    terms = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    return F.array_distinct(F.transform(terms, lambda t: F.pmod(F.xxhash64(t), F.lit(SLOTS)).cast("int")))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> list[int]:
    """Bit map of the slots within the band, 64 to a number; its size doesn't depend on the documents."""
    total = docs.count()
    counts = docs.select(F.explode(term_slots(F.col("text"))).alias("slot")).groupBy("slot").count()
    kept = counts.where(F.col("count").between(band[0] * total, band[1] * total))
    words = kept.groupBy(F.floor(F.col("slot") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits")).collect()
    bits = dict.fromkeys(range(SLOTS // 64), 0) | {r["word"]: r["bits"] for r in words}
    return [bits[i] for i in range(SLOTS // 64)]


def fingerprint(text: Column, words: list[int]) -> Column:
    """Struct (level, hashes, thinner): SUBSETS hashes at the text's level of thinning and at the next one.

    A hash is null where the text has no term of the subset.  A text without terms in the band uses
    all its terms; one without terms has only nulls.
    """
    bits = F.expr("array(" + ",".join(f"{w}L" if w > -(1 << 63) else "(-9223372036854775807L - 1L)" for w in words) + ")")

    def known(slot: Column) -> Column:
        return F.getbit(F.element_at(bits, (F.shiftright(slot, 6) + 1)), slot.bitwiseAND(F.lit(63))) == 1

    def hashes(terms: Column, level: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), level) - 1
        thinner = F.call_function("shiftleft", F.lit(1).cast("long"), level + 1) - 1

        def of(members: Column) -> Column:
            return F.when(F.size(members) > 0, F.xxhash64(F.sort_array(members)))

        numbers = F.array(*[F.lit(j) for j in range(SUBSETS)])
        subsets = F.transform(numbers, lambda j: F.filter(
            terms, lambda t: F.xxhash64(t, j).bitwiseAND(mask) == 0))
        return F.transform(subsets, lambda members, j: F.struct(
            of(members).alias("hash"),
            of(F.filter(members, lambda t: F.xxhash64(t, j).bitwiseAND(thinner) == 0)).alias("thin")))

    slots = term_slots(text)
    # A one-element array lets an expression's value be named and used again.
    def named(value: Column, use) -> Column:
        return F.element_at(F.transform(F.array(value), use), 1)

    def marks(terms: Column) -> Column:
        level = F.greatest(F.lit(0), F.round(F.log2(F.greatest(F.size(terms), F.lit(1)) / 1.5))).cast("int")
        return named(level, lambda lv: F.struct(lv.alias("level"), hashes(terms, lv).alias("pairs")))

    def banded(all_terms: Column) -> Column:
        return named(F.filter(all_terms, known),
                     lambda kept: F.when(F.size(kept) > 0, kept).otherwise(all_terms))

    found = named(named(slots, banded), marks)
    return named(found, lambda f: F.struct(f["level"].alias("level"), f["pairs"]["hash"].alias("hashes"),
                                           f["pairs"]["thin"].alias("thinner")))


def as_text(mark: Column) -> Column:
    """The fingerprint as a string: equal exactly for equal fingerprints but for chance."""
    def digits(hashes: Column) -> Column:
        return F.array_join(F.transform(hashes, lambda h: F.when(h.isNull(), "-").otherwise(
            F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF)))))), ".")

    return F.concat_ws(":", mark["level"].cast("string"), digits(mark["hashes"]), digits(mark["thinner"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets of which either text has a term; 1 for equal fingerprints."""
    def share(x: Column, y: Column) -> Column:
        pairs = F.arrays_zip(x.alias("x"), y.alias("y"))
        either = F.size(F.filter(pairs, lambda p: p["x"].isNotNull() | p["y"].isNotNull()))
        same = F.size(F.filter(pairs, lambda p: F.coalesce(p["x"] == p["y"], F.lit(False))))
        return same / F.greatest(either, F.lit(1))

    apart = a["level"] - b["level"]
    return (F.when(a.eqNullSafe(b), 1.0).when(apart == 0, share(a["hashes"], b["hashes"]))
            .when(apart == 1, share(a["hashes"], b["thinner"]))
            .when(apart == -1, share(a["thinner"], b["hashes"])).otherwise(0.0))

