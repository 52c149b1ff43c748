"""Pack documents into sequences of a fixed number of tokens.

Pieces above a third of the capacity meet in pairs at most: the largest one left
takes the largest partner that fits.  Smaller pieces then go, largest first, to the
tightest gap that holds them.  Pieces of one length are interchangeable, so the whole
plan is made on the number of pieces per length, a table no longer than the capacity,
and every piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.shared import stored
from carelake.llm.tokens import tokenizer_text, word_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """The pieces of every document's ids (with `end_id` after them), cut only where they exceed the capacity."""
    tokenizer = tokenizer_text(tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows (length, from_rank, to_rank, first sequence, per sequence, offset).

    The pieces of ranks from_rank to below to_rank fill sequences in turn, `per sequence` to each,
    starting at `offset`.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room -> runs of sequences (first, number)
    tight: list[int] = []
    rows, sequences = [], 0

    def place(length: int, number: int, first: int, per: int, offset: int) -> None:
        rows.append((length, used[length], used[length] + number, first, per, offset))
        used[length] += number
        left[length] -= number

    def free(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in gaps:
                gaps[room] = []
                heapq.heappush(tight, room)
            gaps[room].append((first, number))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= min(length, capacity - length) and left[n]), None)
            if partner is None:
                number = left[length]
                place(length, number, sequences, 1, 0)
                free(capacity - length, sequences, number)
            elif partner == length:
                number = -(-left[length] // 2)
                odd = left[length] % 2
                place(length, left[length], sequences, 2, 0)
                free(capacity - 2 * length, sequences, number - odd)
                free(capacity - length, sequences + number - 1, odd)
            else:
                number = min(left[length], left[partner])
                place(length, number, sequences, 1, 0)
                place(partner, number, sequences, 1, length)
                free(capacity - length - partner, sequences, number)
            sequences += number

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        held = []
        while left[length]:
            while tight and (tight[0] < length or not gaps[tight[0]]):
                room = heapq.heappop(tight)
                if gaps[room]:
                    held.append(room)
                else:
                    del gaps[room]
            if tight:
                room = tight[0]
                first, number = gaps[room].pop()
            else:
                room, first, number = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += number
            per = room // length
            whole = min(number, left[length] // per)
            if whole:
                place(length, whole * per, first, per, capacity - room)
                free(room - per * length, first, whole)
            some = left[length] if whole < number else 0
            if some:
                place(length, some, first + whole, some, capacity - room)
                free(room - some * length, first + whole, 1)
            free(room, first + whole + bool(some), number - whole - bool(some))
        for room in held:
            heapq.heappush(tight, room)
    return rows


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """`pieces` (with doc_id, piece and length) and the sequence_id and offset of each.

    Lengths must lie between 1 and the capacity.  Repeated rows are packed once each; an empty table
    gives no rows.
    """
    spark = pieces.sparkSession
    own = stored(pieces.withColumn("_part", F.spark_partition_id()), "pack-pieces")
    parts = stored(own.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "pack-lengths")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"a piece has to have 1 to {capacity} tokens")
    rows = plan_sequences(counts, capacity)
    # At most a few rows for each possible length, whatever the number of pieces.
    places = spark.createDataFrame(rows, "length long, _from long, _to long, _first long, _per long, _offset long")
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("length").orderBy("_part")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = [c for c in pieces.columns if c != "length"]
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*others))
    ranked = own.withColumn("_row", rank - 1).join(
        parts.select("length", "_part", before.alias("_before")), ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_row"))
    within = F.col("_rank") - F.col("_from")
    return (ranked.join(F.broadcast(places), "length").where("_rank >= _from and _rank < _to")
            .select(*pieces.columns, (F.col("_first") + F.floor(within / F.col("_per"))).alias("sequence_id"),
                    (F.col("_offset") + (within % F.col("_per")) * F.col("length")).alias("offset")))
