"""A corpus as token ids in compact binary files that can be read block by block.

An archive is a folder with
  data/   files of Huffman-coded blocks of whole documents, in ascending doc_id order;
  index   one row per block: where it lies, its documents, and bit offsets inside it;
  code    one row with the code's length for every id, from the counts over all documents.
A file counts only through the index, so what a failed task attempt left behind is never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.huffman import code_lengths, decoder, encoder
from carelake.llm.shared import file_system, new_folder, stored
from carelake.llm.tokens import tokenizer_text, word_encoder

# A block ends with the document that brings it to this number of ids.
BLOCK_IDS = 1 << 18

_BLOCK = "part int, block int, doc_ids array<long>, lengths array<long>, ids binary, counts binary"
_INDEX = ("part int, block int, doc_ids array<long>, lengths array<long>, file string, offset long, size long, "
          "checkpoints binary")


class TokenArchive(NamedTuple):
    """The folder, its index with the archive position of each block's first id (`start`), and the code's lengths."""

    folder: str
    index: DataFrame
    lengths: np.ndarray


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of two arrays of counts by id, which may end at different ids."""
    total = np.zeros(max(len(a), len(b)), np.int64)
    total[:len(a)] += a
    total[:len(b)] += b
    return total


def token_blocks(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Blocks of ids of whole documents, each followed by `end_id`; parts and blocks ascend with doc_id.

    The last block of a part also holds how often each id occurs in the part.
    """
    tokenizer, end = tokenizer_text(tokenizer_path), end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer).encode
        held: list[tuple[int, bytes]] = []
        size = block = 0
        counts = np.zeros(0, np.int64)

        def row(last: bool) -> pd.DataFrame:
            nonlocal counts
            ids = b"".join(i for _, i in held)
            counts = _added(counts, np.bincount(np.frombuffer(ids, "<u4")))
            return pd.DataFrame({"part": [part], "block": [block], "doc_ids": [[d for d, _ in held]],
                                 "lengths": [[len(i) // 4 for _, i in held]], "ids": [ids],
                                 "counts": [counts.tobytes() if last else None]})

        for batch in batches:
            for part, doc_id, text in zip(batch["part"], batch["doc_id"], batch["text"]):
                if size >= BLOCK_IDS:
                    yield row(last=False)
                    held, size, block = [], 0, block + 1
                held.append((doc_id, encode(text) + end))
                size += len(held[-1][1]) // 4
        if held:
            yield row(last=True)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.withColumn("part", F.spark_partition_id()).mapInPandas(blocks, _BLOCK)


def write_archive(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> TokenArchive:
    """Encode the whole `text` of every document (null: empty) and write the archive to a new folder.

    Rows that repeat a doc_id are documents of their own.  An empty table gives an archive without blocks.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-archive")
    blocks = stored(token_blocks(docs, tokenizer_path, end_id), "token-blocks")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total = _added(total, np.frombuffer(counts, np.int64))
        yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[np.flatnonzero(total)]})

    # One row for each id of the vocabulary at most.
    counts = (blocks.where("counts is not null").select("counts").mapInPandas(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"].to_numpy(dtype=np.int64)] = counts["n"]
    lengths = code_lengths(total)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/code")
    files, root = file_system(folder)
    files.create_dir(f"{root}/data", recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(folder)
        encode, rows, out, open_part = encoder(lengths), [], None, None
        for batch in batches:
            for part, block, doc_ids, sizes, ids in batch.itertuples(index=False, name=None):
                if part != open_part:
                    if out:
                        out.close()
                    name = f"{part:06d}-{block:06d}-{uuid.uuid4().hex}.bin"
                    out, open_part, offset = files.open_output_stream(f"{root}/data/{name}"), part, 0
                data, checkpoints = encode(np.frombuffer(ids, "<u4"))
                out.write(data)
                rows.append((part, block, doc_ids, sizes, name, offset, len(data), checkpoints.astype("<u8").tobytes()))
                offset += len(data)
        if out:
            out.close()
        yield pd.DataFrame(rows, columns=["part", "block", "doc_ids", "lengths", "file", "offset", "size", "checkpoints"])

    blocks.drop("counts").mapInPandas(write, _INDEX).write.option("compression", "zstd").parquet(f"{folder}/index")
    return open_archive(spark, folder)


def open_archive(spark: SparkSession, folder: str) -> TokenArchive:
    """An archive that was written to `folder`."""
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index").withColumn(
        "n_ids", F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))

    def before(window: Window) -> Column:
        return F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = index.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    placed = (index.withColumn("start", before(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
              .withColumn("start", F.col("start") + F.col("part_start")).drop("part_start", "n_ids"))
    lengths = spark.read.parquet(f"{folder}/code").first()["lengths"]
    return TokenArchive(folder, placed, np.frombuffer(lengths, np.uint8))


def _decoded(archive: TokenArchive, row: Callable[[np.ndarray], tuple], columns: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and what `row` makes of the ids, per document read back."""
    folder, lengths = archive.folder, archive.lengths
    names = ["doc_id", "start", *(c.split()[0] for c in columns.split(", "))]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(folder)
        decode = decoder(lengths)
        for batch in batches:
            for block in batch.itertuples(index=False):
                with files.open_input_file(f"{root}/data/{block.file}") as f:
                    data = f.read_at(block.size, block.offset)
                ends = np.cumsum(block.lengths)
                ids = decode(data, np.frombuffer(block.checkpoints, "<u8"), int(ends[-1])).astype("<u4", copy=False)
                yield pd.DataFrame([(doc_id, block.start + end - n, *row(ids[end - n:end]))
                                    for doc_id, n, end in zip(block.doc_ids, block.lengths, ends)], columns=names)

    return archive.index.mapInPandas(read, f"doc_id long, start long, {columns}")


def read_documents(archive: TokenArchive) -> DataFrame:
    """Every document's ids: doc_id, start and ids."""
    return _decoded(archive, lambda ids: (ids.astype(np.int64),), "ids array<long>")


def document_digests(archive: TokenArchive) -> DataFrame:
    """Every document's number of ids and the CRC-32 of them as little-endian 32-bit integers, from the files."""
    return _decoded(archive, lambda ids: (len(ids), zlib.crc32(ids)), "n_tokens long, ids_crc32 long")
