"""The corpus operators applied to stored tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    mixing,
    packing,
    piece_codec,
    resampling,
    simhash,
    token_archive,
    token_counts,
    toxicity,
    vector_links,
    web_archive,
)
from carelake.llm.tokens import tokenizer_file

TOXIC_FROM = 0.3
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def run_vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between all embeddings with a cosine of 0.9 or more, and the groups they form."""
    return vector_links.link_vectors(_table(spark, tables_dir, "embeddings"), 0.9)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a network that learns from three quarters of the labels.

    held_out marks the documents whose labels it never sees, to measure it on.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.with_toxicity(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of 3 words, at most 3 differing bits."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2 and 1 in turn and repeat 3 times at most."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, weights=(5, 2, 1), max_epochs=3)
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"))


def run_sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces)


def run_token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as compressed token ids and read back: place, length and checksum of each."""
    archive = token_archive.write_archive(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_archive.document_digests(archive)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = token_counts.with_token_count(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def run_web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC records and read back through the archive's index."""
    folder, index = web_archive.write_archive(_table(spark, tables_dir, "pages"))
    found = web_archive.read_records(folder, index, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_importance_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all documents, of 20 words or more, that is most like the benchmark texts, with some noise."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = resampling.with_score(docs, _table(spark, tables_dir, "benchmark"), seed=2024).drop("text")
    return resampling.draw(scored, percent=10, min_features=20)


def run_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded with a sentencepiece model and decoded again: length and digests of ids and text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_codec.with_piece_ids(docs, model, decoded="decoded").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
