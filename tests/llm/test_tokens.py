"""Token ids, counts, archives and packing against the tokenizer libraries themselves."""

import random
import string
import zlib
from collections import defaultdict

import numpy as np
import pytest

from carelake.llm import token_counts
from carelake.llm.huffman import code_lengths, decoder, encoder
from carelake.llm.packing import pack, plan_sequences, token_pieces
from carelake.llm.token_archive import document_digests, read_documents, write_archive
from carelake.llm.tokens import WordEncoder, tokenizer_file, tokenizer_text

# Invented texts: odd white space, marks, scripts and the tokenizers' special strings.
ODD = ["", None, " ", "a  b", "a \n b", "x\t y ", "a <|endoftext|> b", "a\0b", "é́ ́a", "I'm  don't 's", "end.\nNext, word",
       "日本語 text 🤗", "<s> </s> <unk>", "    if x:\n        return", "x" * 700, "aaaa bbbb" * 90]


def _random_texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choice("abthe rin  gsé.,\n1" if i % 2 else string.printable) for _ in range(rng.randint(1, 60)))
            for i in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_gives_the_ids_of_the_whole_text(name):
    from tokenizers import Tokenizer

    path = tokenizer_file(name)
    ours, library = WordEncoder(tokenizer_text(path)), Tokenizer.from_file(path)
    for text in ODD + _random_texts(2000):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids, repr(text)


@pytest.mark.parametrize("chunk, kept", [(7, 400_000), (1 << 20, 400_000), (50, 500)])
def test_transducer_counts_the_library_s_tokens(monkeypatch, chunk, kept):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
    monkeypatch.setattr(token_counts, "KEPT_STEPS", kept)
    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        ours = token_counts.CountingTransducer(f.read())
    for text in ODD + _random_texts(2000):
        assert ours.count(text) == len(library.encode(text or "")), repr(text)
        assert len(ours._steps) <= kept


def test_tables_with_long_texts_are_counted_like_the_library(spark, documents):
    from sentencepiece import SentencePieceProcessor

    path, size = tokenizer_file("piece_bpe_32k.model"), token_counts.CHUNK_CHARS
    rng = random.Random(2)
    words = " ".join("".join(rng.choices("aeinrst", k=rng.randint(1, 9))) for _ in range(size // 2))
    spaces = "a" * (size - 2) + " " * 50 + "b c" + " " * size + "end"  # runs of spaces across the cuts
    texts = [words, words, spaces, "ab" * size, "short text", "", None, "short text"]
    docs = documents(*enumerate(texts)).withColumnsRenamed({"source": "digest", "size": "row"})
    found = token_counts.with_token_count(docs, path)
    assert found.columns == [*docs.columns, "n_tokens"]
    library = SentencePieceProcessor(model_file=path)
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert found.drop("n_tokens").exceptAll(docs).isEmpty()
    assert token_counts.with_token_count(docs.where("false"), path).count() == 0


@pytest.mark.parametrize("symbols, ids", [(1, 5), (2, 700), (300, 20_000), (50_000, 100_000)])
def test_huffman_round_trip(symbols, ids):
    rng = np.random.default_rng(symbols)
    values = np.minimum(rng.zipf(1.3, ids), symbols).astype(np.uint32) - 1
    lengths = code_lengths(np.bincount(values))
    used = lengths[lengths > 0].astype(float)
    assert lengths.max() <= 16 and (2.0 ** -used).sum() <= 1
    data, checkpoints = encoder(lengths)(values)
    assert np.array_equal(decoder(lengths)(data, checkpoints, len(values)), values)


def test_limited_code_is_as_short_as_huffman_s_where_the_limit_does_not_bind():
    assert code_lengths(np.array([1, 1, 2, 4, 0, 8])).tolist() == [4, 4, 3, 2, 0, 1]


def test_archive_returns_every_document(documents):
    texts = [*ODD, *_random_texts(40), "same", "same"]
    docs = documents(*[(3 * i, t) for i, t in enumerate(texts)])
    path = tokenizer_file("byte_bpe_50k.json")
    archive = write_archive(docs, path, end_id=2)
    back = {r["doc_id"]: r for r in read_documents(archive).collect()}
    digests = {r["doc_id"]: r for r in document_digests(archive).collect()}
    encode, start = WordEncoder(tokenizer_text(path)).encode, 0
    for i, text in enumerate(texts):
        ids = np.append(np.frombuffer(encode(text), "<u4"), 2).astype("<u4")
        assert (back[3 * i]["start"], back[3 * i]["ids"]) == (start, ids.tolist())
        assert (digests[3 * i]["n_tokens"], digests[3 * i]["ids_crc32"]) == (len(ids), zlib.crc32(ids))
        start += len(ids)


def test_archive_of_no_documents_is_empty(documents):
    assert document_digests(write_archive(documents().limit(0), tokenizer_file("byte_bpe_50k.json"), 2)).count() == 0


def test_plan_places_every_piece_without_gaps():
    for seed in range(100):
        rng = random.Random(seed)
        capacity = rng.choice([10, 30, 2048])
        counts = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(rng.randint(0, 60))}
        sequences, placed = defaultdict(list), defaultdict(int)
        for length, low, high, first, per, offset in plan_sequences(counts, capacity):
            for k in range(high - low):
                sequences[first + k // per].append((offset + k % per * length, length))
                placed[length] += 1
        assert placed == counts
        for pieces in sequences.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity


def test_packed_documents_fill_sequences_gaplessly(documents):
    docs = documents((1, None), (2, ""), (3, "a b c " * 40), (3, "a b c " * 40), *[(i, "w " * i) for i in range(4, 40)])
    rows = pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json"), capacity=64), capacity=64).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    total = 2 + 2 * 121 + sum(i + 1 for i in range(4, 40))
    assert sum(r["length"] for r in rows) == total
    assert len(sequences) <= total / 64 * 1.1 + 1
