"""The sentencepiece codec against the library itself."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from carelake.llm import piece_codec
from carelake.llm.tokens import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=MODEL)
with open(MODEL, "rb") as f:
    CODEC = piece_codec.piece_codec(f.read())
ODD = [None, "", " ", "   ", "a", "  two  runs   of spaces  ", "▁literal▁", "\n\ttabs\n", "\x00", "日本語 🙂🙂 é", "a" * 500,
       "<s> </s> <0x41>", "ʘʘʘ", "don’t", "word " * 3000]


def _ids(text):
    return np.array(LIBRARY.encode(text or ""), dtype="<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" eationrsth▁")), max_size=80)))
def test_codec_equals_library(texts):
    found = CODEC.encode(texts)
    assert found == [_ids(t) for t in texts]
    assert [CODEC.decode(ids) for ids in found] == [LIBRARY.decode(LIBRARY.encode(t)) for t in texts]


def test_long_words_equal_library():
    rng = random.Random(3)  # invented strings without spaces
    texts = ["".join(rng.choices(letters, k=20_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "aeinrst", "0123aA/_é", "ab")]
    assert CODEC.encode(texts) == [_ids(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, LIBRARY.get_piece_size() - 1)), max_size=20))
def test_any_ids_decode_as_in_library(ids):
    assert CODEC.decode(np.array(ids, dtype="<u4").tobytes()) == LIBRARY.decode(ids)


def test_ids_and_texts_of_a_table(spark, documents, monkeypatch):
    monkeypatch.setattr(piece_codec, "GROUP_CHARS", 1000)
    docs = documents(*enumerate(ODD), (0, ODD[5]), (None, "x")).withColumnRenamed("size", "ids")
    encoded = piece_codec.with_piece_ids(docs, MODEL, decoded="again")
    rows = piece_codec.with_decoded_text(encoded, MODEL, "decoded").collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        ids = [LIBRARY.bos_id(), *LIBRARY.encode(row["text"] or ""), LIBRARY.eos_id()]
        assert bytes(row["ids"]) == np.array(ids, dtype="<u4").tobytes()
        assert row["decoded"] == row["again"] == LIBRARY.decode(ids)
    assert piece_codec.with_piece_ids(docs.limit(0), MODEL).count() == 0


def test_codec_forgets_words_when_it_holds_too_many(monkeypatch):
    monkeypatch.setattr(piece_codec, "KEPT_WORDS", 10)
    for start in range(0, 100, 20):
        texts = [f"word{i} again" for i in range(start, start + 20)]
        assert CODEC.encode(texts) == [_ids(t) for t in texts]
        assert len(CODEC._words) <= 40


def test_other_models_are_refused():
    from sentencepiece import sentencepiece_model_pb2

    with open(MODEL, "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        piece_codec.PieceCodec(proto.SerializeToString())
