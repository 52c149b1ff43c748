"""Token ids of a sentencepiece BPE model, and texts from ids, with numpy.

Every word starts with its spaces, and no piece goes on past a word's end, so the ids of a text are
those of its words in turn.  The words that a group of texts adds to those already known are merged
together: their symbols lie in one flat array, and each round takes the best-ranked pair of every
word, replaces all its occurrences from the left and closes the gaps, until no pair is left.  A word
is also cut where no piece holds the two letters that meet, so even one very long word is many short ones.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words whose ids a worker keeps; when there are more, it forgets them all and goes on.
KEPT_WORDS = 150_000
# Texts are encoded in groups of about so many characters, which bounds the arrays of a round.
GROUP_CHARS = 1 << 20
_SPACE_RUN = re.compile(r"  | $")
_WORD = re.compile(r" ( *[^ ]*)")
_NO_RANK = np.iinfo(np.int64).max


def _replace_bytes(error: UnicodeError) -> tuple[str, int]:
    """One replacement character for every byte that isn't part of a character."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _replace_bytes)


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does, without sampling.

    The model has to be a BPE model that takes texts as they are (no normalization but for the space
    before the text), spells unknown letters as bytes and has no user-defined pieces.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = proto.normalizer_spec, proto.SentencePiece
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback
                or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) or SPACE in p.piece.lstrip(SPACE)
                       for p in proto.pieces)):
            raise ValueError("only BPE models with byte pieces, no normalization and no user-defined pieces can be used")
        lib = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self._bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

        # A symbol is a piece or a letter; a letter that is no piece has a number from `_letters_from` on.
        self._letters_from = len(proto.pieces)
        letter = {ord(c): pieces.get(c, self._letters_from + ord(c)) for p in pieces for c in p}
        symbols = pieces | {chr(c): s for c, s in letter.items()}
        self._width = self._letters_from + 0x110000
        self._letter = np.full(0x110000, -1, dtype=np.int32)
        self._letter[list(letter)] = list(letter.values())
        # Letters are numbered from 1 on in `_dense`, and `_meet` tells which of them some piece holds side by side.
        self._dense = np.zeros(0x110000, dtype=np.int32)
        self._dense[list(letter)] = np.arange(1, len(letter) + 1)
        self._meet = np.zeros((len(letter) + 1, len(letter) + 1), dtype=bool)
        self._meet[tuple(self._dense[[[ord(a), ord(b)] for p in pieces for a, b in zip(p, p[1:])]].T)] = True
        made = {symbols[p[:i]] * self._width + symbols[p[i:]]: n for p, n in pieces.items()
                for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols}
        self._pair_keys = np.array([*sorted(made), _NO_RANK])
        self._pair_pieces = np.array([*(made[k] for k in sorted(made)), -1])
        scores = np.array([-p.score for p in proto.pieces])
        self._rank = np.append(np.unique(scores, return_inverse=True)[1], _NO_RANK)  # the last one is for "no piece"
        self._words: dict[str, bytes] = {}

        surface = {kinds.BYTE: lambda p: bytes([int(p.piece[1:-1], 16)]), kinds.CONTROL: lambda p: b"",
                   kinds.UNKNOWN: lambda p: proto.trainer_spec.unk_surface.encode()}
        shown = [surface.get(p.type, lambda p: p.piece.replace(SPACE, " ").encode())(p) for p in proto.pieces]
        self._surface = np.frombuffer(b"".join(shown), dtype=np.uint8)
        self._sizes = np.array([len(s) for s in shown])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._control = np.array([p.type == kinds.CONTROL for p in proto.pieces])
        self._spaced = np.array([p.type == kinds.NORMAL and p.piece.startswith(SPACE) for p in proto.pieces])

    def _pairs(self, left: np.ndarray, right: np.ndarray, side_by_side: np.ndarray) -> np.ndarray:
        """The pieces that two symbols make where they stand side by side, -1 for none."""
        found = np.full(len(left), -1)
        keys = left[side_by_side] * self._width + right[side_by_side]
        at = np.searchsorted(self._pair_keys, keys)
        found[side_by_side] = np.where(self._pair_keys[at] == keys, self._pair_pieces[at], -1)
        return found

    def _next_merges(self, symbol: np.ndarray, piece: np.ndarray, rank: np.ndarray, best: np.ndarray,
                     run: np.ndarray) -> np.ndarray:
        """Places of the pairs that every run merges now: those of its best rank, non-overlapping from the left.

        Merging one at a time would turn to a new pair first if its rank is no worse, so a run stops
        at the first merge that makes such a pair.
        """
        hit = np.flatnonzero(rank == best)
        first = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        in_row = np.arange(len(hit)) - np.repeat(first, np.diff(first, append=len(hit)))
        hit = hit[in_row % 2 == 0]
        made, mine = piece[hit], run[hit]
        before, after = np.maximum(hit - 1, 0), np.minimum(hit + 2, len(symbol) - 1)
        joined = np.diff(hit, prepend=-3) == 2  # the symbol before was merged just now
        left = self._pairs(np.where(joined, np.roll(made, 1), symbol[before]), made, (run[before] == mine) & (hit > 0))
        right = self._pairs(made, symbol[after], (run[after] == mine) & (hit + 2 < len(symbol)))
        early = np.flatnonzero(np.minimum(self._rank[left], self._rank[right]) <= rank[hit])
        if len(early):
            stop = np.full(run[-1] + 1, len(symbol))
            stop[mine[early[::-1]]] = hit[early[::-1]]
            hit = hit[hit <= stop[mine]]
        return hit

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that each follow a space, which isn't part of them."""
        text = "".join([SPACE + w for w in words]).replace(" ", SPACE)
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        ends = np.cumsum([len(w) + 1 for w in words])
        cut = np.ones(len(code), dtype=bool)
        letter = self._dense[code]
        cut[1:] = ~self._meet[letter[:-1], letter[1:]]
        cut[ends[:-1]] = True
        # Runs are parts of words that merge by themselves; `piece` is what a symbol and the next one of its run make.
        lengths = np.diff(np.flatnonzero(cut), append=len(code))
        symbol, place = self._letter[code].astype(np.int64), np.arange(len(code))
        piece = np.append(self._pairs(symbol[:-1], symbol[1:], ~cut[1:]), -1)
        done_symbols, done_places = [], []
        while len(symbol):
            rank = self._rank[piece]
            best = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
            more = best < _NO_RANK
            keep = np.repeat(more, lengths)
            done_symbols.append(symbol[~keep])
            done_places.append(place[~keep])
            symbol, place, piece, rank, lengths, best = (symbol[keep], place[keep], piece[keep], rank[keep],
                                                         lengths[more], best[more])
            if not len(symbol):
                break
            run = np.repeat(np.arange(len(lengths)), lengths)
            hit = self._next_merges(symbol, piece, rank, best[run], run)
            symbol[hit] = piece[hit]
            left = np.ones(len(symbol), dtype=bool)
            left[hit + 1] = False
            lengths = lengths - np.bincount(run[hit], minlength=len(lengths))
            symbol, place, piece, run = symbol[left], place[left], piece[left], run[left]
            new = hit - np.arange(len(hit))
            new = np.concatenate([new, new[new > 0] - 1])
            after = np.minimum(new + 1, len(symbol) - 1)
            piece[new] = self._pairs(symbol[new], symbol[after], (run[new] == run[after]) & (new < after))
        places = np.concatenate(done_places)
        order = np.argsort(places)
        places, ids = places[order], np.concatenate(done_symbols)[order]
        ids, places = self._spell_unknown(ids, places, code)
        found, bounds = ids.astype("<u4").tobytes(), [0, *(4 * np.searchsorted(places, ends)).tolist()]
        return [found[a:b] for a, b in zip(bounds, bounds[1:])]

    def _spell_unknown(self, ids: np.ndarray, places: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters that are no piece become the ids of their bytes."""
        odd = (ids < 0) | (ids >= self._letters_from)
        if not odd.any():
            return ids, places
        spelled = [chr(c).encode("utf-8", "surrogatepass") for c in code[places[odd]].tolist()]
        times = np.ones(len(ids), dtype=np.int64)
        times[odd] = [len(s) for s in spelled]
        ids, places, odd = np.repeat(ids, times), np.repeat(places, times), np.repeat(odd, times)
        ids[odd] = self._bytes[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return ids, places

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text, as little-endian unsigned 32-bit integers, without begin and end; null counts as empty."""
        split = []
        for text in texts:
            text = (text or "").replace(SPACE, " ")
            split.append([] if not text else _WORD.findall(" " + text) if _SPACE_RUN.search(text) or text[0] == " "
                         else text.split(" "))
        if len(self._words) > KEPT_WORDS:
            self._words.clear()
        known = self._words
        new = list(set().union(*split).difference(known))
        if new:
            known.update(zip(new, self._encode_words(new)))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids in the format of `encode`; begin, end and other control ids leave no trace."""
        numbers, parts = np.frombuffer(ids, dtype="<u4"), []
        for at in range(0, len(numbers), GROUP_CHARS):
            some = numbers[at:at + GROUP_CHARS]
            sizes = self._sizes[some]
            shift = self._starts[some] - (np.cumsum(sizes) - sizes)
            parts.append(self._surface[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        text = b"".join(parts).decode("utf-8", "replace_each_byte")
        shown = numbers[~self._control[numbers]]
        return text[1:] if len(shown) and self._spaced[shown[0]] else text


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    """The worker's codec for this model, kept between tasks."""
    return PieceCodec(model)


def _groups(texts: pd.Series) -> Iterator[list[str | None]]:
    group, chars = [], 0
    for text in texts:
        group.append(text)
        chars += len(text or "")
        if chars > GROUP_CHARS:
            yield group
            group, chars = [], 0
    yield group


def with_piece_ids(docs: DataFrame, model_path: str, name: str = "ids", text: str = "text",
                   decoded: str | None = None) -> DataFrame:
    """Add the ids of each whole text, between the model's begin and end ids, as little-endian unsigned 32-bit integers.

    Null and empty texts have the begin and end ids only.  With `decoded`, a column of that name gets the
    text that the ids decode to, made by the same workers.  Columns of these names are replaced.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    both = decoded is not None

    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model)
        begin, end = (i.to_bytes(4, "little") for i in (codec.begin, codec.end))
        for texts in batches:
            ids = [begin + own + end for group in _groups(texts) for own in codec.encode(group)]
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) if both else None for i in ids]}, dtype=object)

    coded = docs.withColumn("_coded", encode(F.col(text)))
    return coded.withColumns({name: F.col("_coded.ids")} | ({decoded: F.col("_coded.decoded")} if both else {})).drop("_coded")


def with_decoded_text(docs: DataFrame, model_path: str, name: str = "text", ids: str = "ids") -> DataFrame:
    """Add the text of each row's ids, in the format that `with_piece_ids` writes; null ids give an empty text.

    A column called `name` is replaced.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = piece_codec(model)
        for rows in batches:
            yield pd.Series([codec.decode(r or b"") for r in rows], dtype=object)

    return docs.withColumn(name, decode(F.col(ids)))
