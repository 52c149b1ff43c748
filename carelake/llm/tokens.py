"""Token ids of whole texts with a tokenizer file, each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable

import numpy as np

from carelake.llm.shared import kept_in_worker

# Words and parts of words whose ids a worker keeps, about 150 bytes each; those longer than KEPT_LENGTH are encoded anew.
KEPT_WORDS, KEPT_PIECES, KEPT_LENGTH = 1_000_000, 100_000, 100
_WORD_START = re.compile(r" (?=\S)")
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZäöüßáéíóúñàâæçèêëîïôùûœÄÖÜÁÉÍÓÚÑÀÂÆÇÈÊËÎÏÔÙÛŒ"
_MARKS = re.escape(string.punctuation.replace("'", ""))
# Words of letters and marks, maybe on several lines, and the pieces that splitters make of them.
_PLAIN_WORD = re.compile(f"[{_LETTERS}{_MARKS}]+(?:\n[{_LETTERS}{_MARKS}]+)*")
_PLAIN_PIECE = re.compile(f"[{_LETTERS}]+|[{_MARKS}]+|\n")
_SPACE_RUN = re.compile(r" (?:\s|$)")


class _Kept(dict):
    """Results of a function by text, up to `most` of them."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        self._make, self._most = make, most

    def __missing__(self, text: str) -> bytes:
        found = self._make(text)
        if len(self) < self._most and len(text) <= KEPT_LENGTH:
            self[text] = found
        return found


class WordEncoder:
    """Encodes texts as the tokenizer would, word by word.

    The tokenizer's splitter must end a piece before any space that a visible character follows, as
    the usual word-level splitters do; then the ids of a text are those of its words in turn.  A text
    that holds one of the tokenizer's added tokens is encoded as a whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._normalize = self._tokenizer.normalizer and self._tokenizer.normalizer.normalize_str
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = self._tokenizer.model
        self._words = _Kept(self._spaced_word, KEPT_WORDS)
        self._pieces = _Kept(self._piece, KEPT_PIECES)
        # How the splitter writes a letter, and the space before a word.
        self._letters = {ord(c): self._split_word(c)[0] for c in _LETTERS}
        self._line_end = b"".join(map(self._piece, self._split_word("a\nb")[1:-1]))
        self._space = self._split_word(" a")[0].removesuffix(self._letters[ord("a")])

    def _split_word(self, word: str) -> list[str]:
        return [piece for piece, _ in self._split(self._normalize(word) if self._normalize else word)]

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece that the splitter made."""
        return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(piece)])

    def _spaced_word(self, word: str) -> bytes:
        """Ids of a word that follows a space, by the tokenizer's own splitter and model."""
        if not _PLAIN_WORD.fullmatch(word):
            return b"".join(map(self._pieces.__getitem__, self._split_word(" " + word)))
        first, *rest = _PLAIN_PIECE.findall(word)
        if not rest:
            return self._piece(self._space + word.translate(self._letters))
        return self._words[first] + b"".join([self._line_end if piece == "\n" else self._pieces[piece.translate(self._letters)]
                                              for piece in rest])

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if any(a in text for a in self._added):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        # A space belongs to the word after it: split at single spaces, or by pattern where white space runs.
        first, *rest = text.split(" ") if not _SPACE_RUN.search(text) else _WORD_START.split(text)
        return b"".join(map(self._pieces.__getitem__, self._split_word(first))) + b"".join(map(self._words.__getitem__, rest))


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for this tokenizer, kept between tasks."""
    return kept_in_worker(WordEncoder, tokenizer_json)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_text(path: str) -> str:
    """The content of a tokenizer's JSON file, to hand to `word_encoder` on the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()
