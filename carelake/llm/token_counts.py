"""Token counts by a finite-state transducer compiled from a sentencepiece BPE model.

The encoding of a text's first i characters ends in one token t, and what stands before t
is encoded as if the text ended there; t is the only token at this place whose pair with the
token before it encodes to itself.  So counting needs only the places from which a token may
still grow: the characters since then, the token that ends there and the tokens counted
since.  These make up a state.  There are finitely many, and each transition carries the
change of the token count.  States are compiled when they are first met and kept by the worker.

No piece joins a space to the character before it, so every word starts in the same state.
A chunk of text is therefore a map from any entry state to a count and an exit state that
depends on the entry only up to the chunk's first word start.  Such maps compose in any grouping,
so the chunks of a long text are rows that tasks map in parallel, and neighbours are composed
in pairs until one map is left.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
KEPT_WORDS = 400_000
# Transitions a worker keeps; when there are more, it forgets states and transitions and compiles them anew.
KEPT_STEPS = 400_000
# Longer texts are cut into chunks of about this length, which several tasks share.
CHUNK_CHARS = 1 << 18


class ChunkMap(NamedTuple):
    """What a chunk does to any entry state: run `head` from there, then, if `synced`, add `count` and leave in `exit`."""

    head: str
    synced: bool
    count: int
    exit: tuple


# A state's live places: (characters since, token that ends there, tokens since).
START = (("", "", 0),)


class CountingTransducer:
    """Counts tokens as the model would, without begin or end tokens."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        lib = SentencePieceProcessor(model_proto=model)
        special = [lib.is_control, lib.is_unknown, lib.is_byte, lib.is_unused]
        self._score = {lib.id_to_piece(i): lib.get_score(i) for i in range(lib.get_piece_size())
                       if not any(f(i) for f in special)}
        self._grows = {p[:n] for p in self._score for n in range(1, len(p))}
        self._letters = {c for p in self._score for c in p}
        self._words: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        """Drop all compiled states; only their signatures outlast this."""
        self._pairs: dict[tuple[str, str], bool] = {}
        self._signatures: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._steps: dict[tuple[int, str], tuple[int, int]] = {}
        self.start = self._number(START)

    def _number(self, signature: tuple) -> int:
        if signature not in self._numbers:
            self._numbers[signature] = len(self._signatures)
            self._signatures.append(signature)
        return self._numbers[signature]

    def _merge(self, text: str) -> list[str]:
        """The model's own merging, for strings of a token or two: best score first, then leftmost."""
        parts = list(text)
        while True:
            best = max(((self._score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self._score), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, before: str, token: str) -> bool:
        """Whether the two tokens side by side encode to themselves."""
        pair = before, token
        if pair not in self._pairs:
            self._pairs[pair] = self._merge(before + token) == [t for t in pair if t]
        return self._pairs[pair]

    def _compile(self, state: int, letter: str) -> tuple[int, int]:
        """Next state and change of the count for a letter."""
        if letter not in self._letters:  # bytes of its own, which nothing merges with
            return self.start, len(letter.encode("utf-8", "surrogatepass"))
        live = [(since + letter, token, count) for since, token, count in self._signatures[state]]
        last, change = next((since, 1 - count) for since, token, count in live
                            if (since in self._score or len(since) == 1) and self._follows(token, since))
        kept = [(since, token, count + change) for since, token, count in live if since in self._grows]
        return self._number((*kept, ("", last, 0))), change

    def run(self, entry: tuple, text: str) -> tuple[tuple, int]:
        """The state in which `text` leaves the one it enters in, both by signature, and the tokens counted."""
        state, total, steps = self._number(entry), 0, self._steps
        for letter in text:
            step = steps.get((state, letter))
            if step is None:
                if len(steps) >= KEPT_STEPS:
                    here = self._signatures[state]
                    self._forget()
                    state, steps = self._number(here), self._steps
                step = steps[state, letter] = self._compile(state, letter)
            state, change = step
            total += change
        return self._signatures[state], total

    def _word(self, word: str) -> int:
        found = self._words.get(word)
        if found is None:
            found = self.run(START, word)[1]
            if len(self._words) < KEPT_WORDS:
                self._words[word] = found
        return found

    def chunk(self, text: str) -> ChunkMap:
        """The map of a chunk that doesn't start within a run of spaces."""
        head, *words = _WORD.split(text)
        if not words:
            return ChunkMap(head, False, 0, START)
        *inner, last = words
        found = list(map(self._words.get, inner))
        total = sum(map(self._word, inner)) if None in found else sum(found)
        state, count = self.run(START, last)
        return ChunkMap(head, True, total + count, state)

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of two chunks in a row."""
        if not first.synced:
            return second._replace(head=first.head + second.head)
        state, count = self.run(first.exit, second.head)
        return ChunkMap(first.head, True, first.count + count + second.count, second.exit if second.synced else state)

    def compose_all(self, maps: Iterable[ChunkMap]) -> ChunkMap:
        """The map of all chunks in order: neighbours are composed in pairs until one is left."""
        maps = list(maps)
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[2 * len(pairs):]
        return maps[0]

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; null counts as empty."""
        return self.compose_all(map(self.chunk, chunks(text))).count if text else 0


def chunks(text: str) -> list[str]:
    """The text as the model sees it, in pieces none of which starts within a run of spaces."""
    text = SPACE + text.replace(" ", SPACE)
    found, at = [], 0
    while at < len(text):
        end = at + CHUNK_CHARS
        while end < len(text) and text[end - 1] == SPACE:
            end += 1
        found.append(text[at:end])
        at = end
    return found


_WORD = re.compile(f"(?<!{SPACE})(?={SPACE})")


@lru_cache(maxsize=2)
def transducer(model: bytes) -> CountingTransducer:
    """The worker's transducer for this model, kept between tasks."""
    return CountingTransducer(model)


def with_token_count(docs: DataFrame, model_path: str, name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of the whole `text` by the sentencepiece model at `model_path`.

    Null and empty texts have none.  Other columns, `name` apart, stay as they are, and an empty table stays
    empty.  Texts above CHUNK_CHARS are counted once however often they occur, each by several tasks.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count_text = transducer(model).count
        for texts in batches:
            yield pd.Series([count_text(t) for t in texts], dtype="int64")

    is_long = F.coalesce(F.length("text") > CHUNK_CHARS, F.lit(False))
    counted = _long_text_counts(docs.where(is_long).select("text"), model)
    rows = docs.where(is_long).select(F.struct("*").alias("row"), F.sha2("text", 256).alias("digest"))
    long_docs = rows.join(counted, "digest").select(F.col("row").withField(name, F.col("n")).alias("row")).select("row.*")
    return docs.where(~is_long).withColumn(name, count(F.col("text"))).unionByName(long_docs)


def _long_text_counts(texts: DataFrame, model: bytes) -> DataFrame:
    """(digest, n) of each different text; its chunks are rows of their own until their maps are composed."""
    @F.pandas_udf("array<string>")
    def cut(batch: pd.Series) -> pd.Series:
        return batch.map(chunks)

    @F.pandas_udf("binary")
    def mapped(batch: pd.Series) -> pd.Series:
        return batch.map(lambda chunk: pickle.dumps(tuple(transducer(model).chunk(chunk))))

    @F.pandas_udf("long")
    def composed(batch: pd.Series) -> pd.Series:
        return batch.map(lambda maps: transducer(model).compose_all(ChunkMap(*pickle.loads(m)) for m in maps).count)

    pieces = (texts.select(F.sha2("text", 256).alias("digest"), "text").dropDuplicates(["digest"])
              .select("digest", F.posexplode(cut("text")).alias("at", "chunk")))
    spread = pieces.repartition(texts.sparkSession.sparkContext.defaultParallelism * 4, "digest", "at")
    maps = spread.select("digest", F.struct("at", mapped("chunk").alias("map")).alias("part"))
    in_order = maps.groupBy("digest").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return in_order.select("digest", composed("parts.map").alias("n"))
