"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as the mean of learned vectors of its character n-grams and
the learned vector of the word itself.  The network reads overlapping windows of words;
a document's score is that of its most toxic window, so one passage in a very long text
counts as much as a short text of the same words.

The network is trained in numpy in one task, on a sample of labelled documents of
bounded size.  A label marks a whole document, so each pass trains on the windows that
score highest so far.  Scoring runs in Arrow batches over every document.
"""

from __future__ import annotations

import pickle
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.shared import forget_kept

WINDOW, STRIDE = 32, 24
CHAR_DIM, WORD_DIM, HIDDEN = 8, 4, 8
BUCKETS = 1 << 17
KEPT_WORDS = 300_000
BATCH_CHARS = 1_000_000
BATCH_WINDOWS = 128
BLOCK_WORDS = 8_192
SAMPLE_PER_CLASS = 2_000

_MARKS = string.punctuation + "¡¿«»“”„’…"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[str]:
    """Lower-case words between white space, commas and full stops; none for null."""
    return (text or "").lower().replace(".", " ").replace(",", " ").split()


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed character n-grams (3 to 5 bytes, word ends marked) of all words in a row, the number per word, and a hash per word."""
    raw = [w.strip(_MARKS).encode("utf-8", "surrogatepass") for w in words]
    data = np.frombuffer(b"".join([b"<" + w + b">   " for w in raw]) + bytes(8), dtype=np.uint8).astype(np.uint64)
    size = np.fromiter((len(w) + 5 for w in raw), dtype=np.int64, count=len(raw))
    owner = np.repeat(np.arange(len(raw)), size)
    left = np.repeat(np.cumsum(size) - 3, size) - np.arange(len(owner))  # bytes up to the word's end
    grams, owners, value = [], [], data[:len(owner)] | data[1:len(owner) + 1] << np.uint64(8)
    for n in (3, 4, 5):
        value = value | data[n - 1:len(owner) + n - 1] << np.uint64(8 * (n - 1))
        inside = left >= n
        grams.append(((value[inside] * _MIX) >> np.uint64(64 - 17)).astype(np.int32))
        owners.append(owner[inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    whole = np.fromiter((zlib.crc32(w) & (BUCKETS - 1) for w in raw), dtype=np.int32, count=len(raw))
    return np.concatenate(grams)[order], np.bincount(owners, minlength=len(raw)), whole


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window over texts of `lengths` words laid end to end: its text, its first word and its number of words.

    Every text has a window, also one without words.
    """
    number = np.maximum(1, -(-(lengths - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), number)
    at = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    first = (np.cumsum(lengths) - lengths)[text] + at
    return text, first, np.clip(lengths[text] - at, 0, WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class ToxicityModel:
    """Weights of the network; `scores` needs nothing else."""

    chars: np.ndarray
    words: np.ndarray
    net: dict[str, np.ndarray]

    @staticmethod
    def start(seed: int = 0) -> ToxicityModel:
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        net = {"v": normal(2 * HIDDEN, scale=0.1), "u": normal(2 * HIDDEN, scale=0.3), "c": np.zeros(1, np.float32)}
        for way in "fb":
            net |= {f"W{way}": normal(CHAR_DIM + WORD_DIM, 3 * HIDDEN, scale=0.4),
                    f"U{way}": normal(HIDDEN, 3 * HIDDEN, scale=0.3), f"b{way}": np.zeros(3 * HIDDEN, np.float32)}
        return ToxicityModel(normal(BUCKETS, CHAR_DIM, scale=0.05), normal(BUCKETS, WORD_DIM, scale=0.05), net)

    def vectors(self, grams: np.ndarray, counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """The network's input for words with these features."""
        out = np.zeros((len(counts), CHAR_DIM + WORD_DIM), np.float32)
        some = counts > 0
        if some.any():
            at = (np.cumsum(counts) - counts)[some]
            out[some, :CHAR_DIM] = np.add.reduceat(self.chars[grams], at) / counts[some, None]
        out[:, CHAR_DIM:] = self.words[whole]
        return out

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """What a word adds to the gates, forward and backward."""
        net = self.net
        return np.hstack([vectors @ net["Wf"] + net["bf"], vectors @ net["Wb"] + net["bb"]])

    def run(self, gates: np.ndarray, sizes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows: gates (windows, WINDOW, 6 x HIDDEN), words per window.  `keep` gets the values that training needs."""
        n, h3 = len(gates), 3 * HIDDEN
        inside = np.arange(WINDOW) < sizes[:, None]
        states = np.zeros((n, WINDOW, 2 * HIDDEN), np.float32)
        for way, part in (("f", 0), ("b", 1)):
            state, u, steps = np.zeros((n, HIDDEN), np.float32), self.net[f"U{way}"], []
            for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
                x, old = gates[:, t, part * h3:(part + 1) * h3], state @ u
                zr = _sigmoid(x[:, :2 * HIDDEN] + old[:, :2 * HIDDEN])
                z, r, own = zr[:, :HIDDEN], zr[:, HIDDEN:], old[:, 2 * HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN:] + r * own)
                if keep is not None:
                    steps.append((t, state, z, r, own, new))
                state = np.where(inside[:, t, None], new + z * (state - new), state)
                states[:, t, part * HIDDEN:(part + 1) * HIDDEN] = state
            if keep is not None:
                keep[way] = steps
        weight = np.where(inside, states @ self.net["v"], -1e9)
        weight = np.exp(weight - weight.max(1, keepdims=True)) * inside
        weight /= np.maximum(weight.sum(1, keepdims=True), 1e-9)
        pooled = (weight[:, None, :] @ states)[:, 0]
        if keep is not None:
            keep |= {"inside": inside, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.net["u"] + self.net["c"][0]

    def gradients(self, slope: np.ndarray, vectors: np.ndarray, keep: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights and of the input vectors, from the loss's slope at each window's logit."""
        net, inside, states, weight = self.net, keep["inside"], keep["states"], keep["weight"]
        out = {"u": keep["pooled"].T @ slope, "c": slope.sum(keepdims=True)}
        pooled = slope[:, None] * net["u"]
        by_weight = (states @ pooled[:, :, None])[:, :, 0]
        score = weight * (by_weight - (weight * by_weight).sum(1, keepdims=True))
        out["v"] = np.einsum("nt,nth->h", score, states)
        by_state = weight[:, :, None] * pooled[:, None, :] + score[:, :, None] * net["v"]
        by_vector = np.zeros_like(vectors)
        for way, part in (("f", 0), ("b", 1)):
            u, w = net[f"U{way}"], net[f"W{way}"]
            du, dw, db = np.zeros_like(u), np.zeros_like(w), np.zeros(3 * HIDDEN, np.float32)
            later = np.zeros((len(slope), HIDDEN), np.float32)
            for t, state, z, r, own, new in reversed(keep[way]):
                total = later + by_state[:, t, part * HIDDEN:(part + 1) * HIDDEN]
                here = total * inside[:, t, None]
                pre_new = here * (1 - z) * (1 - new ** 2)
                gate = np.hstack([here * (state - new) * z * (1 - z), pre_new * own * r * (1 - r)])
                old = np.hstack([gate, pre_new * r])
                x = np.hstack([gate, pre_new])
                du += state.T @ old
                dw += vectors[:, t].T @ x
                db += x.sum(0)
                by_vector[:, t] += x @ w.T
                later = (total - here) + here * z + old @ u.T
            out |= {f"U{way}": du, f"W{way}": dw, f"b{way}": db}
        return out, by_vector


def _descend(table: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float = 0.5) -> None:
    """Subtract rate times the slopes from the table's rows, summed where a row occurs several times."""
    order = np.argsort(rows, kind="stable")
    own, at = np.unique(rows[order], return_index=True)
    table[own] -= rate * np.add.reduceat(slopes[order], at)


def _logits(model: ToxicityModel, gates: np.ndarray, codes: np.ndarray, first: np.ndarray,
            sizes: np.ndarray) -> np.ndarray:
    """Logits of windows over `codes`, the rows of `gates` for words laid end to end, with WINDOW more codes at the end."""
    parts = []
    for at in range(0, len(first), 1024):
        span = np.minimum(first[at:at + 1024, None] + np.arange(WINDOW), len(codes) - 1)
        parts.append(model.run(gates[codes[span]], sizes[at:at + 1024]))
    return np.concatenate(parts)


def _spans(starts: np.ndarray, counts: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Places of the n-grams of the words `own`, one word after the other."""
    ends = np.cumsum(counts[own])
    return np.repeat(starts[own] - ends + counts[own], counts[own]) + np.arange(ends[-1] if len(ends) else 0)


def _numbered(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Number of every word of the texts laid end to end (WINDOW zeros follow), words per text, and the different words.

    Only one text at a time is held as words; afterwards a word takes four bytes.
    """
    number, parts = {"": 0}, []
    for text in texts:
        words = split_words(text)
        parts.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words)))
    return np.concatenate([*parts, np.zeros(WINDOW, np.int32)]), np.array([len(own) for own in parts]), list(number)


def train(texts: list[str], toxic: np.ndarray, passes: int = 8, steps: int = 300, seed: int = 0) -> ToxicityModel:
    """Fit the network to texts with labels 0 or 1, in at least so many passes and steps."""
    rng, model = np.random.default_rng(seed), ToxicityModel.start(seed)
    padded, lengths, vocabulary = _numbered(texts)
    grams, counts, whole = map(np.concatenate, zip(*(
        word_features(vocabulary[at:at + BLOCK_WORDS]) for at in range(0, len(vocabulary), BLOCK_WORDS))))
    del vocabulary
    starts = np.cumsum(counts) - counts
    toxic = np.asarray(toxic, dtype=np.float32)

    def all_vectors() -> np.ndarray:
        """The network's input for every word, made in blocks: a word has many n-grams."""
        parts = []
        for at in range(0, len(counts), BLOCK_WORDS):
            own = counts[at:at + BLOCK_WORDS]
            parts.append(model.vectors(grams[starts[at]:starts[at] + own.sum()], own, whole[at:at + BLOCK_WORDS]))
        return np.concatenate(parts)

    def evidence(features: Iterator[np.ndarray]) -> np.ndarray:
        """Log-odds of each bucket: in how many toxic and other texts it occurs."""
        seen = np.full((2, BUCKETS), 2.0)
        for label, own in zip(toxic.astype(int), features):
            seen[label, np.unique(own)] += 1
        rate = seen / np.maximum(1, np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]]))
        return np.clip(np.log(rate[1] / rate[0]) * (seen.sum(0) > 8), -2, 5)

    # The first coordinates start from how often a feature occurs in toxic texts.
    per_text = np.split(padded[:-WINDOW], np.cumsum(lengths)[:-1])
    model.chars[:, 0] = evidence(grams[_spans(starts, counts, np.unique(own))] for own in per_text)
    model.words[:, 0] = evidence(whole[np.unique(own)] for own in per_text)

    text, first, sizes = windows(lengths)
    moment = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in model.net.items()}
    step = turn = 0
    while turn < passes or step < steps:
        vectors = all_vectors()
        if turn:
            strength = _logits(model, model.gates(vectors), padded, first, sizes)
        else:
            sums = np.concatenate([[0], np.cumsum(np.maximum(0, vectors[padded, 0] + vectors[padded, CHAR_DIM] - 1))])
            strength = sums[np.minimum(first + sizes, len(padded))] - sums[np.minimum(first, len(padded))]
        order = np.lexsort((-strength, text))
        top = order[np.unique(text[order], return_index=True)[1]]
        other = rng.permutation(np.flatnonzero(toxic[text] == 0))[:len(top) // 2]
        chosen = rng.permutation(np.concatenate([top, other]))
        turn += 1
        for at in range(0, len(chosen), BATCH_WINDOWS):
            batch = chosen[at:at + BATCH_WINDOWS]
            words = padded[np.minimum(first[batch, None] + np.arange(WINDOW), len(padded) - 1)]
            own, place = np.unique(words, return_inverse=True)
            spread = _spans(starts, counts, own)
            x = model.vectors(grams[spread], counts[own], whole[own])[place.reshape(words.shape)]
            keep: dict = {}
            gates = model.gates(x.reshape(-1, x.shape[2])).reshape(len(batch), WINDOW, -1)
            chance = _sigmoid(model.run(gates, sizes[batch], keep))
            slope = ((chance - toxic[text[batch]]) / len(batch)).astype(np.float32)
            found, by_vector = model.gradients(slope, x, keep)
            step += 1
            for k, g in found.items():  # Adam
                m, v = moment[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                model.net[k] -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
            by_word = np.zeros((len(own), x.shape[2]), np.float32)
            _descend(by_word, place.ravel(), by_vector.reshape(-1, x.shape[2]), rate=-1)
            share = by_word[:, :CHAR_DIM] / np.maximum(1, counts[own])[:, None]
            _descend(model.words, whole[own], by_word[:, CHAR_DIM:])
            _descend(model.chars, grams[spread], np.repeat(share, counts[own], axis=0))
    return model


class Scorer:
    """Scores texts with a model, keeping what frequent words add to the gates."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._known: dict[str, int] = {}
        self._gates = np.zeros((KEPT_WORDS, 6 * HIDDEN), np.float32)

    def _codes(self, words: list[str]) -> np.ndarray:
        """The words' rows in the kept gates, and WINDOW more."""
        codes = list(map(self._known.get, words))
        if None in codes:
            new = list({w for w, code in zip(words, codes) if code is None})
            if len(self._known) + len(new) > len(self._gates):
                new = list(set(words))
                self._known.clear()
                if len(new) > len(self._gates):
                    self._gates = np.zeros((len(new), 6 * HIDDEN), np.float32)
            at = len(self._known)
            self._gates[at:at + len(new)] = self._model.gates(self._model.vectors(*word_features(new)))
            self._known.update(zip(new, range(at, at + len(new))))
            codes = list(map(self._known.__getitem__, words))
        return np.array(codes + [0] * WINDOW, dtype=np.int64)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1 per text; 0 for null and for texts without words."""
        split = [split_words(t) for t in texts]
        lengths = np.array([len(words) for words in split], dtype=np.int64)
        text, first, sizes = windows(lengths)
        codes = self._codes([w for words in split for w in words])
        logits = _logits(self._model, self._gates, codes, first, sizes)
        best = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(texts))))
        return np.where(lengths > 0, _sigmoid(best), 0).astype(float)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """(doc_id, text, toxic) of up to `per_class` labelled documents of each class, chosen by a hash of the id."""
    own = [labels.where(F.col("toxic") == toxic).select("doc_id", "toxic")
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for toxic in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(own[0].unionByName(own[1])), "doc_id")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on a sample of the labelled documents, in one task; without labels of both classes no text is toxic."""

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_kept()
        sample = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *batches]).sort_values(["doc_id", "text"])
        if sample["toxic"].nunique() == 2:
            yield pd.DataFrame({"model": [pickle.dumps(train(sample["text"].tolist(), sample["toxic"].to_numpy()))]})

    found = labelled_sample(docs, labels, per_class).repartition(1).mapInPandas(trained, "model binary").collect()
    if found:
        return pickle.loads(found[0]["model"])
    model = ToxicityModel.start()
    model.net = {name: np.zeros_like(weights) for name, weights in model.net.items()} | {"c": np.full(1, -5, np.float32)}
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add the score of the whole `text` (0 to 1, higher: more likely toxic)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_kept()
        scorer = Scorer(shared.value)
        for texts in batches:
            out, held, chars = [], [], 0
            for text in texts:
                held.append(text)
                chars += len(text or "")
                if chars >= BATCH_CHARS:
                    out.append(scorer.scores(held))
                    held, chars = [], 0
            if held:
                out.append(scorer.scores(held))
            yield pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn(name, score(F.col("text")))
