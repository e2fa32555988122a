"""Text quality by attention-based multiple-instance learning.

Only whole documents carry labels.  Each document is a bag of passages; every passage is encoded, a gated
attention decides how much it counts, and the weighted mean of the encodings gives the score.  So one long
run of junk can decide about a document whose other passages are clean.  Passages are told apart by their words, as
far as these occur more in good or in bad documents, and by their look.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.llm.labelled import Adam, labelled_sample, sigmoid
from airpanel.llm.tables import blocks, text_function
from airpanel.llm.words import Words, pieces

#: Byte classes that passages are described by: capitals, small letters, digits, sentence marks, other marks, bytes beyond ASCII.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:'\"-()?", "!#$%&*+/<=>@[\\]^_`{|}~")
_CLASS = np.full(256, 255, np.uint8)
for _n, _members in enumerate(CLASSES):
    _CLASS[list(_members.encode())] = _n
_CLASS[128:] = len(CLASSES)


class Passages(NamedTuple):
    """One row of features per passage, and where each document's passages begin."""

    features: np.ndarray
    first: np.ndarray


#: Bits of the hash by which words are known.
WORD_BITS = 18


def word_leanings(texts: list[bytes], labels: np.ndarray) -> np.ndarray:
    """For each word hash, how much more often than by chance documents with the word are labelled 1."""
    pairs = [np.zeros(0, np.int64)]
    for part in blocks(map(len, texts), 1 << 20):
        words = Words(texts[part])
        pairs.append(np.unique((words.row + part.start) << WORD_BITS | _buckets(words.hashes(trimmed=True))))
    pairs = np.concatenate(pairs)
    word, text = pairs % (1 << WORD_BITS), pairs >> WORD_BITS
    n, ones, share = np.bincount(word, minlength=1 << WORD_BITS), np.bincount(word, labels[text], minlength=1 << WORD_BITS), labels.mean()
    return (ones - n * share) / np.sqrt(n * share * (1 - share) + 4)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def passages(texts: list[bytes], leanings: np.ndarray, length: int = 64, most_bytes: int = 1 << 20) -> Passages:
    """Cut each text into runs of ``length`` words and describe each; a text without words is one empty passage."""
    parts = []
    for part in blocks(map(len, texts), most_bytes):
        if part.stop - part.start > 1:
            parts.append(_passages(texts[part], leanings, length))
        else:
            found = [_passages([piece], leanings, length).features for piece in pieces(texts[part.start])]
            parts.append(Passages(np.concatenate(found), np.zeros(1, np.int64)))
    counts = np.concatenate([np.diff(p.first, append=len(p.features)) for p in parts])
    return Passages(np.concatenate([p.features for p in parts]), np.cumsum(counts) - counts)


def _passages(texts: list[bytes], leanings: np.ndarray, length: int) -> Passages:
    words = Words(texts)
    n_words = np.bincount(words.row, minlength=len(texts))
    counts = np.maximum(1, -(-n_words // length))
    first = np.cumsum(counts) - counts
    place = np.arange(len(words.row)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    passage = first[words.row] + place // length
    total = int(counts.sum())
    per = lambda weights=None: np.bincount(passage, weights, minlength=total)
    size, n = per(words.ends - words.starts), per()
    at = np.flatnonzero(np.diff(passage, prepend=-1))
    last = np.append(at[1:], len(passage)) - 1 if len(at) else at
    columns = []
    kinds = _CLASS[words.data]
    for kind in range(len(CLASSES) + 1):
        sums = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int32)])
        share = np.zeros(total)
        share[passage[at]] = sums[words.ends[last]] - sums[words.starts[at]]
        columns.append(share / np.maximum(size, 1))
    hashes = words.hashes()
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])]) if len(hashes) else np.zeros(0)
    order = np.lexsort((hashes, passage))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    distinct = np.bincount(passage[order], new, minlength=total)
    some = np.maximum(n, 1)
    columns += [per(again) / some, distinct / some, size / some / 10, np.log1p(n) / 4]
    leaning = leanings[_buckets(words.hashes(trimmed=True))]
    columns += [per(leaning) / some, per(np.minimum(leaning, 0) ** 2) / some, per(np.maximum(leaning, 0) ** 2) / some]
    return Passages(np.stack(columns, axis=1), first)


class AttentionModel:
    """Encoder, gated attention and output weights, trained together on labels of whole documents."""

    def __init__(self, bags: Passages, labels: np.ndarray, width: int = 16, steps: int = 250, rate: float = 0.015, decay: float = 1e-3):
        rng = np.random.default_rng(3)
        self.centre, self.scale = bags.features.mean(axis=0), bags.features.std(axis=0) + 0.01
        k = bags.features.shape[1]
        shapes = [(k, width), (width,), (width, width), (width, width), (width,), (width,), (1,)]
        self.weights = [rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) == 2 or n == 4 else np.zeros(s) for n, s in enumerate(shapes)]
        self.weights[5] += rng.normal(0, 0.1, width)
        adam = Adam(self.weights, rate)
        for _ in range(steps):
            adam.step([g + decay * w for g, w in zip(self._gradients(bags, labels), self.weights)])

    def _forward(self, bags: Passages):
        encode, shift, value, gate, attend, out, bias = self.weights
        x = np.clip((bags.features - self.centre) / self.scale, -6, 6)
        h = np.tanh(x @ encode + shift)
        t, s = np.tanh(h @ value), sigmoid(h @ gate)
        counts = np.diff(np.append(bags.first, len(x)))
        a = np.exp(np.clip((t * s) @ attend, -30, 30))
        a /= np.repeat(np.add.reduceat(a, bags.first), counts)
        z = np.add.reduceat(a[:, None] * h, bags.first)
        return x, h, t, s, a, counts, z, sigmoid(z @ out + bias)

    def _gradients(self, bags: Passages, labels: np.ndarray) -> list[np.ndarray]:
        _, _, value, gate, attend, out, _ = self.weights
        x, h, t, s, a, counts, z, p = self._forward(bags)
        error = (p - labels) / len(labels)
        dz = np.repeat(error[:, None] * out, counts, axis=0)
        da = (dz * h).sum(axis=1)
        da = a * (da - np.repeat(np.add.reduceat(a * da, bags.first), counts))
        dt = da[:, None] * attend * s * (1 - t * t)
        ds = da[:, None] * attend * t * s * (1 - s)
        dh = (a[:, None] * dz + dt @ value.T + ds @ gate.T) * (1 - h * h)
        return [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ ds, (t * s).T @ da, z.T @ error, np.array([error.sum()])]

    def scores(self, bags: Passages) -> np.ndarray:
        return self._forward(bags)[-1]


class QualityModel:
    """What words lean to, and the attention over passages that are described by it.

    Each half of the texts is described by what the other half taught about words, as new texts will be.
    """

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        halves = [slice(0, None, 2), slice(1, None, 2)]
        taught = [word_leanings(texts[half], labels[half]) for half in halves]
        bags = [passages(texts[half], other) for half, other in zip(halves, taught[::-1])]
        first = np.concatenate([bags[0].first, bags[1].first + len(bags[0].features)])
        self.leanings = sum(taught) / 2
        self.attention = AttentionModel(Passages(np.concatenate([b.features for b in bags]), first), np.concatenate([labels[half] for half in halves]))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return self.attention.scores(passages(texts, self.leanings))


def quality_column(documents: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "quality", at_most: int = 6000) -> Callable[[Column], Column]:
    """A function of a text column: the likelihood from 0 to 1 that ``labels`` would mark the text 1.

    The model is fitted on at most ``at_most`` labelled rows for which ``usable`` (over ``doc_id``, default all)
    holds, and reads nothing but whole texts.  Null, empty and blank texts are one passage without words and
    share one score.  Without labelled rows of both kinds every text scores the share of ones (a half without any).
    """
    texts, truth = labelled_sample(documents, labels, label, F.lit(True) if usable is None else usable, at_most)
    if len(truth) > 1 and 0 < truth.sum() < len(truth):
        return text_function(QualityModel(texts, truth).scores)
    constant = float(truth.mean()) if len(truth) else 0.5
    return text_function(lambda texts: np.full(len(texts), constant))


def quality_scores(documents: DataFrame, labels: DataFrame, usable: Column | None = None, **options) -> DataFrame:
    """``doc_id`` and ``score`` of every document, see :func:`quality_column`."""
    score = quality_column(documents, labels, usable, **options)
    return documents.select(F.col("doc_id").cast("long"), score(F.col("text")).alias("score"))
