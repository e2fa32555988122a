"""Toxic texts by a small convolutional network over hashed word embeddings, trained in numpy.

Filters of one, two and three words slide over a whole text and keep their strongest response, so one
insult in a very long text counts as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.llm.labelled import Adam, labelled_sample, sigmoid
from airpanel.llm.tables import blocks, text_function
from airpanel.llm.words import Words, pieces

#: Frequent function words by which a text's language is told, for the thresholds.
LANGUAGES = {
    "en": "the of and to in that is was for with this from are be by",
    "de": "der die und das den von zu mit sich ist dem ein eine nicht für",
    "fr": "et les des du une dans est pour au aux pas sur le la que",
    "es": "el los las una por con para se su como más lo y del no",
}
#: The score at which a text of any language counts as toxic.
CUT = 0.7


class TextNetwork:
    """Embeddings by word hash, filters of 1 to ``widths`` words, the maximum of each, and output weights."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, bits: int = 18, size: int = 8, filters: int = 6, widths: int = 3, epochs: int = 6, batch: int = 100, doubt: float = 10):
        rng = np.random.default_rng(5)
        self.bits, self.filters, self.widths = bits, filters, widths
        # Language by bucket, 0 for most.
        self.language = np.zeros(1 << bits, np.uint8)
        for n, known in enumerate(LANGUAGES.values()):
            self.language[self._buckets(Words([known.encode()]))[0]] = n + 1
        fit = np.arange(len(texts)) % 5 > 0  # the rest sets the thresholds, and nothing else learns from it
        buckets, row = self._read(texts)
        known = fit[row]
        self.embedding = rng.normal(0, 0.01, (2, 1 << bits, size // 2)).astype(np.float32)
        for half, own in zip(self.embedding, buckets):
            half[:, 0] = self._contrast(own[known], row[known], labels, labels[fit].mean())
        self.kernel = rng.normal(0, 0.3, (size, filters * widths * (widths + 1) // 2)).astype(np.float32)
        self.kernel[:: size // 2] = np.abs(self.kernel[:: size // 2]) + 0.5
        self.shift = np.full(filters * widths, -1, np.float32)  # one half alone is mostly a chance collision
        self.out = np.full(filters * widths, 0.3, np.float32)
        self.bias = np.full(1, -1, np.float32)
        self._fit(buckets, row, labels, np.flatnonzero(fit), epochs, batch, rng)
        self.thresholds = np.zeros(len(LANGUAGES) + 1)
        held = np.flatnonzero(~fit)
        logits, spoken = map(np.concatenate, zip(*(self._raw([texts[i] for i in some]) for some in np.array_split(held, 1 + len(held) // 100))))
        overall = best_threshold(logits, labels[held])
        for n in range(len(self.thresholds)):
            # The fewer texts of either label a language has, the nearer it stays to the threshold of all.
            own = spoken == n
            fewer = min(labels[held][own].sum(), (1 - labels[held][own]).sum())
            self.thresholds[n] = overall + fewer / (fewer + doubt) * (best_threshold(logits[own], labels[held][own]) - overall)

    def _buckets(self, words: Words) -> np.ndarray:
        """Two buckets for each word; its embedding is half from either, so that few words share both."""
        hashes = words.hashes(trimmed=True)
        return np.stack([hashes >> np.uint64(64 - self.bits), hashes & np.uint64((1 << self.bits) - 1)]).astype(np.int32)

    def _read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of all words, and the text that each is in."""
        found = []
        for part in blocks(map(len, texts), 1 << 20):
            words = Words(texts[part])
            found.append((self._buckets(words), (words.row + part.start).astype(np.int32)))
        return np.concatenate([b for b, _ in found], axis=1), np.concatenate([row for _, row in found])

    def _embedded(self, buckets: np.ndarray) -> np.ndarray:
        return np.concatenate([half[own] for half, own in zip(self.embedding, buckets)], axis=1)

    def _contrast(self, buckets: np.ndarray, row: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
        """How much more often than by chance texts with a word are toxic: where the embeddings start from."""
        pairs = np.unique(row.astype(np.int64) << self.bits | buckets)
        word, text = pairs % (1 << self.bits), pairs >> self.bits
        n, toxic = np.bincount(word, minlength=1 << self.bits), np.bincount(word, labels[text], minlength=1 << self.bits)
        return np.clip((toxic - n * share) / np.sqrt(n * share * (1 - share) + 4) / 6, -0.5, 1.5)

    def _responses(self, embedded: np.ndarray, row: np.ndarray) -> list[np.ndarray]:
        """Each filter at each place where all its words belong to one text."""
        parts = np.split(embedded @ self.kernel, self.widths * (self.widths + 1) // 2, axis=1)
        found = []
        for width in range(1, self.widths + 1):
            own, parts = parts[:width], parts[width:]
            n = max(0, len(row) - width + 1)
            total = sum(p[i : i + n] for i, p in enumerate(own)) + self.shift[(width - 1) * self.filters : width * self.filters]
            found.append(np.where((row[:n] == row[width - 1 :])[:, None], total, -1) if width > 1 else total)
        return found

    def _pooled(self, embedded: np.ndarray, row: np.ndarray, texts: int) -> np.ndarray:
        """The largest response of each filter in each text, 0 at least."""
        pooled = np.zeros((texts, self.filters * self.widths), np.float32)
        for k, found in enumerate(self._responses(embedded, row)):
            if len(found):
                own = row[: len(found)]
                at = np.flatnonzero(np.diff(own, prepend=-1))
                pooled[own[at], k * self.filters : (k + 1) * self.filters] = np.maximum.reduceat(found, at)
        return np.maximum(pooled, 0)

    def _fit(self, buckets, row, labels, chosen, epochs, batch, rng) -> None:
        ends = np.searchsorted(row, np.arange(len(labels) + 1))
        adam = Adam([self.kernel, self.shift, self.out, self.bias], 0.01)
        for _ in range(epochs):
            for some in np.array_split(rng.permutation(chosen), 1 + len(chosen) // batch):
                words = np.concatenate([buckets[:, :0], *(buckets[:, ends[i] : ends[i + 1]] for i in some)], axis=1)
                own = np.repeat(np.arange(len(some)), ends[some + 1] - ends[some])
                if len(own):
                    self._step(adam, words, own, labels[some].astype(np.float32))

    def _step(self, adam: Adam, words: np.ndarray, row: np.ndarray, labels: np.ndarray) -> None:
        embedded = self._embedded(words)
        pooled = self._pooled(embedded, row, len(labels))
        error = (sigmoid(pooled @ self.out + self.bias) - labels) / len(labels)
        back = error[:, None] * self.out * (pooled > 0)
        d_kernel, d_words = np.zeros_like(self.kernel), np.zeros_like(embedded)
        column = 0
        for k, found in enumerate(self._responses(embedded, row)):
            own = row[: len(found)]
            for f in range(self.filters):
                # Only the place of the maximum passes the error on.
                at = np.flatnonzero(found[:, f] == pooled[own, k * self.filters + f])
                at = at[np.diff(own[at], prepend=-1) > 0]
                error_at = back[own[at], k * self.filters + f]
                for i in range(k + 1):
                    col = column + i * self.filters + f
                    d_kernel[:, col] = error_at @ embedded[at + i]
                    d_words[at + i] += error_at[:, None] * self.kernel[:, col]
            column += (k + 1) * self.filters
        adam.step([d_kernel + 1e-4 * self.kernel, back.sum(axis=0), pooled.T @ error + 1e-4 * self.out, np.array([error.sum()], np.float32)])
        touched = np.flatnonzero(d_words.any(axis=1))
        for half, own, change in zip(self.embedding, words, np.split(d_words[touched], 2, axis=1)):
            np.subtract.at(half, own[touched], 0.5 * change)

    def _raw(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The output before thresholds, and each text's language by its function words (0: none found).

        A very long text is looked at in pieces, whose strongest responses count.
        """
        looks = [self._look([piece]) for piece in pieces(texts[0])] if len(texts) == 1 else [self._look(texts)]
        pooled, spoken = np.maximum.reduce([p for p, _ in looks]), np.sum([s for _, s in looks], axis=0)
        return pooled @ self.out + self.bias, spoken.argmax(axis=1) * (spoken.max(axis=1) > 0)

    def _look(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The strongest responses in each text, and its function words by language."""
        words = Words(texts)
        buckets = self._buckets(words)
        n = len(LANGUAGES) + 1
        spoken = np.bincount(words.row * n + self.language[buckets[0]], minlength=n * len(texts)).reshape(-1, n)
        spoken[:, 0] = 0
        return self._pooled(self._embedded(buckets), words.row, len(texts)), spoken

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """0 to 1; ``CUT`` stands at the threshold of the text's own language."""
        logits, spoken = self._raw(texts)
        return sigmoid(logits - self.thresholds[spoken] + np.log(CUT / (1 - CUT))).astype(np.float64)


def best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the widest gap between outputs among those that leave the fewest errors."""
    if not 0 < labels.sum() < len(labels):
        return 0.0
    order = np.argsort(logits)
    x, y = logits[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    edges = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
    gaps = np.where(errors == errors.min(), np.diff(edges), -1)
    k = int(np.argmax(gaps))
    return float((edges[k] + edges[k + 1]) / 2)


def toxicity_column(documents: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "toxic", at_most: int = 6000) -> Callable[[Column], Column]:
    """A function of a text column, from 0 to 1; 0.7 and more is toxic by the threshold of the text's language.

    The network is fitted on at most ``at_most`` labelled rows for which ``usable`` (over ``doc_id``, default all)
    holds; its only input is the whole text, from which the language is told too.  Null and empty texts score
    like a text without any response.  Without labelled rows of both kinds every text scores 0.
    """
    texts, truth = labelled_sample(documents, labels, label, F.lit(True) if usable is None else usable, at_most)
    if 0 < truth.sum() < len(truth):
        return text_function(TextNetwork(texts, truth).scores)
    return text_function(lambda texts: np.zeros(len(texts)))


def toxicity_scores(documents: DataFrame, labels: DataFrame, usable: Column | None = None, **options) -> DataFrame:
    """``doc_id`` and ``score`` of every document, see :func:`toxicity_column`."""
    score = toxicity_column(documents, labels, usable, **options)
    return documents.select(F.col("doc_id").cast("long"), score(F.col("text")).alias("score"))
