"""Near-duplicate texts by SimHash fingerprints, joined by walking their binary trie against itself.

A fingerprint is a path of 64 bits.  Two fingerprints that differ in at most ``2k + 1`` bits differ in
at most ``k`` bits of one half, so the walk runs over two tries, one led by each half, and leaves a pair
of nodes as soon as its error budget is spent.  The top of each trie deals the work to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.components import component_labels, merge_labels
from airpanel.llm.tables import store, text_blocks

HALF = 32


def fingerprint(text: bytes, words_per_shingle: int = 3, block: int = 1 << 16) -> int:
    """SimHash of a text's word shingles: a bit is 1 if more than half of the shingle hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    n = len(words) - k + 1
    ones = np.zeros(64, np.int64)
    for first in range(0, n, block):
        part = words[first : first + block + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k))))
        hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(42))), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and its 64-bit ``fingerprint`` as a signed long; a text without words gets zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    ids = documents.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(run, "doc_id long, fingerprint long")


def trie_links(values: np.ndarray, depth: int, most: int, cross: bool, frontier: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs within ``most`` differing bits among sorted, distinct unsigned ``values``.

    The values share their first ``depth`` bits, but for one bit where ``cross`` is set; then only pairs
    across that bit count.  In their first 32 bits pairs may differ in ``most // 2`` bits at most
    (other pairs may be found too).  A node is a range of positions; node pairs descend together.
    """
    n, lead = len(values), most // 2
    if cross:
        node = values >> np.uint64(64 - depth)
        middle = int(np.searchsorted(node, node[0], "right"))
        start = (0, middle, middle, n, 1)
    else:
        start = (0, n, 0, n, 0)
    stack = [(depth, np.array([start], np.int64).T)]
    while stack:
        depth, pairs = stack.pop()
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= (lead if depth <= HALF else most))]
        if pairs.shape[1] > frontier:
            stack += [(depth, part) for part in np.array_split(pairs, 2 + pairs.shape[1] // frontier, axis=1)]
            continue
        a, a_end, b, b_end, _ = pairs
        small = (a_end - a) * (b_end - b) <= 4
        if small.any():
            i, j = _products(*pairs[:4, small])
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= most)
            yield i[near], j[near]
            a, a_end, b, b_end, _ = pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        bit = np.uint64(63 - depth)
        cut = lambda at: np.searchsorted(values, (values[at] >> bit | np.uint64(1)) << bit)
        a_cut, b_cut, errors = cut(a), cut(b), pairs[4]
        same = a == b
        left, right = (a, a_cut, b, b_cut, errors), (a_cut, a_end, b_cut, b_end, errors)
        out, back = (a, a_cut, b_cut, b_end, errors + 1), (a_cut[~same], a_end[~same], b[~same], b_cut[~same], errors[~same] + 1)
        stack.append((depth + 1, np.concatenate([np.array(x) for x in (left, right, out, back)], axis=1)))


def _products(a, a_end, b, b_end) -> tuple[np.ndarray, np.ndarray]:
    """All position pairs of the given range pairs."""
    width, sizes = b_end - b, (a_end - a) * (b_end - b)
    pair = np.repeat(np.arange(len(a)), sizes)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return a[pair] + k // width[pair], b[pair] + k % width[pair]


def near_fingerprints(classes: DataFrame, most: int = 3, node_size: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``most`` bits, as a forest of each task's finds.

    ``classes`` has distinct fingerprints with the id that stands for each.  The first bits of each half
    split them into trie nodes of about ``node_size``; every node meets itself and the nodes one bit away
    (``most`` is 3 or less, so that one bit is all that the leading half can spend).
    """
    if not 0 <= most <= 3:
        raise ValueError("most must be 0 to 3")
    bits = min(20, max(1, math.ceil(math.log2(max(2, classes.count() / node_size)))))

    def run(keys: tuple, table: pa.Table) -> pa.Table:
        values = table["turned"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, ids = values[order], table["id"].to_numpy()[order]
        labels = np.arange(len(values))
        for i, j in trie_links(values, bits, most, keys[1].as_py() != keys[2].as_py()):
            labels = merge_labels(labels, i, j)
        linked = labels != np.arange(len(values))
        return pa.table({"a": ids[linked], "b": ids[labels[linked]]})

    swapped = F.expr(f"shiftleft(fingerprint, {HALF}) | shiftrightunsigned(fingerprint, {HALF})")
    nodes = classes.select("id", F.posexplode(F.array("fingerprint", swapped)).alias("half", "turned"))
    nodes = nodes.withColumn("node", F.expr(f"shiftrightunsigned(turned, {64 - bits})"))
    other = F.explode(F.array(F.col("node"), *(F.col("node").bitwiseXOR(F.lit(1 << i).cast("long")) for i in range(bits))))
    nodes = nodes.withColumn("other", other).select("id", "turned", "half", F.least("node", "other").alias("x"), F.greatest("node", "other").alias("y"))
    return nodes.groupBy("half", "x", "y").applyInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, most: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over fingerprints within ``most`` bits.

    Texts lower-case A to Z only; null and empty texts, and those without words, have fingerprint zero and
    link like any other.  Rows with equal fingerprints are one class before anything is compared.  A row
    without an id keeps a null id and takes its class's component.
    """
    prints = store(fingerprints(documents, words_per_shingle))
    classes = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"))
    labels = component_labels(near_fingerprints(classes, most))
    classes = classes.join(labels, classes["id"] == labels["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
