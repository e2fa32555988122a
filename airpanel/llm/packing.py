"""Packs tokenised documents into training sequences: best fit first, then local search by swaps."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airpanel.llm.tables import store, text_blocks

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of blanks on which the fast encoder's pattern search gives up at some length.
_LONG_BLANK = re.compile(r"\s{50000}")
#: Bytes that a byte-level vocabulary writes as themselves; the others follow from character 256 on.
_AS_THEMSELVES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """Encodes as the byte-level BPE tokenizer in this JSON file does, special tokens in a text included.

    The same vocabulary runs several times faster as a table of ranks; only texts with an extremely long run
    of blanks, which overflow its pattern search, go through the tokenizer itself.
    """
    with open(tokenizer_file) as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    others = (b for b in range(256) if b not in _AS_THEMSELVES)
    byte = {chr(b): b for b in _AS_THEMSELVES} | {chr(256 + n): b for n, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): n for token, n in content["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    exact = Tokenizer.from_file(tokenizer_file)

    def encode(text: str) -> np.ndarray:
        if len(text) >= 50_000 and _LONG_BLANK.search(text):
            return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's token ids and an end id, cut where longer than ``capacity``; only the first piece may be shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for rows, texts in text_blocks(batches):
            found = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts):
                ids = np.append(encode(text.decode()), end_id).astype("<u4")
                start, piece = 0, 0
                while start < len(ids):
                    length = (len(ids) - start) % capacity or capacity
                    found.append((doc_id, piece, start, length, zlib.crc32(ids[start : start + length])))
                    start, piece = start + length, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of positions: the longest pieces first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    with_free: dict[int, list[int]] = {}
    frees = 0  # bit f is set if some bin has f tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        room = frees >> size
        if room:
            free = size + (room & -room).bit_length() - 1
            b = with_free[free].pop()
            if not with_free[free]:
                frees ^= 1 << free
            bins[b].append(i)
        else:
            free, b = capacity, len(bins)
            bins.append([i])
        if left := free - size:
            with_free.setdefault(left, []).append(b)
            frees |= 1 << left
    return bins


def exchange(bins: list[list[int]], lengths: np.ndarray, capacity: int, patience: int = 20) -> list[list[int]]:
    """Empty underfull bins by moves and swaps that make fuller bins fuller still.

    The emptiest bin gives: one or two of its pieces move to another bin, or change places with a smaller
    piece there, or one piece changes places with two.  Each step takes the largest gain that fits and goes
    to a bin at least as full, which increases the sum of squared fills; the search ends after ``patience``
    bins in a row that could not be emptied.  A bin offers its eight largest pieces: smaller ones rarely free it.
    """
    fill = np.array([int(lengths[b].sum()) for b in bins])
    under = [b for b in np.argsort(fill, kind="stable").tolist() if fill[b] < capacity]
    if len(under) < 2:
        return bins
    owner = np.concatenate([np.full(len(bins[b]), b) for b in under])
    item = np.concatenate([np.array(bins[b]) for b in under])
    size = lengths[item]
    failed = 0
    for giver in under:
        if failed >= patience:
            break
        while fill[giver]:
            own = np.flatnonzero(owner == giver)
            own = own[np.argsort(-size[own], kind="stable")][:8]
            takes = (fill >= fill[giver]) & (fill < capacity)
            takes[giver] = False
            room = np.where(takes, capacity - fill, 0)
            gain, given, taken, to = max(_moves(own, size, room), _swaps(own, size, owner, room), _one_for_two(own, size, owner, room), key=lambda x: x[0])
            if gain <= 0:
                break
            owner[taken], owner[given] = giver, to
            fill[to] += gain
            fill[giver] -= gain
        failed = 0 if not fill[giver] else failed + 1
    packed = {b: [] for b in under}
    for k, b in enumerate(owner.tolist()):
        packed[b].append(int(item[k]))
    return [x for b, x in enumerate(bins) if b not in packed] + [x for x in packed.values() if x]


def _offers(own: np.ndarray, size: np.ndarray) -> list[tuple[int, list[int]]]:
    """Single pieces and pairs that the giving bin can part with, and their sizes."""
    pairs = [[k, m] for n, k in enumerate(own) for m in own[n + 1 :]]
    return [(int(size[k].sum()), k) for k in [*([k] for k in own), *pairs]]


def _moves(own, size, room) -> tuple[int, list, list, int]:
    """The largest offer that fits somewhere, and the fullest bin that takes it."""
    fits = [x for x in _offers(own, size) if x[0] <= room.max()]
    if not fits:
        return 0, [], [], -1
    total, given = max(fits, key=lambda x: x[0])
    return total, given, [], int(np.argmin(np.where(room >= total, room, room.max() + 1)))


def _swaps(own, size, owner, room) -> tuple[int, list, list, int]:
    """The best exchange of an offer for one smaller piece."""
    best = (0, [], [], -1)
    for total, given in _offers(own, size):
        gain = total - size
        gain = np.where(gain <= room[owner], gain, 0)
        k = int(np.argmax(gain))
        if gain[k] > best[0]:
            best = (int(gain[k]), given, [k], int(owner[k]))
    return best


def _one_for_two(own, size, owner, room) -> tuple[int, list, list, int]:
    """The best exchange of one piece for the two smallest of another bin."""
    order = np.lexsort((size, owner))
    first = np.flatnonzero(np.diff(owner[order], prepend=-1))
    first = first[first + 1 < len(order)]
    a, b = order[first], order[first + 1]
    a, b = a[owner[a] == owner[b]], b[owner[a] == owner[b]]
    best = (0, [], [], -1)
    for k in own if len(a) else ():
        gain = size[k] - size[a] - size[b]
        gain = np.where(gain <= room[owner[a]], gain, 0)
        n = int(np.argmax(gain))
        if gain[n] > best[0]:
            best = (int(gain[n]), [k], [a[n], b[n]], int(owner[a[n]]))
    return best


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, together: int = 20_000) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Documents end with token 0; only longer ones than ``capacity`` are cut.  Pieces are dealt evenly into
    groups of about ``together``, which pack on their own: that bounds memory at any input size and costs
    less than one sequence per group.  A null text counts as empty and is a single end token.  Repeated
    rows are packed as often as they occur.
    """
    pieces = store(token_pieces(documents, tokenizer_file, capacity))
    groups = 1 + pieces.count() // together

    def run(keys: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        bins = exchange(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for n, b in enumerate(bins):
            sequence[b] = (keys[0].as_py() << 32) + n
            offset[b] = np.cumsum(lengths[b]) - lengths[b]
        return table.drop(["part"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
