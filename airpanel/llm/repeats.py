"""Removes passages that repeat across documents, by suffix trees partitioned by prefix.

Word suffixes that start alike go to one task, which sorts them: that is the leaf order of their subtree.  The words
that neighbours share give its inner nodes; those as deep as a window are the repeats, and where a text's
repeats follow each other, they make up one maximal passage.  Two things keep the shuffle small.
First, texts ask whether a window can repeat at all: each window stands for its smallest short word run, which
any equal window shares.  Second, windows that repeat within a block of documents are settled there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airpanel.llm.tables import own, store, text_blocks
from airpanel.llm.words import Words, mixed

#: Words in the run that stands for a window, and bits of the hash by which the shortest prefixes are weighed.
RUN, CELL_BITS = 6, 12
#: Pairs of a document's key and a value, many to a row.
PAIRS = "task long, settled boolean, keys binary, values binary"
_FACTORS = np.random.default_rng(17).integers(1, 1 << 63, 64).astype(np.uint64) | np.uint64(1)


def run_hashes(hashes: np.ndarray, n: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A hash of the ``n`` words from each position on, or from the positions ``at``."""
    count = max(0, len(hashes) - n + 1)
    if isinstance(at, slice):
        return mixed(sum((hashes[i : i + count] * _FACTORS[i] for i in range(n)), np.zeros(count, np.uint64)))
    return mixed(sum((hashes[at + i] * _FACTORS[i] for i in range(n)), np.zeros(len(at), np.uint64)))


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of ``length`` words start, what stands for each, and the hashes of all words."""
    hashes, run = words.hashes(), min(RUN, length)
    runs = run_hashes(hashes, run)
    count = max(0, len(hashes) - length + 1)
    least = runs[:count]
    for i in range(1, length - run + 1):
        least = np.minimum(least, runs[i : i + count])
    starts = np.flatnonzero(words.row[:count] == words.row[length - 1 :][:count])
    return starts, least[starts], hashes


class Groups(NamedTuple):
    """Which group of suffixes each prefix goes to: heavy two-word prefixes are split by longer ones."""

    first: np.ndarray
    splits: np.ndarray
    total: int

    def of(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        cell = _cells(hashes, at)
        splits = self.splits[cell]
        found = self.first[cell]
        for words, heavy in ((4, (splits > 1) & (splits <= 64)), (8, splits > 64)):
            longer = run_hashes(hashes, words, at[heavy])
            found[heavy] += (longer % splits[heavy].astype(np.uint64)).astype(np.int64)
        return found


def _cells(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (run_hashes(hashes, 2, at) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def suffix_groups(documents: DataFrame, length: int, most: int) -> Groups:
    """Deal prefixes into groups of about ``most`` suffixes, from the counts of all suffixes by prefix hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for _, texts in text_blocks(batches):
            starts, _, hashes = windows(Words(texts), length)
            counts += np.bincount(_cells(hashes, starts), minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["cell", "n"])

    counts = np.zeros(1 << CELL_BITS, np.int64)
    for cell, n in documents.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    splits = np.maximum(1, -(-counts // most))
    first, group, held = np.zeros_like(counts), 0, 0
    for cell, n in enumerate(counts.tolist()):
        if held and held + n > most:
            group, held = group + 1, 0
        first[cell] = group
        held += n
        if splits[cell] > 1:
            group, held = group + int(splits[cell]), 0
    return Groups(first, splits, group + 1)


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it, the first row included."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _by_key(keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row per key with its distinct values as bytes."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    new = _new(keys, values)
    keys, values = keys[new], values[new]
    first = np.flatnonzero(_new(keys))
    ends = np.append(first[1:], len(keys))
    return pa.table({"key": keys[first], "found": pa.array([values[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())})


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _one_row_per_key(found: DataFrame) -> DataFrame:
    """``key`` and ``found``, all its values, from packed pairs dealt to tasks by key."""
    gather = lambda table: _by_key(_joined(table["keys"], np.int64), _joined(table["values"], np.int64))
    return found.groupBy("task").applyInArrow(gather, "key long, found binary")


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 9).compress(data, asbytes=True)


def _unpacked(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return pa.chunked_array([[pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) for x in column.to_pylist()]], pa.binary())


def possible_repeats(documents: DataFrame, length: int, tasks: int) -> DataFrame:
    """``key`` and ``found``: what stands for those of a document's windows that may occur in another document."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words = Words(texts)
            starts, value, _ = windows(words, length)
            row = words.row[starts]
            new = _new(row, value)
            row, value = row[new], value[new]
            order = np.lexsort((row, value))
            row, value = row[order], value[order]
            new = _new(row, value)
            row, value = row[new], value[new]
            first = np.flatnonzero(_new(value))
            count = np.diff(np.append(first, len(value)))
            known = np.repeat(count > 1, count)
            # Of texts that share a value here, two ask on, so that others hear of it.
            place = np.arange(len(value)) - np.repeat(first, count)
            keys = rows.column("key").to_numpy()[row]
            asking = place < 2
            yield _dealt(value[asking], tasks, False, keys[asking], value[asking])
            yield _dealt(keys[known], tasks, True, keys[known], value[known])

    def answer(table: pa.Table) -> pa.Table:
        keys, values = _joined(table["keys"], np.int64), _joined(table["values"], np.uint64)
        settled = np.repeat(table["settled"].to_numpy(), [len(x) // 8 for x in table["keys"].to_pylist()])
        order = np.lexsort((keys, values))
        k, v, known = keys[order], values[order], settled[order]
        first = np.flatnonzero(_new(v))
        several = np.minimum.reduceat(k, first) < np.maximum.reduceat(k, first)
        found = known | np.repeat(several, np.diff(np.append(first, len(v))))
        return pa.Table.from_batches([_dealt(k[found], tasks, True, k[found], v[found])])

    return _one_row_per_key(documents.mapInArrow(ask, PAIRS).groupBy("task").applyInArrow(answer, PAIRS))


def _dealt(by: np.ndarray, tasks: int, settled: bool, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Pairs of keys and values in one row for each task that ``by`` sends some to."""
    task = (by.view(np.uint64) % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task, kind="stable")
    task, keys, values = task[order], keys[order], values[order]
    first = np.flatnonzero(_new(task))
    cuts = list(zip(first, np.append(first[1:], len(task))))
    return pa.RecordBatch.from_arrays([
        pa.array(task[first]), pa.array(np.full(len(first), settled)),
        pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary()), pa.array([values[a:b].tobytes() for a, b in cuts], pa.binary()),
    ], ["task", "settled", "keys", "values"])


def shared_words(leaves: pa.LargeBinaryArray, at_once: int = 1 << 15, step: int = 16) -> np.ndarray:
    """How many whole words each of the sorted suffixes shares with the one before it: the depth of their node."""
    offsets, data = np.frombuffer(leaves.buffers()[1], np.int64)[: len(leaves) + 1], np.frombuffer(leaves.buffers()[2] or b"", np.uint8)
    shared = np.zeros(len(leaves), np.int64)
    for low in range(1, len(leaves), at_once):
        high = min(len(leaves), low + at_once)
        base = offsets[low - 1]
        ends = offsets[low - 1 : high + 1] - base
        # A blank behind every suffix, so that a shared last word counts too.
        own = np.insert(data[base : offsets[high]], ends[1:], 0x20)
        starts, size = ends[:-1] + np.arange(len(ends) - 1), np.diff(ends) + 1
        before, after, most = starts[:-1], starts[1:], np.minimum(size[:-1], size[1:])
        same, open_ = np.zeros(len(before), np.int64), np.arange(len(before))
        while len(open_):
            place = same[open_, None] + np.arange(step)
            within = place < most[open_, None]
            place = np.minimum(place, most[open_, None] - 1)
            equal = (own[before[open_, None] + place] == own[after[open_, None] + place]) & within
            run = np.where(equal.all(axis=1), step, equal.argmin(axis=1))
            same[open_] += run
            open_ = open_[run == step]
        blanks = np.concatenate([[0], np.cumsum(own == 0x20, dtype=np.int32)])
        shared[low:high] = blanks[after + same] - blanks[after]
    return shared


def repeated_windows(candidates: DataFrame, length: int, groups: Groups) -> DataFrame:
    """``key`` and ``found``: the starts of windows that also start in a document with a smaller id.

    ``candidates`` has ``key``, ``doc_id``, ``text`` and ``found``, which comes from :func:`possible_repeats`.
    """
    schema = "task long, settled boolean, keys binary, ids binary, starts binary, suffixes binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words = Words([b" ".join(t.split()) for t in texts])
            at, value, hashes = windows(words, length)
            row = words.row[at]
            found = [np.frombuffer(x, np.uint64) for x in rows.column("found").to_pylist()]
            where = np.repeat(np.arange(len(found)), [len(x) for x in found]).astype(np.uint64)
            may = np.isin(mixed(value + row.astype(np.uint64) * _FACTORS[0]), mixed(np.concatenate(found) + where * _FACTORS[0]))
            at, row = at[may], row[may]
            if not len(at):
                continue
            data = words.data.tobytes()
            suffixes = pa.array([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at + length - 1].tolist())], pa.binary())
            same = suffixes.dictionary_encode().indices.to_numpy()
            ids, keys = rows.column("doc_id").to_numpy()[row], rows.column("key").to_numpy()[row]
            starts = at - np.searchsorted(words.row, row)
            least = np.full(same.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, same, ids)
            later = ids > least[same]
            task = np.where(later, abs(int(keys[0])) % groups.total, groups.of(hashes, at))
            order = np.lexsort((at, task, later))  # neighbours in a text compress well together
            task, later, keys, ids, starts = (x[order] for x in (task, later, keys, ids, starts))
            suffixes = suffixes.take(pa.array(order)).to_pylist()
            first = np.flatnonzero(_new(task, later))
            out = []
            for a, b in zip(first.tolist(), np.append(first[1:], len(task)).tolist()):
                text = b"" if later[a] else b"\n".join(suffixes[a:b])
                out.append((int(task[a]), bool(later[a]), *map(_packed, (keys[a:b].tobytes(), ids[a:b].tobytes(), starts[a:b].tobytes(), text))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.bool_(), *[pa.binary()] * 4))],
                                             ["task", "settled", "keys", "ids", "starts", "suffixes"])

    def subtree(table: pa.Table) -> pa.Table:
        settled = table["settled"].to_numpy()
        table = pa.table({c: _unpacked(table[c]) for c in ("keys", "ids", "starts", "suffixes")})
        done, open_ = table.filter(pa.array(settled)), table.filter(pa.array(~settled))
        leaves = []
        for suffixes in open_["suffixes"].to_pylist():
            leaves += suffixes.split(b"\n")
        keys, ids, starts = (_joined(open_[c], np.int64) for c in ("keys", "ids", "starts"))
        later = np.zeros(len(leaves), bool)
        if leaves:
            leaves = pa.array(leaves, pa.large_binary())
            order = pa.compute.array_sort_indices(leaves).to_numpy()
            leaves = leaves.take(pa.array(order))
            apart = shared_words(leaves) < length
            node = np.cumsum(apart) - 1  # of leaves below one inner node of a window's depth
            least = np.minimum.reduceat(ids[order], np.flatnonzero(apart))
            later[order] = ids[order] > least[node]
        keys, starts = (np.concatenate([own[later], _joined(done[c], np.int64)]) for own, c in ((keys, "keys"), (starts, "starts")))
        return pa.Table.from_batches([_dealt(keys, groups.total, True, keys, starts)])

    return _one_row_per_key(candidates.mapInArrow(cut, schema).groupBy("task").applyInArrow(subtree, PAIRS))


def without(text: bytes, starts: np.ndarray, length: int) -> tuple[bytes, int, int]:
    """The text without the words of windows at ``starts``, other bytes kept; its words, and how many went."""
    words = Words([text])
    n = len(words.starts)
    edges = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(np.minimum(starts + length, n), minlength=n + 1)
    gone = np.cumsum(edges)[:n] > 0
    if not gone.any():
        return text, n, 0
    # A removed word goes with the blanks after it.
    first, after = words.starts, np.append(words.starts[1:], len(text))
    turn = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    return text[: first[0]] + b"".join(text[first[a] : after[b - 1]] for a, b in zip(turn[::2], turn[1::2])), n, int(gone.sum())


def remove_repeats(documents: DataFrame, length: int = 13, suffixes_at_once: int = 1_000_000, counts: bool = True) -> DataFrame:
    """All rows with their columns, their ``text`` without repeated passages, and with ``counts`` also ``n_words`` and ``n_removed``.

    A word goes if some ``length`` consecutive words around it also start in a document with a smaller
    ``doc_id``; all windows are judged on the input.  Words are split at blanks, tabs and line ends and
    compared unchanged.  Null texts have no words and stay null; a text may become empty.  A row without an
    id comes after all others.  Repeated rows are one document.  The counts replace columns of
    their names; any other column may have any name and type.
    """
    documents = documents.drop("n_words", "n_removed") if counts else documents
    names = documents.columns
    groups = suffix_groups(documents, length, suffixes_at_once)
    last = (1 << 63) - 1
    # A key for each id and text: equal rows share it, and so their result.
    rest = F.struct(*(own(c) for c in names if c != "text"))
    texts = documents.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), "text", rest.alias("rest"))
    digests = texts.select("key", "doc_id", F.sha2("text", 256).alias("digest")).where("digest is not null")
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that Spark can send them to all tasks, or split a digest that fills many rows.
    copies = digests.join(store(originals), "digest").where("doc_id > first").select("key").distinct()
    # All three joins below take the same columns of the texts, so that Spark shuffles them only once.
    unique = texts.join(copies, "key", "left_anti")
    may = possible_repeats(unique, length, groups.total)
    found = repeated_windows(texts.join(may, "key"), length, groups).withColumn("copy", F.lit(False))
    found = found.unionByName(copies.select("key", F.lit(None).cast("binary").alias("found"), F.lit(True).alias("copy")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            out = []
            for text, found, copy in zip(block, rows.column("found").to_pylist(), rows.column("copy").to_pylist()):
                if copy:
                    n = len(text.split())
                    out.append((b"", n, n) if n >= length else (text, n, 0))
                elif found:
                    out.append(without(text, np.frombuffer(found, np.int64), length))
                else:
                    out.append((text, len(text.split()), 0))
            kept, n_words, n_removed = zip(*out)
            kept = pa.array(kept, pa.binary(), mask=rows.column("text").is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
            columns = {c: kept if c == "text" else pa.compute.struct_field(rows.column("rest"), c) for c in names}
            found = {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | (found if counts else {}))

    added = [StructField("n_words", LongType()), StructField("n_removed", LongType())] if counts else []
    return texts.join(found, "key", "left").mapInArrow(clean, StructType([*documents.schema.fields, *added]))
