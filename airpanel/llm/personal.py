"""Personal data in texts: by its own form, and by the words that usually stand in front of it.

Addresses and numbers of a fixed form are the seeds.  The words before them are patterns; a pattern is trusted as
far as known identifiers, and nothing else, follow it.  Trusted patterns reveal further identifiers, whose other
places teach new patterns, and so on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.tables import store, text_blocks
from airpanel.llm.words import IS_MARK, Words, mixed, pieces

#: Kinds of spans; the last one is found by its context alone.
KINDS = ("email", "ip", "card", "phone", "other")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Digits of an identifier that only its context can tell.
DIGITS = (5, 30)
#: Bits of the filter that patterns pass before their other places are counted.
FILTER_BITS = 23
_NEAR, _WIDE = np.uint64(0x9E6C63D0876A9A35), np.uint64(0xD1342543DE82EF95)
_SPANS = "array<struct<start:int,kind:int,end:int>>"
_MENTIONS = "array<struct<start:int,end:int,value:bigint,near:bigint,wide:bigint,seed:boolean>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """``start``, ``kind`` and ``end`` of all spans of a fixed form, in time that follows the text's length."""
    found, low, at = [], 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        low = domain.end() if domain else at + 1
        at = text.find("@", low)
    for m in _DOTTED.finditer(text):
        if m.group().count(".") >= 3:
            parts, start = m.group().split("."), m.start()
            for k in range(0, len(parts) - 3, 4):
                own = parts[k : k + 4]
                end = start + sum(map(len, own)) + 3
                if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in own)):
                    found.append((start, 1, end))
                start = end + 1
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m.group())) <= 15]
    return sorted(found)


class Contexts(NamedTuple):
    """The last word and the last two words before each word, as hashes; equal for all words that start a text."""

    near: np.ndarray
    wide: np.ndarray


def contexts(words: Words, hashes: np.ndarray) -> Contexts:
    back = lambda n: np.where(np.concatenate([np.full(n, -1), words.row])[: len(hashes)] == words.row, np.concatenate([np.zeros(n, np.uint64), hashes])[: len(hashes)], np.uint64(0))
    one, two = back(1), back(2)
    return Contexts(mixed(one * _NEAR), mixed(one * _WIDE + two))


def _count(words: Words, hit: np.ndarray) -> np.ndarray:
    """How many bytes of each word ``hit`` marks."""
    sums = np.concatenate([[0], np.cumsum(hit)])
    return sums[words.ends] - sums[words.starts]


def number_runs(words: Words, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and digits of each run of consecutive usable words of one text that all hold digits."""
    digits = _count(words, (words.data >= 48) & (words.data <= 57))
    bearing = (digits > 0) & usable
    at = np.flatnonzero(bearing)
    first = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(words.row[at], prepend=-1) > 0))
    sums = np.concatenate([[0], np.cumsum(digits[at])])
    after = np.append(first[1:], len(at)) if len(at) else first
    return at[first], at[first] + after - first, sums[after] - sums[first]


def mentions(words: Words, known: np.ndarray) -> dict[str, np.ndarray]:
    """All identifiers, known or possible: their ``start`` and ``end`` in characters without marks around them, value and contexts.

    ``known`` has the spans of known forms, in characters of the joined texts.  Consecutive words with digits are
    one possible identifier.
    """
    hashes = words.hashes(trimmed=True)
    around = contexts(words, hashes)
    chars = np.cumsum((words.data & 0xC0) != 0x80)
    begin, letters = chars[words.starts] - 1, np.flatnonzero(~IS_MARK[words.data])
    first, last = np.searchsorted(begin, known[:, 0], "right") - 1, np.searchsorted(begin, known[:, 1] - 1, "right")
    covered = np.cumsum(np.bincount(first, minlength=len(hashes) + 1) - np.bincount(last, minlength=len(hashes) + 1))[: len(hashes)] > 0
    runs, run_ends, digits = number_runs(words, ~covered)
    some = (digits >= DIGITS[0]) & (digits <= DIGITS[1])
    first, last = np.concatenate([first, runs[some]]), np.concatenate([last, run_ends[some]])
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes)])
    return {
        "row": words.row[first], "start": chars[letters[np.searchsorted(letters, words.starts[first])]] - 1,
        "end": chars[letters[np.searchsorted(letters, words.ends[last - 1]) - 1]], "value": mixed(total[last] - total[first]).view(np.int64),
        "near": around.near[first].view(np.int64), "wide": around.wide[first].view(np.int64), "seed": np.arange(len(first)) < len(known),
    }


def scanned(documents: DataFrame) -> DataFrame:
    """``doc_id`` with its ``known`` spans and ``mentions``, which hold what contexts are learned from."""

    def structs(counts: np.ndarray, columns: dict[str, np.ndarray], kinds: dict[str, pa.DataType]) -> pa.Array:
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(columns[c], kind) for c, kind in kinds.items()], list(kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            known = [known_forms(t.decode()) for t in texts]
            spans = np.array([s for own in known for s in own], np.int64).reshape(-1, 3)
            n = np.array(list(map(len, known)))
            found = []
            for first, offset, some in _parts(texts):
                words = Words(some)
                chars = np.cumsum((words.data & 0xC0) != 0x80)
                ends = np.cumsum([len(t) + 1 for t in some])
                shift = np.concatenate([[0], chars[ends[:-1] - 1]])  # characters of the texts before, as joined
                own = np.repeat(np.arange(len(texts)), n)
                here = (own >= first) & (own < first + len(some)) & (spans[:, 0] >= offset)
                here &= (len(some) > 1) | (spans[:, 0] < offset + chars[-1] - 1)
                move = shift[own[here] - first] - offset
                part = mentions(words, np.stack([spans[here, 0] + move, spans[here, 2] + move], axis=1))
                part["start"], part["end"] = (part[c] - shift[part["row"]] + offset for c in ("start", "end"))
                part["row"] = part["row"] + first
                found.append(part)
            found = {c: np.concatenate([f[c] for f in found]) for c in found[0]}
            order = np.argsort(found["row"], kind="stable")
            kinds = {"start": pa.int32(), "end": pa.int32(), "value": pa.int64(), "near": pa.int64(), "wide": pa.int64(), "seed": pa.bool_()}
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), structs(n, dict(zip(("start", "kind", "end"), spans.T)), {c: pa.int32() for c in ("start", "kind", "end")}),
                structs(np.bincount(found["row"], minlength=len(texts)), {c: x[order] for c, x in found.items()}, kinds),
            ], ["doc_id", "known", "mentions"])

    return documents.mapInArrow(run, f"doc_id long, known {_SPANS}, mentions {_MENTIONS}")


def _parts(texts: list[bytes]) -> Iterator[tuple[int, int, list[bytes]]]:
    """Texts to look at together: the number of the first, the characters before it in its text, and the texts.

    A very long text, which is a block of its own, comes in pieces.
    """
    if len(texts) > 1:
        yield 0, 0, texts
        return
    offset = 0
    for piece in pieces(texts[0]):
        yield 0, offset, [piece]
        offset += len(piece.decode())


def other_places(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern`` and ``misses``: how often something else than an identifier follows it.

    A filter of fixed size tells nearly all other word sequences apart before they are counted.
    """
    bit = F.col("pattern").bitwiseAND((1 << FILTER_BITS) - 1)
    cells = patterns.groupBy(F.shiftright(bit, 5).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pattern & 31))")).alias("bits"))
    table = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    for cell, bits in cells.collect():  # at most 2**18 rows
        table[cell] = bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            for _, _, some in _parts(texts):
                words = Words(some)
                plain = _count(words, (words.data >= 48) & (words.data <= 57) | (words.data == ord("@"))) == 0
                first, _, digits = number_runs(words, np.ones(len(plain), bool))
                plain[first[digits < DIGITS[0]]] = True
                around = np.concatenate([c[plain] for c in contexts(words, words.hashes(trimmed=True))])
                hit = table[(around & np.uint64((1 << FILTER_BITS) - 1)) >> np.uint64(5)] >> (around & np.uint64(31)).astype(np.uint32) & 1
                found, n = np.unique(around[hit > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["pattern", "n"])

    return documents.select("text").mapInArrow(run, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("misses"))


def bootstrapped(edges: DataFrame, least: float = 0.8, support: int = 3, doubt: float = 0.1, rounds: int = 4) -> DataFrame:
    """Values that trusted patterns reveal, as ``value`` and ``trust``.

    ``edges`` has ``pattern``, ``misses``, ``value`` and ``seed``.  In each round a pattern's trust is the sum of that in
    its distinct values, which must reach ``support``, over the same sum plus its misses and a part, ``doubt``, of the
    values that nobody knows yet.  A value's trust is that of its best pattern, and 1 for a seed.  Patterns under
    ``least`` say nothing.
    """
    seeds = edges.where("seed").select("value").distinct().withColumn("trust", F.lit(1.0))
    trusted, known = seeds, -1
    for _ in range(rounds):
        unknown = F.count(F.when(F.col("trust").isNull(), 1))
        scores = edges.join(trusted, "value", "left").groupBy("pattern").agg(F.sum("trust").alias("sum"), (doubt * unknown + F.max("misses")).alias("against"))
        score = F.col("sum") / (F.col("sum") + F.col("against"))
        scores = scores.where(F.col("sum") >= support).select("pattern", score.alias("score")).where(F.col("score") >= least)
        found = edges.where("not seed").join(scores, "pattern").groupBy("value").agg(F.max("score").alias("trust"))
        found = store(found.join(seeds, "value", "left_anti"))
        if (now := found.count()) == known:
            break
        trusted, known = seeds.unionByName(found), now
    return found


def identifiers(documents: DataFrame, least: float = 0.8, support: int = 3) -> DataFrame:
    """``doc_id`` and ``spans``, all personal data of each row as ``start``, ``kind`` (a place in ``KINDS``) and ``end``.

    Positions count characters, and the end is exclusive.  E-mail addresses, IP addresses, card numbers with a
    right check digit and international phone numbers are found by form.  Other runs of words with 5 to 30 digits are
    found where the one or two words before them are nearly always followed by identifiers, and wherever
    else the same number stands; see :func:`bootstrapped`.  Null and empty texts have no spans; repeated rows have
    the same ones, and count as one value each.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    rows = store(scanned(texts).withColumn("row", F.monotonically_increasing_id()))
    seen = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    edges = seen.select("value", "seed", F.explode(F.array("near", "wide")).alias("pattern")).groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    edges = store(edges)
    patterns = store(edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= support).select("pattern"))
    misses = patterns.join(other_places(texts, patterns), "pattern", "left").select("pattern", F.coalesce("misses", F.lit(0)).alias("misses"))
    found = bootstrapped(store(edges.join(misses, "pattern")), least, support)
    span = F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")
    found = seen.where("not seed").join(found, "value").groupBy("row").agg(F.collect_list(span).alias("found"))
    spans = F.array_sort(F.concat("known", F.coalesce("found", F.array().cast(_SPANS))))
    return rows.select("row", "doc_id", "known").join(found, "row", "left").select("doc_id", spans.alias("spans"))
