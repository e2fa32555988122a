"""SentencePiece BPE encoding and decoding, with giant documents encoded in parallel chunks.

A chunk cannot know which token crosses into it.  So each chunk first says, for every token that may cross its
start and every token that may cross its end, whether tokens can lie between them: a matrix in the max-plus
semiring, where 0 stands for tokens that can be neighbours and minus infinity for others (merges rank pieces
and add up no scores, so these are the only weights).  These matrices multiply in any grouping, so neighbours combine in
parallel, level by level.  One path is left through a document, which gives each chunk its true first and last
token; then every chunk is encoded on its own.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from airpanel.llm.tables import store, text_blocks

#: Stands for a blank in pieces.
BLANK = "▁"
_SEGMENT = re.compile(" *[^ ]+| +")
_CUT = re.compile("(?<=[^ ])(?= )")


class Segments(dict):
    """Ids of words with the blanks before them, encoded when first met."""

    def __init__(self, encode, most: int = 300_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, segment: str) -> list[int]:
        if len(self) >= self.most:
            self.clear()
        ids = self[segment] = self.encode(segment)
        return ids


class Subwords:
    """A BPE model whose pieces never join the end of a word with the next blank."""

    def __init__(self, model_file: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        pieces = [p.piece for p in model.pieces]
        plain = model.normalizer_spec.name == "identity" and not model.normalizer_spec.remove_extra_whitespaces
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not plain or any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("needs a BPE model without normalisation, with blanks only at the start of pieces")
        model.normalizer_spec.add_dummy_prefix = False
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.longest = max(map(len, pieces))
        self.segments = Segments(processor.encode)
        self.pieces = [bytes([int(p[3:-1], 16)]) if processor.is_byte(i) else b"" if processor.is_control(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.single = lru_cache(1 << 16)(lambda part: len(part) == 1 or len(processor.encode(part)) == 1)
        self.neighbours = lru_cache(1 << 18)(lambda a, b: processor.encode(a + b) == processor.encode(a) + processor.encode(b))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as it stands; a document gets one blank in front first."""
        return np.fromiter(chain.from_iterable(map(self.segments.__getitem__, _SEGMENT.findall(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))

    def crossing(self, text: str, at: int) -> list[tuple[int, int]]:
        """Tokens that begin before ``at`` and end there or later."""
        spans = ((a, b) for a in range(max(0, at - self.longest), at) for b in range(at, min(len(text), a + self.longest) + 1))
        return [(a, b) for a, b in spans if self.single(text[a:b])]

    def transfer(self, text: str, start: int, end: int, entries: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """For each token that may cross ``end``, the set of ``entries`` that can lead there, as bits.

        Between the first and the last place where a word ends and a blank follows, every path is the same.
        """
        ending: dict[int, dict] = defaultdict(dict)
        for k, (a, b) in enumerate(entries):
            ending[b][a, b] = 1 << k
        first = _CUT.search(text, start, end)
        if first:
            self._walk(text, start, first.start(), ending)
            alive = 0
            for bits in ending[first.start()].values():
                alive |= bits
            last = next(k for k in range(end - 1, -1, -1) if text[k] == " " and text[k - 1] != " ")
            ending = defaultdict(dict, {last: {(last, last): alive}})
            start = last
        self._walk(text, start, end, ending)
        return {token: bits for b, found in ending.items() if b >= end for token, bits in found.items() if token[0] < end}

    def _walk(self, text: str, start: int, end: int, ending: dict) -> None:
        for at in range(start, end):
            if before := ending.get(at):
                for b in range(at + 1, min(len(text), at + self.longest) + 1):
                    if self.single(text[at:b]):
                        bits = 0
                        for (x, y), own in before.items():
                            if x == y or self.neighbours(text[x:y], text[at:b]):
                                bits |= own
                        if bits:
                            ending[b][at, b] = bits


@lru_cache(maxsize=2)
def subwords(model_file: str) -> Subwords:
    return Subwords(model_file)


#: A transfer matrix as its cells other than minus infinity: a token that crosses the start, and one that it can lead to.
Cells = set[tuple[tuple[int, int], tuple[int, int]]]


def product(one: Cells, other: Cells) -> Cells:
    """The matrix of two neighbouring stretches together; the grouping of many products does not matter."""
    leads = defaultdict(set)
    for token, end in other:
        leads[token].add(end)
    return {(start, end) for start, token in one for end in leads[token]}


def path(matrices: list[Cells], first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """The tokens that cross the starts and the end of consecutive stretches, from ``first`` to ``last``."""
    reached = [{first}]
    for cells in matrices:
        reached.append({end for token, end in cells if token in reached[-1]})
    tokens = [last]
    for cells, before in zip(matrices[::-1], reached[-2::-1]):
        tokens.append(min(token for token, end in cells if end == tokens[-1] and token in before))
    return tokens[::-1]


def crossing_tokens(matrices: DataFrame, together: int) -> DataFrame:
    """``row``, ``part``, and the tokens ``first`` and ``last`` that cross each part's start and end.

    Matrices (``row``, ``part``, ``cells``) multiply in groups of ``together``, the products likewise, until each row has
    one; then every group learns its own first and last token and walks back through its parts.  So no task sees more
    than one group of any document.
    """
    groups = matrices.withColumn("group", F.floor(F.col("part") / together))
    tokens = lambda table: [{((a, b), (x, y)) for a, b, x, y in cells} for cells in table["cells"].to_pylist()]

    def multiply(table: pa.Table) -> pa.Table:
        cells = reduce(product, tokens(table.sort_by("part")))
        return pa.table({"row": table["row"][:1], "part": table["group"][:1], "cells": pa.array([[[*a, *b] for a, b in sorted(cells)]], pa.list_(pa.list_(pa.int64())))})

    def walk(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        found = path(tokens(table), *(tuple(table[c][0].as_py()) for c in ("first", "last")))
        columns = {"first": found[:-1], "last": found[1:]}
        return pa.table({"row": table["row"], "part": table["part"]} | {c: pa.array(list(map(list, x)), pa.list_(pa.int64())) for c, x in columns.items()})

    products = store(groups.groupBy("row", "group").applyInArrow(multiply, "row long, part long, cells array<array<long>>"))
    if products.where("part > 0").isEmpty():
        whole = F.get("cells", F.lit(0))
        ends = products.select("row", "part", F.slice(whole, 1, 2).alias("first"), F.slice(whole, 3, 2).alias("last"))
    else:
        ends = crossing_tokens(products, together)
    rows = groups.join(ends.withColumnRenamed("part", "group"), ["row", "group"])
    return rows.groupBy("row", "group").applyInArrow(walk, "row long, part long, first array<long>, last array<long>")


def encode(documents: DataFrame, model_file: str, chunk: int = 1 << 16, together: int = 32) -> DataFrame:
    """``doc_id``, ``part``, ``ids`` and ``text_crc32``, of the bytes that the ids decode to.

    Documents of up to ``chunk`` characters are one part; longer ones have a part for each chunk, and their
    ids in order are those of the whole text; what crosses the cuts is found ``together`` chunks at a time.
    Null and empty texts have no ids.  The model reads its blank sign as a blank; all other texts decode to
    themselves.  Repeated rows are encoded as often as they occur.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    giant = F.coalesce(F.octet_length("text") > chunk, F.lit(False)) & F.coalesce(F.char_length("text") > chunk, F.lit(False))
    schema = "doc_id long, part int, ids array<int>, text_crc32 long"

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = subwords(model_file)
        for rows, texts in text_blocks(batches):
            ids = [model.encode(" " + t.decode().replace(BLANK, " ")) if t else np.zeros(0, np.int32) for t in texts]
            yield _encoded(model, rows.column("doc_id"), pa.array(np.zeros(len(texts), np.int32)), ids, [True] * len(texts))

    encoded = rows.where(~giant).mapInArrow(short, schema)
    return encoded.unionByName(_encode_giant(rows.where(giant), model_file, chunk, together, schema))


def _encoded(model: Subwords, doc_id: pa.Array, part: pa.Array, ids: list[np.ndarray], first: list[bool]) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    crc = [zlib.crc32(model.decode(x)[begins:]) for x, begins in zip(ids, first)]
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
    return pa.RecordBatch.from_arrays([doc_id, part, lists, pa.array(crc, pa.int64())], ["doc_id", "part", "ids", "text_crc32"])


def _encode_giant(documents: DataFrame, model_file: str, chunk: int, together: int, schema: str) -> DataFrame:
    """Cut, find out how tokens cross the cuts, encode."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = 2 * subwords(model_file).longest
        for rows, texts in text_blocks(batches):
            for row, doc_id, text in zip(rows.column("row").to_pylist(), rows.column("doc_id").to_pylist(), texts):
                text = " " + text.decode().replace(BLANK, " ")
                for part, start in enumerate(range(0, len(text), chunk)):
                    low = max(0, start - margin)
                    piece = text[low : start + chunk + margin]
                    yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc_id, "part": part, "low": low, "start": start, "end": min(len(text), start + chunk), "text": piece}])

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = subwords(model_file)
        for r in chain.from_iterable(b.to_pylist() for b in batches):
            low, start, end = r["low"], r["start"] - r["low"], r["end"] - r["low"]
            entries = model.crossing(r["text"], start) if r["part"] else [(0, 0)]
            leads = model.transfer(r["text"], start, end, entries)
            cells = [(entries[k], to) for to, bits in leads.items() for k in range(len(entries)) if bits >> k & 1]
            yield pa.RecordBatch.from_pylist([{"row": r["row"], "part": r["part"], "cells": [[x + low for x in (*a, *b)] for a, b in cells]}])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = subwords(model_file)
        for batch in batches:
            rows = batch.to_pylist()
            ids = [model.encode(r["text"][r["first"][1] - r["low"] : r["last"][1] - r["low"]]) for r in rows]
            yield _encoded(model, batch.column("doc_id"), batch.column("part").cast(pa.int32()), ids, [r["part"] == 0 for r in rows])

    chunks = documents.withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, "row long, doc_id long, part long, low long, start long, end long, text string")
    chunks = store(chunks.repartition(F.xxhash64("row", "part")))
    found = store(chunks.mapInArrow(matrices, "row long, part long, cells array<array<long>>"))
    return chunks.join(crossing_tokens(found, together), ["row", "part"]).mapInArrow(finish, schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``part`` and ``text`` from ids; the parts of a document in order are its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = subwords(model_file)
        for batch in batches:
            texts = [model.decode(np.array(ids or [], np.int32)) for ids in batch.column("ids").to_pylist()]
            texts = [t[1:] if part == 0 else t for t, part in zip(texts, batch.column("part").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array([t.decode(errors="replace") for t in texts], pa.string())], ["doc_id", "part", "text"])

    return encoded.select("doc_id", "part", "ids").mapInArrow(run, "doc_id long, part int, text string")
