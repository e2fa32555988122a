"""Pieces against the tokenizer's own ids, sequences against capacity and the best possible count."""

import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airpanel.llm.packing import best_fit, encoder, exchange, pack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_and_places(spark):
    rng = random.Random(6)
    words = ["apple", "Übung", "don't", "  ", "\n", "12345", "日本", "🙂", "--", "<|endoftext|>", "a" * 500]
    texts = [None, "", " ", "x" * 30_000, " " * 5000, *(" ".join(rng.choices(words, k=rng.randrange(300))) for _ in range(150))]
    df = spark.createDataFrame([(t, i, "a") for i, t in enumerate(texts)], "text string, doc_id long, length string")
    rows = pack(df, TOKENIZER, 128, together=60).collect()
    reference = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(range(len(texts)))
    for i, pieces in by_doc.items():
        ids = np.array([*reference.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        pieces.sort(key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and sum(r.length for r in pieces) == len(ids)
        assert all(a.start + a.length == b.start and b.length == 128 for a, b in pairwise(pieces))
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert pieces[0].offset == 0 and all(a.offset + a.length == b.offset for a, b in pairwise(pieces))
        assert pieces[-1].offset + pieces[-1].length <= 128
    assert pack(df.where(F.lit(False)), TOKENIZER).count() == 0


def test_extremely_long_runs_encode_as_the_tokenizer_does():
    encode, reference = encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for run, times in ((" ", 2_000_000), ("\n", 1_100_000), ("\u3000", 100_000), ("a", 200_000), ("!", 100_000)):
        text = f"so{run * times}it <|endoftext|>"
        assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_exchange_keeps_pieces_and_never_needs_more_bins():
    rng = np.random.default_rng(8)
    for _ in range(60):
        lengths = rng.integers(1, 100, rng.integers(1, 120))
        first = best_fit(lengths, 100)
        bins = exchange(first, lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(lengths[b].sum() <= 100 for b in bins) and len(bins) <= len(first)
    # The 3 takes the place of the 2, which then finds room beside the 8.
    assert len(exchange([[0, 1], [2], [3]], np.array([7, 2, 8, 3]), 10)) == 2
