"""Chunked encoding against the library's own, and exact round trips."""

import os
import random
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F

from airpanel.llm.subwords import decode, encode, path, product, subwords

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_text(rng, n):
    parts = ["the", "ing", "ation", "xq", "aaaaaaaa", "日本", "é", "🙂", "\n", "\t", "123456", "://", "internationalization", "\0", "=" * 9, " ", "    "]
    return "".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(n))


@pytest.mark.parametrize("chunk", [5, 17, 64])
def test_chunks_give_the_tokens_of_the_whole_text(chunk):
    rng, model = random.Random(15), subwords(MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for n in [1, 3, 40, 40, 40, 40]:
        text = odd_text(rng, n) or "x"
        whole = " " + text
        edges = [*range(0, len(whole), chunk), len(whole)]
        entries = [[(0, 0)], *(model.crossing(whole, at) for at in edges[1:-1])]
        matrices = [{(own[k], end) for end, bits in model.transfer(whole, a, b, own).items() for k in range(len(own)) if bits >> k & 1} for a, b, own in zip(edges, edges[1:], entries)]
        left = list(matrices)
        while len(left) > 1:  # any two neighbours may combine first
            k = rng.randrange(len(left) - 1)
            left[k : k + 2] = [product(left[k], left[k + 1])]
        ((first, last),) = left[0]
        ends = [b for _, b in path(matrices, first, last)]
        ids = [i for a, b in zip(ends, ends[1:]) for i in model.encode(whole[a:b]).tolist()]
        assert ids == library.encode(text)


def test_documents_encode_like_the_library_and_decode_to_themselves(spark):
    rng = random.Random(16)
    texts = [None, "", " ", "a", "  two  blanks ", "x" * 3000, " " * 3000, "日本語" * 700, *(odd_text(rng, rng.randrange(1, 900)) for _ in range(25))]
    texts += [texts[-1]] * 2
    df = spark.createDataFrame([(t, i, 0) for i, t in enumerate(texts)], "text string, doc_id long, part int")
    encoded = encode(df, MODEL, chunk=500, together=3).cache()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found, restored = {i: [] for i in range(len(texts))}, {i: "" for i in range(len(texts))}
    for r in encoded.orderBy("doc_id", "part").collect():
        found[r.doc_id] += r.ids
        if r.part == 0 and len(texts[r.doc_id] or "") <= 500:
            assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    for r in decode(encoded, MODEL).orderBy("doc_id", "part").collect():
        restored[r.doc_id] += r.text
    assert found == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert restored == {i: t or "" for i, t in enumerate(texts)}
    assert encode(df.where(F.lit(False)), MODEL).count() == 0
