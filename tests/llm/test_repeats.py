"""Repeated passages against a plain search over all windows, with odd texts."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from airpanel.llm.repeats import remove_repeats, shared_words, suffix_groups

SCHEMA = "n_words int, found string, text string, doc_id long, copy int"


def expected(rows, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for t, i in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][at : at + length]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - length + 1):
            if first[tuple(w[at : at + length])] < i:
                gone.update(range(at, at + length))
        out[i] = ([x for k, x in enumerate(w) if k not in gone], len(w), len(gone))
    return out


def check(spark, rows, length, **options):
    df = spark.createDataFrame([(0, "x", t, i, 1) for t, i in rows], SCHEMA)
    found = remove_repeats(df, length, **options)
    assert found.columns == ["found", "text", "doc_id", "copy", "n_words", "n_removed"]
    got = {r.doc_id: (re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), r.n_words, r.n_removed) for r in found.collect()}
    assert got == expected(rows, length)
    return found


def test_repeats_match_plain_search(spark):
    rng = random.Random(14)
    word = lambda: f"{rng.choice('abcdeÄé')}{rng.randrange(40)}"
    shared = [[word() for _ in range(rng.randrange(8, 60))] for _ in range(12)]
    rows = []
    for i in range(160):
        parts = [rng.choice(shared) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(1, 50))] for _ in range(rng.randrange(1, 6))]
        rows.append((rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p), i))
    rows += [(rows[3][0], 500), (rows[3][0], 501), (rows[3][0].upper(), 502), (None, 503), ("", 504), (" \n", 505), ("a b", 506), ("a b", 507)]
    rows += [("same " * 400, 508), ("same " * 300, 509), ("x " * 12, 510), ("x " * 13, 511), ("x " * 14, 512), ("long " + "text here " * 20_000, 513)]
    rng.shuffle(rows)
    check(spark, rows, 13)
    check(spark, rows, 13, suffixes_at_once=500)
    check(spark, rows[:60], 4)


def test_heavy_prefixes_are_split(spark):
    texts = [(f"the same start of words {i} " + " ".join(f"{i}w{k}" for k in range(20)), i) for i in range(300)]
    groups = suffix_groups(spark.createDataFrame([(0, "", t, i, 0) for t, i in texts], SCHEMA), 13, 50)
    assert groups.splits.max() >= 6 and groups.total > 20


def test_spacing_of_kept_words_and_empty_tables(spark):
    rows = [("a b c d", 1), ("  keep\nthis\ta b c d \n and  that ", 2)]
    found = check(spark, rows, 4)
    assert found.where("doc_id = 2").first().text == "  keep\nthis\tand  that "
    assert remove_repeats(found.where(F.lit(False))).count() == 0


def test_other_columns_pass_unchanged(spark):
    text = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(i, text, (i, "a"), 7) for i in range(2)], "doc_id long, text string, `a.b c` struct<`x y`: int, z: string>, n_words int")
    found = remove_repeats(df, 13, counts=False)
    assert found.columns == df.columns
    assert sorted(tuple(r) for r in found.collect()) == [(0, text, (0, "a"), 7), (1, "", (1, "a"), 7)]


def test_neighbours_share_whole_words():
    rng = random.Random(9)
    suffixes = sorted(b" ".join(rng.choices([b"a", b"ab", b"b", b"a" * 40, b"a" * 41], k=rng.randrange(1, 6))) for _ in range(500))
    shared = [0]
    for one, other in zip(suffixes, suffixes[1:]):
        one, other = one.split(), other.split()
        shared.append(next((k for k, (x, y) in enumerate(zip(one, other)) if x != y), min(len(one), len(other))))
    for at_once in (7, 1000):
        assert shared_words(pa.array(suffixes, pa.large_binary()), at_once).tolist() == shared
