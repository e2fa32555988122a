"""Exact copies against grouping in plain Python, with odd rows."""

import hashlib
from collections import defaultdict

from airpanel.llm.copies import exact_copies

SCHEMA = "text string, score double, doc_id long, keep_id string"


def expected(rows):
    lower = {i: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t, i in rows}
    groups = defaultdict(list)
    for i, t in lower.items():
        groups[t].append(i)
    return {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in lower.items()}


def test_copies_match_plain_grouping(spark):
    long = "word " * 3000
    texts = [None, "", "", "a", "A", "Ä", "ä", "x" * 4, "x" * 5, "x" * 8, "x" * 8, long, long.upper(), long + "!", long + "!", long[:-1], " a", "a\0", "a\0"]
    texts += ["same"] * 40 + ["x" * k for k in range(30, 36)] * 2
    rows = [(t, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(t, None, i, "k") for t, i in rows], SCHEMA)
    found = exact_copies(df, first_digit=4, growth=8)
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_empty_and_repeated_rows(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = exact_copies(spark.createDataFrame([("t", 0.0, 5, ""), ("t", 0.0, 5, ""), ("t", 0.0, None, "")], SCHEMA))
    assert sorted((r.doc_id or -1, r.keep_id, r.group_size, r.kept) for r in twice.collect()) == [(-1, 5, 3, False), (5, 5, 3, True), (5, 5, 3, True)]
