"""The manifest against trees built in plain Python, with proofs of changed and unchanged documents."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from airpanel.llm.manifest import manifest

SCHEMA = "tree string, doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """The root, and for each node its siblings from the bottom up."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, at in zip(siblings, place):
            first = at - at % 8
            own.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 8])))
        nodes, place = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], [at // 8 for at in place]
    return nodes[0], siblings


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: climb([leaf(*r) for r in trees[lang]]) for lang in names}
    root, tops = climb([built[lang][0] for lang in names])
    return {r[0]: (leaf(*r), built[lang][0], root, own + top) for lang, top in zip(names, tops) for r, own in zip(trees[lang], built[lang][1])}


@pytest.mark.parametrize(("levels", "sizes"), [(1, {"en": 70, "de": 9, None: 8, "": 1}), (2, {"en": 600, "é": 64, "fr": 65}), (4, {"en": 30}), (4, {None: 1}), (1, {f"l{i}": 1 + i % 3 for i in range(20)})])
def test_trees_and_proofs(spark, levels, sizes):
    rows = [(lang, i) for lang, n in sizes.items() for i in range(n)]
    rows = [(i * 37 % 10_007 - 50, [None, "s", ""][i % 3], lang, i if i % 4 else None, [None, "", "Ünï Text", "plain"][i % 4]) for i, (lang, _) in enumerate(rows)]
    df = spark.createDataFrame([("x", *r, "y") for r in rows], SCHEMA).repartition(5)
    found = manifest(df, F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")), levels).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    changed = {r[0] for r in rows if r[0] % 5 == 0 and r[4] == "Ünï Text"}
    for r in found:
        assert (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) == want[r.doc_id]
        assert (r.folded_root == r.root) == (r.doc_id not in changed)


def test_repeated_rows_and_an_empty_table(spark):
    df = spark.createDataFrame([("x", None, "s", "en", 1, "a", "y"), ("x", 1, "s", "en", 1, "a", "y")] * 2, SCHEMA)
    found = manifest(df).collect()
    assert len(found) == 4 and all(r.folded_root == r.root for r in found) and len({r.root for r in found}) == 1
    assert manifest(df.where(F.lit(False))).count() == 0
