"""Filter interactions against running every order over a small corpus in plain Python."""

import random
import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from airpanel.llm.audit import filter_interactions

SCHEMA = "n long, doc_id long, text string, lang string, part string"


def failures(rows):
    out = {}
    for _, i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((other or "") == text and j is not None and (i is None or j < i) for _, j, other, *_ in rows)}
        out[i] = {f for f, failed in fails.items() if failed}
    return out


def expected(rows, good, toxic):
    failed, found, removed_by = failures(rows), {}, defaultdict(int)
    for lang in {r[3] or "" for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = {r[1] for r in rows if (r[3] or "") == lang}
            all_ = set(left)
            for step, f in enumerate(order, 1):
                fails = {i for i in all_ if f in failed[i]}
                gone = left & fails
                found[lang, order, step] = [len(left - fails), len(gone), len(fails - left), sum(failed[i] == {f} for i in all_), len(gone & good), len(gone & toxic)]
                removed_by[lang, f] += len(gone)
                left -= fails
    return {(*k, *v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_every_order_matches_running_it(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "A" * 30, "x|y", "\x0bword\f" * 150, "é Ü " * 80]
    for _ in range(70):
        words = [f"w{rng.randrange(rng.choice([60, 4000]))}" for _ in range(rng.choice([40, 99, 100, 101, 250]))]
        text = rng.choice([" ", "\n ", "\t"]).join(words)
        texts.append(rng.choice([text, text.upper(), text + " #", text]))
    texts += rng.choices(texts, k=50)
    rows = [(9, i, t, rng.choice(["en", "de", None, ""]), "x") for i, t in enumerate(texts)] + [(9, None, texts[9], "en", "x")]
    rng.shuffle(rows)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 130, 2)]
    labels += labels[:5]
    found = filter_interactions(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    found = [tuple(r) for r in found.collect()]
    assert len(found) == 3 * 600 and set(found) == expected(rows, good, toxic)


def test_very_long_text_and_empty_tables(spark):
    documents = spark.createDataFrame([(0, 1, "word " * 2_000_000, "en", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_interactions(documents, labels).where("filter_order = 'BACDE' and step = 1").first()
    assert (found.kept, found.removed) == (0, 1)
    assert filter_interactions(documents.where(F.lit(False)), labels).count() == 0
