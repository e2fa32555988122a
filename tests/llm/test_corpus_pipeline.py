"""The whole chain on a small corpus with planted junk, boilerplate, copies and repeats."""

import random

from corpus_pipeline import STAGES, run


def test_each_stage_does_its_part(spark, scratch):
    rng = random.Random(18)
    prose = lambda n: " ".join(rng.choice(["some", "plain", "words", "of", "text"]) + str(rng.randrange(500)) for _ in range(n))
    # All texts are invented for the test.
    texts = [f"{prose(80)}\nSubscribe to our letter now\n{prose(60)}" for _ in range(240)]
    passage = prose(60)
    texts[10] += " " + passage
    texts[11] += " " + passage
    texts[20] = texts[21] = texts[22]
    junk = range(200, 240)
    for i in junk:
        texts[i] = "BUY!! NOW!! " * 60
    rows = [(i, t, "en", f"site{i % 12}", len(t)) for i, t in enumerate(texts)] + [(500, None, None, None, None), (501, "", "en", "site1", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i not in junk)) for i in range(0, 240, 2)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    columns = docs.columns
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, scratch).cache()
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, groups, repeats = kept
    assert not set(junk) & set(good) and set(range(200)) <= set(good)
    assert [i for i, t in lines.items() if t and "Subscribe" in t] == [0]
    assert 20 in groups and 21 not in groups and 22 not in groups and set(range(20)) <= set(groups)
    assert passage in repeats[10] and passage not in repeats[11] and len(repeats[11].split()) == 140
    pieces = run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == set(repeats)


def test_an_empty_corpus_stays_empty(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert run(spark, scratch).count() == 0
