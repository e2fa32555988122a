"""Text classifiers on generated texts: accuracy on rows held out, gradients, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airpanel.llm.labelled import in_fold
from airpanel.llm.quality import AttentionModel, passages, quality_scores, word_leanings
from airpanel.llm.toxicity import best_threshold, toxicity_scores


def texts(rng, n, spoil):
    """Invented prose; ``spoil`` turns a list of words into its label-1 or label-0 variant."""
    out = []
    for i in range(n):
        words = [f"{rng.choice(['ta', 'ro', 'mi', 'se'])}{rng.choice(['lo', 'na', 'ke'])}{rng.randrange(300)}" for _ in range(rng.randrange(20, 400))]
        out.append((i, " ".join(spoil(words) if i % 4 == 0 else words), int(i % 4 == 0)))
    return out


def tables(spark, rows, label):
    extra = [(10_000, None, None), (10_001, "", None), (10_002, " \n ", None), (10_003, "word " * 200_000, None)]
    documents = spark.createDataFrame([(i, t, 0.5, "x") for i, t, _ in rows + extra], "doc_id long, text string, score double, label string")
    return documents, spark.createDataFrame([(i, y) for i, _, y in rows + extra], f"doc_id long, {label} int")


def held_out_accuracy(scores, rows, cut):
    found = {r.doc_id: r.score for r in scores.withColumn("held", in_fold(1, 3)).where("held").collect()}
    return np.mean([(found[i] >= cut) == y for i, _, y in rows if i in found])


def insult(rng):
    def spoil(words):
        words[rng.randrange(len(words))] = rng.choice(["blockhead", "nitwit!"])  # made-up insults for the test
        return words

    return spoil


def test_toxicity_finds_single_words(spark):
    rng = random.Random(12)
    rows = texts(rng, 1500, insult(rng))
    documents, labels = tables(spark, rows, "toxic")
    scores = toxicity_scores(documents, labels, ~in_fold(1, 3))
    assert held_out_accuracy(scores, rows, 0.7) > 0.97
    assert scores.where("score between 0 and 1").count() == len(rows) + 4
    odd = {r.doc_id: r.score for r in scores.where("doc_id >= 10000").collect()}
    assert odd[10_000] == odd[10_001] == odd[10_002] < 0.7 and odd[10_003] < 0.7


def test_quality_finds_one_bad_passage(spark):
    rng = random.Random(13)
    rows = [(i, t, 1 - y) for i, t, y in texts(rng, 900, lambda w: [*w, *[w[0]] * 60, *(x.upper() + "!!" for x in w[:40])])]
    documents, labels = tables(spark, rows, "quality")
    scores = quality_scores(documents, labels, ~in_fold(1, 3))
    assert held_out_accuracy(scores, rows, 0.3) > 0.97
    assert scores.where("score between 0 and 1").count() == len(rows) + 4


def test_quality_tells_nonsense_in_clean_type(spark):
    """Bad texts look like good ones, but for the words in one passage."""
    rng = random.Random(14)
    nonsense = [f"{a}{b}{c}" for a in "bdfgkl" for b in ("oru", "ima", "ela") for c in ("n", "s", "t")]
    rows = [(i, t, 1 - y) for i, t, y in texts(rng, 900, lambda w: [*w, *rng.choices(nonsense, k=50), *w[:20]])]
    documents, labels = tables(spark, rows, "quality")
    assert held_out_accuracy(quality_scores(documents, labels, ~in_fold(1, 3)), rows, 0.5) > 0.97


@pytest.mark.parametrize(("score", "label", "none"), [(quality_scores, "quality", 0.5), (toxicity_scores, "toxic", 0.0)])
def test_without_labels_or_documents(spark, score, label, none):
    documents, labels = tables(spark, [(1, "a b", 1)], label)
    assert {r.score for r in score(documents, labels.where(F.lit(False)), F.lit(True)).collect()} == {none}
    assert score(documents.where(F.lit(False)), labels, F.lit(True)).count() == 0


def test_attention_gradients_match_differences():
    texts, truth = [b"one two three " * 60, b"", b"A B C!! " * 90, b"x"], np.array([1.0, 0, 0, 1])
    bags = passages(texts, word_leanings(texts, truth))
    model = AttentionModel(bags, truth, width=4, steps=3)

    def loss():
        p = model._forward(bags)[-1]
        return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))

    for weights, gradient in zip(model.weights, model._gradients(bags, truth)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = weights[at]
        weights[at] = before + 1e-5
        up = loss()
        weights[at] = before - 1e-5
        down = loss()
        weights[at] = before
        assert abs((up - down) / 2e-5 - gradient[at]) < 1e-6 + 1e-3 * abs(gradient[at])


def test_threshold_lies_in_the_widest_clean_gap():
    assert best_threshold(np.array([0.0, 1, 5, 6]), np.array([0.0, 0, 1, 1])) == 3
    assert best_threshold(np.array([1.0, 2]), np.array([1.0, 1])) == 0
