"""Vector links against all cosines, with odd vectors and crowded buckets."""

import numpy as np
from pyspark.sql import functions as F

from airpanel.llm.vectors import bucket_pairs, most_differing, near_duplicates, near_places, near_vectors, places, same_cell, table_sizes

SCHEMA = "vec_id long, embedding array<float>, id int, n int"


def brute(vectors, cosine=0.95):
    ok = {i: np.array(v, float) for i, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = {i: set() for i in vectors}
    for i, a in ok.items():
        for j, b in ok.items():
            if i < j and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= cosine:
                links[i].add(j)
                links[j].add(i)
    label = {}
    for i in sorted(vectors):
        todo = [i]
        while todo:
            if (j := todo.pop()) not in label:
                label[j] = i
                todo += links[j]
    return {i: (len(links[i]), label[i], label[i] == i) for i in vectors}


def made(rng, groups, spread, copies, size=32):
    centres = rng.normal(size=(groups, size))
    return [(c + rng.normal(size=size) * spread).astype(np.float32).tolist() for c in centres for _ in range(copies)]


def test_links_match_all_cosines(spark):
    rng = np.random.default_rng(9)
    vectors = made(rng, 40, 0.08, 5) + made(rng, 100, 0, 1) + [[1.0] * 32] * 30
    vectors += [None, [], [0.0] * 32, [None, *[1.0] * 31], [float("nan")] * 32, [float("inf"), *[1.0] * 31], [1.0, 0.0], [1.0, 0.1], [2.0] * 32]
    vectors = dict(enumerate(vectors))
    found = near_duplicates(spark.createDataFrame([(i, v, 0, 0) for i, v in vectors.items()], SCHEMA))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    assert got == brute(vectors)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_crowded_buckets_lose_no_pair(spark):
    rng = np.random.default_rng(10)
    vectors = made(rng, 2, 0.12, 120)
    classes = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "id long, embedding array<float>, n long")
    tables = 12
    near = near_places(places(classes, 2, tables), 0.95, tasks=7, block=30)
    found = near_vectors(classes, near.cache(), 0.95, tables, rows_at_once=500)
    got = {r.id: r.n for r in found.groupBy("id").agg(F.sum("links").alias("n")).collect()}
    assert got == {i: n for i, (n, *_) in brute(dict(enumerate(vectors))).items() if n}


def test_pairs_of_buckets():
    bucket, side = np.array([0, 0, 0, 1, 2, 2, 2]), np.array([0, 0, 0, 0, 1, 2, 2])
    pairs = [(int(i), int(j)) for a, b in bucket_pairs(bucket, side, most=2) for i, j in zip(a, b)]
    assert pairs == [(0, 1), (0, 2), (1, 2), (4, 5), (4, 6)]


def test_recall_at_the_threshold_follows_the_formula():
    rng = np.random.default_rng(11)
    a = rng.normal(size=(20_000, 8))
    step, shift = rng.normal(size=(20_000, 8)), rng.uniform(0, 2, 20_000)
    near = np.array([0.3, *[0.0] * 7])
    same = np.floor(((a * step).sum(axis=1) + shift) / 2) == np.floor((((a + near) * step).sum(axis=1) + shift) / 2)
    assert abs(same.mean() - same_cell(0.3)) < 0.01
    directions, tables = table_sizes(1_000_000, 0.95, 0.99)
    assert 1 - (1 - same_cell(np.sqrt(0.1)) ** directions) ** tables >= 0.99


def test_sketches_keep_near_pairs_and_drop_strangers():
    rng, angle = np.random.default_rng(12), np.arccos(0.95)
    signs = rng.normal(size=(20_000, 64, 2)) @ np.array([[1, np.cos(angle), 0], [0, np.sin(angle), 1]]) > 0
    near, far = ((signs[:, :, 0] != signs[:, :, k]).sum(axis=1) <= most_differing(0.95) for k in (1, 2))
    assert near.mean() > 0.999 and far.mean() < 0.001
