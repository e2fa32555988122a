"""Shards against the best contiguous partition found by trying all, and their slots."""

import random
import zlib
from itertools import combinations

from pyspark.sql import functions as F

from airpanel.llm.sharding import assign_shards, even_cuts, shard_starts, smallest_capacity


def test_capacity_is_the_best_of_all_partitions():
    rng = random.Random(4)
    for _ in range(40):
        sizes = [rng.randrange(1, 40) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)))) for cuts in combinations([*range(len(sizes) + 1)] * 2, shards - 1) if list(cuts) == sorted(cuts))
        assert smallest_capacity(sizes, shards) == best
        cuts = even_cuts(sizes, shards, best)
        assert max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)))) == best


def test_zooming_finds_the_optimum_over_single_groups(spark):
    rng = random.Random(5)
    groups = sorted((rng.getrandbits(64) - (1 << 63), rng.randrange(1, 100)) for _ in range(3000))
    starts = shard_starts(spark.createDataFrame(groups, "place long, size long"), 7, top_bits=3, zoom_bits=2)
    sizes = [0] * 7
    for place, size in groups:
        sizes[sum(place >= s for s in starts)] += size
    assert max(sizes) == smallest_capacity([s for _, s in groups], 7)


def test_shards_hold_all_rows_in_gapless_slots(spark):
    texts = [None, "", *(f"text {i} " * (i % 50) for i in range(600)), *["hot"] * 300, "long " * 5000]
    df = spark.createDataFrame([(t, i, 1) for i, t in enumerate(texts)], "text string, doc_id long, size int")
    rows = assign_shards(df, 8, numbered_at_once=10).collect()
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == {(i, len(t or "") + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))
    shards = {}
    for r in rows:
        shards.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    assert assign_shards(df.where(F.lit(False))).count() == 0
