"""Deals documents into contiguous shards of near-equal bytes, keeping equal texts together."""

from __future__ import annotations

import bisect
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.llm.tables import store

#: Bits of the order key, a signed hash of the text.
BITS = 64


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ordered ``sizes`` fill at most ``shards`` contiguous shards."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect.bisect_right(ends, ends[at] + capacity) - 1
        return at == len(sizes)

    low, high = max([0, -(-ends[-1] // shards), *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def even_cuts(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """Positions at which shards after the first begin: as even as can be with no shard over ``capacity``."""
    ends = [0, *accumulate(sizes)]
    earliest = [len(sizes)]  # position from which the rest still fits into so many shards
    for _ in range(shards - 1):
        earliest.append(bisect.bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        aim = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = bisect.bisect_left(ends, aim)
        near -= near > at and (near == len(ends) or ends[near] - aim > aim - ends[near - 1])
        at = max(at, earliest[left], min(near, bisect.bisect_right(ends, ends[at] + capacity) - 1))
        cuts.append(at)
    return cuts


def shard_starts(groups: DataFrame, shards: int, top_bits: int = 12, zoom_bits: int = 6) -> list[int]:
    """Order keys at which the shards after the first begin, for the best contiguous partition.

    ``groups`` has one row per atomic group: ``place``, its order key, and ``size``.  The driver sees sums
    over ranges of keys only.  Ranges in which some cut may fall are looked at ever closer, until they hold
    single groups; so the result is the exact optimum, and its cost does not follow the number of groups.
    """
    ranges = _sums(groups, BITS - top_bits)
    while True:
        ranges.sort()
        sizes = [r.size for r in ranges]
        least = max([-(-sum(sizes) // shards), *(r.largest for r in ranges)])
        capacity = smallest_capacity(sizes, shards)
        closer = _crossed(ranges, least, capacity, shards) if capacity > least else []
        if not closer:
            return [ranges[i].first for i in even_cuts(sizes, shards, capacity) if i < len(ranges)]
        ranges = [r for r in ranges if r not in closer]
        for bits in {r.bits for r in closer}:
            inside = groups.sparkSession.createDataFrame([(r.first >> bits,) for r in closer if r.bits == bits], "prefix long")
            part = groups.join(F.broadcast(inside), F.shiftright("place", bits) == F.col("prefix"), "left_semi")
            ranges += _sums(part, max(0, bits - zoom_bits))


class Range(NamedTuple):
    """Keys from ``first`` on that agree above their last ``bits``: bytes, groups and the largest group."""

    first: int
    bits: int
    size: int
    n: int
    largest: int


def _sums(groups: DataFrame, bits: int) -> list[Range]:
    cells = groups.groupBy(F.shiftright("place", bits).alias("cell")).agg(F.sum("size"), F.count("*"), F.max("size"))
    return [Range(cell << bits, bits, *found) for cell, *found in cells.collect()]


def _crossed(ranges: list[Range], least: int, most: int, shards: int) -> set[Range]:
    """Ranges of several groups in which a cut can fall when the capacity is between ``least`` and ``most``."""
    ends = [0, *accumulate(r.size for r in ranges)]
    found, low, high = set(), 0, 0
    for _ in range(shards - 1):
        first = bisect.bisect_right(ends, low + least) - 1
        high = min(high + most, ends[-1])
        found.update(r for r in ranges[first : bisect.bisect_right(ends, high)] if r.n > 1)
        low = ends[first]
    return found


def assign_shards(documents: DataFrame, shards: int = 24, numbered_at_once: int = 20_000) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard, gapless from 0.

    A document's size is its UTF-8 bytes (a null text has none, and is equal to an empty one) plus 8.
    Groups of equal texts stay together, ordered by a hash of the text; the largest shard is as small as
    any contiguous partition of that order allows.  A group larger than an even share has a shard of its
    own, and the rest is partitioned without it.  Slots are counted in blocks of about
    ``numbered_at_once`` rows spread over the shard, so no task sees a whole shard.  No documents give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = store(documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("place"),
    ))
    groups = store(rows.groupBy("place").agg(F.sum("size").alias("size")))
    total, alone = groups.agg(F.sum("size")).first()[0] or 0, []
    for place, size in groups.orderBy(F.desc("size"), "place").limit(shards - 1).collect():
        if size * (shards - len(alone)) <= total:
            break
        alone.append(place)
        total -= size
    shard = F.lit(0)
    for start in shard_starts(groups.where(~F.col("place").isin(alone)), shards - len(alone)):
        shard = shard + (F.col("place") >= F.lit(start)).cast("int")
    for i, place in enumerate(alone):
        shard = F.when(F.col("place") == F.lit(place), shards - 1 - i).otherwise(shard)
    blocks = 1 + rows.count() // (shards * numbered_at_once)
    rows = rows.withColumns({"shard": shard, "block": F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks))})
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    counts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return rows.withColumn("within", within).join(counts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).cast("long").alias("slot"))
