"""Links near-identical vectors: Euclidean p-stable hashing proposes, exact cosines decide.

A normalised vector is projected on random directions and each projection is cut into cells; vectors that
share all cells of one table meet in a bucket.  For unit vectors the cosine fixes the distance, so the
number of directions and tables follows from the wanted recall.

Only ids go to the buckets, each with a sketch: the signs of 64 further projections.  Two sketches tell nearly
all strangers apart, so that buckets may be wide and tables few; vectors travel only where someone is near.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.components import component_labels, merge_labels
from airpanel.llm.tables import store
from airpanel.llm.words import mixed

#: Width of a cell.
CELL = 2.0
#: Unrelated vectors that may share a bucket with each one, on average.
STRANGERS = 100
#: Low bits of a bucket's number, which hold that of its table.
TABLE_BITS = 10


def same_cell(distance: float, cell: float = CELL) -> float:
    """The chance that a random projection puts two points of this distance into one cell."""
    r = cell / distance
    normal = 0.5 * (1 + math.erf(-r / math.sqrt(2)))
    return 1 - 2 * normal - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_sizes(count: int, cosine: float, recall: float) -> tuple[int, int]:
    """Directions per table, so that few unrelated vectors meet, and tables, for ``recall`` at ``cosine``."""
    directions = max(4, math.ceil(math.log(max(2, count / STRANGERS)) / -math.log(same_cell(math.sqrt(2)))))
    chance = same_cell(math.sqrt(2 - 2 * cosine)) ** directions
    # Small sets need few tables by this rule, and can afford more.
    return directions, max(16, math.ceil(math.log(1 - recall) / math.log(1 - chance)))


def most_differing(cosine: float) -> int:
    """Signs of 64 random projections in which vectors of this cosine differ, but for one pair in ten thousand."""
    chance = math.acos(cosine) / math.pi
    return math.ceil(64 * chance + 4 * math.sqrt(64 * chance * (1 - chance)))


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors their positions, and the vectors at length one in double precision."""
    sizes, values = pa.compute.list_value_length(column).to_numpy(), column.flatten().to_numpy().astype(np.float64)
    first = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        found = values[first[own, None] + np.arange(size)]
        found /= np.abs(found).max(axis=1)[:, None]
        yield own, found / np.sqrt(np.einsum("ij,ij->i", found, found))[:, None]


def places(classes: DataFrame, directions: int, tables: int) -> DataFrame:
    """``bucket``, ``id`` and ``sketch``: one row for each class and table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, sketches = np.empty((len(batch), tables), np.uint64), np.empty(len(batch), np.uint64)
            for own, units in unit_vectors(batch.column("embedding")):
                size = units.shape[1]
                rng = np.random.default_rng(size)
                aims, shift = rng.normal(size=(size, tables * directions)), rng.uniform(0, CELL, tables * directions)
                signs = rng.normal(size=(size, 64))
                cells = np.floor((units @ aims + shift) / CELL).astype(np.int64).view(np.uint64)
                found = np.full((len(own), tables), size, np.uint64)
                for part in np.split(cells.reshape(len(own), tables, directions), directions, axis=2):
                    found = mixed(found * np.uint64(31) + part[:, :, 0])
                buckets[own] = found << np.uint64(TABLE_BITS) | np.arange(tables, dtype=np.uint64)
                sketches[own] = np.packbits(units @ signs > 0, axis=1).view(np.uint64)[:, 0]
            ids = np.repeat(batch.column("id").to_numpy(), tables)
            columns = {"bucket": buckets.ravel().view(np.int64), "id": ids, "sketch": np.repeat(sketches, tables).view(np.int64)}
            yield pa.RecordBatch.from_pydict({c: pa.array(x) for c, x in columns.items()})

    return classes.select("id", "embedding").mapInArrow(run, "bucket long, id long, sketch long")


def bucket_pairs(bucket: np.ndarray, side: np.ndarray, most: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions within each run of equal ``bucket``, a bounded number at a time.

    ``side`` is 0 for all rows of a whole bucket; where it is 1 and 2, only pairs across sides count.
    """
    ends = np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket))
    last = ends[np.searchsorted(ends, np.arange(len(bucket)), "right")]
    partners = last - np.arange(len(bucket)) - 1
    total = np.cumsum(partners)
    at = 0
    while at < len(bucket):
        upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most, "right")))
        n = partners[at:upto]
        a = np.repeat(np.arange(at, upto), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        across = (side[a] == 0) | (side[a] != side[b])
        yield a[across], b[across]
        at = upto


def _runs(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Rows in the order of their bucket and pair of blocks, and the number of each such run."""
    bucket, pair = table["bucket"].to_numpy(), table["pair"].to_numpy()
    order = np.lexsort((table["id"].to_numpy(), pair, bucket))
    bucket, pair = bucket[order], pair[order]
    new = (bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])
    return table.take(pa.array(order)), np.cumsum(np.concatenate([[False], new]))


def near_places(entries: DataFrame, cosine: float, tasks: int, block: int = 2000) -> DataFrame:
    """``bucket``, ``pair``, ``side``, ``id`` and ``home`` of entries whose sketch is near that of another in their bucket.

    Buckets of more than ``block`` entries are split: their blocks meet two by two in different tasks, so no pair
    is lost and no task holds a crowd.  ``home`` is the smallest id that an entry chains to in its run, so that most
    runs of one group have the same.
    """
    most = most_differing(cosine)

    def run(_: tuple, table: pa.Table) -> pa.Table:
        table, runs = _runs(table)
        ids, side, sketch = (table[c].to_numpy() for c in ("id", "side", "sketch"))
        sketch, labels = sketch.view(np.uint64), np.arange(len(ids))
        some = np.zeros(len(ids), bool)
        for a, b in bucket_pairs(runs, side, 1 << 19):
            near = np.bitwise_count(sketch[a] ^ sketch[b]) <= most
            a, b = a[near], b[near]
            some[a] = some[b] = True
            labels = merge_labels(labels, a, b)
        home = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(home, labels, ids)
        return table.select(["bucket", "pair", "side", "id"]).append_column("home", pa.array(home[labels])).filter(pa.array(some))

    crowds = store(entries.groupBy("bucket").count().where(F.col("count") > block))
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1))
    rows = entries.join(crowds, "bucket", "left").withColumn("own", F.pmod(F.xxhash64("id"), blocks))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    # Blocks x <= y as one number: y * (y + 1) / 2 + x.
    high = F.greatest("own", "other")
    rows = rows.select("bucket", "id", "sketch", side.alias("side"), (F.shiftright(high * (high + 1), 1) + F.least("own", "other")).alias("pair"))
    return rows.groupBy(F.pmod(F.xxhash64("bucket", "pair"), F.lit(tasks)).alias("task")).applyInArrow(run, "bucket long, pair long, side int, id long, home long")


def near_vectors(classes: DataFrame, near: DataFrame, cosine: float, tables: int, rows_at_once: int = 20_000) -> DataFrame:
    """For each class and task: ``links`` to other vectors found there and the smallest class it chains to.

    ``near`` is what :func:`near_places` gave.  A vector comes once to each task that needs it, which is one for most
    small groups.  A pair counts only in the first table where it meets.  Pairs never leave a task.
    """

    def run(_: tuple, table: pa.Table) -> pa.Table:
        n, marks, sizes = table["n"].to_numpy(), np.zeros((len(table), tables), np.int64), np.zeros(len(table), np.int64)
        found = list(unit_vectors(table["embedding"].combine_chunks()))
        units = np.zeros((len(table), max(x.shape[1] for _, x in found)))
        for own, x in found:
            units[own, : x.shape[1]], sizes[own] = x, x.shape[1]
        for i, own in enumerate(table["buckets"].to_pylist()):
            own = np.array(own, np.int64)
            marks[i, own & ((1 << TABLE_BITS) - 1)] = own
        here = table["places"].to_pylist()
        vector = np.repeat(np.arange(len(here)), list(map(len, here)))
        flat = [p for own in here for p in own]
        places_ = pa.table({c: pa.array([p[c] for p in flat], pa.int64()) for c in ("bucket", "pair", "side")})
        places_, runs = _runs(places_.append_column("id", pa.array(vector)))
        vector, side, table_of = places_["id"].to_numpy(), places_["side"].to_numpy(), places_["bucket"].to_numpy() & ((1 << TABLE_BITS) - 1)
        links, labels, ids = np.zeros(len(here), np.int64), np.arange(len(here)), table["id"].to_numpy()
        for at, other in bucket_pairs(runs, side, max(1000, (1 << 22) // units.shape[1])):
            a, b, number = vector[at], vector[other], table_of[at]
            close = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
            close &= sizes[a] == sizes[b]
            a, b, number = a[close], b[close], number[close]
            met = ((marks[a] == marks[b]) & (marks[a] != 0)).argmax(axis=1) == number
            a, b = a[met], b[met]
            np.add.at(links, a, n[b])
            np.add.at(links, b, n[a])
            labels = merge_labels(labels, a, b)
        low = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(low, labels, ids)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "low": low[labels][some]})

    tasks = 1 + near.count() // rows_at_once
    buckets = near.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))  # one per table at most
    task = F.pmod(F.xxhash64("home", "pair"), F.lit(tasks)).alias("task")
    here = near.groupBy(task, "id").agg(F.collect_list(F.struct("bucket", "pair", F.col("side").cast("long").alias("side"))).alias("places"))
    needed = store(buckets)
    rows = here.join(classes.join(needed, "id"), "id")
    return rows.groupBy("task").applyInArrow(run, "id long, links long, low long")


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.99, entries_at_once: int = 500_000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link at a cosine of ``cosine`` or more, in double precision; a pair right at the threshold is found
    with probability ``recall``, a closer one more surely, and none is linked wrongly.  Equal vectors are one
    class before hashing and link with certainty.  Vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing, as do vectors of different lengths.  Rows that repeat a
    ``vec_id`` count as vectors of their own.
    """
    whole = "forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(F.expr(whole), F.col("embedding")).alias("embedding"))
    classes = store(rows.where("embedding is not null and vec_id is not null").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))
    count = classes.count()
    directions, tables = table_sizes(count, cosine, recall)
    near = store(near_places(places(classes, directions, tables), cosine, 1 + count * tables // entries_at_once))
    found = store(near_vectors(classes, near, cosine, tables))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = component_labels(found.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "id")
    classes = classes.join(links, "id", "left").join(labels, "id", "left")
    classes = classes.select("embedding", "id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component")
    component = F.coalesce("component", "id", "vec_id")
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
