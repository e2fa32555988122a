"""Connected components: of links within one task, and of a link table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.tables import store


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of positions ``a`` and ``b``; each label is the smallest position in its component."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels != (up := labels[labels])).any():
            labels = up


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and ``component`` for every node
    that is not the smallest of its own component.  Links alternate between two steps, until nothing
    changes: every node hands its larger neighbours to its smallest neighbour, then its smaller ones.
    The number of rounds grows with the logarithm of the longest chain; no group gathers in one task,
    since minima combine before the shuffle and the joins can split a crowded node.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = store(links), None
    while (now := _summary(links)) != before and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links, before = store(moved.unionByName(least.withColumnRenamed("low", "b")).distinct()), now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
