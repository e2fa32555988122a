"""A Merkle manifest of a dataset: one digest for all of it, and for each document the proof that it belongs.

Documents are the leaves of one tree per language; the roots of these are the leaves of the last one.  A leaf's
rank, written in base 8, is its path down its tree.  So trees grow by grouping away the last digit again and
again, each node nesting the ones below it.  That happens in blocks of bounded size, whose roots are the leaves of
the next blocks.  A block then unfolds into the proofs of all its leaves; only blocks are ever joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpanel.llm.tables import store

#: Nodes under one parent, as a power of two.
FAN_BITS = 3


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes in front, so that no two rows read alike; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to, with the siblings of every level in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, siblings: digest(siblings["before"], node, siblings["after"]))


def height(leaves: Column) -> Column:
    """Levels above so many leaves until one node is left."""
    return F.when(leaves > 1, F.ceil(F.length(F.bin(leaves - 1)) / FAN_BITS)).otherwise(0).cast("int")


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``rank``, their place in their ``tree``, and ``height`` of the tree.

    Rows are dealt to tasks by ranges, numbered there, and moved on by what the tasks before hold.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = store(rows.withColumn("at", F.monotonically_increasing_id())).withColumn("task", F.shiftright("at", 33))
    tasks = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("task")) - F.col("n")
    all_ = F.sum("n").over(Window.partitionBy("tree"))
    tasks = store(tasks.select("tree", "task", (before - F.col("first")).alias("shift"), height(all_).alias("height")))
    return rows.join(tasks, ["tree", "task"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "shift", "task")


def nested(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree``, ``block``, ``height`` and ``node``, a struct of ``hash`` and ``run``, the nodes below it.

    ``nodes`` has ``tree``, ``rank``, ``height``, ``hash`` and ``item``.  One shuffle brings a block of at most
    ``8**levels`` nodes together; all its levels are grouped there.
    """
    digits = [F.shiftright("rank", FAN_BITS * k).bitwiseAND((1 << FAN_BITS) - 1).cast("int").alias(f"digit{k}") for k in range(levels)]
    rows = nodes.select("tree", F.shiftright("rank", FAN_BITS * levels).alias("block"), "height", *digits, F.struct("hash", "item").alias("node"))
    rows = rows.repartition("tree", "block")
    for level in range(levels):
        keys = ["tree", "block", "height", *(f"digit{k}" for k in range(level + 1, levels))]
        rows = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col(f"digit{level}").alias("digit"), "node"))).alias("run"))
        # Above its root a tree has a single node, which stays as it is.
        hash_ = F.when(F.col("height") > level, F.sha2(F.array_join("run.node.hash", ""), 256)).otherwise(F.get("run.node.hash", F.lit(0)))
        rows = rows.select(*keys, F.struct(hash_.alias("hash"), F.col("run.node").alias("run")).alias("node"))
    return rows


def _leaves(node: Column, level: int, above: Column) -> Column:
    """All leaves below ``node``, each with its item, its hash and the siblings on its way up."""
    if not level:
        return F.array(F.struct(node["item"].alias("item"), node["hash"].alias("hash"), F.array_compact(above).alias("proof")))
    hashes = node["run"]["hash"]

    def child(x: Column, i: Column) -> Column:
        siblings = F.struct(F.array_join(F.slice(hashes, 1, i), "").alias("before"), F.array_join(F.slice(hashes, i + 2, 1 << FAN_BITS), "").alias("after"))
        return _leaves(x, level - 1, F.concat(F.array(F.when(F.col("height") >= level, siblings)), above))

    return F.flatten(F.transform(node["run"], child))


def proofs(nodes: DataFrame, levels: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``tree``, ``top``, ``item``, ``hash`` and ``proof`` of every node of :func:`nested`.

    ``finish`` gets the root of each tree as ``tree``, ``rank`` (0) and ``hash``, and adds ``top``, which all nodes of
    the tree receive, and ``proof``, the siblings above it.
    """
    blocks = store(nested(nodes, levels))
    heads = blocks.select("tree", F.col("block").alias("rank"), F.greatest(F.col("height") - levels, F.lit(0)).alias("height"), "node.hash")
    if heads.where("rank > 0").isEmpty():
        above = finish(heads)
    else:
        above = proofs(heads.withColumn("item", F.col("rank")), levels, finish).withColumnRenamed("item", "rank")
    above = store(above.select("tree", F.col("rank").alias("block"), "top", "proof"))
    rows = blocks.join(above, ["tree", "block"])
    return rows.select("top", "tree", F.explode(_leaves(F.col("node"), levels, F.col("proof"))).alias("leaf")).select("tree", "top", "leaf.*")


def _tree_of_roots(roots: DataFrame, levels: int) -> DataFrame:
    """One tree over the roots of all others, in the order of their names."""
    count = F.count("*").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy("tree")) - 1
    nodes = roots.select(F.lit("").alias("tree"), rank.cast("long").alias("rank"), height(count).alias("height"), "hash", F.col("tree").alias("item"))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = lambda heads: heads.withColumns({"top": F.col("hash"), "proof": nothing})
    found = proofs(nodes, levels, root)
    return found.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("rank"), F.struct(F.col("hash").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof")


def manifest(documents: DataFrame, found_text: Column | None = None, levels: int = 4) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root`` of every row.

    A leaf is the digest of ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; leaves of a ``lang`` stand in the
    order of ``doc_id``, and languages by name, a null one first.  Eight nodes at a time become one, until one
    is left.  ``proof`` has, from the leaf up, the joined digests ``before`` and ``after`` it in its run.  ``folded_root``
    is what the proof leads to from the text that was found now, which ``found_text`` gives (default: the
    column itself): it equals ``root`` if nothing has changed.

    Nulls have digests of their own.  Rows without a ``doc_id`` come first, repeated rows side by side; an empty
    table has no rows.  No task holds more than ``8**levels`` leaves at once.
    """
    texts = {"leaf": F.col("text"), "found": F.col("text") if found_text is None else found_text}
    leaves = {name: digest(*(field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")), field(text)).alias(name) for name, text in texts.items()}
    # Names start with a mark, so that no language's name is smaller than that of the null one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree")
    rows = ranked(documents.select(tree, F.col("doc_id").cast("long"), leaves["leaf"], leaves["found"]), "doc_id", "leaf")
    nodes = rows.select("tree", "rank", "height", F.col("leaf").alias("hash"), F.struct("doc_id", F.when(F.col("found") != F.col("leaf"), F.col("found")).alias("changed")).alias("item"))
    found = proofs(nodes, levels, lambda roots: _tree_of_roots(roots, levels))
    now = folded(F.coalesce("item.changed", "hash"), F.col("proof"))
    return found.select("item.doc_id", F.col("hash").alias("leaf"), "top.subroot", "top.root", "proof", now.alias("folded_root"))
