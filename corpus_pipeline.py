"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written before the next stage reads it:
documents of poor quality go, then boilerplate lines, then near-duplicate documents but one of each group, then
passages that an earlier document has; what is left is packed into sequences of 2048 tokens.  All stages but the
last return the columns of ``documents``.  Rows without a ``doc_id`` are never dropped as duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import lines, packing, quality, repeats, simhash
from airpanel.llm.tables import StoredTables, own, store
from airpanel.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier gives a score of 0.3 or more."""
    score = quality.quality_column(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.where(score(F.col("text")) >= 0.3)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that stand on ten or more sources go, but for their first place."""
    return lines.drop_boilerplate(docs, min_sites=10, counts=False)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents whose SimHash fingerprints chain within three bits, the one with the smallest id stays."""
    found = simhash.near_duplicates(docs, words_per_shingle=3, most=3)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*map(own, docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of 13 and more words that a document with a smaller id has go."""
    return repeats.remove_repeats(docs, 13, counts=False)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces and their places in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", without_repeats),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; the last one's result.

    A stage's tables go once its successor's documents are written, but for those that the result reads.
    """
    docs, stored = read_table(spark, tables_dir, "documents"), StoredTables(spark)
    for _, stage in STAGES[:-1]:
        with stored:
            docs = store(stage(spark, docs, tables_dir))
        stored.keep_last()
    return STAGES[-1][1](spark, docs, tables_dir)
