"""The text operators as jobs over a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import audit, copies, lines, manifest, packing, personal, quality, repeats, sharding, simhash, subwords, toxicity, vectors
from airpanel.llm.labelled import in_fold
from airpanel.llm.tables import LOWER, UPPER
from airpanel.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _judged(scores: DataFrame, held_out: Column, cut: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labelled ids."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = in_fold(1, 3)
    return _judged(toxicity.toxicity_scores(documents, labels, ~held_out), held_out, toxicity.CUT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labelled ids."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = in_fold(0, 5)
    return _judged(quality.quality_scores(documents, labels, ~held_out), held_out, 0.3)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that chain at a cosine of 0.95 or more."""
    return vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"), 0.95)


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that stand on ten or more sources."""
    found = lines.drop_boilerplate(read_table(spark, tables_dir, "documents"), min_sites=10)
    return found.select("doc_id", "text", "n_lines", "n_removed")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), 2048)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 13 words that an earlier one has are gone."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def subword_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's subword ids, with a checksum of the text that they decode to."""
    return subwords.encode(read_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return copies.exact_copies(read_table(spark, tables_dir, "documents"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of near-equal bytes, equal texts together."""
    dealt = sharding.assign_shards(read_table(spark, tables_dir, "documents"), 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints chain within three bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words_per_shingle=3, most=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in each of their 120 orders."""
    return audit.filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof against the dataset's root, tried out on texts of which a third lost their capitals."""
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    found = manifest.manifest(read_table(spark, tables_dir, "documents"), tampered)
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All personal data of every document, with counts and a checksum of those of a fixed form."""
    found = personal.identifiers(read_table(spark, tables_dir, "documents"))
    kinds, other = F.lit(list(personal.KINDS)), len(personal.KINDS) - 1
    known = F.filter("spans", lambda s: s["kind"] < other)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(personal.KINDS[:other])]
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
