"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder with the tables ``documents``,
``labels``, ``benchmark`` and ``pages`` and returns one row per document (or
page), with the operator's production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordermill.llm import (
    byte_pairs, decontaminate, jaccard_join, license_scan, neighbour_votes, packing, personal_data, sharding,
    target_ratio, toxicity, warc,
)
from ordermill.plans.workspace import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in each document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and a verdict for each document; trusted are those labelled good."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    ruled = target_ratio.quality_rules(_table(spark, folder, "documents"), trusted)
    return ruled.select(*(c for c in ruled.columns if c != "ratio"), "ratio")


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in eight shards of equal row counts."""
    placed = sharding.shard_rows(_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = decontaminate.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is labelled good, by its nearest labelled documents."""
    scored = neighbour_votes.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record, written to WARC archives and read back in ranges."""
    return warc.archive_pages(_table(spark, folder, "pages"), run_folder(spark, "warc"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is labelled toxic, whichever group it mentions."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens in training sequences of 4096, with the vocabulary ``word_bpe_49k.json``.

    The environment variable TOKENIZER_DIR names the folder that holds it.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(_table(spark, folder, "documents"), vocabulary)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.span_digest(personal_data.find_personal_data(_table(spark, folder, "documents")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_groups(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids with the vocabulary ``byte_bpe_50k.json``, and the text they give back, as digests.

    The environment variable TOKENIZER_DIR names the folder that holds it.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(_table(spark, folder, "documents"), vocabulary)
    return byte_pairs.decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
