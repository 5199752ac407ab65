"""A training corpus from raw documents, in five stages.

Each stage takes a session, the documents that the one before it kept and the
folder of the tables, and returns a DataFrame. All but the last return the
columns of ``documents``:

1. quality: documents that read like those labelled bad go;
2. near duplicates: one document of each group of near copies stays;
3. decontamination: documents with benchmark passages go;
4. personal data: spans are replaced by their kind, ``n_chars`` follows;
5. packing: the texts' tokens are dealt over training sequences.

``run`` chains them over the table ``documents``. Every stage's result is
written as Parquet in the shared work folder and read again, so that a lost
executor never costs an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordermill.llm import decontaminate, jaccard_join, neighbour_votes, packing, personal_data
from ordermill.llm.tables import modest, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their nearest labelled neighbours vote for."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return neighbour_votes.score_quality(docs, labels).where("predicted = 1").select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Documents without words are in no group and stay, and so do all without an
    id. Of rows that share a kept id and are equal, one stays. Different texts
    under one id are different documents; in one group, the one with the
    smaller hash stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    groups = jaccard_join.near_groups(docs.select(F.when(F.col("doc_id").isNotNull(), key).alias("doc_id"), "text"))
    named = [F.col("doc_id.doc_id").alias("id"), F.col("doc_id.hash").alias("hash")]
    same = (F.col("doc_id") == F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    groups = stored(spark, groups, "near-groups")
    gone = stored(spark, groups.where("component_id <> doc_id").select(named).distinct(), "near-gone")
    left = docs.join(modest(gone), same, "left_anti").select(COLUMNS)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(named)
    again = modest(stored(spark, repeated, "near-again"))
    return left.join(again, same, "left_anti").unionByName(
        left.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.find_benchmark(docs, benchmark).where("not contaminated").select(COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each span of personal data replaced by its kind in brackets."""
    found = personal_data.find_personal_data(docs)
    changed = F.size("spans") > 0
    return found.select(
        "doc_id", F.col("redacted").alias("text"), "lang", "source",
        F.when(changed, F.length("redacted").cast("long")).otherwise(F.col("n_chars")).alias("n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their training sequence, offset and token ids.

    ``ids`` holds a piece's tokens as little-endian 32-bit numbers. TOKENIZER_DIR
    names the folder with the vocabulary.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the table ``documents`` in ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
