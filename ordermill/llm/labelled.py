"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType


class Sample(NamedTuple):
    """How many labelled documents to learn from. The bound keeps training on one machine."""

    rows: int = 8000


def fold(folds: int) -> Column:
    """The fold of a document, from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                   digest: Callable[[bytes], bytes], sample: Sample = Sample()) -> list[tuple[bytes, int]]:
    """Up to ``sample.rows`` pairs of a text's ``digest`` and 0/1 ``label``, none from the fold ``held_out``.

    Tasks make the digests from whole texts, so only what is learnt from is collected.
    Which rows are taken depends on their ids alone. Rows without a label or id,
    and documents without a text, are left out; an id labelled twice counts once,
    and so does an id with several texts: by the one with the smallest hash.
    """
    known = labels.where(F.col(label).isin(0, 1) & (fold(folds) != held_out))
    chosen = (
        known.groupBy("doc_id").agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample.rows)
        .select(F.col("doc_id").alias("_id"), "_label")
    )
    texts = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("doc_id", "_label", F.xxhash64("text").alias("_hash"), "text")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = pa.array(map(digest, batch.column(3).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], digests], ["doc_id", "_label", "_hash", "digest"])

    rows = texts.mapInArrow(read, StructType([*texts.schema.fields[:3], StructField("digest", BinaryType())]))
    found = rows.groupBy("doc_id", "_label").agg(F.min_by("digest", "_hash").alias("digest")).collect()
    return [(bytes(r["digest"]), r["_label"]) for r in sorted(found, key=lambda r: r["doc_id"])]
