"""Document quality by the votes of the nearest labelled documents.

A bounded sample of labelled documents gives a vocabulary, its inverse document
frequencies and, by a truncated singular value decomposition, a latent-semantic
space. The labelled vectors go to every task. There each document is projected
into the space, its cosine with all labelled vectors is computed exactly, block
by block, and the labels of the nearest ones are averaged by similarity.

Besides words and runs of symbols the terms hold marks of layout, such as a word
right after its equal, since those tell prose from debris.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ordermill.llm.labelled import Sample, fold, labelled_texts

#: Folds of the documents; the first is never learnt from.
FOLDS, HELD_OUT = 5, 0
LIKELY = 0.3

_TERMS = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+")
_CAPITALS = re.compile(rb"[A-Z]{2,}")
#: Terms for layout; they hold a space, so no text has them.
_REPEAT, _CAPITAL, _OTHER, _EMPTY = b" repeat", b" capital", b" other", b" empty"

#: Documents whose cosines are computed in one product.
BLOCK = 256


class Space(NamedTuple):
    """A latent-semantic space and the labelled vectors in it."""

    terms: dict[bytes, int]
    weights: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def term_counts(text: bytes, terms: dict[bytes, int] | None = None) -> Counter:
    """Counts of a text's terms, by number where ``terms`` numbers them."""
    found = _TERMS.findall(text.lower())
    repeats = sum(map(bytes.__eq__, found, found[1:]))
    marks = {_REPEAT: repeats, _CAPITAL: len(_CAPITALS.findall(text)), _EMPTY: int(not found)}
    if terms is None:
        counts = Counter(found)
    else:
        other, get = terms[_OTHER], terms.get
        counts = Counter(get(t, other) for t in found)
        marks = {terms[k]: n for k, n in marks.items()}
    counts.update({k: n for k, n in marks.items() if n})
    return counts


def packed_counts(text: bytes) -> bytes:
    """The counts of a text's terms in one value: all that the space is learnt from."""
    return pickle.dumps(dict(term_counts(text)))


def numbered_counts(packed: bytes, terms: dict[bytes, int]) -> Counter:
    """What ``term_counts`` gives with ``terms`` for the text of ``packed``."""
    counts, other = Counter(), terms[_OTHER]
    for term, n in pickle.loads(packed).items():
        counts[terms.get(term, other)] += n
    return counts


def project(texts: Iterable[Counter], size: int, weights: np.ndarray) -> np.ndarray:
    """Unit vectors of ``size`` texts, given by their counts of numbered terms.

    Each term's weight vector counts by the share of the text it makes up, root-scaled.
    """
    out = np.zeros((size, weights.shape[1]), np.float32)
    for i, counts in enumerate(texts):
        ids = np.fromiter(counts.keys(), np.int64, len(counts))
        n = np.fromiter(counts.values(), np.float32, len(counts))
        out[i] = np.sqrt(n / n.sum()) @ weights[ids]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_space(examples: list[tuple[bytes, int]], size: int = 32, neighbours: int = 25,
                most_terms: int = 8000, seed: int = 7) -> Space:
    """The space of ``examples`` (a text's ``packed_counts``, 0/1 label), of ``size`` dimensions.

    The ``most_terms`` terms in most documents are kept, all others share one.
    """
    texts = [t for t, _ in examples]
    spread = Counter(k for t in texts for k in pickle.loads(t))
    always = (_REPEAT, _CAPITAL, _OTHER, _EMPTY)
    common = sorted((k for k, n in spread.items() if n > 1 and k not in always), key=lambda k: (-spread[k], k))
    terms = {k: i for i, k in enumerate([*always, *common[:most_terms]])}
    idf = np.log((len(texts) + 1) / (np.array([spread[k] for k in terms]) + 1)).astype(np.float32) + 1
    rows = np.zeros((len(texts), len(terms)), np.float32)
    for i, text in enumerate(texts):
        counts = numbered_counts(text, terms)
        n = np.fromiter(counts.values(), np.float32, len(counts))
        ids = np.fromiter(counts.keys(), np.int64, len(counts))
        rows[i, ids] = np.sqrt(n / n.sum()) * idf[ids]
    # Randomised decomposition: a few passes over the rows find the leading right vectors.
    size = max(1, min(size, *rows.shape)) if len(texts) else 1
    base = np.random.default_rng(seed).standard_normal((len(terms), size + 8)).astype(np.float32)
    for _ in range(4):
        base = np.linalg.qr(rows.T @ (rows @ base))[0] if len(texts) else base
    leading = np.linalg.svd(rows @ base, full_matrices=False)[2][:size] if len(texts) else np.eye(size, size + 8)
    weights = (idf[:, None] * (base @ leading.T)).astype(np.float32)
    vectors = project((numbered_counts(t, terms) for t in texts), len(texts), weights)
    return Space(terms, weights, vectors, np.array([y for _, y in examples], np.float32), neighbours)


def votes(space: Space, texts: list[bytes]) -> np.ndarray:
    """Scores of ``texts`` from 0 to 1: labels of the nearest vectors, weighted by squared cosine."""
    if not len(space.labels):
        return np.full(len(texts), 0.5)
    out, k = np.empty(len(texts)), min(space.neighbours, len(space.labels))
    for at in range(0, len(texts), BLOCK):
        block = texts[at:at + BLOCK]
        cosine = project((term_counts(t, space.terms) for t in block), len(block), space.weights) @ space.vectors.T
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6).astype(np.float64) ** 2
        out[at:at + BLOCK] = (weight * space.labels[near]).sum(1) / weight.sum(1)
    return np.clip(out, 0, 1)


def score_quality(docs: DataFrame, labels: DataFrame, sample: Sample = Sample(4000), likely: float = LIKELY) -> DataFrame:
    """``docs`` (needs ``doc_id`` and ``text``) with ``held_out``, ``score`` and ``predicted``.

    ``score`` is the likelihood, from 0 to 1, that ``labels.quality`` is 1;
    ``predicted`` is 1 from ``likely`` on. Documents in the ``held_out`` fold
    are never learnt from. All columns of ``docs`` are kept; columns with the
    new names are replaced.

    A null text counts as empty; empty texts are scored like others. A null
    ``doc_id`` gives a null ``held_out``. Without labelled texts all score 0.5.
    """
    space = docs.sparkSession.sparkContext.broadcast(
        learn_space(labelled_texts(docs, labels, "quality", FOLDS, HELD_OUT, packed_counts, sample)))
    kept = docs.drop("held_out", "score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
            scores = votes(space.value, [t or b"" for t in texts])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    scored = kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
    return scored.withColumn("held_out", fold(FOLDS) == HELD_OUT).withColumn(
        "predicted", (F.col("score") >= likely).cast("int"))
