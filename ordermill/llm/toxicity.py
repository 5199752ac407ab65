"""Toxicity scores that do not depend on which group a text mentions.

A logistic classifier over the words of a text and their stems. Beside the usual
loss it pays for counterfactual changes: in every labelled text that names a
group of people, the group is swapped for another, and the squared change of the
score is added to the loss. A group that happens to be mentioned in toxic
training texts then earns no weight, and neutral mentions stay unflagged.

The classifier learns from a bounded sample on one machine; every text is scored
whole, in the tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ordermill.llm.labelled import Sample, fold, labelled_texts

#: Folds of the documents; the third is never learnt from.
FOLDS, HELD_OUT = 4, 2
LIKELY = 0.3

#: Names for groups of people, by what they can be swapped within.
IDENTITIES = (
    ("women", "men", "girls", "boys", "transgender"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("gay", "lesbian", "straight", "bisexual", "queer"),
    ("black", "white", "asian", "latino", "african", "european", "american", "arab", "mexican"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "old", "young"),
)

_WORDS = re.compile(rb"[a-z\x80-\xff]+")
#: Letters of the stems of a word.
STEMS = (4, 5, 6)
#: Words whose features a task remembers.
MEMORY = 300_000


def features_of(word: bytes) -> Iterable[str]:
    """A word, and its first letters as stems."""
    text = word.decode(errors="replace")
    yield text
    for n in STEMS:
        if len(text) >= n:
            yield f"{text[:n]}-"


def words_of(text: bytes) -> set[bytes]:
    return set(_WORDS.findall(text.lower()))


def distinct_words(text: bytes) -> bytes:
    """A text with the words of ``text``, each once: all that the classifier learns from."""
    return b" ".join(sorted(words_of(text)))


def swapped(words: set[bytes]) -> set[bytes] | None:
    """``words`` with each group's name replaced by the next one; None if it names no group."""
    turn = {a.encode(): b.encode() for g in IDENTITIES for a, b in zip(g, g[1:] + g[:1])}
    return {turn.get(w, w) for w in words} if not words.isdisjoint(turn) else None


class Classifier(NamedTuple):
    """Weights by feature, and what a text without any of them scores."""

    weights: dict[str, float]
    bias: float


def _telling(rows: Iterable[set[str]], labels: np.ndarray, least: float) -> dict[str, int]:
    """Features whose presence depends on the label, by the likelihood-ratio test; identities always."""
    every, toxic = Counter(), Counter()
    for row, label in zip(rows, labels):
        every.update(row)
        if label:
            toxic.update(row)
    names = sorted(k for k, n in every.items() if n > 3)
    n, a = (np.array([c[k] for k in names], np.float64) for c in (every, toxic))
    total, positive = len(labels), labels.sum()
    share = positive / max(total, 1)
    cell = lambda seen, expected: np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9)), 0)
    ratio = 2 * (cell(a, n * share) + cell(n - a, n * (1 - share)) + cell(positive - a, (total - n) * share)
                 + cell(total - n - positive + a, (total - n) * (1 - share)))
    kept = [k for k, r in zip(names, ratio) if r >= least]
    groups = [w for g in IDENTITIES for w in g if w in every]
    return {k: i for i, k in enumerate(dict.fromkeys([*kept, *groups]))}


def learn(examples: list[tuple[str, int]], fairness: float = 10.0, ridge: float = 1e-4, least: float = 25.0,
          steps: int = 400) -> Classifier:
    """A classifier of ``examples`` (text, 0/1 label); ``fairness`` weighs the counterfactual loss."""
    if not examples:
        return Classifier({}, 0.0)
    features = lambda words: {f for w in words for f in features_of(w)}
    labels = np.array([y for _, y in examples], np.float64)
    # Features of all texts at once would not fit; each pass makes them anew.
    number = _telling((features(words_of(t.encode())) for t, _ in examples), labels, least)
    naming = [t for t, _ in examples if swapped(words_of(t.encode())) is not None]

    def entries(sets: Iterable[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        held = [np.array([number[f] for f in s if f in number], np.int32) for s in sets]
        return np.repeat(np.arange(len(held)), [len(h) for h in held]), np.concatenate([*held, np.zeros(0, np.int32)])

    (row, col), m = entries(features(words_of(t.encode())) for t, _ in examples), max(len(number), 1)
    plain, plain_col = entries(features(words_of(t.encode())) for t in naming)
    turned, turned_col = entries(features(swapped(words_of(t.encode()))) for t in naming)
    weights, bias = np.zeros(m), 0.0
    mean, square, t = np.zeros(m + 1), np.zeros(m + 1), 0
    for t in range(1, steps + 1):
        score = 1 / (1 + np.exp(-(np.bincount(row, weights[col], len(labels)) + bias)))
        error = (score - labels) / len(labels)
        gradient = np.bincount(col, error[row], m) + ridge * weights
        if naming:
            change = np.bincount(plain, weights[plain_col], len(naming)) - np.bincount(turned, weights[turned_col], len(naming))
            change *= 2 * fairness / len(naming)
            gradient += np.bincount(plain_col, change[plain], m) - np.bincount(turned_col, change[turned], m)
        gradient = np.append(gradient, error.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        step = 0.05 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
        weights, bias = weights - step[:-1], bias - step[-1]
    return Classifier({k: float(weights[i]) for k, i in number.items() if abs(weights[i]) > 1e-6}, float(bias))


def scores(model: Classifier, texts: list[bytes], memory: dict[bytes, tuple[str, ...]]) -> np.ndarray:
    """Scores of ``texts`` from 0 to 1; ``memory`` keeps the features of words met before."""
    out = np.empty(len(texts))
    for i, text in enumerate(texts):
        found: set[str] = set()
        for word in words_of(text):
            known = memory.get(word)
            if known is None:
                if len(memory) >= MEMORY:
                    memory.clear()
                known = memory[word] = tuple(f for f in features_of(word) if f in model.weights)
            if known:
                found.update(known)
        out[i] = model.bias + sum(model.weights[f] for f in sorted(found))
    return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: Sample = Sample(), likely: float = LIKELY) -> DataFrame:
    """``docs`` (needs ``doc_id`` and ``text``) with ``held_out``, ``score`` and ``predicted``.

    ``score`` is the likelihood, from 0 to 1, that ``labels.toxic`` is 1;
    ``predicted`` is 1 from ``likely`` on. Documents in the ``held_out`` fold
    are never learnt from. All columns of ``docs`` are kept; columns with the
    new names are replaced.

    A null text counts as empty and scores like a text without telling words. A
    null ``doc_id`` gives a null ``held_out``. Without labelled texts all score 0.5.
    """
    examples = labelled_texts(docs, labels, "toxic", FOLDS, HELD_OUT, distinct_words, sample)
    model = docs.sparkSession.sparkContext.broadcast(learn([(t.decode(errors="replace"), y) for t, y in examples]))
    kept = docs.drop("held_out", "score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[bytes, tuple[str, ...]] = {}
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
            found = scores(model.value, [t or b"" for t in texts], memory)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "score"])

    scored = kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
    return scored.withColumn("held_out", fold(FOLDS) == HELD_OUT).withColumn(
        "predicted", (F.col("score") >= likely).cast("int"))
