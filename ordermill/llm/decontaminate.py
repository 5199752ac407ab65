"""Benchmark passages in documents, found with an FM-index over each training shard.

A shard is one batch of documents. Its words become one sequence of numbers;
the sequence's suffix array gives the Burrows-Wheeler transform, kept as a
wavelet matrix that answers "how often does symbol c stand before row i". All
benchmark windows are searched at once, last word first. The rows found are
walked back to sampled suffix positions, which tell the places; overlapping
places merge into the spans to remove.

Only words of the benchmark get a number. Any other word, and any run of
benchmark words shorter than the shortest window, can be part of no match and
becomes one separator, so that the index is built over what can match at all.

Shards are independent: nothing is shuffled, and a lost task repeats its batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField, StructType)

from ordermill.llm.tables import stored

WINDOW = 13
#: Benchmark text that a task holds at once; more is searched in several passes.
BLOCK_BYTES = 32 << 20
#: Every so many text positions the index stores one.
SAMPLING = 8

#: Bytes of a text to the bytes of its words: A-Z lower-cased, other ASCII but digits and a-z blanked.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


class Windows(NamedTuple):
    """Benchmark windows as rows of word numbers (from 1), padded with 0 in front."""

    numbers: dict[bytes, int]
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def windows_of(items: list[tuple[str, bytes | None]], size: int = WINDOW) -> Windows:
    """The distinct windows of (item id, text) pairs and, for each, the items that hold it."""
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        n = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for i in range(max(1, len(n) - size + 1) if n else 0):
            found.setdefault(tuple(n[i:i + size]), set()).add(item)
    rows = np.zeros((len(found), size), np.int32)
    for i, w in enumerate(found):
        rows[i, size - len(w):] = w
    return Windows(numbers, rows, np.array([len(w) for w in found], np.int64), [sorted(s) for s in found.values()])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in sorted order, by prefix doubling.

    Only suffixes that still tie are sorted again.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    first = np.r_[True, text[order][1:] != text[order][:-1]] if n else np.zeros(0, bool)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    step = 1
    while True:
        single = first & np.r_[first[1:], True]
        tied = np.flatnonzero(~single)
        if not len(tied):
            return order
        at = order[tied]
        after = np.where(at + step < n, rank[np.minimum(at + step, n - 1)] + 1, 0)
        new = np.lexsort((after, rank[at]))
        order[tied] = at[new]
        group, after = rank[at][new], after[new]
        starts = np.r_[True, (group[1:] != group[:-1]) | (after[1:] != after[:-1])]
        first[tied] = starts
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(starts, np.arange(len(tied)), 0))]
        step *= 2


class FmIndex:
    """Counts and places of number sequences in a text of numbers (0: separator)."""

    def __init__(self, text: np.ndarray, symbols: int):
        text = np.append(text, 0)  # a last separator; the smallest suffix starts there
        order = suffix_array(text)
        last = text[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        self.bits, self.zeros = [], []
        level = last
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            one = (level >> bit & 1).astype(bool)
            self.bits.append(np.r_[0, np.cumsum(one)].astype(np.int32))
            self.zeros.append(len(one) - int(self.bits[-1][-1]))
            level = np.r_[level[~one], level[one]]
        self.last = last
        # Starts of runs are kept too: no walk crosses a separator.
        kept = (order % SAMPLING == 0) | (last == 0)
        self.sampled, self.position = kept, np.where(kept, order, -1)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before ``row`` in the transform."""
        lo, hi = np.zeros_like(row), row
        for depth, (ones, zeros) in enumerate(zip(self.bits, self.zeros)):
            one = symbol >> (len(self.bits) - 1 - depth) & 1
            lo = np.where(one, zeros + ones[lo], lo - ones[lo])
            hi = np.where(one, zeros + ones[hi], hi - ones[hi])
        return hi - lo

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``lo`` to ``hi`` of the suffixes that start with each pattern (padded in front)."""
        lo, hi = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        live = np.arange(len(patterns))
        for back in range(1, patterns.shape[1] + 1):
            live = live[(hi[live] > lo[live]) & (lengths[live] >= back)]
            if not len(live):
                break
            c = patterns[live, -back].astype(np.int64)
            lo[live], hi[live] = (self.before[c] + self.rank(c, x[live]) for x in (lo, hi))
        return lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix ``rows``: steps back to a sampled one, counted."""
        rows, steps, found = rows.copy(), 0, np.full(len(rows), -1, np.int64)
        live = np.arange(len(rows))
        while len(live):
            hit = self.sampled[rows[live]]
            found[live[hit]] = self.position[rows[live[hit]]] + steps
            live = live[~hit]
            c = self.last[rows[live]].astype(np.int64)
            rows[live] = self.before[c] + self.rank(c, rows[live])
            steps += 1
        return found


def _runs(numbers: np.ndarray, least: int) -> np.ndarray:
    """Which elements lie in a run of at least ``least`` non-zero ones."""
    edge = np.flatnonzero(np.diff(np.r_[0, numbers != 0, 0]))
    starts, ends = edge[::2], edge[1::2]
    long = ends - starts >= least
    mark = np.zeros(len(numbers) + 1, np.int32)
    np.add.at(mark, starts[long], 1)
    np.add.at(mark, ends[long], -1)
    return np.cumsum(mark[:-1]) > 0


def search_shard(texts: list[bytes | None], windows: Windows) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """For each text: its word count, the merged spans (first word, end) and the items found."""
    get, counts, parts = windows.numbers.get, [], []
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        parts.append(np.fromiter((get(w, 0) for w in words), np.int32, len(words)))
        parts.append(np.zeros(1, np.int32))
    out: list = [(n, [], []) for n in counts]
    if not len(windows.rows) or not texts:
        return out
    numbers = np.concatenate(parts)
    place = np.flatnonzero(_runs(numbers, int(windows.lengths.min())))
    if not len(place):
        return out
    # One separator between runs; ``origin`` leads back from the index's text to the shard's.
    gap = np.r_[0, np.cumsum(np.diff(place) > 1)]
    text, origin = (np.zeros(len(place) + gap[-1], np.int64) for _ in range(2))
    text[np.arange(len(place)) + gap], origin[np.arange(len(place)) + gap] = numbers[place], place
    index = FmIndex(text, len(windows.numbers) + 1)
    lo, hi = index.search(windows.rows, windows.lengths)
    times = np.maximum(hi - lo, 0)
    which = np.repeat(np.arange(len(lo)), times)
    rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + lo[which]
    start = origin[index.locate(rows)]
    starts = np.cumsum([0, *(n + 1 for n in counts)])
    doc = np.searchsorted(starts, start, "right") - 1
    order = np.lexsort((start, doc))
    for d, at, w in zip(doc[order].tolist(), (start - starts[doc])[order].tolist(), which[order].tolist()):
        _, spans, items = out[d]
        end = at + int(windows.lengths[w])
        if spans and at <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((at, end))
        items.extend(windows.items[w])
    return [(n, spans, sorted(set(items))) for n, spans, items in out]


_SPAN = StructType([StructField("first_word", LongType()), StructField("end_word", LongType())])
FOUND = [
    StructField("n_words", LongType()), StructField("spans", ArrayType(_SPAN)),
    StructField("items", ArrayType(StringType())), StructField("n_hit", LongType()),
    StructField("n_items", LongType()), StructField("items_sha256", StringType()),
    StructField("contaminated", BooleanType()),
]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes | None]]]:
    """Benchmark items in blocks that a task can hold; at least one, maybe empty, block."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    n = size // BLOCK_BYTES + 1
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    for i in range(n):
        part = rows.where(F.pmod(F.xxhash64("item"), F.lit(n)) == i).where("item is not null")
        yield [(r["item"], None if r["text"] is None else bytes(r["text"])) for r in part.collect()]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (needs ``text``) with what it shares with ``benchmark`` (``item_id``, ``text``).

    Each row of ``docs`` keeps its columns and gains ``n_words``; ``spans``, the
    merged places of benchmark windows (first word, word after the last);
    ``items``, the ids of the items found; ``n_hit``, the words in spans;
    ``n_items``; ``items_sha256`` of the ids, sorted and comma-joined; and
    ``contaminated``: some word is hit, and at least one in twenty. Columns of
    ``docs`` with these names are replaced.

    A window is ``window`` consecutive words of an item, or all of a shorter
    one. Null or empty texts have no words and are clean; items without words or
    id match nothing. Repeated rows, and items that share a window, all count.
    """
    names = [f.name for f in FOUND]
    kept = docs.drop(*names)
    first = True
    for items in _blocks(benchmark):
        windows = docs.sparkSession.sparkContext.broadcast(windows_of(items, window))
        source = kept if first else stored(docs.sparkSession, found, "decontaminate")
        fields = [f for f in source.schema.fields if f.name not in names]

        def search(batches: Iterator[pa.RecordBatch], windows=windows, fields=fields) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
                rows = search_shard(texts, windows.value)
                if "spans" in batch.schema.names:  # of earlier blocks
                    old_spans, old_items = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("spans", "items"))
                    rows = [(n, _merge([*((s["first_word"], s["end_word"]) for s in a), *spans]), sorted({*b, *items}))
                            for (n, spans, items), a, b in zip(rows, old_spans, old_items)]
                n_words, n_hit = [r[0] for r in rows], [sum(b - a for a, b in r[1]) for r in rows]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(batch.schema.get_field_index(f.name)) for f in fields),
                    pa.array(n_words, pa.int64()),
                    pa.array([[{"first_word": a, "end_word": b} for a, b in r[1]] for r in rows],
                             pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())]))),
                    pa.array([r[2] for r in rows], pa.list_(pa.string())),
                    pa.array(n_hit, pa.int64()),
                    pa.array([len(r[2]) for r in rows], pa.int64()),
                    pa.array([hashlib.sha256(",".join(r[2]).encode()).hexdigest() for r in rows]),
                    pa.array([h > 0 and 20 * h >= n for h, n in zip(n_hit, n_words)], pa.bool_()),
                ], [*(f.name for f in fields), *names])

        found = source.mapInArrow(search, StructType([*fields, *FOUND]))
        first = False
    return found
