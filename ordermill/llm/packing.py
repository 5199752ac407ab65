"""Documents packed into training sequences by cutting-stock column generation.

Documents longer than a sequence are cut into whole sequences and a rest. Short
pieces of equal length are bundled, so that rounding costs them nothing. The
lengths of pieces and bundles, rounded up to steps of ``STEP`` tokens, form a
histogram of fixed size. How to fill sequences from it is the cutting-stock problem: a linear
program over patterns (how many pieces of each length share a sequence), whose
patterns are generated as needed. The program's prices go to a knapsack problem
solved by dynamic programming; a pattern worth more than the sequence it costs
joins the program, until none is. The solution is rounded down; the few pieces
left over go where the longest that fits comes first.

Only the histogram reaches the driver. Pieces are numbered within their length
by distributed counting, and a piece's number tells its sequence.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ordermill.llm.tables import numbered, stored

SEQUENCE = 4096
#: Piece lengths are planned in steps of so many tokens.
STEP = 16
#: Pieces up to this length are planned in bundles.
SHORT = 512
#: Planning ends this close to the fewest sequences that the program allows.
CLOSE = 0.001
#: Bytes of text whose words are looked up together.
TOGETHER = 8 << 20
#: Bytes of words and ids that a task remembers.
MEMORY = 48 << 20

#: Latin letters, then ASCII punctuation; either may be missing.
_PLAIN = r"^(?P<stem>[a-zA-ZÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-/:-@\[-`{-~]*)$"


def _ids(ids: list[int]) -> bytes:
    """``ids`` as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Runs(NamedTuple):
    """Runs of token ids, one after another: run ``i`` is ``ids[ends[i - 1]:ends[i]]``."""

    ids: np.ndarray
    ends: np.ndarray

    def take(self, which: np.ndarray) -> Runs:
        """The runs numbered ``which``, in that order."""
        sizes = np.diff(self.ends, prepend=0)[which]
        ends = np.cumsum(sizes)
        return Runs(self.ids[np.repeat(self.ends[which] - ends, sizes) + np.arange(sizes.sum())], ends)


def _lists(words: pa.Array, size: int = 5000) -> Iterator[list[str]]:
    """``words`` in lists of ``size``."""
    for at in range(0, len(words), size):
        yield [w.decode(errors="replace") for w in words[at:at + size].cast(pa.binary()).to_pylist()]


class WordTokenizer:
    """Token ids of whole texts for a byte-level vocabulary that never joins words across white space.

    Each different word of many texts is looked up once. Words of plain letters
    are tokenized apart from the punctuation after them, in lower case, and skip
    the tokenizer's general normalization, which would change nothing else. What
    was tokenized is remembered. Results equal ``encode`` of the whole text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.space, = self.plain.encode(" ", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        """Start with no words known."""
        self.known = pa.array([], pa.string())
        self.runs = Runs(np.zeros(0, "<u4"), np.zeros(0, np.int64))

    def _learn(self, new: pa.Array) -> None:
        plain = pc.match_substring_regex(new, _PLAIN)
        words = pa.concat_arrays([new.filter(plain), new.filter(pc.invert(plain))])
        ids, sizes = [self.runs.ids], [np.diff(self.runs.ends, prepend=0)]
        for some in _lists(new.filter(plain)):  # many words a text, told apart by the spaces' ids
            texts = [" ".join(some[at:at + 50]) for at in range(0, len(some), 50)]
            found = self.plain.encode_batch_fast(texts, add_special_tokens=False)
            flat = np.fromiter(chain.from_iterable([*e.ids, self.space] for e in found), "<u4")
            ids.append(flat[flat != self.space])
            sizes.append(np.diff(np.flatnonzero(flat == self.space), prepend=-1) - 1)
        for some in _lists(new.filter(pc.invert(plain))):
            found = [e.ids for e in self.full.encode_batch_fast(some, add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), "<u4"))
            sizes.append(np.fromiter(map(len, found), np.int64))
        self.known = pa.concat_arrays([self.known, words])
        self.runs = Runs(np.concatenate(ids), np.cumsum(np.concatenate(sizes)))

    def _runs_of(self, words: pa.Array) -> Runs:
        """The ids of each of ``words``."""
        split = pc.extract_regex(words, _PLAIN)
        stems = pc.coalesce(pc.utf8_lower(pc.struct_field(split, "stem")), words)
        parts = pa.concat_arrays([stems, pc.struct_field(split, "marks").fill_null("")])
        if self.known.nbytes + self.runs.ids.nbytes + self.runs.ends.nbytes > MEMORY:
            self.forget()
        self._learn(parts.filter(pc.invert(pc.is_in(parts, value_set=self.known))).unique())
        which = pc.index_in(parts, value_set=self.known).to_numpy()
        both = self.runs.take(which.reshape(2, -1).T.ravel())
        return Runs(both.ids, both.ends[1::2])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each of ``texts``; a null has none."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // TOGETHER)) + 1
        for at, end in pairwise([0, *cuts.tolist(), len(texts)]):
            split = pc.ascii_split_whitespace(texts[at:end].cast(pa.string()).fill_null(""))
            words = split.flatten().dictionary_encode()
            runs = self._runs_of(words.dictionary).take(words.indices.to_numpy())
            ends = np.r_[0, runs.ends][np.cumsum(np.r_[0, pc.list_value_length(split).to_numpy()])]
            for first, last in pairwise(ends.tolist()):
                yield runs.ids[first:last].tobytes()


_PIECE = [StructField(n, LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens")]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, sequence: int = SEQUENCE, ids: bool = False) -> DataFrame:
    """Pieces of at most ``sequence`` tokens of every document in ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is a vocabulary file for ``tokenizers``. ``end_id`` follows
    each document's ids, so a null or empty text is one token. Columns:
    ``doc_id``, ``start`` and ``length`` in the document's ids, ``ids_crc32`` of
    the piece's little-endian 32-bit ids, ``doc_tokens``; with ``ids`` also
    those bytes.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    fields = [rows.schema["doc_id"], *_PIECE, *([StructField("ids", BinaryType())] if ids else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordTokenizer(tokenizer), _ids([end_id])  # goes with the task, and its memory too
        for batch in batches:
            which, out = [], []
            for i, data in enumerate(words.encode(batch.column(1))):
                data += end
                for at in range(0, len(data), 4 * sequence):
                    piece = data[at:at + 4 * sequence]
                    which.append(i)
                    out.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(data) // 4, *([piece] if ids else [])))
            columns = [pa.array(c) for c in zip(*out)] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which)), *columns], [f.name for f in fields])

    return rows.mapInArrow(cut, StructType(fields))


def best_pattern(prices: np.ndarray, room: int, most: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """The dearest multiset of lengths 1..n that fits ``room``, with at most ``most`` of each; its price and counts."""
    n = len(prices)
    if most is None:
        value, choice = np.zeros(room + 1), np.zeros(room + 1, np.int64)
        for c in range(1, room + 1):
            k = min(c, n)
            gains = prices[:k] + value[c - 1::-1][:k]
            best = int(gains.argmax())
            value[c], choice[c] = max((gains[best], best + 1), (value[c - 1], 0))
        counts, c = np.zeros(n, np.int64), room
        while c > 0:
            if choice[c]:
                counts[choice[c] - 1] += 1
            c -= max(1, choice[c])
        return float(value[room]), counts
    counts = np.zeros(n, np.int64)
    # With lengths as prices the longest piece that fits, then the next, fills well.
    for i in np.argsort(-prices, kind="stable"):
        take = min(int(most[i]), room // (i + 1))
        counts[i] += take
        room -= take * (i + 1)
    return float(prices @ counts), counts


class Plan(NamedTuple):
    """``counts[p, i]``: pieces of length class ``i`` in pattern ``p``; ``times[p]``: its sequences."""

    counts: np.ndarray
    times: np.ndarray


def plan_patterns(need: np.ndarray, room: int, most_rounds: int = 5000) -> Plan:
    """Patterns that hold ``need[i]`` pieces of length ``i + 1`` in sequences of length ``room``."""
    classes = np.flatnonzero(need)
    if not len(classes):
        return Plan(np.zeros((0, len(need)), np.int64), np.zeros(0, np.int64))
    lengths, demand = classes + 1, need[classes].astype(np.float64)
    # Revised simplex: the basis starts with one pattern per length.
    basis = np.diag(room // lengths).astype(np.float64)
    inverse = np.linalg.inv(basis)
    amount = inverse @ demand
    for turn in range(most_rounds):
        prices = np.zeros(len(need))
        prices[classes] = inverse.sum(0)
        value, pattern = best_pattern(prices, room)
        if value <= 1 + CLOSE:  # no plan can use fewer sequences by more than this share
            break
        column = pattern[classes].astype(np.float64)
        enter = np.einsum("ij,j->i", inverse, column)  # too small a product to be shared among threads
        able = enter > 1e-9
        if not able.any():
            break
        ratio = np.where(able, amount / np.where(able, enter, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = column
        amount -= enter * ratio[out]
        amount[out] = ratio[out]
        row = inverse[out] / enter[out]
        inverse -= np.outer(enter, row)
        inverse[out] = row
        if turn % 100 == 99:  # rounding errors do not pile up
            inverse = np.linalg.inv(basis)
            amount = inverse @ demand
    counts = np.zeros((len(classes), len(need)), np.int64)
    counts[:, classes] = np.rint(basis.T).astype(np.int64)
    times = np.floor(np.maximum(amount, 0) + 1e-6).astype(np.int64)
    # A pattern may promise more than there is, by a rounding error: it is then used less.
    while (over := times @ counts - need).max() > 0:
        times[np.argmax((counts[:, over.argmax()] > 0) & (times > 0))] -= 1
    rest, more, once = need - times @ counts, [], []
    while rest.any():
        _, pattern = best_pattern(np.arange(1.0, len(need) + 1), room, rest)
        uses = int((rest[pattern > 0] // pattern[pattern > 0]).min())
        more.append(pattern)
        once.append(uses)
        rest = rest - uses * pattern
    return Plan(np.vstack([counts, *more]), np.r_[times, np.array(once, np.int64)])


def _slots(plan: Plan) -> list[tuple[int, int, int, int, int]]:
    """(length class, first number, end, pieces a sequence, first sequence): who goes where. Classes from 1."""
    firsts = np.cumsum(np.r_[0, plan.times])
    out, used = [], np.zeros(plan.counts.shape[1], np.int64)
    for counts, times, first in zip(plan.counts, plan.times, firsts):
        for i in np.flatnonzero(counts) if times else ():
            end = used[i] + counts[i] * times
            out.append((int(i) + 1, int(used[i]), int(end), int(counts[i]), int(first)))
            used[i] = end
    return out


def bundle_size(length: int, sequence: int, step: int) -> int:
    """How many pieces of ``length`` are planned as one: the fewest that waste next to nothing when they fill sequences."""
    if length > SHORT:
        return 1
    room = sequence // step
    sizes = np.arange(1, sequence // length + 1)
    steps = -(-sizes * length // step)
    used = np.where(steps > room, 0, room // np.minimum(steps, room) * sizes * length)
    return int(sizes[np.argmax(used >= used.max() - 0.002 * sequence)])


class Units(NamedTuple):
    """Where the pieces of each length go: ``size`` a bundle, ``full`` bundles and a smaller one with the rest.

    Bundles count by their length class, from 1: ``kind`` and ``first`` are class
    and first number of the full ones, ``rest_kind`` and ``rest`` those of the other.
    """

    size: np.ndarray
    full: np.ndarray
    kind: np.ndarray
    first: np.ndarray
    rest_kind: np.ndarray
    rest: np.ndarray


def plan_units(counts: dict[int, int], sequence: int, step: int) -> tuple[Units, np.ndarray]:
    """The bundles for ``counts`` pieces of each length, and how many there are of each length class."""
    units = Units(*np.zeros((6, sequence + 1), np.int64))
    units.size[:] = 1
    need = np.zeros(-(-sequence // step), np.int64)
    for length, count in sorted(counts.items()):
        size = bundle_size(length, sequence, step)
        full, rest = divmod(count, size)
        units.size[length], units.full[length] = size, full
        for pieces, many, kind, first in ((size, full, units.kind, units.first), (rest, min(rest, 1), units.rest_kind, units.rest)):
            if many:
                kind[length] = -(-pieces * length // step)
                first[length] = need[kind[length] - 1]
                need[kind[length] - 1] += many
    return units, need


def pack(pieces: DataFrame, sequence: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``start`` and ``length``) with a ``sequence_id`` and their ``offset`` in it.

    Sequences are numbered from 0 without gaps and hold at most ``sequence``
    tokens, offsets leave none out. Ties between equally long pieces are broken
    by document and start, then arbitrarily. An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    units, need = plan_units(counts, sequence, step)
    by_kind: dict[int, list] = {}
    for i, *slot in _slots(plan_patterns(need, len(need))):
        by_kind.setdefault(i, []).append(slot)
    if not by_kind:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).where("false")
    slots = {i: np.array(s, np.int64).T for i, s in by_kind.items()}
    ranked = numbered(pieces, "length", ["doc_id", "start"], "_rank")

    @F.pandas_udf("long")
    def sequence_of(lengths, ranks):
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        bundle = ranks // units.size[lengths]
        whole = bundle < units.full[lengths]
        kinds = np.where(whole, units.kind[lengths], units.rest_kind[lengths])
        numbers = np.where(whole, units.first[lengths] + bundle, units.rest[lengths])
        out = np.empty(len(ranks), np.int64)
        for i in np.unique(kinds):
            here = kinds == i
            lo, _, each, first = slots[int(i)]
            at = np.searchsorted(lo, numbers[here], "right") - 1
            out[here] = first[at] + (numbers[here] - lo[at]) // each[at]
        return pa.array(out).to_pandas()

    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank")
    before = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranked.withColumn("sequence_id", sequence_of("length", "_rank"))
        .withColumn("offset", F.coalesce(before, F.lit(0)))
        .drop("_rank")
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, sequence: int = SEQUENCE, ids: bool = False) -> DataFrame:
    """Every token of ``docs`` in a sequence: see ``token_pieces`` and ``pack``.

    Texts are tokenized once; the pieces are kept in the shared work folder, and
    ids join their places at the end, so that they are shuffled once. Repeated
    rows are packed each; columns other than ``doc_id`` and ``text`` are neither
    read nor kept.
    """
    cut = token_pieces(docs, tokenizer, end_id, sequence, ids).withColumn("_piece", F.monotonically_increasing_id())
    pieces = stored(docs.sparkSession, cut, "packing")
    packed = pack(pieces.drop("ids"), sequence)
    if ids:
        packed = packed.join(pieces.select("_piece", "ids"), "_piece")
    return packed.drop("_piece")
