"""Byte-level BPE: texts to token ids and back, with guessed tokens that are then verified.

BPE builds tokens by merging neighbours, the earliest learnt merge first. That is
slow to replay for every word, and mostly needless:

1. Speculate: a word is cut greedily into the longest tokens of the vocabulary.
2. Verify: BPE gives exactly these tokens if no merge would ever have crossed a
   border between two of them. One vectorised check tests all neighbouring pairs
   of many words at once.
3. Words that fail have their merges replayed.

Results equal those of the ``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: How texts fall into words: contractions, then letters, digits or other signs with one space before, then white space.
WORDS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Words that a task remembers, and the characters that one of them may have.
MEMORY, LONG = 200_000, 64


def byte_signs() -> dict[str, int]:
    """The byte that each sign of a vocabulary file stands for: printable Latin-1 is itself, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _token_bytes(data: dict) -> list[bytes]:
    """The bytes of each token of a vocabulary file, by id."""
    signs, named = byte_signs(), {t["id"]: t["content"].encode() for t in data["added_tokens"]}
    named |= {i: bytes(map(signs.__getitem__, token)) for token, i in data["model"]["vocab"].items() if i not in named}
    return [named.get(i, b"") for i in range(max(named) + 1)]


@lru_cache(maxsize=1)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token in ``path``, by id: all that decoding needs."""
    with open(path, encoding="utf-8") as file:
        return _token_bytes(json.load(file))


def text_of(ids: list[int], table: list[bytes]) -> str:
    """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(table.__getitem__, ids)).decode(errors="replace")


class Vocabulary:
    """The tokens of a vocabulary file, a byte-level BPE model for ``tokenizers``, and how they were merged."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.bytes = _token_bytes(data)
        size = len(self.bytes)
        self.single = [ids[sign] for sign, _ in sorted(byte_signs().items(), key=lambda s: s[1])]

        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        left, right, whole = (np.array(c, np.int64) for c in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs)))
        #: When each token was learnt, -1 for single bytes, and its two parts.
        self.born, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        times = np.arange(len(whole))
        self.born[whole], self.left[whole], self.right[whole] = times, left, right
        if len(np.unique(whole)) < len(whole) or (np.maximum(self.born[left], self.born[right]) >= times).any():
            raise ValueError(f"{path}: tokens must be merged in one way, after their parts")
        self.merges = {pair: time for time, pair in enumerate(zip(left.tolist(), right.tolist()))}
        self.made = whole.tolist()
        keys = left * size + right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

        # A token may be proposed if its own bytes lead to it.
        sound = np.ones(size, bool)
        sound[whole] = self.stay_apart(left, right, times)
        while (found := sound & sound[self.left] & sound[self.right] | (self.born < 0)).sum() < sound.sum():
            sound = found
        self.ids = {self.bytes[i]: i for i in ids.values() if sound[i]}
        self.longest = max(map(len, self.ids))

    def _merged_at(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When the merge of each pair was learnt; a time after all others if never."""
        keys = a * len(self.bytes) + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], len(self._keys))

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the border between the neighbours ``a[i]`` and ``b[i]``, before ``until[i]`` if given.

        Goes back in time: the later born of the tokens at the border is split
        into its parts, and what lay at the border before that could have
        merged only until then. Of equal merges, the one further left came first.
        """
        apart, live = np.ones(len(a), bool), np.arange(len(a))
        until = np.full(len(a), len(self._keys)) if until is None else until
        while len(live):
            crossed = self._merged_at(a, b) < until
            apart[live[crossed]] = False
            more = ~crossed & ((self.born[a] >= 0) | (self.born[b] >= 0))
            live, a, b = live[more], a[more], b[more]
            of_b = self.born[b] >= self.born[a]
            until = np.where(of_b, self.born[b] + 1, self.born[a])
            a, b = np.where(of_b, a, self.right[a]), np.where(of_b, self.left[b], b)
        return apart

    def propose(self, word: bytes) -> list[int]:
        """``word`` cut into the longest tokens, from the left."""
        ids, size = self.ids, len(word)
        if word in ids:
            return [ids[word]]
        out, at = [], 0
        while at < size:
            end = min(size, at + self.longest)
            while (found := ids.get(word[at:end])) is None:
                end -= 1
            out.append(found)
            at = end
        return out

    def replay(self, word: bytes) -> list[int]:
        """The ids of ``word`` by its merges, one after the other."""
        if len(word) > LONG:
            return self._replay_long(word)
        never, when = len(self.made), self.merges.get
        ids = [self.single[b] for b in word]
        times = [when(pair, never) for pair in zip(ids, ids[1:])]
        while times and (time := min(times)) < never:
            i = times.index(time)
            ids[i:i + 2] = [self.made[time]]
            del times[i]
            if i:
                times[i - 1] = when((ids[i - 1], ids[i]), never)
            if i < len(times):
                times[i] = when((ids[i], ids[i + 1]), never)
        return ids

    def _replay_long(self, word: bytes) -> list[int]:
        """``replay`` with a queue of merges, so that the time grows little faster than the word."""
        ids, n = [self.single[b] for b in word], len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ready = [(time, i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (time := self.merges.get(pair)) is not None]
        heapify(ready)
        while ready:
            time, i, pair = heappop(ready)
            j = after[i]
            if j == n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.made[time], -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (time := self.merges.get(pair := (ids[k], ids[after[k]]))) is not None:
                    heappush(ready, (time, k, pair))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word: proposed, verified together and replayed where they fail."""
        data = [w.encode() for w in words]
        out = [self.propose(w) for w in data]
        flat = np.fromiter(chain.from_iterable(out), np.int64)
        ends = np.cumsum(np.fromiter(map(len, out), np.int64, len(out)))
        inner = np.ones(len(flat), bool)
        inner[ends - 1] = False  # a word's last token has no neighbour
        first = np.flatnonzero(inner)
        failed = first[~self.stay_apart(flat[first], flat[first + 1])]
        for k in np.unique(np.searchsorted(ends, failed, "right")).tolist():
            out[k] = self.replay(data[k])
        return out

    def words(self, text: str) -> list[str]:
        """``text`` as words and special tokens."""
        if not self._special.search(text):
            return WORDS.findall(text)
        out, done = [], 0
        for m in self._special.finditer(text):
            out += [*WORDS.findall(text[done:m.start()]), m[0]]
            done = m.end()
        return out + WORDS.findall(text[done:])

    def encode(self, texts: list[str], known: dict[str, bytes], together: int = 200) -> Iterator[bytes]:
        """The ids of each text as native 32-bit numbers. ``known`` remembers words from one call to the next."""
        for at in range(0, len(texts), together):
            split = [self.words(t) for t in texts[at:at + together]]
            if len(known) > MEMORY:
                known.clear()
            known |= {s: pack("=i", i) for s, i in self.special.items()}
            new = list({w for text in split for w in text}.difference(known))
            found = {w: pack(f"={len(ids)}i", *ids) for w, ids in zip(new, self.encode_words(new))}
            known |= found
            for text in split:
                yield b"".join(map(known.__getitem__, text))
            for w in found:
                if len(w) > LONG:
                    del known[w]


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in ``path``, read once by a worker process."""
    return Vocabulary(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of the whole ``text`` of each row of ``docs``.

    ``path`` is a vocabulary file that every executor can open. Names of special
    tokens in a text become those tokens. A null or empty text has no ids.
    Repeated rows give repeated rows; other columns are neither read nor kept.
    """
    rows = docs.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, known = vocabulary(path), {}
        for batch in batches:
            found = list(tokens.encode([t or "" for t in batch.column(1).to_pylist()], known))
            ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return rows.mapInArrow(encode, StructType([rows.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``text``, the text of its column ``ids`` (null: null); special tokens appear by name.

    All columns are kept, but a ``text`` that was there is replaced.
    """
    rows = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(path)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [None if i is None else text_of(i.values.to_numpy().tolist(), table) for i in ids] if len(ids) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("text", StringType())]))
