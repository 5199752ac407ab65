"""Spelling variants in a vocabulary: words that one letter more, less or other turns into each other.

The vocabulary is kept in bit slices: for each position and letter a set of bits,
one for each word that has the letter there. A word is compared with all others at
once by going through its letters. Two sets are carried along: words equal so far,
and words with one error so far. Each letter updates both with a few bit operations
on the slice at its own position, and on the next one for words with a letter more.

Each task has a part of the vocabulary. Words that are near each other have either
their first half or their last half in common, so every word goes to the parts that
hold such halves, and no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ordermill.llm.tables import LOWER, UPPER, stored

#: Rows of a part. Half of them are in its bit slices.
PART = 20_000
#: Bytes that the slices of some words, or the sets of some compared words, may take.
SLICES, SETS = 32_000_000, 1_000_000


def count_words(docs: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word`` and ``n``: how often the ``text`` rows of ``docs`` have it.

    Words are runs of Latin letters up to U+00FF, A-Z lower-cased. Those of fewer
    than ``shortest`` letters or ``rarest`` places are left out.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


def _letters(words: list[str]) -> np.ndarray:
    """The code points of equally long words, a row for each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def near_words(words: list[str], others: list[str]) -> Iterator[tuple[int, int]]:
    """Places in ``words`` and ``others`` of all pairs with exactly one error.

    ``others`` are as long as ``words`` (one letter differs) or one letter
    shorter (one is missing); each list has words of one length.
    """
    length, short = len(words[0]), len(words[0]) > len(others[0])
    alphabet = np.unique(_letters(words))
    asked = _letters(others)
    asked = np.where(np.isin(asked, alphabet), np.searchsorted(alphabet, asked), len(alphabet))
    block = max(1, SLICES // (8 * length * (len(alphabet) + 1))) * 64
    for start in range(0, len(words), block):
        letters = _letters(words[start:start + block])
        width = -(-len(letters) // 64)
        bits = np.zeros((length, len(alphabet) + 1, width * 8), np.uint8)
        for at in range(length):
            packed = np.packbits(letters[:, at] == alphabet[:, None], axis=1)
            bits[at, :-1, :packed.shape[1]] = packed
        slices = bits.view(np.uint64)
        everyone = np.zeros(width * 8, np.uint8)
        full = np.packbits(np.ones(len(letters), bool))
        everyone[:len(full)] = full
        together = max(1, SETS // (8 * width))
        for first in range(0, len(asked), together):
            codes = asked[first:first + together]
            equal = np.tile(everyone.view(np.uint64), (len(codes), 1))
            one = np.zeros_like(equal)
            for at in range(codes.shape[1]):
                same = slices[at, codes[:, at]]
                one = (one | equal) & slices[at + 1, codes[:, at]] if short else (one & same) | (equal & ~same)
                equal &= same
            found = (one | equal if short else one).view(np.uint8)
            row, byte = np.nonzero(found)
            hit, bit = np.nonzero(np.unpackbits(found[row, byte][:, None], axis=1))
            yield from zip((start + 8 * byte[hit] + bit).tolist(), (first + row[hit]).tolist())


def _halves(length: F.Column) -> tuple[F.Column, F.Column]:
    """Letters in the first and the last half of words for comparisons with words of ``length``; one letter is in neither."""
    first = F.floor((length - 1) / 2).cast("int")
    return first, length - 1 - first


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of near words, both ways round: ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` has distinct ``word`` with ``n``; each has two letters at least.
    """
    parts = max(1, -(-4 * words.count() // PART))
    size = F.length("word")
    places = []
    for length in (size, size + 1):
        first, last = _halves(length)
        places += [F.struct(length.alias("length"), F.lit(True).alias("head"), F.substring("word", F.lit(1), first).alias("half")),
                   F.struct(length.alias("length"), F.lit(False).alias("head"), F.substring("word", size - last + 1, last).alias("half"))]
    dealt = words.select("word", "n", F.explode(F.array(*places)).alias("at")).select(
        "word", "n", "at.length", "at.head", F.pmod(F.xxhash64("at"), F.lit(parts)).alias("part"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (length, head), rows in part.groupby(["length", "head"], sort=False):
            full = rows["word"].str.len() == length
            words, counts = rows["word"][full].tolist(), rows["n"][full].tolist()
            half = (length - 1) // 2
            for others, shorter in ((rows[full], False), (rows[~full], True)):
                if not words or others.empty:
                    continue
                names, ns = others["word"].tolist(), others["n"].tolist()
                for a, b in near_words(words, names):
                    # With both halves in common a pair meets twice; it counts where its first halves meet.
                    if (words[a][:half] == names[b][:half]) == head:
                        out.append((names[b], ns[b], words[a], counts[a]))
                        if shorter:
                            out.append((words[a], counts[a], names[b], ns[b]))
        return pd.DataFrame(out, columns=["word", "n", "near", "near_n"])

    return dealt.groupBy("part").applyInPandas(compare, "word string, n long, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its ``form`` and that word's own forms lead to.

    ``forms`` has a row for each word with a form and must not lead in circles.
    Every round doubles the distance covered.
    """
    spark = forms.sparkSession
    roots = stored(spark, forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(spark, roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, shortest: int = 5, rarest: int = 3, times: int = 2) -> DataFrame:
    """The words of ``docs`` (``text``) with the spelling that each is probably a variant of.

    Returns ``word`` and ``n`` as ``count_words`` does; ``form``, its near word
    with most places (ties: the smallest by code points) if that has at least
    ``times`` as many as the word itself, else null; ``form_n``, its places;
    ``root``, where following forms ends, the word itself if it has none; and
    ``n_near``, the number of near words. All words with one root are a group.

    Null and empty texts have no words; repeated rows count each; other columns
    are not read. Without words the result is empty.
    """
    spark = docs.sparkSession
    words = stored(spark, count_words(docs, shortest, rarest), "spelling-words")
    near = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    fits = -F.col("best.rank") >= times * F.col("n")
    known = stored(spark, words.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    roots = follow(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
