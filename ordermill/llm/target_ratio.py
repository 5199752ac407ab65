"""Quality rules: does a text read more like trusted text than like the raw corpus?

Word and symbol n-grams (single tokens and pairs) are hashed into buckets. Two
multinomials over the buckets are estimated, one from trusted documents and one
from the whole corpus. A document's score is the mean, over its n-grams, of the
log-ratio of the two; a fixed threshold decides on every document. Plain counts
of the text (words, symbols, repeated lines and passages) reject it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ordermill.llm.tables import modest, stored

BUCKETS = 1 << 16
#: Share of an n-gram's usual frequency that trusted text is always granted.
LEAST_SHARE = 0.01
#: Mean log-ratio below which a text reads unlike the trusted documents.
LEAST_RATIO = -0.25

WORD = r"[^\x20\x09-\x0D]+"


def _grams(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``bucket`` of every n-gram; a text without any gives one null bucket."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"), F.lit(0))
    placed = docs.select(*keys, tokens.alias("_tokens")).select(
        *keys, "_tokens", F.posexplode_outer("_tokens").alias("_at", "_token"))
    pair = F.xxhash64("_token", F.get("_tokens", F.col("_at") + 1))
    both = F.array(F.pmod(F.xxhash64("_token"), F.lit(BUCKETS)), F.pmod(pair, F.lit(BUCKETS)))
    return placed.select(*keys, "_token", F.explode(both).alias("_b")).select(
        *keys, F.when(F.col("_token").isNotNull(), F.col("_b")).alias("bucket"))


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket`` and ``weight``: log of its share in trusted over its share in all documents.

    ``trusted`` holds the ``doc_id`` of the trusted documents. Counts cover all
    documents. What trusted documents would hold of a bucket by their size is
    compared with what they do hold, both raised by 1 and by ``LEAST_SHARE`` of
    the former, so that rare n-grams weigh little and none decides alone.
    """
    ids = trusted.select(F.col("doc_id").alias("_trusted")).where("_trusted is not null").distinct()
    flagged = docs.select("doc_id", "text").join(modest(ids), F.col("doc_id") == F.col("_trusted"), "left")
    counts = (
        _grams(flagged.withColumn("_good", F.col("_trusted").isNotNull()), ["_good"])
        .where("bucket is not null")
        .groupBy("bucket").agg(F.count("*").alias("n"), F.count(F.when(F.col("_good"), True)).alias("good"))
    )
    counts = stored(docs.sparkSession, counts, "ngram-counts")
    total = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).collect()[0]
    expected = F.col("n") * F.lit((total["good"] or 0) / (total["n"] or 1))
    least = 1 + LEAST_SHARE * expected
    return counts.select("bucket", F.log((F.col("good") + least) / (expected + least)).alias("weight"))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside a window of five words that stands at
    two or more places of the text. Needs ``_words``; hashes stand for windows."""
    w = F.col("_words")
    windows = F.when(F.size(w) >= 5, F.transform(
        F.sequence(F.lit(0), F.size(w) - 5),
        lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(5)])))
    hashed = docs.withColumn("_windows", windows)
    # Most texts repeat nothing and need no sort.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = hashed.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda e, j: F.get(F.col("_sorted"), j)["h"].eqNullSafe(e["h"])
    places = F.sort_array(F.transform(
        F.filter("_sorted", lambda e, j: same(e, j - 1) | same(e, j + 1)), lambda e: e["i"]))
    # Each window adds the words that the one before it did not cover.
    start = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last"))
    add = lambda a, p: F.struct((a["n"] + F.least(F.lit(5), p - a["last"])).alias("n"), p.alias("last"))
    covered = F.aggregate(places, start, add, lambda a: a["n"])
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_windows", "_sorted")


def text_counts(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with the plain counts of ``text``, see ``quality_rules``."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "_lines": lines,
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
    })
    return _repeated_words(counted).withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def quality_rules(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """One row per row of ``docs`` (needs ``doc_id`` and ``text``) with its counts and verdict.

    - ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
      (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
      equal an earlier one), ``n_repeat_words`` (words in passages of five
      words that occur twice or more in the text).
    - ``base_failed``: fewer than 10 words, or over a fifth of them repeated.
    - ``ratio``: the mean log-ratio; ``kept``: not ``base_failed`` and
      ``ratio`` at least ``least_ratio``.

    A null or empty text has no words and fails. Repeated rows each give a row.
    Without trusted documents all n-grams weigh the same, and only the counts
    decide. Other columns are neither read nor kept.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("_row"))
    counted = text_counts(rows, F.col("text"))
    weights = F.broadcast(bucket_weights(docs, trusted).withColumnRenamed("bucket", "_of"))
    keys = ["_row", "doc_id", *COUNTS]
    scored = (
        _grams(counted, keys).join(weights, F.col("bucket") == F.col("_of"), "left")
        .groupBy(*keys).agg(F.coalesce(F.avg("weight"), F.lit(0.0)).alias("ratio"))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.select("doc_id", *COUNTS, failed.alias("base_failed"), "ratio",
                         (~failed & (F.col("ratio") >= least_ratio)).alias("kept"))
