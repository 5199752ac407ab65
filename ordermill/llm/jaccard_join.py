"""Groups of documents whose sets of word 5-grams are alike, by a vertically partitioned join.

Two documents link when their sets' intersection is at least 80 % of the union.
Documents with equal sets form a class, which one of them represents.

All n-grams have one global order, that of their hashes.

1. The low end of the order finds candidates. A document's first n-grams hold a
   known least number of those it shares with any partner. Documents with fewer
   n-grams in company are done. The others are candidates of each other where
   they share one of these n-grams, leaving out each document's most frequent
   ones, of which the known number is spare. Those that have more than a fifth of
   their whole set to themselves are done too.
2. The whole order is cut into fragments. Overlaps of candidate pairs are counted
   in each fragment separately and summed up per pair, which decides the link.

Groups of near copies are never paired off among themselves. In each round a
document is compared with one hub from another part, the document chosen among
all it shares n-grams with, and linked documents merge. What a document shares
with a hub it failed to link with is not enough for a link with others either:
any partner left must share an n-gram outside that hub, or be smaller than it.
Only such pairs are still compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from ordermill.llm.tables import hot_join, is_modest, modest, small_batches, stored

GRAM = 5
#: Fragments of the global order of n-grams.
FRAGMENTS = 8
#: Rounds of comparisons with hubs. More rounds leave fewer pairs for the end, with the same result.
ROUNDS = 2

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


def grams_of(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of a text's word 5-grams (A-Z lower-cased), or of all its words if fewer."""
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.int64)
    if len(words) < GRAM:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))], np.uint64).view(np.int64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(h) - GRAM + 1
    total = sum(h[i:n + i] * _MIX[i] for i in range(GRAM))
    total ^= total >> np.uint64(29)
    return np.unique((total * _MIX[1]).view(np.int64))


def least(n):
    """The fewest n-grams that a set of ``n`` shares with a partner: 80 %, rounded up."""
    return (4 * n + 4) // 5


def prefix_length(n):
    """How many first n-grams of a set of ``n`` are looked at."""
    return n - least(n) + 1 + n // 10


def spare(n: Column) -> Column:
    """One less than the n-grams that the looked-at parts of a set of ``n`` and any partner have in common.

    Leaving out the tail of ``least(n) - 1 - n // 10`` n-grams on either side
    costs a pair at most the longer tail of its overlap, and a partner has at
    least ``least(n)`` n-grams itself.
    """
    return F.floor(F.floor((4 * n + 4) / 5) / 10)


def _set_hash(grams: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None


def _sets(docs: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, ``n``, ``set`` (a hash of the whole set) and ``first``, its first n-grams."""
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", F.col("text").cast("binary").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [grams_of(t) for t in batch.column(2).to_pylist()]
            sizes = [len(g) for g in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                pa.array(map(_set_hash, sets), pa.binary()),
                pa.array([g[:prefix_length(n)] for g, n in zip(sets, sizes)], pa.list_(pa.int64())),
            ], ["_row", "doc_id", "n", "set", "first"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"_row long, doc_id {kind}, n long, set binary, first array<long>")


def _fragments(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``node``, ``fragment`` and ``grams`` of the documents in ``chosen`` (``node``, ``id``, ``set``)."""
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    ids = modest(chosen.select("id").distinct())
    rows = rows.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    edges = np.linspace(-2.0 ** 63, 2.0 ** 63, FRAGMENTS + 1)[1:-1].astype(np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [(_set_hash(g), g) for t in batch.column(0).to_pylist() if len(g := grams_of(t))]
            out = [(key, i, part) for key, g in sets
                   for i, part in enumerate(np.split(g, np.searchsorted(g, edges))) if len(part)]
            if out:
                key, i, part = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(key, pa.binary()), pa.array(i, pa.int32()),
                                                  pa.array(part, pa.list_(pa.int64()))], ["set", "fragment", "grams"])

    cut_up = rows.mapInArrow(cut, "set binary, fragment int, grams array<long>")
    # Ids may repeat, and copies may share one: each class keeps one set of fragments.
    return cut_up.join(modest(chosen.select("set", "node")), "set").dropDuplicates(["node", "fragment"]).drop("set")


def _in_company(nodes: DataFrame, fragments: DataFrame) -> DataFrame:
    """The ``nodes`` (``node``, ``n``) whose whole sets are in company to at least 80 %, with ``met``.

    ``met`` is how many n-grams of the set other documents have too, the most
    that any partner can share. The rest are counted without a join: an n-gram
    that occurs once names its only document.
    """
    once = fragments.select("node", F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.count("*").alias("df"), F.min("node").alias("node")).where("df = 1")
    alone = once.groupBy("node").agg(F.count("*").alias("alone"))
    met = F.col("n") - F.coalesce("alone", F.lit(0))
    return nodes.join(alone, "node", "left").select("node", "n", met.alias("met")).where(5 * F.col("met") >= 4 * F.col("n"))


def _side_by_side(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b`` and others) by fragment, with ``grams_a`` and ``grams_b``, null where ``b`` has none."""
    few = modest(pairs)
    ours = fragments.join(few, F.col("node") == F.col("a")).select(*pairs.columns, "fragment", F.col("grams").alias("grams_a"))
    theirs = fragments.join(few, F.col("node") == F.col("b")).select("a", "b", "fragment", F.col("grams").alias("grams_b"))
    return ours.join(theirs, ["a", "b", "fragment"], "left")


def _overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``, ``n_a``, ``n_b``) with ``k``, their common n-grams: counted by fragment, then summed."""
    common = F.coalesce(F.size(F.array_intersect("grams_a", "grams_b")), F.lit(0))
    return _side_by_side(pairs, fragments).groupBy("a", "b", "n_a", "n_b").agg(
        F.sum(F.when(F.col("grams_b").isNull(), 0).otherwise(common)).alias("k"))


def _links() -> Column:
    """Whether a pair with ``k`` common n-grams links."""
    return 100 * F.col("k") >= 80 * (F.col("n_a") + F.col("n_b") - F.col("k"))


def _looked_up(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """``rows`` joined to ``table``, which has a row for each ``key``: by broadcast while it is small."""
    return rows.join(F.broadcast(table), key) if is_modest(table) else hot_join(rows, key, table)


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``part``, the smallest node that ``links`` (``a``, ``b``) connect it with.

    In each round a node takes the smallest part among its neighbours' and then
    that part's own part, so that rounds grow with the logarithm of distances.
    """
    spark = nodes.sparkSession
    ends = stored(spark, links.union(links.select("b", "a")).distinct(), "components")
    parts = nodes.select("node", F.col("node").alias("part"))
    while True:
        seen = _looked_up(ends, "b", parts.select(F.col("node").alias("b"), "part"))
        lowest = seen.groupBy("a").agg(F.min("part").alias("low"))
        met = parts.join(lowest, F.col("node") == F.col("a"), "left").select("node", F.least("part", "low").alias("to"), F.col("part").alias("was"))
        jump = parts.select(F.col("node").alias("to"), F.col("part").alias("part"))
        parts = stored(spark, _looked_up(met, "to", jump).select("node", "part", "was"), "components")
        if parts.where("part <> was").isEmpty():
            return parts.select("node", "part")
        parts = parts.select("node", "part")


def _hub_pairs(shared: DataFrame, turn: int) -> DataFrame:
    """For each node the hub it has most n-grams with.

    An n-gram's hub is the one of its nodes with the smallest share of n-grams
    of its own: what a group's members have in common lies close to all of them.
    After the first ``turn`` it is any that comes near to that.
    """
    own = 1 - F.col("met") / F.col("n")
    order = F.struct((F.floor(20 * own) if turn else own).alias("own"), F.xxhash64("node", F.lit(turn)))
    hubs = shared.groupBy("gram").agg(F.min(F.struct(order.alias("o"), "node", "n", "part")).alias("hub"))
    met = hot_join(shared, "gram", hubs).where("hub.part <> part")
    counted = met.groupBy("node", "n", F.col("hub.node").alias("b"), F.col("hub.n").alias("n_b")).count()
    best = counted.groupBy("node", "n").agg(F.max(F.struct("count", "b", "n_b")).alias("best"))
    return best.select(F.col("node").alias("a"), "best.b", F.col("n").alias("n_a"), "best.n_b")


def _pairs_left(tried: DataFrame, placed: DataFrame, parts: DataFrame, fragments: DataFrame) -> DataFrame:
    """The pairs from different parts that can still link after the comparisons in ``tried``.

    ``tried`` has the last round's documents ``a`` with their hubs ``b`` and
    overlaps ``k``; one document of every pair left is among them. A partner of
    ``a`` has four ninths of both sizes in common with it, so all but ``k`` of
    these lie outside the hub; as many, less one, of the most frequent n-grams
    outside are spare.
    With none outside, it has at most ``k`` in common with ``a``, which is enough
    for small partners only. Documents that linked with their hub lie in its part
    now, and count as if they had been compared with none; their pairs with those
    that did not link are found from the other side.
    """
    spark = placed.sparkSession
    outside = F.when(F.col("grams_b").isNull() | _links(), F.col("grams_a")).otherwise(F.array_except("grams_a", "grams_b"))
    free = stored(spark, _side_by_side(tried, fragments).select(
        "a", "n_a", _links().alias("linked"), F.when(_links(), 0).otherwise(F.col("k")).alias("k"), F.explode(outside).alias("gram")), "near-outside")
    here = modest(parts)
    holders = stored(spark, fragments.select("node", F.explode("grams").alias("gram"))
                     .join(modest(free.select("gram").distinct()), "gram", "left_semi"), "near-holders")
    counts = holders.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    often = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("df"), "gram"))
    needed = F.floor((4 * F.col("n_a") + 4) / 5) - F.col("k")
    rare = hot_join(free, "gram", counts, "df").where("df is not null").withColumn("often", often).where(F.col("often") >= needed)

    own = here.select(F.col("node").alias("a"), F.col("part").alias("part_a"), F.col("met").alias("met_a"))
    alone = modest(tried.where(~_links()).select(F.col("a").alias("node"), F.lit(True).alias("alone")))
    other = here.join(alone, "node", "left").select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("part").alias("part_b"), F.col("met").alias("met_b"), "alone")
    # Two sets link if they share four ninths of their sizes' sum; more than the smaller ``met`` they cannot share.
    near = (9 * F.least("met_a", "met_b") >= 4 * (F.col("n_a") + F.col("n_b"))) & (F.col("part_a") != F.col("part_b"))
    sharing = (
        rare.select("a", "n_a", "linked", "gram", "k", "often").join(own, "a")
        .join(holders.withColumnRenamed("node", "b").join(other, "b"), "gram")
        .where(near & ~(F.col("linked") & F.col("alone").isNotNull()))
        # As needed above, for the partner's own size.
        .where(9 * (F.col("k") + F.col("often")) >= 4 * (F.col("n_a") + F.col("n_b"))))
    close = tried.where(~_links() & (5 * F.col("k") >= 4 * F.col("n_a"))).select("a", "k")
    smaller = (
        placed.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("part").alias("part_a"), F.col("met").alias("met_a"), "gram").join(modest(close), "a")
        .join(placed.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("part").alias("part_b"), F.col("met").alias("met_b"), "gram"), "gram")
        .where(near & (4 * (F.col("n_a") + F.col("n_b")) <= 9 * F.col("k"))))
    pair = ["a", "b", "n_a", "n_b"]
    return sharing.select(pair).union(smaller.select(pair)).distinct()


def near_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``.

    ``n_shingles`` is the size of the text's set and ``component_id`` the
    smallest ``doc_id`` that links lead to, its own included. A text of one to
    four words is one n-gram; a null text or one without words has an empty set
    and stays alone. Null ids are passed over where a component has others.
    Repeated rows share a class. Other columns are neither read nor kept.
    """
    spark = docs.sparkSession
    sets = stored(spark, _sets(docs), "near-sets")
    classes = stored(spark, sets.where("n > 0").groupBy("set").agg(
        F.min(F.struct("_row", "doc_id")).alias("one"), F.min("doc_id").alias("least_id"))
        .select("set", F.col("one._row").alias("node"), F.col("one.doc_id").alias("id"), "least_id"), "near-classes")

    grams = sets.select("_row", "n", "first").join(modest(classes.select("node")), F.col("_row") == F.col("node")).select(
        "node", "n", F.explode("first").alias("gram"))
    counts = stored(spark, grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1"), "near-counts")
    company = hot_join(grams, "gram", counts, "df").where("df is not null")
    often = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("df"), "gram"))
    shared = stored(spark, company.withColumn("often", often)
                    .where(F.col("often") > spare(F.col("n"))).select("gram", "node", "n"), "near-shared")

    nodes = stored(spark, shared.select("node", "n").distinct(), "near-nodes")
    fragments = stored(spark, _fragments(docs, classes.join(nodes, "node", "left_semi")), "near-fragments")
    nodes = stored(spark, _in_company(nodes, fragments), "near-company")
    kept = modest(nodes.select("node"))
    fragments, shared = fragments.join(kept, "node", "left_semi"), shared.join(kept, "node", "left_semi")
    parts, links = nodes.withColumn("part", F.col("node")), None
    for turn in range(ROUNDS):
        placed = shared.join(modest(parts.select("node", "part", "met")), "node")
        tried = stored(spark, _overlaps(stored(spark, _hub_pairs(placed, turn), "near-pairs"), fragments), "near-overlaps")
        found = tried.where(_links()).select("a", "b")
        links = found if links is None else links.union(found)
        parts = components(nodes, links).join(nodes, "node")
    placed = shared.join(modest(parts.select("node", "part", "met")), "node")
    left = stored(spark, _pairs_left(tried, placed, parts, fragments), "near-pairs")
    found = stored(spark, _overlaps(left, fragments).where(_links()).select("a", "b"), "near-links")
    if not found.isEmpty():
        parts = components(nodes, links.union(found))

    known = classes.join(parts.select("node", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    ids = known.groupBy("part").agg(F.min("least_id").alias("component_id"))
    named = stored(spark, hot_join(known, "part", ids).select("set", "component_id"), "near-named")
    return hot_join(sets.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("set", F.col("_row").cast("string").cast("binary")).alias("set")),
                    "set", named).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
