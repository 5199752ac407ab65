"""A Merkle manifest of a dataset, and checks of a copy against it.

Each row is a leaf, the SHA-256 of its columns. Leaves of one language form a
tree in the order of their ids, every ``WIDTH`` neighbours a node; the languages'
roots form one more tree, whose root stands for the whole dataset. A leaf's proof
is the siblings on its way to the root: with them anybody can compute the root
from the leaf alone.

Proofs of neighbouring leaves have most of their nodes in common. Leaves are
therefore proved together, a stretch of the order at a time:

1. the nodes missing for all proofs of a stretch are listed once, leaving out what
   follows from its own leaves (an octopus multiproof);
2. they are fetched with one join;
3. the nodes above the stretch's leaves are computed once;
4. each leaf's own proof is read from these nodes.

Digests are lower-case hexadecimal text, also where they are hashed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ordermill.llm.tables import stored

#: Neighbours that make a node.
WIDTH = 8
#: Leaves that are proved together.
STRETCH = 4096
#: The tree over the roots of all others.
TOP = -1


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each column's UTF-8 byte count, a colon and its text, or - if it is null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _ranked(rows: DataFrame, order: list[str], group: str | None, name: str) -> DataFrame:
    """``rows`` with ``place``: their number from 0 in ``order`` within each ``group``, whatever its share of the rows.

    Rows are sorted into ranges and written; the ranges' row counts then give
    each its first number. Rows that agree in all of ``order`` must be equal.
    """
    groups = [group] if group else []
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = stored(rows.sparkSession, rows.repartitionByRange(ranges, *groups, *order).sortWithinPartitions(*groups, *order)
                  .withColumn("_at", F.monotonically_increasing_id()), name)
    laid = laid.withColumn("_range", F.shiftright("_at", 33))
    before = Window.partitionBy(*groups).orderBy("_range")
    firsts = laid.groupBy(*groups, "_range").agg(F.min("_at").alias("_start"), F.count("*").alias("_n")).select(
        *[F.col(g).alias("_group") for g in groups], F.col("_range").alias("_of"), "_start",
        (F.sum("_n").over(before) - F.col("_n")).alias("_first"))
    same = F.col("_range") == F.col("_of")
    if group:
        same = same & F.col(group).eqNullSafe(F.col("_group"))
    return laid.join(firsts, same).select(*rows.columns, (F.col("_first") + F.col("_at") - F.col("_start")).alias("place"))


def _levels(leaves: DataFrame, name: str) -> DataFrame:
    """All nodes (``tree``, ``level``, ``place``, ``digest``) over ``leaves``, level 0, and each tree's ``leaves``.

    A level has an eighth of the nodes of the one below. It is written, so that a
    lost executor doesn't cost those below again.
    """
    spark = leaves.sparkSession
    level, here, all_nodes = 0, leaves.withColumn("level", F.lit(0)), leaves.withColumn("level", F.lit(0))
    while not (more := here.where(F.col("leaves") > WIDTH ** level)).isEmpty():
        level += 1
        run = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"]), "")
        above = more.groupBy("tree", "leaves", F.floor(F.col("place") / WIDTH).alias("place")).agg(
            F.sha2(run.cast("binary"), 256).alias("digest")).select("tree", "place", "digest", "leaves", F.lit(level).alias("level"))
        here = stored(spark, above, name)
        all_nodes = all_nodes.union(here)
    return all_nodes


def heights(leaves: int) -> list[int]:
    """The nodes of each level of a tree with so many leaves, from below."""
    out = [leaves]
    while out[-1] > 1:
        out.append(-(-out[-1] // WIDTH))
    return out


def missing(places: np.ndarray, leaves: int) -> list[np.ndarray]:
    """For each level, the nodes that the proofs of the leaves at ``places`` need and that do not follow from these leaves."""
    out, own = [], np.unique(places)
    for size in heights(leaves)[:-1]:
        runs = np.unique(own // WIDTH)
        nodes = (runs[:, None] * WIDTH + np.arange(WIDTH)).ravel()
        out.append(np.setdiff1d(nodes[nodes < size], own, assume_unique=True))
        own = runs
    return out


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Proofs:
    """The proofs of some leaves of a tree, from their digests and the fetched ``missing`` nodes."""

    def __init__(self, own: dict[int, str], fetched: dict[tuple[int, int], str], leaves: int):
        self.sizes = heights(leaves)
        #: Each level's runs: the digests of neighbours, joined.
        self.runs: list[dict[int, str]] = []
        for level, size in enumerate(self.sizes[:-1]):
            runs = {}
            for run in {place // WIDTH for place in own}:
                ends = min(size, (run + 1) * WIDTH)
                runs[run] = "".join(own.get(i) or fetched[level, i] for i in range(run * WIDTH, ends))
            self.runs.append(runs)
            own = {run: _digest(text) for run, text in runs.items()}
        self.root = next(iter(own.values()))
        self._after: dict[tuple[int, int], str] = {}

    def siblings(self, place: int, level: int = 0) -> str:
        """The proof of a node: the others of its run, then those of the nodes above it."""
        if level == len(self.runs):
            return ""
        run, at = self.runs[level][place // WIDTH], place % WIDTH * 64
        above = (level + 1, place // WIDTH)
        if above not in self._after:
            self._after[above] = self.siblings(place // WIDTH, level + 1)
        return run[:at] + run[at + 64:] + self._after[above]

    def fold(self, place: int, digest: str) -> str:
        """The root that ``digest`` leads to at ``place``, with the siblings as they are."""
        for runs in self.runs:
            run, at = runs[place // WIDTH], place % WIDTH * 64
            digest = _digest(run[:at] + digest + run[at + 64:])
            place //= WIDTH
        return digest


def _needed(stretches: DataFrame) -> DataFrame:
    """The nodes (``tree``, ``level``, ``place``) that each stretch lacks, once each, in its own tree and at the top."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for s in batch.itertuples(index=False):
                own = [(s.tree, level, p) for level, nodes in enumerate(missing(np.arange(s.first, s.last + 1), s.leaves)) for p in nodes]
                top = [(TOP, level, p) for level, nodes in enumerate(missing(np.array([s.tree]), s.trees)) for p in nodes]
                rows += [(s.tree, s.stretch, *node) for node in own + top]
            yield pd.DataFrame(rows, columns=["tree", "stretch", "of", "level", "place"]).astype("int64")

    return stretches.mapInPandas(listed, "tree long, stretch long, of long, level long, place long")


def check_copy(rows: DataFrame, group: str = "lang", proofs: bool = False) -> DataFrame:
    """The manifest of a dataset, and whether each row of a copy agrees with it.

    ``rows`` has ``doc_id``, the ``group`` that its tree is built for, ``leaf``
    (the row's digest) and ``claimed``, the digest of the same row in the copy.
    Returns for each row ``doc_id``, ``leaf``; ``subroot`` of its group and
    ``root`` of the dataset; ``proof_sha256``, the digest of its proof;
    ``folded_root``, where ``claimed`` and the proof lead; ``verified``, whether
    that is the root; and with ``proofs`` the ``proof``, its digests joined.

    A null group is one like any other and the first. Null ids come first in
    their group. Rows with one id are leaves of their own, ordered by digest;
    equal rows are interchangeable. An empty table has no rows and no root.
    """
    spark = rows.sparkSession
    kind = rows.schema["doc_id"].dataType.simpleString()
    leaves = _ranked(rows.select("doc_id", F.col(group).alias("group"), "leaf", "claimed"),
                     ["doc_id", "leaf", "claimed"], "group", "manifest-rows")
    groups = leaves.groupBy("group").agg(F.count("*").alias("leaves"))
    trees = _ranked(groups, ["group"], None, "manifest-groups").select(F.col("group").alias("_group"), "leaves", F.col("place").alias("tree"))
    count = trees.count()
    placed = stored(spark, leaves.join(trees, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", "leaves", "place", F.col("doc_id").cast("string"), "leaf", "claimed"), "manifest-leaves")
    nodes = _levels(placed.select("tree", "place", F.col("leaf").alias("digest"), "leaves"), "manifest-nodes")
    roots = nodes.where(F.col("place") == 0).groupBy("tree").agg(F.max_by("digest", "level").alias("digest")).select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(count).cast("long").alias("leaves"))
    nodes = nodes.union(_levels(stored(spark, roots, "manifest-roots"), "manifest-top"))

    stretch = F.floor(F.col("place") / STRETCH)
    stretches = placed.groupBy("tree", "leaves", stretch.alias("stretch")).agg(
        F.min("place").alias("first"), F.max("place").alias("last")).withColumn("trees", F.lit(count).cast("long"))
    wanted = _needed(stretches)
    fetched = wanted.join(nodes.select(F.col("tree").alias("of"), "level", "place", "digest"), ["of", "level", "place"])

    def prove(key: tuple, own: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        tree, above = int(key[0]), given["of"] == TOP
        found = lambda part: {(int(a), int(b)): d for a, b, d in zip(part["level"], part["place"], part["digest"])}
        lower = Proofs(dict(zip(own["place"].tolist(), own["leaf"])), found(given[~above]), int(own["leaves"].iloc[0]))
        upper = Proofs({tree: lower.root}, found(given[above]), count)
        shared = upper.siblings(tree)
        out = []
        for place, claimed in zip(own["place"].tolist(), own["claimed"]):
            proof = lower.siblings(place) + shared
            out.append((_digest(proof), upper.fold(tree, lower.fold(place, claimed)), *([proof] if proofs else [])))
        names = ["proof_sha256", "folded_root", *(["proof"] if proofs else [])]
        done = pd.DataFrame(out, columns=names, index=own.index)
        return pd.concat([own[["doc_id", "leaf"]].assign(subroot=lower.root, root=upper.root), done], axis=1).assign(
            verified=done["folded_root"] == upper.root)

    text = ", ".join(f"{c} string" for c in ["leaf", "subroot", "root", "proof_sha256", "folded_root", *(["proof"] if proofs else [])])
    return (
        placed.withColumn("stretch", stretch).groupBy("tree", "stretch")
        .cogroup(fetched.groupBy("tree", "stretch"))
        .applyInPandas(prove, f"doc_id string, {text}, verified boolean")
        .withColumn("doc_id", F.col("doc_id").cast(kind))
    )
