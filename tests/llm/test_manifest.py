"""The manifest against trees built in plain Python, on made-up rows."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from ordermill.llm import manifest

SCHEMA = "doc_id long, lang string, text string, tree long, digest string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def checked(spark, rows):
    """The check of a copy whose texts with an x have lost it."""
    docs = spark.createDataFrame(rows, SCHEMA)
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    claimed = manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.replace("text", F.lit("x"), F.lit("")))
    return manifest.check_copy(docs.withColumns({"leaf": leaf, "claimed": claimed}), proofs=True).collect()


def test_leaf_counts_bytes_and_marks_nulls(spark):
    row = spark.createDataFrame([(7, None, "ü")], "a long, b string, c string")
    got = row.select(manifest.leaf_digest(*map(F.col, "abc"))).collect()[0][0]
    assert got == digest("1:7-2:ü")


def test_proofs_match_whole_trees(spark, monkeypatch):
    monkeypatch.setattr(manifest, "STRETCH", 20)  # stretches end inside runs
    rows = [(i, lang, "x" * (i % 3 == 0) + "text" * (i % 5), 1, "d") for lang, n in
            ((None, 1), ("de", 9), ("en", 150), ("é", 64)) for i in range(n)]
    rows += [(3, "en", "again", None, None), (3, "en", "again", 5, None), (None, "en", None, 1, "d"), (4, "en", "", 1, "d")]
    got = checked(spark, rows)
    assert len(got) == len(rows)
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees, home, changed = defaultdict(list), {}, set()
    for i, lang, text, *_ in rows:
        leaf = digest(part(i) + part(lang) + part(text))
        trees[lang].append((-1 if i is None else i, leaf))
        home[leaf] = lang
        if "x" in (text or ""):
            changed.add(leaf)
    subroots = {lang: levels([d for _, d in sorted(leaves)])[-1][0] for lang, leaves in trees.items()}
    root = levels([subroots[lang] for lang in (None, "de", "en", "é")])[-1][0]
    for r in got:
        assert r.root == root and r.subroot == subroots[home[r.leaf]] and r.proof_sha256 == digest(r.proof)
        assert r.verified == (r.folded_root == root) == (r.leaf not in changed)


def test_a_lone_row_is_its_own_root_and_no_rows_give_none(spark):
    (row,) = checked(spark, [(1, None, "a", 1, "d")])
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == "" and row.verified
    assert checked(spark, []) == []


def test_missing_nodes_are_those_that_do_not_follow():
    whole = manifest.missing(np.arange(100), 100)
    assert all(len(level) == 0 for level in whole)
    one = manifest.missing(np.array([9]), 100)
    assert [level.tolist() for level in one] == [[8, 10, 11, 12, 13, 14, 15], [0, 2, 3, 4, 5, 6, 7], [1]]
