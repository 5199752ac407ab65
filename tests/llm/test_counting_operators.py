"""License scan, quality rules and sharding against plain Python on made-up rows."""

import re
import zlib
from collections import Counter

import pytest

from ordermill.llm import license_scan, sharding, target_ratio

SCHEMA = "doc_id long, text string, score string, template long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and columns named like the operators' own."""
    rows = [
        (1, "Released under the MIT License. See the mit-license file.", "x", 1),
        (2, None, None, None),
        (3, "", "x", 2),
        (None, "General Public License! general public\nLICENSE apache licence", "x", 3),
        (4, "Apache License " * 3000, "x", 4),
        (5, "mit license", "x", 5),
        (5, "mit license", "x", 5),
        (6, "Licensed under CC BY-NC 4.0.", "x", 6),
        (7, "Redistribution and use in source or in binary forms, with or without modification, "
            "are permitted provided that following conditions are met", "x", 7),
        (8, "the quick brown fox jumps over the lazy dog again and again and then sleeps", "x", 8),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_license_places_match_a_plain_search(odd_docs):
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
                 for r in license_scan.scan_licenses(odd_docs).collect())
    want = []
    for r in odd_docs.collect():
        w, places, labels = words(r["text"]), [], set()
        for t in license_scan.PHRASES:
            p = t.text.split()
            at = [i for i in range(len(w)) if w[i:i + len(p)] == p]
            places += at
            labels |= {t.label} if at else set()
        want.append((r["doc_id"] or 0, len(w), len(places), min(places, default=None), max(places, default=None),
                     ",".join(sorted(labels))))
    assert got == sorted(want, key=lambda x: (x[0], x[1]))


def test_changed_notices_are_found(odd_docs):
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in license_scan.scan_licenses(odd_docs).collect()}
    assert found[6][0] == "cc-by-nc"
    assert found[7][0] == "bsd" and 0.7 <= found[7][1] < 1
    assert found[8] == ("", 0.0)


def test_order_counts_and_identifiers_are_read(spark):
    """Made-up texts: a notice whose word pairs stand in reverse order, and lines that name a license."""
    notice = next(t.text for t in license_scan.NOTICES if t.label == "bsd" and len(t.text) > 60).split()
    scrambled = " ".join(f"{a} {b}" for a, b in reversed(list(zip(notice, notice[1:]))))
    rows = [(1, scrambled), (2, "# SPDX-License-Identifier: BSD-3-Clause"), (3, "SPDX-License-Identifier: GPL-2.0-only"),
            (4, " ".join(notice[:9] + ["really"] + notice[9:])), (5, "spdx license bsd identifier")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.labels for r in found.collect()} == {1: "", 2: "bsd", 3: "gpl", 4: "bsd", 5: ""}


def test_similar_and_repeated_words_are_no_notice(spark):
    by = "licensed under a Creative Commons Attribution{} 4.0 International License"
    texts = {
        by.format(""): "", by.format("-ShareAlike"): "cc-by-sa", by.format("-NonCommercial"): "cc-by-nc",
        by.format("-Non-Commercial"): "cc-by-nc", by.format("-NonCommercial-ShareAlike"): "cc-by-nc,cc-by-sa",
        "licensed under CC BY-NC 4.0": "cc-by-nc", "free software " * 20: "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {x["doc_id"]: x["labels"] for x in license_scan.scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


def test_long_templates_count_every_place(spark):
    text = " ".join(f"w{i}" for i in range(150))
    docs = spark.createDataFrame([(0, text), (1, text[:300])], "doc_id long, text string")
    found = license_scan.scan_licenses(docs, (), (license_scan.Template("long", text, 0.9, 3),)).collect()
    assert {x["doc_id"]: (x["labels"], x["score"]) for x in found} == {0: ("long", 1.0), 1: ("", 0.0)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    trusted = spark.createDataFrame([], "doc_id long")
    assert license_scan.scan_licenses(none).count() == 0
    assert sharding.shard_rows(none).count() == 0
    assert target_ratio.quality_rules(none, trusted).count() == 0


def plain_counts(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    often = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)}
    return (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_plain_python(spark):
    texts = [
        None, "", " \n\t ", "a b c d", "a b c d e a b c d e f", "x " * 40, "one\ntwo\none\n\n  \none \n" * 3,
        "é# ü* $%&|<> \x0b tab\tend\r\nline", "a b c d e f a b c d e g h a b c d e f", "\U0001F600 smile " * 9,
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    trusted = spark.createDataFrame([(3,)], "doc_id long")
    rows = {r["doc_id"]: r for r in target_ratio.quality_rules(docs, trusted).collect()}
    for i, text in enumerate(texts):
        r, want = rows[i], plain_counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, text
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_texts_unlike_the_trusted_ones_go(spark):
    prose = ["the river runs past old mills and green fields to the %s sea number %d" % (c, i) for i, c in enumerate("abcdefgh" * 5)]
    debris = ["%% zz%d ## qq%d $$ ww%d %% ee%d ## rr%d $$ tt%d" % ((i,) * 6) for i in range(10)]
    docs = spark.createDataFrame(list(enumerate(prose + debris)), "doc_id long, text string")
    trusted = docs.where("doc_id < 30").select("doc_id")
    kept = {r["doc_id"]: r["kept"] for r in target_ratio.quality_rules(docs, trusted).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[i] for i in range(40, 50))


def test_shards_are_level_and_gapless_with_a_hot_text(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i}") for i in range(1003)] + [(None, None)] * 4 + [(7, "same")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.shard_rows(docs, shards=8).collect()
    assert len(got) == len(rows)
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values())
    sizes = [len(v) for v in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    texts = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert texts == Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got)


def test_another_shard_moves_few_rows(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(4000)], "doc_id long, text string")
    eight, nine = ({r["doc_id"]: r["shard"] for r in sharding.shard_rows(docs, shards=n).collect()} for n in (8, 9))
    moved = sum(eight[i] != nine[i] for i in eight) / 4000
    assert moved < 0.2  # the new shard takes a ninth of the rows; dealing anew would move 8 of 9
