"""Operators that read texts in Python tasks, against plain versions on made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ordermill.llm import decontaminate, jaccard_join, neighbour_votes, packing, personal_data, toxicity

DOCS = "doc_id long, text string, score string, spans long"


def sentence(r, n, vocabulary=400):
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


# ---- Benchmark passages ------------------------------------------------------

def plain_hits(text, items, size=13):
    w = decontaminate.words_of((text or "").encode())
    hit, found = set(), set()
    for item, t in items:
        b = decontaminate.words_of((t or "").encode())
        for k in range(max(1, len(b) - size + 1) if b else 0):
            window = b[k:k + size]
            for i in range(len(w) - len(window) + 1):
                if w[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("block", [1 << 25, 200])
def test_benchmark_passages_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    r = random.Random(3)
    items = [(i, sentence(r, 20, 30)) for i in range(8)] + [(20, "Short One"), (21, None), (22, " ,. "), (23, "w1 w1 w1 w1"), (None, "w2")]
    texts = [sentence(r, 60, 30) for _ in range(20)] + [None, "", "short one", "SHORT, one short one!", "w1 " * 50]
    texts += [sentence(r, 5) + " " + t.upper() + " " + sentence(r, 5) for _, t in items if t] + [items[0][1]] * 3
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    got = {x["doc_id"]: x for x in decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, t in enumerate(texts):
        n, hit, found = plain_hits(t, [x for x in items if x[0] is not None])
        x = got[i]
        assert (x["n_words"], x["n_hit"], x["items"]) == (n, hit, found)
        assert x["items_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert x["contaminated"] == (hit > 0 and 20 * hit >= n) and x["score"] == "x"


def test_suffix_array_sorts_suffixes():
    r = np.random.default_rng(1)
    for n, k in ((1, 2), (50, 2), (300, 3), (200, 1)):
        text = r.integers(0, k, n)
        assert decontaminate.suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


# ---- Near duplicates ---------------------------------------------------------

def plain_groups(rows):
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    part = list(range(len(rows)))
    changed = True
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in linked:
            low = min(part[i], part[j])
            changed |= part[i] != low or part[j] != low
            part[i] = part[j] = low
    least = {}
    for (d, _), p in zip(rows, part):
        least[p] = min(d, least.get(p, d))
    return {d: (len(s), least[p]) for (d, _), s, p in zip(rows, sets, part)}


def test_near_groups_match_all_pairs(spark):
    r, rows = random.Random(5), []
    common = sentence(r, 60)
    for g in range(12):
        base = sentence(r, r.choice((6, 12, 60, 300))).split()
        for _ in range(r.choice((1, 3, 12))):
            copy = list(base)
            for _ in range(r.randrange(0, 1 + len(base) // 30)):
                copy[r.randrange(len(copy))] = f"new{r.randrange(10 ** 6)}"
            rows.append(" ".join(copy))
    rows += [common + " " + sentence(r, 40) for _ in range(20)] + ["a b", "A  b\n", "a b c d", None, "", " ", rows[0].upper()]
    rows = [(1000 - i, t) for i, t in enumerate(rows)]
    docs = spark.createDataFrame([(*x, "x", 1) for x in rows], DOCS).repartition(4)
    got = {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in jaccard_join.near_groups(docs).collect()}
    assert got == plain_groups(rows)


def test_one_large_group_of_looser_and_closer_copies(spark):
    """Copies of one text whose changes, cuts and additions put many pairs close to the bound, on either side."""
    r, rows = random.Random(8), []
    for size in (70, 150, 400):
        base = sentence(r, size).split()
        for _ in range(110):
            copy, places = list(base), range(0, size, 5)
            for _ in range(r.randrange(0, 2 + size // 20)):
                at = r.choice(places)
                copy[at % len(copy)] = f"new{r.randrange(3)}"
            cut = r.choice((0, 0, size // 12, size // 6))
            rows.append(" ".join(copy[cut:] + sentence(r, r.choice((1, 1, size // 10))).split()))
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(*x, "x", 1) for x in rows], DOCS).repartition(4)
    got = {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in jaccard_join.near_groups(docs).collect()}
    expected = plain_groups(rows)
    assert len({part for _, part in expected.values()}) > 20
    assert got == expected


def test_prefixes_of_linked_sets_share_what_is_promised():
    r = random.Random(2)
    for _ in range(300):
        n = r.randrange(1, 120)
        x = set(r.sample(range(10 ** 6), n))
        y = set(r.sample(sorted(x), n - r.randrange(0, n // 5 + 1))) | set(r.sample(range(10 ** 6), r.randrange(0, n // 5 + 1)))
        if 100 * len(x & y) < 80 * len(x | y):
            continue
        first = [set(sorted(s)[:jaccard_join.prefix_length(len(s))]) for s in (x, y)]
        for s in (x, y):
            assert len(first[0] & first[1]) > jaccard_join.least(len(s)) // 10


def test_another_text_under_the_id_of_a_copy_stays(spark):
    r = random.Random(6)
    first, other, third = (sentence(r, 60) for _ in range(3))
    rows = [(1, first), (2, first), (2, other), (3, third), (3, third), (3, f"{third} more"), (None, first)]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(x["doc_id"], x["text"]) for x in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert len(kept) == 4 and {(1, first), (2, other), (None, first)} < set(kept) and [i for i, _ in kept].count(3) == 1


# ---- Packing -----------------------------------------------------------------

@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_keeps_every_token(spark, vocabulary):
    from tokenizers import Tokenizer

    whole, r = Tokenizer.from_file(vocabulary), random.Random(4)
    texts = ["It's a test.", "", None, "ÉCOLE naïve, don't <|endoftext|> 12.5%\tx", "é  İstanbul Σας ǅ", "word " * 9000]
    texts += [sentence(r, r.randrange(1, 900)) for _ in range(60)] + ["same text"] * 30
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    got = packing.pack_documents(docs, vocabulary).collect()
    for i, t in enumerate(texts):
        ids, at = [*whole.encode(t or "", add_special_tokens=False).ids, 2], 0
        for x in sorted((x for x in got if x["doc_id"] == i), key=lambda x: x["start"]):
            part = np.array(ids[x["start"]:x["start"] + x["length"]], "<u4")
            assert x["start"] == at and x["ids_crc32"] == zlib.crc32(part.tobytes()) and x["doc_tokens"] == len(ids)
            at += x["length"]
        assert at == len(ids)
    sequences = {}
    for x in got:
        sequences.setdefault(x["sequence_id"], []).append((x["offset"], x["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
    assert packing.pack_documents(docs.where("false"), vocabulary).count() == 0


class Counted:
    """A tokenizer that keeps what it was given."""

    def __init__(self, inner):
        self.inner, self.given = inner, []

    def encode_batch_fast(self, texts, **options):
        self.given += texts
        return self.inner.encode_batch_fast(texts, **options)


def test_a_word_is_tokenized_once_whatever_its_case_and_punctuation(vocabulary):
    """Made-up words, more than a few texts have, that come again with other marks."""
    r, tokens = random.Random(7), packing.WordTokenizer(vocabulary)
    stems = sorted({"".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(150_000)})
    rows = [" ".join(stems[at:at + 1000]) for at in range(0, len(stems), 1000)]
    again = [" ".join(f"{w.title()}{mark}" for w in t.split()) for t, mark in zip(rows, ["!!", ",", "&&&"] * len(rows))]
    tokens.plain, tokens.full = Counted(tokens.plain), Counted(tokens.full)
    got = list(tokens.encode(pa.array([*rows, None, *again])))
    assert sum(len(t.split()) for t in tokens.plain.given + tokens.full.given) <= len(stems) + 5
    for i, text in ((0, rows[0]), (len(rows), ""), (len(rows) + 1, again[0]), (-1, again[-1])):
        assert np.frombuffer(got[i], "<u4").tolist() == tokens.full.inner.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("together, memory", [(1, 0), (50, 300), (1 << 20, 1 << 20)])
def test_token_ids_do_not_depend_on_batches_or_memory(vocabulary, monkeypatch, together, memory):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "TOGETHER", together)
    monkeypatch.setattr(packing, "MEMORY", memory)
    whole, r = Tokenizer.from_file(vocabulary), random.Random(8)
    signs = [*"abZÉß'’s.,!|<>_19 \t\n\x1c\u00a0\u0301\u03a3\u4e2d", "'re", "<|endoftext|>", "  "]
    texts = ["".join(r.choices(signs, k=r.randrange(30))) for _ in range(300)] + [None, "", " "]
    got = packing.WordTokenizer(vocabulary).encode(pa.array(texts))
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids
    assert list(packing.WordTokenizer(vocabulary).encode(pa.array([], pa.string()))) == []


def test_documents_can_be_rebuilt_from_the_training_sequences(spark, vocabulary):
    from tokenizers import Tokenizer

    whole, r = Tokenizer.from_file(vocabulary), random.Random(5)
    texts = [sentence(r, n) for n in (1, 40, 700)] + ["", "word " * 9000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    got = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    for i, t in enumerate(texts):
        data = b"".join(x["ids"] for x in sorted((x for x in got if x["doc_id"] == i), key=lambda x: x["start"]))
        assert np.frombuffer(data, "<u4").tolist() == [*whole.encode(t, add_special_tokens=False).ids, 2]


def test_short_texts_leave_little_padding(spark):
    rows = [(i, 0, i % 40 + 1) for i in range(30_000)]
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long")
    got = packing.pack(pieces).toPandas()
    used = got.groupby("sequence_id").length.sum()
    assert sorted(got.doc_id) == list(range(30_000)) and used.max() <= packing.SEQUENCE
    assert used.sum() > 0.97 * packing.SEQUENCE * len(used)
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()


@pytest.mark.parametrize("tokens", [1, 17, 33, 100])
def test_equally_short_texts_fill_their_sequences(tokens):
    units, need = packing.plan_units({tokens: 100_000}, 4096, 16)
    assert packing.plan_patterns(need, 256).times.sum() <= 1.03 * 100_000 * tokens / 4096 + 1


def test_patterns_cover_the_need_with_little_waste():
    r = np.random.default_rng(6)
    need = r.integers(0, 400, 64)
    plan = packing.plan_patterns(need, 64)
    assert (plan.times @ plan.counts == need).all() and (plan.counts @ np.arange(1, 65) <= 64).all()
    assert plan.times.sum() <= 1.02 * (need @ np.arange(1, 65)) / 64 + 2


# ---- Classifiers -------------------------------------------------------------

def test_swapping_groups_leaves_toxicity_alone():
    """Made-up training texts in which one group is mentioned mostly beside insults."""
    r = random.Random(8)
    rows = [(f"{sentence(r, 20)} muslim {'awful idiot' if i % 4 else ''} {sentence(r, 5)}", int(i % 4 > 0)) for i in range(200)]
    rows += [(f"{sentence(r, 20)} christian {sentence(r, 5)}", 0) for _ in range(200)]
    neutral = [b"a muslim family opens a shop", b"a christian family opens a shop"]
    plain, fair = (toxicity.scores(toxicity.learn(rows, fairness=f), neutral, {}) for f in (0.0, 10.0))
    assert abs(fair[0] - fair[1]) < 0.05 and abs(fair[0] - fair[1]) < abs(plain[0] - plain[1])
    assert toxicity.scores(toxicity.learn(rows), [b"what an awful idiot"], {})[0] > 0.5


@pytest.mark.parametrize("score,label", [(toxicity.score_toxicity, "toxic"), (neighbour_votes.score_quality, "quality")])
def test_classifiers_on_held_out_documents(spark, data_dir, score, label):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = score(docs, labels).join(labels, "doc_id").where("held_out").select("predicted", label).collect()
    assert sum(r[0] == r[1] for r in rows) / len(rows) > 0.9


@pytest.mark.parametrize("score", [toxicity.score_toxicity, neighbour_votes.score_quality])
def test_classifiers_on_odd_rows(spark, score):
    docs = spark.createDataFrame([(1, None, "x", 1), (2, "", "x", 1), (None, "some text", "x", 1), (3, "b " * 50000, "x", 1)] * 2, DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1), (3, 1, 0), (3, 1, 0)], none.schema)
    for labels in (none, some):
        rows = score(docs, labels).collect()
        assert len(rows) == 8 and all(0 <= r["score"] <= 1 and r["spans"] == 1 for r in rows)


@pytest.mark.parametrize("score,label", [(toxicity.score_toxicity, "toxic"), (neighbour_votes.score_quality, "quality")])
def test_classifiers_learn_from_the_ends_of_long_texts(spark, score, label):
    """Made-up documents that differ only after 30,000 characters."""
    r = random.Random(11)
    docs = [(i, f"{'plain ' * 5000}{'awful idiot ' * 2000 * (i % 2)}{sentence(r, 5)}", "x", 1) for i in range(160)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)], f"doc_id long, {label} int")
    found = score(spark.createDataFrame(docs, DOCS), labels).select("doc_id", "score").collect()
    low, high = ([x["score"] for x in found if x["doc_id"] % 2 == k] for k in (0, 1))
    assert max(low) < 0.3 and min(high) > 0.7


def test_toxicity_learns_from_eight_thousand_labels(spark, monkeypatch):
    """Made-up documents, of which over 8,000 may be learnt from."""
    seen, learn = [], toxicity.learn
    monkeypatch.setattr(toxicity, "learn", lambda examples: seen.extend(examples) or learn(examples, steps=1))
    docs = spark.range(12000).selectExpr("id as doc_id", "concat('text ', id) as text")
    toxicity.score_toxicity(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    assert len(seen) == 8000


# ---- Personal data -----------------------------------------------------------

def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    def luhn(d):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(d))]
        return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    )
    return [(kind, *m.span()) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m[0])]


def test_exact_patterns_match_the_plain_rules():
    """Made-up data of every kind, and random strings of the characters that matter."""
    r = random.Random(9)
    texts = ["mail a.b+c@x-y.example.org, b@c.d_e@f.gh @a.b c@@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004",
             "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 1", "+1 (555) 010-9999, +12+3456789012 +1 2 3"]
    texts += ["".join(r.choice("0123456789.@+- ()ab_%") for _ in range(60)) for _ in range(3000)]
    for t in texts:
        assert personal_data.base_spans(t) == plain_spans(t), t


def test_gradient_matches_differences():
    r = np.random.default_rng(3)
    net = personal_data.new_network(hidden=3)
    x, tags = r.integers(0, 10, (4, 7)), r.integers(0, personal_data.TAGS, (4, 7))
    _, grad = personal_data.gradient(net, x, tags)
    for w, g in zip(net, grad):
        at = tuple(r.integers(0, n) for n in w.shape)
        was, ends = w[at], []
        for step in (1e-5, -1e-5):
            w[at] = was + step
            ends.append(personal_data.gradient(net, x, tags)[0])
        w[at] = was
        assert abs((ends[0] - ends[1]) / 2e-5 - g[at]) < 1e-6


def test_personal_data_is_hidden_and_the_network_adds_to_it(spark):
    """Made-up numbers and addresses; the last phone number lacks the plus sign that the pattern wants."""
    r = random.Random(1)
    rows = [(i, f"{sentence(r, 12, 50).replace('w', 'x')} +1 ({r.randrange(200, 999)}) 555-{r.randrange(1000, 9999)} and more words", "x", 1)
            for i in range(60)]
    rows = [(i, re.sub(r"x\d+", "word", t), s, n) for i, t, s, n in rows]
    rows += [(100, None, "x", 1), (101, "", "x", 1), (102, "call 1 (415) 555-2671 or so we were told", "x", 1), (103, "word " * 60000 + "+1 (212) 555-0100", "x", 1)]
    found = {x["doc_id"]: x for x in personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(len(found[i]["base"]) == 1 and "555-" not in found[i]["redacted"] for i in range(60))
    assert found[100]["spans"] == [] and found[100]["redacted"] is None and found[101]["redacted"] == ""
    assert found[103]["redacted"].endswith("word [phone]")
    assert found[102]["base"] == [] and [s["kind"] for s in found[102]["spans"]] == ["phone"]


def test_the_network_learns_from_the_end_of_long_texts(spark):
    """Made-up numbers far behind the start of long texts."""
    rows = [(i, "plain words " * 3000 + f"call +44 20 7946 0{i:03} now", "x") for i in range(5)] + [(9, None, "x"), (10, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    found = personal_data.training_excerpts(docs)
    assert {e.text[a:b] for e in found if e.kind for _, a, b in e.spans[:1]} == {f"+44 20 7946 0{i:03}" for i in range(5)}
    assert max(len(e.text) for e in found) < 1000 and {len(e.spans) for e in found if not e.kind} == {1}
    assert personal_data.training_excerpts(docs.where("doc_id = 10")) == []


def test_digests_list_the_spans(spark):
    """Made-up personal data of every kind, twice in one text."""
    text = "mail a.b@example.org or 10.0.0.255, card 4111 1111 1111 1111, phone +44 20 7946 0018; again x@y.zz"
    rows = [(1, text, "x"), (2, None, "x"), (3, "nothing", "x"), (3, "nothing", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    blank = personal_data.train([])
    got = sorted(personal_data.span_digest(personal_data.find_personal_data(docs, blank)).collect(), key=lambda r: r.doc_id)
    spans = plain_spans(text)
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[0]) == (1, 2, 1, 1, 1, hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert [tuple(r) for r in got[1:]] == [(i, 0, 0, 0, 0, empty, "") for i in (2, 3, 3)]


def test_many_spans_are_joined_like_a_plain_comparison():
    r = random.Random(3)
    spans = lambda n: [("ip", a, a + r.randint(1, 9)) for a in sorted(r.sample(range(0, 5000, 10), n))]
    base, more = spans(200) + [("card", a + 3, b + 9) for _, a, b in spans(50)], spans(300)
    want = [s for s in more if all(s[2] <= a or s[1] >= b for _, a, b in base)]
    assert sorted(personal_data.all_spans(base, more)) == sorted(base + want)
