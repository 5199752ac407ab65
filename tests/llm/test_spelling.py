"""Near words and their forms against comparisons of all pairs, on made-up words."""

import random

import pytest

from ordermill.llm import spelling


def near(a, b):
    """Whether one letter more, less or other makes ``a`` ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def expected(counts):
    out = {}
    forms = {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        out[w] = len(others)
    def root(w):
        return root(forms[w]) if forms[w] else w
    return {(w, forms[w], root(w), n, out[w], counts.get(forms[w])) for w, n in counts.items()}


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, word string")
    return {tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in spelling.group_variants(docs).collect()}


@pytest.mark.parametrize("part", [spelling.PART, 50])
def test_forms_match_a_comparison_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    r = random.Random(6)
    counts = {"".join(r.choices("abé", k=r.randint(5, 8))): r.choice([3, 4, 6, 9, 20]) for _ in range(150)}
    counts |= {"colour": 40, "color": 20, "colur": 9, "colours": 3, "z" * 700: 3, "z" * 701: 7}
    texts = [" ".join(w for w, n in counts.items() for _ in range(n))]
    assert found(spark, texts) == expected(counts)


def test_blocks_and_short_sets_of_queries_change_nothing(monkeypatch):
    r = random.Random(8)
    words = sorted({"".join(r.choices("abc", k=7)) for _ in range(400)})
    shorter = sorted({"".join(r.choices("abcd", k=6)) for _ in range(300)})
    monkeypatch.setattr(spelling, "SLICES", 1)
    monkeypatch.setattr(spelling, "SETS", 100)
    for others in (words, shorter):
        got = sorted(spelling.near_words(words, others))
        assert got == sorted((i, j) for i, a in enumerate(words) for j, b in enumerate(others) if near(a, b))


def test_rare_and_short_words_and_odd_texts(spark):
    assert found(spark, [None, "", "12 ?", "abcd abcd abcd", "abcde abcde"]) == set()
    # The multiplication sign lies among the letters up to U+00FF.
    assert found(spark, ["Apple apple", "APPLE", "äpfel×äpfel×äpfel"]) == {("apple", None, "apple", 3, 0, None)}
