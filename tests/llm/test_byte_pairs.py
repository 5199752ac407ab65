"""Token ids and texts against the tokenizers library, on made-up texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ordermill.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    r = random.Random(4)
    alphabet = "aabetihoner's.<|> \n\tÜßé漢12😀  "
    texts = ["".join(r.choice(alphabet) for _ in range(r.randint(0, 50))) for _ in range(3000)]
    return texts + ["", " ", "a" * 3000, "ab" * 2000, "the" * 1000, " " * 500 + "x", "<|endoftext|>and<|endoftext|> more",
                    "'S'll we've", "word " * 20000, "\r\n\r\n  end", "\x00\x7f"]


def test_ids_equal_the_library(path):
    texts, tokens = made_up_texts(), byte_pairs.vocabulary(path)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    got = [memoryview(ids).cast("i").tolist() for ids in tokens.encode(texts, {})]
    assert got == want


def test_replayed_merges_equal_verified_guesses(path):
    tokens = byte_pairs.vocabulary(path)
    words = sorted({w for t in made_up_texts() for w in tokens.words(t)} - set(tokens.special))
    assert tokens.encode_words(words) == [tokens.replay(w.encode()) for w in words]
    long = "".join(random.Random(2).choices("abcdeth", k=400)).encode()
    assert tokens._replay_long(long[:60]) == tokens.replay(long[:60])


def test_texts_come_back(spark, path):
    rows = [(i, t, [9], "x") for i, t in enumerate(made_up_texts())] + [(None, None, None, None), (1, "twice", None, "x"), (1, "twice", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, tokens string")
    encoded = byte_pairs.encode_texts(docs, path)
    assert encoded.columns == ["doc_id", "ids"]
    got = byte_pairs.decode_ids(encoded, path).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in got), key=key) == sorted(((i, t or "") for i, t, *_ in rows), key=key)
    assert byte_pairs.decode_ids(encoded.where("false"), path).count() == 0


def test_ids_cut_inside_a_character_decode_to_a_mark(path):
    tokens = byte_pairs.vocabulary(path)
    ids = memoryview(next(tokens.encode(["😀"], {}))).cast("i").tolist()
    assert byte_pairs.text_of(ids[:1], tokens.bytes) == Tokenizer.from_file(path).decode(ids[:1], skip_special_tokens=False)
