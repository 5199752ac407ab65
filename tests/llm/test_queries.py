"""The corpus queries and the pipeline on a folder of small tables, made up for the test."""

import base64
import hashlib
import os
import random
import zlib

import pytest

import corpus_pipeline
from ordermill.llm import queries
from tests.llm.test_counting_operators import plain_counts, words
from tests.llm.test_text_operators import plain_groups, plain_hits, plain_spans, sentence

R = random.Random(11)
ITEMS = [(i, sentence(R, 30)) for i in range(4)] + [(9, None), (10, "")]
GOOD = {i: sentence(R, 60) for i in range(40)}
BAD = {i: " ".join(R.choice(("###", "$$ $$", "|| |", "%% &&", "<<")) for _ in range(60)) for i in range(100, 140)}
COPIES = {200 + i: GOOD[i].upper() for i in range(5)}
CONTAMINATED = {300: f"{sentence(R, 9)} {ITEMS[1][1]} {sentence(R, 9)}"}
PERSONAL = {310: f"{sentence(R, 40)} call +44 20 7946 0018 or write to someone@example.org {sentence(R, 20)}"}
ODD = {400: None, 401: "", 402: "short", 403: "released under the MIT License"}
DOCS = GOOD | BAD | COPIES | CONTAMINATED | PERSONAL | ODD


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    marks = [(i, int(i in GOOD), int(i in BAD)) for i in [*GOOD, *BAD]] + [(0, 1, 0), (None, 1, 1), (5000, None, None)]
    pages = [(i, f"http://a.example/{i}", t) for i, t in enumerate(["<p>one</p>", "<p>one</p>", "", None, "é"])]
    tables = {
        "documents": ([(i, t, "en", "web", None if t is None else len(t)) for i, t in DOCS.items()],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (marks, "doc_id long, quality int, toxic int"),
        "benchmark": (ITEMS, "item_id long, text string"),
        "pages": (pages, "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_of(df, columns):
    """Rows by id, after a look at the names and types of the columns."""
    assert ", ".join(f"{n} {t}" for n, t in df.dtypes).startswith(columns)
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_license_notices(spark, folder):
    got = rows_of(queries.license_notices(spark, folder), "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, "
                  "last_word bigint, base_labels string, labels string, score double")
    assert {i: r.n_words for i, r in got.items()} == {i: len(words(t)) for i, t in DOCS.items()}
    assert [i for i, r in got.items() if r.n_base] == [403] and tuple(got[403][2:6]) == (1, 3, 3, "mit")


def test_benchmark_overlap(spark, folder):
    got = rows_of(queries.benchmark_overlap(spark, folder), "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, "
                  "items_sha256 string, contaminated boolean")
    for i, t in DOCS.items():
        n, hit, items = plain_hits(t, ITEMS)
        assert tuple(got[i]) == (i, n, hit, len(items), sha256(",".join(items)), hit > 0 and 20 * hit >= n)
    assert [i for i, r in got.items() if r.contaminated] == [300]


def test_rule_verdicts(spark, folder):
    got = rows_of(queries.rule_verdicts(spark, folder), "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
                  "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean")
    assert {i: tuple(r[1:6]) for i, r in got.items()} == {i: plain_counts(t) for i, t in DOCS.items()}


def test_shard_places(spark, folder):
    got = rows_of(queries.shard_places(spark, folder), "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
                  "slot bigint, grown_shard int")
    for i, t in DOCS.items():
        data = (t or "").encode()
        assert (got[i].size, got[i].text_crc32, got[i].law) == (len(data) + 1, zlib.crc32(data), "rows")


@pytest.mark.parametrize("query, folds, held_out, likely", [(queries.quality_scores, 5, 0, GOOD), (queries.toxicity_scores, 4, 2, BAD)])
def test_scores(spark, folder, query, folds, held_out, likely):
    got = rows_of(query(spark, folder), "doc_id bigint, held_out boolean, score double, predicted int")
    for i in DOCS:
        assert got[i].held_out == (zlib.crc32(str(i).encode()) % folds == held_out)
        assert 0 <= got[i].score <= 1 and got[i].predicted == int(got[i].score >= 0.3)
    assert all(got[i].predicted == int(i in likely) for i in [*GOOD, *BAD])


def test_personal_data_spans(spark, folder):
    got = rows_of(queries.personal_data_spans(spark, folder), "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
                  "n_phone bigint, base_sha256 string, spans string")
    for i, t in DOCS.items():
        base = [f"{k}:{a}:{b}" for k, a, b in plain_spans(t or "")]
        assert got[i].base_sha256 == sha256(",".join(base)) and set(base) <= set(got[i].spans.split(","))
    assert tuple(got[310][1:5]) == (1, 0, 0, 1)


def test_near_duplicate_groups(spark, folder):
    got = rows_of(queries.near_duplicate_groups(spark, folder), "doc_id bigint, n_shingles bigint, component_id bigint")
    assert {i: tuple(r[1:]) for i, r in got.items()} == plain_groups(list(DOCS.items()))


def test_page_archives(spark, folder):
    got = rows_of(queries.page_archives(spark, folder), "page_id bigint, payload_bytes bigint, payload_digest string, "
                  "record_type string, refers_to bigint")
    digest = base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    assert tuple(got[4]) == (4, 2, digest, "response", None)
    assert [got[i].refers_to for i in range(4)] == [1, None, 3, None]


def test_token_round_trip(spark, folder):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = rows_of(queries.token_round_trip(spark, folder), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    for i, t in DOCS.items():
        ids = whole.encode(t or "", add_special_tokens=False).ids
        assert tuple(got[i]) == (i, len(ids), sha256(",".join(map(str, ids))), sha256(t or ""))


def test_the_pipeline_keeps_clean_documents_once(spark, folder):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    assert kept - set(ODD) == {*GOOD, *PERSONAL}
    ids = memoryview(b"".join(r.ids for r in sorted(pieces, key=lambda r: r.start) if r.doc_id == 310)).cast("I").tolist()
    hidden = PERSONAL[310].replace("+44 20 7946 0018", "[phone]").replace("someone@example.org", "[email]")
    assert ids == [*whole.encode(hidden, add_special_tokens=False).ids, 2]
