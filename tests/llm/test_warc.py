"""Archives written and read back, on made-up pages."""

import base64
import hashlib

from ordermill.llm import warc

PAGES = "page_id long, url string, html string, refers_to string"


def test_pages_survive_the_round_trip(spark, tmp_path):
    # The magic number inside a payload must not start a record.
    html = ["<p>one</p>", "<p>two</p>", "", None, "é\r\n\r\n\x1f\x8b\x08 WARC/1.1", "<p>one</p>", "long " * 200000]
    rows = [(i, f"http://a.example/{i}\r\nX: y" if i % 2 else None, html[i % len(html)], "x") for i in range(60)]
    docs = spark.createDataFrame(rows, PAGES).repartition(4)
    got = {r["page_id"]: r for r in warc.archive_pages(docs, f"file://{tmp_path}/archives").collect()}
    last = {h or "": i for i, _, h, _ in rows}
    for i, _, h, _ in rows:
        data, original = (h or "").encode(), last[h or ""]
        r = got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if original == i else ("revisit", original))


def test_any_range_size_gives_each_record_once(spark, tmp_path):
    rows = spark.createDataFrame([(i, "u", f"page {i} " * (i % 50), None) for i in range(200)], PAGES.replace("refers_to string", "refers_to long"))
    archives = warc.write_archives(rows.repartition(2), str(tmp_path / "a"))
    for size in (97, 1000, 1 << 20):
        read = warc.read_archives(archives, range_bytes=size).collect()
        assert sorted((r["page_id"], bytes(r["payload"]).decode()) for r in read) == [(i, f"page {i} " * (i % 50)) for i in range(200)]


def test_odd_tables(spark, tmp_path):
    none = spark.createDataFrame([], PAGES)
    assert warc.archive_pages(none, str(tmp_path / "none")).count() == 0
    twice = spark.createDataFrame([(1, "u", "x", "x"), (1, "u", "x", "x"), (None, None, "x", None), (None, None, None, None)], PAGES)
    kinds = sorted((r["page_id"] or 0, r["record_type"]) for r in warc.archive_pages(twice, str(tmp_path / "twice")).collect())
    assert kinds == [(0, "response"), (0, "revisit"), (1, "response"), (1, "response")]
