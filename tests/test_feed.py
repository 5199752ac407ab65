"""Whole-feed checks at sf0.01: brute force, laws between stages, scans."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import Window, functions as F

from ordermill import jobs
from ordermill.operators.sequence import running_index, running_max_before
import bruteforce as bf


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def expected(sf):
    lines = pd.read_parquet(f"{sf}/order_lines.parquet")
    files = pd.read_parquet(f"{sf}/order_files.parquet")
    return bf.load(lines, files)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_detail_and_summary_match_brute_force(spark, sf, expected):
    rejects, valid, staging, summary = expected
    got = {r.order_id: r.asDict() for r in jobs.orders_staging(spark, sf).collect()}
    want = {d["order_id"]: d for d in staging}
    assert set(got) == set(want)
    for k, d in want.items():
        for c, v in d.items():
            if c != "line_id" and not c.startswith("_"):
                assert _same(got[k][c], v), (k, c)
    keys = ("category", "order_year", "order_month")
    got_s = {tuple(r[k] for k in keys): r.asDict() for r in jobs.orders_summary(spark, sf).collect()}
    want_s = {tuple(d[k] for k in keys): d for d in summary}
    assert set(got_s) == set(want_s)
    for k, d in want_s.items():
        assert all(_same(got_s[k][c], v) for c, v in d.items()), k
    got_r = {r.line_id: r.asDict() for r in jobs.parse_rejects(spark, sf).collect()}
    assert got_r == {d["line_id"]: d for d in rejects}


def test_load_balances(spark, sf):
    row = jobs.load_reconciliation(spark, sf).collect()[0]
    assert row.balanced
    funnel = jobs.load_funnel_by_file(spark, sf)
    bad = funnel.where(
        F.col("lines") != F.col("headers") + F.col("rejected") + F.col("filtered") + F.col("superseded") + F.col("kept")
    )
    assert bad.count() == 0
    assert funnel.agg(F.sum("kept")).collect()[0][0] == row.detail_rows


def test_scan_arrival_is_a_permutation(spark, sf):
    scan = jobs.scan_order_lines(spark, sf)
    n = scan.count()
    stats = scan.agg(F.min("arrival"), F.max("arrival"), F.count_distinct("arrival")).collect()[0]
    assert tuple(stats) == (1, n, n)
    # Arrival order agrees with (landed_at, file_id, line_no).
    files = spark.read.parquet(f"{sf}/order_files.parquet").select("file_id", "landed_at")
    w = Window.orderBy("landed_at", "file_id", "line_no")
    check = scan.join(files, "file_id").withColumn("rn", F.row_number().over(w))
    assert check.where(F.col("rn") != F.col("arrival")).count() == 0


def test_arrival_is_copied_from_the_scan(spark, sf):
    scan = jobs.scan_order_lines(spark, sf).select("line_id", F.col("arrival").alias("scan_arrival"))
    for job in (jobs.typed_order_records, jobs.filter_valid_orders):
        rows = job(spark, sf).select("line_id", "arrival").join(scan, "line_id")
        assert rows.where(F.col("arrival") != F.col("scan_arrival")).count() == 0
        assert rows.count() == job(spark, sf).count()


def test_versions_agree_with_dedup(spark, sf):
    hist = jobs.order_version_history(spark, sf)
    win = jobs.dedup_latest(spark, sf)
    current = hist.where("is_current").select("order_id", "line_id", "version")
    joined = current.join(win, "order_id")
    assert joined.count() == win.count()
    assert joined.where((F.col("version") != F.col("versions"))).count() == 0
    assert hist.where("version = 1 and prev_status is not null").count() == 0
    sup = jobs.superseded_versions(spark, sf)
    assert sup.count() == hist.count() - win.count()


def test_running_index_matches_window(spark):
    # A hot segment holding most rows, spread over many range partitions.
    rows = [("hot" if i % 3 else f"k{i % 17}", i, f"s{i % 5}") for i in range(3000)]
    df = spark.createDataFrame(rows, "seg string, t int, s string")
    got = running_index(df, ["t"], segment_col="seg", index_col="idx", lag_cols=("s",), num_partitions=13)
    w = Window.partitionBy("seg").orderBy("t")
    want = df.withColumn("idx", F.row_number().over(w)).withColumn("prev_s", F.lag("s").over(w))
    diff = got.select("seg", "t", "idx", "prev_s").exceptAll(want.select("seg", "t", "idx", "prev_s"))
    assert diff.count() == 0
    plain = running_index(df, ["seg", "t"], index_col="idx", num_partitions=7)
    assert sorted(r.idx for r in plain.collect()) == list(range(1, 3001))


def test_running_max_before_matches_window(spark):
    rows = [(i, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "t int, v int")
    got = running_max_before(df, ["t"], "v", "m", num_partitions=9)
    w = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert got.select("t", "v", "m").exceptAll(want).count() == 0


def test_resent_files_match_brute_force(spark, sf):
    lines = pd.read_parquet(f"{sf}/order_lines.parquet")
    files = pd.read_parquet(f"{sf}/order_files.parquet").sort_values(["landed_at", "file_id"])
    content = {fid: tuple(g.sort_values("line_no").line) for fid, g in lines.groupby("file_id")}
    seen, want = {}, {}
    for fid, path in zip(files.file_id, files.path):
        c = content.get(fid)
        if not c:
            continue
        if c in seen:
            want[fid] = (seen[c][0], path == seen[c][1])
        else:
            seen[c] = (fid, path)
    got = {r.file_id: (r.original_file_id, r.same_path) for r in jobs.resent_files(spark, sf).collect()}
    assert got == want


def test_odd_tables_match_brute_force(spark, data_dir):
    """The small copy with nulls, repeated rows and repeated keys, when present."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    lines = pd.read_parquet(f"{odd}/order_lines.parquet")
    files = pd.read_parquet(f"{odd}/order_files.parquet")
    rejects, _, staging, summary = bf.load(lines, files)
    got = {r.order_id: r.asDict() for r in jobs.orders_staging(spark, odd).collect()}
    assert set(got) == {d["order_id"] for d in staging}
    for d in staging:
        for c, v in d.items():
            if c != "line_id" and not c.startswith("_"):
                assert _same(got[d["order_id"]][c], v), (d["order_id"], c)
    assert jobs.orders_summary(spark, odd).count() == len(summary)
    assert jobs.parse_rejects(spark, odd).count() == len(rejects)
