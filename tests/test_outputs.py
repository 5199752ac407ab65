"""Tables, quarantine and totals: what stays when a write is repeated or fails."""

import os

import pytest
from pyspark.sql import functions as F

from ordermill import jobs
from ordermill.functions import exact_money_sum, unit_sum
from ordermill.operators.dedup import latest_per_key
from ordermill.plans.workspace import qualified, run_folder


def test_large_totals_stay_exact(spark):
    values = spark.createDataFrame([("a", 6e19), ("a", 6e19), ("b", 0.1), ("b", 0.2), ("b", -0.305), ("c", 1e30), ("c", 1.0)], "k string, v double")
    got = {r.k: r.t for r in values.repartition(4).groupBy("k").agg(exact_money_sum(F.col("v")).alias("t")).collect()}
    assert got == {"a": 1.2e20, "b": 0.0, "c": 1e30}


def test_unit_overflow_gives_null(spark):
    units = spark.createDataFrame([(1, 2**62), (1, 2**62), (2, 5)], "k int, n long")
    assert {r.k: r.n for r in units.groupBy("k").agg(unit_sum(F.col("n")).alias("n")).collect()} == {1: None, 2: 5}


def test_no_raw_text_in_the_shuffle(spark, data_dir):
    staging = jobs.load(spark, os.path.join(data_dir, "sf0.001")).staging
    plan = staging._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "order_id" in aggregate and "text#" not in aggregate and "f1#" not in aggregate
    assert latest_per_key(staging.select("order_id", "qty"), order=["qty"]).columns == ["order_id", "qty"]


def test_merged_rows_take_the_newer_side(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    old = {r.order_id: r for r in spark.read.parquet(f"{folder}/staging_orders.parquet").collect()}
    files = {r.file_id: r.landed_at for r in spark.read.parquet(f"{folder}/order_files.parquet").collect()}
    won = {r.order_id: r for r in jobs.dedup_latest(spark, folder).collect()}
    new = {r.order_id: r for r in jobs.orders_staging(spark, folder).collect()}
    merged = {r.order_id: r for r in jobs.merge_into_staging(spark, folder).collect()}
    assert set(merged) == set(old) | set(new)
    for key, row in merged.items():
        landed = files[won[key].file_id] if key in won else None
        want = old[key] if landed is None or key in old and old[key].ingestion_ts > landed else new[key]
        assert (row.status, row.qty, row.order_date) == (want.status, want.qty, want.order_date)


def test_work_folders_name_their_file_system(spark):
    assert "://" not in spark.conf.get("spark.checkpoint.dir") and run_folder(spark, "some").startswith("file:/")
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    usual = settings.get("fs.defaultFS")
    settings.set("fs.viewfs.mounttable.shared.link./work", "file:///tmp")
    settings.set("fs.defaultFS", "viewfs://shared/")
    try:
        assert qualified(spark, "/work/some") == "viewfs://shared/work/some"
        assert qualified(spark, "file:///tmp/some") == "file:/tmp/some"
    finally:
        settings.set("fs.defaultFS", usual)
