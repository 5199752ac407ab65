"""Loads move and list no more than they need."""

import glob
import os

import pyarrow.parquet as pq

from feedutil import feed_from_files
from ordermill.operators import timeline
from ordermill.plans.load import FeedLoad
from ordermill.plans.workspace import written
from ordermill.sources.feed import with_arrival
from ordermill.sources.files import few_listing_tasks, read_landed_files

# Made-up versions of three orders in six files, a day apart.
FILES = [f"header\na,2024-01-05,{'new' if i < 3 else 'sent'},toys,{i // 2 + 1},2.5\n{'bc'[i % 2]},2024-02-05,new,toys,1,{i}.5" for i in range(6)]


def _most_tasks(spark, group):
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(s.numTasks for s in stages if s)


def test_many_folders_are_listed_by_few_tasks(spark, scratch_dir):
    path = f"{scratch_dir}/many_folders"
    spark.range(80).selectExpr("id", "id as folder").coalesce(1).write.partitionBy("folder").parquet(path)
    spark.sparkContext.setJobGroup("listing", "listing")
    with few_listing_tasks(spark):
        spark.read.option("recursiveFileLookup", True).schema("id bigint").parquet(path)
    assert 1 < _most_tasks(spark, "listing") <= 4 * spark.sparkContext.defaultParallelism


def test_only_latest_versions_get_derived_columns(spark):
    plan = FeedLoad(*feed_from_files(spark, FILES)).staging._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Aggregate", 1)
    assert "AS revenue" in above and "AS revenue" not in below


def test_lines_of_a_long_file_are_numbered_without_sorting_text(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/long")
    manifest = spark.createDataFrame([(n, f"file://{scratch_dir}/long/{name}.csv", 0) for n, name in ((1, "a"), (2, "b"))], "file_id long, uri string, landed_at int")
    for name in "ab":
        with open(f"{scratch_dir}/long/{name}.csv", "w") as f:
            f.write("\n".join(f"{name}{i}" for i in range(1, 501)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines, _ = read_landed_files(spark, manifest, root=f"{scratch_dir}/long")
        assert {(r.file_id, r.line_no, r.line) for r in lines.collect()} == {(n, i, f"{name}{i}") for n, name in ((1, "a"), (2, "b")) for i in range(1, 501)}
        assert "RepartitionByExpression" not in lines._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_ranks_start_anew_within_a_group_of_files(spark):
    lines, files = feed_from_files(spark, FILES)
    got = with_arrival(lines.where("line_no > 1").select("file_id", "line_no"), lines, files.selectExpr("*", "file_id > 2 as late"), "late")
    assert sorted((r.late, r.arrival) for r in got.collect()) == [(False, n) for n in range(1, 5)] + [(True, n) for n in range(1, 9)]


def test_csv_files_in_many_folders_are_listed_by_few_tasks(spark, scratch_dir):
    path = f"{scratch_dir}/many_csv"
    spark.range(80).selectExpr("string(id)", "id as folder").coalesce(1).write.partitionBy("folder").text(path)
    manifest = spark.createDataFrame([], "file_id long, uri string, landed_at timestamp")
    spark.sparkContext.setJobGroup("listing csv", "listing csv")
    read_landed_files(spark, manifest, root=path)
    assert 1 < _most_tasks(spark, "listing csv") <= 4 * spark.sparkContext.defaultParallelism


def test_stored_lines_are_compressed_well(spark):
    part = next(iter(written(spark.range(5), "small").inputFiles())).removeprefix("file:")
    assert pq.ParquetFile(part).metadata.row_group(0).column(0).compression == "ZSTD"


def test_history_of_orders_with_many_versions_is_the_same(spark):
    typed = FeedLoad(*feed_from_files(spark, FILES)).typed
    by_window, mixed = (sorted(map(str, timeline.staging_history(typed, many).collect())) for many in (100, 3))
    assert by_window == mixed and len(by_window) == 10
