"""The streaming load over small landed files, stopped and restarted, against one full load."""

import pytest

from feedutil import feed_from_files
from ordermill.plans.load import FeedLoad
from ordermill.streaming.feed_stream import read_outputs, run_feed_stream

# Made-up orders in twenty files: each order gets a new version every fourth file, one line a file is malformed.
FILES = [f"header\nO{i % 4},2024-0{i % 3 + 1}-05,status {i},{'toys' if i % 5 else 'books'},{i + 1},2.5\nbad line {i}" for i in range(20)]


@pytest.fixture(scope="module")
def streamed(spark, scratch_dir):
    lines, files = feed_from_files(spark, FILES)
    root = f"{scratch_dir}/stream"
    rows = lines.join(files.select("file_id", "landed_at"), "file_id").withColumn("landed", lines.file_id)
    # The later files land first.
    for some in ("file_id > 9", "file_id <= 9"):
        rows.where(some).write.mode("append").partitionBy("landed").parquet(f"{root}/landing")
        run_feed_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
    return FeedLoad(lines, files), read_outputs(spark, f"{root}/out"), spark.read.parquet(f"{root}/out/commits").count()


def _rows(df):
    return sorted(map(str, df.drop("ingestion_ts").collect()))


def test_each_malformed_line_is_quarantined_once(streamed):
    load, got, batches = streamed
    assert _rows(got["quarantine"]) == _rows(load.rejects) and got["quarantine"].count() == 20
    assert batches == 2, "small files share a batch"


def test_detail_equals_a_full_load(streamed):
    load, got, _ = streamed
    assert _rows(got["orders_staging"]) == _rows(load.staging)


def test_summary_equals_a_full_load(streamed):
    load, got, _ = streamed
    assert _rows(got["orders_summary"]) == _rows(load.summary)
