"""Build small feed tables (order_lines, order_files) from CSV text in tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession


def feed_from_files(spark: SparkSession, files: list[str], days_apart: bool = False):
    """One landed file per text; files land one hour (or one day) apart in list order."""
    line_rows, file_rows = [], []
    line_id = 1
    for fid, content in enumerate(files, start=1):
        step = timedelta(days=fid) if days_apart else timedelta(hours=fid)
        landed = datetime(2024, 1, 1, tzinfo=timezone.utc) + step
        file_rows.append((fid, f"s3://bucket/landing/file{fid}.csv", landed, "test"))
        if content == "":
            continue
        for no, line in enumerate(content.split("\n"), start=1):
            line_rows.append((line_id, fid, no, line))
            line_id += 1
    lines = spark.createDataFrame(line_rows, "line_id bigint, file_id bigint, line_no int, line string")
    files_df = spark.createDataFrame(file_rows, "file_id bigint, path string, landed_at timestamp, exporter string")
    return lines, files_df


def counted(df):
    """``df``, and an accumulator that counts its rows each time they are computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen
