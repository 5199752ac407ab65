"""The landed feed as tables: one row per physical line and one per landed file.

A landed CSV file is recorded as its lines (``line_id, file_id, line_no,
line``) and a file row (``file_id, path, landed_at, exporter``). Arrival order
is ``landed_at``, then ``file_id``, then ``line_no``; line 1 of every file is
its header, whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ordermill.operators.sequence import broadcast_if_small, running_index, running_sum_before

# Arrival order of data lines: files by landing time then id, lines by number.
ARRIVAL_ORDER = ("landed_at", "file_id", "line_no")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The ``order_lines`` and ``order_files`` tables of a feed folder."""
    return read_table(spark, folder, "order_lines"), read_table(spark, folder, "order_files")


def strip_cr(c: Column) -> Column:
    """Remove one trailing carriage return (CRLF files keep it after the split on LF)."""
    return F.regexp_replace(c, "\r\\z", "")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster's cores when a scan gives fewer splits.

    Parsing is CPU-bound; a feed stored in one or two large row groups would
    otherwise be parsed by one or two tasks. Large inputs already have more
    splits than cores and are left untouched (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line of a listed file except its first, with the file's landing time.

    Columns: line_id, file_id, line_no, landed_at, text. Lines of files missing
    from ``files`` are left out (inner join); the file table is one row per
    file, so adaptive execution broadcasts it when it is small and shuffles
    otherwise.
    """
    return (
        spread(lines.where(F.col("line_no") != 1))
        .join(files.select("file_id", "landed_at"), "file_id")
        .select("line_id", "file_id", "line_no", "landed_at", strip_cr(F.col("line")).alias("text"))
    )


def with_arrival(rows: DataFrame, lines: DataFrame, files: DataFrame, within: str | None = None) -> DataFrame:
    """``rows`` (with ``file_id`` and ``line_no``) with ``arrival``, the 1-based rank of a data line among all of the feed.

    A line's rank is the number of lines in earlier files plus its place in its
    own, so ranks come from line counts and no text is sorted. Only files whose
    line numbers have gaps get their lines numbered.

    ``within`` names a column of ``files`` that only grows in order of arrival, such
    as a month. Ranks then start anew for each of its values, and the rows get it too.
    """
    extra = [within] if within else []
    counts = lines.where(F.col("line_no") != 1).groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"), F.max("line_no").alias("_last"))
    placed = running_sum_before(counts.join(files.select("file_id", "landed_at", *extra), "file_id"), ("landed_at", "file_id"), "_n", "_before")
    if within:
        placed = placed.withColumn("_before", F.col("_before") - F.min("_before").over(Window.partitionBy(within)))
    out = rows.join(broadcast_if_small(placed.select("file_id", "_before", *extra)), "file_id")
    place = F.col("line_no") - 1
    gaps = placed.where(F.col("_last") != F.col("_n") + 1).select("file_id")
    if not gaps.isEmpty():
        own = running_index(lines.where(F.col("line_no") != 1).join(gaps, "file_id", "left_semi").select("file_id", "line_no"),
                            ["line_no"], "file_id", "_place")
        out, place = out.join(own, ["file_id", "line_no"], "left"), F.coalesce("_place", place)
    return out.withColumn("arrival", F.col("_before") + place).select(*rows.columns, *extra, "arrival")


def first_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Line 1 of every listed file: file_id, path, landed_at, first_line (CR removed)."""
    return (
        lines.where(F.col("line_no") == 1)
        .join(files.select("file_id", "path", "landed_at"), "file_id")
        .select("file_id", "path", "landed_at", strip_cr(F.col("line")).alias("first_line"))
    )


# DuckDB SQL over order_lines and order_files stating the data lines in
# arrival order (the result of the scan plus its arrival rank), used as an
# independent check.
SCAN_ORDER_LINES_SQL = """
SELECT l.line_id, l.file_id, l.line_no,
       CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS text,
       row_number() OVER (ORDER BY f.landed_at, l.file_id, l.line_no) AS arrival
FROM order_lines l JOIN order_files f ON l.file_id = f.file_id
WHERE l.line_no <> 1
"""
