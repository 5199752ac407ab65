"""Reading landed CSV files as a table of lines.

A manifest lists the files to read (``file_id``, ``uri``, ``landed_at``); the
URIs may be on any Hadoop file system (local, HDFS, object stores). Lines are
split on LF only, so a CR stays at the end of CRLF lines, and each line gets
its 1-based number within its file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ordermill.operators.sequence import broadcast_if_small, running_index

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside, many folders or files are listed by four tasks a core, not by a task each."""
    before = spark.conf.get(LISTING, None)
    spark.conf.set(LISTING, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LISTING)
        else:
            spark.conf.set(LISTING, before)


def _canonical(uri):
    """URIs with an empty authority ('file:///x') in the form Spark reports ('file:/x')."""
    return F.regexp_replace(uri, "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def read_landed_files(
    spark: SparkSession, manifest: DataFrame, root: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return (lines, files) tables for the files of ``manifest``.

    With ``root`` the whole folder is read recursively (Spark lists large
    folders in parallel) and files are matched to the manifest by path, so no
    list of file names passes through the driver; without it the manifest's
    URIs are read directly, which suits a modest number of files.

    Line numbers follow the byte order of each file: the text reader gives
    each split's lines in order, so a line's number is its place in its split
    plus the lines of the file's earlier splits. Only counts per split are
    shuffled, no text. The lines are kept, so that counts and places come from
    one scan. line_id is file_id * 2^32 + line_no.
    """
    reader = spark.read.option("lineSep", "\n")
    if root is not None:
        with few_listing_tasks(spark):
            source = reader.option("recursiveFileLookup", True).text(root)
    else:
        uris = [r.uri for r in manifest.select("uri").distinct().collect()]
        if not uris:
            empty = spark.createDataFrame([], "line_id bigint, file_id bigint, line_no int, line string")
            return empty, manifest.select("file_id", F.col("uri").alias("path"), "landed_at")
        with few_listing_tasks(spark):
            source = reader.text(uris)
    raw = (
        source
        .select(
            F.col("value").alias("line"),
            _canonical(F.col("_metadata.file_path")).alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    places = splits.select("_path", "_block", (before + 1 - F.col("_start")).alias("_shift")).join(
        manifest.select("file_id", _canonical(F.col("uri")).alias("_path")), "_path")
    line_no = F.col("_pos") + F.col("_shift")
    lines = raw.join(broadcast_if_small(places), ["_path", "_block"]).select(
        (F.col("file_id") * F.lit(1 << 32) + line_no).alias("line_id"),
        "file_id",
        line_no.cast("int").alias("line_no"),
        "line",
    )
    files = manifest.select("file_id", F.col("uri").alias("path"), "landed_at")
    return lines, files


def read_csv_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(lines, files) tables of the CSV files that ``path`` names: a file, a folder or a pattern.

    Files arrive in the order of their paths, so names should start with a date or
    number that sorts. All count as landed when they are read. Files are listed
    without opening them; names that start with _ or . are passed over.
    """
    with few_listing_tasks(spark):
        found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    listed = found.select(F.col("_metadata.file_path").alias("uri"))
    manifest = running_index(listed, ["uri"], index_col="file_id").withColumn("landed_at", F.lit(datetime.now(timezone.utc)))
    return read_landed_files(spark, manifest, root=path)
