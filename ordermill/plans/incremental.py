"""Load the feed by landing days, restartable after any day.

Each landing day is a load of its own in the change log (``change_log``): its
versions replace stored ones that arrived earlier, the summary changes with it,
and its malformed lines are quarantined. ``loaded`` records each load's files.

A run takes all days with files not yet recorded, in ascending order. Days that
wait together are parsed and written together, which costs one pass over their
lines instead of one per day. A run that stopped half way is redone, and a file
that turns up for an earlier day is simply part of a later load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordermill.operators.quality import utc_date
from ordermill.plans.change_log import append_part, last_part, read_state
from ordermill.plans.load import FeedLoad

__all__ = ["load_by_day", "read_state"]


def load_by_day(
    spark: SparkSession, lines: DataFrame, files: DataFrame, out: str, max_days: int | None = None
) -> int:
    """Load pending landing days in order; stop after ``max_days`` days. Returns days loaded."""
    pending = files.select("file_id", "landed_at", utc_date(F.col("landed_at")).alias("day"))
    last, first = last_part(spark, out), 1
    if last is not None:
        loaded = spark.read.parquet(f"{out}/loaded").where(F.col("part") <= last)
        pending = pending.join(loaded.select("file_id"), "file_id", "left_anti")
        first = loaded.agg(F.max("load")).first()[0] + 1
    days = [r.day for r in pending.select("day").distinct().orderBy("day").collect()][:max_days]
    if not days:
        return 0
    numbers = spark.createDataFrame([(day, first + i) for i, day in enumerate(days)], "day date, load int")
    now = pending.join(F.broadcast(numbers), "day")
    # The join with the pending files picks the lines; the range lets the scan skip what lies outside.
    lo, hi = now.agg(F.min("file_id"), F.max("file_id")).first()
    parsed = FeedLoad(lines.where(F.col("file_id").between(lo, hi)), now).parsed_once().parsed
    part = 0 if last is None else last + 1
    now.select("file_id", "load").write.mode("overwrite").parquet(f"{out}/loaded/part={part}")
    parsed = parsed.withColumn("day", utc_date(F.col("landed_at"))).join(F.broadcast(numbers), "day").drop("day")
    append_part(parsed, F.col("load"), out, part)
    return len(days)
