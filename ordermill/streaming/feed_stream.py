"""Keep the detail table, summary and quarantine current as files land.

The stream reads landed feed rows (line_id, file_id, line_no, line,
landed_at) from a landing folder. Every micro-batch is a load of the change log
(``plans.change_log``): malformed lines are quarantined, an order's stored
version is replaced where a later one arrived (landed_at, file_id, line_no), and
the summary gains the new version's values and loses the old one's.

A batch that is replayed after a stop is written anew under its own number, so
each line takes effect once. Progress lives in the checkpoint folder; restarting
with the same folders resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordermill.operators.parse import parse_lines
from ordermill.plans.change_log import append_part, read_state as read_outputs
from ordermill.plans.load import stored_parse
from ordermill.sources.feed import strip_cr
from ordermill.sources.files import few_listing_tasks

__all__ = ["read_outputs", "run_feed_stream"]

LANDED_SCHEMA = "line_id bigint, file_id bigint, line_no int, line string, landed_at timestamp"


def _data_lines(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("line_no") != 1).select(
        "line_id", "file_id", "line_no", "landed_at", strip_cr(F.col("line")).alias("text")
    )


def _load_batch(landed: DataFrame, batch_id: int, out: str) -> None:
    append_part(stored_parse(parse_lines(_data_lines(landed))), F.lit(batch_id), out, batch_id)


def run_feed_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, batch_bytes: int = 128 << 20) -> None:
    """Process every landed file not processed yet, then stop (available-now trigger).

    Landed files differ much in size and most are small, so a batch is bounded by
    its bytes, not by its files. Calling it again later with the same folders picks
    up newly landed files.
    """
    with few_listing_tasks(spark):
        source = (
            spark.readStream.schema(LANDED_SCHEMA)
            .option("maxBytesPerTrigger", batch_bytes)
            .option("recursiveFileLookup", True)
            .parquet(landing)
        )
        (
            source.writeStream.foreachBatch(lambda landed, batch_id: _load_batch(landed, batch_id, out))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
