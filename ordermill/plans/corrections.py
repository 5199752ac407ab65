"""Corrections of a finished load without loading everything again.

A finished load is a folder with ``detail``, ``summary`` and ``quarantine``. Its
detail keeps when each order's line arrived, so that later corrections know which
version is newer. A correction reads one such folder and writes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordermill.operators.parse import rejects, repair_quantities
from ordermill.operators.summary import summarize
from ordermill.plans.load import FeedLoad, latest_detail
from ordermill.schemas import DETAIL_COLUMNS, SUMMARY_COLUMNS
from ordermill.sources.feed import ARRIVAL_ORDER


def merge_by_arrival(base: DataFrame, new: DataFrame) -> DataFrame:
    """Per order_id, the row with the later arrival of ``base`` and ``new``."""
    cols = new.columns
    joined = base.select("order_id", F.struct(*cols).alias("o")).join(
        new.select("order_id", F.struct(*cols).alias("n")), "order_id", "full"
    )
    newer = F.col("o").isNull() | (
        F.col("n").isNotNull()
        & (F.struct(*[F.col(f"n.{k}") for k in ARRIVAL_ORDER]) > F.struct(*[F.col(f"o.{k}") for k in ARRIVAL_ORDER]))
    )
    return joined.select(F.when(newer, F.col("n")).otherwise(F.col("o")).alias("r")).select("r.*")


def _detail(typed: DataFrame, ingestion_ts: F.Column) -> DataFrame:
    return latest_detail(typed).withColumn("ingestion_ts", ingestion_ts).select(*DETAIL_COLUMNS, *ARRIVAL_ORDER)


def _write(detail: DataFrame, quarantine: DataFrame, out: str) -> None:
    """Write the three tables of a finished load, replacing what ``out`` held."""
    detail.write.mode("overwrite").parquet(f"{out}/detail")
    written = detail.sparkSession.read.schema(detail.schema).parquet(f"{out}/detail")
    summarize(written).select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(f"{out}/summary")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")


def finish_load(load: FeedLoad, out: str) -> None:
    """Load everything and write it as a finished load."""
    load = load.parsed_once()
    _write(_detail(load.typed, load.ingestion_ts), load.rejects, out)


def read_load(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """``orders_staging``, ``orders_summary`` and ``quarantine`` of a finished load."""
    return {
        "orders_staging": spark.read.parquet(f"{folder}/detail").select(*DETAIL_COLUMNS),
        "orders_summary": spark.read.parquet(f"{folder}/summary"),
        "quarantine": spark.read.parquet(f"{folder}/quarantine"),
    }


def replay_quarantine(lines: DataFrame, files: DataFrame, finished: str, out: str) -> None:
    """Load the quarantined lines of ``finished`` whose quantity can be repaired; write the result to ``out``.

    Only quarantined lines are read from ``lines`` and parsed. Each takes its own
    place in the order of arrival: it replaces an earlier version of its order,
    never a later one. What cannot be repaired stays in quarantine, so a second
    replay finds nothing to do.
    """
    spark = lines.sparkSession
    quarantine = spark.read.parquet(f"{finished}/quarantine")
    load = FeedLoad(lines.join(quarantine.select("line_id"), "line_id", "left_semi"), files)
    repaired = repair_quantities(load.parsed)
    new = _detail(repaired.where("is_typed"), load.ingestion_ts)
    _write(merge_by_arrival(spark.read.parquet(f"{finished}/detail"), new), rejects(repaired), out)


def retract_files(lines: DataFrame, files: DataFrame, listed: DataFrame, finished: str, out: str) -> None:
    """Take the files in ``listed`` (``file_id``) out of ``finished`` as if they had never landed; write the result to ``out``.

    Orders whose line came from one of them fall back to their latest valid
    version in the other files, or go if there is none. All other rows stay.
    """
    spark = lines.sparkSession
    detail = spark.read.parquet(f"{finished}/detail")
    affected = detail.join(listed, "file_id", "left_semi").select("order_id")
    load = FeedLoad(lines.join(listed, "file_id", "left_anti"), files)
    again = _detail(load.typed.join(affected, "order_id", "left_semi"), load.ingestion_ts)
    kept = spark.read.parquet(f"{finished}/quarantine").join(listed, "file_id", "left_anti")
    _write(detail.join(listed, "file_id", "left_anti").select(*again.columns).unionByName(again), kept, out)
