"""A detail table, its summary and its quarantine, kept as logs of what each load changed.

A load is one landing day or one batch of a stream. Loads are written in parts,
each with one or many loads, numbered from 0 up:

- ``detail/part=<n>``: the latest version of each order that each load brought.
  The detail table is the latest version of every order over all loads;
- ``summary/part=<n>``: what each load added to the summary and took from it.
  The summary after a load is the sum of all changes up to it;
- ``quarantine/part=<n>``: the malformed lines of each load;
- ``commits/part=<n>``: written last. A part without it does not count, and is
  written anew under the same number.

So a part costs what its loads brought, however large the detail is, and a read
of a few columns of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ordermill.operators.dedup import latest_per_key
from ordermill.operators.parse import rejects
from ordermill.operators.running_summary import changes_by, contribution, finish_summary, next_state
from ordermill.operators.summary import SUMMARY_KEYS
from ordermill.plans.load import latest_detail
from ordermill.plans.workspace import read_if_there
from ordermill.schemas import DETAIL_COLUMNS, REJECT_COLUMNS, SUMMARY_COLUMNS
from ordermill.sources.feed import ARRIVAL_ORDER

VERSION = ["order_id", *ARRIVAL_ORDER, *SUMMARY_KEYS, "qty", "revenue"]


def last_part(spark: SparkSession, out: str) -> int | None:
    """The number of the last finished part under ``out``, None without one."""
    commits = read_if_there(spark, f"{out}/commits")
    return None if commits is None else commits.agg(F.max("part")).first()[0]


def replaced_rows(log: DataFrame | None, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the versions ``new`` change in the detail table that ``log`` holds, load by load.

    ``new`` has one row per load and order, and later loads bring later versions. A
    version counts where it arrived later than the stored one. Returns the rows that
    enter the detail and those that leave it, each with its ``load``. Of the log,
    only a few columns of the orders in ``new`` are read.
    """
    row = F.struct(*VERSION)
    changed = new.select("load", "order_id", row.alias("new"))
    if log is None:
        changed = changed.withColumn("old", F.lit(None).cast(changed.schema["new"].dataType))
    else:
        stored = latest_per_key(log.select(*VERSION).join(new.select("order_id"), "order_id", "left_semi"))
        key = lambda side: F.struct(*[F.col(f"{side}.{k}") for k in ARRIVAL_ORDER])
        changed = changed.join(stored.select("order_id", row.alias("old")), "order_id", "left").where(
            F.col("old").isNull() | (key("new") > key("old")))
    # An order has one row per load here, so the window over it stays small.
    before = F.lag("new").over(Window.partitionBy("order_id").orderBy("load"))
    changed = changed.withColumn("old", F.coalesce(before, "old"))
    return changed.select("load", "new.*"), changed.where(F.col("old").isNotNull()).select("load", "old.*")


def append_part(parsed: DataFrame, load: Column, out: str, part: int) -> None:
    """Write the parsed lines as part ``part``; ``load`` gives the load of a line.

    ``parsed`` is read twice, so it should be stored. Loads are numbered in the order they apply.
    """
    spark = parsed.sparkSession
    parsed = parsed.withColumn("load", load)
    rejects(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/part={part}")
    latest_detail(parsed.where("is_typed"), "load").withColumn("ingestion_ts", F.current_timestamp()).select(
        "load", *DETAIL_COLUMNS, *ARRIVAL_ORDER).write.mode("overwrite").parquet(f"{out}/detail/part={part}")
    log = spark.read.parquet(f"{out}/detail")
    earlier = log.where(F.col("part") < part) if part else None
    entering, leaving = replaced_rows(earlier, spark.read.parquet(f"{out}/detail/part={part}"))
    changes_by("load", contribution(entering, 1, "load"), contribution(leaving, -1, "load")).write.mode("overwrite").parquet(
        f"{out}/summary/part={part}")
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{out}/commits/part={part}")


def summary_after(spark: SparkSession, out: str, load: int | None = None) -> DataFrame:
    """The monthly summary as it stood after ``load``, by default after the last one."""
    log = spark.read.parquet(f"{out}/summary").where(F.col("part") <= last_part(spark, out))
    log = log if load is None else log.where(F.col("load") <= load)
    return finish_summary(next_state(log.drop("part", "load"))).select(*SUMMARY_COLUMNS)


def read_state(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Detail, summary and quarantine after the last finished part."""
    last = last_part(spark, out)
    if last is None:
        raise ValueError(f"nothing is loaded under {out}")
    done = lambda name: spark.read.parquet(f"{out}/{name}").where(F.col("part") <= last)
    return {
        "orders_staging": latest_per_key(done("detail").drop("part", "load")).select(*DETAIL_COLUMNS),
        "orders_summary": summary_after(spark, out),
        "quarantine": done("quarantine").select(*REJECT_COLUMNS),
    }
