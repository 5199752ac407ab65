"""Latest version of each order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ordermill.sources.feed import ARRIVAL_ORDER


def latest_per_key(
    df: DataFrame, key: Sequence[str] = ("order_id",), order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """The row with the greatest ``order`` for every ``key``.

    ``order`` must be unique within a key. The row is the maximum of a struct
    that starts with the ordering columns, so the rest of the row never
    decides. The aggregate runs partially before the shuffle: a key holding a
    large share of the rows sends one row per input partition, not all of them.
    Columns come back as key, order columns, then the rest.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = df.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)])


def winners_report(valid: DataFrame) -> DataFrame:
    """Per order_id: the winning line (line_id, file_id, line_no) and its
    number of valid versions."""
    best = valid.groupBy("order_id").agg(
        F.max(F.struct(*ARRIVAL_ORDER, "line_id")).alias("_best"), F.count(F.lit(1)).alias("versions"))
    return best.select("order_id", "_best.line_id", "_best.file_id", "_best.line_no", "versions")


def mark_winners(valid: DataFrame) -> DataFrame:
    """Every valid row with ``is_winner``. Winners are found with the top-1
    plan and joined back on the unique line_id, so no task sees a whole hot key."""
    win = latest_per_key(valid.select("order_id", "line_id", "file_id", "line_no", "landed_at"))
    flag = win.select("line_id", F.lit(True).alias("is_winner"))
    return valid.join(flag, "line_id", "left").withColumn(
        "is_winner", F.coalesce(F.col("is_winner"), F.lit(False))
    )
