"""The monthly category summary kept current by changes: new rows are added to it, replaced ones withdrawn.

Its state has one row per category and month with the exact parts of the
revenue total, so that withdrawing a row leaves nothing of it behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ordermill.functions import MoneyParts, money_parts, money_total
from ordermill.operators.summary import SUMMARY_KEYS

PART_TYPES = ("decimal(38,0)", "decimal(38,0)", "double", "bigint", "bigint", "bigint")


def contribution(rows: DataFrame, sign: int, *kept: str) -> DataFrame:
    """What detail ``rows`` add to the state (``sign`` 1) or take from it (-1), with the columns ``kept``."""
    parts = money_parts(F.col("revenue"))
    return rows.select(
        *kept, *SUMMARY_KEYS, F.lit(sign).cast("bigint").alias("orders"), (F.col("qty") * sign).cast("decimal(38,0)").alias("units"),
        *[(part * sign).cast(kind).alias(name) for (name, part), kind in zip(parts._asdict().items(), PART_TYPES)],
    )


def next_state(*parts: DataFrame) -> DataFrame:
    """The state that earlier states and contributions sum up to, without groups that have no orders left."""
    return _summed(SUMMARY_KEYS, parts).where(F.col("orders") > 0)


def changes_by(column: str, *parts: DataFrame) -> DataFrame:
    """The contributions summed up for each value of ``column``."""
    return _summed([column, *SUMMARY_KEYS], parts)


def _summed(keys: Sequence[str], parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.sum("units").cast("decimal(38,0)").alias("units"),
        *[F.sum(name).cast(kind).alias(name) for name, kind in zip(MoneyParts._fields, PART_TYPES)],
    )


def finish_summary(state: DataFrame) -> DataFrame:
    """The summary's rows from its state; units beyond 64 bits are null."""
    revenue = money_total(MoneyParts(*(F.col(name) for name in MoneyParts._fields)))
    return state.select(
        *SUMMARY_KEYS, F.col("orders").alias("total_orders"), F.col("units").try_cast("bigint").alias("total_units"), revenue.alias("total_revenue"))
