"""Approximate aggregates: distinct orders, revenue percentiles, heavy order ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordermill.plans.workspace import written

# Below this estimate a month's distinct count is recomputed exactly.
EXACT_BELOW = 1000


def approx_distinct_orders_monthly(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct order ids per order month by HyperLogLog++, exact for small months.

    The sketch merges map-side, so a hot month never gathers its ids. Months
    whose estimate is small are recounted exactly: their rows are few by
    definition of the threshold's distinct count. Both counts read the ids from
    the work folder, so that the feed is parsed once.
    """
    dated = written(valid.where(F.col("order_year").isNotNull()).select("order_year", "order_month", "order_id"), "order_months")
    est = dated.groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("order_id", rsd).alias("approx")
    )
    small = est.where(F.col("approx") < EXACT_BELOW).select("order_year", "order_month")
    exact = (
        dated.join(small, ["order_year", "order_month"])
        .groupBy("order_year", "order_month")
        .agg(F.count_distinct("order_id").alias("exact"))
    )
    return est.join(exact, ["order_year", "order_month"], "left").select(
        "order_year", "order_month",
        F.coalesce(F.col("exact"), F.col("approx")).cast("bigint").alias("distinct_orders"),
    )


def approx_revenue_percentiles(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of finite revenue per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; with
    ``accuracy`` 10000 the rank error is at most n/10000.
    """
    finite = detail.where(~F.isnan("revenue") & (F.abs(F.col("revenue")) != F.lit(float("inf"))))
    g = finite.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return g.select(
        "category", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99")
    )


def heavy_order_ids(typed: DataFrame, share: float = 0.0075) -> DataFrame:
    """Order ids on at least ``share`` of the typed lines, with their line counts.

    Counts are exact (a partial-then-final hash aggregate, so hot ids combine
    before the shuffle); the line total is a single scalar.
    """
    total = typed.count()
    counts = typed.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= F.lit(share * total))
