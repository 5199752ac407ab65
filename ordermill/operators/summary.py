"""Monthly category summary and the reports built on the detail table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ordermill.functions import exact_money_sum, round_half_even_2, strip_text, unit_sum

SUMMARY_KEYS = ("category", "order_year", "order_month")


def summarize(detail: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Orders, units and exact revenue per key; null periods are one group.

    A hash aggregate with a partial step before the shuffle, so a hot group
    costs one partial row per input partition.
    """
    return detail.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        unit_sum(F.col("qty")).alias("total_units"),
        exact_money_sum(F.col("revenue")).alias("total_revenue"),
    )


def summary_rollup(detail: DataFrame) -> DataFrame:
    """Totals at month, year, category and grand-total level in one pass.

    ``rollup`` expands each row once per level before the partial aggregate;
    ``grouping_id`` tells a null period apart from a rolled-up one.
    """
    g = detail.rollup("category", "order_year", "order_month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("total_orders"),
        unit_sum(F.col("qty")).alias("total_units"),
        exact_money_sum(F.col("revenue")).alias("total_revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("month"))
        .when(F.col("_gid") == 1, F.lit("year"))
        .when(F.col("_gid") == 3, F.lit("category"))
        .otherwise(F.lit("total"))
    )
    return g.select(
        level.alias("level"), "category", "order_year", "order_month",
        "total_orders", "total_units", "total_revenue",
    )


def category_revenue_ranking(summary: DataFrame, top: int = 5) -> DataFrame:
    """Top ``top`` categories by revenue per month (NaN ranks first, ties by name)."""
    dated = summary.where(F.col("order_year").isNotNull())
    w = Window.partitionBy("order_year", "order_month").orderBy(
        F.col("total_revenue").desc(), F.col("category").asc()
    )
    return (
        dated.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("order_year", "order_month", "rank", "category", "total_revenue")
    )


def category_month_over_month(summary: DataFrame) -> DataFrame:
    """Each month's revenue beside the same category's previous calendar month."""
    dated = summary.where(F.col("order_year").isNotNull()).withColumn(
        "_m", F.col("order_year") * 12 + F.col("order_month") - 1
    )
    prev = dated.select(
        "category", (F.col("_m") + 1).alias("_m"), F.col("total_revenue").alias("prev_revenue")
    )
    return dated.join(prev, ["category", "_m"], "left").select(
        "category", "order_year", "order_month", "total_revenue", "prev_revenue",
        F.when(
            F.col("prev_revenue").isNotNull(),
            round_half_even_2(F.col("total_revenue") - F.col("prev_revenue")),
        ).alias("change"),
    )


def monthly_flag_mix(detail: DataFrame) -> DataFrame:
    """Per month: orders and revenue, and counts of business, express and promoted orders."""
    b2b_rev = F.when(F.col("is_b2b"), F.col("revenue"))
    return detail.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_b2b").alias("b2b_orders"),
        F.count_if("is_express").alias("express_orders"),
        F.count_if("has_promotion").alias("promoted_orders"),
        exact_money_sum(F.col("revenue")).alias("revenue"),
        F.coalesce(
            F.when(F.count_if("is_b2b") > 0, exact_money_sum(b2b_rev)), F.lit(0.0)
        ).alias("b2b_revenue"),
    )


def monthly_status_mix(detail: DataFrame) -> DataFrame:
    """Orders, units and revenue per month and current status."""
    return detail.groupBy("order_year", "order_month", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        unit_sum(F.col("qty")).alias("units"),
        exact_money_sum(F.col("revenue")).alias("revenue"),
    )


def promotion_code_counts(detail: DataFrame) -> DataFrame:
    """Orders and revenue per promotion code; each row counts a code once."""
    codes = F.array_distinct(
        F.filter(F.transform(F.split(F.col("promotion_ids"), ",", -1), strip_text), lambda x: x != "")
    )
    exploded = detail.where("has_promotion").select(
        F.explode(codes).alias("code"), "revenue"
    )
    return exploded.groupBy("code").agg(
        F.count(F.lit(1)).alias("orders"), exact_money_sum(F.col("revenue")).alias("revenue")
    )


def is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != float("inf"))


def summary_by_exporter(latest: DataFrame, files: DataFrame) -> DataFrame:
    """Monthly orders, units and revenue per exporter of the file with each order's latest version.

    Revenue is that of finite values; the others are counted in ``nonfinite_orders``.
    """
    revenue = F.col("revenue")
    return latest.join(files.select("file_id", "exporter"), "file_id").groupBy("exporter", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        unit_sum(F.col("qty")).alias("total_units"),
        exact_money_sum(F.when(is_finite(revenue), revenue)).alias("revenue"),
        F.count_if(~is_finite(revenue)).alias("nonfinite_orders"),
    )


def price_outliers(detail: DataFrame, times: float = 10.0) -> DataFrame:
    """Orders whose unit price is ``times`` their category's median or more, or that part of it or less, or not finite.

    The median is exact. Equal prices are counted first, so a category costs
    memory for its distinct prices, not for its orders.
    """
    amount = F.col("amount")
    prices = detail.where(is_finite(amount)).groupBy("category", "amount").agg(F.count(F.lit(1)).alias("_n"))
    usual = prices.groupBy("category").agg(F.percentile("amount", F.lit(0.5), F.col("_n")).alias("usual_price"))
    ratio = F.when(is_finite(amount), amount / F.col("usual_price"))
    return detail.join(usual, "category", "left").withColumn("ratio", ratio).where(
        ~is_finite(amount) | (F.col("ratio") >= times) | (F.col("ratio") <= 1 / times)).select(
        "order_id", "category", "order_year", "order_month", "amount", "revenue", "usual_price", "ratio")
