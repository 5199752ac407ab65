"""Validity filter and derived columns of order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordermill.functions import (
    has_promotion, is_b2b, is_express, line_revenue, order_date, order_date_format, title_case,
)


def is_valid(qty: str = "qty", amount: str = "amount"):
    """Positive quantity and unit price (NaN and +infinity count as positive)."""
    return (F.col(qty) > 0) & (F.col(amount) > 0)


def enrich(typed: DataFrame, keep_date: bool = False) -> DataFrame:
    """Title-case labels, type the flags, add revenue and the order period.

    With ``keep_date`` the parsed order date (``order_day``) and its format
    (``date_format``) are kept for date profiling.
    """
    day = F.col("order_day")
    out = typed.withColumn("order_day", order_date(F.col("order_date"))).withColumns(
        {
            "status": title_case(F.col("status")),
            "category": title_case(F.col("category")),
            "is_b2b": is_b2b(F.col("is_b2b")),
            "revenue": line_revenue(F.col("qty"), F.col("amount")),
            "has_promotion": has_promotion(F.col("promotion_ids")),
            "is_express": is_express(F.col("ship_service_level")),
            "order_year": F.year(day),
            "order_month": F.month(day),
        }
    )
    if keep_date:
        return out.withColumn("date_format", order_date_format(F.col("order_date"), day))
    return out.drop("order_day")


def valid_orders(typed: DataFrame, keep_date: bool = False) -> DataFrame:
    """Typed records that pass the validity filter, enriched. Not deduplicated."""
    return enrich(typed.where(is_valid()), keep_date=keep_date)
