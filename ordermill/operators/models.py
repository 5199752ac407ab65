"""Simple models over the load's outputs: revenue forecast and cancellation risk."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from ordermill.functions import has_promotion, is_b2b, is_express, round_half_even_2, title_case
from ordermill.operators.enrich import is_valid
from ordermill.plans.workspace import written
from ordermill.sources.feed import ARRIVAL_ORDER

# Statuses after which an order no longer changes.
TERMINAL_PREFIXES = ("Delivered", "Cancelled", "Returned")


def monthly_revenue_forecast(summary: DataFrame, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of the next ``horizon`` months' revenue per category.

    Fits revenue = a + b * month_index per category with the built-in
    regression aggregates (one pass, merged map-side) over months with a
    finite total, and extends it past the newest month of all categories,
    floored at 0.
    """
    hist = summary.where(
        F.col("order_year").isNotNull() & ~F.isnan("total_revenue")
        & (F.abs(F.col("total_revenue")) != F.lit(float("inf")))
    ).withColumn("t", (F.col("order_year") * 12 + F.col("order_month") - 1).cast("double"))
    newest = hist.agg(F.max("t")).collect()[0][0]
    fit = hist.groupBy("category").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.regr_slope("total_revenue", "t").alias("slope"),
        F.regr_intercept("total_revenue", "t").alias("intercept"),
        F.avg("total_revenue").alias("mean"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t = F.lit(newest) + F.col("step")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * t, F.col("mean"))
    return ahead.select(
        "category",
        F.floor(t / 12).cast("int").alias("order_year"),
        (t % 12 + 1).cast("int").alias("order_month"),
        round_half_even_2(F.greatest(trend, F.lit(0.0))).alias("forecast_revenue"),
        "history_months",
    )


def order_features(typed: DataFrame) -> DataFrame:
    """One row per order with a valid version: features of the first one, and the status its newest line gives.

    A cancellation often comes without quantity and price. The load drops such
    a line, so how an order ended is read from all typed lines, not the valid
    ones. Prices that are no finite number are null.
    """
    begun = F.struct(*ARRIVAL_ORDER, "category", "qty", "amount", "is_b2b", "ship_service_level", "promotion_ids")
    orders = typed.groupBy("order_id").agg(
        F.min(F.when(is_valid(), begun)).alias("first"), F.max(F.struct(*ARRIVAL_ORDER, "status")).alias("last"))
    amount = F.col("first.amount")
    return orders.where(F.col("first").isNotNull()).select(
        "order_id", title_case(F.col("last.status")).alias("status"), title_case(F.col("first.category")).alias("category"),
        F.log1p(F.col("first.qty").cast("double")).alias("log_qty"),
        F.when(~F.isnan(amount) & (amount != float("inf")), F.log1p(amount)).alias("log_amount"),
        is_b2b(F.col("first.is_b2b")).alias("b2b"), is_express(F.col("first.ship_service_level")).alias("express"),
        has_promotion(F.col("first.promotion_ids")).alias("promo"))


def is_finished() -> Column:
    """Whether an order's ``status`` is a last one."""
    return reduce(or_, (F.col("status").startswith(p) for p in TERMINAL_PREFIXES))


def fit_cancellation(finished: DataFrame) -> PipelineModel:
    """A logistic regression on ``finished`` orders (rows of ``order_features``) for ending cancelled.

    Features are hashed into a vector of fixed length, so the model does not
    grow with the number of category spellings.
    """
    hashed = FeatureHasher(inputCols=["category", "log_qty", "log_amount", "b2b", "express", "promo"],
                           outputCol="features", numFeatures=4096)
    labelled = finished.withColumn("label", F.col("status").startswith("Cancelled").cast("double"))
    return Pipeline(stages=[hashed, LogisticRegression(maxIter=50, regParam=0.01)]).fit(labelled)


def cancellation_risk(typed: DataFrame) -> DataFrame:
    """``order_id``, ``status``, ``category`` and ``cancel_risk`` (0 to 1) of every open order.

    The risk is learnt from the finished orders among the same typed lines; it
    is null where there are none.
    """
    orders = written(order_features(typed), "order_features")
    finished, still_open = orders.where(is_finished()), orders.where(~is_finished())
    if finished.isEmpty():
        return still_open.select("order_id", "status", "category", F.lit(None).cast("double").alias("cancel_risk"))
    return fit_cancellation(finished).transform(still_open).select(
        "order_id", "status", "category", vector_to_array("probability")[1].alias("cancel_risk"))
