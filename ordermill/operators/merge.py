"""Upserting a feed's detail rows into an existing detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordermill.functions import has_promotion, is_express, line_revenue, order_date_parts, strip_text, title_case
from ordermill.operators.enrich import is_valid
from ordermill.schemas import DETAIL_COLUMNS

_CONTENT = [c for c in DETAIL_COLUMNS if c not in ("order_id", "ingestion_ts")]


def _sides(target: DataFrame, source: DataFrame) -> DataFrame:
    """Full outer join of target rows and source rows (source timed by landed_at)."""
    t = target.select("order_id", F.struct(*DETAIL_COLUMNS).alias("t"))
    s = source.select(
        "order_id",
        F.struct(*[F.col(c) if c != "ingestion_ts" else F.col("landed_at").alias("ingestion_ts")
                   for c in DETAIL_COLUMNS]).alias("s"),
    )
    return t.join(s, "order_id", "full")


def _take_source():
    return F.col("s").isNotNull() & (
        F.col("t").isNull() | (F.col("s.ingestion_ts") >= F.col("t.ingestion_ts"))
    )


def merge_detail(target: DataFrame, source: DataFrame) -> DataFrame:
    """One row per order id of either side; the newer of the two wins.

    ``source`` holds detail rows plus ``landed_at`` of the winning line's file;
    a taken source row is stamped with that time. Both sides have one row per
    order id, so the join shuffles each once with no hot key.
    """
    both = _sides(target, source)
    row = F.when(_take_source(), F.col("s")).otherwise(F.col("t"))
    return both.select(row.alias("r")).select("r.*")


def change_set(target: DataFrame, source: DataFrame) -> DataFrame:
    """What a merge would do to every order id: insert, keep, stale, update or same."""
    both = _sides(target, source)
    same = F.lit(True)
    for c in _CONTENT:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    change = (
        F.when(F.col("t").isNull(), F.lit("insert"))
        .when(F.col("s").isNull(), F.lit("keep"))
        .when(F.col("t.ingestion_ts") > F.col("s.ingestion_ts"), F.lit("stale"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return both.select(
        "order_id", change.alias("change"),
        F.col("t.ingestion_ts").alias("old_ts"), F.col("s.ingestion_ts").alias("new_ts"),
    )


def repair_detail(detail: DataFrame) -> DataFrame:
    """``detail`` with all derived columns recomputed from their sources; rows without positive quantity and price go."""
    period = order_date_parts(F.col("order_date"))
    return detail.where(is_valid()).withColumns({
        "status": title_case(strip_text(F.col("status"))),
        "category": title_case(strip_text(F.col("category"))),
        "revenue": line_revenue(F.col("qty"), F.col("amount")),
        "has_promotion": has_promotion(F.col("promotion_ids")),
        "is_express": is_express(F.col("ship_service_level")),
        "order_year": period.year,
        "order_month": period.month,
    }).select(*DETAIL_COLUMNS)


def consistency_check(detail: DataFrame) -> DataFrame:
    """Rows whose derived columns disagree with their own source columns, one row per failed rule."""
    p = order_date_parts(F.col("order_date"))
    rules = {
        "revenue": ~F.col("revenue").eqNullSafe(line_revenue(F.col("qty"), F.col("amount"))),
        "has_promotion": ~F.col("has_promotion").eqNullSafe(has_promotion(F.col("promotion_ids"))),
        "is_express": ~F.col("is_express").eqNullSafe(is_express(F.col("ship_service_level"))),
        "period": ~(F.col("order_year").eqNullSafe(p.year) & F.col("order_month").eqNullSafe(p.month)),
        "labels": ~(
            F.col("status").eqNullSafe(title_case(F.col("status")))
            & F.col("category").eqNullSafe(title_case(F.col("category")))
        ),
        "positive": ~((F.col("qty") > 0) & (F.col("amount") > 0)),
    }
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    return detail.select("order_id", F.explode(failed).alias("rule"))
