"""Order versions: history, superseded versions, status moves and late lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from ordermill.functions import line_revenue, order_date_parts, title_case
from ordermill.operators.dedup import mark_winners
from ordermill.operators.enrich import is_valid
from ordermill.operators.sequence import running_index, running_max_before
from ordermill.plans.workspace import written
from ordermill.sources.feed import ARRIVAL_ORDER

# Columns that make up an order version's content.
VERSION_FIELDS = (
    "order_date", "status", "category", "qty", "amount", "promotion_ids", "is_b2b",
    "ship_service_level",
)


def order_version_history(valid: DataFrame) -> DataFrame:
    """Number each valid version per order in arrival order, with the status before it.

    The current version is the one with the highest number; it is found from
    the numbered rows themselves (a max per order, joined back on the unique
    line id), so the feed is parsed once.
    """
    numbered = running_index(
        valid.select("line_id", "order_id", "status", *ARRIVAL_ORDER),
        ARRIVAL_ORDER,
        segment_col="order_id",
        index_col="version",
        lag_cols=("status",),
    )
    current = numbered.groupBy("order_id").agg(F.max_by("line_id", "version").alias("line_id")).select(
        "line_id", F.lit(True).alias("is_current")
    )
    return numbered.join(current, "line_id", "left").select(
        "line_id", "order_id", F.col("version").cast("int").alias("version"),
        F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"),
        "status", "prev_status",
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Moves between consecutive versions' statuses and the orders making them."""
    return (
        history.where(F.col("version") > 1)
        .groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("order_id").alias("orders"))
    )


def superseded_versions(valid: DataFrame) -> DataFrame:
    """Valid versions that lost to a later one, the winning line and whether anything changed.

    The join to the winner is on order_id; a hot order is split by adaptive
    skew-join handling since the winner side holds one row per order. A
    narrow projection of the valid rows is cached so the feed is parsed once.
    """
    narrow = valid.select("line_id", "order_id", *ARRIVAL_ORDER, *VERSION_FIELDS).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    marked = mark_winners(narrow)
    winners = marked.where("is_winner").select(
        "order_id", F.col("line_id").alias("winner_line_id"),
        *[F.col(c).alias(f"w_{c}") for c in VERSION_FIELDS],
    )
    losers = marked.where(~F.col("is_winner"))
    changed = F.lit(False)
    for c in VERSION_FIELDS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"w_{c}"))
    return losers.join(winners, "order_id").select(
        "line_id", "order_id", "winner_line_id", changed.alias("changed")
    )


def _content() -> Column:
    """An order version's values as one column; versions with equal ones are null-safe equal, NaN included."""
    return F.struct(*VERSION_FIELDS)


def resend_reversions(valid: DataFrame, resent: DataFrame) -> DataFrame:
    """Orders whose latest version comes from a re-sent file and hides another, newer one.

    ``resent`` has the ``file_id`` of each file that repeats an earlier one. One
    aggregate finds each order's latest version with and without these files.
    """
    marked = valid.join(resent.select("file_id", F.lit(True).alias("_again")), "file_id", "left")
    row = F.struct(*ARRIVAL_ORDER, "line_id", "_again", "revenue", _content().alias("content"))
    both = marked.groupBy("order_id").agg(F.max(row).alias("now"), F.max(F.when(F.col("_again").isNull(), row)).alias("hidden"))
    return both.where(F.col("now._again") & ~F.col("now.content").eqNullSafe(F.col("hidden.content"))).select(
        "order_id", "now.line_id", "now.file_id", F.col("hidden.line_id").alias("hidden_line_id"),
        F.col("now.content.status").alias("status"), F.col("hidden.content.status").alias("hidden_status"),
        F.col("now.revenue").alias("revenue"), F.col("hidden.revenue").alias("hidden_revenue"))


def cancelled_still_counted(typed: DataFrame) -> DataFrame:
    """Orders that the detail counts although their newest typed line says cancelled.

    A cancellation sent with zeros is filtered out before the latest version is
    picked. One aggregate finds the newest line of all beside the newest valid
    one; only the orders listed are enriched.
    """
    newest = F.struct(*ARRIVAL_ORDER, "line_id", "status")
    kept = F.struct(*ARRIVAL_ORDER, "line_id", "status", "category", "qty", "amount", "order_date")
    lines = typed.groupBy("order_id").agg(F.max(newest).alias("last"), F.max(F.when(is_valid(), kept)).alias("kept"))
    listed = lines.where(F.col("kept").isNotNull() & (F.lower("last.status") == "cancelled"))
    period = order_date_parts(F.col("kept.order_date"))
    return listed.select(
        "order_id", F.col("last.line_id").alias("cancel_line_id"), F.col("kept.line_id").alias("kept_line_id"),
        title_case(F.col("kept.status")).alias("status"), title_case(F.col("kept.category")).alias("category"),
        period.year.alias("order_year"), period.month.alias("order_month"),
        line_revenue(F.col("kept.qty"), F.col("kept.amount")).alias("revenue"))


def late_order_lines(valid: DataFrame, lag_months: int = 2) -> DataFrame:
    """Valid lines whose order month is behind the watermark of their file.

    The watermark in force for a file is the newest order month of all
    earlier-arriving files minus ``lag_months``; rows of one file never move
    it for each other. Watermarks and late lines are both found in what is
    written here, so that the feed is parsed once.
    """
    dated = written(valid.where(F.col("order_year").isNotNull()).select(
        "line_id", "order_id", "file_id", "landed_at", "order_year", "order_month",
        (F.col("order_year") * 12 + F.col("order_month") - 1).alias("_m"),
    ), "order_months")
    per_file = dated.groupBy("file_id", "landed_at").agg(F.max("_m").alias("_fmax"))
    marks = running_max_before(per_file, ("landed_at", "file_id"), "_fmax", "_before").select(
        "file_id", (F.col("_before") - lag_months).alias("_wm")
    )
    late = dated.join(marks, "file_id").where(F.col("_m") < F.col("_wm"))
    return late.select(
        "line_id", "order_id", "order_year", "order_month",
        F.floor(F.col("_wm") / 12).cast("int").alias("watermark_year"),
        (F.col("_wm") % 12 + 1).cast("int").alias("watermark_month"),
    )
