"""Past states of the detail table and its summary, from one pass over the order versions.

The state at a moment is what a full load of the files landed by then would give:
each order in its latest valid version.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F

from ordermill.functions.money import MoneyParts, money_parts, money_total
from ordermill.functions.numbers import round_half_even_2
from ordermill.operators.dedup import latest_per_key
from ordermill.operators.enrich import enrich, is_valid
from ordermill.operators.parse import FIELD_NAMES
from ordermill.operators.quality import utc_date
from ordermill.operators.sequence import broadcast_if_small, running_index
from ordermill.operators.summary import is_finite
from ordermill.schemas import DETAIL_COLUMNS
from ordermill.sources.feed import ARRIVAL_ORDER

STATE = [c for c in DETAIL_COLUMNS if c not in ("order_id", "ingestion_ts")]


#: Versions of an order that a window may hold.
MANY = 100_000


def staging_history(typed: DataFrame, many: int = MANY) -> DataFrame:
    """Every state of each order with the time it held, ``valid_to`` null while it is current.

    Of versions landed at one moment the last counts. Versions are compared with
    the one before and the one after: by windows over one shuffle, and for orders
    with more than ``many`` versions by running scans, which spread an order over many
    tasks. ``typed`` is read twice, so it should be stored.
    """
    valid = typed.where(is_valid()).select(*FIELD_NAMES, *ARRIVAL_ORDER)
    often = valid.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > many).select("order_id")
    often = often.persist(StorageLevel.MEMORY_AND_DISK)
    if often.isEmpty():
        return _history_by_window(valid)
    often = broadcast_if_small(often)
    return _history_by_window(valid.join(often, "order_id", "left_anti")).unionByName(
        _history_by_scan(valid.join(often, "order_id", "left_semi")))


def _states(landed: DataFrame) -> DataFrame:
    return enrich(landed).select("order_id", *ARRIVAL_ORDER, F.struct(*STATE).alias("state"))


def _history_by_window(valid: DataFrame) -> DataFrame:
    order = Window.partitionBy("order_id").orderBy(*ARRIVAL_ORDER)
    later = F.lead("landed_at").over(order)
    replaced = F.lead(F.lit(True)).over(order).isNotNull() & later.eqNullSafe(F.col("landed_at"))
    landed = valid.withColumn("_replaced", replaced).where(~F.col("_replaced"))
    before = F.lag("state").over(order)
    starts = _states(landed).withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("state").eqNullSafe(F.col("_before")))
    return starts.withColumn("valid_to", later).select("order_id", F.col("landed_at").alias("valid_from"), "valid_to", "state.*")


def _history_by_scan(valid: DataFrame) -> DataFrame:
    landed = _states(latest_per_key(valid, ("order_id", "landed_at"), ("file_id", "line_no")))
    in_order = running_index(landed.select("order_id", "landed_at", "state"), ["landed_at"], "order_id", lag_cols=["state"])
    starts = in_order.where((F.col("seq") == 1) | ~F.col("state").eqNullSafe(F.col("prev_state"))).select(
        "order_id", F.col("landed_at").alias("valid_from"), "state", (-F.unix_micros("landed_at")).alias("_back"))
    # In descending order the row before is the next state.
    return running_index(starts, ["_back"], "order_id", lag_cols=["valid_from"]).select(
        "order_id", "valid_from", F.col("prev_valid_from").alias("valid_to"), "state.*")


def status_dwell_times(valid: DataFrame) -> DataFrame:
    """Per status: how many stays in it ended, their mean length in hours, and how many orders are in it now.

    A stay is a longest run of an order's versions with one status. It ends when
    the next version, with another status, lands.
    """
    order = ["status_no", "status", "landed_at"]
    versions = running_index(valid.select("order_id", "status", *ARRIVAL_ORDER), ARRIVAL_ORDER, "order_id", "status_no", ["status"])
    starts = versions.where((F.col("status_no") == 1) | (F.col("status") != F.col("prev_status"))).select("order_id", *order)
    moves = running_index(starts, ["status_no"], "order_id", lag_cols=["status", "landed_at"]).where("seq > 1")
    length = F.unix_micros("landed_at") - F.unix_micros("prev_landed_at")
    ended = moves.groupBy(F.col("prev_status").alias("status")).agg(
        F.count(F.lit(1)).alias("ended_stays"), (F.avg(length) / 3_600_000_000).alias("mean_hours"))
    last = starts.groupBy("order_id").agg(F.max_by("status", "status_no").alias("status"))
    now = last.groupBy("status").agg(F.count(F.lit(1)).alias("open_orders"))
    return ended.join(now, "status", "full").na.fill(0, ["ended_stays", "open_orders"]).select(
        "status", "ended_stays", "mean_hours", "open_orders")


def summary_restatements(valid: DataFrame, files: DataFrame) -> DataFrame:
    """Orders and revenue of each order month as they stood at the end of every month in which files landed.

    An order's version of a month counts from that month until the order's next
    version replaces it. Each change adds the new version to its period and takes
    the old one out; running totals of these changes over time are the states.
    Money is added up in exact parts, so taking out leaves no rounding errors.
    """
    month = F.trunc(utc_date(F.col("landed_at")), "month")
    by_month = latest_per_key(valid.select("order_id", month.alias("as_of"), *ARRIVAL_ORDER, "order_year", "order_month", "revenue"),
                              ("order_id", "as_of"))
    # One row per order and month at most, so a window over an order stays small.
    replaced = F.lead("as_of").over(Window.partitionBy("order_id").orderBy("as_of"))
    change = F.explode(F.array(F.struct(F.col("as_of").alias("at"), F.lit(1).alias("sign")),
                               F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    finite = F.when(is_finite(F.col("revenue")), F.col("revenue")).otherwise(0.0)
    changes = by_month.withColumn("until", replaced).withColumn("c", change).where("c.at is not null")
    period = ["order_year", "order_month"]
    parts = money_parts(finite)._asdict()
    per_month = changes.groupBy(F.col("c.at").alias("as_of_month"), *period).agg(
        F.sum("c.sign").alias("orders"), *[F.sum(p * F.col("c.sign")).alias(name) for name, p in parts.items()])

    # From here on there is a row per month and period.
    months = F.array(*[F.lit(r[0]) for r in files.select(month).distinct().collect()]).cast("array<date>")
    firsts = per_month.groupBy(*period).agg(F.min("as_of_month").alias("first"))
    grid = firsts.select(*period, F.explode(F.filter(months, lambda m: m >= F.col("first"))).alias("as_of_month"))
    here = [F.col(f"g.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("as_of_month", *period)]
    filled = grid.alias("g").join(per_month.alias("m"), here[0] & here[1] & here[2], "left").select("g.*", "orders", *parts)
    so_far = Window.partitionBy(*period).orderBy("as_of_month")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    states = filled.select("as_of_month", *period, total("orders").alias("total_orders"), *[total(c).alias(c) for c in parts])
    revenue = money_total(MoneyParts(*map(F.col, parts)))
    before = F.lag("revenue").over(so_far)
    return states.withColumn("revenue", revenue).select(
        "as_of_month", *period, "total_orders", "revenue", round_half_even_2(F.col("revenue") - before).alias("restated"))
