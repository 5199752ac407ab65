"""Ordered scans (running numbers, previous values, running maxima) without
a single-partition window.

A window ordered over a whole table, or partitioned by a key that holds a
large share of the rows, runs in one task. These helpers range-partition the
rows on (segment, order) so that every task gets a slice of similar size, scan
each slice locally and then carry the totals of earlier slices forward through
a table with one row per slice. That table is bounded by the number of
partitions, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F


#: Rows up to which a table of counts per file or key is broadcast.
SMALL = 500_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``SMALL`` rows. Otherwise Spark joins it by a shuffle, with the same result."""
    return F.broadcast(table) if table.count() <= SMALL else table


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_index(
    df: DataFrame,
    order_cols: Sequence[str],
    segment_col: str | None = None,
    index_col: str = "seq",
    lag_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position of each row in ``order_cols`` order.

    With ``segment_col`` the position restarts for every segment value
    (``row_number() over (partition by segment order by ...)``) and each
    ``lag_cols`` column gets a ``prev_<name>`` holding the value of the row just
    before it in the same segment. ``order_cols`` must give a total order
    within a segment. A segment may hold any share of the rows: its rows are
    spread over as many range partitions as it needs.
    """
    seg = [segment_col] if segment_col else []
    keys = seg + list(order_cols)
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    part = Window.partitionBy("_pid", *seg).orderBy(*order_cols)
    local = ranged.withColumn("_rn", F.row_number().over(part))
    for c in lag_cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(part))
    # The partition ids are fixed once, in the cached rows, and both the
    # per-partition statistics and the final rows read them.
    local = local.persist(StorageLevel.MEMORY_AND_DISK)

    # One row per range partition: its first and last segment, how many rows
    # the last segment has in it and the last row's lag values.
    last_key = F.struct(*[F.col(k) for k in keys])
    seg_first = F.min(F.col(segment_col)) if segment_col else F.lit(0)
    seg_last = F.max_by(F.col(segment_col), last_key) if segment_col else F.lit(0)
    stats = local.groupBy("_pid").agg(
        seg_first.alias("_first_seg"),
        seg_last.alias("_last_seg"),
        F.max_by(F.col("_rn"), last_key).alias("_n_last"),
        *[F.max_by(F.col(c), last_key).alias(f"_last_{c}") for c in lag_cols],
    )

    # Carry for partition p: the rows of p's first segment that sit in earlier
    # partitions. Segments are contiguous in range order, so those partitions
    # all end with that segment; a running count per last segment over the
    # one-row-per-partition table gives the offset, and the nearest earlier
    # partition gives the last lag values.
    per_last = Window.partitionBy("_last_seg").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stats = stats.withColumn("_cum", F.sum("_n_last").over(per_last))
    by_pid = Window.orderBy("_pid")
    carry = stats.select(
        "_pid",
        F.col("_first_seg").alias("_cur_first"),
        F.lag("_last_seg").over(by_pid).alias("_q_last"),
        F.lag("_cum").over(by_pid).alias("_q_cum"),
        *[F.lag(f"_last_{c}").over(by_pid).alias(f"_q_{c}") for c in lag_cols],
    )
    match = F.col("_q_cum").isNotNull() & F.col("_q_last").eqNullSafe(F.col("_cur_first"))
    carry = carry.select(
        "_pid",
        "_cur_first",
        F.when(match, F.col("_q_cum")).otherwise(F.lit(0)).alias("_offset"),
        *[F.when(match, F.col(f"_q_{c}")).alias(f"_carry_{c}") for c in lag_cols],
    )

    out = local.join(F.broadcast(carry), "_pid")
    first_seg = F.col(segment_col).eqNullSafe(F.col("_cur_first")) if segment_col else F.lit(True)
    out = out.withColumn(
        index_col, F.col("_rn") + F.when(first_seg, F.col("_offset")).otherwise(F.lit(0))
    )
    for c in lag_cols:
        out = out.withColumn(
            f"prev_{c}",
            F.when(
                (F.col("_rn") == 1) & first_seg, F.col(f"_carry_{c}")
            ).otherwise(F.col(f"_lag_{c}")),
        )
    drop = ["_pid", "_rn", "_cur_first", "_offset"] + [f"_lag_{c}" for c in lag_cols] + [
        f"_carry_{c}" for c in lag_cols
    ]
    return out.drop(*drop)


def running_max_before(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the maximum of ``value_col`` over all rows strictly earlier in
    ``order_cols`` order (null when there is none). ``order_cols`` must be a
    total order."""
    return _running_before(df, order_cols, value_col, out_col, F.max, F.greatest, num_partitions)


def running_sum_before(df: DataFrame, order_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Add the sum of ``value_col`` over all rows strictly earlier in ``order_cols`` order, 0 for the first."""
    zero = F.lit(0)
    return _running_before(df, order_cols, value_col, out_col, F.sum, lambda a, b: F.coalesce(a, zero) + F.coalesce(b, zero), None)


def _running_before(df, order_cols, value_col, out_col, total, together, num_partitions) -> DataFrame:
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id())
    part = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", total(value_col).over(part)).persist(StorageLevel.MEMORY_AND_DISK)
    stats = local.groupBy("_pid").agg(total(value_col).alias("_ptotal"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = stats.select("_pid", total("_ptotal").over(earlier).alias("_carry"))
    out = local.join(F.broadcast(carry), "_pid")
    return out.withColumn(out_col, together(F.col("_local"), F.col("_carry"))).drop("_pid", "_local", "_carry")
