"""Reports that need the order versions more than once compute them once."""

from feedutil import counted
from ordermill.operators.approx import approx_distinct_orders_monthly
from ordermill.operators.versions import late_order_lines

COLUMNS = "line_id bigint, order_id string, file_id bigint, landed_at timestamp, order_year int, order_month int"


def _versions(spark):
    # Made-up order versions: three files, months running backwards.
    rows = spark.range(30).selectExpr(
        "id line_id", "concat('O', id % 7) order_id", "id div 10 file_id", "timestamp_seconds(id div 10) landed_at",
        "2024 order_year", "cast(12 - 4 * (id div 10) as int) order_month").coalesce(1)
    return counted(rows.to(spark.createDataFrame([], COLUMNS).schema))


def test_distinct_orders(spark):
    versions, seen = _versions(spark)
    got = {r.order_month: r.distinct_orders for r in approx_distinct_orders_monthly(versions).collect()}
    assert got == {12: 7, 8: 7, 4: 7} and seen.value == 30


def test_late_lines(spark):
    versions, seen = _versions(spark)
    got = late_order_lines(versions).collect()
    assert {r.line_id for r in got} == set(range(10, 30)) and {r.watermark_month for r in got} == {10}
    assert seen.value == 30
