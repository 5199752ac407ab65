"""The day-by-day load, stopped and restarted, ends equal to one full load."""

from ordermill.plans.change_log import summary_after
from ordermill.plans.incremental import load_by_day, read_state
from ordermill.plans.load import FeedLoad
from feedutil import feed_from_files

HEADER = "order_id,order_date,status,category,qty,amount,promotion_ids,is_b2b,ship_service_level"
# Made-up orders: versions of the same ids spread over four landing days,
# with a malformed line and a zero-valued cancellation.
FILES = [
    HEADER + "\nA,2024-01-01,pending,books,1,10\nB,2024-01-02,pending,toys,2,5\nbad line",
    HEADER + "\nA,2024-01-01,shipped,books,1,10\nC,01-05-24,pending,t-shirt,1,3.5",
    "",
    HEADER + "\nB,2024-01-02,cancelled,toys,0,0\nC,01-05-24,delivered,t-shirt,3,3.5\n,n/a,x,y,1,1",
    HEADER + "\nA,2024-02-01,returned,books,1,10",
]


def test_stop_and_restart_equals_full_load(spark, scratch_dir):
    lines, files = feed_from_files(spark, FILES, days_apart=True)
    out = f"{scratch_dir}/daily"
    assert load_by_day(spark, lines, files, out, max_days=2) == 2
    assert load_by_day(spark, lines, files, out) == 3
    assert load_by_day(spark, lines, files, out) == 0
    state = read_state(spark, out)
    full = FeedLoad(lines, files)
    got = state["orders_staging"].drop("ingestion_ts")
    want = full.staging.drop("ingestion_ts")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert state["orders_summary"].exceptAll(full.summary).count() == 0
    assert state["quarantine"].count() == full.rejects.count() == 1


def test_late_files_and_second_loads_of_a_day(spark, scratch_dir):
    lines, files = feed_from_files(spark, FILES, days_apart=True)
    first = files.orderBy("landed_at").first().file_id
    out = f"{scratch_dir}/late"
    # The earliest file turns up only after all later ones were loaded.
    assert load_by_day(spark, lines, files.where(f"file_id <> {first}"), out) == 4
    assert load_by_day(spark, lines, files, out) == 1
    loaded = [r.file_id for r in spark.read.parquet(f"{out}/loaded").collect()]
    assert len(loaded) == len(set(loaded)) == files.count()
    got, want = read_state(spark, out)["orders_staging"].drop("ingestion_ts"), FeedLoad(lines, files).staging.drop("ingestion_ts")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_days_loaded_together_keep_the_summary_of_each(spark, scratch_dir):
    lines, files = feed_from_files(spark, FILES, days_apart=True)
    out = f"{scratch_dir}/together"
    assert load_by_day(spark, lines, files, out) == 5
    for day in range(1, 6):
        got, want = summary_after(spark, out, day), FeedLoad(lines, files.where(f"file_id <= {day}")).summary
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.load: r.file_id for r in spark.read.parquet(f"{out}/loaded").collect()} == {day: day for day in range(1, 6)}
    assert spark.read.parquet(f"{out}/commits").count() == 1
