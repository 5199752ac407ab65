"""Past states, corrections and CSV loads of a small made-up feed, against full loads in plain Python."""

import math
import os
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermill import jobs
from ordermill.plans import corrections
from ordermill.plans.load import FeedLoad
from ordermill.sources.feed import with_arrival
import bruteforce as bf

HEADER = ",".join(bf.FIELDS)
STATE = ("order_date", "status", "category", "qty", "amount", "promotion_ids", "is_b2b", "ship_service_level",
         "revenue", "has_promotion", "is_express", "order_year", "order_month")


def made_up_files(seed=1):
    """(text, landed_at, exporter) of each file: many versions of few orders, bad lines, and files sent again."""
    r, out = random.Random(seed), []
    start = datetime(2024, 1, 20, 22, tzinfo=timezone.utc)
    for i in range(14):
        landed = start + timedelta(days=9 * (i // 2), hours=i)
        exporter = r.choice([None, "", "shop", "manual-upload"])
        if i in (11, 13):
            out.append((out[i - 6][0], landed, exporter))
            continue
        lines = [
            ",".join([r.choice(["a", "b", " c ", "d", "e", "hot", "hot"]), r.choice(["2024-01-05", "2024-02-07", "03-01-24", "none"]),
                      r.choice(["packed", "Packed", "shipped", "CANCELLED"]), r.choice(["toys", "T-shirt"]),
                      r.choice(["1", "2", "2", "0", "2.0", "1e1", "x", "-3.0", "1e300"]),
                      r.choice(["5", "10.25", "0.1", "900", "nan", "inf", "0", "?"]), r.choice(["", "P1"]), "True", "Expedited"])
            for _ in range(r.choice([0, 12, 25]))]
        out.append(("\n".join([HEADER, *([""] if lines and i % 3 == 0 else []), *lines]), landed, exporter))
    return [*out, ("", out[-1][1], "shop")]


@pytest.fixture(scope="module")
def feed(spark, scratch_dir):
    """The made-up feed as tables in a folder, and as data frames of pandas."""
    lines, files, line_id = [], [], 0
    for i, (text, landed, exporter) in enumerate(made_up_files(), 1):
        files.append((i, f"s3://bucket/{i}.csv", landed, exporter))
        for no, line in enumerate(text.split("\n") if text else [], 1):
            line_id += 1
            lines.append((line_id * 7 % 10007, i, no, line))
    folder = os.path.join(scratch_dir, "states")
    spark.createDataFrame(lines, "line_id bigint, file_id bigint, line_no int, line string").write.parquet(f"{folder}/order_lines.parquet")
    spark.createDataFrame(files, "file_id bigint, path string, landed_at timestamp, exporter string").write.parquet(f"{folder}/order_files.parquet")
    pdf = pd.DataFrame(lines, columns=["line_id", "file_id", "line_no", "line"])
    return folder, pdf, pd.DataFrame(files, columns=["file_id", "path", "landed_at", "exporter"])


def plain(v):
    """A value that compares: NaN as text, times without a zone."""
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v.replace(tzinfo=None) if isinstance(v, datetime) else v


def rows(df, *columns):
    return Counter(tuple(plain(r[c]) for c in columns) for r in df.select(*columns).collect())


def state(orders, *columns):
    return Counter(tuple(plain(o[c]) for c in columns) for o in orders)


def staging(pdf, files):
    return bf.load(pdf, files)[2]


def test_each_past_state_is_a_full_load_of_the_files_by_then(spark, feed):
    folder, pdf, files = feed
    history = jobs.staging_history(spark, folder).toPandas()
    for moment in sorted(files.landed_at):
        now = moment.replace(tzinfo=None)
        open_ = history[(history.valid_from <= now) & (history.valid_to.isna() | (history.valid_to > now))]
        got = Counter(tuple(None if c in ("order_year", "order_month") and pd.isna(v) else plain(v) for c, v in zip(("order_id", *STATE), row))
                      for row in open_[["order_id", *STATE]].itertuples(index=False))
        assert got == state(staging(pdf, files[files.landed_at <= moment]), "order_id", *STATE), moment
    merged = history.sort_values(["order_id", "valid_from"]).groupby("order_id")
    assert all((g.valid_to.iloc[:-1].values == g.valid_from.iloc[1:].values).all() for _, g in merged)


def test_restatements_match_a_load_at_each_months_end(spark, feed):
    folder, pdf, files = feed
    month = files.landed_at.map(lambda t: t.date().replace(day=1))
    want, before = {}, {}
    for m in sorted(set(month)):
        orders = defaultdict(list)
        for o in staging(pdf, files[month <= m]):
            orders[o["order_year"], o["order_month"]].append(o["revenue"])
        for period in orders.keys() | before.keys():
            total = bf.money_total([v for v in orders[period] if math.isfinite(v)])
            want[m, *period] = (len(orders[period]), total, round(total - before[period], 2) if period in before else None)
            before[period] = total
    got = jobs.summary_restatements(spark, folder).collect()
    assert {(r.as_of_month, r.order_year, r.order_month): (r.total_orders, r.revenue, r.restated) for r in got} == want


def test_dwell_times_match_runs_of_equal_status(spark, feed):
    folder, pdf, files = feed
    versions = defaultdict(list)
    for o in bf.load(pdf, files)[1]:
        versions[o["order_id"]].append((o["status"], o["_landed"]))
    stays, now = defaultdict(list), Counter()
    for order in versions.values():
        since = order[0]
        for version in order[1:]:
            if version[0] != since[0]:
                stays[since[0]].append((version[1] - since[1]).total_seconds() / 3600)
                since = version
        now[since[0]] += 1
    got = {r.status: (r.ended_stays, r.mean_hours, r.open_orders) for r in jobs.status_dwell_times(spark, folder).collect()}
    assert got.keys() == stays.keys() | now.keys()
    for s, (ended, mean, open_) in got.items():
        assert (ended, open_) == (len(stays[s]), now[s])
        assert mean == (pytest.approx(statistics.fmean(stays[s])) if stays[s] else None)


def test_reversions_and_cancelled_orders(spark, feed):
    folder, pdf, files = feed
    again = {12, 14}
    everything, originals = staging(pdf, files), {o["order_id"]: o for o in staging(pdf, files[~files.file_id.isin(again)])}
    same = lambda a, b: all(plain(a[c]) == plain(b[c]) for c in STATE[:8])
    want = {o["order_id"]: (o["line_id"], o["_file_id"], originals[o["order_id"]]["line_id"], o["status"], originals[o["order_id"]]["status"])
            for o in everything if o["_file_id"] in again and not same(o, originals[o["order_id"]])}
    got = jobs.resend_reversions(spark, folder).collect()
    assert want and {r.order_id: (r.line_id, r.file_id, r.hidden_line_id, r.status, r.hidden_status) for r in got} == want

    orders = staging(pdf, files)
    last = {t["order_id"]: t["line_id"] for t in bf.load.typed}
    text = dict(zip(pdf.line_id, pdf.line))
    cancelled = {(o["order_id"], last[o["order_id"]], o["line_id"], o["status"], o["category"], plain(o["revenue"]))
                 for o in orders if "cancelled" in text[last[o["order_id"]]].lower()}
    columns = ("order_id", "cancel_line_id", "kept_line_id", "status", "category", "revenue")
    assert set(rows(jobs.cancelled_orders_still_counted(spark, folder), *columns)) == cancelled != set()


def test_exporters_prices_and_quarantine_weeks(spark, feed):
    folder, pdf, files = feed
    exporter, landed = dict(zip(files.file_id, files.exporter)), dict(zip(files.file_id, files.landed_at))
    rejects, _, orders, _ = bf.load(pdf, files)
    groups = defaultdict(list)
    for o in orders:
        groups[exporter[o["_file_id"]], o["order_year"], o["order_month"]].append(o)
    finite = lambda os: [o["revenue"] for o in os if math.isfinite(o["revenue"])]
    want = {(*k, len(v), sum(o["qty"] for o in v), bf.money_total(finite(v)), len(v) - len(finite(v))) for k, v in groups.items()}
    assert {tuple(r) for r in jobs.orders_summary_by_exporter(spark, folder).collect()} == want

    usual = {c: statistics.median([o["amount"] for o in orders if o["category"] == c and math.isfinite(o["amount"])])
             for c in {o["category"] for o in orders}}
    odd = {o["order_id"] for o in orders if not math.isfinite(o["amount"]) or not 0.1 < o["amount"] / usual[o["category"]] < 10}
    assert {r.order_id for r in jobs.price_outliers(spark, folder).collect()} == odd

    week = lambda f: landed[f].date() - timedelta(days=landed[f].weekday())
    lines = Counter((exporter[f], week(f)) for f, no in zip(pdf.file_id, pdf.line_no) if no > 1)
    bad = Counter((exporter[r["file_id"]], week(r["file_id"]), r["reason"]) for r in rejects)
    want = {(*k, reason, n, bad[*k, reason], bad[*k, reason] / n) for k, n in lines.items() for reason in ("bad_qty", "bad_amount")}
    assert set(rows(jobs.quarantine_trend(spark, folder), "exporter", "week_start", "reason", "data_lines", "rejects", "share")) == want


def test_replay_equals_a_load_of_repaired_lines(spark, feed, scratch_dir):
    folder, pdf, files = feed
    repaired = pdf.assign(line=[",".join(p if i != 4 else {"2.0": "2", "1e1": "10", "-3.0": "-3"}.get(p, p) for i, p in enumerate(line.split(",")))
                                for line in pdf.line])
    want = state(staging(repaired, files), "order_id", *STATE)
    assert rows(jobs.quarantine_replay(spark, folder), "order_id", *STATE) == want

    load, out = jobs.load(spark, folder), os.path.join(scratch_dir, "replay")
    corrections.finish_load(load, f"{out}/0")
    for i in (0, 1):
        corrections.replay_quarantine(load.lines, load.files, f"{out}/{i}", f"{out}/{i + 1}")
    once, twice = (corrections.read_load(spark, f"{out}/{i}") for i in (1, 2))
    assert rows(twice["orders_staging"], "order_id", *STATE) == want
    assert {r.line_id for r in once["quarantine"].collect()} == {r["line_id"] for r in bf.load(repaired, files)[0]}
    assert once["quarantine"].count() == twice["quarantine"].count()
    assert once["orders_summary"].agg(F.sum("total_orders")).collect()[0][0] == sum(want.values())


def test_retracted_files_leave_no_trace(spark, feed, scratch_dir):
    folder, pdf, files = feed
    assert rows(jobs.retract_files(spark, folder), "order_id", *STATE) == state(
        staging(pdf, files[files.exporter != "manual-upload"]), "order_id", *STATE)
    load, out = jobs.load(spark, folder), os.path.join(scratch_dir, "retract")
    corrections.finish_load(load, f"{out}/0")
    everything = load.files.select("file_id")
    corrections.retract_files(load.lines, load.files, everything.where("false"), f"{out}/0", f"{out}/1")
    assert rows(corrections.read_load(spark, f"{out}/1")["orders_staging"], "order_id", *STATE) == state(staging(pdf, files), "order_id", *STATE)
    corrections.retract_files(load.lines, load.files, everything, f"{out}/0", f"{out}/2")
    assert all(table.isEmpty() for table in corrections.read_load(spark, f"{out}/2").values())


def test_repaired_detail_passes_the_check(spark, scratch_dir):
    columns = "order_id string, order_date string, status string, category string, qty bigint, amount double, promotion_ids string, " \
              "is_b2b boolean, ship_service_level string, ingestion_ts timestamp, revenue double, has_promotion boolean, is_express boolean, order_year int, order_month int"
    when = datetime(2024, 1, 1)
    made_up = [("a", "2024-02-03", "packed ", "T-shirt", 3, 1.115, "", True, "EXPEDITED", when, 3.345, True, False, None, None),
               ("b", "never", "Packed", "Men's Wear", 1, math.nan, "P", False, "", when, 0.0, False, False, 2024, 1),
               ("c", "2024-02-03", "Packed", "Toys", 0, 5.0, "", False, "", when, 0.0, False, False, 2024, 2)]
    folder = os.path.join(scratch_dir, "repair")
    spark.createDataFrame(made_up, columns).write.parquet(f"{folder}/staging_orders.parquet")
    got = {r.order_id: r for r in jobs.staging_repair(spark, folder).collect()}
    assert got.keys() == {"a", "b"}
    a = got["a"]
    assert (a.status, a.category, a.revenue, a.has_promotion, a.is_express, a.order_year, a.order_month) == ("Packed", "T-Shirt", round(3 * 1.115, 2), False, True, 2024, 2)
    assert math.isnan(got["b"].revenue) and got["b"].category == "Men'S Wear" and got["b"].order_year is None


@pytest.fixture(scope="module")
def csv_folder(feed, scratch_dir):
    """The feed's files under names that sort by arrival."""
    folder = os.path.join(scratch_dir, "csv files")
    os.makedirs(folder)
    for i, (text, *_) in enumerate(made_up_files()):
        with open(f"{folder}/{i:04}.csv", "w", newline="") as f:
            f.write(text)
    return folder


def test_arrival_ranks_with_gaps_in_line_numbers(spark, feed):
    load = jobs.load(spark, feed[0])
    lines = load.lines.where("line_no = 1 or (file_id + line_no) % 4 <> 0")
    got = with_arrival(FeedLoad(lines, load.files).data, lines, load.files).orderBy("landed_at", "file_id", "line_no").collect()
    assert [r.arrival for r in got] == list(range(1, len(got) + 1))
