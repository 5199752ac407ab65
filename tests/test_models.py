"""Forecast against a numpy least-squares fit; cancellation risk against orders that end in a known way."""

import math
import os

import numpy as np
import pytest

from ordermill import jobs
from ordermill.operators.models import cancellation_risk
from ordermill.plans.load import FeedLoad
from feedutil import feed_from_files


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_forecast_matches_least_squares(spark, sf):
    hist = {}
    for r in jobs.orders_summary(spark, sf).collect():
        if r.order_year is None or not math.isfinite(r.total_revenue):
            continue
        hist.setdefault(r.category, []).append((r.order_year * 12 + r.order_month - 1, r.total_revenue))
    last = max(t for points in hist.values() for t, _ in points)
    got = {}
    for r in jobs.monthly_revenue_forecast(spark, sf).collect():
        got.setdefault(r.category, []).append(r)
    assert set(got) == set(hist)
    for cat, pts in hist.items():
        t = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts])
        rows = sorted(got[cat], key=lambda r: (r.order_year, r.order_month))
        assert [(r.order_year * 12 + r.order_month - 1) for r in rows] == [last + 1, last + 2, last + 3]
        for step, r in enumerate(rows, start=1):
            if len(pts) >= 2 and t.std() > 0:
                slope, intercept = np.polyfit(t, y, 1)
                want = max(0.0, intercept + slope * (last + step))
            else:
                want = max(0.0, float(y.mean()))
            assert r.history_months == len(pts)
            assert abs(r.forecast_revenue - want) <= 0.01 + 1e-6 * abs(want), (cat, step)


def test_risk_covers_open_orders_once(spark, sf):
    rows = jobs.cancellation_risk_model(spark, sf).collect()
    newest, valid = {}, set()
    for r in jobs.load(spark, sf).typed.select("order_id", "landed_at", "file_id", "line_no", "status", "qty", "amount").collect():
        newest[r.order_id] = max(newest.get(r.order_id, ()), (r.landed_at, r.file_id, r.line_no, r.status))
        if r.qty > 0 and not r.amount <= 0:
            valid.add(r.order_id)
    last = ("delivered", "cancelled", "returned")
    still_open = sorted(o for o in valid if not newest[o][-1].lower().startswith(last))
    assert sorted(r.order_id for r in rows) == still_open
    assert all(0.0 <= r.cancel_risk <= 1.0 for r in rows)


def test_cancellations_without_quantity_are_learnt_from(spark):
    # Made-up orders: gifts end in a cancellation sent with zeros, books are delivered.
    first = [f"G{i},2024-01-01,pending,gifts,1,10" for i in range(20)] + [f"B{i},2024-01-01,pending,books,1,10" for i in range(20)]
    then = [f"G{i},2024-01-01,CANCELLED,gifts,0,0" for i in range(15)] + [f"B{i},2024-01-01,delivered,books,1,10" for i in range(15)]
    odd = ["N1,2024-01-01,pending,gifts,1,nan", "N2,2024-01-01,pending,,1,inf", "Z,2024-01-01,pending,gifts,0,0"]
    lines, files = feed_from_files(spark, ["\n".join(["header", *part]) for part in (first, then, odd)])
    risk = {r.order_id: r.cancel_risk for r in cancellation_risk(FeedLoad(lines, files).typed).collect()}
    assert set(risk) == {f"{k}{i}" for k in "GB" for i in range(15, 20)} | {"N1", "N2"}
    assert min(risk[f"G{i}"] for i in range(15, 20)) > 0.8 and max(risk[f"B{i}"] for i in range(15, 20)) < 0.2


def test_without_finished_orders_the_risk_is_unknown(spark):
    lines, files = feed_from_files(spark, ["header\nA,2024-01-01,pending,books,1,10"])
    assert [tuple(r) for r in cancellation_risk(FeedLoad(lines, files).typed).collect()] == [("A", "Pending", "Books", None)]
    assert cancellation_risk(FeedLoad(lines.limit(0), files).typed).collect() == []
