"""Field splitting and field profiles against Python's csv module at sf0.01."""

import csv
import os
from collections import Counter
from io import StringIO

import pandas as pd
import pytest

from ordermill import jobs
import bruteforce as bf

NAMES = ("order_id", "order_date", "status", "category", "qty", "amount", "promotion_ids", "is_b2b",
         "ship_service_level")


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def texts(sf):
    lines = pd.read_parquet(f"{sf}/order_lines.parquet")
    files = pd.read_parquet(f"{sf}/order_files.parquet")
    data = lines[(lines.line_no != 1) & lines.file_id.isin(set(files.file_id))]
    return {lid: (fid, t[:-1] if t.endswith("\r") else t) for lid, fid, t in zip(data.line_id, data.file_id, data.line)}


def _fields(text):
    """Fields by Python's strict csv reader, or None for a record with bad quoting."""
    if text == "":
        return []
    try:
        return next(csv.reader(StringIO(text), strict=True))
    except (csv.Error, StopIteration):
        return None


def test_split_matches_csv_module(spark, sf, texts):
    got = {r.line_id: r for r in jobs.split_order_fields(spark, sf).collect()}
    assert set(got) == set(texts)
    checked = 0
    for lid, (_, text) in texts.items():
        f = _fields(text)
        if f is None:
            continue
        r = got[lid]
        assert r.n_fields == len(f), text
        assert [r[f"f{i}"] for i in range(1, 10)] == [f[i] if i < len(f) else None for i in range(9)], text
        checked += 1
    assert checked > 0.9 * len(texts)


def test_field_profile_and_date_formats(spark, sf, texts):
    want = {i: Counter() for i in range(1, 10)}
    fmts = Counter()
    for lid, (fid, text) in texts.items():
        f = _fields(text)
        if f is None:
            continue
        for i in range(1, 10):
            c = want[i]
            if len(f) < i:
                c["absent"] += 1
                continue
            v = f[i - 1].strip()
            c["empty" if v == "" else "filled"] += 1
            name = NAMES[i - 1]
            if name == "qty" and bf.to_qty(f[i - 1]) is None:
                c["invalid"] += 1
            if name == "amount" and bf.to_amount(f[i - 1]) is None:
                c["invalid"] += 1
            if name == "order_date" and v != "" and bf.period(v) == (None, None):
                c["invalid"] += 1
    got = {r.position: (r.field, r.absent, r.empty, r.filled, r.invalid)
           for r in jobs.field_quality_profile(spark, sf).collect()}
    assert got == {i: (NAMES[i - 1], c["absent"], c["empty"], c["filled"], c["invalid"]) for i, c in want.items()}

    for lid, (fid, text) in texts.items():
        f = _fields(text)
        if f is None or len(f) < 6 or bf.to_qty(f[4]) is None or bf.to_amount(f[5]) is None:
            continue
        d = f[1].strip()
        fmt = "none"
        for code, pattern in (("mdy2", "%m-%d-%y"), ("ymd", "%Y-%m-%d"), ("dmy", "%d/%m/%Y")):
            if bf.period(d) != (None, None) and _fits(d, pattern):
                fmt = code
                break
        fmts[(fid, fmt)] += 1
    got_f = {(r.file_id, r.format): r.lines for r in jobs.order_date_formats(spark, sf).collect()}
    assert got_f == dict(fmts)


def _fits(d, pattern):
    from datetime import datetime
    try:
        datetime.strptime(d, pattern)
        return d.isascii()
    except ValueError:
        return False
