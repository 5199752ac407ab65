"""The load in plain Python, one order record at a time, to check the Spark jobs against.

Written from the load's rules, with none of the library's patterns or helpers:
numbers are read by Python's own ``int`` and ``float``, dates by splitting them.
"""

from __future__ import annotations

import csv
from calendar import monthrange
from collections import defaultdict
from fractions import Fraction
from math import inf, isinf, isnan, nan

FIELDS = ("order_id", "order_date", "status", "category", "qty", "amount", "promotion_ids", "is_b2b", "ship_service_level")


def split_line(text: str):
    """Fields of one CSV record; None when its quoting is broken, [] for a blank line."""
    try:
        return next(csv.reader([text], strict=True), [])
    except csv.Error:
        return None


def to_qty(s):
    """A 64-bit whole number in ASCII digits, or None."""
    try:
        number = int(s) if s is not None and s.strip().isascii() else None
    except ValueError:
        return None
    return number if number is not None and -2**63 <= number < 2**63 else None


def to_amount(s):
    """A floating-point number in ASCII characters, or None."""
    try:
        return float(s) if s is not None and s.strip().isascii() else None
    except ValueError:
        return None


def _number(part: str, most: int) -> int | None:
    return int(part) if part.isascii() and part.isdigit() and len(part) <= most else None


def _day(part: str) -> int | None:
    """A day's number; its first digit may be a space."""
    return _number(part[1:], 1) if part.startswith(" ") else _number(part, 2)


def period(text: str):
    """Year and month of month-day-yy, year-month-day or day/month/year; a pair of None otherwise."""
    dashed, slashed = text.split("-"), text.split("/")
    if len(slashed) == 3 and len(slashed[2]) == 4:
        day, month, year = _day(slashed[0]), _number(slashed[1], 2), _number(slashed[2], 4)
    elif len(dashed) == 3 and len(dashed[0]) == 4:
        year, month, day = _number(dashed[0], 4), _number(dashed[1], 2), _day(dashed[2])
    elif len(dashed) == 3 and len(dashed[2]) == 2:
        month, day, short = _number(dashed[0], 2), _day(dashed[1]), _number(dashed[2], 2)
        year = None if short is None else short + (1900 if short > 68 else 2000)
    else:
        return None, None
    if not year or not month or not day or month > 12 or day > monthrange(year, month)[1]:
        return None, None
    return year, month


def money_total(values):
    """The sum of the doubles' exact values, rounded once to cents."""
    if any(map(isnan, values)) or {inf, -inf} <= set(values):
        return nan
    endless = [v for v in values if isinf(v)]
    return endless[0] if endless else float(round(sum(map(Fraction, values)), 2))


def _order(record: dict) -> dict:
    """A record's derived columns beside its own."""
    year, month = period(record["order_date"])
    return record | {
        "status": record["status"].title(), "category": record["category"].title(),
        "is_b2b": record["is_b2b"].lower() == "true",
        "revenue": round(record["qty"] * record["amount"], 2),
        "has_promotion": record["promotion_ids"] != "",
        "is_express": record["ship_service_level"].lower() == "expedited",
        "order_year": year, "order_month": month,
    }


def load(lines_pdf, files_pdf):
    """Return (rejects, valid, staging rows, summary) as lists of dicts."""
    landed = files_pdf.set_index("file_id").landed_at.to_dict()
    data = lines_pdf[(lines_pdf.line_no > 1) & lines_pdf.file_id.isin(landed.keys())]
    data = data.assign(landed=data.file_id.map(landed)).sort_values(["landed", "file_id", "line_no"])
    rejects, valid, load.filtered, load.typed = [], [], [], []
    for line_id, file_id, line_no, line, when in zip(data.line_id, data.file_id, data.line_no, data.line, data.landed):
        text = line.removesuffix("\r")
        fields = split_line(text)
        if fields is None:
            continue
        record = dict(zip(FIELDS, fields))
        where = {"line_id": line_id, "file_id": file_id, "line_no": line_no}
        numbers = {"qty": to_qty(record.get("qty")), "amount": to_amount(record.get("amount"))}
        missing = [f"bad_{name}" for name, value in numbers.items() if value is None]
        if missing:
            rejects.append(where | {"reason": missing[0], "line_prefix": text[:80]})
            continue
        texts = {name: record.get(name, "False" if name == "is_b2b" else "").strip() for name in FIELDS if name not in numbers}
        load.typed.append({"line_id": line_id, "_category_raw": texts["category"], "order_id": texts["order_id"]})
        if numbers["qty"] <= 0 or numbers["amount"] <= 0:
            load.filtered.append({"line_id": line_id, "file_id": file_id})
        else:
            valid.append(_order(texts | numbers) | {"line_id": line_id, "_file_id": file_id, "_line_no": line_no, "_landed": when})
    latest = {order["order_id"]: order for order in valid}
    groups = defaultdict(list)
    for order in latest.values():
        groups[order["category"], order["order_year"], order["order_month"]].append(order)
    summary = [
        {"category": category, "order_year": year, "order_month": month, "total_orders": len(orders),
         "total_units": sum(o["qty"] for o in orders), "total_revenue": money_total([o["revenue"] for o in orders])}
        for (category, year, month), orders in groups.items()
    ]
    return rejects, valid, list(latest.values()), summary
