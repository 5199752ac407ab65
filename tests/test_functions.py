"""Column expressions against Python built-ins, one Spark job per batch."""

import math
import random

from pyspark.sql import functions as F

from ordermill.functions import (
    order_date_parts, parse_amount, parse_qty, round_half_even_2, strip_text, title_case,
)
import bruteforce as bf

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2007\u200a\u2028\u2029\u202f\u205f\u3000"


def _strings(seed=7, n=2000):
    """Random made-up strings mixing letters, punctuation and Unicode spaces."""
    rnd = random.Random(seed)
    alphabet = "aZ9_-+.,'&/ \u00e9\u00dc\u00df\u200b" + WS
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


def test_strip_matches_python(spark):
    values = _strings()
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_text(F.col("s"))).collect()]
    assert got == [v.strip() for v in values]


def test_title_case_matches_python(spark):
    values = _strings(11) + ["t-shirt", "men's wear", "3d printers", "BÜROBEDARF", "home&garden", "", "a/b c"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    expected = [v.title() for v in values]
    # Python expands a few letters when title-casing ('ß' -> 'Ss'); these are skipped.
    pairs = [(g, e, v) for g, e, v in zip(got, expected, values) if len(e) == len(v)]
    assert [g for g, _, _ in pairs] == [e for _, e, _ in pairs]


MEASURES = [
    "2", "+2", "-1", "0", "1_0", " 1_0 ", "1__0", "_1", "2.0", "1e3", "1E3", "0x2", "two", "\u0661\u0662",
    "99999999999999999999", "9223372036854775807", "-9223372036854775808", "9223372036854775808",
    "12.5USD", "1,299.00", "nan", "-nan", "NaN", "inf", "+Infinity", "-inf", "infinit", "5.", ".5", ".",
    "1d", "1f", "0x1p3", "", "   ", "1e", "1e+5", "1_000.5_0", "1.2.3", " 5　",
]


def test_measures_match_python(spark):
    df = spark.createDataFrame([(v,) for v in MEASURES], "s string")
    rows = df.select(parse_qty(F.col("s")), parse_amount(F.col("s"))).collect()
    for v, (q, a) in zip(MEASURES, rows):
        assert q == bf.to_qty(v), v
        ea = bf.to_amount(v)
        assert (a is None and ea is None) or (math.isnan(a) and math.isnan(ea)) or a == ea, v


def test_rounding_matches_python(spark):
    rnd = random.Random(3)
    values = [2.675, 1.005, 0.125, 0.004, float("nan"), float("inf"), 1e300, 12345678.915]
    values += [rnd.randint(1, 20) * (rnd.randint(1, 999999) / 1000) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even_2(F.col("x"))).collect()]
    for v, g in zip(values, got):
        e = round(v, 2)
        assert (math.isnan(g) and math.isnan(e)) or g == e, v


DATES = [
    "12-31-99", "1-2-23", "01-02-68", "01-02-69", "2024-02-29", "2023-02-29", "2024-02-30",
    "0000-01-01", "0001-01-01", "2024-1-2", "2024-01-02 10:22:00", "31/12/2024", "29/2/2023",
    " 1/2/2024", "1/ 2/2024", "2024-01- 2", "n/a", "", "12/31/2024", "2024/01/02", "13-01-23",
    "04-31-23", "4-30-23", "01-01-2023", "\u0661-\u0661-\u0662\u0663", "2024-001-01",
]


def test_dates_match_strptime(spark):
    df = spark.createDataFrame([(v,) for v in DATES], "s string")
    rows = df.select(order_date_parts(F.col("s")).alias("p")).select("p.year", "p.month").collect()
    for v, (y, m) in zip(DATES, rows):
        assert (y, m) == bf.period(v), v


def test_exact_total_rounds_the_exact_sum(spark):
    from decimal import Decimal

    from ordermill.functions import exact_money_sum

    # Made-up revenues whose exact total lies just below a half cent; the
    # nearest double of that total would sit on the half and round up.
    values = [935892.0, 0.18499999999999946]
    exact = sum(Decimal(repr(v)) for v in values)
    df = spark.createDataFrame([(v,) for v in values], "revenue double")
    got = df.agg(exact_money_sum(F.col("revenue"))).collect()[0][0]
    assert got == float(round(exact, 2)) == 935892.18
