"""Exact money totals that do not depend on partitioning."""

from typing import NamedTuple

from pyspark.sql import Column, functions as F

from ordermill.functions.numbers import round_half_even_2

# A value is its whole part and a fraction counted in 2**-60, both exact for
# every double that is not tiny. Whole parts from 1e27 on join as a double sum.
_UNIT = 1 << 60
_LARGE = 1e27


class MoneyParts(NamedTuple):
    """Columns whose sums together give an exact total."""

    whole: Column
    fraction: Column
    large: Column
    n_nan: Column
    n_pos: Column
    n_neg: Column


def money_parts(c: Column) -> MoneyParts:
    """The parts of a double; sums of many rows and differences of sums stay exact."""
    infinity = F.lit(float("inf"))
    exact = ~F.isnan(c) & (F.abs(c) < _LARGE)
    down = F.when(exact & (F.abs(c) < 2.0**52), F.floor(c).cast("double")).otherwise(c)
    zero = F.lit(0).cast("decimal(38,0)")
    return MoneyParts(
        whole=F.when(exact, down.cast("decimal(28,0)")).otherwise(zero).cast("decimal(38,0)"),
        fraction=F.when(exact, ((c - down) * float(_UNIT)).cast("bigint")).otherwise(F.lit(0)).cast("decimal(38,0)"),
        large=F.when(~F.isnan(c) & (F.abs(c) >= _LARGE) & (F.abs(c) != infinity), c).otherwise(F.lit(0.0)),
        n_nan=F.when(F.isnan(c), 1).otherwise(0).cast("bigint"),
        n_pos=F.when(c == infinity, 1).otherwise(0).cast("bigint"),
        n_neg=F.when(c == -infinity, 1).otherwise(0).cast("bigint"),
    )


def money_total(sums: MoneyParts) -> Column:
    """The total of summed parts, rounded to 2 places once, halves to even.

    NaN anywhere gives NaN, otherwise an infinity gives that infinity (both
    signs give NaN).
    """
    unit = F.lit(_UNIT).cast("decimal(20,0)")
    rest = F.pmod(sums.fraction, unit)
    carried = (sums.fraction - rest) / unit
    hundredths = rest.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    over = F.pmod(hundredths, unit)
    cents = ((hundredths - over) / unit).cast("bigint")
    half = F.lit(_UNIT // 2)
    cents = cents + F.when((over > half) | ((over == half) & (cents % 2 == 1)), 1).otherwise(0)
    exact = (
        sums.whole.cast("decimal(36,2)") + carried.cast("decimal(20,0)").cast("decimal(36,2)")
        + (cents.cast("decimal(5,0)") / 100).cast("decimal(5,2)")
    ).cast("double")
    total = F.when(sums.large == 0.0, exact).otherwise(round_half_even_2(exact + sums.large))
    return (
        F.when((sums.n_nan > 0) | ((sums.n_pos > 0) & (sums.n_neg > 0)), F.lit(float("nan")))
        .when(sums.n_pos > 0, F.lit(float("inf")))
        .when(sums.n_neg > 0, F.lit(float("-inf")))
        .otherwise(total)
    )


def exact_money_sum(c: Column) -> Column:
    """Aggregate: exact sum of doubles, rounded to 2 places as revenue is; nulls add nothing."""
    return money_total(MoneyParts(*(F.coalesce(F.sum(p), F.lit(0)) for p in money_parts(F.coalesce(c, F.lit(0.0))))))


def unit_sum(c: Column) -> Column:
    """Aggregate: sum of 64-bit integers, null where it needs more than 64 bits."""
    return F.sum(c.cast("decimal(19,0)")).try_cast("bigint")
