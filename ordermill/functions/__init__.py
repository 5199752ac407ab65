"""Column expressions that reproduce the feed's scalar semantics natively."""

from ordermill.functions.text import strip_text, title_case
from ordermill.functions.numbers import parse_qty, parse_amount, round_half_even_2, line_revenue
from ordermill.functions.dates import order_date, order_date_format, order_date_parts
from ordermill.functions.flags import has_promotion, is_b2b, is_express
from ordermill.functions.money import MoneyParts, exact_money_sum, money_parts, money_total, unit_sum

__all__ = [
    "strip_text", "title_case", "parse_qty", "parse_amount", "round_half_even_2",
    "line_revenue", "order_date", "order_date_format", "order_date_parts", "has_promotion", "is_b2b", "is_express",
    "MoneyParts", "exact_money_sum", "money_parts", "money_total", "unit_sum",
]
