"""Number parsing and rounding with the feed's exact rules."""

from pyspark.sql import Column, functions as F

from ordermill.functions.text import strip_text

# A run of ASCII digits with single underscores allowed between two digits.
_DIGITS = r"[0-9]+(?:_[0-9]+)*"
QTY_PATTERN = rf"^[+-]?{_DIGITS}\z"
AMOUNT_PATTERN = (
    rf"(?i)^[+-]?(?:inf(?:inity)?|(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?)\z"
)
NAN_PATTERN = r"(?i)^[+-]?nan\z"


def parse_qty(c: Column) -> Column:
    """Signed 64-bit integer, or null when the stripped text is not one."""
    s = strip_text(c)
    return F.when(s.rlike(QTY_PATTERN), F.replace(s, F.lit("_"), F.lit("")).try_cast("bigint"))


def parse_amount(c: Column) -> Column:
    """Nearest double of a decimal, exponent, infinity or NaN text, else null."""
    s = strip_text(c)
    return (
        F.when(s.rlike(AMOUNT_PATTERN), F.replace(s, F.lit("_"), F.lit("")).try_cast("double"))
        .when(s.rlike(NAN_PATTERN), F.lit(float("nan")))
    )


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 places by its exact binary value, halves to even.

    ``round``/``bround`` work on the shortest decimal form, so 2.675 (stored
    just below) would become 2.68; ``format_number`` rounds the exact value and
    gives 2.67. NaN and infinities pass through.
    """
    text = F.replace(F.format_number(x, 2), F.lit(","), F.lit(""))
    return F.coalesce(text.try_cast("double"), x)


def line_revenue(qty: Column, amount: Column) -> Column:
    """Quantity times unit price as a double, rounded to 2 places."""
    return round_half_even_2(qty.cast("double") * amount)
