"""Order dates in the three accepted text formats."""

from pyspark.sql import Column, functions as F

# Month 1-12 and day 1-31, one or two ASCII digits; a one-digit day may carry
# one leading space instead of a zero.
_M = r"(1[0-2]|0?[1-9])"
_D = r"(3[01]|[12][0-9]|[0 ]?[1-9])"
# The accepted formats are M-D-YY, YYYY-M-D and D/M/YYYY; no text fits two.
# Two-digit years from 69 on are 19xx, below 69 they are 20xx.
TWO_DIGIT_YEAR_PIVOT = 69


# The three formats as one full-match pattern; there is no year 0. Once a text
# matches, its separator and the length of its first part tell the formats apart.
_Y = r"(?!0000)[0-9]{4}"
ANY_DATE_PATTERN = rf"^(?:{_M}-{_D}-[0-9]{{2}}|{_Y}-{_M}-{_D}|{_D}/{_M}/{_Y})\z"


def order_date(c: Column) -> Column:
    """The date of a stripped order-date text, null when no format fits or it does not exist.

    Days like 29 February outside leap years do not exist. The parts are put in
    ISO order and cast once. Every line of a feed runs this: keep the result in a
    column of its own where more than one value is taken from it.
    """
    first, year2 = F.substring_index(c, "-", 1), F.substring(c, -2, 2)
    month = F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    century = F.when(year2 >= F.lit(str(TWO_DIGIT_YEAR_PIVOT)), F.lit("19")).otherwise(F.lit("20"))
    iso = (
        F.when(c.contains("/"), F.concat_ws("-", F.substring_index(c, "/", -1), month, F.substring_index(c, "/", 1)))
        .when(F.length(first) == 4, c)
        .otherwise(F.concat(century, year2, F.lit("-"), F.substring_index(c, "-", 2)))
    )
    return F.when(c.rlike(ANY_DATE_PATTERN), F.replace(iso, F.lit(" "), F.lit("")).try_cast("date"))


def order_date_format(c: Column, date: Column) -> Column:
    """'mdy2', 'ymd' or 'dmy' for a text whose ``order_date`` is ``date``, 'none' where that is null."""
    return (
        F.when(date.isNull(), F.lit("none")).when(c.contains("/"), F.lit("dmy"))
        .when(F.length(F.substring_index(c, "-", 1)) == 4, F.lit("ymd")).otherwise(F.lit("mdy2"))
    )


def order_date_parts(c: Column) -> Column:
    """Struct (format, year, month, day) of a stripped order-date text; format is 'none' and the rest null without a date."""
    date = order_date(c)
    return F.struct(
        order_date_format(c, date).alias("format"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
    )
