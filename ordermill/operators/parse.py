"""From data lines to typed order records and quarantined rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ordermill.functions import parse_amount, parse_qty, strip_text

# One CSV field that starts the record or follows a comma, and ends at a comma
# (consumed) or the end: a quoted field (doubled quotes inside), an unquoted
# field that does not start with a quote, or an empty field. Consuming the
# comma keeps an empty first field from hiding the second; possessive
# quantifiers keep long quoted lists from exhausting the regex stack.
FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]++|"")*+"|[^,"][^,]*+|)(?:,|\z)'

# Positional columns of a data line and the defaults of the optional last three.
FIELD_NAMES = (
    "order_id", "order_date", "status", "category", "qty", "amount",
    "promotion_ids", "is_b2b", "ship_service_level",
)
REQUIRED_FIELDS = 6
#: Characters of a malformed line that the quarantine shows.
PREFIX = 80
OPTIONAL_DEFAULTS = {"promotion_ids": "", "is_b2b": "False", "ship_service_level": ""}


def _unquote(x: Column) -> Column:
    """A quoted field without its quotes and with doubled quotes made single."""
    inner = x.substr(F.lit(2), F.length(x) - 2)
    return F.when(x.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)


def split_fields(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_fields and f1..f9, the first nine CSV fields (not stripped).

    An absent field is null, a present empty one is ''. An empty text has no
    field; a text of spaces has one. Without a quote in the text, its fields
    are what lies between the commas.
    """
    text = F.col(text_col)
    tokens = (
        F.when(text == "", F.array().cast("array<string>"))
        .when(~text.contains('"'), F.split(text, ","))
        .otherwise(F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1))
    )
    out = df.withColumn("_tokens", tokens).withColumn("n_fields", F.size("_tokens"))
    out = out.withColumns({f"f{i + 1}": _unquote(F.try_element_at("_tokens", F.lit(i + 1))) for i in range(len(FIELD_NAMES))})
    return out.drop("_tokens")


def cast_measures(df: DataFrame) -> DataFrame:
    """Add qty (from f5) and amount (from f6), null where not an accepted number."""
    return df.withColumns({"qty": parse_qty(F.col("f5")), "amount": parse_amount(F.col("f6"))})


def type_fields(fields: DataFrame) -> DataFrame:
    """Type records given as n_fields and f1..f9 (raw field texts).

    Adds the stripped text columns, qty and amount, ``is_typed`` (at least
    six fields, qty and amount both numbers) and the reject ``reason``.
    """
    out = cast_measures(fields)
    typed_cols = {}
    for i, name in enumerate(FIELD_NAMES):
        if name in ("qty", "amount"):
            continue
        raw = strip_text(F.col(f"f{i + 1}"))
        if name in OPTIONAL_DEFAULTS:
            raw = F.coalesce(raw, F.lit(OPTIONAL_DEFAULTS[name]))
        typed_cols[name] = raw
    typed_ok = F.col("qty").isNotNull() & F.col("amount").isNotNull() & (F.col("n_fields") >= REQUIRED_FIELDS)
    return out.withColumns(typed_cols).withColumns(
        {
            "is_typed": typed_ok,
            "reason": F.when(typed_ok, F.lit(None).cast("string"))
            .when(F.col("qty").isNull(), F.lit("bad_qty"))
            .otherwise(F.lit("bad_amount")),
        }
    )


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from copying expensive column expressions downstream.

    Filters on parsed columns would otherwise be pushed below the parsing
    projection and re-run the field split once per use. Rows pass
    through a one-element ``inline`` generator, which predicates and
    projections are not pushed through.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_lines(data: DataFrame) -> DataFrame:
    """Split, strip and type every data line in one pass (see ``type_fields``)."""
    return fence(type_fields(split_fields(data)))


def typed_records(parsed: DataFrame) -> DataFrame:
    """Lines that parse into an order record (raw text of status, category, is_b2b)."""
    return parsed.where("is_typed")


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: line_id, file_id, line_no, reason, line_prefix."""
    return parsed.where(~F.col("is_typed")).select(
        "line_id", "file_id", "line_no", "reason", F.substring("text", 1, PREFIX).alias("line_prefix")
    )


def repair_quantities(parsed: DataFrame) -> DataFrame:
    """``parsed`` with a quantity also for lines rejected only because it is a whole number in decimal form.

    '2.0' becomes 2 and '1e1' becomes 10. Numbers from 2**53 on, whose neighbours
    a double cannot tell apart, stay rejected.
    """
    number = parse_amount(F.col("f5"))
    whole = (F.col("reason") == "bad_qty") & F.col("amount").isNotNull() & (F.abs(number) < 2.0**53) & (number == F.floor(number))
    repaired = F.coalesce(whole, F.lit(False))
    return parsed.withColumns({
        "qty": F.when(repaired, number.cast("bigint")).otherwise(F.col("qty")),
        "is_typed": F.col("is_typed") | repaired,
        "reason": F.when(~repaired, F.col("reason")),
    })


# A whole record of such fields; a line that does not match has an unclosed
# quote or text after a closing quote, and its fields are not trusted.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
RECORD_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def is_well_formed(text: Column) -> Column:
    """True when the text is a well-formed CSV record (quotes closed, nothing after them)."""
    return text.rlike(RECORD_PATTERN)
