"""Order flags derived from raw text fields (already stripped)."""

from pyspark.sql import Column, functions as F


def has_promotion(promotion_ids: Column) -> Column:
    """Any non-empty promotion text counts, even 'None' or '0'."""
    return promotion_ids != F.lit("")


def is_b2b(text: Column) -> Column:
    """Only 'true' in any letter case is a business order; '1' and 'yes' are not."""
    return F.lower(text) == F.lit("true")


def is_express(service_level: Column) -> Column:
    """Only 'expedited' in any letter case is express; 'Express' is not."""
    return F.lower(service_level) == F.lit("expedited")
