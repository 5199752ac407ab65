"""Loading order records that arrive already split into fields.

Some sources deliver the nine order fields as columns rather than CSV text
(an upstream extract, a message payload). They go through the same typing,
validation, enrichment and deduplication as parsed lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ordermill.operators.dedup import latest_per_key
from ordermill.operators.enrich import valid_orders
from ordermill.operators.parse import FIELD_NAMES, fence, type_fields
from ordermill.operators.summary import summarize
from ordermill.schemas import DETAIL_COLUMNS, SUMMARY_COLUMNS


def records_to_fields(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename the nine field columns to f1..f9; every record has nine fields."""
    return records.select(
        *keep,
        F.lit(len(FIELD_NAMES)).alias("n_fields"),
        *[F.col(name).cast("string").alias(f"f{i + 1}") for i, name in enumerate(FIELD_NAMES)],
    )


def records_detail(records: DataFrame, order_col: str) -> DataFrame:
    """Detail rows (without ingestion time) of pre-split records.

    ``order_col`` orders the versions of one order; the greatest wins.
    """
    typed = fence(type_fields(records_to_fields(records, keep=[order_col]))).where("is_typed")
    content = [c for c in DETAIL_COLUMNS if c != "ingestion_ts"]
    return latest_per_key(valid_orders(typed).select(*content, order_col), order=[order_col]).select(*content)


def records_summary(detail: DataFrame) -> DataFrame:
    """Monthly category summary of detail rows."""
    return summarize(detail).select(*SUMMARY_COLUMNS)
