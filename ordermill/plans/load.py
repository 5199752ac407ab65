"""One load of the feed, with every stage derived from a single parse."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, functions as F

from ordermill.functions import unit_sum
from ordermill.operators.dedup import latest_per_key, winners_report
from ordermill.operators.enrich import enrich, is_valid, valid_orders
from ordermill.operators.parse import FIELD_NAMES, PREFIX, parse_lines, rejects, typed_records
from ordermill.operators.summary import summarize
from ordermill.plans.workspace import written
from ordermill.schemas import DETAIL_COLUMNS, SUMMARY_COLUMNS
from ordermill.sources.feed import ARRIVAL_ORDER, data_lines


class FeedLoad:
    """The stages of loading a feed of landed lines.

    ``lines`` has line_id, file_id, line_no and line; ``files`` has file_id and
    landed_at. Stages are lazy DataFrames; nothing runs until one is used.
    ``ingestion_ts`` stamps the detail rows (default: the query's current
    time, one value per run).
    """

    def __init__(self, lines: DataFrame, files: DataFrame, ingestion_ts: Column | None = None):
        self.lines = lines
        self.files = files
        self.ingestion_ts = ingestion_ts if ingestion_ts is not None else F.current_timestamp()

    @cached_property
    def data(self) -> DataFrame:
        """Data lines: line_id, file_id, line_no, landed_at, text."""
        return data_lines(self.lines, self.files)

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_lines(self.data)

    @cached_property
    def typed(self) -> DataFrame:
        return typed_records(self.parsed)

    @cached_property
    def rejects(self) -> DataFrame:
        return rejects(self.parsed)

    @cached_property
    def valid(self) -> DataFrame:
        return valid_orders(self.typed)

    @cached_property
    def winners(self) -> DataFrame:
        return winners_report(self.valid)

    @cached_property
    def staging(self) -> DataFrame:
        return to_detail(latest_detail(self.typed), self.ingestion_ts)

    @cached_property
    def summary(self) -> DataFrame:
        return summarize(self.staging).select(*SUMMARY_COLUMNS)

    def parsed_once(self) -> "FeedLoad":
        """This load with its parsed lines written to the work folder, for jobs that need several stages."""
        self.parsed = stored_parse(self.parsed)
        return self

    @cached_property
    def stage_counts(self) -> DataFrame:
        """Per file with data lines: ``data_lines``, ``rejected``, ``filtered``, ``superseded``, ``kept`` and the kept ``units``.

        Kept lines are counted from the winners and superseded ones are the other
        valid lines, so no line is joined to its winner.
        """
        valid = F.col("is_typed") & is_valid()
        per_file = self.parsed.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("data_lines"), F.count_if(~F.col("is_typed")).alias("rejected"), F.count_if(valid).alias("valid"))
        winners = latest_per_key(self.parsed.where(valid).select("order_id", "qty", *ARRIVAL_ORDER))
        kept = winners.groupBy("file_id").agg(F.count(F.lit(1)).alias("kept"), unit_sum(F.col("qty")).alias("units"))
        return per_file.join(kept, "file_id", "left").na.fill(0, ["kept", "units"]).select(
            "file_id", "data_lines", "rejected", (F.col("data_lines") - F.col("rejected") - F.col("valid")).alias("filtered"),
            (F.col("valid") - F.col("kept")).alias("superseded"), "kept", "units")


def stored_parse(parsed: DataFrame) -> DataFrame:
    """``parsed`` written to the work folder. Of the raw text only what the quarantine shows of malformed lines is kept."""
    start = F.when(~F.col("is_typed"), F.substring("text", 1, PREFIX))
    kept = [c for c in parsed.columns if c in (*ARRIVAL_ORDER, *FIELD_NAMES, "line_id", "n_fields", "is_typed", "reason")]
    return written(parsed.select(*kept, start.alias("text")), "parsed_lines")


def latest_detail(typed: DataFrame, *kept: str) -> DataFrame:
    """The latest valid version of every order: detail columns and its arrival, nothing of the raw line.

    Labels, flags, revenue and period are derived for these versions only, after
    the shuffle. With columns ``kept`` there is a row for each order and their values.
    """
    valid = typed.where(is_valid()).select(*kept, *FIELD_NAMES, *ARRIVAL_ORDER)
    return enrich(latest_per_key(valid, (*kept, "order_id")))


def to_detail(rows: DataFrame, ingestion_ts: Column | None = None) -> DataFrame:
    """Project enriched rows onto the detail table's columns."""
    ts = ingestion_ts if ingestion_ts is not None else F.current_timestamp()
    return rows.withColumn("ingestion_ts", ts).select(*DETAIL_COLUMNS)
