"""Audits of a load: funnels, reject summaries, field profiles, duplicates, lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordermill.functions import order_date_parts, strip_text
from ordermill.operators.parse import FIELD_NAMES, is_well_formed, split_fields, cast_measures

# The header line every landed file should start with.
EXPECTED_HEADER = "order_id,order_date,status,category,qty,amount,promotion_ids,is_b2b,ship_service_level"


def _micros_floor(ts, unit_micros: int):
    """Floor a timestamp to a multiple of ``unit_micros`` since the epoch (UTC)."""
    return F.floor(F.unix_micros(ts) / F.lit(unit_micros)).cast("bigint")


def utc_hour(ts):
    return F.timestamp_micros(_micros_floor(ts, 3_600_000_000) * F.lit(3_600_000_000))


def utc_date(ts):
    return F.date_from_unix_date(_micros_floor(ts, 86_400_000_000).cast("int"))


def load_funnel_by_file(counts: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: lines, header, rejected, filtered, superseded and kept. ``counts`` has the last four by file."""
    stages = ("rejected", "filtered", "superseded", "kept")
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    out = (
        files.select("file_id").join(per_file, "file_id", "left")
        .join(counts.select("file_id", *stages), "file_id", "left").na.fill(0, ["lines", *stages])
    )
    return out.select("file_id", "lines", F.when(F.col("lines") > 0, 1).otherwise(0).cast("bigint").alias("headers"), *stages)


def reject_reasons(rejects: DataFrame) -> DataFrame:
    """Quarantined lines per file and reason, with the first one as an example."""
    return rejects.groupBy("file_id", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.min_by("line_prefix", "line_no").alias("example"),
    )


def load_reconciliation(per_file: DataFrame, summary: DataFrame) -> DataFrame:
    """One row balancing the stage counts of all files against the summary's totals."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    counts = per_file.agg(
        *[total(c).alias(c) for c in ("data_lines", "rejected", "filtered", "superseded")],
        total("kept").alias("detail_rows"), total("units").alias("total_units"))
    totals = summary.agg(F.count(F.lit(1)).alias("summary_rows"), total("total_orders").alias("summary_orders"))
    # Both sides are single-row aggregates, so pairing them is one row.
    row = counts.crossJoin(totals)
    balanced = (
        F.col("data_lines") == F.col("rejected") + F.col("filtered") + F.col("superseded") + F.col("detail_rows")
    ) & (F.col("summary_orders") == F.col("detail_rows"))
    return row.select(
        "data_lines", "rejected", "filtered", "superseded", "detail_rows", "summary_rows",
        "summary_orders", "total_units", balanced.alias("balanced"),
    )


def quarantine_trend(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected lines per exporter, landing week (UTC, from Monday) and reason, with their share of all data lines.

    Both reasons have a row for every week in which the exporter sent data lines,
    also when nothing was rejected. Lines are counted per file before the join.
    """
    reasons = ("bad_qty", "bad_amount")
    per_file = parsed.groupBy("file_id", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    per_week = per_file.join(files.select("file_id", "exporter"), "file_id").groupBy(
        "exporter", F.trunc(utc_date(F.col("landed_at")), "week").alias("week_start")).agg(
        F.sum("lines").alias("data_lines"), *[F.sum(r).alias(r) for r in reasons])
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rejects")) for r in reasons]))
    return per_week.select("exporter", "week_start", "data_lines", each.alias("r")).select(
        "exporter", "week_start", "r.reason", "data_lines", "r.rejects", (F.col("r.rejects") / F.col("data_lines")).alias("share"))


def order_date_formats(typed: DataFrame) -> DataFrame:
    """Typed lines per file and accepted date format ('none' when no format fits)."""
    fmt = order_date_parts(F.col("order_date")).getField("format")
    return typed.groupBy("file_id", fmt.alias("format")).agg(F.count(F.lit(1)).alias("lines"))


def field_quality_profile(data: DataFrame) -> DataFrame:
    """Per positional field: absent, empty, filled and invalid counts over
    well-formed data lines, in one aggregation."""
    fields = cast_measures(split_fields(data.where(is_well_formed(F.col("text")))))
    aggs = []
    for i, name in enumerate(FIELD_NAMES, start=1):
        raw = F.col(f"f{i}")
        present = F.col("n_fields") >= i
        stripped = strip_text(raw)
        if name == "qty":
            invalid = present & F.col("qty").isNull()
        elif name == "amount":
            invalid = present & F.col("amount").isNull()
        elif name == "order_date":
            invalid = present & (stripped != "") & order_date_parts(stripped).getField("year").isNull()
        else:
            invalid = F.lit(False)
        aggs += [
            F.count_if(~present).alias(f"absent_{i}"),
            F.count_if(present & (stripped == "")).alias(f"empty_{i}"),
            F.count_if(present & (stripped != "")).alias(f"filled_{i}"),
            F.count_if(invalid).alias(f"invalid_{i}"),
        ]
    wide = fields.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"), F.lit(name).alias("field"),
                F.col(f"absent_{i}").alias("absent"), F.col(f"empty_{i}").alias("empty"),
                F.col(f"filled_{i}").alias("filled"), F.col(f"invalid_{i}").alias("invalid"),
            )
            for i, name in enumerate(FIELD_NAMES, start=1)
        ]
    )
    return wide.select(F.inline(rows))


def duplicate_lines(data: DataFrame) -> DataFrame:
    """Data-line texts that occur more than once, with the earliest occurrence."""
    first = F.struct("landed_at", "file_id", "line_no")
    return (
        data.groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("file_id").alias("files"),
            F.min_by("line_id", first).alias("first_line_id"),
        )
        .where(F.col("occurrences") >= 2)
    )


def resent_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose every line equals that of an earlier-arriving file.

    Each file gets an order-sensitive fingerprint (line count plus two sums of
    per-line hashes of line number and text) without gathering its lines in
    one place. Files are compared only with the earliest file of the same
    fingerprint, and the match is then confirmed line by line.
    """
    per_line = lines.select(
        "file_id", "line_no", "line",
        F.xxhash64("line_no", "line").cast("decimal(38,0)").alias("_h1"),
        F.hash("line", "line_no").cast("decimal(38,0)").alias("_h2"),
    )
    prints = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_h1").alias("h1"), F.sum("_h2").alias("h2")
    )
    f = files.select("file_id", "path", "landed_at").join(prints, "file_id")
    first = f.groupBy("n", "h1", "h2").agg(
        F.min_by(F.struct("file_id", "path"), F.struct("landed_at", "file_id")).alias("orig")
    )
    cand = (
        f.join(first, ["n", "h1", "h2"])
        .where(F.col("file_id") != F.col("orig.file_id"))
        .select("file_id", "path", "n", F.col("orig.file_id").alias("original_file_id"),
                F.col("orig.path").alias("original_path"))
    )
    mine = lines.join(cand.select("file_id", "original_file_id"), "file_id")
    theirs = lines.select(
        F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("orig_line")
    )
    matched = (
        mine.join(theirs, ["original_file_id", "line_no"])
        .where(F.col("line") == F.col("orig_line"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("same_lines"))
    )
    return (
        cand.join(matched, "file_id")
        .where(F.col("same_lines") == F.col("n"))
        .select("file_id", "original_file_id", (F.col("path") == F.col("original_path")).alias("same_path"))
    )


def order_id_variants(detail: DataFrame) -> DataFrame:
    """Order ids kept apart that differ only in leading zeros or letter case."""
    ids = detail.select("order_id", F.regexp_replace(F.lower("order_id"), "^0+", "").alias("variant"))
    shared = ids.groupBy("variant").agg(F.count(F.lit(1)).alias("n_ids")).where(F.col("n_ids") >= 2)
    return ids.join(shared, "variant").select("order_id", "variant", "n_ids")


def header_mismatch_files(first: DataFrame) -> DataFrame:
    """Files whose line 1 is not exactly the expected header."""
    return first.where(F.col("first_line") != F.lit(EXPECTED_HEADER)).select(
        "file_id", "first_line", F.col("first_line").startswith("\ufeff").alias("has_bom")
    )


def hourly_arrival_counts(parsed: DataFrame) -> DataFrame:
    """Data lines, rejects and valid lines per whole UTC hour of landing time."""
    valid = F.col("is_typed") & (F.col("qty") > 0) & (F.col("amount") > 0)
    return parsed.groupBy(utc_hour(F.col("landed_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_typed")).alias("rejects"),
        F.count_if(valid).alias("valid"),
    )


def file_landing_lag(valid_with_dates: DataFrame) -> DataFrame:
    """Days from each file's newest and oldest parsed order date to its landing date."""
    dated = valid_with_dates.where(F.col("order_day").isNotNull())
    g = dated.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("order_day").alias("_newest"),
        F.min("order_day").alias("_oldest"),
        F.first("landed_at").alias("_landed"),
    )
    landed = utc_date(F.col("_landed"))
    return g.select(
        "file_id", "rows",
        F.datediff(landed, F.col("_newest")).alias("newest_lag_days"),
        F.datediff(landed, F.col("_oldest")).alias("oldest_lag_days"),
    )


# DuckDB SQL over the tables order_lines and order_files stating the same
# results as header_mismatch_files and duplicate_lines, used as independent checks.
HEADER_MISMATCH_FILES_SQL = """
WITH first AS (
  SELECT l.file_id,
         CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS first_line
  FROM order_lines l JOIN order_files f ON l.file_id = f.file_id
  WHERE l.line_no = 1)
SELECT file_id, first_line, starts_with(first_line, chr(65279)) AS has_bom
FROM first
WHERE first_line <> 'order_id,order_date,status,category,qty,amount,promotion_ids,is_b2b,ship_service_level'
"""

DUPLICATE_LINES_SQL = """
WITH d AS (
  SELECT l.line_id, l.file_id, l.line_no, f.landed_at,
         CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS text
  FROM order_lines l JOIN order_files f ON l.file_id = f.file_id
  WHERE l.line_no <> 1)
SELECT text, count(*)::BIGINT AS occurrences, count(DISTINCT file_id)::BIGINT AS files,
       first(line_id ORDER BY landed_at, file_id, line_no) AS first_line_id
FROM d GROUP BY text HAVING count(*) >= 2
"""

RESENT_FILES_SQL = """
WITH content AS (
  SELECT f.file_id, f.path, f.landed_at,
         string_agg(CAST(l.line_no AS VARCHAR) || chr(1) || l.line, chr(10) ORDER BY l.line_no) AS body
  FROM order_files f JOIN order_lines l ON l.file_id = f.file_id
  GROUP BY f.file_id, f.path, f.landed_at),
ranked AS (
  SELECT *, first_value(file_id) OVER w AS original_file_id, first_value(path) OVER w AS original_path
  FROM content WINDOW w AS (PARTITION BY body ORDER BY landed_at, file_id))
SELECT file_id, original_file_id, path = original_path AS same_path
FROM ranked WHERE file_id <> original_file_id
"""
