"""Named jobs over a folder of feed tables.

Every function takes a SparkSession and the folder holding the parquet tables
(``order_lines``, ``order_files``, ``staging_orders``, ``lineitem``) and returns
a DataFrame. They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordermill.functions import order_date_parts, strip_text, title_case
from ordermill.functions import has_promotion, is_b2b, is_express
from ordermill.operators import summary as S
from ordermill.operators.dedup import latest_per_key
from ordermill.operators.parse import cast_measures, split_fields
from ordermill.plans.load import FeedLoad, latest_detail
from ordermill.sources.feed import ARRIVAL_ORDER, read_feed, with_arrival
from ordermill.operators import quality as Q
from ordermill.operators import versions as V
from ordermill.operators import merge as M
from ordermill.operators import approx as A
from ordermill.operators import timeline as T
from ordermill.operators.enrich import valid_orders
from ordermill.sources.feed import first_lines, read_table
from ordermill.plans import corrections as C
from ordermill.plans import refresh as R
from ordermill.plans import sinks as K
from ordermill.plans.workspace import run_folder, written
from ordermill.schemas import DETAIL_COLUMNS, DETAIL_SCHEMA, SUMMARY_COLUMNS


def load(spark: SparkSession, folder: str) -> FeedLoad:
    lines, files = read_feed(spark, folder)
    return FeedLoad(lines, files)


# -- parsing stages ---------------------------------------------------------

def scan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines in arrival order, header line of every file dropped."""
    fl = load(spark, folder)
    return with_arrival(fl.data, fl.lines, fl.files).select("line_id", "file_id", "line_no", "text", "arrival")


def split_order_fields(spark: SparkSession, folder: str) -> DataFrame:
    """First nine CSV fields of every data line, quotes honoured, not stripped."""
    data = load(spark, folder).data
    return split_fields(data).select("line_id", "n_fields", *[f"f{i}" for i in range(1, 10)])


def cast_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quantity and unit price of every data line (null when not a number)."""
    data = load(spark, folder).data
    return cast_measures(split_fields(data)).select("line_id", "qty", "amount")


def typed_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that parse into order records, with their arrival rank."""
    fl = load(spark, folder)
    return with_arrival(fl.typed, fl.lines, fl.files).select(
        "line_id", "arrival", "order_id", "order_date", "status", "category", "qty", "amount",
        "promotion_ids", "is_b2b", "ship_service_level",
    )


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed data lines with their reason and first 80 characters, from the quarantine they are written to."""
    return written(load(spark, folder).rejects, "quarantine")


def filter_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order versions (positive qty and amount) with all derived columns."""
    fl = load(spark, folder)
    return with_arrival(fl.valid, fl.lines, fl.files).select(
        "line_id", "arrival", "order_id", "order_date", "status", "category", "qty", "amount",
        "promotion_ids", "is_b2b", "ship_service_level", "revenue", "has_promotion",
        "is_express", "order_year", "order_month",
    )


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stripped status and category label with its title-cased form."""
    typed = load(spark, folder).typed
    labels = typed.select(
        F.explode(
            F.array(
                F.struct(F.lit("status").alias("kind"), F.col("status").alias("label")),
                F.struct(F.lit("category").alias("kind"), F.col("category").alias("label")),
            )
        ).alias("l")
    ).select("l.kind", "l.label").distinct()
    return labels.withColumn("normalized", title_case(F.col("label")))


def order_period(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order-date text with its order year and month."""
    dates = load(spark, folder).typed.select("order_date").distinct()
    p = order_date_parts(F.col("order_date"))
    return dates.select("order_date", p.year.alias("order_year"), p.month.alias("order_month"))


def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of every valid line, rounded to 2 places by exact value."""
    return load(spark, folder).valid.select("line_id", "revenue")


def order_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion, business and express flags of every typed line."""
    typed = load(spark, folder).typed
    return typed.select(
        "line_id",
        has_promotion(F.col("promotion_ids")).alias("has_promotion"),
        is_b2b(F.col("is_b2b")).alias("is_b2b"),
        is_express(F.col("ship_service_level")).alias("is_express"),
    )


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The winning line and the number of valid versions of every order."""
    return load(spark, folder).winners


def orders_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The detail table: latest valid version of every order, enriched. Malformed lines go to the quarantine."""
    fl = load(spark, folder).parsed_once()
    written(fl.rejects, "quarantine")
    return fl.staging


def orders_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, units and revenue per category over the detail table."""
    return load(spark, folder).summary


# -- reports on the detail table ------------------------------------------------

def summary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Summary at month, year, category and grand-total levels."""
    return S.summary_rollup(load(spark, folder).staging)


def category_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top five categories by revenue in every month."""
    return S.category_revenue_ranking(load(spark, folder).summary)


def category_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue beside the previous calendar month's."""
    return S.category_month_over_month(load(spark, folder).summary)


def monthly_flag_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Business, express and promoted order counts and revenue per month."""
    return S.monthly_flag_mix(load(spark, folder).staging)


def monthly_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per month and current status."""
    return S.monthly_status_mix(load(spark, folder).staging)


def promotion_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per promotion code."""
    return S.promotion_code_counts(load(spark, folder).staging)


def orders_summary_by_exporter(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, units and revenue per sending system."""
    fl = load(spark, folder)
    latest = latest_per_key(fl.valid.select("order_id", *ARRIVAL_ORDER, "order_year", "order_month", "qty", "revenue"))
    return S.summary_by_exporter(latest, fl.files)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose unit price is ten times their category's median, or a tenth of it."""
    columns = ("order_id", "category", "order_year", "order_month", "amount", "revenue")
    latest = latest_per_key(load(spark, folder).valid.select(*ARRIVAL_ORDER, *columns)).select(*columns)
    return S.price_outliers(written(latest, "prices"))


# -- audits of a load -------------------------------------------------------------


def load_funnel_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every landed file at each stage of the load."""
    fl = load(spark, folder).parsed_once()
    return Q.load_funnel_by_file(fl.stage_counts, fl.lines, fl.files)


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per file and reason."""
    return Q.reject_reasons(load(spark, folder).rejects)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One-row balance of a full load."""
    fl = load(spark, folder).parsed_once()
    return Q.load_reconciliation(fl.stage_counts, fl.summary)


def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per sending system, landing week and reason, with their share of all lines."""
    fl = load(spark, folder)
    return Q.quarantine_trend(fl.parsed, fl.files)


def order_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted date formats used by the typed lines of every file."""
    return Q.order_date_formats(load(spark, folder).typed)


def field_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Absent, empty, filled and invalid counts per positional field."""
    return Q.field_quality_profile(load(spark, folder).data)


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data-line texts occurring more than once."""
    return Q.duplicate_lines(load(spark, folder).data)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files repeating an earlier file line for line."""
    fl = load(spark, folder)
    return Q.resent_files(fl.lines, fl.files)


def order_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Detail order ids differing only in leading zeros or case."""
    return Q.order_id_variants(load(spark, folder).staging)


def header_mismatch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose first line is not the expected header."""
    fl = load(spark, folder)
    return Q.header_mismatch_files(first_lines(fl.lines, fl.files))


def hourly_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines, rejects and valid lines per UTC landing hour."""
    return Q.hourly_arrival_counts(load(spark, folder).parsed)


def file_landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days between each file's order dates and its landing."""
    fl = load(spark, folder)
    return Q.file_landing_lag(valid_orders(fl.typed, keep_date=True))


# -- order versions ---------------------------------------------------------------

def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid version of each order, numbered in arrival order."""
    return V.order_version_history(load(spark, folder).valid)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between statuses across consecutive versions."""
    return V.status_transitions(V.order_version_history(load(spark, folder).valid))


def superseded_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid versions replaced by a later one."""
    return V.superseded_versions(load(spark, folder).valid)


def resend_reversions(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that a re-sent file set back to an old version."""
    fl = load(spark, folder)
    return V.resend_reversions(fl.valid, Q.resent_files(fl.lines, fl.files))


def cancelled_orders_still_counted(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose newest line says cancelled while the detail counts an earlier version."""
    return V.cancelled_still_counted(load(spark, folder).typed)


def status_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long orders stay in each status, and how many are in it now."""
    return T.status_dwell_times(load(spark, folder).valid)


def staging_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of each order with the time it held, written as a table."""
    return written(T.staging_history(load(spark, folder).parsed_once().typed), "staging_history")


def summary_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each order month's orders and revenue as they stood at every month's end."""
    fl = load(spark, folder)
    return T.summary_restatements(fl.valid, fl.files)


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines behind the watermark of earlier-arriving files."""
    return V.late_order_lines(load(spark, folder).valid)


# -- the existing detail table and merges ---------------------------------------------

def _merge_source(fl: FeedLoad) -> DataFrame:
    """Detail rows of the feed's latest versions, with the landing time of each."""
    return latest_detail(fl.typed).withColumn("ingestion_ts", fl.ingestion_ts).select(*DETAIL_COLUMNS, "landed_at")


def summary_of_staging_table(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly category summary of the stored detail table."""
    return S.summarize(read_table(spark, folder, "staging_orders")).select(*SUMMARY_COLUMNS)


def merge_into_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The new detail table, written: the stored one after upserting the feed's latest versions."""
    target = read_table(spark, folder, "staging_orders")
    return written(M.merge_detail(target, _merge_source(load(spark, folder))), "orders_staging")


def refresh_summary_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The new summary table, written: that of the detail table after the merge."""
    return written(S.summarize(merge_into_staging(spark, folder)).select(*SUMMARY_COLUMNS), "orders_summary")


def staging_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the feed would do to each order id."""
    target = read_table(spark, folder, "staging_orders")
    return M.change_set(target, _merge_source(load(spark, folder)))


def staging_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored detail rows whose derived columns disagree with their sources."""
    return M.consistency_check(read_table(spark, folder, "staging_orders"))


def staging_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The stored detail table with its derived columns recomputed, written with its new summary."""
    detail = written(M.repair_detail(read_table(spark, folder, "staging_orders")), "orders_staging")
    written(S.summarize(detail).select(*SUMMARY_COLUMNS), "orders_summary")
    return detail


# -- corrections of a finished load -----------------------------------------------------


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The detail after loading the quarantined lines whose quantity can be repaired."""
    fl, out = load(spark, folder), run_folder(spark, "quarantine_replay")
    C.finish_load(fl, f"{out}/finished")
    C.replay_quarantine(fl.lines, fl.files, f"{out}/finished", f"{out}/corrected")
    return C.read_load(spark, f"{out}/corrected")["orders_staging"]


def retract_files(spark: SparkSession, folder: str, exporter: str = "manual-upload") -> DataFrame:
    """The detail without the files that ``exporter`` sent."""
    fl, out = load(spark, folder), run_folder(spark, "retract_files")
    C.finish_load(fl, f"{out}/finished")
    C.retract_files(fl.lines, fl.files, fl.files.where(F.col("exporter") == exporter).select("file_id"), f"{out}/finished", f"{out}/corrected")
    return C.read_load(spark, f"{out}/corrected")["orders_staging"]


# -- approximate reports --------------------------------------------------------------

def approx_distinct_orders_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct orders per order month among valid lines."""
    return A.approx_distinct_orders_monthly(load(spark, folder).valid)


def approx_revenue_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate revenue percentiles per category of the detail table."""
    return A.approx_revenue_percentiles(load(spark, folder).staging)


def heavy_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on at least about 1% of the typed lines."""
    return A.heavy_order_ids(load(spark, folder).typed)


# -- outputs and whole refreshes ----------------------------------------------------------


def jsonl_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Detail and summary written as JSON Lines folders; the detail read back."""
    fl = FeedLoad(*read_feed(spark, folder), ingestion_ts=R.run_stamp())
    out = run_folder(spark, "jsonl_roundtrip")
    K.write_jsonl(fl.staging, f"{out}/orders_staging")
    K.write_jsonl(fl.summary, f"{out}/orders_summary")
    return K.read_jsonl(spark, f"{out}/orders_staging", DETAIL_SCHEMA)


def table_overwrite_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog tables orders_staging and orders_summary replaced; the summary read back."""
    fl = FeedLoad(*read_feed(spark, folder), ingestion_ts=R.run_stamp())
    K.replace_table(fl.staging, "orders_staging")
    K.replace_table(summarize_table(spark, "orders_staging"), "orders_summary")
    return spark.table("orders_summary")


def summarize_table(spark: SparkSession, name: str) -> DataFrame:
    return S.summarize(spark.table(name)).select(*SUMMARY_COLUMNS)


def orders_etl_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Full local refresh into JSON Lines folders; the detail folder read back."""
    lines, files = read_feed(spark, folder)
    settings = R.EtlSettings(mode="local", output=run_folder(spark, "orders_etl_jsonl"))
    paths = R.run(spark, lines, files, settings)
    return R.read_outputs_jsonl(spark, paths)["orders_staging"]


def staging_by_period_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Detail written into one folder per order year and month; all read back."""
    fl = FeedLoad(*read_feed(spark, folder), ingestion_ts=R.run_stamp())
    out = run_folder(spark, "staging_by_period")
    K.write_period_folders(fl.staging, out)
    return K.read_period_folders(spark, out, DETAIL_SCHEMA)


def etl_entry_point(spark: SparkSession, folder: str) -> DataFrame:
    """The command-line refresh in local mode; the summary it wrote, read back."""
    from ordermill.plans.cli import main
    from ordermill.schemas import SUMMARY_SCHEMA

    out = run_folder(spark, "etl_entry_point")
    paths = main(["--input", folder, "--mode", "local", "--output", out], spark=spark)
    return K.read_jsonl(spark, paths["orders_summary"], SUMMARY_SCHEMA)


def category_label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Raw category spellings grouped into clusters of probable duplicates."""
    from ordermill.operators.clusters import label_clusters

    return label_clusters(load(spark, folder).typed.select(F.col("category").alias("label")))


def daily_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-day load, stopped after half the days and restarted; the final detail."""
    from ordermill.plans.incremental import load_by_day, read_state

    lines, files = read_feed(spark, folder)
    out = run_folder(spark, "daily_incremental")
    n_days = files.select(Q.utc_date(F.col("landed_at"))).distinct().count()
    load_by_day(spark, lines, files, out, max_days=n_days // 2)
    load_by_day(spark, lines, files, out)
    return read_state(spark, out)["orders_staging"]


# -- models ---------------------------------------------------------------------------------

def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next three months' revenue per category from the monthly summary's trend."""
    from ordermill.operators.models import monthly_revenue_forecast as forecast

    return forecast(load(spark, folder).summary)


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Open orders scored by the risk of ending cancelled, learnt from finished orders."""
    from ordermill.operators.models import cancellation_risk

    return cancellation_risk(load(spark, folder).typed)


# -- single steps of the parse, exposed on their own -------------------------------------------

def strip_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The seven text fields of every data line, stripped of Unicode whitespace
    (null where the line lacks the field; no defaults yet)."""
    data = load(spark, folder).data
    names = {1: "order_id", 2: "order_date", 3: "status", 4: "category", 7: "promotion_ids",
             8: "is_b2b", 9: "ship_service_level"}
    return split_fields(data).select(
        "line_id", *[strip_text(F.col(f"f{i}")).alias(n) for i, n in names.items()]
    )


def default_optional_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The optional fields of every typed line after defaults ('', 'False', '')."""
    return load(spark, folder).typed.select(
        "line_id", "n_fields", "promotion_ids", "is_b2b", "ship_service_level"
    )


def stamp_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed line with the run's ingestion time (one value for the whole run)."""
    return load(spark, folder).typed.select("line_id", R.run_stamp().alias("ingestion_ts"))


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records: data lines with six or more fields and numeric qty and amount."""
    return load(spark, folder).typed.select(
        "line_id", "order_id", "order_date", "status", "category", "qty", "amount",
        "promotion_ids", "is_b2b", "ship_service_level",
    )


def flag_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """has_promotion of every typed line."""
    return order_flags(spark, folder).select("line_id", "has_promotion")


def flag_b2b(spark: SparkSession, folder: str) -> DataFrame:
    """is_b2b of every typed line."""
    return order_flags(spark, folder).select("line_id", "is_b2b")


def flag_express(spark: SparkSession, folder: str) -> DataFrame:
    """is_express of every typed line."""
    return order_flags(spark, folder).select("line_id", "is_express")


def orders_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The full refresh (detail once, both outputs written); the summary read back."""
    lines, files = read_feed(spark, folder)
    settings = R.EtlSettings(mode="local", output=run_folder(spark, "orders_etl"))
    paths = R.run(spark, lines, files, settings)
    return R.read_outputs_jsonl(spark, paths)["orders_summary"]
