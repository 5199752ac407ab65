"""Output columns of the detail table, the summary and the quarantine."""

from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

DETAIL_SCHEMA = StructType(
    [
        StructField("order_id", StringType(), False),
        StructField("order_date", StringType(), False),
        StructField("status", StringType(), False),
        StructField("category", StringType(), False),
        StructField("qty", LongType(), False),
        StructField("amount", DoubleType(), False),
        StructField("promotion_ids", StringType(), False),
        StructField("is_b2b", BooleanType(), False),
        StructField("ship_service_level", StringType(), False),
        StructField("ingestion_ts", TimestampType(), False),
        StructField("revenue", DoubleType(), False),
        StructField("has_promotion", BooleanType(), False),
        StructField("is_express", BooleanType(), False),
        StructField("order_year", IntegerType(), True),
        StructField("order_month", IntegerType(), True),
    ]
)
DETAIL_COLUMNS = [f.name for f in DETAIL_SCHEMA.fields]

SUMMARY_SCHEMA = StructType(
    [
        StructField("category", StringType(), False),
        StructField("order_year", IntegerType(), True),
        StructField("order_month", IntegerType(), True),
        StructField("total_orders", LongType(), False),
        StructField("total_units", LongType(), False),
        StructField("total_revenue", DoubleType(), False),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

REJECT_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("file_id", LongType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("reason", StringType(), False),
        StructField("line_prefix", StringType(), False),
    ]
)
REJECT_COLUMNS = [f.name for f in REJECT_SCHEMA.fields]
