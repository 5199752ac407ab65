"""Command line: ``python -m ordermill.plans.cli [--csv <path> | --input <folder>] [options]``.

The mode comes from --mode or the ETL_MODE variable ('local' by default).
Local mode reads the CSV files that --csv names (a file, a folder or a pattern;
data/orders.csv by default) or the feed tables (order_lines, order_files) in
--input, and writes JSON Lines folders under --output. Cloud mode reads the landed files
listed in order_files by their object-store paths and replaces the catalog
tables; it refuses to start without --project and --bucket (or GCP_PROJECT
and GCP_BUCKET).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession, functions as F

from ordermill.plans.refresh import EtlSettings, run
from ordermill.sources.feed import read_feed, read_table
from ordermill.sources.files import read_csv_files, read_landed_files

log = logging.getLogger("ordermill")


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ordermill", description="Refresh the order detail and summary.")
    source = p.add_mutually_exclusive_group()
    source.add_argument("--csv", default="data/orders.csv", help="CSV file, folder or pattern; files are loaded in the order of their paths")
    source.add_argument("--input", default=None, help="folder of feed tables (order_lines, order_files)")
    p.add_argument("--mode", choices=["local", "cloud", "gcp"], default=None)
    p.add_argument("--output", default=None, help="output folder in local mode")
    p.add_argument("--project", default=None)
    p.add_argument("--bucket", default=None)
    p.add_argument("--dataset", default=None)
    p.add_argument("--files-root", default=None,
                   help="in cloud mode, a prefix replacing each file path's scheme and bucket")
    return p.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict[str, str]:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    settings = EtlSettings.from_env(mode=args.mode, output=args.output, project=args.project,
                                    bucket=args.bucket, dataset=args.dataset)
    settings.validate()
    if settings.cloud and not args.input:
        raise ValueError("cloud mode needs --input, the folder of feed tables that lists the landed files")
    spark = spark or SparkSession.builder.appName("ordermill-refresh").getOrCreate()
    log.info("starting refresh mode=%s input=%s", settings.mode, args.input or args.csv)
    if settings.cloud:
        files = read_table(spark, args.input, "order_files")
        uri = F.col("path")
        if args.files_root:
            uri = F.concat(F.lit(args.files_root.rstrip("/") + "/"), F.col("file_id").cast("string"), F.lit("/"),
                           F.regexp_replace(F.col("path"), "^[a-z0-9]+://", ""))
        lines, files = read_landed_files(
            spark, files.select("file_id", uri.alias("uri"), "landed_at"), root=args.files_root
        )
    elif args.input:
        lines, files = read_feed(spark, args.input)
    else:
        lines, files = read_csv_files(spark, args.csv)
    out = run(spark, lines, files, settings)
    log.info("refresh done: %s", out)
    return out


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    main()
