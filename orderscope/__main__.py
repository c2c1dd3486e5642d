"""Command-line jobs, for ``spark-submit`` or ``python -m orderscope``.

    python -m orderscope export-fact  --input DIR --output DIR
    python -m orderscope export-csv   --input DIR --output DIR
    python -m orderscope sql-metrics  --input DIR --output DIR
    python -m orderscope report       --input DIR --output DIR
    python -m orderscope quarantine   --input DIR --output DIR

``--input`` holds the seven raw tables (``--format parquet`` or ``csv``).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from orderscope.jobs import export, reports
from orderscope.sources.tables import load_tables


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="orderscope")
    p.add_argument("job", choices=["export-fact", "export-csv", "sql-metrics", "report", "quarantine"])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"orderscope-{args.job}").getOrCreate()
    t = load_tables(spark, args.input, fmt=args.format)
    if args.job == "export-fact":
        w = export.export_order_fact(spark, t, args.output)
        print(f"{w.rows} rows written to {w.path}")
    elif args.job == "export-csv":
        w = export.export_fact_csv(spark, t, args.output)
        print(f"{w.rows} rows written to {w.path}")
    elif args.job == "sql-metrics":
        reports.sql_metrics_job(spark, t, args.output).show(truncate=False)
    elif args.job == "report":
        reports.notebook_report_job(spark, t, args.output).show(truncate=False)
    else:
        w = export.quarantine_bad_timestamps(spark, t, args.output)
        print(f"{w.rows} bad timestamp values written to {w.path}")


if __name__ == "__main__":
    main()
