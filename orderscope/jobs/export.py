"""The fact-table export jobs.

The batch job reads the seven raw feeds, builds one fact row per delivered
order and overwrites the output folder.  Output folders are arguments; when
none is given, a fresh folder under the session's checkpoint folder is used.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderscope.operators.staging import checkpoint_root
from orderscope.plans.orders import build_order_fact
from orderscope.sources.sinks import (
    read_fact_csv,
    read_fact_parquet,
    write_counted,
    write_fact_csv,
    write_fact_parquet,
)
from orderscope.sources.tables import Tables, as_tables, load_tables
from orderscope.plans.quality import bad_timestamps


@dataclass
class Written:
    path: str
    rows: int


def default_output(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/outputs/{name}-{uuid.uuid4().hex}"


def export_order_fact(spark: SparkSession, source: "Tables | str", output: str | None = None) -> Written:
    """Build the fact table and overwrite ``output`` with it (Parquet)."""
    t = as_tables(spark, source)
    path = output or default_output(spark, "order_fact")
    return Written(path, write_fact_parquet(build_order_fact(t), path))


def order_fact_export(spark: SparkSession, source: "Tables | str", output: str | None = None) -> DataFrame:
    """Run the export and return the fact rows as stored."""
    w = export_order_fact(spark, source, output)
    return read_fact_parquet(spark, w.path)


def export_fact_csv(spark: SparkSession, source: "Tables | str", output: str | None = None) -> Written:
    """Overwrite ``output`` with the fact table as header CSV."""
    t = as_tables(spark, source)
    path = output or default_output(spark, "order_fact_csv")
    return Written(path, write_fact_csv(build_order_fact(t), path))


def fact_csv_export(spark: SparkSession, source: "Tables | str", output: str | None = None) -> DataFrame:
    """Write the fact CSV and read it back with the fact schema."""
    w = export_fact_csv(spark, source, output)
    return read_fact_csv(spark, w.path)


def quarantine_bad_timestamps(spark: SparkSession, source: "Tables | str", output: str) -> Written:
    """Write every unparseable timestamp value to ``{output}/timestamp_quarantine``
    beside the clean fact table in ``{output}/order_fact``."""
    t = as_tables(spark, source)
    rows = write_counted(bad_timestamps(spark, t), f"{output}/timestamp_quarantine")
    write_fact_parquet(build_order_fact(t), f"{output}/order_fact")
    return Written(f"{output}/timestamp_quarantine", rows)


def timestamp_quarantine(spark: SparkSession, source: "Tables | str", output: str | None = None) -> DataFrame:
    """Set the bad timestamp values aside and return them as stored."""
    written = quarantine_bad_timestamps(spark, source, output or default_output(spark, "clean"))
    return spark.read.parquet(written.path)


def fact_from_csv(spark: SparkSession, feeds: str, output: str | None = None) -> DataFrame:
    """Build the fact table from CSV feeds alone, write it as CSV and return it
    as stored.  An unquoted empty field is NULL; all other text is a value."""
    return fact_csv_export(spark, load_tables(spark, feeds, fmt="csv", null_tokens=()), output)
