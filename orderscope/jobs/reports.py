"""Jobs that run a set of reports over one load of the raw feeds and write
every result set to its own folder.

All reports share one :class:`Tables`, so shared plans (delivered orders,
per-order payment totals, the fact table) are built once per job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderscope.jobs.export import Written, default_output
from orderscope.operators.concurrent import run_together
from orderscope.plans import customers, orders, reports, revenue, satisfaction
from orderscope.sources.sinks import write_counted, write_fact_parquet
from orderscope.sources.tables import Tables, as_tables

Report = Callable[[SparkSession, Tables], DataFrame]

# The business metrics of the SQL report, in its order, plus the per-order
# delay report that the dashboard uses.
SQL_METRICS: dict[str, Report] = {
    "monthly_revenue": revenue.monthly_revenue,
    "revenue_by_state": revenue.revenue_by_state,
    "top_categories_by_items": revenue.top_categories_by_items,
    "delay_reviews_fractional": satisfaction.delay_reviews_fractional,
    "repeat_rate": customers.repeat_rate,
    "rfm_segments_ntile": customers.rfm_segments_ntile,
    "delay_reviews_by_order": satisfaction.delay_reviews_by_order,
}

# The exploratory report, section by section.
NOTEBOOK_REPORTS: dict[str, Report] = {
    "delivery_profile": orders.delivery_profile,
    "monthly_revenue_series": revenue.monthly_revenue_series,
    "top_categories_by_orders": revenue.top_categories_by_orders,
    "delay_reviews_whole_days": satisfaction.delay_reviews_whole_days,
    "repeat_rate": customers.repeat_rate,
    "rfm_segments": customers.rfm_segments,
    "mean_frequency": customers.mean_frequency,
    "chart_tables": reports.chart_tables,
}


def report_writers(
    spark: SparkSession, t: Tables, output: str, wanted: dict[str, Report]
) -> list[Callable[[], tuple[str, Written]]]:
    """One action per report: write it under ``output/<name>`` and count it."""

    def write(name: str, report: Report) -> Callable[[], tuple[str, Written]]:
        path = f"{output.rstrip('/')}/{name}"
        return lambda: (name, Written(path, write_counted(report(spark, t), path)))

    return [write(name, report) for name, report in wanted.items()]


def run_reports(
    spark: SparkSession, source: "Tables | str", output: str, wanted: dict[str, Report]
) -> list[tuple[str, Written]]:
    # the reports are independent, so their jobs share the executors
    return run_together(report_writers(spark, as_tables(spark, source), output, wanted))


def _summary(spark: SparkSession, done: list[tuple[str, Written]]) -> DataFrame:
    return spark.createDataFrame(
        [(name, w.rows, w.path) for name, w in done], "report string, rows bigint, path string"
    )


def sql_metrics_job(spark: SparkSession, source: "Tables | str", output: str | None = None) -> DataFrame:
    """Write each business metric; returns one row per metric written."""
    out = output or default_output(spark, "sql_metrics")
    return _summary(spark, run_reports(spark, source, out, SQL_METRICS))


def notebook_report_job(spark: SparkSession, source: "Tables | str", output: str | None = None) -> DataFrame:
    """Write the exploratory report's tables and the fact export."""
    t = as_tables(spark, source)
    out = output or default_output(spark, "report")
    fact_path = f"{out.rstrip('/')}/order_fact"

    def fact() -> tuple[str, Written]:
        return "order_fact", Written(fact_path, write_fact_parquet(orders.build_order_fact(t), fact_path))

    return _summary(spark, run_together(report_writers(spark, t, out, NOTEBOOK_REPORTS) + [fact]))
