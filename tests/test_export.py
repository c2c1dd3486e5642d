"""Export jobs and CSV round trips."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderscope.jobs import export
from orderscope.plans import orders
from orderscope.plans.orders import ORDER_FACT_SQL
from orderscope.sources.sinks import CSV_OPTIONS, FACT_SCHEMA, read_fact_csv, write_fact_csv
from orderscope.sources.tables import TIMESTAMP_COLUMNS, MissingColumnError, load_tables, read_csv_table, tables_from_frames
from tests.compare import check_against_sql
from tests.handworked import hand_worked_tables


def test_parquet_export_equals_fact(spark, sf001):
    check_against_sql(spark, export.order_fact_export, ORDER_FACT_SQL, sf001)


def test_csv_export_equals_fact(spark, odd_dir):
    check_against_sql(spark, export.fact_csv_export, ORDER_FACT_SQL, odd_dir)


def test_export_reports_rows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="orderscope-export-") + "/fact"
    w = export.export_order_fact(spark, sf0001, out)
    assert w.rows == spark.read.parquet(out).count() > 0
    again = export.export_order_fact(spark, sf0001, out)  # overwrite, not append
    assert again.rows == w.rows == spark.read.parquet(out).count()


def test_csv_text_survives(spark):
    # made-up rows with awkward text
    rows = [
        ("a,1", 'he said "hi"', "line1\nline2", "", dt.datetime(2020, 1, 2, 3, 4, 5), "2020-01",
         None, 1, -2, decimal.Decimal("1.10"), 4.5),
        ("b", None, "São Paulo", None, None, None, "Áudio", None, None, None, None),
        ("c", "  padded  ", "x", "é́", None, None, None, 0, 0, decimal.Decimal("0.00"), 1.0 / 3.0),
    ]
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    out = tempfile.mkdtemp(prefix="orderscope-csv-") + "/fact"
    assert write_fact_csv(df, out) == 3
    assert sorted(read_fact_csv(spark, out).collect()) == sorted(df.collect())


def test_raw_csv_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="orderscope-raw-")
    path = os.path.join(folder, "category_translation.csv")
    # made-up file: byte-order mark, extra column, swapped order, quoted line break
    with open(path, "w", encoding="utf-8") as f:
        f.write('﻿extra,product_category_name_english,product_category_name\n')
        f.write('x,"toys",brinquedos\n')
        f.write('y,"two\nlines ""quoted""",açúcar\n')
        f.write('z,NA,vazio\n')
    df = read_csv_table(spark, path, "category_translation", multiline=True)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("açúcar", 'two\nlines "quoted"'), ("brinquedos", "toys"), ("vazio", None)]


def write_feeds(frames, folder):
    """The tables as CSV feeds, each with one more column and in another order."""
    for name, table in frames.items():
        mixed = table.withColumn("not_ours", F.lit("x, \"y\"\nz")).select("not_ours", *reversed(table.columns))
        mixed.write.options(**CSV_OPTIONS).csv(f"{folder}/{name}.csv")


def test_fact_from_csv_feeds_of_odd_tables(spark, odd_dir):
    feeds = tempfile.mkdtemp(prefix="orderscope-feeds-")
    write_feeds(load_tables(spark, odd_dir).by_name(), feeds)
    check_against_sql(spark, lambda spark, _: export.fact_from_csv(spark, feeds), ORDER_FACT_SQL, odd_dir)


def test_awkward_text_in_every_column_of_the_feeds(spark):
    # every text value gets made-up line breaks, quotes, commas and spaces around it
    def awkward(table):
        kept = {"order_status", *TIMESTAMP_COLUMNS["shop_orders"]}
        texts = [f.name for f in table.schema.fields if f.dataType == StringType() and f.name not in kept]
        return table.withColumns({c: F.concat(F.lit(' "a", \\\r\n'), c, F.lit('\n\n"🙂",\t ')) for c in texts})

    frames = {name: awkward(table) for name, table in hand_worked_tables(spark).by_name().items()}
    feeds = tempfile.mkdtemp(prefix="orderscope-feeds-")
    write_feeds(frames, feeds)
    loaded = load_tables(spark, feeds, fmt="csv", null_tokens=()).by_name()
    for name, table in frames.items():
        assert sorted(map(str, loaded[name].collect())) == sorted(map(str, table.collect())), name
    want = orders.order_fact(spark, tables_from_frames(spark, frames)).collect()
    assert sorted(export.fact_from_csv(spark, feeds).collect(), key=str) == sorted(want, key=str) and len(want) == 8


def test_shared_files_with_cut_rows_fail(spark):
    folder = tempfile.mkdtemp(prefix="orderscope-raw-")
    for name, text in (("plain", "toys"), ("cut", "to\nys")):
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(f'product_category_name,product_category_name_english\n"{text}",a\n')
    read = lambda name: read_csv_table(spark, f"{folder}/{name}.csv", "category_translation", multiline=False)
    assert [tuple(r) for r in read("plain").collect()] == [("toys", "a")]
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read("cut").select("product_category_name").collect()


def test_raw_csv_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="orderscope-raw-")
    path = os.path.join(folder, "category_translation.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("product_category_name\nbrinquedos\n")
    with pytest.raises(MissingColumnError):
        read_csv_table(spark, path, "category_translation")


@pytest.mark.parametrize("job, reports", [("sql_metrics_job", "SQL_METRICS"), ("notebook_report_job", "NOTEBOOK_REPORTS")])
def test_report_jobs_write_each_report_whole(spark, odd_dir, job, reports):
    # the reports run as concurrent jobs over one shared set of tables; each
    # written folder must hold exactly the rows of the report run alone
    from orderscope.jobs import reports as jobs

    out = tempfile.mkdtemp(prefix="orderscope-reports-")
    summary = {r["report"]: (r["rows"], r["path"]) for r in getattr(jobs, job)(spark, odd_dir, out).collect()}
    wanted = getattr(jobs, reports)
    assert set(wanted) <= set(summary)
    for name, report in wanted.items():
        rows, path = summary[name]
        alone = report(spark, odd_dir)
        written = spark.read.schema(alone.schema).parquet(path)
        assert rows == written.count() == alone.count(), name
        assert written.exceptAll(alone).isEmpty() and alone.exceptAll(written).isEmpty(), name


def test_quarantine_is_written_beside_the_clean_table(spark, sf0001):
    from orderscope.jobs.export import quarantine_bad_timestamps, read_fact_parquet
    from orderscope.plans.quality import bad_timestamps

    out = tempfile.mkdtemp(prefix="orderscope-clean-")
    written = quarantine_bad_timestamps(spark, sf0001, out)
    stored = spark.read.parquet(f"{out}/timestamp_quarantine")
    assert written.rows == stored.count() and stored.exceptAll(bad_timestamps(spark, sf0001)).isEmpty()
    assert read_fact_parquet(spark, f"{out}/order_fact").count() > 0


def test_column_lost_within_a_session_fails(spark, sf0001):
    from orderscope.sources.tables import read_parquet_table

    path = os.path.join(tempfile.mkdtemp(prefix="orderscope-lost-"), "sellers.parquet")
    products = spark.read.parquet(f"{sf0001}/products.parquet")
    products.write.parquet(path)
    assert read_parquet_table(spark, path, "products").count() > 0
    products.drop("product_weight_g").write.mode("overwrite").parquet(path)
    with pytest.raises(MissingColumnError):
        read_parquet_table(spark, path, "products")


def test_statement_over_views(spark, sf0001):
    from orderscope.plans.statements import sql_over_views

    shares = sql_over_views(spark, sf0001).collect()
    assert sum(r.pct_clientes for r in shares) == pytest.approx(100)
    own = sql_over_views(spark, sf0001, "WITH a AS (SELECT * FROM payments) SELECT count(*) AS n FROM a").first()
    assert own.n == spark.read.parquet(f"{sf0001}/order_payments.parquet").count()
