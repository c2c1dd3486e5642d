"""Streaming jobs over the raw feeds.

The raw tables are read as file streams with their declared schemas.  All
feeds a job needs are unioned into one stream, so one query, one checkpoint
and one writer see every micro-batch; each micro-batch is merged into an
:class:`OrderSnapshotStore` by its batch id, which makes the merge
exactly-once across restarts.  Reports are then read from the stored result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.expressions import BANDS_FRACTIONAL, band, fractional_days, money_total, ratio_half_up
from orderscope.operators.staging import checkpoint_root
from orderscope.plans.orders import DELIVERED_ORDERS_SQL, build_delivered_orders, build_order_fact, order_rows
from orderscope.plans.satisfaction import review_sums
from orderscope.sources.sinks import FACT_SCHEMA
from orderscope.sources.tables import SCHEMAS, Tables
from orderscope.streaming.store import OrderSnapshotStore


def feed_glob(base: str, table: str) -> str:
    """Path pattern of one feed: ``{base}/{table}.parquet`` as a file or a
    folder of files (the bracket makes it a pattern, which the file stream
    source accepts for both)."""
    return f"{base.rstrip('/')}/{table}.parque[t]"


def read_feed_stream(
    spark: SparkSession, base: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    # Files may arrive long after newer ones; none is too old to count.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_glob(base, table))


def feeds_union(
    spark: SparkSession, base: str, tables: tuple[str, ...], max_files_per_trigger: int | None = None
) -> DataFrame:
    """One stream of several feeds, with one struct column for each; a row
    fills the column of its feed."""
    parts = [
        read_feed_stream(spark, base, t, max_files_per_trigger).select(F.struct(*SCHEMAS[t].names).alias(t))
        for t in tables
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def split_batch(batch: DataFrame, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    """Take a micro-batch apart into its tables."""
    return {t: batch.where(F.col(t).isNotNull()).select(f"{t}.*") for t in tables}


def run_into_store(
    spark: SparkSession,
    base: str,
    store: OrderSnapshotStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume everything available in the feeds into ``store`` and stop."""
    stream = feeds_union(spark, base, store.tables, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.merge(batch_id, split_batch(batch, store.tables))
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    store.fold()


def _work_dir(spark: SparkSession, name: str, root: str | None) -> str:
    return root or f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex}"


# -- the fact table -------------------------------------------------------


def stream_order_fact(
    spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    store = OrderSnapshotStore(spark, f"{root}/store", build_order_fact)
    run_into_store(spark, base, store, f"{root}/checkpoint", max_files_per_trigger)
    current = store.current()
    if current is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return current


def order_fact_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """The fact table kept by a streaming job over all seven feeds."""
    return stream_order_fact(spark, source, _work_dir(spark, "order_fact", root))


# -- monthly revenue ------------------------------------------------------


def paid_delivered_orders(t: Tables) -> DataFrame:
    """Per delivered order with a payment: month and total paid."""
    return order_rows(t, payments="inner").select("order_id", "ano_mes", "payment_value")


def stream_monthly_revenue(
    spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    store = OrderSnapshotStore(
        spark, f"{root}/store", paid_delivered_orders, tables=("shop_orders", "order_payments")
    )
    run_into_store(spark, base, store, f"{root}/checkpoint", max_files_per_trigger)
    snap = store.current()
    if snap is None:
        snap = spark.createDataFrame([], "order_id string, ano_mes string, payment_value decimal(38,2)")
    return (
        snap.groupBy(F.col("ano_mes").alias("mes"))
        .agg(F.count(F.lit(1)).alias("qtd_pedidos"), money_total(F.sum("payment_value")).alias("receita_total"))
        .orderBy(F.asc_nulls_first("mes"))
    )


def monthly_revenue_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Monthly delivered-and-paid revenue kept by a streaming job."""
    return stream_monthly_revenue(spark, source, _work_dir(spark, "monthly_revenue", root))


# -- reviews by fractional delay -----------------------------------------


def reviewed_delay_bands(t: Tables) -> DataFrame:
    """Per reviewed delivered order with both times: delay band and review sums."""
    d = build_delivered_orders(t).where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    d = d.select(
        "order_id",
        band(
            fractional_days("order_delivered_customer_date", "order_estimated_delivery_date"),
            BANDS_FRACTIONAL,
        ).alias("faixa_atraso"),
    )
    return d.join(review_sums(t), "order_id", "inner")


def stream_delay_reviews(
    spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    store = OrderSnapshotStore(
        spark, f"{root}/store", reviewed_delay_bands, tables=("shop_orders", "order_reviews")
    )
    run_into_store(spark, base, store, f"{root}/checkpoint", max_files_per_trigger)
    snap = store.current()
    if snap is None:
        snap = spark.createDataFrame(
            [], "order_id string, faixa_atraso string, n_rows bigint, n_scored bigint, score_sum bigint"
        )
    agg = snap.groupBy("faixa_atraso").agg(
        F.sum("n_rows").cast("bigint").alias("qtd_pedidos"),
        F.sum("score_sum").alias("_s"),
        F.sum("n_scored").alias("_n"),
    )
    return agg.select(
        "faixa_atraso", "qtd_pedidos", ratio_half_up("_s", "_n", 2).alias("nota_media")
    ).orderBy(F.desc_nulls_last("nota_media"), "faixa_atraso")


def delay_reviews_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Review rows and mean score per fractional-delay band, kept as reviews arrive."""
    return stream_delay_reviews(spark, source, _work_dir(spark, "delay_reviews", root))


# -- late-delivery alerts -------------------------------------------------


def stream_late_deliveries(
    spark: SparkSession,
    base: str,
    root: str,
    min_days: int = 5,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append an alert per delivered order more than ``min_days`` late.

    A stateless filter over the orders feed into a Parquet file sink: the
    sink's own log makes each micro-batch's output exactly-once, so a
    restart never emits an order twice.
    """
    orders = read_feed_stream(spark, base, "shop_orders", max_files_per_trigger)
    alerts = (
        build_delivered_orders(_tables_of_orders(spark, orders))
        .where(F.col("atraso_dias") > min_days)
        .select("order_id", "customer_id", "order_purchase_timestamp", "atraso_dias")
    )
    query = (
        alerts.writeStream.format("parquet")
        .option("path", f"{root}/alerts")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")


def late_deliveries_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Alert feed of delivered orders more than five days late."""
    return stream_late_deliveries(spark, source, _work_dir(spark, "late_deliveries", root))


def _tables_of_orders(spark: SparkSession, orders: DataFrame) -> Tables:
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS if t != "shop_orders"}
    return Tables(
        spark=spark,
        orders=orders,
        customers=empty["shop_customers"],
        items=empty["order_items"],
        payments=empty["order_payments"],
        reviews=empty["order_reviews"],
        products=empty["products"],
        translation=empty["category_translation"],
    )


# Reference SQL (DuckDB) of the alert feed's final content.
LATE_DELIVERIES_STREAM_SQL = f"""
SELECT order_id, customer_id, order_purchase_timestamp, atraso_dias
FROM ({DELIVERED_ORDERS_SQL}) d WHERE atraso_dias > 5
"""
