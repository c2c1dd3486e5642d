"""Approximate reports for when exact answers cost too much at scale.

* distinct buyers per month: HyperLogLog++ (``approx_count_distinct``);
* percentiles and quintile edges: Greenwald-Khanna (``percentile_approx``),
  which returns actual column values within a rank error of 1/accuracy;
* frequent products: a frequent-items sketch (``approx_top_k``), whose memory
  and shuffle do not grow with the number of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.expressions import year_month
from orderscope.plans.customers import PERSON, build_rfm_metrics
from orderscope.plans.orders import build_delivered_orders
from orderscope.sources.tables import Tables, as_tables

PERCENTILES = (0.5, 0.75, 0.9, 0.95, 0.99)
QUINTILE_EDGES = (0.2, 0.4, 0.6, 0.8)


def approx_buyers_by_month(
    spark: SparkSession, source: "Tables | str", rsd: float = 0.01
) -> DataFrame:
    """Exact orders and estimated distinct buyers per purchase month."""
    t = as_tables(spark, source)
    rows = build_delivered_orders(t).join(
        t.customers.select("customer_id", PERSON), "customer_id", "inner"
    )
    return rows.groupBy(year_month("order_purchase_timestamp").alias("mes")).agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        F.approx_count_distinct(PERSON, rsd).cast("double").alias("compradores_estimados"),
    )


def _percentile_rows(df: DataFrame, columns: list[str], probs: tuple[float, ...], accuracy: int) -> DataFrame:
    probs_col = F.array(*[F.lit(p) for p in probs])
    agg = df.agg(
        *[F.percentile_approx(c, probs_col, accuracy).alias(c) for c in columns]
    )
    zipped = F.arrays_zip(probs_col.alias("p"), *[F.col(c).alias(c) for c in columns])
    return agg.select(F.explode(zipped).alias("z")).select(
        F.col("z.p").alias("p"), *[F.col(f"z.{c}").alias(c) for c in columns]
    )


def approx_delivery_percentiles(
    spark: SparkSession, source: "Tables | str", accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of whole-day lead time and delay."""
    d = build_delivered_orders(as_tables(spark, source))
    return _percentile_rows(d, ["tempo_entrega_dias", "atraso_dias"], PERCENTILES, accuracy)


def approx_rfm_quintile_edges(
    spark: SparkSession, source: "Tables | str", accuracy: int = 10000
) -> DataFrame:
    """Approximate quintile edges of per-person spend and recency."""
    m = build_rfm_metrics(as_tables(spark, source))
    return _percentile_rows(m, ["monetario", "recencia"], QUINTILE_EDGES, accuracy)


def approx_top_products(
    spark: SparkSession, source: "Tables | str", share: float = 0.02, tracked: int = 10_000
) -> DataFrame:
    """Products holding at least ``share`` of all item lines, from a sketch of
    at most ``tracked`` counters filled in one pass over the lines."""
    t = as_tables(spark, source)
    most = int(2 / share)  # no more products can hold half the share
    sketch = t.items.agg(
        F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    products = sketch.select("n", F.explode("top").alias("top"))
    # a sketch may be off by far less than a quarter of the share
    return products.where((F.col("top.count") >= F.col("n") * (share * 0.75)) & F.col("top.item").isNotNull()).select(
        F.col("top.item").alias("product_id"), F.col("top.count").cast("bigint").alias("linhas_estimadas")
    )
