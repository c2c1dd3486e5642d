"""Order preparation and the order fact table.

The fact table has one row per delivered order: its customer, purchase
month, dominant category, lead time, delay, total paid and mean review.
Child tables (payments, reviews, items) are reduced to one row per order
before they are joined, so nothing is counted twice; all of those
aggregates and the orders are hash-partitioned on ``order_id``, so the three
joins on it reuse one partitioning and only the customer lookup shuffles
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.expressions import (
    DELIVERED,
    money,
    money_total,
    parse_timestamp,
    translate_label,
    whole_days,
    year_month,
)
from orderscope.operators.stats import describe
from orderscope.sources.tables import TIMESTAMP_COLUMNS, Tables, as_tables

ORDER_TIMESTAMPS = TIMESTAMP_COLUMNS["shop_orders"]

FACT_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "customer_state",
    "customer_city",
    "order_purchase_timestamp",
    "ano_mes",
    "categoria",
    "tempo_entrega_dias",
    "atraso_dias",
    "payment_value",
    "review_score",
)


def parsed_orders(t: Tables) -> DataFrame:
    """Every order with its five timestamps parsed (bad text is NULL)."""
    return t.orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
    )


def build_delivered_orders(t: Tables) -> DataFrame:
    def build():
        d = t.orders.where(F.col("order_status") == DELIVERED)
        d = d.select(
            "order_id",
            "customer_id",
            "order_status",
            *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
        )
        return d.withColumns(
            {
                "tempo_entrega_dias": whole_days(
                    "order_delivered_customer_date", "order_purchase_timestamp"
                ),
                "atraso_dias": whole_days(
                    "order_delivered_customer_date", "order_estimated_delivery_date"
                ),
            }
        )

    return t.memo("delivered_orders", build)


def delivered_orders(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered orders (status exactly 'delivered') with parsed timestamps,
    whole-day lead time and whole-day delay; rows with NULL times stay."""
    return build_delivered_orders(as_tables(spark, source))


def build_category_labels(t: Tables, labels: dict[str, str] | None = None) -> DataFrame:
    return t.translation.select(
        "product_category_name",
        "product_category_name_english",
        translate_label("product_category_name_english", labels).alias("categoria"),
    )


def category_labels(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """English name and display label of every category code."""
    return build_category_labels(as_tables(spark, source))


def labelled_products(t: Tables, labels: dict[str, str] | None = None) -> DataFrame:
    """product_id -> display label, for products whose category has one.

    The translation table has one row per category code and does not grow
    with the order volume, so it is broadcast; the label is computed on it
    before the join rather than once per item.
    """
    lab = build_category_labels(t, labels).select("product_category_name", "categoria")
    return (
        t.products.select("product_id", "product_category_name")
        .join(lab, "product_category_name", "inner")
        .select("product_id", "categoria")
    )


def build_dominant_category(t: Tables, labels: dict[str, str] | None = None) -> DataFrame:
    """Most frequent label over each order's item rows; ties go to the
    smallest label by code point; NULL when no item row has a label.

    ``mode(..., deterministic=True)`` aggregates partially on each map task,
    so an order's votes never travel as a list.  The item-to-product join is
    skewed (one product carries a large share of lines); adaptive execution
    splits that partition or broadcasts the product side when it is small.
    """

    def build():
        votes = t.items.select("order_id", "product_id").join(
            labelled_products(t, labels), "product_id", "left"
        )
        return votes.groupBy("order_id").agg(F.mode("categoria", True).alias("categoria"))

    if labels is not None:
        return build()
    return t.memo("dominant_category", build)


def dominant_category(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """For each order with items, its most frequent category display label."""
    return build_dominant_category(as_tables(spark, source))


def build_payment_totals(t: Tables) -> DataFrame:
    return t.memo(
        "payment_totals",
        lambda: t.payments.groupBy("order_id").agg(
            money_total(F.sum(money("payment_value"))).alias("payment_value"),
            F.count(F.lit(1)).alias("n_payments"),
        ),
    )


def order_payment_totals(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Exact total paid and number of payment rows per order, repeats included."""
    return build_payment_totals(as_tables(spark, source))


def build_review_means(t: Tables) -> DataFrame:
    return t.memo(
        "review_means",
        lambda: t.reviews.groupBy("order_id").agg(
            F.avg(F.col("review_score").cast("double")).alias("review_score"),
            F.count(F.lit(1)).alias("n_reviews"),
        ),
    )


def order_review_means(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Mean non-NULL review score and number of review rows per order."""
    return build_review_means(as_tables(spark, source))


def fact_from_parts(
    delivered: DataFrame,
    customers: DataFrame,
    payment_totals: DataFrame,
    review_means: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Assemble the fact table from the delivered orders and per-order parts."""
    cust = customers.select(
        "customer_id", "customer_unique_id", "customer_state", "customer_city"
    )
    fact = (
        delivered.select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "tempo_entrega_dias",
            "atraso_dias",
        )
        .join(payment_totals.select("order_id", "payment_value"), "order_id", "left")
        .join(review_means.select("order_id", "review_score"), "order_id", "left")
        .join(categories.select("order_id", "categoria"), "order_id", "left")
        .join(cust, "customer_id", "left")
        .withColumn("ano_mes", year_month("order_purchase_timestamp"))
    )
    return fact.select(*FACT_COLUMNS)


def build_order_fact(t: Tables) -> DataFrame:
    return t.memo(
        "order_fact",
        lambda: fact_from_parts(
            build_delivered_orders(t),
            t.customers,
            build_payment_totals(t),
            build_review_means(t),
            build_dominant_category(t),
        ),
    )


def order_fact(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """One row per delivered order: customer, month, dominant category,
    whole-day lead time and delay, total paid and mean review score."""
    return build_order_fact(as_tables(spark, source))


def delivery_profile(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """count, mean, std, min, quartiles and max of lead time and delay."""
    d = build_delivered_orders(as_tables(spark, source))
    return describe(d, ["tempo_entrega_dias", "atraso_dias"])


def orders_preview(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """The five fact rows with the smallest order_id (a top-k, not a scan cap)."""
    return build_order_fact(as_tables(spark, source)).orderBy("order_id").limit(5)


def order_status_counts(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Orders per stored status value and whether the delivered filter keeps it."""
    t = as_tables(spark, source)
    counts = t.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("qtd_pedidos"))
    # the aggregated table has one row per distinct status text: tiny
    total = F.sum("qtd_pedidos").over(Window.partitionBy())
    return counts.select(
        "order_status",
        "qtd_pedidos",
        (F.col("qtd_pedidos") * 100.0 / total).alias("pct"),
        F.coalesce(F.col("order_status") == DELIVERED, F.lit(False)).alias("is_delivered"),
    )


def order_rows(
    t: Tables,
    *,
    payments: str | None = "left",
    customers: str | None = None,
    categories: bool = False,
    reviews: bool = False,
) -> DataFrame:
    """Delivered orders joined to only the per-order parts a report needs.

    Same values as the fact table's columns, without the joins a report does
    not read.  ``payments``/``customers`` give the join type ('left' keeps
    orders without one, 'inner' drops them) or None to skip the part.
    """
    rows = build_delivered_orders(t)
    if payments:
        rows = rows.join(build_payment_totals(t).select("order_id", "payment_value"), "order_id", payments)
    if reviews:
        rows = rows.join(build_review_means(t).select("order_id", "review_score"), "order_id", "left")
    if categories:
        rows = rows.join(build_dominant_category(t), "order_id", "left")
    if customers:
        cust = t.customers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
        rows = rows.join(cust, "customer_id", customers)
    return rows.withColumn("ano_mes", year_month("order_purchase_timestamp"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their
# names).  Tests run these and compare the results with the Spark plans.


def sql_timestamp(c: str) -> str:
    """DuckDB text of the timestamp parsing rule of :func:`parse_timestamp`."""
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN try_cast(trim({c}) AS TIMESTAMP) END"
    )


def sql_whole_days(later: str, earlier: str) -> str:
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0) AS BIGINT)"


DELIVERED_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       {sql_whole_days('order_delivered_customer_date', 'order_purchase_timestamp')} AS tempo_entrega_dias,
       {sql_whole_days('order_delivered_customer_date', 'order_estimated_delivery_date')} AS atraso_dias
FROM (
  SELECT order_id, customer_id, order_status,
         {sql_timestamp('order_purchase_timestamp')} AS order_purchase_timestamp,
         {sql_timestamp('order_approved_at')} AS order_approved_at,
         {sql_timestamp('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {sql_timestamp('order_delivered_customer_date')} AS order_delivered_customer_date,
         {sql_timestamp('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM shop_orders WHERE order_status = 'delivered'
) parsed
"""

ORDER_PAYMENT_TOTALS_SQL = """
SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS payment_value,
       count(*) AS n_payments
FROM order_payments GROUP BY order_id
"""

ORDER_REVIEW_MEANS_SQL = """
SELECT order_id, avg(review_score) AS review_score, count(*) AS n_reviews
FROM order_reviews GROUP BY order_id
"""


def _sql_label_dictionary() -> str:
    from orderscope.functions.expressions import CATEGORY_LABELS_PT

    def q(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"

    rows = ", ".join(f"({q(k)}, {q(v)})" for k, v in CATEGORY_LABELS_PT.items())
    return f"(VALUES {rows}) AS dict(english, label)"


CATEGORY_LABELS_SQL = f"""
SELECT t.product_category_name, t.product_category_name_english,
       CASE WHEN t.product_category_name_english IS NULL THEN NULL
            ELSE coalesce(dict.label, array_to_string(list_transform(
                 regexp_extract_all(replace(t.product_category_name_english, '_', ' '), '(\\p{{L}}+|\\P{{L}}+)', 1),
                 lambda x: upper(x[1]) || lower(x[2:])), '')) END AS categoria
FROM category_translation t LEFT JOIN {_sql_label_dictionary()}
  ON dict.english = t.product_category_name_english
"""

DOMINANT_CATEGORY_SQL = f"""
WITH labels AS ({CATEGORY_LABELS_SQL}),
votes AS (
  SELECT i.order_id, l.categoria
  FROM order_items i
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN labels l ON l.product_category_name = p.product_category_name
),
counted AS (
  SELECT order_id, categoria, count(*) AS n FROM votes WHERE categoria IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT order_id, categoria, row_number() OVER (PARTITION BY order_id ORDER BY n DESC, categoria) AS rk
  FROM counted
)
SELECT o.order_id, r.categoria
FROM (SELECT DISTINCT order_id FROM order_items) o
LEFT JOIN ranked r ON r.order_id = o.order_id AND r.rk = 1
"""

ORDER_FACT_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}),
pay AS ({ORDER_PAYMENT_TOTALS_SQL}),
rev AS ({ORDER_REVIEW_MEANS_SQL}),
cat AS ({DOMINANT_CATEGORY_SQL})
SELECT d.order_id, c.customer_unique_id, c.customer_state, c.customer_city,
       d.order_purchase_timestamp, strftime(d.order_purchase_timestamp, '%Y-%m') AS ano_mes,
       cat.categoria, d.tempo_entrega_dias, d.atraso_dias, pay.payment_value, rev.review_score
FROM d
LEFT JOIN shop_customers c ON c.customer_id = d.customer_id
LEFT JOIN pay ON pay.order_id = d.order_id
LEFT JOIN rev ON rev.order_id = d.order_id
LEFT JOIN cat ON cat.order_id = d.order_id
"""

ORDERS_PREVIEW_SQL = f"SELECT * FROM ({ORDER_FACT_SQL}) f ORDER BY order_id LIMIT 5"

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS qtd_pedidos,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct,
       coalesce(order_status = 'delivered', false) AS is_delivered
FROM shop_orders GROUP BY order_status
"""
