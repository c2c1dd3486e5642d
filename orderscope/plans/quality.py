"""Data-quality reports on the raw feeds.

The feeds arrive dirty: junk timestamp text, mistyped statuses, repeated
rows, dangling keys.  These reports find each problem with anti-joins and
grouped counts; none of them collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.expressions import (
    is_bad_timestamp,
    money,
    money_total,
)
from orderscope.plans.orders import DELIVERED_ORDERS_SQL, build_delivered_orders, sql_timestamp
from orderscope.sources.tables import SCHEMAS, TIMESTAMP_COLUMNS, Tables, as_tables

# The statuses an order can have; anything else is a variant or an error.
KNOWN_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)


def raw_load_validation(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Rows, NULLs and unparseable timestamp text for every column.

    One aggregation pass per table computes every column's counts; the
    result is unpivoted into one row per (table, column).
    """
    t = as_tables(spark, source)
    parts = []
    for table, df in t.by_name().items():
        ts_cols = set(TIMESTAMP_COLUMNS.get(table, ()))
        cols = [f.name for f in SCHEMAS[table].fields]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
            bad = F.count_if(is_bad_timestamp(c)) if c in ts_cols else F.lit(0).cast("bigint")
            aggs.append(bad.alias(f"b__{c}"))
        wide = df.agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n__{c}").alias("null_count"),
                        F.col(f"b__{c}").alias("bad_count"),
                    )
                    for c in cols
                ]
            )
        )
        parts.append(
            wide.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"), stacked.alias("s"))
            .select("table_name", "s.column_name", "row_count", "s.null_count", "s.bad_count")
        )
    return reduce(DataFrame.unionByName, parts)


def bad_timestamps(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Every distinct unparseable timestamp value with its table, order and column."""
    t = as_tables(spark, source)
    parts = []
    for table, columns in TIMESTAMP_COLUMNS.items():
        # one scan per table: its bad values as an array
        bad = F.array(
            *[
                F.when(is_bad_timestamp(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
                for c in columns
            ]
        )
        values = t.by_name()[table].select("order_id", F.explode(F.array_compact(bad)).alias("bad"))
        parts.append(values.select(F.lit(table).alias("table_name"), "order_id", "bad.*"))
    return reduce(DataFrame.unionByName, parts).distinct()


def orders_without_customer(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Orders whose customer_id has no customer row."""
    t = as_tables(spark, source)
    return t.orders.select("order_id", "customer_id", "order_status").join(
        t.customers.select("customer_id"), "customer_id", "left_anti"
    ).select("order_id", "customer_id", "order_status")


def items_unknown_reference(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Item lines whose order or product is missing, with raw row counts."""
    t = as_tables(spark, source)
    orders = t.orders.select("order_id").distinct().withColumn("_o", F.lit(True))
    products = t.products.select("product_id").distinct().withColumn("_p", F.lit(True))
    lines = t.items.groupBy("order_id", "order_item_id", "product_id").agg(
        F.count(F.lit(1)).alias("linhas")
    )
    flagged = lines.join(orders, "order_id", "left").join(products, "product_id", "left")
    flagged = flagged.select(
        "order_id",
        "order_item_id",
        "product_id",
        F.col("_o").isNull().alias("falta_pedido"),
        F.col("_p").isNull().alias("falta_produto"),
        "linhas",
    )
    return flagged.where(F.col("falta_pedido") | F.col("falta_produto"))


def duplicate_item_rows(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """(order_id, order_item_id) pairs that occur in more than one item row."""
    t = as_tables(spark, source)
    return (
        t.items.groupBy("order_id", "order_item_id")
        .agg(F.count(F.lit(1)).alias("copias"))
        .where(F.col("copias") > 1)
    )


def duplicate_payment_rows(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Payments repeated in the feed, with the value the copies add."""
    t = as_tables(spark, source)
    agg = t.payments.groupBy("order_id", "payment_sequential").agg(
        F.count(F.lit(1)).alias("copias"), F.max(money("payment_value")).alias("_v")
    )
    return agg.where(F.col("copias") > 1).select(
        "order_id",
        "payment_sequential",
        "copias",
        money_total((F.col("copias") - 1) * F.col("_v")).alias("valor_extra"),
    )


def multi_review_orders(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Orders with several review rows, and reviews filed against several orders.

    Score lists are sets of at most five distinct values, so collecting them
    per group is bounded.
    """
    t = as_tables(spark, source)
    r = t.reviews
    scores = F.array_sort(F.collect_set("review_score")).cast("array<int>")
    by_order = (
        r.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"), scores.alias("scores"))
        .where(F.col("n") > 1)
        .select(F.lit("order").alias("kind"), F.col("order_id").alias("id"), "n", "scores")
    )
    by_review = (
        r.groupBy("review_id")
        .agg(F.count_distinct("order_id").alias("n"), scores.alias("scores"))
        .where(F.col("n") > 1)
        .select(F.lit("review").alias("kind"), F.col("review_id").alias("id"), "n", "scores")
    )
    return by_order.unionByName(by_review)


def payment_item_mismatch(
    spark: SparkSession, source: "Tables | str", tolerance: float = 0.01
) -> DataFrame:
    """Delivered orders whose payments differ from item prices plus freight."""
    t = as_tables(spark, source)
    delivered = build_delivered_orders(t).select("order_id")
    items = (
        t.items.distinct()
        .groupBy("order_id")
        .agg(money_total(F.sum(money("price") + money("freight_value"))).alias("itens"))
    )
    paid = (
        t.payments.distinct()
        .groupBy("order_id")
        .agg(money_total(F.sum(money("payment_value"))).alias("pago"))
    )
    rows = delivered.join(items, "order_id", "inner").join(paid, "order_id", "inner")
    diff = F.col("pago") - F.col("itens")
    return rows.where(F.abs(diff) > F.lit(tolerance).cast("decimal(10,2)")).select(
        "order_id", "itens", "pago", money_total(diff).alias("diferenca")
    )


def category_translation_gaps(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Product categories with no translation (and products with no category),
    with how many products and item lines they cover."""
    t = as_tables(spark, source)
    missing = t.products.select("product_id", "product_category_name").join(
        t.translation.select("product_category_name"), "product_category_name", "left_anti"
    )
    lines = t.items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    with_lines = missing.join(lines, "product_id", "left")
    return with_lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("produtos"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("itens"),
    )


def delivery_anomalies(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered orders whose delivery record is missing, unreadable or out of order."""
    d = build_delivered_orders(as_tables(spark, source))
    flags = d.select(
        "order_id",
        F.col("order_delivered_customer_date").isNull().alias("sem_entrega"),
        F.col("order_estimated_delivery_date").isNull().alias("sem_estimativa"),
        F.coalesce(
            F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"), F.lit(False)
        ).alias("entrega_antes_compra"),
        F.coalesce(
            F.col("order_delivered_carrier_date") < F.col("order_approved_at"), F.lit(False)
        ).alias("coleta_antes_aprovacao"),
    )
    return flags.where(
        F.col("sem_entrega")
        | F.col("sem_estimativa")
        | F.col("entrega_antes_compra")
        | F.col("coleta_antes_aprovacao")
    )


def status_variants(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Stored statuses that equal a known status only after trim and lower case."""
    t = as_tables(spark, source)
    norm = F.lower(F.trim(F.col("order_status")))
    agg = t.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("qtd_pedidos"))
    known = list(KNOWN_STATUSES)
    return agg.where(~F.col("order_status").isin(known) & norm.isin(known)).select(
        "order_status", norm.alias("status_normalizado"), "qtd_pedidos"
    )


def reviews_for_unknown_orders(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Review and payment rows pointing at orders missing from the orders feed."""
    t = as_tables(spark, source)
    ids = t.orders.select("order_id")
    parts = []
    for name, df in (("order_reviews", t.reviews), ("order_payments", t.payments)):
        counts = df.groupBy("order_id").agg(F.count(F.lit(1)).alias("linhas"))
        parts.append(
            counts.join(ids, "order_id", "left_anti").select(
                F.lit(name).alias("tabela"), "order_id", "linhas"
            )
        )
    return parts[0].unionByName(parts[1])



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), compared with the plans above by the tests.

_BAD = "({c} IS NOT NULL AND ({parsed}) IS NULL)"


def _sql_bad(c: str) -> str:
    return _BAD.format(c=c, parsed=sql_timestamp(c))


BAD_TIMESTAMPS_SQL = " UNION ".join(
    f"SELECT '{table}' AS table_name, order_id, '{c}' AS column_name, {c} AS raw_value FROM {table} WHERE {_sql_bad(c)}"
    for table, cols in TIMESTAMP_COLUMNS.items()
    for c in cols
)

RAW_LOAD_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
    f"count_if({f.name} IS NULL) AS null_count, "
    + (f"count_if({_sql_bad(f.name)})" if f.name in TIMESTAMP_COLUMNS.get(table, ()) else "CAST(0 AS BIGINT)")
    + f" AS bad_count FROM {table}"
    for table, schema in SCHEMAS.items()
    for f in schema.fields
)

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT order_id, customer_id, order_status FROM shop_orders
WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
"""

ITEMS_UNKNOWN_REFERENCE_SQL = """
SELECT order_id, order_item_id, product_id,
       order_id NOT IN (SELECT order_id FROM shop_orders) AS falta_pedido,
       product_id NOT IN (SELECT product_id FROM products) AS falta_produto,
       count(*) AS linhas
FROM order_items GROUP BY 1, 2, 3
HAVING order_id NOT IN (SELECT order_id FROM shop_orders) OR product_id NOT IN (SELECT product_id FROM products)
"""

DUPLICATE_ITEM_ROWS_SQL = """
SELECT order_id, order_item_id, count(*) AS copias FROM order_items GROUP BY 1, 2 HAVING count(*) > 1
"""

DUPLICATE_PAYMENT_ROWS_SQL = """
SELECT order_id, payment_sequential, count(*) AS copias,
       CAST((count(*) - 1) * max(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS valor_extra
FROM order_payments GROUP BY 1, 2 HAVING count(*) > 1
"""

MULTI_REVIEW_ORDERS_SQL = """
SELECT 'order' AS kind, order_id AS id, count(*) AS n,
       list_sort(list_distinct(list(review_score))) AS scores
FROM order_reviews GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'review', review_id, count(DISTINCT order_id), list_sort(list_distinct(list(review_score)))
FROM order_reviews GROUP BY review_id HAVING count(DISTINCT order_id) > 1
"""

PAYMENT_ITEM_MISMATCH_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}),
i AS (SELECT order_id, CAST(sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS itens
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS pago
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT d.order_id, itens, pago, CAST(pago - itens AS DECIMAL(38,2)) AS diferenca
FROM d JOIN i USING (order_id) JOIN p USING (order_id) WHERE abs(pago - itens) > 0.01
"""

CATEGORY_TRANSLATION_GAPS_SQL = """
SELECT p.product_category_name, count(*) AS produtos,
       CAST(coalesce(sum((SELECT count(*) FROM order_items i WHERE i.product_id = p.product_id)), 0) AS BIGINT) AS itens
FROM products p
WHERE p.product_category_name IS NULL
   OR p.product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY 1
"""

DELIVERY_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT order_id, order_delivered_customer_date IS NULL AS sem_entrega,
         order_estimated_delivery_date IS NULL AS sem_estimativa,
         coalesce(order_delivered_customer_date < order_purchase_timestamp, false) AS entrega_antes_compra,
         coalesce(order_delivered_carrier_date < order_approved_at, false) AS coleta_antes_aprovacao
  FROM ({DELIVERED_ORDERS_SQL}) d
) WHERE sem_entrega OR sem_estimativa OR entrega_antes_compra OR coleta_antes_aprovacao
"""

_KNOWN = ", ".join(f"'{s}'" for s in KNOWN_STATUSES)

STATUS_VARIANTS_SQL = f"""
SELECT order_status, lower(trim(order_status)) AS status_normalizado, count(*) AS qtd_pedidos
FROM shop_orders
WHERE order_status NOT IN ({_KNOWN}) AND lower(trim(order_status)) IN ({_KNOWN})
GROUP BY 1
"""

REVIEWS_FOR_UNKNOWN_ORDERS_SQL = """
SELECT 'order_reviews' AS tabela, order_id, count(*) AS linhas FROM order_reviews
WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY 2
UNION ALL
SELECT 'order_payments', order_id, count(*) FROM order_payments
WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY 2
"""
