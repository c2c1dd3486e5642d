"""SQL statements of the user's own over the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The names that statements use, with the tables they stand for.
VIEWS = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "customers": "shop_customers",
    "products": "products",
    "category_translation": "category_translation",
}

PURCHASE_FREQUENCY_SQL = """
WITH purchases AS (
  SELECT c.customer_unique_id, count(*) AS qtd_pedidos
  FROM orders o JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY c.customer_unique_id
),
people AS (
  SELECT qtd_pedidos, count(*) AS clientes FROM purchases GROUP BY qtd_pedidos
)
SELECT qtd_pedidos, clientes, CAST(100 * clientes AS DOUBLE) / sum(clientes) OVER () AS pct_clientes
FROM people
"""


def sql_over_views(spark: SparkSession, folder: str, statement: str = PURCHASE_FREQUENCY_SQL) -> DataFrame:
    """The result of ``statement``; by default, how often people buy.

    The views live in a session of their own, so they neither meet nor replace
    views of the caller."""
    session = spark.newSession()
    for view, table in VIEWS.items():
        session.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").createOrReplaceTempView(view)
    return session.sql(statement)
