"""Revenue reports: by month, day, region, town, category and payment type.

Payments are first reduced to one total per order (a partial aggregation on
``order_id``), so the delivered-order joins never fan out and every revenue
figure is an exact decimal sum of the payment rows, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.expressions import (
    decimal_ratio,
    fold_town,
    money,
    money_total,
    percent,
)
from orderscope.operators.stats import describe
from orderscope.plans.orders import (
    CATEGORY_LABELS_SQL,
    DELIVERED_ORDERS_SQL,
    ORDER_FACT_SQL,
    ORDER_PAYMENT_TOTALS_SQL,
    build_delivered_orders,
    build_order_fact,
    build_payment_totals,
    labelled_products,
    order_rows,
)
from orderscope.sources.tables import Tables, as_tables

# Whole-table windows below (running totals, shares of a total) run only over
# aggregated tables with one row per month, region or payment type.


def _paid_sum(c: str = "payment_value") -> F.Column:
    return money_total(F.coalesce(F.sum(c), F.lit(0)))


def monthly_revenue(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered orders with a payment and their revenue per purchase month."""
    t = as_tables(spark, source)
    rows = order_rows(t, payments="inner")
    return (
        rows.groupBy(F.col("ano_mes").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("qtd_pedidos"),
            money_total(F.sum("payment_value")).alias("receita_total"),
        )
        .orderBy(F.asc_nulls_first("mes"))
    )


def build_monthly_series(t: Tables) -> DataFrame:
    return t.memo(
        "monthly_series",
        lambda: order_rows(t, payments="left")
        .groupBy(F.col("ano_mes").alias("mes"))
        .agg(_paid_sum().alias("payment_value")),
    )


def monthly_revenue_series(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Unrounded revenue per purchase month over all delivered orders; a month
    whose orders are all unpaid shows 0."""
    return build_monthly_series(as_tables(spark, source)).orderBy(F.asc_nulls_first("mes"))


def peak_month(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """The month with the highest delivered revenue; the earliest wins a tie."""
    s = build_monthly_series(as_tables(spark, source))
    return s.where(F.col("mes").isNotNull()).orderBy(F.desc("payment_value"), "mes").limit(1)


def running_monthly_revenue(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Monthly revenue with the running total since the first month."""
    s = build_monthly_series(as_tables(spark, source)).where(F.col("mes").isNotNull())
    upto = Window.orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    return s.select(
        "mes", "payment_value", money_total(F.sum("payment_value").over(upto)).alias("receita_acumulada")
    ).orderBy("mes")


def month_over_month_growth(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Monthly revenue with the change against the previous month present."""
    s = build_monthly_series(as_tables(spark, source)).where(F.col("mes").isNotNull())
    w = Window.orderBy("mes")
    prev_v = F.lag("payment_value").over(w)
    return s.select(
        "mes",
        "payment_value",
        F.lag("mes").over(w).alias("mes_anterior"),
        F.when(
            prev_v != 0,
            ((F.col("payment_value") - prev_v).cast("double") * 100.0) / prev_v.cast("double"),
        ).alias("variacao_pct"),
    ).orderBy("mes")


def daily_revenue(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered orders and revenue per purchase date."""
    t = as_tables(spark, source)
    rows = order_rows(t, payments="left").where(F.col("order_purchase_timestamp").isNotNull())
    return rows.groupBy(F.col("order_purchase_timestamp").cast("date").alias("dia")).agg(
        F.count(F.lit(1)).alias("qtd_pedidos"), _paid_sum().alias("receita")
    )


def revenue_by_state(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered, paid orders with a customer: orders, revenue and revenue per
    order by region, largest revenue first."""
    t = as_tables(spark, source)
    rows = order_rows(t, payments="inner", customers="inner")
    agg = rows.groupBy(F.col("customer_state").alias("uf")).agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        money_total(F.sum("payment_value")).alias("receita_total"),
    )
    return agg.withColumn(
        "ticket_medio", decimal_ratio("receita_total", "qtd_pedidos")
    ).orderBy(F.desc("receita_total"), "uf")


def state_revenue_share(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Each region's delivered revenue and its percentage of the total."""
    fact = order_rows(as_tables(spark, source), payments="left", customers="left")
    agg = fact.groupBy("customer_state").agg(_paid_sum().alias("receita"))
    return agg.withColumn("pct", percent("receita", F.sum("receita").over(Window.partitionBy())))


def revenue_by_state_month(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered orders and revenue per region and purchase month."""
    fact = order_rows(as_tables(spark, source), payments="left", customers="left")
    return fact.groupBy("customer_state", "ano_mes").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"), _paid_sum().alias("receita_total")
    )


def revenue_by_category_month(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered orders and revenue per dominant category and purchase month."""
    fact = order_rows(as_tables(spark, source), payments="left", categories=True)
    return fact.groupBy("categoria", "ano_mes").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"), _paid_sum().alias("receita_total")
    )


def category_month_share(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Each dominant category's share of its month's delivered revenue, and
    its running share of the year's revenue up to and including that month.

    One aggregate per (category, month); the month total, the year-to-date
    total and the category's running total are windows over it, so each
    window partition is bounded by categories times months, not by orders.
    """
    cells = revenue_by_category_month(spark, source).select(
        "categoria", "ano_mes", "receita_total", F.substring("ano_mes", 1, 4).alias("ano")
    )
    month = Window.partitionBy("ano_mes")
    # a range frame counts every category of the months up to this one
    year_to_date = Window.partitionBy("ano").orderBy("ano_mes").rangeBetween(Window.unboundedPreceding, 0)
    running = (
        Window.partitionBy("categoria", "ano").orderBy("ano_mes").rangeBetween(Window.unboundedPreceding, 0)
    )
    shares = cells.select(
        "categoria",
        "ano_mes",
        "receita_total",
        money_total(F.sum("receita_total").over(month)).alias("receita_mes"),
        money_total(F.sum("receita_total").over(running)).alias("receita_categoria_acumulada"),
        money_total(F.sum("receita_total").over(year_to_date)).alias("receita_ano_acumulada"),
    )
    return shares.select(
        "categoria",
        "ano_mes",
        "receita_total",
        "receita_mes",
        percent("receita_total", "receita_mes").alias("pct_mes"),
        "receita_categoria_acumulada",
        "receita_ano_acumulada",
        percent("receita_categoria_acumulada", "receita_ano_acumulada").alias("pct_ano_acumulado"),
    )


def top_categories_by_items(
    spark: SparkSession, source: "Tables | str", k: int = 10
) -> DataFrame:
    """The k categories with the highest item price totals, any order status.

    Items are first reduced to one row per product (count and exact price
    sum), so the product lookup joins one row per product and the skew of a
    best-selling product disappears before any shuffle of item rows.
    """
    t = as_tables(spark, source)
    per_product = t.items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("price")).alias("v")
    )
    named = (
        per_product.join(t.products.select("product_id", "product_category_name"), "product_id", "inner")
        .join(t.translation, "product_category_name", "left")
        .withColumn("categoria", F.coalesce("product_category_name_english", "product_category_name"))
    )
    agg = named.groupBy("categoria").agg(
        F.sum("n").cast("bigint").alias("qtd_itens"), money_total(F.sum("v")).alias("receita_itens")
    )
    return agg.orderBy(F.desc("receita_itens"), F.asc_nulls_last("categoria")).limit(k)


def top_categories_by_orders(
    spark: SparkSession, source: "Tables | str", k: int = 10
) -> DataFrame:
    """The k dominant categories with the highest payments over delivered
    orders, each order counted whole in its dominant category."""
    t = as_tables(spark, source)
    rows = order_rows(t, payments="left", categories=True).where(F.col("categoria").isNotNull())
    agg = rows.groupBy("categoria").agg(_paid_sum().alias("payment_value"))
    return agg.orderBy(F.desc("payment_value"), "categoria").limit(k)


def top_cities_by_revenue(spark: SparkSession, source: "Tables | str", k: int = 10) -> DataFrame:
    """The k towns with the most delivered revenue, spellings reconciled."""
    fact = order_rows(as_tables(spark, source), payments="left", customers="inner")
    spelt = fact.where(F.col("customer_city").isNotNull()).groupBy("customer_state", "customer_city").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"), _paid_sum().alias("receita")
    )
    # Few spellings are left to reconcile.
    agg = spelt.groupBy("customer_state", fold_town("customer_city").alias("cidade")).agg(
        F.sum("qtd_pedidos").alias("qtd_pedidos"), money_total(F.sum("receita")).alias("receita")
    )
    return agg.orderBy(F.desc("receita"), "customer_state", "cidade").limit(k)


def payment_type_mix(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Orders, payment rows, value and mean instalments per payment type,
    over the payment rows of delivered orders."""
    t = as_tables(spark, source)
    delivered_ids = build_delivered_orders(t).select("order_id")
    pays = t.payments.join(delivered_ids, "order_id", "left_semi")
    agg = pays.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("qtd_pedidos"),
        F.count(F.lit(1)).alias("qtd_pagamentos"),
        money_total(F.sum(money("payment_value"))).alias("valor"),
        F.avg("payment_installments").alias("parcelas_media"),
    )
    return agg.select(
        "payment_type",
        "qtd_pedidos",
        "qtd_pagamentos",
        "valor",
        percent("valor", F.sum("valor").over(Window.partitionBy())).alias("pct_valor"),
        "parcelas_media",
    )


def order_value_distribution(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Summary statistics of the total paid per delivered, paid order."""
    rows = order_rows(as_tables(spark, source), payments="inner")
    return describe(rows.select("payment_value"), ["payment_value"])


def category_revenue_split(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered revenue by category, with each payment split over the order's
    lines, beside the revenue when an order counts whole in its main category.

    A line's part follows its price and freight.  An order's lines are added up
    by category before they meet its payment.
    """
    t = as_tables(spark, source)
    lines = t.items.dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id", "product_id", (money("price") + money("freight_value")).alias("_value")
    )
    parts = (
        lines.join(labelled_products(t), "product_id", "left")
        .groupBy("order_id", "categoria")
        .agg(F.coalesce(F.sum("_value"), F.lit(0)).cast("double").alias("_value"), F.count(F.lit(1)).alias("_lines"))
    )
    order = Window.partitionBy("order_id")
    value, count = F.sum("_value").over(order), F.sum("_lines").over(order)
    parts = parts.select(
        "order_id", "categoria", F.when(value != 0, F.col("_value") / value).otherwise(F.col("_lines") / count).alias("_share")
    )
    paid = order_rows(t).select("order_id", F.coalesce("payment_value", F.lit(0)).alias("_paid"))
    # an order without lines is one line without a category
    split = (
        paid.join(parts, "order_id", "left")
        .groupBy("categoria")
        .agg(
            F.count(F.lit(1)).alias("qtd_pedidos"),
            F.sum(F.col("_paid").cast("double") * F.coalesce("_share", F.lit(1.0))).alias("receita_rateada"),
        )
    )
    whole = order_rows(t, categories=True).groupBy(F.col("categoria").alias("_main")).agg(_paid_sum().alias("_whole"))
    return split.join(whole, F.col("categoria").eqNullSafe(F.col("_main")), "left").select(
        "categoria", "qtd_pedidos", "receita_rateada", money_total(F.coalesce("_whole", F.lit(0))).alias("receita_principal")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), compared with the plans above by the tests.

_PAID = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}), pay AS ({ORDER_PAYMENT_TOTALS_SQL})
"""

MONTHLY_REVENUE_SQL = f"""{_PAID}
SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS mes, count(*) AS qtd_pedidos,
       CAST(sum(pay.payment_value) AS DECIMAL(38,2)) AS receita_total
FROM d JOIN pay ON pay.order_id = d.order_id GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_REVENUE_SERIES_SQL = f"""{_PAID}
SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS mes,
       CAST(coalesce(sum(pay.payment_value), 0) AS DECIMAL(38,2)) AS payment_value
FROM d LEFT JOIN pay ON pay.order_id = d.order_id GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

PEAK_MONTH_SQL = f"""
SELECT * FROM ({MONTHLY_REVENUE_SERIES_SQL}) s WHERE mes IS NOT NULL
ORDER BY payment_value DESC, mes LIMIT 1
"""

RUNNING_MONTHLY_REVENUE_SQL = f"""
SELECT mes, payment_value,
       CAST(sum(payment_value) OVER (ORDER BY mes ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS receita_acumulada
FROM ({MONTHLY_REVENUE_SERIES_SQL}) s WHERE mes IS NOT NULL ORDER BY mes
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""
SELECT mes, payment_value, lag(mes) OVER (ORDER BY mes) AS mes_anterior,
       CASE WHEN lag(payment_value) OVER (ORDER BY mes) <> 0 THEN
         100.0 * CAST(payment_value - lag(payment_value) OVER (ORDER BY mes) AS DOUBLE)
               / CAST(lag(payment_value) OVER (ORDER BY mes) AS DOUBLE) END AS variacao_pct
FROM ({MONTHLY_REVENUE_SERIES_SQL}) s WHERE mes IS NOT NULL ORDER BY mes
"""

DAILY_REVENUE_SQL = f"""{_PAID}
SELECT CAST(d.order_purchase_timestamp AS DATE) AS dia, count(*) AS qtd_pedidos,
       CAST(coalesce(sum(pay.payment_value), 0) AS DECIMAL(38,2)) AS receita
FROM d LEFT JOIN pay ON pay.order_id = d.order_id
WHERE d.order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

REVENUE_BY_STATE_SQL = f"""{_PAID}
SELECT c.customer_state AS uf, count(*) AS qtd_pedidos,
       CAST(sum(pay.payment_value) AS DECIMAL(38,2)) AS receita_total,
       CAST(round(sum(pay.payment_value) / count(*), 2) AS DECIMAL(38,2)) AS ticket_medio
FROM d JOIN shop_customers c ON c.customer_id = d.customer_id
JOIN pay ON pay.order_id = d.order_id
GROUP BY 1 ORDER BY receita_total DESC, uf
"""

_FACT = f"WITH f AS ({ORDER_FACT_SQL})"

STATE_REVENUE_SHARE_SQL = f"""{_FACT}
SELECT customer_state, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS receita,
       100.0 * CAST(coalesce(sum(payment_value), 0) AS DOUBLE)
         / nullif(CAST(sum(coalesce(sum(payment_value), 0)) OVER () AS DOUBLE), 0) AS pct
FROM f GROUP BY 1
"""

REVENUE_BY_STATE_MONTH_SQL = f"""{_FACT}
SELECT customer_state, ano_mes, count(*) AS qtd_pedidos,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS receita_total
FROM f GROUP BY 1, 2
"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""{_FACT}
SELECT categoria, ano_mes, count(*) AS qtd_pedidos,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS receita_total
FROM f GROUP BY 1, 2
"""

CATEGORY_MONTH_SHARE_SQL = f"""
WITH c AS (SELECT *, substr(ano_mes, 1, 4) AS ano FROM ({REVENUE_BY_CATEGORY_MONTH_SQL}) x),
m AS (SELECT ano, ano_mes, sum(receita_total) AS receita_mes FROM c GROUP BY 1, 2),
y AS (SELECT ano_mes, receita_mes,
             CAST(sum(receita_mes) OVER (PARTITION BY ano ORDER BY ano_mes
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS receita_ano_acumulada
      FROM m),
r AS (SELECT categoria, ano_mes, receita_total,
             CAST(sum(receita_total) OVER (PARTITION BY categoria, ano ORDER BY ano_mes
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS receita_categoria_acumulada
      FROM c)
SELECT r.categoria, r.ano_mes, r.receita_total, CAST(y.receita_mes AS DECIMAL(38,2)) AS receita_mes,
       100.0 * CAST(r.receita_total AS DOUBLE) / nullif(CAST(y.receita_mes AS DOUBLE), 0) AS pct_mes,
       r.receita_categoria_acumulada, y.receita_ano_acumulada,
       100.0 * CAST(r.receita_categoria_acumulada AS DOUBLE)
         / nullif(CAST(y.receita_ano_acumulada AS DOUBLE), 0) AS pct_ano_acumulado
FROM r JOIN y ON r.ano_mes IS NOT DISTINCT FROM y.ano_mes
"""

TOP_CATEGORIES_BY_ITEMS_SQL = """
SELECT coalesce(t.product_category_name_english, p.product_category_name) AS categoria,
       count(*) AS qtd_itens, CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS receita_itens
FROM order_items i JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
GROUP BY 1 ORDER BY receita_itens DESC, categoria NULLS LAST LIMIT 10
"""

TOP_CATEGORIES_BY_ORDERS_SQL = f"""{_FACT}
SELECT categoria, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS payment_value
FROM f WHERE categoria IS NOT NULL GROUP BY 1 ORDER BY payment_value DESC, categoria LIMIT 10
"""

TOP_CITIES_BY_REVENUE_SQL = f"""{_FACT}
SELECT customer_state,
       regexp_replace(strip_accents(lower(regexp_replace(trim(customer_city), ' +', ' ', 'g'))), '\\p{{M}}+', '', 'g') AS cidade,
       count(*) AS qtd_pedidos, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS receita
FROM f WHERE customer_city IS NOT NULL GROUP BY 1, 2
ORDER BY receita DESC, customer_state, cidade LIMIT 10
"""

PAYMENT_TYPE_MIX_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL})
SELECT payment_type, count(DISTINCT p.order_id) AS qtd_pedidos, count(*) AS qtd_pagamentos,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS valor,
       100.0 * CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE)
         / CAST(sum(sum(CAST(payment_value AS DECIMAL(18,2)))) OVER () AS DOUBLE) AS pct_valor,
       avg(payment_installments) AS parcelas_media
FROM order_payments p WHERE p.order_id IN (SELECT order_id FROM d)
GROUP BY 1
"""

ORDER_VALUE_DISTRIBUTION_SQL = f"""{_PAID},
v AS (SELECT CAST(pay.payment_value AS DOUBLE) AS x FROM d JOIN pay ON pay.order_id = d.order_id)
SELECT * FROM (
  SELECT 'count' AS statistic, CAST(count(x) AS DOUBLE) AS payment_value FROM v
  UNION ALL SELECT 'mean', avg(x) FROM v
  UNION ALL SELECT 'std', stddev_samp(x) FROM v
  UNION ALL SELECT 'min', min(x) FROM v
  UNION ALL SELECT '25%', quantile_cont(x, 0.25) FROM v
  UNION ALL SELECT '50%', quantile_cont(x, 0.5) FROM v
  UNION ALL SELECT '75%', quantile_cont(x, 0.75) FROM v
  UNION ALL SELECT 'max', max(x) FROM v
)
"""

CATEGORY_REVENUE_SPLIT_SQL = f"""
WITH f AS (SELECT order_id, categoria, coalesce(payment_value, 0) AS paid FROM ({ORDER_FACT_SQL}) x),
l AS (
  SELECT order_id, order_item_id, any_value(product_id) AS product_id,
         any_value(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)))::DOUBLE AS v
  FROM order_items GROUP BY 1, 2
),
s AS (
  SELECT f.order_id, c.categoria,
         f.paid::DOUBLE * CASE WHEN sum(v) OVER o != 0 THEN coalesce(v, 0) / sum(v) OVER o ELSE 1 / count(*) OVER o END AS part
  FROM f LEFT JOIN l USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN ({CATEGORY_LABELS_SQL}) c ON c.product_category_name = p.product_category_name
  WINDOW o AS (PARTITION BY f.order_id)
),
w AS (SELECT categoria, sum(paid) AS whole FROM f GROUP BY 1)
SELECT s.categoria, count(DISTINCT order_id), sum(part), CAST(coalesce(any_value(whole), 0) AS DECIMAL(38,2))
FROM s LEFT JOIN w ON w.categoria IS NOT DISTINCT FROM s.categoria GROUP BY 1
"""
