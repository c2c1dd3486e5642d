"""Shipping reports: what freight costs by region and which sellers deliver late.

Item lines are reduced to one row per order (or per order and seller)
before they meet the delivered orders, so the joins stay one-to-one on
``order_id``; seller ranks use the distributed exact rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.expressions import epoch_seconds, money, money_total, parse_timestamp, percent
from orderscope.operators.ranking import exact_rank
from orderscope.plans.orders import DELIVERED_ORDERS_SQL, build_delivered_orders, build_review_means, sql_timestamp
from orderscope.sources.tables import Tables, as_tables


def freight_share_by_state(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Item value, freight and freight as a percentage of item value per
    customer region, over the item lines (as stored) of delivered orders.
    Orders without a customer row form the NULL region."""
    t = as_tables(spark, source)
    per_order = t.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(money("price")).alias("_price"),
        F.sum(money("freight_value")).alias("_freight"),
    )
    rows = (
        build_delivered_orders(t)
        .select("order_id", "customer_id")
        .join(per_order, "order_id", "inner")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    )
    agg = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        F.sum("_lines").cast("bigint").alias("qtd_itens"),
        money_total(F.sum("_price")).alias("valor_itens"),
        money_total(F.sum("_freight")).alias("frete"),
    )
    return agg.withColumn("pct_frete", percent("frete", "valor_itens"))


def seller_delay_ranking(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Sellers by late share of their item lines in delivered orders with a
    known delay; rank 1 is the latest, ties by seller_id."""
    t = as_tables(spark, source)
    delays = build_delivered_orders(t).where(F.col("atraso_dias").isNotNull()).select(
        "order_id", (F.col("atraso_dias") > 0).alias("_late")
    )
    lines = t.items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("_n"))
    per_seller = (
        lines.join(delays, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.sum("_n").cast("bigint").alias("linhas"),
            F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).cast("bigint").alias("linhas_atrasadas"),
        )
        .withColumn("pct_atraso", percent("linhas_atrasadas", "linhas"))
    )
    return exact_rank(
        per_seller, [F.desc("pct_atraso"), F.col("seller_id")], "posicao"
    )


def seller_states(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/sellers.parquet").select("seller_id", "seller_state")


def seller_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every seller, the orders that arrived late, and how many of these
    the seller had already handed over late."""
    t = as_tables(spark, folder)
    lines = t.items.groupBy("order_id", "seller_id").agg(F.min(parse_timestamp("shipping_limit_date")).alias("_limit"))
    rows = (
        lines.join(build_delivered_orders(t), "order_id")
        .join(build_review_means(t).select("order_id", "review_score"), "order_id", "left")
        .withColumn("_slow", F.col("order_delivered_carrier_date") > F.col("_limit"))
        .withColumn("_late", F.col("atraso_dias") > 0)
    )
    sellers = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        F.count_if("_slow").alias("qtd_despacho_atrasado"),
        F.count_if("_late").alias("qtd_atrasados"),
        F.count_if(F.col("_slow") & F.col("_late")).alias("qtd_atraso_vendedor"),
        percent(F.count_if("_late"), F.count("atraso_dias")).alias("pct_atrasados"),
        F.avg("review_score").alias("nota_media"),
    )
    placed = sellers.join(seller_states(spark, folder), "seller_id", "left")
    return placed.select("seller_id", "seller_state", *sellers.columns[1:])


def delivery_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery time, delay, freight and reviews from each seller region to each
    customer region.  An order counts once on each route of its lines."""
    t = as_tables(spark, folder)
    lines = t.items.select("order_id", "order_item_id", "seller_id", "freight_value").dropDuplicates(
        ["order_id", "order_item_id"]
    )
    per_route = (
        lines.join(seller_states(spark, folder), "seller_id", "left")
        .groupBy("order_id", "seller_state")
        .agg(F.sum(money("freight_value")).alias("_freight"))
    )
    rows = (
        per_route.join(build_delivered_orders(t), "order_id")
        .join(build_review_means(t).select("order_id", "review_score"), "order_id", "left")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    )
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        F.avg("tempo_entrega_dias").alias("tempo_medio_dias"),
        F.avg("atraso_dias").alias("atraso_medio_dias"),
        percent(F.count_if(F.col("atraso_dias") > 0), F.count("atraso_dias")).alias("pct_atrasados"),
        (F.sum("_freight").cast("double") / F.count(F.lit(1))).alias("frete_medio"),
        F.avg("review_score").alias("nota_media"),
    )


def seller_record_at_purchase(spark: SparkSession, source: "Tables | str", days: int = 90) -> DataFrame:
    """For every order and seller, how many of the seller's other orders had been
    delivered, and how many late, in the ``days`` before the purchase.

    Purchases and deliveries are dealt to spans of ``days``, a delivery also to the
    next one, so a busy seller's rows are shared by as many tasks as it has spans.
    """
    t = as_tables(spark, source)
    reach = days * 86400

    # Each order's sellers, once each: dealt by order as the joins need them, and without
    # repeats before that, however many lines an order has.  A set leaves out null itself.
    sellers = t.items.groupBy("order_id").agg(F.collect_set(F.struct("seller_id")).alias("_sellers"))
    sold = sellers.select("order_id", F.inline("_sellers"))
    delivered = (
        build_delivered_orders(t)
        .where(F.col("atraso_dias").isNotNull())
        .select("order_id", epoch_seconds("order_delivered_customer_date").alias("_done"), (F.col("atraso_dias") > 0).alias("_late"))
    )
    orders = t.orders.select("order_id", parse_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"))
    rows = (
        sold.join(orders.where(F.col("order_purchase_timestamp").isNotNull()), "order_id")
        .join(delivered, "order_id", "left")
        .withColumn("_at", epoch_seconds("order_purchase_timestamp"))
    )
    span = F.floor(F.col("_at") / reach)
    # An order delivered before it was bought is no part of its own record.  A purchase
    # brings what it would count of itself, a delivery what it adds to later purchases.
    own = F.coalesce(F.col("_done").between(F.col("_at") - reach, F.col("_at") - 1), F.lit(False))
    purchases = rows.select(
        "order_id",
        "seller_id",
        "order_purchase_timestamp",
        "_at",
        span.alias("_span"),
        own.cast("int").alias("_n"),
        (own & F.col("_late")).cast("int").alias("_n_late"),
    )
    deliveries = (
        sold.join(delivered, "order_id")
        .select("seller_id", F.col("_done").alias("_at"), F.lit(1).alias("_n"), F.col("_late").cast("int").alias("_n_late"))
        .withColumn("_span", F.explode(F.array(span, span + 1)))
    )
    bought = F.col("order_purchase_timestamp").isNotNull()
    by_time = Window.partitionBy("seller_id", "_span").orderBy("_at")

    def delivered_until(count: str, seconds: int) -> F.Column:
        earlier = by_time.rangeBetween(Window.unboundedPreceding, -seconds)
        return F.coalesce(F.sum(F.when(~bought, F.col(count))).over(earlier), F.lit(0))

    def others(count: str) -> F.Column:
        # The difference of two running sums; a sum over the days before each purchase
        # would add up a busy seller's deliveries anew for every row.
        return delivered_until(count, 1) - delivered_until(count, reach + 1) - F.col(count)

    record = purchases.unionByName(deliveries, allowMissingColumns=True).select(
        "order_id",
        "seller_id",
        "order_purchase_timestamp",
        others("_n").alias("qtd_entregues"),
        others("_n_late").alias("qtd_atrasados"),
    )
    return record.where(bought).withColumn("pct_atrasados", percent("qtd_atrasados", "qtd_entregues"))


def delivery_backlog(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Orders on their way, and overdue ones among them, at the end of each day
    in each customer region.

    An order only changes the counts on the days on which it is bought, becomes
    overdue and arrives.  These changes are added up by day first; running sums
    then go over one row per region and day.
    """
    t = as_tables(spark, source)
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = (
        build_delivered_orders(t)
        .where(arrived >= bought)
        .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    )
    start, end = bought.cast("date"), arrived.cast("date")
    # greatest() skips nulls, but an order without an estimate is never overdue
    promised = F.col("order_estimated_delivery_date").cast("date")
    late = F.when(promised.isNotNull(), F.greatest(start, promised))

    def change(day: F.Column, comprados: int = 0, entregues: int = 0, overdue: int = 0) -> F.Column:
        values = F.lit(comprados).alias("comprados"), F.lit(entregues).alias("entregues"), F.lit(overdue).alias("_overdue")
        return F.struct(day.alias("dia"), *values)

    changes = F.array(
        change(start, comprados=1),
        change(end, entregues=1),
        change(F.when(late < end, late), overdue=1),
        change(F.when(late < end, end), overdue=-1),
    )
    totals = [F.sum(c).alias(c) for c in ("comprados", "entregues", "_overdue")]
    by_day = (
        orders.select("customer_state", F.inline(changes))
        .where(F.col("dia").isNotNull())
        .groupBy("customer_state", "dia")
        .agg(*totals)
    )
    # each day also stands for the quiet days up to the next one
    days = Window.partitionBy("customer_state").orderBy("dia")
    so_far = by_day.withColumns(
        {
            "em_aberto": F.sum(F.col("comprados") - F.col("entregues")).over(days),
            "em_atraso": F.sum("_overdue").over(days),
            "_until": F.coalesce(F.date_sub(F.lead("dia").over(days), 1), F.col("dia")),
        }
    )
    every_day = so_far.withColumn("_day", F.explode(F.sequence("dia", "_until")))
    return every_day.select(
        F.col("_day").alias("dia"),
        "customer_state",
        *[F.when(F.col("_day") == F.col("dia"), F.col(c)).otherwise(0).alias(c) for c in ("comprados", "entregues")],
        "em_aberto",
        "em_atraso",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), compared with the plans above by the tests.

FREIGHT_SHARE_BY_STATE_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}),
po AS (SELECT order_id, count(*) AS n, sum(CAST(price AS DECIMAL(18,2))) AS p,
              sum(CAST(freight_value AS DECIMAL(18,2))) AS f FROM order_items GROUP BY 1)
SELECT c.customer_state, count(*) AS qtd_pedidos, CAST(sum(n) AS BIGINT) AS qtd_itens,
       CAST(sum(p) AS DECIMAL(38,2)) AS valor_itens, CAST(sum(f) AS DECIMAL(38,2)) AS frete,
       100.0 * CAST(sum(f) AS DOUBLE) / nullif(CAST(sum(p) AS DOUBLE), 0) AS pct_frete
FROM d JOIN po USING (order_id) LEFT JOIN shop_customers c ON c.customer_id = d.customer_id
GROUP BY 1
"""

SELLER_DELAY_RANKING_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}),
s AS (
  SELECT i.seller_id, count(*) AS linhas, count_if(d.atraso_dias > 0) AS linhas_atrasadas
  FROM order_items i JOIN d ON d.order_id = i.order_id
  WHERE d.atraso_dias IS NOT NULL GROUP BY 1
)
SELECT seller_id, linhas, linhas_atrasadas, 100.0 * linhas_atrasadas / linhas AS pct_atraso,
       row_number() OVER (ORDER BY 100.0 * linhas_atrasadas / linhas DESC, seller_id) AS posicao
FROM s
"""

_SCORES = "rev AS (SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY 1)"

SELLER_DELIVERY_REPORT_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}), {_SCORES},
l AS (SELECT order_id, seller_id, min({sql_timestamp('shipping_limit_date')}) AS due FROM order_items GROUP BY 1, 2)
SELECT l.seller_id, any_value(s.seller_state), count(*), count_if(order_delivered_carrier_date > due),
       count_if(atraso_dias > 0), count_if(atraso_dias > 0 AND order_delivered_carrier_date > due),
       100.0 * count_if(atraso_dias > 0) / nullif(count(atraso_dias), 0), avg(review_score)
FROM l JOIN d USING (order_id) LEFT JOIN rev USING (order_id) LEFT JOIN sellers s ON s.seller_id = l.seller_id
GROUP BY 1
"""

DELIVERY_ROUTES_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}), {_SCORES},
l AS (SELECT order_id, order_item_id, any_value(seller_id) AS seller_id, any_value(freight_value) AS f
      FROM order_items GROUP BY 1, 2),
r AS (SELECT order_id, seller_state, sum(CAST(f AS DECIMAL(18,2))) AS f
      FROM l LEFT JOIN sellers s ON s.seller_id = l.seller_id GROUP BY 1, 2)
SELECT seller_state, customer_state, count(*), avg(tempo_entrega_dias), avg(atraso_dias),
       100.0 * count_if(atraso_dias > 0) / nullif(count(atraso_dias), 0), CAST(sum(f) AS DOUBLE) / count(*), avg(review_score)
FROM r JOIN d USING (order_id) LEFT JOIN rev USING (order_id)
LEFT JOIN shop_customers c ON c.customer_id = d.customer_id
GROUP BY 1, 2
"""

SELLER_RECORD_AT_PURCHASE_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}),
s AS (SELECT DISTINCT order_id, seller_id FROM order_items),
b AS (SELECT s.*, {sql_timestamp('o.order_purchase_timestamp')} AS t FROM s JOIN shop_orders o USING (order_id)),
r AS (SELECT s.seller_id, d.order_id, order_delivered_customer_date AS done, atraso_dias
      FROM s JOIN d USING (order_id) WHERE atraso_dias IS NOT NULL)
SELECT b.order_id, b.seller_id, b.t, count(r.order_id), count(CASE WHEN r.atraso_dias > 0 THEN 1 END),
       100.0 * count(CASE WHEN r.atraso_dias > 0 THEN 1 END) / nullif(count(r.order_id), 0)
FROM b LEFT JOIN r ON r.seller_id = b.seller_id AND r.order_id != b.order_id AND r.done < b.t AND r.done >= b.t - INTERVAL 90 DAY
WHERE b.t IS NOT NULL GROUP BY ALL
"""

DELIVERY_BACKLOG_SQL = f"""
WITH o AS (
  SELECT customer_state AS s, order_purchase_timestamp::DATE AS a, order_delivered_customer_date::DATE AS b,
         order_estimated_delivery_date::DATE AS due
  FROM ({DELIVERED_ORDERS_SQL}) d LEFT JOIN shop_customers c ON c.customer_id = d.customer_id
  WHERE order_delivered_customer_date >= order_purchase_timestamp
),
days AS (SELECT s, unnest(generate_series(min(a), max(b), INTERVAL 1 DAY))::DATE AS dia FROM o GROUP BY s)
SELECT dia, days.s, count(CASE WHEN a = dia THEN 1 END), count(CASE WHEN b = dia THEN 1 END),
       count(CASE WHEN b > dia THEN 1 END), count(CASE WHEN b > dia AND due <= dia THEN 1 END)
FROM days LEFT JOIN o ON o.s IS NOT DISTINCT FROM days.s AND a <= dia AND b >= dia
GROUP BY 1, 2
"""
