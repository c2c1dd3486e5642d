"""Delivery performance and its effect on review scores.

Three delay reports disagree on purpose, because they answer different
questions: per review row with a fractional delay, per review row with a
whole-day delay, and per order from the fact table.  Review rows are reduced
to per-order sums before joining; the band depends only on the order, so
band means computed from those sums equal the means over review rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.expressions import (
    BANDS_BY_ORDER,
    BANDS_FRACTIONAL,
    BANDS_WHOLE_DAYS,
    band,
    fractional_days,
    fractional_hours,
    percent,
    ratio_half_up,
    without_accents,
    year_month,
)
from orderscope.plans.orders import (
    DELIVERED_ORDERS_SQL,
    ORDER_FACT_SQL,
    build_delivered_orders,
    order_rows,
)
from orderscope.sources.tables import Tables, as_tables


def review_sums(t: Tables) -> DataFrame:
    """Per order: review rows, non-NULL scores and their sum."""
    return t.memo(
        "review_sums",
        lambda: t.reviews.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("review_score").alias("n_scored"),
            F.sum("review_score").alias("score_sum"),
        ),
    )


def delay_reviews_fractional(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Review rows and mean score (2 places) per band of fractional delay."""
    t = as_tables(spark, source)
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
    rows = d.join(review_sums(t), "order_id", "inner")
    agg = rows.groupBy("faixa_atraso").agg(
        F.sum("n_rows").cast("bigint").alias("qtd_pedidos"),
        F.sum("score_sum").alias("_s"),
        F.sum("n_scored").alias("_n"),
    )
    return agg.select(
        "faixa_atraso", "qtd_pedidos", ratio_half_up("_s", "_n", 2).alias("nota_media")
    ).orderBy(F.desc_nulls_last("nota_media"), "faixa_atraso")


def band_domain(spark: SparkSession, labels: tuple[str, ...]) -> DataFrame:
    """The fixed list of band labels with their display order."""
    return spark.createDataFrame(
        [(lab, i) for i, lab in enumerate(labels)], "faixa_atraso string, _ord int"
    )


def delay_reviews_whole_days(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Unrounded mean score per band of whole-day delay; always three rows."""
    t = as_tables(spark, source)
    d = build_delivered_orders(t).where(F.col("atraso_dias").isNotNull())
    d = d.select("order_id", band("atraso_dias", BANDS_WHOLE_DAYS).alias("faixa_atraso"))
    rows = d.join(review_sums(t).where(F.col("n_scored") > 0), "order_id", "inner")
    agg = rows.groupBy("faixa_atraso").agg(
        (F.sum("score_sum").cast("double") / F.sum("n_scored").cast("double")).alias("review_score")
    )
    # three literal labels, so an empty band still shows with a NULL mean
    return (
        F.broadcast(band_domain(t.spark, BANDS_WHOLE_DAYS))
        .join(agg, "faixa_atraso", "left")
        .orderBy("_ord")
        .select("faixa_atraso", "review_score")
    )


def delay_reviews_by_order(
    spark: SparkSession, source: "Tables | str", drop_null_delay: bool = False
) -> DataFrame:
    """Mean per-order score (2 places) and order count per delay band.

    A NULL delay falls in the last band unless ``drop_null_delay``.
    """
    t = as_tables(spark, source)
    rows = order_rows(t, payments=None, reviews=True)
    if drop_null_delay:
        rows = rows.where(F.col("atraso_dias").isNotNull())
    rows = rows.withColumn("faixa_atraso", band("atraso_dias", BANDS_BY_ORDER, null_in_last=True))
    return rows.groupBy("faixa_atraso").agg(
        F.round(F.avg("review_score"), 2).alias("nota_media"),
        F.count(F.lit(1)).alias("qtd_pedidos"),
    )


def review_score_by_category(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered orders, reviewed orders and mean score per dominant category."""
    rows = order_rows(as_tables(spark, source), payments=None, reviews=True, categories=True)
    return rows.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        F.count("review_score").alias("qtd_avaliados"),
        F.avg("review_score").alias("nota_media"),
    )


def category_delay_reviews(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Mean per-order score per dominant category and delay band."""
    rows = order_rows(as_tables(spark, source), payments=None, reviews=True, categories=True)
    rows = rows.withColumn("faixa_atraso", band("atraso_dias", BANDS_BY_ORDER, null_in_last=True))
    return rows.groupBy("categoria", "faixa_atraso").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"), F.avg("review_score").alias("nota_media")
    )


def review_delay_regression(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Least-squares line of per-order score on whole-day delay, with r²."""
    rows = order_rows(as_tables(spark, source), payments=None, reviews=True)
    rows = rows.where(F.col("atraso_dias").isNotNull() & F.col("review_score").isNotNull())
    x, y = F.col("atraso_dias").cast("double"), F.col("review_score")
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.when(F.var_pop(x) > 0, F.pow(F.corr(x, y), 2)).alias("r2"),
    )


def delivery_time_by_state(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Lead time, delay and late share of delivered orders by region."""
    rows = order_rows(as_tables(spark, source), payments=None, customers="left")
    agg = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        F.avg("tempo_entrega_dias").alias("tempo_medio_dias"),
        F.avg("atraso_dias").alias("atraso_medio_dias"),
        F.count_if(F.col("atraso_dias") > 0).alias("qtd_atrasados"),
        F.count("atraso_dias").alias("_known"),
    )
    return agg.select(
        "customer_state",
        "qtd_pedidos",
        "tempo_medio_dias",
        "atraso_medio_dias",
        "qtd_atrasados",
        percent("qtd_atrasados", "_known").alias("pct_atrasados"),
    )


def late_delivery_rate_by_month(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Share of delivered orders (with a known delay) that arrived late, by month."""
    d = build_delivered_orders(as_tables(spark, source)).where(F.col("atraso_dias").isNotNull())
    agg = d.groupBy(year_month("order_purchase_timestamp").alias("mes")).agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        F.count_if(F.col("atraso_dias") > 0).alias("qtd_atrasados"),
    )
    return agg.withColumn("pct_atrasados", percent("qtd_atrasados", "qtd_pedidos"))


def delivery_stage_times(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Mean hours in approval, hand-over to carrier and transit, per month."""
    d = build_delivered_orders(as_tables(spark, source))
    return d.groupBy(year_month("order_purchase_timestamp").alias("mes")).agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        F.avg(fractional_hours("order_approved_at", "order_purchase_timestamp")).alias("horas_aprovacao"),
        F.avg(fractional_hours("order_delivered_carrier_date", "order_approved_at")).alias("horas_coleta"),
        F.avg(
            fractional_hours("order_delivered_customer_date", "order_delivered_carrier_date")
        ).alias("horas_transporte"),
    )


def weekday_hour_orders(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered orders by weekday (1 = Monday) and hour of purchase."""
    d = build_delivered_orders(as_tables(spark, source))
    ts = F.col("order_purchase_timestamp")
    d = d.where(ts.isNotNull())
    return d.groupBy(
        ((F.dayofweek(ts) + 5) % 7 + 1).cast("int").alias("dia_semana"),
        F.hour(ts).cast("int").alias("hora"),
    ).agg(F.count(F.lit(1)).alias("qtd_pedidos"))


def repeat_after_first_order(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Share of people who buy again, by the delay band and the review score of
    their first order.

    One aggregation per person finds the first order and the latest purchase;
    a purchase at the time of the first one is no return.
    """
    rows = order_rows(as_tables(spark, source), payments=None, customers="inner", reviews=True)
    rows = rows.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    order = F.struct("order_purchase_timestamp", "order_id", "atraso_dias", "review_score")
    people = rows.groupBy("customer_unique_id").agg(
        F.min(order).alias("first"), F.max("order_purchase_timestamp").alias("latest")
    )
    delay = F.col("first.atraso_dias")
    return (
        people.groupBy(
            F.when(delay.isNotNull(), band(delay, BANDS_BY_ORDER)).alias("faixa_atraso"),
            F.floor("first.review_score").cast("int").alias("nota"),
        )
        .agg(
            F.count(F.lit(1)).alias("clientes"),
            F.count_if(F.col("latest") > F.col("first.order_purchase_timestamp")).alias("voltaram"),
        )
        .withColumn("taxa_retorno", F.col("voltaram").cast("double") / F.col("clientes"))
    )


def delay_effect_on_reviews(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """What lateness itself costs in review score: late orders against punctual
    ones of the same month, region and category.

    Orders are added up by month, region, category and delay band first, so that
    only these totals are compared.
    """
    rows = order_rows(as_tables(spark, source), payments=None, customers="left", categories=True, reviews=True)
    rows = rows.where(F.col("atraso_dias").isNotNull() & F.col("review_score").isNotNull())
    alike = ["ano_mes", "customer_state", "categoria"]
    cells = rows.groupBy(*alike, band("atraso_dias", BANDS_BY_ORDER).alias("faixa_atraso")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_score")
    )
    punctual = F.col("faixa_atraso") == BANDS_BY_ORDER[0]
    cell, everything = Window.partitionBy(*alike), Window.partitionBy()
    by_cell = cells.select(
        "faixa_atraso",
        "_n",
        "_score",
        F.try_divide(
            F.sum(F.when(punctual, F.col("_score"))).over(cell), F.sum(F.when(punctual, F.col("_n"))).over(cell)
        ).alias("_expected"),
    )
    compared = F.col("_expected").isNotNull()
    bands = by_cell.groupBy("faixa_atraso").agg(
        F.sum("_n").alias("qtd_atrasados"),
        F.coalesce(F.sum(F.when(compared, F.col("_n"))), F.lit(0)).alias("qtd_comparados"),
        F.try_divide(F.sum("_score"), F.sum("_n")).alias("_mean"),
        F.sum(F.col("_score") - F.col("_n") * F.col("_expected")).alias("_lost"),
    )
    # one row per band
    on_time = F.max(F.when(punctual, F.col("_mean"))).over(everything)
    return (
        bands.withColumn("diferenca_bruta", F.col("_mean") - on_time)
        .where(~punctual)
        .select(
            "faixa_atraso",
            "qtd_atrasados",
            "qtd_comparados",
            "diferenca_bruta",
            F.try_divide("_lost", "qtd_comparados").alias("efeito_atraso"),
        )
    )


def review_words(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Every word of the review comments, with the reviews that contain it and
    their mean score, to see what unhappy buyers write about.

    A word is an unbroken run of letters of any script, without case and
    accents.  A review counts once for a word, however often it has it.
    """
    scored = as_tables(spark, source).reviews.where(F.col("review_score").isNotNull())
    # the space keeps a word from running from the title into the message
    comment = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    texts = scored.select("review_score", F.lower(comment).alias("_text")).where(F.col("_text") != "")
    words = F.array_distinct(F.regexp_extract_all(without_accents("_text"), F.lit(r"\p{L}+"), 0))
    return (
        texts.select("review_score", F.explode(words).alias("palavra"))
        .groupBy("palavra")
        .agg(F.count(F.lit(1)).alias("qtd_avaliacoes"), F.avg("review_score").alias("nota_media"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), compared with the plans above by the tests.

_D = f"WITH d AS ({DELIVERED_ORDERS_SQL})"
_F = f"WITH f AS ({ORDER_FACT_SQL})"


def _sql_band(x: str, labels: tuple[str, str, str], null_in_last: bool = False) -> str:
    last = f"ELSE '{labels[2]}'" if null_in_last else f"WHEN {x} IS NOT NULL THEN '{labels[2]}'"
    return f"CASE WHEN {x} <= 0 THEN '{labels[0]}' WHEN {x} <= 5 THEN '{labels[1]}' {last} END"


DELAY_REVIEWS_FRACTIONAL_SQL = f"""{_D},
b AS (
  SELECT order_id, {_sql_band("(epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0", BANDS_FRACTIONAL)} AS faixa_atraso
  FROM d WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT faixa_atraso, count(*) AS qtd_pedidos,
       CAST((2 * 100 * sum(r.review_score) + count(r.review_score)) // (2 * count(r.review_score)) AS DOUBLE) / 100 AS nota_media
FROM b JOIN order_reviews r ON r.order_id = b.order_id
GROUP BY 1 ORDER BY nota_media DESC NULLS LAST, faixa_atraso
"""

DELAY_REVIEWS_WHOLE_DAYS_SQL = f"""{_D},
a AS (
  SELECT {_sql_band("d.atraso_dias", BANDS_WHOLE_DAYS)} AS faixa_atraso, avg(r.review_score) AS review_score
  FROM d JOIN order_reviews r ON r.order_id = d.order_id
  WHERE d.atraso_dias IS NOT NULL AND r.review_score IS NOT NULL GROUP BY 1
)
SELECT dom.faixa_atraso, a.review_score
FROM (VALUES ('{BANDS_WHOLE_DAYS[0]}', 0), ('{BANDS_WHOLE_DAYS[1]}', 1), ('{BANDS_WHOLE_DAYS[2]}', 2)) dom(faixa_atraso, o)
LEFT JOIN a ON a.faixa_atraso = dom.faixa_atraso ORDER BY dom.o
"""

DELAY_REVIEWS_BY_ORDER_SQL = f"""{_F}
SELECT {_sql_band("atraso_dias", BANDS_BY_ORDER, True)} AS faixa_atraso,
       round(avg(review_score), 2) AS nota_media, count(*) AS qtd_pedidos
FROM f GROUP BY 1
"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""{_F}
SELECT categoria, count(*) AS qtd_pedidos, count(review_score) AS qtd_avaliados, avg(review_score) AS nota_media
FROM f GROUP BY 1
"""

CATEGORY_DELAY_REVIEWS_SQL = f"""{_F}
SELECT categoria, {_sql_band("atraso_dias", BANDS_BY_ORDER, True)} AS faixa_atraso,
       count(*) AS qtd_pedidos, avg(review_score) AS nota_media
FROM f GROUP BY 1, 2
"""

REVIEW_DELAY_REGRESSION_SQL = f"""{_F}
SELECT count(*) AS n, regr_slope(review_score, atraso_dias) AS slope,
       regr_intercept(review_score, atraso_dias) AS intercept,
       CASE WHEN var_pop(atraso_dias) > 0 THEN power(corr(atraso_dias, review_score), 2) END AS r2
FROM f WHERE atraso_dias IS NOT NULL AND review_score IS NOT NULL
"""

DELIVERY_TIME_BY_STATE_SQL = f"""{_F}
SELECT customer_state, count(*) AS qtd_pedidos, avg(tempo_entrega_dias) AS tempo_medio_dias,
       avg(atraso_dias) AS atraso_medio_dias, count_if(atraso_dias > 0) AS qtd_atrasados,
       100.0 * count_if(atraso_dias > 0) / nullif(count(atraso_dias), 0) AS pct_atrasados
FROM f GROUP BY 1
"""

LATE_DELIVERY_RATE_BY_MONTH_SQL = f"""{_D}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS mes, count(*) AS qtd_pedidos,
       count_if(atraso_dias > 0) AS qtd_atrasados, 100.0 * count_if(atraso_dias > 0) / count(*) AS pct_atrasados
FROM d WHERE atraso_dias IS NOT NULL GROUP BY 1
"""

DELIVERY_STAGE_TIMES_SQL = f"""{_D}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS mes, count(*) AS qtd_pedidos,
       avg((epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600000000.0) AS horas_aprovacao,
       avg((epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3600000000.0) AS horas_coleta,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 3600000000.0) AS horas_transporte
FROM d GROUP BY 1
"""

WEEKDAY_HOUR_ORDERS_SQL = f"""{_D}
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS dia_semana,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hora, count(*) AS qtd_pedidos
FROM d WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
"""

REPEAT_AFTER_FIRST_ORDER_SQL = f"""{_F},
p AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS n,
             max(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS latest
      FROM f WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL)
SELECT CASE WHEN atraso_dias IS NOT NULL THEN {_sql_band("atraso_dias", BANDS_BY_ORDER, True)} END,
       CAST(floor(review_score) AS INTEGER), count(*), count_if(latest > order_purchase_timestamp),
       count_if(latest > order_purchase_timestamp) / count(*)
FROM p WHERE n = 1 GROUP BY 1, 2
"""

DELAY_EFFECT_ON_REVIEWS_SQL = f"""
WITH f AS (
  SELECT ano_mes, customer_state, categoria, review_score,
         CASE WHEN atraso_dias <= 0 THEN 0 WHEN atraso_dias <= 5 THEN 1 ELSE 2 END AS late
  FROM ({ORDER_FACT_SQL}) x WHERE atraso_dias IS NOT NULL AND review_score IS NOT NULL
),
p AS (SELECT ano_mes, customer_state, categoria, avg(review_score) AS score FROM f WHERE late = 0 GROUP BY ALL)
SELECT CASE late WHEN 1 THEN 'Atraso 1-5 dias' ELSE 'Atraso > 5 dias' END, count(*), count(p.score),
       avg(review_score) - (SELECT avg(review_score) FROM f WHERE late = 0), avg(review_score - p.score)
FROM f LEFT JOIN p ON f.ano_mes IS NOT DISTINCT FROM p.ano_mes
  AND f.customer_state IS NOT DISTINCT FROM p.customer_state AND f.categoria IS NOT DISTINCT FROM p.categoria
WHERE late > 0 GROUP BY late
"""
