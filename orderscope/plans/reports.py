"""Dashboard figures: headline KPIs, monthly KPIs, chart tables, reconciliation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.expressions import (
    format_count,
    format_decimal,
    BANDS_WHOLE_DAYS,
    decimal_ratio,
    format_millions,
    format_percent,
    money_total,
    percent,
)
from orderscope.plans.customers import PERSON, build_rfm_scores, mean_frequency, repeat_rate, with_scalar
from orderscope.plans.orders import ORDER_FACT_SQL, build_delivered_orders, build_order_fact, order_rows
from orderscope.plans.revenue import build_monthly_series, monthly_revenue, top_categories_by_orders
from orderscope.plans.satisfaction import delay_reviews_whole_days
from orderscope.sources.tables import Tables, as_tables


def headline_kpis(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Delivered orders, revenue, average order value and mean order score."""
    fact = order_rows(as_tables(spark, source), payments="left", reviews=True)
    agg = fact.agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        money_total(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("receita_total"),
        F.avg("review_score").alias("_score"),
    )
    return agg.select(
        "qtd_pedidos",
        "receita_total",
        decimal_ratio("receita_total", "qtd_pedidos").alias("ticket_medio"),
        F.round("_score", 2).alias("nota_media"),
    )


def monthly_kpis(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Per month: orders, revenue, ticket, mean score and late share."""
    fact = order_rows(as_tables(spark, source), payments="left", reviews=True)
    agg = fact.groupBy("ano_mes").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        money_total(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("receita_total"),
        F.avg("review_score").alias("nota_media"),
        F.count_if(F.col("atraso_dias") > 0).alias("_late"),
        F.count("atraso_dias").alias("_known"),
    )
    return agg.select(
        "ano_mes",
        "qtd_pedidos",
        "receita_total",
        decimal_ratio("receita_total", "qtd_pedidos").alias("ticket_medio"),
        "nota_media",
        percent("_late", "_known").alias("pct_atrasados"),
    )


def _rfm_segments(t: Tables) -> DataFrame:
    s = build_rfm_scores(t)
    agg = s.groupBy("segmento").agg(money_total(F.sum("monetario")).alias("receita"))
    return agg.withColumn("pct", percent("receita", F.sum("receita").over(Window.partitionBy())))


def chart_tables(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """The ordered values and labels behind the report's four charts.

    Each part is an aggregated table of a few dozen rows at most, so the
    position numbering windows run over tiny inputs.
    """
    t = as_tables(spark, source)

    def numbered(df: DataFrame, chart: str, order, name: str, value: str, label) -> DataFrame:
        return df.select(
            F.lit(chart).alias("chart"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
            F.col(name).cast("string").alias("name"),
            F.col(value).cast("double").alias("value"),
            label.cast("string").alias("label"),
        )

    monthly = numbered(
        build_monthly_series(t).where(F.col("mes").isNotNull()),
        "receita_mensal", [F.col("mes")], "mes", "payment_value", F.lit(None),
    )
    top = numbered(
        top_categories_by_orders(spark, t),
        "top_categorias",
        [F.desc("payment_value"), F.col("categoria")],
        "categoria",
        "payment_value",
        format_millions("payment_value"),
    )
    band_order = F.array_position(F.array(*[F.lit(b) for b in BANDS_WHOLE_DAYS]), F.col("faixa_atraso"))
    delay = numbered(
        delay_reviews_whole_days(spark, t), "nota_por_atraso", [band_order], "faixa_atraso", "review_score", F.lit(None)
    )
    seg = _rfm_segments(t)
    segments = numbered(
        seg,
        "segmentos_rfm",
        [F.desc("receita"), F.col("segmento")],
        "segmento",
        "receita",
        F.concat(format_millions("receita"), F.lit("  ("), format_percent("pct", 0), F.lit(" da receita)")),
    )
    return monthly.unionByName(top).unionByName(delay).unionByName(segments)


def fact_reconciliation(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Check that the fact table, the monthly revenue and the monthly series
    agree on delivered revenue, and the fact on the delivered order count."""
    t = as_tables(spark, source)
    fact = build_order_fact(t).agg(
        money_total(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("receita_fato"),
        F.count(F.lit(1)).alias("pedidos_fato"),
        F.lit(1).alias("_k"),
    )
    monthly = (
        monthly_revenue(spark, t)
        .agg(money_total(F.coalesce(F.sum("receita_total"), F.lit(0))).alias("receita_mensal"))
        .withColumn("_k", F.lit(1))
    )
    series = build_monthly_series(t).agg(
        money_total(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("receita_serie")
    ).withColumn("_k", F.lit(1))
    delivered = build_delivered_orders(t).agg(F.count(F.lit(1)).alias("pedidos_entregues")).withColumn(
        "_k", F.lit(1)
    )
    # four one-row aggregates joined on a constant key
    row = fact.join(monthly, "_k").join(series, "_k").join(delivered, "_k")
    return row.select(
        "receita_fato",
        "receita_mensal",
        "receita_serie",
        "pedidos_fato",
        "pedidos_entregues",
        (
            (F.col("receita_fato") == F.col("receita_mensal"))
            & (F.col("receita_fato") == F.col("receita_serie"))
            & (F.col("pedidos_fato") == F.col("pedidos_entregues"))
        ).alias("confere"),
    )


def report_figures(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """The figures that the report and the export print, as text ready to show."""
    t = as_tables(spark, source)
    repeat = repeat_rate(spark, t).select("total_clientes", "clientes_recorrentes")
    exported = build_order_fact(t).agg(F.count(F.lit(1)).alias("linhas"))
    one = with_scalar(with_scalar(repeat, mean_frequency(spark, t)), exported)
    share = F.try_divide(F.lit(100.0) * F.col("clientes_recorrentes"), F.col("total_clientes"))
    figures = [
        ("Total de clientes únicos", F.col("total_clientes"), format_count("total_clientes")),
        ("Clientes recorrentes", F.col("clientes_recorrentes"), format_count("clientes_recorrentes")),
        ("Taxa de recompra", share, format_percent(share, 2)),
        (
            "Frequência média de compra",
            F.col("frequencia_media"),
            F.concat(format_decimal("frequencia_media"), F.lit(" pedidos por cliente")),
        ),
        ("Base analitica exportada", F.col("linhas"), F.concat(format_count("linhas"), F.lit(" linhas"))),
    ]
    rows = [
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("nome"), value.cast("double").alias("valor"), label.alias("rotulo"))
        for i, (name, value, label) in enumerate(figures, 1)
    ]
    return one.select(F.inline(F.array(*rows)))


CUBE_SLICERS = {"por_mes": "ano_mes", "por_uf": "customer_state", "por_categoria": "categoria"}


def dashboard_cube(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """The dashboard's measures for every combination of month, region and
    category, subtotals included.

    People and repeat rates don't add up over slices, so orders are first
    summed per person inside each slice, and people then counted per slice;
    both steps aggregate before they shuffle.
    """
    slicers = list(CUBE_SLICERS.values())
    choices = [list(c) for n in range(len(slicers) + 1) for c in combinations(slicers, n)]
    by = [*CUBE_SLICERS, *slicers]
    people = (
        build_order_fact(as_tables(spark, source))
        .groupingSets([[*c, PERSON] for c in choices], *slicers, PERSON)
        .agg(
            *[(F.grouping(c) == 0).alias(name) for name, c in CUBE_SLICERS.items()],
            F.count(F.lit(1)).alias("_orders"),
            F.sum("payment_value").alias("_paid"),
            F.sum("review_score").alias("_score"),
            F.count("review_score").alias("_scored"),
            F.count_if(F.col("atraso_dias") > 0).alias("_late"),
            F.count("atraso_dias").alias("_known"),
        )
    )
    known = F.col(PERSON).isNotNull()
    cube = people.groupBy(*by).agg(
        F.sum("_orders").alias("qtd_pedidos"),
        money_total(F.coalesce(F.sum("_paid"), F.lit(0))).alias("receita_total"),
        F.count_if(known).alias("clientes"),
        F.count_if(known & (F.col("_orders") > 1)).alias("recorrentes"),
        F.try_divide(F.sum("_score"), F.sum("_scored")).alias("nota_media"),
        percent(F.sum("_late"), F.sum("_known")).alias("pct_atrasados"),
    )
    repeat = F.try_divide(F.col("recorrentes").cast("double"), F.col("clientes"))
    return cube.select(
        *by, "qtd_pedidos", "receita_total", "clientes", "recorrentes", repeat.alias("taxa_recompra"),
        "nota_media", "pct_atrasados",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), compared with the plans above by the tests.

_F = f"WITH f AS ({ORDER_FACT_SQL})"

HEADLINE_KPIS_SQL = f"""{_F}
SELECT count(*) AS qtd_pedidos, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS receita_total,
       CAST(round(coalesce(sum(payment_value), 0) / nullif(count(*), 0), 2) AS DECIMAL(38,2)) AS ticket_medio,
       round(avg(review_score), 2) AS nota_media
FROM f
"""

MONTHLY_KPIS_SQL = f"""{_F}
SELECT ano_mes, count(*) AS qtd_pedidos, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS receita_total,
       CAST(round(coalesce(sum(payment_value), 0) / count(*), 2) AS DECIMAL(38,2)) AS ticket_medio,
       avg(review_score) AS nota_media,
       100.0 * count_if(atraso_dias > 0) / nullif(count(atraso_dias), 0) AS pct_atrasados
FROM f GROUP BY 1
"""

DASHBOARD_CUBE_SQL = f"""{_F},
x AS (
  SELECT m, u, c, CASE WHEN m THEN ano_mes END AS mes, CASE WHEN u THEN customer_state END AS uf,
         CASE WHEN c THEN categoria END AS cat, customer_unique_id AS p, payment_value, review_score, atraso_dias
  FROM f, (VALUES (true), (false)) a(m), (VALUES (true), (false)) b(u), (VALUES (true), (false)) d(c)
),
n AS (SELECT *, count(*) OVER (PARTITION BY m, u, c, mes, uf, cat, p) AS orders FROM x)
SELECT m, u, c, mes, uf, cat, count(*), CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)),
       count(DISTINCT p), count(DISTINCT CASE WHEN orders > 1 THEN p END),
       count(DISTINCT CASE WHEN orders > 1 THEN p END) / nullif(count(DISTINCT p), 0),
       avg(review_score), 100.0 * count_if(atraso_dias > 0) / nullif(count(atraso_dias), 0)
FROM n GROUP BY m, u, c, mes, uf, cat
"""
