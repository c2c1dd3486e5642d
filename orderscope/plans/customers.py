"""Customer reports: repeat buying, RFM scoring and segments, cohorts.

A person is ``customer_unique_id``; ``customer_id`` is issued per order.
The per-person table is nearly as large as the orders (most people buy
once), so quintile scores use :func:`orderscope.operators.ranking.exact_rank`
rather than an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.expressions import (
    SEG_CHAMPIONS,
    SEG_HIGH_VALUE,
    fractional_days,
    money_total,
    percent,
    plus_days,
    ratio_half_up,
    decimal_ratio,
    rfm_segment,
    seconds_between,
    whole_days,
)
from orderscope.operators.ranking import exact_rank, ntile_bucket, qcut_bucket
from orderscope.operators.staging import stage
from orderscope.plans.orders import (
    DELIVERED_ORDERS_SQL,
    ORDER_FACT_SQL,
    ORDER_PAYMENT_TOTALS_SQL,
    build_delivered_orders,
    build_order_fact,
    build_payment_totals,
    order_rows,
)
from orderscope.sources.tables import Tables, as_tables

PERSON = "customer_unique_id"

# order_id is unique in the orders feed and every join below is many-to-one,
# so counting rows per person counts distinct orders without a distinct
# aggregate.


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row table is broadcast and joined on a constant key, so the
    large side is never shuffled for it.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(scalar.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def repeat_rate(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """People with more than one order of any status, as a percentage."""
    t = as_tables(spark, source)
    rows = t.orders.select("order_id", "customer_id").join(
        t.customers.select("customer_id", PERSON), "customer_id", "inner"
    )
    per_person = rows.groupBy(PERSON).agg(F.count(F.lit(1)).alias("n"))
    agg = per_person.agg(
        F.count(F.lit(1)).alias("total_clientes"),
        F.count_if(F.col("n") > 1).alias("clientes_recorrentes"),
    )
    return agg.withColumn(
        "taxa_recompra_pct",
        ratio_half_up("clientes_recorrentes", "total_clientes", 2, scale=100),
    )


def _repeat_within(fact: DataFrame, by: str) -> DataFrame:
    rows = fact.where(F.col(PERSON).isNotNull())
    per = rows.groupBy(by, PERSON).agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy(by).agg(
        F.count(F.lit(1)).alias("clientes"), F.count_if(F.col("n") > 1).alias("recorrentes")
    )
    return agg.withColumn(
        "taxa_recompra", F.try_divide(F.col("recorrentes").cast("double"), F.col("clientes"))
    )


def repeat_rate_within(
    spark: SparkSession,
    source: "Tables | str",
    by: tuple[str, ...] = ("customer_state", "ano_mes"),
    where=None,
) -> DataFrame:
    """Repeat-buyer fraction recounted inside every slice of the fact table.

    ``by`` names fact columns to slice on and ``where`` optionally filters
    the fact rows first (a Column), as a dashboard filter would.  A person
    repeats in a slice when they have more than one order inside it.
    """
    fact = order_rows(as_tables(spark, source), payments="left", customers="inner", categories="categoria" in by)
    if where is not None:
        fact = fact.where(where)
    rows = fact.where(F.col(PERSON).isNotNull())
    per = rows.groupBy(*by, PERSON).agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("clientes"), F.count_if(F.col("n") > 1).alias("recorrentes")
    )
    return agg.withColumn(
        "taxa_recompra", F.try_divide(F.col("recorrentes").cast("double"), F.col("clientes"))
    )


def repeat_rate_by_slice(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Repeat-buyer fraction per region and purchase month (the dashboard's
    default slicing of the repeat measure)."""
    return repeat_rate_within(spark, source)


def repeat_rate_by_state(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Repeat-buyer fraction among people with delivered orders, per region."""
    fact = order_rows(as_tables(spark, source), payments=None, customers="inner")
    return _repeat_within(fact, "customer_state")


def repeat_rate_by_month(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Repeat-buyer fraction among people with delivered orders, per month."""
    fact = order_rows(as_tables(spark, source), payments=None, customers="inner")
    return _repeat_within(fact, "ano_mes")


def build_rfm_metrics(t: Tables) -> DataFrame:
    """Recency (whole days to the anchor, at least 1), frequency and spend.

    The anchor is the latest delivered purchase plus one day, taken over all
    delivered orders, including those without a customer row.
    """

    def build():
        d = build_delivered_orders(t)
        anchor = d.agg(
            plus_days(F.max("order_purchase_timestamp"), 1).alias("_anchor")
        )
        rows = order_rows(t, payments="left", customers="inner").where(F.col(PERSON).isNotNull())
        per = rows.groupBy(PERSON).agg(
            F.max("order_purchase_timestamp").alias("_last"),
            F.count(F.lit(1)).alias("frequencia"),
            money_total(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("monetario"),
        )
        per = with_scalar(per, anchor)
        return per.select(
            PERSON,
            # NULL for a person whose purchase times are all unreadable
            F.when(
                F.col("_last").isNotNull(),
                F.greatest(whole_days("_anchor", "_last"), F.lit(1).cast("bigint")),
            ).alias("recencia"),
            "frequencia",
            "monetario",
        )

    return t.memo("rfm_metrics", build)


def rfm_metrics(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Recency in whole days, order count and total paid per person."""
    return build_rfm_metrics(as_tables(spark, source))


def build_rfm_scores(t: Tables) -> DataFrame:
    def build():
        m = build_rfm_metrics(t)
        # The second ranking reads the written rows of the first, so the joins
        # below the metrics run once.  People without a recency rank last.
        by_spend = exact_rank(m, [F.col("monetario"), F.col(PERSON)], "_mr", "_mn")
        ranked = exact_rank(by_spend, [F.asc_nulls_last("recencia"), F.col(PERSON)], "_rr")
        ranked = with_scalar(ranked, ranked.agg(F.count("recencia").alias("_rn")))
        scored = ranked.select(
            PERSON,
            "recencia",
            "frequencia",
            "monetario",
            F.when(F.col("recencia").isNotNull(), 6 - qcut_bucket("_rr", "_rn")).cast("int").alias("R"),
            qcut_bucket("_mr", "_mn").alias("M"),
            F.when(F.col("frequencia") > 1, 5).otherwise(1).cast("int").alias("F"),
        )
        return scored.withColumn("segmento", rfm_segment("R", "M"))

    return t.memo("rfm_scores", build)


def rfm_scores(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Quintile scores R (recent = 5) and M (high spend = 5), repeat flag F
    and segment per person, from exact global ranks with interpolated edges."""
    return build_rfm_scores(as_tables(spark, source))


def rfm_segments(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """People, revenue and revenue share per RFM segment."""
    s = build_rfm_scores(as_tables(spark, source))
    agg = s.groupBy("segmento").agg(
        F.count(F.lit(1)).alias("clientes"), money_total(F.sum("monetario")).alias("receita")
    )
    return agg.withColumn("pct", percent("receita", F.sum("receita").over(Window.partitionBy()))).orderBy(
        F.desc("receita"), "segmento"
    )


def mean_frequency(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Mean number of delivered orders per person."""
    m = build_rfm_metrics(as_tables(spark, source))
    return m.agg(F.avg(F.col("frequencia").cast("double")).alias("frequencia_media"))


def segment_concentration(
    spark: SparkSession,
    source: "Tables | str",
    segments: tuple[str, ...] = (SEG_CHAMPIONS, SEG_HIGH_VALUE),
) -> DataFrame:
    """Share of people and of revenue in the chosen segments."""
    s = build_rfm_scores(as_tables(spark, source))
    chosen = F.col("segmento").isin(list(segments))
    agg = s.agg(
        F.count_if(chosen).alias("_pc"),
        F.count(F.lit(1)).alias("_p"),
        F.sum(F.when(chosen, F.col("monetario")).otherwise(0)).alias("_rc"),
        F.sum("monetario").alias("_r"),
    )
    return agg.select(percent("_pc", "_p").alias("pct_clientes"), percent("_rc", "_r").alias("pct_receita"))


def reactivation_list(
    spark: SparkSession, source: "Tables | str", segment: str = SEG_HIGH_VALUE
) -> DataFrame:
    """People of one segment, with what an offer to win them back needs: place
    and delay of their latest order, spend, and the category they buy most.

    An order without a purchase time counts as the earliest; of orders of the
    same time the smallest order_id is the latest.
    """
    t = as_tables(spark, source)
    people = build_rfm_scores(t).where(F.col("segmento") == segment).select(PERSON, "recencia", "monetario")
    orders = order_rows(t, payments=None, customers="inner", categories=True).join(people, PERSON, "left_semi")
    bought = F.col("order_purchase_timestamp")
    age = -seconds_between(bought, F.lit("1970-01-01").cast("timestamp_ntz"))
    latest = F.min(F.struct(bought.isNull(), age, "order_id", "customer_state", "customer_city", "atraso_dias"))
    per = orders.groupBy(PERSON).agg(latest.alias("_last"), F.mode("categoria", True).alias("categoria"))
    return people.join(per, PERSON).select(
        PERSON,
        "_last.customer_state",
        "_last.customer_city",
        "recencia",
        "monetario",
        "categoria",
        F.col("_last.atraso_dias").alias("ultimo_atraso_dias"),
    )


def build_rfm_scores_ntile(t: Tables) -> DataFrame:
    def build():
        rows = order_rows(t, payments="inner", customers="inner")
        per = rows.groupBy(PERSON).agg(
            F.max("order_purchase_timestamp").alias("_last"),
            F.count(F.lit(1)).alias("frequencia"),
            money_total(F.sum("payment_value")).alias("monetario"),
        )
        anchor = per.agg(F.max("_last").alias("_anchor"))
        per = with_scalar(per, anchor).withColumn(
            "recencia", fractional_days("_anchor", "_last")
        )
        by_last = exact_rank(per, [F.desc_nulls_last("_last"), F.col(PERSON)], "_r", "_n").select(
            PERSON,
            "recencia",
            "frequencia",
            "monetario",
            (6 - ntile_bucket("_r", "_n")).cast("int").alias("r_score"),
        )
        by_spend = exact_rank(by_last, [F.col("monetario"), F.col(PERSON)], "_r", "_n")
        return by_spend.withColumn("m_score", ntile_bucket("_r", "_n")).select(
            PERSON,
            "recencia",
            "frequencia",
            "monetario",
            "r_score",
            "m_score",
            rfm_segment("r_score", "m_score").alias("segmento"),
        )

    return t.memo("rfm_scores_ntile", build)


def rfm_scores_ntile(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """SQL-style RFM over delivered, paid orders: fractional recency from the
    latest purchase, even-bucket quintiles and a segment per person."""
    return build_rfm_scores_ntile(as_tables(spark, source))


def rfm_segments_ntile(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Per SQL-style segment: people, revenue, spend per person, mean recency."""
    s = build_rfm_scores_ntile(as_tables(spark, source))
    agg = s.groupBy("segmento").agg(
        F.count(F.lit(1)).alias("clientes"),
        money_total(F.sum("monetario")).alias("receita_total"),
        F.round(F.avg("recencia"), 0).alias("recencia_media_dias"),
    )
    return agg.select(
        "segmento",
        "clientes",
        "receita_total",
        decimal_ratio("receita_total", "clientes").alias("ticket_medio"),
        "recencia_media_dias",
    ).orderBy(F.desc("receita_total"), "segmento")


def customer_spend_rank(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Exact rank 1..n of every person by delivered spend (ties by id)."""
    m = build_rfm_metrics(as_tables(spark, source)).select(PERSON, "monetario")
    return exact_rank(m, [F.col("monetario"), F.col(PERSON)], "rank_gasto", "n")


def customer_spend_ntile(spark: SparkSession, source: "Tables | str", k: int = 5) -> DataFrame:
    """k near-equal spend buckets over all people, larger buckets first."""
    r = customer_spend_rank(spark, source)
    return r.select(PERSON, "monetario", ntile_bucket("rank_gasto", "n", k).alias("bucket"))


def customer_lifetime_summary(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """First and last purchase, orders, total paid and mean days between orders."""
    rows = order_rows(as_tables(spark, source), payments="left", customers="inner")
    per = rows.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.min("order_purchase_timestamp").alias("primeira_compra"),
        F.max("order_purchase_timestamp").alias("ultima_compra"),
        F.count(F.lit(1)).alias("pedidos"),
        money_total(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("total_pago"),
        F.count("order_purchase_timestamp").alias("_timed"),
    )
    gap = fractional_days("ultima_compra", "primeira_compra")
    return per.select(
        PERSON,
        "primeira_compra",
        "ultima_compra",
        "pedidos",
        "total_pago",
        F.when(F.col("_timed") >= 2, gap / (F.col("_timed") - 1)).alias("intervalo_medio_dias"),
    )


def cohort_retention(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Share of each first-purchase cohort active k months later.

    Rows are first reduced to distinct (person, month) pairs with a
    map-side partial aggregation, so a person with very many orders
    contributes at most one row per month before the shuffle on person.
    """
    t = as_tables(spark, source)
    rows = order_rows(t, payments=None, customers="inner").where(
        F.col("order_purchase_timestamp").isNotNull() & F.col(PERSON).isNotNull()
    )
    ts = F.col("order_purchase_timestamp")
    months = rows.select(PERSON, (F.year(ts) * 12 + F.month(ts) - 1).alias("_m")).distinct()
    months = months.withColumn("_c", F.min("_m").over(Window.partitionBy(PERSON)))
    agg = months.groupBy("_c", (F.col("_m") - F.col("_c")).cast("int").alias("meses_desde")).agg(
        F.count(F.lit(1)).alias("clientes_ativos")
    )
    # per cohort: a few dozen rows, so this window is small
    size = F.max(F.when(F.col("meses_desde") == 0, F.col("clientes_ativos"))).over(
        Window.partitionBy("_c")
    )
    coorte = F.format_string(
        "%04d-%02d", F.floor(F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int")
    )
    return agg.select(
        coorte.alias("coorte"),
        "meses_desde",
        size.alias("tamanho_coorte"),
        "clientes_ativos",
        percent("clientes_ativos", size).alias("pct_retidos"),
    )


def person_region(t: Tables) -> DataFrame:
    """Region of each person's latest delivered order (ties: smallest order_id)."""
    rows = order_rows(t, payments=None, customers="inner").where(F.col(PERSON).isNotNull())
    ts = F.col("order_purchase_timestamp")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    key = F.struct(ts.isNull().alias("a"), (-seconds_between(ts, epoch)).alias("b"), F.col("order_id").alias("c"))
    return rows.groupBy(PERSON).agg(F.min_by("customer_state", key).alias("customer_state"))


def segment_by_state(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """People and revenue per RFM segment and region of the latest order."""
    t = as_tables(spark, source)
    s = build_rfm_scores(t).select(PERSON, "segmento", "monetario")
    joined = s.join(person_region(t), PERSON, "inner")
    return joined.groupBy("customer_state", "segmento").agg(
        F.count(F.lit(1)).alias("clientes"), money_total(F.sum("monetario")).alias("receita")
    )


def segment_agreement(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """People per pair of segment labels of the two RFM variants."""
    t = as_tables(spark, source)
    a = build_rfm_scores(t).select(PERSON, F.col("segmento").alias("segmento_notebook"))
    b = build_rfm_scores_ntile(t).select(PERSON, F.col("segmento").alias("segmento_sql"))
    return (
        a.join(b, PERSON, "full_outer")
        .groupBy("segmento_notebook", "segmento_sql")
        .agg(F.count(F.lit(1)).alias("clientes"))
    )


def time_to_second_purchase(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Share of people who have bought again within so many days, counting those
    who bought only lately for as long as they could be watched (Kaplan-Meier).

    The curve needs one row per span in days, so its windows over all spans stay
    small however many people there are.
    """
    rows = order_rows(as_tables(spark, source), payments=None, customers="inner")
    bought = F.col("order_purchase_timestamp")
    rows = rows.where(F.col(PERSON).isNotNull() & bought.isNotNull()).select(PERSON, bought.alias("_at"))
    first = F.min("_at").over(Window.partitionBy(PERSON))
    people = (
        rows.withColumn("_first", first)
        .groupBy(PERSON)
        .agg(F.min("_first").alias("_first"), F.min(F.when(F.col("_at") > F.col("_first"), F.col("_at"))).alias("_back"))
    )
    watched = with_scalar(people, rows.agg(F.max("_at").alias("_end")))
    spans = watched.groupBy(whole_days(F.coalesce("_back", "_end"), "_first").alias("dias")).agg(
        F.count(F.lit(1)).alias("_people"), F.count("_back").alias("voltaram")
    )
    longer = Window.orderBy(F.desc("dias"))
    shorter = Window.orderBy("dias")
    curve = spans.withColumn("em_observacao", F.sum("_people").over(longer)).where("voltaram > 0")
    stayed_away = F.product(1 - F.col("voltaram") / F.col("em_observacao")).over(shorter)
    return curve.select("dias", "em_observacao", "voltaram", (1 - stayed_away).alias("taxa_retorno"))


def bought_together(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Every two products that somebody has bought both of, in both directions,
    with how much more often than by chance that happens.

    Most people have a single product and drop out before people meet their own
    products again.  A pair is counted once and then turned round.
    """
    t = as_tables(spark, source)
    people = order_rows(t, payments=None, customers="inner").where(F.col(PERSON).isNotNull()).select("order_id", PERSON)
    items = t.items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    baskets = stage(people.join(items, "order_id").select(PERSON, "product_id").distinct(), "products-by-person")
    buyers = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("clientes_produto"))
    several = baskets.join(baskets.groupBy(PERSON).count().where("count > 1").select(PERSON), PERSON)
    pairs = (
        several.join(several.withColumnRenamed("product_id", "outro_product_id"), PERSON)
        .where("product_id < outro_product_id")
        .groupBy("product_id", "outro_product_id")
        .agg(F.count(F.lit(1)).alias("clientes_ambos"))
    )
    here, there = F.col("product_id"), F.col("outro_product_id")
    both = F.array(
        F.struct(here.alias("product_id"), there.alias("outro_product_id")),
        F.struct(there.alias("product_id"), here.alias("outro_product_id")),
    )
    turned = pairs.select(F.inline(both), "clientes_ambos")
    others = buyers.select(F.col("product_id").alias("outro_product_id"), F.col("clientes_produto").alias("_others"))
    rows = with_scalar(
        turned.join(buyers, "product_id").join(others, "outro_product_id"),
        baskets.agg(F.countDistinct(PERSON).alias("_people")),
    )
    share = percent("clientes_ambos", "clientes_produto")
    return rows.select(
        "product_id",
        "outro_product_id",
        "clientes_produto",
        "clientes_ambos",
        share.alias("pct_tambem"),
        (share / percent("_others", "_people")).alias("lift"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), compared with the plans above by the tests.  Ranks
# here use plain whole-table windows: a brute-force statement of the result.

_D = f"WITH d AS ({DELIVERED_ORDERS_SQL}), pay AS ({ORDER_PAYMENT_TOTALS_SQL})"
_F = f"WITH f AS ({ORDER_FACT_SQL})"

REPEAT_RATE_SQL = """
WITH per AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id GROUP BY 1
)
SELECT count(*) AS total_clientes, count_if(n > 1) AS clientes_recorrentes,
       CAST((2 * 10000 * count_if(n > 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS taxa_recompra_pct
FROM per
"""


def _sql_repeat_within(*by: str) -> str:
    keys = ", ".join(by)
    groups = ", ".join(str(i + 1) for i in range(len(by)))
    return f"""{_F},
per AS (SELECT {keys}, customer_unique_id, count(DISTINCT order_id) AS n
        FROM f WHERE customer_unique_id IS NOT NULL GROUP BY {keys}, customer_unique_id)
SELECT {keys}, count(*) AS clientes, count_if(n > 1) AS recorrentes,
       CAST(count_if(n > 1) AS DOUBLE) / count(*) AS taxa_recompra
FROM per GROUP BY {groups}
"""


REPEAT_RATE_BY_STATE_SQL = _sql_repeat_within("customer_state")
REPEAT_RATE_BY_MONTH_SQL = _sql_repeat_within("ano_mes")
REPEAT_RATE_BY_SLICE_SQL = _sql_repeat_within("customer_state", "ano_mes")

RFM_METRICS_SQL = f"""{_D},
anchor AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS a FROM d)
SELECT c.customer_unique_id,
       CASE WHEN max(d.order_purchase_timestamp) IS NOT NULL THEN
         greatest(CAST(floor((epoch_us((SELECT a FROM anchor)) - epoch_us(max(d.order_purchase_timestamp))) / 86400000000.0) AS BIGINT), 1)
       END AS recencia,
       count(DISTINCT d.order_id) AS frequencia,
       CAST(coalesce(sum(pay.payment_value), 0) AS DECIMAL(38,2)) AS monetario
FROM d JOIN shop_customers c ON c.customer_id = d.customer_id
LEFT JOIN pay ON pay.order_id = d.order_id
GROUP BY 1
"""


def _sql_qcut(r: str, n: str) -> str:
    return f"CASE WHEN {r} IS NULL THEN NULL WHEN {n} = 1 THEN 1 ELSE greatest(1, (5 * ({r} - 1) + {n} - 2) // ({n} - 1)) END"


def _sql_segment(r: str, m: str) -> str:
    return (
        f"CASE WHEN {r} >= 4 AND {m} >= 4 THEN '{SEG_CHAMPIONS}' WHEN {m} >= 4 THEN '{SEG_HIGH_VALUE}' "
        f"WHEN {r} >= 4 THEN 'Clientes recentes' WHEN {r} <= 2 AND {m} >= 3 THEN 'Em risco' "
        f"WHEN {r} <= 2 THEN 'Hibernando' ELSE 'Intermediários' END"
    )


RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
rk AS (
  SELECT *, row_number() OVER (ORDER BY monetario, customer_unique_id) AS mr, count(*) OVER () AS mn
  FROM m
),
rr AS (
  SELECT customer_unique_id, row_number() OVER (ORDER BY recencia, customer_unique_id) AS r, count(*) OVER () AS n
  FROM m WHERE recencia IS NOT NULL
),
s AS (
  SELECT rk.customer_unique_id, recencia, frequencia, monetario,
         CAST(6 - {_sql_qcut('rr.r', 'rr.n')} AS INTEGER) AS "R",
         CAST({_sql_qcut('mr', 'mn')} AS INTEGER) AS "M",
         CASE WHEN frequencia > 1 THEN 5 ELSE 1 END AS "F"
  FROM rk LEFT JOIN rr ON rr.customer_unique_id = rk.customer_unique_id
)
SELECT *, {_sql_segment('"R"', '"M"')} AS segmento FROM s
"""

RFM_SEGMENTS_SQL = f"""
SELECT segmento, count(*) AS clientes, CAST(sum(monetario) AS DECIMAL(38,2)) AS receita,
       100.0 * CAST(sum(monetario) AS DOUBLE) / nullif(CAST(sum(sum(monetario)) OVER () AS DOUBLE), 0) AS pct
FROM ({RFM_SCORES_SQL}) s GROUP BY 1 ORDER BY receita DESC, segmento
"""

MEAN_FREQUENCY_SQL = f"SELECT avg(frequencia) AS frequencia_media FROM ({RFM_METRICS_SQL}) m"

SEGMENT_CONCENTRATION_SQL = f"""
SELECT 100.0 * count_if(segmento IN ('{SEG_CHAMPIONS}', '{SEG_HIGH_VALUE}')) / nullif(count(*), 0) AS pct_clientes,
       100.0 * CAST(sum(CASE WHEN segmento IN ('{SEG_CHAMPIONS}', '{SEG_HIGH_VALUE}') THEN monetario ELSE 0 END) AS DOUBLE)
             / nullif(CAST(sum(monetario) AS DOUBLE), 0) AS pct_receita
FROM ({RFM_SCORES_SQL}) s
"""

RFM_SCORES_NTILE_SQL = f"""{_D},
base AS (
  SELECT c.customer_unique_id, max(d.order_purchase_timestamp) AS last,
         count(DISTINCT d.order_id) AS frequencia, CAST(sum(pay.payment_value) AS DECIMAL(38,2)) AS monetario
  FROM d JOIN shop_customers c ON c.customer_id = d.customer_id JOIN pay ON pay.order_id = d.order_id
  GROUP BY 1
),
r AS (
  SELECT *, (epoch_us(max(last) OVER ()) - epoch_us(last)) / 86400000000.0 AS recencia,
         CAST(6 - ntile(5) OVER (ORDER BY last DESC NULLS LAST, customer_unique_id) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY monetario, customer_unique_id) AS INTEGER) AS m_score
  FROM base
)
SELECT customer_unique_id, recencia, frequencia, monetario, r_score, m_score,
       {_sql_segment('r_score', 'm_score')} AS segmento
FROM r
"""

RFM_SEGMENTS_NTILE_SQL = f"""
SELECT segmento, count(*) AS clientes, CAST(sum(monetario) AS DECIMAL(38,2)) AS receita_total,
       CAST(round(sum(monetario) / count(*), 2) AS DECIMAL(38,2)) AS ticket_medio,
       round(avg(recencia), 0) AS recencia_media_dias
FROM ({RFM_SCORES_NTILE_SQL}) s GROUP BY 1 ORDER BY receita_total DESC
"""

CUSTOMER_SPEND_RANK_SQL = f"""
SELECT customer_unique_id, monetario,
       row_number() OVER (ORDER BY monetario, customer_unique_id) AS rank_gasto, count(*) OVER () AS n
FROM ({RFM_METRICS_SQL}) m
"""

CUSTOMER_SPEND_NTILE_SQL = f"""
SELECT customer_unique_id, monetario, CAST(ntile(5) OVER (ORDER BY monetario, customer_unique_id) AS INTEGER) AS bucket
FROM ({RFM_METRICS_SQL}) m
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""{_D}
SELECT c.customer_unique_id, min(d.order_purchase_timestamp) AS primeira_compra,
       max(d.order_purchase_timestamp) AS ultima_compra, count(DISTINCT d.order_id) AS pedidos,
       CAST(coalesce(sum(pay.payment_value), 0) AS DECIMAL(38,2)) AS total_pago,
       CASE WHEN count(d.order_purchase_timestamp) >= 2 THEN
         (epoch_us(max(d.order_purchase_timestamp)) - epoch_us(min(d.order_purchase_timestamp))) / 86400000000.0
           / (count(d.order_purchase_timestamp) - 1) END AS intervalo_medio_dias
FROM d JOIN shop_customers c ON c.customer_id = d.customer_id LEFT JOIN pay ON pay.order_id = d.order_id
GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""{_D},
pm AS (
  SELECT DISTINCT c.customer_unique_id AS p,
         year(d.order_purchase_timestamp) * 12 + month(d.order_purchase_timestamp) - 1 AS m
  FROM d JOIN shop_customers c ON c.customer_id = d.customer_id
  WHERE d.order_purchase_timestamp IS NOT NULL
),
co AS (SELECT p, min(m) AS c FROM pm GROUP BY 1),
act AS (SELECT co.c, CAST(pm.m - co.c AS INTEGER) AS k, count(*) AS n FROM pm JOIN co USING (p) GROUP BY 1, 2)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS coorte, k AS meses_desde,
       max(CASE WHEN k = 0 THEN n END) OVER (PARTITION BY c) AS tamanho_coorte, n AS clientes_ativos,
       100.0 * n / max(CASE WHEN k = 0 THEN n END) OVER (PARTITION BY c) AS pct_retidos
FROM act
"""

SEGMENT_BY_STATE_SQL = f"""{_D},
region AS (
  SELECT customer_unique_id, customer_state FROM (
    SELECT c.customer_unique_id, c.customer_state,
           row_number() OVER (PARTITION BY c.customer_unique_id
                              ORDER BY d.order_purchase_timestamp DESC NULLS LAST, d.order_id) AS k
    FROM d JOIN shop_customers c ON c.customer_id = d.customer_id
  ) WHERE k = 1
)
SELECT region.customer_state, s.segmento, count(*) AS clientes, CAST(sum(s.monetario) AS DECIMAL(38,2)) AS receita
FROM ({RFM_SCORES_SQL}) s JOIN region USING (customer_unique_id) GROUP BY 1, 2
"""

SEGMENT_AGREEMENT_SQL = f"""
SELECT a.segmento AS segmento_notebook, b.segmento AS segmento_sql, count(*) AS clientes
FROM ({RFM_SCORES_SQL}) a FULL OUTER JOIN ({RFM_SCORES_NTILE_SQL}) b USING (customer_unique_id)
GROUP BY 1, 2
"""

REACTIVATION_LIST_SQL = f"""
WITH s AS ({RFM_SCORES_SQL}), f AS ({ORDER_FACT_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id
             ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id) AS k FROM f),
v AS (SELECT customer_unique_id, categoria, row_number() OVER (PARTITION BY customer_unique_id
             ORDER BY count(*) DESC, categoria) AS k
      FROM f WHERE categoria IS NOT NULL GROUP BY 1, 2)
SELECT s.customer_unique_id, o.customer_state, o.customer_city, s.recencia, s.monetario, v.categoria, o.atraso_dias
FROM s JOIN o ON o.customer_unique_id = s.customer_unique_id AND o.k = 1
LEFT JOIN v ON v.customer_unique_id = s.customer_unique_id AND v.k = 1
WHERE s.segmento = '{SEG_HIGH_VALUE}'
"""

TIME_TO_SECOND_PURCHASE_SQL = f"""
WITH r AS (
  SELECT customer_unique_id AS p, order_purchase_timestamp AS t
  FROM ({DELIVERED_ORDERS_SQL}) d JOIN shop_customers USING (customer_id)
  WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
),
f AS (SELECT p, min(t) AS t0 FROM r GROUP BY 1),
b AS (SELECT f.p, t0, min(r.t) AS back FROM f LEFT JOIN r ON r.p = f.p AND r.t > t0 GROUP BY 1, 2),
s AS (SELECT CAST(floor(epoch(coalesce(back, (SELECT max(t) FROM r)) - t0) / 86400) AS BIGINT) AS dias, back FROM b),
n AS (
  SELECT dias, (SELECT count(*) FROM s AS o WHERE o.dias >= s.dias) AS em_observacao, count(back) AS voltaram
  FROM s GROUP BY dias HAVING count(back) > 0
)
SELECT dias, em_observacao, voltaram,
       1 - (SELECT product(1 - o.voltaram / o.em_observacao) FROM n AS o WHERE o.dias <= n.dias) AS taxa_retorno
FROM n
"""

BOUGHT_TOGETHER_SQL = f"""
WITH b AS (
  SELECT DISTINCT customer_unique_id AS p, product_id
  FROM ({DELIVERED_ORDERS_SQL}) d JOIN shop_customers USING (customer_id) JOIN order_items USING (order_id)
  WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL
),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id, y.product_id, any_value(nx.n), count(*), 100.0 * count(*) / any_value(nx.n),
       count(*) * (SELECT count(DISTINCT p) FROM b)::DOUBLE / (any_value(nx.n) * any_value(ny.n))
FROM b x JOIN b y ON x.p = y.p AND x.product_id != y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
"""
