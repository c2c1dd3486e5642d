"""Hand-worked answers on the nine-order marketplace of tests/handworked.py."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderscope.plans import customers, orders, reports, revenue, satisfaction
from orderscope.sources.tables import tables_from_frames
from tests.handworked import hand_worked_tables


@pytest.fixture(scope="module")
def t(spark):
    return hand_worked_tables(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx_rows(df, *cols):
    out = []
    for r in df.collect():
        out.append(tuple(round(float(r[c]), 6) if isinstance(r[c], (float, Decimal)) else r[c] for c in cols))
    return sorted(out, key=lambda x: tuple((v is None, str(v)) for v in x))


def test_fact_table(spark, t):
    f = orders.order_fact(spark, t)
    got = {r["order_id"]: r for r in f.collect()}
    assert sorted(got) == ["o1", "o2", "o3", "o4", "o5", "o6", "o8", "o9"]
    expect = {
        "o1": ("u1", "2021-01", "Brinquedos", 9, -1, Decimal("100.00"), 4.5),
        "o2": ("u1", "2021-01", "Brinquedos", 9, 0, Decimal("50.00"), 4.0),
        "o3": ("u2", "2021-02", "Wall Art", 14, 5, Decimal("200.00"), 3.0),
        "o4": ("u3", "2021-02", "Áudio", 15, 5, Decimal("80.00"), 2.0),
        "o5": ("u4", "2021-03", None, 18, 10, Decimal("80.00"), 1.0),
        "o6": ("u5", "2021-04", "Brinquedos", None, None, None, 5.0),
        "o8": ("u6", "2021-03", None, 9, 0, Decimal("30.00"), None),
        "o9": ("u7", "2021-03", "Áudio", 7, -3, Decimal("300.00"), None),
    }
    for oid, e in expect.items():
        r = got[oid]
        assert (
            r["customer_unique_id"], r["ano_mes"], r["categoria"], r["tempo_entrega_dias"],
            r["atraso_dias"], r["payment_value"], r["review_score"],
        ) == e, oid


def test_rfm_variants(spark, t):
    s = {r["customer_unique_id"]: r for r in customers.rfm_scores(spark, t).collect()}
    expect = {
        "u1": (61, 2, Decimal("150.00"), 1, 4, 5, "Alto valor"),
        "u2": (61, 1, Decimal("200.00"), 1, 5, 1, "Alto valor"),
        "u3": (52, 1, Decimal("80.00"), 2, 2, 1, "Hibernando"),
        "u4": (33, 1, Decimal("80.00"), 3, 3, 1, "Intermediários"),
        "u5": (1, 1, Decimal("0.00"), 5, 1, 1, "Clientes recentes"),
        "u6": (18, 1, Decimal("30.00"), 4, 1, 1, "Clientes recentes"),
        "u7": (14, 1, Decimal("300.00"), 5, 5, 1, "Campeões"),
    }
    for p, e in expect.items():
        r = s[p]
        assert (r["recencia"], r["frequencia"], r["monetario"], r["R"], r["M"], r["F"], r["segmento"]) == e, p
    n = {r["customer_unique_id"]: r for r in customers.rfm_scores_ntile(spark, t).collect()}
    assert "u5" not in n
    expect_n = {
        "u1": (1, 3, "Em risco"), "u2": (2, 4, "Alto valor"), "u3": (3, 1, "Intermediários"),
        "u4": (4, 2, "Clientes recentes"), "u6": (5, 1, "Clientes recentes"), "u7": (5, 5, "Campeões"),
    }
    for p, e in expect_n.items():
        assert (n[p]["r_score"], n[p]["m_score"], n[p]["segmento"]) == e, p


def test_revenue_reports(spark, t):
    assert rows(revenue.monthly_revenue(spark, t), "mes", "qtd_pedidos", "receita_total") == [
        ("2021-01", 2, Decimal("150.00")), ("2021-02", 2, Decimal("280.00")), ("2021-03", 3, Decimal("410.00")),
    ]
    assert rows(revenue.monthly_revenue_series(spark, t), "mes", "payment_value") == [
        ("2021-01", Decimal("150.00")), ("2021-02", Decimal("280.00")),
        ("2021-03", Decimal("410.00")), ("2021-04", Decimal("0.00")),
    ]
    assert rows(revenue.revenue_by_state(spark, t), "uf", "qtd_pedidos", "receita_total", "ticket_medio") == [
        ("MG", 1, Decimal("80.00"), Decimal("80.00")), ("RJ", 2, Decimal("280.00"), Decimal("140.00")),
        ("SP", 4, Decimal("480.00"), Decimal("120.00")),
    ]
    top_items = [tuple(r) for r in revenue.top_categories_by_items(spark, t).collect()]
    assert top_items == [
        ("wall_art", 2, Decimal("1080.00")), ("audio", 4, Decimal("335.00")), ("toys", 4, Decimal("95.00")),
        (None, 1, Decimal("70.00")), ("sem_traducao", 2, Decimal("60.00")),
    ]
    top_orders = [tuple(r) for r in revenue.top_categories_by_orders(spark, t).collect()]
    assert top_orders == [("Áudio", Decimal("380.00")), ("Wall Art", Decimal("200.00")), ("Brinquedos", Decimal("150.00"))]
    assert [tuple(r) for r in revenue.peak_month(spark, t).collect()] == [("2021-03", Decimal("410.00"))]


def test_delay_variants(spark, t):
    assert approx_rows(satisfaction.delay_reviews_fractional(spark, t), "faixa_atraso", "qtd_pedidos", "nota_media") == [
        ("Atraso 1-5 dias", 2, 3.5), ("Atraso > 5 dias", 2, 1.5), ("No prazo ou adiantado", 3, 4.5),
    ]
    whole = [tuple(r) for r in satisfaction.delay_reviews_whole_days(spark, t).collect()]
    assert [w[0] for w in whole] == ["No prazo/adiantado", "Atraso 1-5 dias", "Atraso > 5 dias"]
    assert [round(w[1], 6) for w in whole] == [4.333333, 2.5, 1.0]
    assert approx_rows(satisfaction.delay_reviews_by_order(spark, t), "faixa_atraso", "nota_media", "qtd_pedidos") == [
        ("Atraso 1-5 dias", 2.5, 2), ("Atraso > 5 dias", 3.0, 2), ("No prazo", 4.25, 4),
    ]


def test_customer_reports(spark, t):
    assert [tuple(r) for r in customers.repeat_rate(spark, t).collect()] == [(7, 2, 28.57)]
    assert approx_rows(customers.repeat_rate_by_state(spark, t), "customer_state", "clientes", "recorrentes", "taxa_recompra") == [
        ("MG", 2, 0, 0.0), ("RJ", 2, 0, 0.0), ("SP", 3, 1, 0.333333),
    ]
    seg = approx_rows(customers.rfm_segments(spark, t), "segmento", "clientes", "receita", "pct")
    assert seg == sorted([
        ("Alto valor", 2, 350.0, 41.666667), ("Campeões", 1, 300.0, 35.714286),
        ("Hibernando", 1, 80.0, 9.52381), ("Intermediários", 1, 80.0, 9.52381),
        ("Clientes recentes", 2, 30.0, 3.571429),
    ], key=lambda x: tuple((v is None, str(v)) for v in x))
    assert round(customers.mean_frequency(spark, t).first()[0], 6) == 1.142857
    seg_n = approx_rows(
        customers.rfm_segments_ntile(spark, t), "segmento", "clientes", "receita_total", "ticket_medio", "recencia_media_dias"
    )
    assert seg_n == sorted([
        ("Campeões", 1, 300.0, 300.0, 0.0), ("Alto valor", 1, 200.0, 200.0, 47.0),
        ("Em risco", 1, 150.0, 150.0, 47.0), ("Clientes recentes", 2, 110.0, 55.0, 12.0),
        ("Intermediários", 1, 80.0, 80.0, 38.0),
    ], key=lambda x: tuple((v is None, str(v)) for v in x))
    conc = customers.segment_concentration(spark, t).first()
    assert (round(conc[0], 6), round(conc[1], 6)) == (42.857143, 77.380952)


def test_headline(spark, t):
    r = reports.headline_kpis(spark, t).first()
    assert tuple(r) == (8, Decimal("840.00"), Decimal("105.00"), 3.25)


def test_people_without_a_readable_purchase_time(spark, t):
    unreadable = t.orders.withColumn(
        "order_purchase_timestamp",
        F.when(F.col("order_id") != "o4", F.col("order_purchase_timestamp")).otherwise("n/a"),
    )
    changed = tables_from_frames(spark, t.by_name() | {"shop_orders": unreadable})
    got = {r.customer_unique_id: r for r in customers.rfm_scores(spark, changed).collect()}
    assert (got["u3"].recencia, got["u3"].R, got["u3"].M) == (None, None, 2)
    assert got["u3"].segmento == "Intermediários"
    # the others are ranked among themselves
    others = sorted((r.recencia, u) for u, r in got.items() if u != "u3")
    assert [got[u].R for _, u in others] == [5, 5, 4, 3, 2, 1][: len(others)]


def test_report_figures(spark, t):
    got = [(r.position, r.valor, r.rotulo) for r in reports.report_figures(spark, t).orderBy("position").collect()]
    assert got[0] == (1, 7.0, "7") and got[1] == (2, 2.0, "2") and got[4] == (5, 8.0, "8 linhas")
    assert got[2][2] == "28.57%" and got[3][2] == "1.14 pedidos por cliente"


def test_reconciliation(spark, t):
    row = reports.fact_reconciliation(spark, t).first()
    assert (row.receita_fato, row.pedidos_fato, row.confere) == (Decimal("840.00"), 8, True)


def test_chart_tables(spark, t):
    # payments 12,344 times as high, so that labels in millions say something
    dear = t.payments.withColumn("payment_value", F.col("payment_value") * 12_344)
    changed = tables_from_frames(spark, t.by_name() | {"order_payments": dear})
    charts = [tuple(r) for r in reports.chart_tables(spark, changed).collect()]
    assert charts == [
        ("receita_mensal", 1, "2021-01", 1_851_600.0, None),
        ("receita_mensal", 2, "2021-02", 3_456_320.0, None),
        ("receita_mensal", 3, "2021-03", 5_061_040.0, None),
        ("receita_mensal", 4, "2021-04", 0.0, None),
        ("top_categorias", 1, "Áudio", 4_690_720.0, "R$ 4,69 mi"),
        ("top_categorias", 2, "Wall Art", 2_468_800.0, "R$ 2,47 mi"),
        ("top_categorias", 3, "Brinquedos", 1_851_600.0, "R$ 1,85 mi"),
        ("nota_por_atraso", 1, "No prazo/adiantado", 13 / 3, None),
        ("nota_por_atraso", 2, "Atraso 1-5 dias", 2.5, None),
        ("nota_por_atraso", 3, "Atraso > 5 dias", 1.0, None),
        ("segmentos_rfm", 1, "Alto valor", 4_320_400.0, "R$ 4,32 mi  (42% da receita)"),
        ("segmentos_rfm", 2, "Campeões", 3_703_200.0, "R$ 3,70 mi  (36% da receita)"),
        ("segmentos_rfm", 3, "Hibernando", 987_520.0, "R$ 0,99 mi  (10% da receita)"),
        ("segmentos_rfm", 4, "Intermediários", 987_520.0, "R$ 0,99 mi  (10% da receita)"),
        ("segmentos_rfm", 5, "Clientes recentes", 370_320.0, "R$ 0,37 mi  (4% da receita)"),
    ]


def test_towns_in_both_unicode_forms(spark, t):
    # town names made up for the test, composed and decomposed
    names = {"c1": "한", "c2": unicodedata.normalize("NFD", "한") + " ", "c3": "NITERÓI", "c4": "nitero\u0301i"}
    city = F.coalesce(F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("customer_id")], "customer_city")
    changed = tables_from_frames(spark, t.by_name() | {"shop_customers": t.customers.withColumn("customer_city", city)})
    got = {(r.cidade, r.qtd_pedidos) for r in revenue.top_cities_by_revenue(spark, changed).collect()}
    assert got == {(unicodedata.normalize("NFD", "한"), 2), ("niteroi", 2), ("santos", 2), ("betim", 2)}


def test_review_words(spark, t):
    # comments made up for the test: both forms of an accent, other scripts
    comments = [
        (1, "Não", "chegou NA\u0303O... chegou2vezes"), (5, None, "nao\r\nótimo"), (None, "nao", "nao"),
        (4, None, None), (2, "한", unicodedata.normalize("NFD", "한") + " 😀 Москва́"), (3, "", " 12 "),
    ]
    reviews = spark.createDataFrame(comments, "review_score int, review_comment_title string, review_comment_message string")
    for c in ("review_id", "order_id", "review_creation_date", "review_answer_timestamp"):
        reviews = reviews.withColumn(c, F.lit("x"))
    changed = tables_from_frames(spark, t.by_name() | {"order_reviews": reviews})
    assert rows(satisfaction.review_words(spark, changed), "palavra", "qtd_avaliacoes", "nota_media") == sorted([
        ("nao", 2, 3.0), ("chegou", 1, 1.0), ("vezes", 1, 1.0), ("otimo", 1, 5.0),
        (unicodedata.normalize("NFD", "한"), 1, 2.0), ("москва", 1, 2.0),
    ])
