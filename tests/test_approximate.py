"""Approximate reports stay within their promised error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderscope.plans import approximate, customers, orders
from orderscope.sources.tables import load_tables


def test_buyers_within_five_percent(spark, sf001):
    t = load_tables(spark, sf001)
    est = {r["mes"]: r for r in approximate.approx_buyers_by_month(spark, t).collect()}
    d = orders.build_delivered_orders(t).join(t.customers, "customer_id")
    exact = d.groupBy(F.substring(F.col("order_purchase_timestamp").cast("string"), 1, 7).alias("mes")).agg(
        F.count_distinct("customer_unique_id").alias("n"), F.count(F.lit(1)).alias("o")
    )
    for r in exact.collect():
        e = est[r["mes"]]
        assert e["qtd_pedidos"] == r["o"]
        assert abs(e["compradores_estimados"] - r["n"]) <= 0.05 * r["n"]


def _rank_ok(values, v, p):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    # some position of v in the sorted list lies within 0.01 n of p n
    return lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_delivery_percentiles_rank_error(spark, sf001):
    t = load_tables(spark, sf001)
    d = orders.build_delivered_orders(t)
    got = approximate.approx_delivery_percentiles(spark, t).collect()
    for c in ("tempo_entrega_dias", "atraso_dias"):
        vals = sorted(r[0] for r in d.select(c).collect() if r[0] is not None)
        for r in got:
            assert r[c] in vals and _rank_ok(vals, r[c], r["p"])


def test_rfm_edges_rank_error(spark, sf001):
    t = load_tables(spark, sf001)
    m = customers.build_rfm_metrics(t)
    got = approximate.approx_rfm_quintile_edges(spark, t).collect()
    assert [r["p"] for r in got] == [0.2, 0.4, 0.6, 0.8]
    for c in ("monetario", "recencia"):
        vals = sorted(r[0] for r in m.select(c).collect() if r[0] is not None)
        for r in got:
            assert _rank_ok(vals, r[c], r["p"])


def test_top_products_against_exact_counts(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        t = load_tables(spark, folder)
        n = t.items.count()
        exact = dict(t.items.groupBy("product_id").count().collect())
        got = dict((r[0], r[1]) for r in approximate.approx_top_products(spark, t).collect())
        for p, c in exact.items():
            if c >= 0.02 * n:
                assert p in got
            if c < 0.01 * n:
                assert p not in got
        for p, est in got.items():
            assert abs(est - exact[p]) <= 0.005 * n
