"""The record of a seller at each purchase, on orders made up for these tests."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from orderscope.plans.logistics import seller_record_at_purchase
from orderscope.sources.tables import SCHEMAS, tables_from_frames

ORDERS = [
    # id, status, bought, delivered, promised
    ("late", "delivered", "2020-01-01", "2020-01-05", "2020-01-03"),
    ("early", "delivered", "2020-01-04", "2020-01-12", "2020-01-20"),
    ("at delivery", "shipped", "2020-01-05", None, "2020-01-20"),
    ("a second later", "shipped", "2020-01-05 00:00:01", None, "2020-01-20"),
    ("before it was bought", "delivered", "2020-02-01", "2020-01-20", "2020-01-10"),
    ("90 days later", "canceled", "2020-04-04", None, "2020-05-01"),
    ("91 days later", "canceled", "2020-04-05", None, "2020-05-01"),
    ("no time", "delivered", None, "2020-01-20", "2020-01-30"),
]


def tables(spark, orders, lines):
    frames = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    rows = [(i, "c", status, bought, None, None, done, due) for i, status, bought, done, due in orders]
    frames["shop_orders"] = spark.createDataFrame(rows, SCHEMAS["shop_orders"])
    items = [(i, 1, "p", seller, None, 1.0, 1.0) for i, seller in lines]
    frames["order_items"] = spark.createDataFrame(items, SCHEMAS["order_items"])
    return tables_from_frames(spark, frames)


def record(df) -> Counter:
    return Counter((r.order_id, r.seller_id, r.qtd_entregues, r.qtd_atrasados) for r in df.collect())


@pytest.mark.parametrize("seller", ["s", None])
def test_limits_of_the_record(spark, seller):
    lines = [(order[0], seller) for order in ORDERS]
    # repeated lines count once, lines without an order not at all
    lines += [*lines[:3], (None, seller), ("unknown", seller)]
    assert record(seller_record_at_purchase(spark, tables(spark, ORDERS, lines))) == Counter(
        {
            ("late", seller, 0, 0): 1,
            ("early", seller, 0, 0): 1,
            ("at delivery", seller, 0, 0): 1,
            ("a second later", seller, 1, 1): 1,
            ("before it was bought", seller, 3, 1): 1,
            ("90 days later", seller, 4, 2): 1,
            ("91 days later", seller, 3, 1): 1,
        }
    )


def test_repeated_orders_stay_repeated(spark):
    lines = [("late", "s"), ("early", "s"), ("a second later", "s")]
    found = record(seller_record_at_purchase(spark, tables(spark, ORDERS + ORDERS[:1], lines)))
    assert found == Counter({("late", "s", 0, 0): 4, ("early", "s", 0, 0): 1, ("a second later", "s", 2, 2): 1})


def test_lines_are_shuffled_once_and_sums_run_on(spark, sf0001):
    plan = seller_record_at_purchase(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(order_id#\d+, seller_id", plan)
    # repeated lines of an order are merged before they are shuffled
    assert "partial_collect_set" in plan
    # a frame with two moving ends is added up anew for each row
    assert not re.search(r"RangeFrame, -\d+", plan)
