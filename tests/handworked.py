"""A nine-order marketplace, made up for the tests, on which the report
variants give different answers that can be worked out by hand."""

from __future__ import annotations

from orderscope.sources.tables import SCHEMAS, tables_from_frames

ORDERS = [
    # order_id, customer_id, status, purchased, delivered, estimated
    ("o1", "c1", "delivered", "2021-01-05 10:00:00", "2021-01-14 12:00:00", "2021-01-15 00:00:00"),
    ("o2", "c2", "delivered", "2021-01-31 23:59:59", "2021-02-10 12:00:00", "2021-02-10 00:00:00"),
    ("o3", "c3", "delivered", "2021-02-01 00:00:00", "2021-02-15 00:00:00", "2021-02-10 00:00:00"),
    ("o4", "c4", "delivered", "2021-02-10 08:00:00", "2021-02-25 12:00:00", "2021-02-20 00:00:00"),
    ("o5", "c5", "delivered", "2021-03-01 09:00:00", "2021-03-20 00:00:00", "2021-03-10 00:00:00"),
    ("o6", "c6", "delivered", "2021-04-02 09:00:00", None, "2021-04-12 00:00:00"),
    ("o7", "c7", "canceled", "2021-04-05 09:00:00", None, "2021-04-15 00:00:00"),
    ("o8", "c8", "delivered", "2021-03-15 18:00:00", "2021-03-25 00:00:00", "2021-03-25 00:00:00"),
    ("o9", "c9", "delivered", "2021-03-20 09:00:00", "2021-03-27 09:00:00", "2021-03-30 00:00:00"),
]
CUSTOMERS = [
    ("c1", "u1", "SP", "santos"), ("c2", "u1", "SP", "santos"), ("c3", "u2", "RJ", "niteroi"),
    ("c4", "u3", "RJ", "niteroi"), ("c5", "u4", "MG", "betim"), ("c6", "u5", "MG", "betim"),
    ("c7", "u2", "RJ", "niteroi"), ("c8", "u6", "SP", "santos"), ("c9", "u7", "SP", "santos"),
]
PAYMENTS = [("o1", 60), ("o1", 40), ("o2", 50), ("o3", 200), ("o4", 80), ("o5", 80), ("o7", 999), ("o8", 30), ("o9", 300)]
REVIEWS = [("o1", 5), ("o1", 4), ("o2", 4), ("o3", 3), ("o4", 2), ("o5", 1), ("o6", 5), ("o9", None)]
ITEMS = [
    ("o1", "p1", 30), ("o1", "p1", 30), ("o1", "p2", 25), ("o2", "p1", 20), ("o2", "p2", 20),
    ("o3", "p3", 180), ("o4", "p4", 30), ("o4", "p4", 30), ("o4", "p2", 10), ("o5", "p5", 70),
    ("o6", "p1", 15), ("o7", "p3", 900), ("o9", "p2", 280),
]
PRODUCTS = [("p1", "brinquedos"), ("p2", "audio"), ("p3", "arte_mural"), ("p4", "sem_traducao"), ("p5", None)]
TRANSLATION = [("brinquedos", "toys"), ("audio", "audio"), ("arte_mural", "wall_art")]


def _frame(spark, table, rows):
    names = [f.name for f in SCHEMAS[table].fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[table])


def hand_worked_tables(spark):
    frames = {
        "shop_orders": _frame(spark, "shop_orders", [
            dict(order_id=o, customer_id=c, order_status=s, order_purchase_timestamp=p,
                 order_delivered_customer_date=d, order_estimated_delivery_date=e)
            for o, c, s, p, d, e in ORDERS
        ]),
        "shop_customers": _frame(spark, "shop_customers", [
            dict(customer_id=c, customer_unique_id=u, customer_state=st, customer_city=city,
                 customer_zip_code_prefix="01000")
            for c, u, st, city in CUSTOMERS
        ]),
        "order_payments": _frame(spark, "order_payments", [
            dict(order_id=o, payment_sequential=i + 1, payment_type="credit_card",
                 payment_installments=1, payment_value=float(v))
            for i, (o, v) in enumerate(PAYMENTS)
        ]),
        "order_reviews": _frame(spark, "order_reviews", [
            dict(review_id=f"r{i}", order_id=o, review_score=s, review_creation_date="2021-05-01",
                 review_answer_timestamp="2021-05-02 10:00:00")
            for i, (o, s) in enumerate(REVIEWS)
        ]),
        "order_items": _frame(spark, "order_items", [
            dict(order_id=o, order_item_id=i + 1, product_id=p, seller_id="s1",
                 shipping_limit_date="2021-01-01 00:00:00", price=float(v), freight_value=0.0)
            for i, (o, p, v) in enumerate(ITEMS)
        ]),
        "products": _frame(spark, "products", [
            dict(product_id=p, product_category_name=c) for p, c in PRODUCTS
        ]),
        "category_translation": _frame(spark, "category_translation", [
            dict(product_category_name=a, product_category_name_english=b) for a, b in TRANSLATION
        ]),
    }
    return tables_from_frames(spark, frames)
