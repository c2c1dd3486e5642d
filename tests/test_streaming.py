"""Streaming and incremental jobs end with the batch result, whatever the
arrival order, the number of micro-batches or restarts in between."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from orderscope.plans import orders, revenue, satisfaction
from orderscope.plans.orders import DELIVERED_ORDERS_SQL
from orderscope.sources.tables import SCHEMAS, load_tables
from orderscope.streaming import jobs
from orderscope.streaming.store import OrderSnapshotStore, upsert_order_fact
from tests.compare import assert_same_rows, duck

PARTS = 3


def split_feeds(spark, source: str, target: str, parts: range) -> None:
    """Append slices of every table to ``target`` as separate files; a row's
    slice comes from a hash, so later slices hold rows older than earlier ones."""
    t = load_tables(spark, source)
    for name, df in t.by_name().items():
        cols = [f.name for f in SCHEMAS[name].fields]
        sliced = df.withColumn("_s", F.pmod(F.xxhash64(*cols), F.lit(PARTS)))
        for i in parts:
            sliced.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(
                os.path.join(target, f"{name}.parquet")
            )


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    target = tempfile.mkdtemp(prefix="orderscope-feeds-")
    return target


def test_streams_survive_restart(spark, sf001, feeds):
    root = tempfile.mkdtemp(prefix="orderscope-stream-")
    split_feeds(spark, sf001, feeds, range(0, 2))
    jobs.stream_order_fact(spark, feeds, f"{root}/fact", max_files_per_trigger=1)
    jobs.stream_monthly_revenue(spark, feeds, f"{root}/monthly", max_files_per_trigger=1)
    jobs.stream_delay_reviews(spark, feeds, f"{root}/delay", max_files_per_trigger=1)
    jobs.stream_late_deliveries(spark, feeds, f"{root}/late", max_files_per_trigger=1)
    # the rest of the rows arrive after the stop
    before = {os.path.join(d, f) for d, _, files in os.walk(feeds) for f in files}
    split_feeds(spark, sf001, feeds, range(2, PARTS))
    # in files that look 30 days older than those already read
    for path in {os.path.join(d, f) for d, _, files in os.walk(feeds) for f in files} - before:
        os.utime(path, (time.time() - 30 * 86400,) * 2)
    fact = jobs.stream_order_fact(spark, feeds, f"{root}/fact", max_files_per_trigger=1)
    monthly = jobs.stream_monthly_revenue(spark, feeds, f"{root}/monthly", max_files_per_trigger=1)
    delay = jobs.stream_delay_reviews(spark, feeds, f"{root}/delay", max_files_per_trigger=1)
    late = jobs.stream_late_deliveries(spark, feeds, f"{root}/late", max_files_per_trigger=1)
    # a third run with no new input changes nothing
    again = jobs.stream_monthly_revenue(spark, feeds, f"{root}/monthly", max_files_per_trigger=1)

    con = duck(sf001)
    assert_same_rows(fact.collect(), con.execute(orders.ORDER_FACT_SQL).fetchall())
    assert_same_rows(monthly.collect(), con.execute(revenue.MONTHLY_REVENUE_SQL).fetchall())
    assert_same_rows(again.collect(), con.execute(revenue.MONTHLY_REVENUE_SQL).fetchall())
    assert_same_rows(delay.collect(), con.execute(satisfaction.DELAY_REVIEWS_FRACTIONAL_SQL).fetchall())
    late_sql = (
        "SELECT order_id, customer_id, order_purchase_timestamp, atraso_dias "
        f"FROM ({DELIVERED_ORDERS_SQL}) d WHERE atraso_dias > 5"
    )
    assert_same_rows(late.collect(), con.execute(late_sql).fetchall())


def test_upsert_batches_idempotent(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    frames = t.by_name()

    def batch(i):
        out = {}
        for name, df in frames.items():
            cols = [f.name for f in SCHEMAS[name].fields]
            out[name] = df.where(F.pmod(F.xxhash64(*cols), F.lit(4)) == i)
        return out

    root = tempfile.mkdtemp(prefix="orderscope-upsert-")
    upsert_order_fact(spark, root, [(0, batch(3)), (1, batch(1))])
    # a rerun from the start after a stop: merged batches are skipped
    fact = upsert_order_fact(spark, root, [(0, batch(3)), (1, batch(1)), (2, batch(0)), (3, batch(2))])
    assert_same_rows(fact.collect(), duck(odd_dir).execute(orders.ORDER_FACT_SQL).fetchall())


def test_upsert_removes_orders_no_longer_delivered(spark, sf0001):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="orderscope-upsert-")
    first = upsert_order_fact(spark, root, [(0, t.by_name())])
    victim = first.orderBy("order_id").first()["order_id"]
    changed = t.orders.where(F.col("order_id") == victim).withColumn("order_status", F.lit("canceled"))
    after = upsert_order_fact(spark, root, [(1, {"shop_orders": changed})])
    assert after.where(F.col("order_id") == victim).count() == 0
    assert after.count() == first.count() - 1


def test_upsert_handles_batches_that_empty_a_bucket(spark, sf0001):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="orderscope-upsert-")
    # a first batch with one undelivered order yields no fact rows at all
    pending = t.orders.where(F.col("order_status") != "delivered").orderBy("order_id").limit(1)
    assert upsert_order_fact(spark, root, [(0, {"shop_orders": pending})]).count() == 0
    one = t.orders.where(F.col("order_status") == "delivered").orderBy("order_id").limit(1)
    ids = one.select("order_id")
    lookups = {"shop_customers": t.customers, "products": t.products, "category_translation": t.translation}
    first = {
        "shop_orders": one,
        "order_items": t.items.join(ids, "order_id", "left_semi"),
        "order_payments": t.payments.join(ids, "order_id", "left_semi"),
        **lookups,
    }
    assert upsert_order_fact(spark, root, [(1, first)]).count() == 1
    # canceling the only order of its bucket leaves that bucket empty
    canceled = one.withColumn("order_status", F.lit("canceled"))
    assert upsert_order_fact(spark, root, [(2, {"shop_orders": canceled})]).count() == 0
    assert upsert_order_fact(spark, root, [(3, {"shop_orders": one})]).count() == 1


def test_upsert_follows_later_customer_changes(spark, sf0001):
    # a customer row that changes after its order landed, then an order that
    # moves to another customer: the fact row follows the latest of each
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="orderscope-upsert-")
    one = t.orders.where(F.col("order_status") == "delivered").orderBy("order_id").limit(1)
    ids = one.select("order_id")
    customer = t.customers.join(one.select("customer_id"), "customer_id", "left_semi")
    first = {
        "shop_orders": one,
        "order_items": t.items.join(ids, "order_id", "left_semi"),
        "order_payments": t.payments.join(ids, "order_id", "left_semi"),
        "shop_customers": customer,
        "products": t.products,
        "category_translation": t.translation,
    }
    upsert_order_fact(spark, root, [(1, first)])
    # made-up region codes for the test
    moved = customer.withColumn("customer_state", F.lit("ZZ"))
    fact = upsert_order_fact(spark, root, [(2, {"shop_customers": moved})])
    assert [r[0] for r in fact.select("customer_state").collect()] == ["ZZ"]
    other = customer.withColumn("customer_id", F.lit("made-up-customer")).withColumn(
        "customer_state", F.lit("YY")
    )
    fact = upsert_order_fact(
        spark, root, [(3, {"shop_orders": one.withColumn("customer_id", F.lit("made-up-customer")), "shop_customers": other})]
    )
    assert [r[0] for r in fact.select("customer_state").collect()] == ["YY"]
    # a later change to the first customer no longer touches the order
    fact = upsert_order_fact(spark, root, [(4, {"shop_customers": customer})])
    assert [r[0] for r in fact.select("customer_state").collect()] == ["YY"]


def test_small_batches_cost_their_own_rows(spark, sf0001):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="orderscope-upsert-")
    upsert_order_fact(spark, root, [(0, t.by_name())])

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}

    before = files()
    paid = t.payments.join(t.orders.where(F.col("order_status") == "delivered"), "order_id", "left_semi")
    late = paid.orderBy("order_id").limit(1)
    store = OrderSnapshotStore(spark, root, orders.build_order_fact)
    assert store.merge(1, {"order_payments": late}) and not store.merge(1, {"order_payments": late})
    landed = files() - before
    assert {p.split("/batch=")[0] for p in landed} == {f"{root}/landing/order_payments", f"{root}/merged"}
    store.fold()
    # the fold stores one row, that of the order with the new payment
    assert spark.read.parquet(f"{root}/snapshot/batch=1").count() == 1
    assert before <= files()
    with pytest.raises(ValueError):
        store.merge(-1, {"order_payments": late})


def test_reads_need_the_last_base_and_later_rows_only(spark, sf0001):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="orderscope-upsert-")
    store = OrderSnapshotStore(spark, root, orders.build_order_fact, folds_per_base=3)
    store.merge(0, t.by_name())
    store.fold()
    changed = t.orders.where(F.col("order_status") == "delivered").orderBy("order_id").limit(5).collect()
    for batch, order in enumerate(changed, 1):
        # a canceled order leaves the fact table
        row = spark.createDataFrame([order], t.orders.schema).withColumn("order_status", F.lit("canceled"))
        store.merge(batch, {"shop_orders": row})
        store.fold()
    read = {f.split(root)[1].rsplit("/", 1)[0] for f in store.current().inputFiles()}
    assert read == {"/base/batch=5"}
    store.merge(6, {"shop_orders": spark.createDataFrame(changed[:1], t.orders.schema)})
    store.fold()
    read = {f.split(root)[1].rsplit("/", 1)[0] for f in store.current().inputFiles()}
    assert read == {"/base/batch=5", "/snapshot/batch=6"}
    gone = [order.order_id for order in changed[1:]]
    want = orders.order_fact(spark, t).where(~F.col("order_id").isin(gone))
    assert_same_rows(store.current().select(want.columns).collect(), want.collect())


def physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_finding_touched_orders_reads_each_landed_row_once(spark, sf0001):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="orderscope-upsert-")
    store = OrderSnapshotStore(spark, root, orders.build_order_fact)
    store.merge(0, t.by_name())
    store.merge(1, t.by_name())
    landed = {name: store._landed(name, 1) for name in SCHEMAS}
    old = {name: df.where("batch <= 0") for name, df in landed.items()}
    new = {name: df.where("batch > 0") for name, df in landed.items()}
    plan = physical_plan(store._affected(old, new))
    for name in SCHEMAS:
        # the rows of the new batch, and the older ones of feeds that lookups reach
        reached = name in ("shop_orders", "order_items", "products")
        assert plan.count(f"/landing/{name}]") == 1 + reached, name


def test_stored_rows_are_not_shuffled_for_a_few_new_ones(spark, sf0001):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="orderscope-upsert-")
    store = OrderSnapshotStore(spark, root, orders.build_order_fact)
    store.merge(0, t.by_name())
    store.fold()
    assert "Aggregate" not in physical_plan(store.current())
    store.merge(1, {"order_payments": t.payments.limit(1)})
    store.fold()
    assert "Exchange hashpartitioning" not in store.current()._jdf.queryExecution().executedPlan().toString()


def test_stream_returns_stored_rows_as_they_are(spark, sf0001):
    fact = jobs.order_fact_stream(spark, sf0001)
    plan = physical_plan(fact)
    assert plan.count("FileScan") == 1 and "Aggregate" not in plan and "Join" not in plan
    assert_same_rows(fact.collect(), duck(sf0001).execute(orders.ORDER_FACT_SQL).fetchall())


def test_upsert_keeps_repeated_rows_and_orders_without_an_id(spark, sf0001):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="orderscope-upsert-")
    first = t.orders.where(F.col("order_status") == "delivered").orderBy("order_id").limit(1)
    order_id = first.first()["order_id"]
    # made-up rows for the test: an order that arrives twice, and one without an id
    nameless = first.withColumn("order_id", F.lit(None).cast("string"))
    payment = t.payments.limit(1).withColumns({"order_id": F.lit(order_id), "payment_value": F.lit(2.5)})
    batch = {"shop_orders": first.unionByName(first).unionByName(nameless), "order_payments": payment.unionByName(payment)}
    fact = upsert_order_fact(spark, root, [(0, batch)])

    def paid(df):
        return {r.order_id: r.payment_value and float(r.payment_value) for r in df.collect()}

    assert paid(fact) == {order_id: 5.0, None: None} and fact.count() == 2
    late = {"order_payments": payment.unionByName(payment.withColumn("order_id", F.lit(None).cast("string")))}
    fact = upsert_order_fact(spark, root, [(1, late)])
    assert paid(fact) == {order_id: 7.5, None: None} and fact.count() == 2
    fact = upsert_order_fact(spark, root, [(2, {"shop_orders": first.limit(0)}), (3, {"shop_orders": nameless, "order_payments": payment})])
    assert paid(fact) == {order_id: 10.0, None: None} and fact.count() == 2


def test_lost_rows_are_an_error(spark, sf0001):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="orderscope-upsert-")
    fact = upsert_order_fact(spark, root, [(0, t.by_name())])
    for d, _, names in os.walk(f"{root}/snapshot"):
        for f in names:
            if f.endswith(".parquet"):
                os.remove(os.path.join(d, f))
    with pytest.raises(Exception):
        fact.collect()
    with pytest.raises(Exception):
        upsert_order_fact(spark, root, []).collect()
