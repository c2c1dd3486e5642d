"""Alerts for orders that miss their promised day."""

from __future__ import annotations

import os
import time

from orderscope.sources.tables import SCHEMAS
from orderscope.streaming.overdue import OVERDUE_ORDERS_STREAM_SQL, overdue_orders_stream, stream_overdue_orders
from tests.compare import check_against_sql


def land(spark, base, name, orders):
    """Write made-up orders (id, status, bought, arrived, promised) as the next file of the feed."""
    rows = [(i, f"customer of {i}", status, bought, None, None, arrived, promised) for i, status, bought, arrived, promised in orders]
    df = spark.createDataFrame(rows, SCHEMAS["shop_orders"])
    df.coalesce(1).write.parquet(f"{base}/{name}")
    os.makedirs(f"{base}/shop_orders.parquet", exist_ok=True)
    (part,) = [f for f in os.listdir(f"{base}/{name}") if f.endswith(".parquet")]
    target = f"{base}/shop_orders.parquet/{name}.parquet"
    os.rename(f"{base}/{name}/{part}", target)
    # the feed is read in the order of the files' times
    stamp = time.time() - 1000 + 10 * int(name)
    os.utime(target, (stamp, stamp))


def ids(df):
    return sorted(r.order_id for r in df.collect())


def test_alerts_leave_when_the_clock_reaches_the_deadline(spark, tmp_path):
    base, root = str(tmp_path / "feed"), str(tmp_path / "alerts")
    land(spark, base, "1", [
        ("never came", "shipped", "2018-01-01 10:00:00", None, "2018-01-10 00:00:00"),
        ("on its day", "delivered", "2018-01-01 10:00:00", "2018-01-10 23:59:59", "2018-01-10 00:00:00"),
        ("a day late", "delivered", "2018-01-01 10:00:00", "2018-01-11 00:00:00", "2018-01-10 00:00:00"),
        ("given up", "canceled", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00"),
        ("no record", "delivered", "2018-01-01 10:00:00", "n/a", "2018-01-02 00:00:00"),
        ("no promise", "shipped", "2018-01-01 10:00:00", None, "NaT"),
        ("no purchase", "shipped", "", None, "2018-01-05 00:00:00"),
        ("punctual, no purchase", "delivered", "", "2018-01-03 00:00:00", "2018-01-05 00:00:00"),
    ])
    assert ids(stream_overdue_orders(spark, base, root)) == []
    # A punctual order moves the clock too, up to a second before the deadline.
    land(spark, base, "2", [("punctual", "delivered", "2018-01-10 23:59:59", "2018-01-12 00:00:00", "2018-02-01 00:00:00")])
    assert ids(stream_overdue_orders(spark, base, root)) == ["no purchase"]
    land(spark, base, "3", [("clock", "canceled", "2018-01-11 00:00:00", None, "2018-02-01 00:00:00")])
    due = ["a day late", "never came", "no purchase"]
    assert ids(stream_overdue_orders(spark, base, root)) == due
    # A late row is reported at once; a repeated one isn't reported again.
    land(spark, base, "4", [
        ("late row", "shipped", "2017-12-01 00:00:00", None, "2017-12-24 00:00:00"),
        ("never came", "shipped", "2018-01-01 10:00:00", None, "2018-01-10 00:00:00"),
    ])
    alerts = stream_overdue_orders(spark, base, root)
    assert ids(alerts) == sorted([*due, "late row"])
    assert ids(stream_overdue_orders(spark, base, root)) == sorted([*due, "late row"])
    # One run over all files gives what the restarts gave.
    whole = stream_overdue_orders(spark, base, str(tmp_path / "again"), max_files_per_trigger=1)
    assert sorted(whole.collect()) == sorted(alerts.collect())


def test_matches_reference(spark, sf001):
    assert check_against_sql(spark, overdue_orders_stream, OVERDUE_ORDERS_STREAM_SQL, sf001)
