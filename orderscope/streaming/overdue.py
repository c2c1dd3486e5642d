"""Alerts for orders that are still on their way when their promised day ends.

The clock is the latest purchase read so far, of any order.  An order that may
become overdue waits in keyed state with a timer at its deadline, so its alert
leaves as soon as the clock gets there, long before the input ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from orderscope.functions.expressions import DELIVERED, epoch_seconds, from_epoch_seconds, parse_timestamp, plus_days
from orderscope.operators.staging import checkpoint_root
from orderscope.plans.orders import sql_timestamp
from orderscope.streaming.jobs import read_feed_stream

#: Orders with these statuses are not going to arrive.
GIVEN_UP = ("canceled", "unavailable")

ALERT_SCHEMA = "order_id string, customer_id string, order_status string, prazo_final timestamp_ntz"

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which timers need."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER) if before is None else spark.conf.set(STATE_PROVIDER, before)


class DeadlineWatch(StatefulProcessor):
    """Reports each order once, when the clock reaches its deadline.

    The state of a reported order stays, as a mark against reporting it again.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.order = handle.getValueState("order", "customer_id string, order_status string, deadline long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        for row in rows:
            if not row.overdue or self.order.exists():
                continue
            self.order.update((row.customer_id, row.order_status, row.deadline))
            if row.deadline * 1000 <= timerValues.getCurrentWatermarkInMs():
                yield self.alert(key)
            else:
                self.handle.registerTimer(row.deadline * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield self.alert(key)

    def alert(self, key) -> Row:
        customer_id, order_status, deadline = self.order.get()
        return Row(order_id=key[0], customer_id=customer_id, order_status=order_status, deadline=deadline)

    def close(self) -> None:
        pass


def overdue_alerts(orders: DataFrame) -> DataFrame:
    """A stream of alerts from a stream of raw orders."""
    delivered = parse_timestamp("order_delivered_customer_date")
    deadline = plus_days(parse_timestamp("order_estimated_delivery_date"), 1)
    status = F.coalesce("order_status", F.lit(""))
    overdue = (
        deadline.isNotNull()
        & ~status.isin(*GIVEN_UP)
        & ~((status == DELIVERED) & delivered.isNull())
        & (delivered.isNull() | (delivered >= deadline))
    )
    rows = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        epoch_seconds(deadline).alias("deadline"),
        F.coalesce(overdue, F.lit(False)).alias("overdue"),
        F.timestamp_seconds(epoch_seconds(parse_timestamp("order_purchase_timestamp"))).alias("clock"),
    )
    # Every order moves the clock, but only those that can become overdue need
    # state.  As the filter names the clock, Spark can't apply it to the rows
    # before the clock has seen them.  Without the clock's column, none of the
    # remaining rows counts as too late to be read.
    watched = rows.withWatermark("clock", "0 seconds").where(F.col("clock").isNull() | F.col("overdue")).drop("clock")
    alerts = watched.groupBy("order_id").transformWithState(
        DeadlineWatch(),
        "order_id string, customer_id string, order_status string, deadline long",
        "Append",
        "EventTime",
    )
    return alerts.select(
        "order_id", "customer_id", "order_status", from_epoch_seconds("deadline").alias("prazo_final")
    )


def stream_overdue_orders(
    spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read all orders that are there now, and return every alert so far.

    Alerts go to ``root``, whose checkpoint lets a later call continue: it
    neither loses nor repeats one."""
    with state_on_disk(spark):
        query = (
            overdue_alerts(read_feed_stream(spark, base, "shop_orders", max_files_per_trigger))
            .writeStream.format("parquet")
            .option("path", f"{root}/alerts")
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts")


def overdue_orders_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Orders that had not arrived when their promised day ended."""
    root = root or f"{checkpoint_root(spark)}/streams/overdue_orders-{uuid.uuid4().hex}"
    return stream_overdue_orders(spark, source, root)


# Reference SQL (DuckDB) of all alerts once the orders have been read.
OVERDUE_ORDERS_STREAM_SQL = f"""
WITH o AS (
  SELECT order_id, customer_id, order_status,
         {sql_timestamp('order_estimated_delivery_date')} + INTERVAL 24 HOUR AS prazo_final,
         {sql_timestamp('order_delivered_customer_date')} AS arrived,
         {sql_timestamp('order_purchase_timestamp')} AS bought
  FROM shop_orders
)
SELECT order_id, customer_id, order_status, prazo_final FROM o
WHERE prazo_final <= (SELECT max(bought) FROM o) AND (arrived IS NULL OR arrived >= prazo_final)
  AND order_status NOT IN ('canceled', 'unavailable') AND NOT (order_status = 'delivered' AND arrived IS NULL)
"""
