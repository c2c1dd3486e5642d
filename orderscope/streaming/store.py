"""Incremental maintenance of per-order results as raw rows arrive.

Rows of the raw feeds arrive in batches (micro-batches of a stream, or
batches handed to an upsert job), in any order: a payment before its order,
a review months late, a customer row after the order.  No watermark could
drop such a row without changing the result, so the work is split in two:

* ``merge`` appends a batch's rows under ``landing/<table>/batch=<id>`` and
  marks the batch as merged.  It reads and writes nothing but the batch.
* ``fold`` brings the stored result up to the last merged batch.  It finds the
  orders that the new batches touch (by order_id, or through customer_id,
  product_id and category code), rebuilds just those with the same plan
  functions as the batch reports, and appends their new rows under
  ``snapshot/batch=<id>``.  An order without a result any more gets an empty
  row.  Readers take each order's newest row.  After every few folds the whole
  result is also written under ``base/batch=<id>``; from then on, readers need
  that base and later rows alone.

One fold serves all batches since the last one, so a stream of small batches
scans the landed rows once per fold, not once per batch.

A merged batch is skipped, and an interrupted merge or fold is simply done
again, so reruns and restarts neither lose nor double-count rows.  Keyed
tables (orders, customers, products, category translation) keep the latest
landed version of each key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderscope.operators.concurrent import run_together
from orderscope.operators.staging import stage
from orderscope.sources.tables import SCHEMAS, Tables

KEYS = {
    "shop_orders": "order_id",
    "shop_customers": "customer_id",
    "products": "product_id",
    "category_translation": "product_category_name",
}

# Feeds whose rows belong to one order.
ORDER_FEEDS = ("shop_orders", "order_items", "order_payments", "order_reviews")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder was ever written.  Reading it may still fail, for
    example if one of its files is lost, and then must."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """The row of the highest batch for each key.

    Each column is an aggregate of its own, so Spark neither reads nor shuffles
    those that a result does not use."""
    values = [c for c in rows.columns if c not in (key, "batch")]
    return rows.groupBy(key).agg(*[F.max_by(c, "batch").alias(c) for c in values])


class OrderSnapshotStore:
    """A per-order result table kept current batch by batch.

    ``build`` turns raw :class:`Tables` into rows keyed by ``order_id``; it
    must give each order's row from that order's raw rows and the lookup
    tables alone, which holds for the fact table and its per-order parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        build: Callable[[Tables], DataFrame],
        tables: tuple[str, ...] = tuple(SCHEMAS),
        folds_per_base: int = 8,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.build = build
        self.tables = tables
        self.folds_per_base = folds_per_base

    # -- what was done ----------------------------------------------------
    def _mark(self, step: str, batch: int) -> None:
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{step}/batch={batch}")

    def _marks(self, step: str) -> list[int]:
        """The batches that went through ``step``, in order.

        A mark is begun after its rows are complete, so its name is enough."""
        path = f"{self.root}/{step}"
        if not _exists(self.spark, path):
            return []
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        found = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)
        names = [status.getPath().getName() for status in found]
        return sorted(int(name.removeprefix("batch=")) for name in names if name.startswith("batch="))

    # -- merging ----------------------------------------------------------
    def merge(self, batch: int, frames: dict[str, DataFrame]) -> bool:
        """Append one batch of raw rows; returns False if it was merged before."""
        merged = self._marks("merged")
        if batch in merged:
            return False
        if merged and batch < merged[-1]:
            raise ValueError(f"batch {batch} is older than the last merged batch {merged[-1]}")

        def land(table: str, df: DataFrame) -> Callable[[], None]:
            rows = df.select(*SCHEMAS[table].names)
            return lambda: rows.write.mode("overwrite").parquet(f"{self.root}/landing/{table}/batch={batch}")

        # each table has its own landing folder, so the writes are independent
        run_together([land(t, df) for t, df in frames.items() if t in self.tables])
        self._mark("merged", batch)
        return True

    def _landed(self, table: str, upto: int) -> DataFrame:
        schema = StructType(SCHEMAS[table].fields + [StructField("batch", LongType())])
        path = f"{self.root}/landing/{table}"
        if table not in self.tables or not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).where(F.col("batch") <= upto)

    # -- the stored result ------------------------------------------------
    def fold(self) -> None:
        """Bring the stored result up to the last merged batch."""
        merged, folds = self._marks("merged"), self._marks("folded")
        if not merged or merged[-1] in folds:
            return
        upto, folded = merged[-1], folds[-1] if folds else None
        landed = {t: self._landed(t, upto) for t in SCHEMAS}
        if folded is None:
            rows = self._build(landed).withColumn("_present", F.lit(True))
        else:
            # parts of the same tables, whose files are thus listed once
            old = {t: df.where(F.col("batch") <= folded) for t, df in landed.items()}
            new = {t: landed[t].where(F.col("batch") > folded) for t in self.tables}
            # written, so that Spark knows its size and sends a short list to
            # the scans instead of shuffling the landed rows; the semi-joins skip
            # null ids anyway, and with that filter every join shares one scan
            ids = stage(self._affected(old, new), "affected-orders").where(F.col("order_id").isNotNull())
            for t in ORDER_FEEDS:
                landed[t] = landed[t].join(ids, "order_id", "left_semi")
            landed["shop_customers"] = landed["shop_customers"].join(
                landed["shop_orders"].select("customer_id"), "customer_id", "left_semi"
            )
            rows = ids.join(self._build(landed).withColumn("_present", F.lit(True)), "order_id", "left")
        rows.write.mode("overwrite").parquet(f"{self.root}/snapshot/batch={upto}")
        self._mark("folded", upto)
        based = self._marks("based")
        if sum(not based or fold > based[-1] for fold in [*folds, upto]) >= self.folds_per_base:
            self.current().write.mode("overwrite").parquet(f"{self.root}/base/batch={upto}")
            self._mark("based", upto)

    def current(self) -> DataFrame | None:
        """The stored result as of the last fold; None before the first.

        The last base, or else the first fold, holds a row for each order of its
        time.  Only the ids of newer rows are needed to drop those replaced since, so
        a large base is not shuffled for a few new rows."""
        folds, based = self._marks("folded"), self._marks("based")
        if not folds:
            return None
        if based:
            whole, later = f"{self.root}/base/batch={based[-1]}", [fold for fold in folds if fold > based[-1]]
        else:
            whole, later = f"{self.root}/snapshot/batch={folds[0]}", folds[1:]
        rows = self.spark.read.parquet(whole).drop("_present")
        if not later:
            return rows
        paths = [f"{self.root}/snapshot/batch={fold}" for fold in later]
        newer = self.spark.read.option("basePath", f"{self.root}/snapshot").parquet(*paths)
        kept = rows.join(newer.select("order_id"), "order_id", "left_anti")
        # within one fold each order has one row
        newest = newer.drop("batch") if len(later) == 1 else _latest(newer, "order_id")
        return kept.unionByName(newest.where("_present").drop("_present"))

    def _build(self, landed: dict[str, DataFrame]) -> DataFrame:
        frames = {t: _latest(df, KEYS[t]) if t in KEYS else df.drop("batch") for t, df in landed.items()}
        return self.build(
            Tables(
                spark=self.spark,
                orders=frames["shop_orders"],
                customers=frames["shop_customers"],
                items=frames["order_items"],
                payments=frames["order_payments"],
                reviews=frames["order_reviews"],
                products=frames["products"],
                translation=frames["category_translation"],
            )
        )

    def _affected(self, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
        """Ids of the orders whose result the new rows can change.

        New rows of an order name it themselves.  Lookup rows reach their orders
        through the keys in the rows folded before, in every version: a superset
        of the affected orders, for which each old table is scanned once at most.
        """
        # the old keys are scanned only when there are new lookup rows
        new = {t: df for t, df in new.items() if t in ORDER_FEEDS or not df.isEmpty()}
        ids = [new[t].select("order_id") for t in ORDER_FEEDS if t in new]

        def reached(rows: str, key: str, keys: DataFrame) -> DataFrame:
            return old[rows].join(keys.select(key), key, "left_semi")

        if "shop_customers" in new:
            ids.append(reached("shop_orders", "customer_id", new["shop_customers"]).select("order_id"))
        changed = [new["products"].select("product_id")] if "products" in new else []
        if "category_translation" in new:
            relabelled = reached("products", "product_category_name", new["category_translation"])
            changed.append(relabelled.select("product_id"))
        if changed:
            products = reduce(DataFrame.unionByName, changed)
            ids.append(reached("order_items", "product_id", products).select("order_id"))
        return reduce(DataFrame.unionByName, ids).distinct()


def upsert_order_fact(spark: SparkSession, root: str, batches) -> DataFrame:
    """Merge raw-row batches into the stored fact table, in order.

    ``batches`` yields (batch_id, {table name: DataFrame}); a batch merged
    before is skipped, so rerunning the whole sequence after a stop resumes
    where it stopped.  Returns the stored fact table.
    """
    from orderscope.plans.orders import build_order_fact
    from orderscope.sources.sinks import FACT_SCHEMA

    store = OrderSnapshotStore(spark, root, build_order_fact)
    for batch_id, frames in batches:
        store.merge(batch_id, frames)
    store.fold()
    current = store.current()
    return current if current is not None else spark.createDataFrame([], FACT_SCHEMA)
