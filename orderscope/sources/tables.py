"""Declared schemas of the seven raw feeds and their loaders.

Every table is read with a declared schema and its columns are bound by
name, never by position.  A missing declared column fails the load instead
of silently reading NULLs.  Timestamps stay raw text here: parsing happens in
:mod:`orderscope.functions.expressions`, so bad text can be profiled and
quarantined rather than lost at read time.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from orderscope.operators.concurrent import run_together


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", S),
        ("order_approved_at", S),
        ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "shop_customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", D),
        ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_length", L),
        ("product_description_length", L),
        ("product_photos_qty", L),
        ("product_weight_g", L),
        ("product_length_cm", L),
        ("product_height_cm", L),
        ("product_width_cm", L),
    ),
    "category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
}

# Timestamp columns that arrive as text, per table.
TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Tokens that a CSV export uses for "no value"; they become NULL on load.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

class MissingColumnError(ValueError):
    """A declared column is absent from the stored table."""


@dataclass
class Tables:
    """The seven raw feeds as DataFrames, plus derived frames built once.

    ``derived`` memoises plans such as the order fact table, so one job that
    runs several reports builds each shared plan once; Spark then reuses the
    identical exchanges inside each query.
    """

    spark: SparkSession
    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    products: DataFrame
    translation: DataFrame
    source: str | None = None
    derived: dict = field(default_factory=dict)
    _guard: threading.Lock = field(default_factory=threading.Lock, repr=False, compare=False)
    _building: dict = field(default_factory=dict, repr=False, compare=False)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "shop_orders": self.orders,
            "shop_customers": self.customers,
            "order_items": self.items,
            "order_payments": self.payments,
            "order_reviews": self.reviews,
            "products": self.products,
            "category_translation": self.translation,
        }

    def memo(self, key: str, build):
        # one lock per key: reports running in parallel threads build each
        # shared plan (some stage data while building) once; plans depend on
        # each other without cycles, so these locks cannot deadlock
        with self._guard:
            lock = self._building.setdefault(key, threading.Lock())
        with lock:
            if key not in self.derived:
                self.derived[key] = build()
            return self.derived[key]


def _bind(df: DataFrame, schema: StructType, table: str, cast: bool) -> DataFrame:
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table}: declared columns missing: {missing}")
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(present[f.name.lower()])
        if cast:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table stored as Parquet with its declared schema.

    The file schema is only inspected (one footer) to fail on a missing
    column; the scan itself uses the declared schema, so projections and
    filters are pushed into the Parquet reader.
    """
    schema = SCHEMAS[table]
    stored = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in stored]
    if missing:
        raise MissingColumnError(f"{table}: declared columns missing: {missing}")
    return spark.read.schema(schema).parquet(path)


def read_csv_table(
    spark: SparkSession,
    path: str,
    table: str,
    multiline: bool = True,
    null_tokens: tuple[str, ...] = CSV_NULL_TOKENS,
) -> DataFrame:
    """Read one header CSV (UTF-8, optional byte-order mark) by column name.

    Every field is read as text, matched to the declared columns by header
    name (extra columns are ignored), null tokens become NULL and then each
    value is cast with ``try_cast`` so a bad number is NULL, not an error.
    Timestamp text is kept as text.

    Any text may hold quoted line breaks, so a file is read by one task and a
    large feed should be a folder of many files.  With ``multiline=False`` tasks
    share a file; a row that a line break has cut then stops the job, as it
    would otherwise shift values into other columns.
    """
    schema = SCHEMAS[table]
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE" if multiline else "FAILFAST")
        .option("columnPruning", multiline)  # a pruned row is not checked for its length
        .option("encoding", "UTF-8")
        .option("nullValue", "\u0000")  # keep empty text distinguishable from NULL
        .option("emptyValue", "")
        .csv(path)
    )
    raw = raw.toDF(*[c.lstrip("﻿") for c in raw.columns])
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table}: declared columns missing: {missing}")
    tokens = list(null_tokens)
    cols = []
    for f in schema.fields:
        c = F.col(present[f.name.lower()])
        if f.dataType == StringType() and f.name in TIMESTAMP_COLUMNS.get(table, ()):
            # timestamp text stays raw so bad values can be profiled
            v = c
        else:
            v = F.when(~c.isin(tokens), c)
        cols.append(v.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def load_tables(
    spark: SparkSession,
    base: str,
    fmt: str = "parquet",
    names: dict[str, str] | None = None,
    null_tokens: tuple[str, ...] = CSV_NULL_TOKENS,
    single_line: tuple[str, ...] = (),
) -> Tables:
    """Load the seven feeds from ``base``.

    ``names`` maps a logical table name to its stored name, for sources whose
    files are named differently (for example the original CSV export).
    Parquet tables are ``{base}/{name}.parquet``; CSV tables ``{base}/{name}.csv``.
    ``single_line`` lists the CSV tables known to hold no line breaks within a
    row, whose files tasks can share.
    """
    names = names or {}

    def load(table: str) -> DataFrame:
        path = f"{base.rstrip('/')}/{names.get(table, table)}.{fmt}"
        if fmt == "parquet":
            return read_parquet_table(spark, path, table)
        if fmt == "csv":
            return read_csv_table(spark, path, table, table not in single_line, null_tokens)
        raise ValueError(f"unsupported format {fmt!r}")

    loaded = run_together([lambda table=table: load(table) for table in SCHEMAS])
    frames = dict(zip(SCHEMAS, loaded))
    return Tables(
        spark=spark,
        orders=frames["shop_orders"],
        customers=frames["shop_customers"],
        items=frames["order_items"],
        payments=frames["order_payments"],
        reviews=frames["order_reviews"],
        products=frames["products"],
        translation=frames["category_translation"],
        source=base,
    )


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """Build :class:`Tables` from DataFrames keyed by table name, binding by name."""
    bound = {t: _bind(frames[t], SCHEMAS[t], t, cast=True) for t in SCHEMAS}
    return Tables(
        spark=spark,
        orders=bound["shop_orders"],
        customers=bound["shop_customers"],
        items=bound["order_items"],
        payments=bound["order_payments"],
        reviews=bound["order_reviews"],
        products=bound["products"],
        translation=bound["category_translation"],
    )


def as_tables(spark: SparkSession, source: "Tables | str") -> Tables:
    """Accept either loaded :class:`Tables` or a folder of Parquet tables."""
    if isinstance(source, Tables):
        return source
    return load_tables(spark, source)
