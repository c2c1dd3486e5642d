"""Writers for the fact table and report outputs.

Each writer overwrites its output folder and reports how many rows it wrote.
That count is answered from Parquet footers without reading the data.  (``DataFrame.observe`` would count in the
same pass, but it leaves a non-serializable observation manager on the
session that later breaks Spark ML models holding a training summary.)
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderscope.operators.staging import stage

log = logging.getLogger("orderscope")

FACT_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_unique_id", StringType()),
        StructField("customer_state", StringType()),
        StructField("customer_city", StringType()),
        StructField("order_purchase_timestamp", TimestampNTZType()),
        StructField("ano_mes", StringType()),
        StructField("categoria", StringType()),
        StructField("tempo_entrega_dias", LongType()),
        StructField("atraso_dias", LongType()),
        StructField("payment_value", DecimalType(38, 2)),
        StructField("review_score", DoubleType()),
    ]
)

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_counted(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Overwrite ``path`` with ``df`` as Parquet and return the number of rows
    written.  Rows of one ``partition_by`` value are brought together first, so
    that a folder gets few files; large ones are still shared by several tasks."""
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path).count()
    log.info("wrote %d rows to %s", rows, path)
    return rows


def write_fact_parquet(fact: DataFrame, path: str) -> int:
    """The fact table as Parquet, partitioned by purchase month so month
    filters prune whole folders."""
    return write_counted(fact, path, "ano_mes")


def read_fact_parquet(spark: SparkSession, path: str) -> DataFrame:
    cols = [f.name for f in FACT_SCHEMA.fields]
    return spark.read.parquet(path).select(*[F.col(c).cast(FACT_SCHEMA[c].dataType) for c in cols])


def write_fact_csv(fact: DataFrame, path: str) -> int:
    """Header CSV for a dashboard tool: UTF-8, quoted text, no zone on times.

    NULL is written as an empty field and an empty string as ``""``, so the
    two stay apart when the file is read back.  The rows are staged first:
    their number then comes from the staged files' footers, and no CSV has to be
    parsed again.
    """
    rows = stage(fact.select(*[f.name for f in FACT_SCHEMA.fields]), "fact-rows")
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    written = rows.count()
    log.info("wrote %d rows to %s", written, path)
    return written


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact CSV written by :func:`write_fact_csv` with the fact schema."""
    return (
        spark.read.schema(FACT_SCHEMA)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        # an unquoted empty field is NULL, a quoted "" is the empty string
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("enforceSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
