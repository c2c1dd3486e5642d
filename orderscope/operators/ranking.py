"""Exact global ranks and quantile buckets without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
into one task.  Over all customers that is the one step of the reports that
would not scale, so ranks are computed the way a distributed sort does it:

1. ``orderBy`` range-partitions on the full sort key (value and a unique
   tie-breaking key, so one hot value still spreads over many partitions)
   and sorts each partition.
2. ``monotonically_increasing_id`` then encodes (partition, position).  The
   result is staged in the checkpoint folder, so the range bounds, which
   Spark samples, are fixed once.
3. Rows per partition are counted; that table has one row per partition, so
   its size is bounded by the partition count, not by the data.  Running
   offsets over it are broadcast back, and rank = offset + position + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.expressions import col, int_div
from orderscope.operators.staging import stage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def exact_rank(
    df: DataFrame,
    order_by: list[Column],
    rank_col: str = "rank",
    count_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1..n in the order of ``order_by``.

    ``order_by`` must make the order total (end it with a unique key); the
    rank is then a permutation of 1..n.  ``count_col``, if given, receives n.
    """
    staged = stage(
        df.orderBy(*order_by).withColumn("__rk_pos", F.monotonically_increasing_id()),
        "rank",
    )
    pid = F.shiftright(F.col("__rk_pos"), _POSITION_BITS)
    counts = staged.groupBy(pid.alias("__rk_pid")).agg(F.count(F.lit(1)).alias("__rk_cnt"))
    # One row per sort partition: a bounded table, safe in one task.
    before = Window.orderBy("__rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__rk_pid",
        F.coalesce(F.sum("__rk_cnt").over(before), F.lit(0)).alias("__rk_off"),
        F.sum("__rk_cnt").over(Window.partitionBy()).alias("__rk_n"),
    )
    local = F.col("__rk_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    out = staged.withColumn("__rk_pid", pid).join(F.broadcast(offsets), "__rk_pid")
    out = out.withColumn(rank_col, (F.col("__rk_off") + local + 1).cast("bigint"))
    if count_col:
        out = out.withColumn(count_col, F.col("__rk_n").cast("bigint"))
    return out.drop("__rk_pid", "__rk_pos", "__rk_off", "__rk_n")


def ntile_bucket(r: "Column | str", n: "Column | str", k: int = 5) -> Column:
    """Bucket of rank r among n in ``k`` near-equal buckets, larger ones first.

    Equal to SQL ``NTILE(k)`` over the same order: with q = n div k and
    m = n mod k, the first m buckets hold q + 1 rows and the rest q.
    """
    r, n = col(r).cast("bigint"), col(n).cast("bigint")
    q = int_div(n, F.lit(k))
    m = F.pmod(n, F.lit(k))
    head = m * (q + 1)
    return (
        F.when(r <= head, int_div(r - 1, q + 1) + 1)
        .otherwise(m + int_div(r - 1 - head, q) + 1)
        .cast("int")
    )


def qcut_bucket(r: "Column | str", n: "Column | str", k: int = 5) -> Column:
    """Bucket of rank r among n with interpolated edges closed on the right.

    The edges are 1 + (n - 1) * i / k for i = 0..k, the first bin includes
    its lower edge, so the bucket is max(1, ceil(k (r - 1) / (n - 1))),
    written as an exact integer division.  n = 1 gives bucket 1.
    """
    r, n = col(r).cast("bigint"), col(n).cast("bigint")
    inner = F.greatest(F.lit(1).cast("bigint"), int_div(k * (r - 1) + n - 2, n - 1))
    return F.when(n == 1, F.lit(1)).otherwise(inner).cast("int")
