"""Summary statistics with exact, interpolated quartiles.

``DataFrame.summary`` uses approximate percentiles, and the exact
``percentile`` aggregate merges a map of every distinct value in one final
task.  Here a column is first reduced to (distinct value, count) with a
partial aggregation, that table is sorted by the distributed range sort,
and running counts give each value its span of positions.  All columns
share one sort (pairs of column name and value).  The quartile positions
come from the counts alone, so only the handful of rows holding them are
read back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.operators.staging import stage

DESCRIBE_STATS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
_POSITION_BITS = 33


def value_spans(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL (column, value) pairs, values as doubles, with
    0-based [lo, hi] positions in the sorted multiset of all pairs.

    Pairs sort by column name, then value, so every column's values hold
    one contiguous run of positions; one distributed sort serves them all.
    """
    doubles = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    pairs = doubles.unpivot([], columns, "_k", "_v").where(F.col("_v").isNotNull())
    counts = pairs.groupBy("_k", "_v").agg(F.count(F.lit(1)).alias("_c"))
    staged = stage(
        counts.orderBy("_k", "_v").withColumn("_pos", F.monotonically_increasing_id()), "spans"
    )
    staged = staged.withColumn("_pid", F.shiftright("_pos", _POSITION_BITS))
    per_part = staged.groupBy("_pid").agg(F.sum("_c").alias("_pc"))
    # one row per sort partition: bounded by the partition count
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    spans = staged.join(F.broadcast(offsets), "_pid").select(
        F.col("_k").alias("column"),
        F.col("_v").alias("value"),
        (F.col("_off") + F.sum("_c").over(within) - F.col("_c")).alias("lo"),
        (F.col("_off") + F.sum("_c").over(within) - 1).alias("hi"),
    )
    return spans


def exact_quantiles_of(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    counts: dict[str, int] | None = None,
) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles (position p (n - 1) of the sorted
    values) of several columns; NULLs are ignored.

    ``counts`` gives each column's non-NULL count when the caller already
    has it, which saves a pass.
    """
    if counts is None:
        row = df.agg(*[F.count(F.col(c).cast("double")).alias(c) for c in columns]).first()
        counts = {c: row[c] for c in columns}
    out: dict[str, list[float | None]] = {c: [None for _ in probs] for c in columns}
    present = sorted(c for c in columns if counts[c])
    if not present:
        return out
    # each column's first position in the sort by (column, value)
    start, offset = {}, 0
    for c in present:
        start[c] = offset
        offset += counts[c]
    wanted = set()
    for c in present:
        for p in probs:
            h = p * (counts[c] - 1)
            wanted.update({start[c] + math.floor(h), start[c] + math.ceil(h)})
    cond = None
    for pos in sorted(wanted):
        hit = (F.col("lo") <= pos) & (F.col("hi") >= pos)
        cond = hit if cond is None else cond | hit
    # at most two rows per column and probability
    rows = value_spans(df, present).where(cond).select("value", "lo", "hi").collect()

    def at(pos: int) -> float:
        for r in rows:
            if r["lo"] <= pos <= r["hi"]:
                return float(r["value"])
        raise AssertionError(pos)

    for c in present:
        values = []
        for p in probs:
            h = p * (counts[c] - 1)
            lo, hi = math.floor(h), math.ceil(h)
            a, b = at(start[c] + lo), at(start[c] + hi)
            values.append(a + (b - a) * (h - lo))
        out[c] = values
    return out


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Linearly interpolated quantiles of one column."""
    return exact_quantiles_of(df, [column], probs)[column]


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, 25%, 50%, 75%, max of each column.

    One row per statistic, one double column per input column; each column
    ignores its own NULLs and an undefined statistic is NULL.
    """
    spark = df.sparkSession
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    base = df.agg(*aggs).first()
    quartiles = exact_quantiles_of(
        df, columns, [0.25, 0.5, 0.75], {c: base[f"{c}__count"] for c in columns}
    )
    values: dict[str, dict[str, float | None]] = {}
    for c in columns:
        q = quartiles[c]
        std = base[f"{c}__std"]
        if std is not None and math.isnan(std):
            std = None
        values[c] = {
            "count": float(base[f"{c}__count"]),
            "mean": base[f"{c}__mean"],
            "std": std,
            "min": base[f"{c}__min"],
            "25%": q[0],
            "50%": q[1],
            "75%": q[2],
            "max": base[f"{c}__max"],
        }
    rows = [(s, *[values[c][s] for c in columns]) for s in DESCRIBE_STATS]
    schema = "statistic string, " + ", ".join(f"`{c}` double" for c in columns)
    return spark.createDataFrame(rows, schema)
