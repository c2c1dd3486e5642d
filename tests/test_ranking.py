"""The distributed exact rank equals a plain whole-table row_number."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderscope.operators.ranking import exact_rank
from orderscope.operators.stats import describe, exact_quantiles


def test_rank_matches_window_with_ties_and_hot_value(spark):
    # a third of the rows share one value, as a hot key would
    df = spark.range(0, 3000).select(
        F.col("id").cast("string").alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("v"),
    ).repartition(7)
    got = exact_rank(df, [F.col("v"), F.col("k")], "r", "n")
    want = df.select("k", F.row_number().over(Window.orderBy("v", "k")).alias("r"))
    g = dict(got.select("k", "r").collect())
    w = dict(want.collect())
    assert g == w
    assert set(got.select("n").distinct().collect()[0]) == {3000}


def test_rank_descending_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", 3), ("b", None), ("c", 5), ("d", 3), ("e", None)], "k string, v int"
    )
    got = dict(exact_rank(df, [F.desc_nulls_last("v"), F.col("k")], "r").select("k", "r").collect())
    assert got == {"c": 1, "a": 2, "d": 3, "b": 4, "e": 5}


def test_rank_independent_of_partitioning(spark):
    df = spark.range(0, 500).select(F.col("id").alias("k"), (F.col("id") * 7919 % 97).alias("v"))
    a = dict(exact_rank(df.repartition(1), [F.col("v"), F.col("k")], "r").select("k", "r").collect())
    b = dict(exact_rank(df.repartition(13), [F.col("v"), F.col("k")], "r").select("k", "r").collect())
    assert a == b and sorted(a.values()) == list(range(1, 501))


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles(df, "x", [0.25, 0.5, 0.75]) == [1.75, 2.5, 4.75]
    d = {r[0]: r[1] for r in describe(df, ["x"]).collect()}
    assert d["count"] == 4 and d["min"] == 1.0 and d["max"] == 10.0 and d["50%"] == 2.5
    one = {r[0]: r[1] for r in describe(spark.createDataFrame([(5.0,)], "x double"), ["x"]).collect()}
    assert one["std"] is None and one["25%"] == 5.0


def test_describe_columns_share_one_sort(spark):
    # columns of different lengths, repeated values, a column of NULLs only,
    # and names that sort in a different order than they are given
    import numpy as np

    rows = [(i % 7 - 3, None if i % 4 == 0 else float(i * i % 11), None) for i in range(203)]
    df = spark.createDataFrame(rows, "zeta int, alpha double, empty double")
    got = {r[0]: r[1:] for r in describe(df, ["zeta", "alpha", "empty"]).collect()}
    for i, name in enumerate(["zeta", "alpha"]):
        xs = np.array([r[i] for r in rows if r[i] is not None], dtype=float)
        want = {
            "count": float(len(xs)),
            "mean": xs.mean(),
            "std": xs.std(ddof=1),
            "min": xs.min(),
            "25%": np.percentile(xs, 25),
            "50%": np.percentile(xs, 50),
            "75%": np.percentile(xs, 75),
            "max": xs.max(),
        }
        for stat, value in want.items():
            assert abs(got[stat][i] - value) < 1e-9, (name, stat)
    assert got["count"][2] == 0.0
    assert all(got[s][2] is None for s in ("mean", "std", "min", "25%", "50%", "75%", "max"))
