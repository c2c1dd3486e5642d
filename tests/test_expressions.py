"""Scalar expressions on edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderscope.functions import expressions as X
from orderscope.operators.ranking import ntile_bucket, qcut_bucket


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("v")).collect()]


def test_parse_timestamp(spark):
    vals = ["junk", "2020-02-30 00:00:00", "2020-01-02", " 2020-01-02 10:11:12 ", "", "n/a",
            "0000-00-00 00:00:00", "31/12/2017 08:00", "2017-01-05T10:00:00", None]
    got = one(spark, X.parse_timestamp("s"), [(v,) for v in vals], "s string")
    assert got == [None, None, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 2, 10, 11, 12),
                   None, None, None, None, None, None]


def test_whole_days_floor(spark):
    base = dt.datetime(2021, 1, 10, 12, 0, 0)
    later = [base - dt.timedelta(microseconds=1), base - dt.timedelta(hours=12),
             base + dt.timedelta(hours=24) - dt.timedelta(microseconds=1)]
    df = spark.createDataFrame([(l, base) for l in later], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(X.whole_days("a", "b")).collect()] == [-1, -1, 0]


def test_whole_days_ignores_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [("2017-10-15 00:00:00", "2017-10-16 00:30:00")], "a string, b string"
        ).select(X.parse_timestamp("a").alias("a"), X.parse_timestamp("b").alias("b"))
        r = df.select(X.whole_days("b", "a"), X.seconds_between("b", "a"), X.year_month("a")).first()
        assert r[0] == 1 and float(r[1]) == 88200.0 and r[2] == "2017-10"
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_humanize_and_translate(spark):
    vals = ["wall_art_2", "3d_tv", "e-book", "a__b", "kid's_toy", None, "toys", "audio"]
    got = one(spark, X.humanize_label("s"), [(v,) for v in vals], "s string")
    assert got[:6] == ["Wall Art 2", "3D Tv", "E-Book", "A  B", "Kid'S Toy", None]
    got = one(spark, X.translate_label("s"), [(v,) for v in vals], "s string")
    assert got[6:] == ["Brinquedos", "Áudio"]
    assert one(spark, X.translate_label("s", {"3d_tv": "Televisão"}), [("3d_tv",)], "s string") == ["Televisão"]


def test_format_millions(spark):
    got = one(spark, X.format_millions("v"), [(1420000.0,), (125000.0,), (15400000.0,)], "v double")
    assert got == ["R$ 1,42 mi", "R$ 0,12 mi", "R$ 15,40 mi"]


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame(
        [(1, "Zeta"), (1, "Áudio"), (2, None), (2, None), (2, "b"), (3, None)], "k int, v string"
    )
    got = dict(df.groupBy("k").agg(F.mode("v", True)).collect())
    assert got == {1: "Zeta", 2: "b", 3: None}


def test_segment_grid(spark):
    data = [(r, m) for r in range(1, 6) for m in range(1, 6)]
    got = dict(zip(data, one(spark, X.rfm_segment("r", "m"), data, "r int, m int")))
    for (r, m), seg in got.items():
        if r >= 4 and m >= 4:
            assert seg == "Campeões"
        elif m >= 4:
            assert seg == "Alto valor"
        elif r >= 4:
            assert seg == "Clientes recentes"
        elif r <= 2 and m == 3:
            assert seg == "Em risco"
        elif r <= 2:
            assert seg == "Hibernando"
        else:
            assert seg == "Intermediários"


def _buckets(spark, fn, n):
    df = spark.createDataFrame([(r, n) for r in range(1, n + 1)], "r long, n long")
    return [x[0] for x in df.select(fn("r", "n")).collect()]


def test_bucket_rules(spark):
    assert _buckets(spark, ntile_bucket, 3) == [1, 2, 3]
    assert _buckets(spark, qcut_bucket, 3) == [1, 3, 5]
    assert _buckets(spark, ntile_bucket, 8) == [1, 1, 2, 2, 3, 3, 4, 5]
    assert _buckets(spark, qcut_bucket, 8) == [1, 1, 2, 3, 3, 4, 5, 5]
    assert _buckets(spark, ntile_bucket, 7) == [1, 1, 2, 2, 3, 4, 5]
    assert _buckets(spark, qcut_bucket, 7) == [1, 1, 2, 3, 4, 5, 5]
    assert _buckets(spark, qcut_bucket, 1) == [1]


def test_ntile_bucket_equals_sql_ntile(spark):
    for n in (1, 2, 4, 5, 6, 11, 23, 100):
        sql = spark.range(1, n + 1).selectExpr("ntile(5) OVER (ORDER BY id) AS b").collect()
        assert _buckets(spark, ntile_bucket, n) == [r[0] for r in sql]


def test_qcut_bucket_equals_interpolated_edges(spark):
    import pandas as pd

    for n in (2, 3, 4, 7, 8, 10, 13, 50, 101):
        ranks = pd.Series(range(1, n + 1))
        want = pd.qcut(ranks, 5, labels=[1, 2, 3, 4, 5]).astype(int).tolist()
        assert _buckets(spark, qcut_bucket, n) == want, n


def test_fold_town(spark):
    vals = ["  São  Paulo ", "SAO PAULO", "são paulo", "Niterói"]
    got = one(spark, X.fold_town("s"), [(v,) for v in vals], "s string")
    assert got == ["sao paulo", "sao paulo", "sao paulo", "niteroi"]
