"""The bucketed sequence operators equal plain single-partition windows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from transitlens.operators.sequence import number_sessions, with_next, with_previous

BASE = dt.datetime(2026, 3, 1)


def _random_points(seed, n=4000):
    rnd = random.Random(seed)
    rows = []
    keys = [None, "hot"] + [f"k{i}" for i in range(30)]
    for i in range(n):
        key = "hot" if rnd.random() < 0.35 else rnd.choice(keys)
        kind = rnd.random()
        if kind < 0.2:
            # exactly on an hour boundary, or exactly one hour after another whole hour
            t = BASE + dt.timedelta(hours=rnd.randint(0, 200))
        elif kind < 0.3:
            t = BASE + dt.timedelta(hours=rnd.randint(0, 200), seconds=rnd.choice([-1, 1, 3599, 3600, 3601]))
        else:
            t = BASE + dt.timedelta(seconds=rnd.randint(0, 200 * 3600))
        rows.append((key, rnd.choice(["a", "b", None]), t, i))
    return rows


@pytest.mark.parametrize("seed,bucket", [(1, 3600), (2, 600), (3, 86400), (4, 60)])
def test_with_previous_equals_window_lag(spark, seed, bucket):
    df = spark.createDataFrame(_random_points(seed), "k string, s string, ts timestamp_ntz, id int")
    tie = [F.col("id").asc()]
    got = with_previous(df, ["k", "s"], "ts", tie, out="prev", bucket_seconds=bucket)
    want = df.withColumn("prev", F.lag("ts").over(Window.partitionBy("k", "s").orderBy("ts", "id")))
    assert sorted(got.select("id", "prev").collect()) == sorted(want.select("id", "prev").collect())


@pytest.mark.parametrize("seed,bucket", [(5, 3600), (6, 900), (7, 86400), (8, 60)])
def test_number_sessions_equals_window_running_count(spark, seed, bucket):
    rows = _random_points(seed)
    df = spark.createDataFrame(rows, "k string, s string, ts timestamp_ntz, id int")
    points = df.select("k", "ts").distinct()
    got = number_sessions(points, ["k"], "ts", 3600, bucket_seconds=bucket,
                          start_col="start", number_col="n")
    w = Window.partitionBy("k").orderBy("ts")
    flagged = points.withColumn(
        "new", F.when(F.col("ts") - F.lag("ts").over(w) <= F.expr("INTERVAL 1 HOUR"), 0).otherwise(1))
    want = flagged.withColumn("n", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    want = want.withColumn("start", F.min("ts").over(Window.partitionBy("k", "n")))
    cols = ["k", "ts", "n", "start"]
    assert sorted(got.select(*cols).collect(), key=str) == sorted(want.select(*cols).collect(), key=str)


def test_numeric_order_column(spark):
    df = spark.createDataFrame([("r", s) for s in [0, 10, 3600, 3600, 7300, 90000, 90001]], "k string, sec bigint")
    got = with_previous(df, ["k"], "sec", out="prev").orderBy("sec", F.col("prev").asc_nulls_first()).collect()
    assert [r["prev"] for r in got] == [None, 0, 10, 3600, 3600, 7300, 90000]


@pytest.mark.parametrize("seed,bucket", [(4, 3600), (5, 60)])
def test_with_next_equals_a_search_of_all_targets(spark, seed, bucket):
    points, targets = _random_points(seed, 600), _random_points(seed + 10, 300)
    kind = "k string, s string, ts timestamp_ntz, id int"
    got = with_next(spark.createDataFrame(points, kind), spark.createDataFrame(targets, kind), ["k", "s"], "ts", bucket_seconds=bucket)
    times = {}
    for k, s, t, _ in targets:
        times.setdefault((k, s), []).append(t)
    want = [(i, min((x for x in times.get((k, s), []) if x >= t), default=None)) for k, s, t, i in points]
    assert sorted(map(tuple, got.select("id", "next_ts").collect())) == want
