"""Headways: minutes between consecutive vehicle visits at a stop.

A service at a stop is (mode, route, stop_id, destination). Visits are ordered
by predicted arrival, ties by collected_at, run_number and vehicle_id (NULLs
last). The predecessor is found before any filter, so a visit whose own gap is
implausible still serves as the next visit's predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.numeric import mean_tenths, percent_tenths, round1
from transitlens.functions.time import minutes_between
from transitlens.operators.sequence import with_previous

SERVICE_KEYS = ["mode", "route", "stop_id", "destination"]

# Plausible headway range in minutes, inclusive.
MIN_HEADWAY_MINUTES = 1
MAX_HEADWAY_MINUTES = 120

# Even a busy service makes few visits to one stop in a day; by the hour, every other visit would need its own summary.
GAP_BUCKET_SECONDS = 86400

HEADWAY_COLUMNS = [
    "mode", "route", "stop_id", "stop_name", "destination", "predicted_arrival", "collected_at",
    "collected_date", "hour_of_day", "day_of_week", "day_name", "headway_minutes",
]

STATS_KEYS = ["mode", "route", "stop_id", "stop_name", "destination", "hour_of_day",
              "day_of_week", "day_name", "collected_date"]

STATS_COLUMNS = [*STATS_KEYS, "observation_count", "avg_headway_minutes", "p90_headway_minutes",
                 "max_headway_minutes"]


def _tie_order():
    return [F.col("collected_at").asc_nulls_last(), F.col("run_number").asc_nulls_last(),
            F.col("vehicle_id").asc_nulls_last()]


def with_gaps(history: DataFrame) -> DataFrame:
    """Visit rows with ``prev_predicted_arrival`` and ``gap_minutes`` (minute boundaries)."""
    d = with_previous(history, SERVICE_KEYS, "predicted_arrival", _tie_order(),
                      out="prev_predicted_arrival", bucket_seconds=GAP_BUCKET_SECONDS)
    return d.withColumn("gap_minutes", minutes_between("prev_predicted_arrival", "predicted_arrival"))


def arrival_gaps(history: DataFrame) -> DataFrame:
    """Every visit with its predecessor's predicted arrival and the gap, unfiltered."""
    return with_gaps(history).select(*SERVICE_KEYS, "predicted_arrival", "collected_at",
                                     "prev_predicted_arrival", "gap_minutes")


def headways(history: DataFrame, lo: int = MIN_HEADWAY_MINUTES, hi: int = MAX_HEADWAY_MINUTES) -> DataFrame:
    """Visits whose gap to the predecessor is within ``[lo, hi]`` minutes, with later-visit values."""
    return (with_gaps(history)
            .filter(F.col("gap_minutes").between(lo, hi))
            .select("mode", "route", "stop_id", "stop_name", "destination", "predicted_arrival",
                    "collected_at", F.to_date("collected_at").alias("collected_date"),
                    "hour_of_day", "day_of_week", "day_name",
                    F.col("gap_minutes").alias("headway_minutes")))


def service_gaps(history: DataFrame, longer_than: int = MAX_HEADWAY_MINUTES) -> DataFrame:
    """Gaps between consecutive visits longer than ``longer_than`` minutes (outages, night breaks)."""
    return (with_gaps(history)
            .filter(F.col("gap_minutes") > longer_than)
            .select(*SERVICE_KEYS, F.col("prev_predicted_arrival").alias("gap_start"),
                    F.col("predicted_arrival").alias("gap_end"), "gap_minutes"))


def _dealt_out(hw: DataFrame, *keys: str) -> DataFrame:
    """Headways partitioned by ``keys``.

    Percentiles sort their rows by group. In even shares that stays in memory,
    while a compact file can unfold to more rows than one task can sort.
    """
    return hw.select(*keys, "headway_minutes").repartition(*keys)


def headway_stats(hw: DataFrame) -> DataFrame:
    """Count, mean, exact p90 (both to one decimal) and max per stop, hour, weekday and date.

    The p90 is the exact linearly interpolated percentile. Headways are whole
    minutes bounded by the plausible range, so each group's percentile state
    holds at most that many distinct values.
    """
    return _dealt_out(hw, *STATS_KEYS).groupBy(*STATS_KEYS).agg(
        F.count(F.lit(1)).alias("observation_count"),
        mean_tenths(F.sum("headway_minutes"), F.count(F.lit(1))).alias("avg_headway_minutes"),
        round1(F.percentile("headway_minutes", 0.9)).alias("p90_headway_minutes"),
        F.max("headway_minutes").alias("max_headway_minutes"))


def headway_percentiles(hw: DataFrame) -> DataFrame:
    """Exact p50, p90 and p95 per stop, route, destination, hour and weekday over all dates."""
    keys = [*SERVICE_KEYS, "hour_of_day", "day_of_week"]
    return _dealt_out(hw, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.percentile("headway_minutes", 0.5).alias("p50_headway_minutes"),
        F.percentile("headway_minutes", 0.9).alias("p90_headway_minutes"),
        F.percentile("headway_minutes", 0.95).alias("p95_headway_minutes"))


def approx_headway_percentiles(hw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 per stop, route, destination and hour, in one pass.

    Uses Spark's mergeable quantile sketch; with ``accuracy`` 10000 the rank
    error is at most n / 10000, well inside one percent of the group size.
    """
    q = F.percentile_approx("headway_minutes", [0.5, 0.9, 0.99], accuracy)
    return (_dealt_out(hw, *SERVICE_KEYS, "hour_of_day").groupBy(*SERVICE_KEYS, "hour_of_day")
              .agg(F.count(F.lit(1)).alias("observation_count"), q.alias("_q"))
              .select(*SERVICE_KEYS, "hour_of_day", "observation_count",
                      F.col("_q")[0].cast("long").alias("p50_headway_minutes"),
                      F.col("_q")[1].cast("long").alias("p90_headway_minutes"),
                      F.col("_q")[2].cast("long").alias("p99_headway_minutes")))


def bus_bunching(hw: DataFrame, bunched_max: int = 2) -> DataFrame:
    """Share of headways of at most ``bunched_max`` minutes per stop, route, destination and hour."""
    return (hw.groupBy(*SERVICE_KEYS, "hour_of_day")
              .agg(F.count(F.lit(1)).alias("observation_count"),
                   F.count_if(F.col("headway_minutes") <= bunched_max).alias("bunched_count"))
              .withColumn("pct_bunched", percent_tenths("bunched_count", "observation_count")))


def headway_regularity(hw: DataFrame, min_count: int = 2) -> DataFrame:
    """Mean, population standard deviation and coefficient of variation of headways."""
    return (hw.groupBy(*SERVICE_KEYS, "hour_of_day", "day_of_week")
              .agg(F.count(F.lit(1)).alias("observation_count"),
                   F.avg(F.col("headway_minutes").cast("double")).alias("mean_headway_minutes"),
                   F.stddev_pop(F.col("headway_minutes").cast("double")).alias("stddev_headway_minutes"))
              .filter(F.col("observation_count") >= min_count)
              .withColumn("cv", F.col("stddev_headway_minutes") / F.col("mean_headway_minutes")))


def expected_wait(hw: DataFrame) -> DataFrame:
    """Average wait of a rider arriving at random, sum(h^2) / (2 sum(h)), against half the mean."""
    h = F.col("headway_minutes").cast("long")
    return (hw.groupBy(*SERVICE_KEYS, "hour_of_day")
              .agg(F.count(F.lit(1)).alias("observation_count"),
                   F.sum(h * h).alias("_sq"), F.sum(h).alias("_sum"))
              .select(*SERVICE_KEYS, "hour_of_day", "observation_count",
                      (F.col("_sq") / (F.col("_sum") * 2)).alias("expected_wait_minutes"),
                      (F.col("_sum") / F.col("observation_count") / 2).alias("half_headway_minutes"))
              .withColumn("excess_wait_minutes",
                          F.col("expected_wait_minutes") - F.col("half_headway_minutes")))


def route_headway_rollup(hw: DataFrame) -> DataFrame:
    """Route-level headway profile per hour and weekday, a true percentile over all gaps.

    Equal headways are counted first: a busy route has many gaps, but few lengths of them.
    """
    keys = ["mode", "route", "hour_of_day", "day_of_week"]
    counted = hw.groupBy(*keys, "headway_minutes").agg(F.count(F.lit(1)).alias("_gaps"))
    minutes = F.sum(F.col("headway_minutes") * F.col("_gaps")).cast("double")
    return counted.groupBy(*keys).agg(
        F.sum("_gaps").alias("observation_count"),
        (minutes / F.sum("_gaps")).alias("avg_headway_minutes"),
        F.percentile("headway_minutes", 0.9, F.col("_gaps")).alias("p90_headway_minutes"),
        F.max("headway_minutes").alias("max_headway_minutes"))


def worst_waits(hw: DataFrame, top: int = 10, min_count: int = 20) -> DataFrame:
    """The ``top`` stop-hours per mode with the longest exact p90 headway.

    Candidates are (mode, route, stop_id, destination, hour) groups with at
    least ``min_count`` headways and no NULL route, stop or destination.
    """
    cand = (hw.filter(F.col("route").isNotNull() & F.col("stop_id").isNotNull()
                      & F.col("destination").isNotNull())
              .groupBy(*SERVICE_KEYS, "hour_of_day")
              .agg(F.count(F.lit(1)).alias("observation_count"),
                   F.avg(F.col("headway_minutes").cast("double")).alias("avg_headway_minutes"),
                   F.percentile("headway_minutes", 0.9).alias("p90_headway_minutes"))
              .filter(F.col("observation_count") >= min_count))
    w = Window.partitionBy("mode").orderBy(
        F.col("p90_headway_minutes").desc(), F.col("avg_headway_minutes").desc(),
        "route", "stop_id", "destination", "hour_of_day")
    return (cand.withColumn("rank", F.row_number().over(w).cast("long"))
                .filter(F.col("rank") <= top)
                .select("mode", "rank", "route", "stop_id", "destination", "hour_of_day",
                        "observation_count", "avg_headway_minutes", "p90_headway_minutes"))
