"""On-time observations and rates.

"On time" means the feed did not flag the vehicle as delayed. Each mode has its
own deduplication rule: a train run counts once per stop and arrival date, a
bus once per stop and exact predicted arrival (so a bus whose predicted minute
moves counts again). The latest collected row wins; picking it is a ``max``
over an ordering struct, which sorts rows by key. Rows are dealt out by the whole
key first, so each task sorts an even share, however many rows a file holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.numeric import percent_tenths
from transitlens.functions.time import time_dimensions

TIME_COLUMNS = ["hour_of_day", "day_of_week", "day_name"]
OBS_VALUE_COLUMNS = ["route", "is_delayed", "hour_of_day", "day_of_week", "day_name"]
RATE_KEYS = ["mode", "route", "hour_of_day", "day_of_week", "day_name"]
MERGE_KEYS = ["mode", "route", "hour_of_day", "day_of_week"]

RATE_COLUMNS = ["mode", "route", "hour_of_day", "day_of_week", "day_name", "observation_count",
                "on_time_count", "pct_on_time", "pct_delayed", "max_collected_at"]


def _observed(row: Column, time: Column) -> list[Column]:
    """The values of an observation; its time columns follow from ``time``, so rows are moved and sorted without them."""
    times = time_dimensions(time)
    return [(times[c] if c in TIME_COLUMNS else row[c]).alias(c) for c in OBS_VALUE_COLUMNS]


def train_observations(stg_train: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One observation per (run_number, stop_id, arrival date): the latest collected staged row."""
    keys = ["run_number", "stop_id", "arrival_date", *(extra_keys or [])]
    values = ["collected_at", "predicted_arrival", "prediction_made_at", "route", "is_delayed"]
    best = F.max(F.struct(*values))
    b = _observed(F.col("_b"), F.col("_b.predicted_arrival"))
    return (stg_train.withColumn("arrival_date", F.to_date("predicted_arrival"))
            .select(*keys, *values).repartition(*keys).groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, F.col("_b.predicted_arrival").alias("predicted_arrival"),
                    *b, F.col("_b.collected_at").alias("collected_at")))


def bus_observations(stg_bus: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One observation per (vehicle_id, stop_id, predicted_arrival): the latest collected staged row."""
    keys = ["vehicle_id", "stop_id", "predicted_arrival", *(extra_keys or [])]
    values = ["collected_at", "prediction_made_at", "route", "is_delayed"]
    best = F.max(F.struct(*values))
    b = _observed(F.col("_b"), F.col("_b.prediction_made_at"))
    return (stg_bus.select(*keys, *values).repartition(*keys).groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, *b, F.col("_b.collected_at").alias("collected_at")))


def observations(stg_train: DataFrame, stg_bus: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Both modes' observations in one shape: mode, vehicle, stop_id, service_date and values."""
    cols = ["mode", "vehicle", "stop_id", "service_date", *OBS_VALUE_COLUMNS, "collected_at"]
    extra = list(extra_keys or [])
    t = train_observations(stg_train, extra).select(
        F.lit("train").alias("mode"), F.col("run_number").alias("vehicle"), "stop_id",
        F.col("arrival_date").alias("service_date"), *OBS_VALUE_COLUMNS, "collected_at", *extra)
    b = bus_observations(stg_bus, extra).select(
        F.lit("bus").alias("mode"), F.col("vehicle_id").alias("vehicle"), "stop_id",
        F.to_date("predicted_arrival").alias("service_date"), *OBS_VALUE_COLUMNS, "collected_at", *extra)
    return t.unionByName(b).select(*cols, *extra)


def on_time_counts(obs: DataFrame) -> DataFrame:
    """The additive part of the rates: counts and the latest collection time per group."""
    return obs.groupBy(*RATE_KEYS).agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.count_if(F.col("is_delayed") == F.lit(False)).alias("on_time_count"),
        F.count_if(F.col("is_delayed")).alias("delayed_count"),
        F.max("collected_at").alias("max_collected_at"))


def on_time_rates(obs: DataFrame) -> DataFrame:
    """Full build of on-time rates per mode, route, hour and weekday.

    A NULL delay flag counts as neither on time nor delayed, so the two
    percentages may sum below 100.
    """
    return (on_time_counts(obs)
            .withColumns({"pct_on_time": percent_tenths("on_time_count", "observation_count"),
                          "pct_delayed": percent_tenths("delayed_count", "observation_count")})
            .select(*RATE_COLUMNS))


def with_incremental_percentages(counts: DataFrame) -> DataFrame:
    """Percentages of merged counts: everything not on time counts as delayed."""
    return (counts.withColumns({
                "pct_on_time": percent_tenths("on_time_count", "observation_count"),
                "pct_delayed": percent_tenths(F.col("observation_count") - F.col("on_time_count"),
                                              "observation_count")})
            .select(*RATE_COLUMNS))


def route_on_time_summary(obs: DataFrame) -> DataFrame:
    """Overall on-time and delayed shares per mode and route."""
    return (obs.groupBy("mode", "route").agg(
                F.count(F.lit(1)).alias("observation_count"),
                F.count_if(F.col("is_delayed") == F.lit(False)).alias("on_time_count"),
                F.count_if(F.col("is_delayed")).alias("delayed_count"),
                F.count_if(F.col("is_delayed").isNull()).alias("unknown_count"))
            .withColumns({"pct_on_time": percent_tenths("on_time_count", "observation_count"),
                          "pct_delayed": percent_tenths("delayed_count", "observation_count")}))


def on_time_daily_trend(obs: DataFrame) -> DataFrame:
    """Daily on-time rate per mode and route, by the observation's service date."""
    return (obs.groupBy("mode", "route", "service_date").agg(
                F.count(F.lit(1)).alias("observation_count"),
                F.count_if(F.col("is_delayed") == F.lit(False)).alias("on_time_count"))
            .withColumn("pct_on_time", percent_tenths("on_time_count", "observation_count")))


def delay_rate_by_stop(obs: DataFrame) -> DataFrame:
    """Share of delayed observations per mode, route and stop."""
    return (obs.groupBy("mode", "route", "stop_id").agg(
                F.count(F.lit(1)).alias("observation_count"),
                F.count_if(F.col("is_delayed")).alias("delayed_count"))
            .withColumn("pct_delayed", percent_tenths("delayed_count", "observation_count")))
