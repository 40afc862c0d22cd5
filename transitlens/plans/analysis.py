"""Reliability analyses over headways, visits and on-time observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.operators import headways as hw_ops
from transitlens.operators import on_time as ot_ops
from transitlens.operators import transfers, visits
from transitlens.functions.numeric import percent_tenths
from transitlens.operators.staging import combine_modes
from transitlens.plans.marts import observations_frame, staged, stored_mart


def headways_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_mart(spark, data_dir, "headways")


def history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_mart(spark, data_dir, "arrival_history")


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw_ops.service_gaps(history_frame(spark, data_dir))


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw_ops.bus_bunching(headways_frame(spark, data_dir))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw_ops.headway_regularity(headways_frame(spark, data_dir))


def expected_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw_ops.expected_wait(headways_frame(spark, data_dir))


def headway_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw_ops.headway_percentiles(headways_frame(spark, data_dir))


def approx_headway_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw_ops.approx_headway_percentiles(headways_frame(spark, data_dir))


def route_headway_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw_ops.route_headway_rollup(headways_frame(spark, data_dir))


def worst_waits_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw_ops.worst_waits(headways_frame(spark, data_dir), top=10, min_count=20)


def route_on_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot_ops.route_on_time_summary(observations_frame(spark, data_dir))


def on_time_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot_ops.on_time_daily_trend(observations_frame(spark, data_dir))


def delay_rate_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot_ops.delay_rate_by_stop(observations_frame(spark, data_dir))


def prediction_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.stability_from_hours(stored_mart(spark, data_dir, "visit_hours"))


def prediction_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows per mode, route and five-minute lead-time bucket, with each bucket's share."""
    rows = combine_modes(*staged(spark, data_dir))
    buckets = (rows.withColumn("bucket_start", (F.floor(F.col("minutes_away") / 5) * 5).cast("long"))
                   .groupBy("mode", "route", "bucket_start").agg(F.count(F.lit(1)).alias("row_count")))
    # At most 19 buckets per route, so the per-route total is a small window.
    total = F.sum("row_count").over(Window.partitionBy("mode", "route"))
    return buckets.withColumn("share_pct", F.col("row_count") * F.lit(100.0) / total)


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicles per mode, route and service day, estimated with HyperLogLog++ (rsd 1%)."""
    rows = combine_modes(*staged(spark, data_dir))
    return (rows.withColumn("service_date", F.to_date("predicted_arrival"))
                .groupBy("mode", "route", "service_date")
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.approx_count_distinct("vehicle", rsd=0.01).alias("distinct_vehicles_estimate")))


def daily_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, distinct vehicles and delayed visits per stop, route, destination and day."""
    h = history_frame(spark, data_dir).withColumns({
        "visit_date": F.to_date("predicted_arrival"),
        "vehicle": F.when(F.col("mode") == "train", F.col("run_number")).otherwise(F.col("vehicle_id"))})
    return (h.groupBy("mode", "route", "stop_id", "destination", "visit_date")
             .agg(F.count(F.lit(1)).alias("visits"),
                  F.count_distinct("vehicle").alias("vehicles"),
                  F.count_if(F.col("is_delayed")).alias("delayed_visits")))


def vehicle_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day: visits, distinct stops, routes served, first and last arrival."""
    h = history_frame(spark, data_dir).withColumns({
        "vehicle": F.when(F.col("mode") == "train", F.col("run_number")).otherwise(F.col("vehicle_id")),
        "activity_date": F.to_date("predicted_arrival")}).filter(F.col("vehicle").isNotNull())
    return (h.groupBy("mode", "vehicle", "activity_date")
             .agg(F.count(F.lit(1)).alias("visits"),
                  F.count_distinct("stop_id").alias("stops"),
                  F.sort_array(F.collect_set("route")).alias("routes"),
                  F.min("predicted_arrival").alias("first_arrival"),
                  F.max("predicted_arrival").alias("last_arrival")))


def prediction_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far predictions are from the visit's final prediction, per five-minute lead bucket.

    Per mode, route and lead bucket of the staged row: rows, mean and exact
    p90 of the absolute error in seconds. Shows how far ahead the feeds can
    be trusted.
    """
    errors = visits.errors_from_hours(combine_modes(*staged(spark, data_dir)),
                                       stored_mart(spark, data_dir, "visit_hours"))
    # Equal errors are counted first, so the percentile takes few rows from each task.
    counted = (errors.withColumn("bucket_start", (F.floor(F.col("minutes_away") / 5) * 5).cast("long"))
                     .groupBy("mode", "route", "bucket_start", "error_seconds").agg(F.count(F.lit(1)).alias("_rows")))
    total = F.sum(F.col("error_seconds") * F.col("_rows")).cast("double")
    return (counted.groupBy("mode", "route", "bucket_start")
                   .agg(F.sum("_rows").alias("row_count"),
                        (total / F.sum("_rows")).alias("mean_abs_error_seconds"),
                        F.percentile("error_seconds", 0.9, F.col("_rows")).alias("p90_abs_error_seconds")))


def stop_on_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rate per mode, route, stop, hour and weekday (full-build rules for NULL flags)."""
    obs = observations_frame(spark, data_dir)
    return (obs.groupBy("mode", "route", "stop_id", "hour_of_day", "day_of_week", "day_name")
               .agg(F.count(F.lit(1)).alias("observation_count"),
                    F.count_if(F.col("is_delayed") == F.lit(False)).alias("on_time_count"),
                    F.count_if(F.col("is_delayed")).alias("delayed_count"))
               .withColumns({"pct_on_time": percent_tenths("on_time_count", "observation_count"),
                             "pct_delayed": percent_tenths("delayed_count", "observation_count")}))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes that riders wait when they change routes at a stop, and how often no connection comes."""
    return transfers.transfer_waits(history_frame(spark, data_dir))
