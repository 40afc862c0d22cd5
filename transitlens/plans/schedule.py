"""Schedule jobs: loading, scheduled arrivals, service calendar, planned headways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import schedule
from transitlens.operators.monitoring import unknown_stop_ids
from transitlens.plans.marts import stored_mart
from transitlens.session import dataset_root, fresh_folder
from transitlens.sources.gtfs import load_gtfs
from transitlens.sources.tables import read_raw_bus, read_raw_train, read_table


def load_gtfs_schedule(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the six schedule tables as text tables, replacing earlier copies; report row counts."""
    store = store or f"{dataset_root(spark, data_dir)}/gtfs"
    return load_gtfs(spark, data_dir, store, source_format="parquet")


def gtfs_scheduled_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.scheduled_arrivals(read_table(spark, data_dir, "gtfs_stop_times"),
                                       read_table(spark, data_dir, "gtfs_stops"),
                                       read_table(spark, data_dir, "gtfs_trips"))


def service_days_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.service_days(read_table(spark, data_dir, "gtfs_calendar"),
                                 read_table(spark, data_dir, "gtfs_calendar_dates"))


def gtfs_service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_days_frame(spark, data_dir)


def gtfs_trips_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.trips_per_route_day(read_table(spark, data_dir, "gtfs_trips"),
                                        service_days_frame(spark, data_dir),
                                        read_table(spark, data_dir, "gtfs_routes"))


def scheduled_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.scheduled_headways(read_table(spark, data_dir, "gtfs_stop_times"),
                                       read_table(spark, data_dir, "gtfs_trips"))


def headway_vs_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.headway_vs_schedule(stored_mart(spark, data_dir, "headways"),
                                        read_table(spark, data_dir, "gtfs_stop_times"),
                                        read_table(spark, data_dir, "gtfs_trips"),
                                        service_days_frame(spark, data_dir))


def stop_headway_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.stop_headway_map(stored_mart(spark, data_dir, "headways"),
                                     read_table(spark, data_dir, "gtfs_stops"))


def unknown_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-log stop and station ids the schedule does not know, with counts and first/last seen."""
    train = read_raw_train(spark, data_dir)
    bus = read_raw_bus(spark, data_dir)
    ids = (bus.select(F.lit("bus").alias("mode"), F.lit("stop").alias("id_kind"), "stop_id", "collected_at")
           .unionByName(train.select(F.lit("train").alias("mode"), F.lit("platform").alias("id_kind"),
                                     "stop_id", "collected_at"))
           .unionByName(train.select(F.lit("train").alias("mode"), F.lit("station").alias("id_kind"),
                                     F.col("station_id").alias("stop_id"), "collected_at")))
    return unknown_stop_ids(ids, read_table(spark, data_dir, "gtfs_stops"))


def service_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed visits against planned arrivals per route, stop and date, to find service that never ran."""
    return schedule.service_delivered(stored_mart(spark, data_dir, "arrival_history"),
                                      read_table(spark, data_dir, "gtfs_stop_times"),
                                      read_table(spark, data_dir, "gtfs_trips"), service_days_frame(spark, data_dir))


def schedule_check(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Check the schedule tables against each other; broken rows go to a quarantine folder with their check.

    One row per check: table_name, check_name, failures, passed.
    """
    path = quarantine or fresh_folder(spark, data_dir, "schedule_quarantine")
    names = ("stops", "routes", "trips", "stop_times", "calendar", "calendar_dates")
    broken = schedule.broken_rows(*(read_table(spark, data_dir, f"gtfs_{name}") for name in names))
    broken.write.partitionBy("check_name").parquet(path)
    found = spark.read.schema("table_name string, row string, check_name string").parquet(path)
    counts = found.groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("failures"))
    checks = spark.createDataFrame(schedule.SCHEDULE_CHECKS, "table_name string, check_name string")
    return (checks.join(counts, ["table_name", "check_name"], "left").na.fill(0, ["failures"])
            .withColumn("passed", F.col("failures") == 0))
