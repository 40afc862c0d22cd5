"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns the jobs use, so scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TRAIN_COLUMNS = [
    "run_number", "route", "stop_id", "station_id", "station_name", "stop_desc",
    "dest_station_id", "dest_name", "direction", "predicted_arrival",
    "prediction_made_at", "is_delayed", "is_scheduled", "is_fault", "heading", "collected_at",
]

RAW_BUS_COLUMNS = [
    "vehicle_id", "route", "route_direction", "stop_id", "stop_name", "destination",
    "predicted_arrival", "prediction_made_at", "is_delayed", "prediction_type", "collected_at",
]

RAW_TRAIN_SCHEMA = (
    "run_number string, route string, stop_id string, station_id string, station_name string, "
    "stop_desc string, dest_station_id string, dest_name string, direction string, "
    "predicted_arrival timestamp_ntz, prediction_made_at timestamp_ntz, is_delayed boolean, "
    "is_scheduled boolean, is_fault boolean, heading int, collected_at timestamp_ntz")

RAW_BUS_SCHEMA = (
    "vehicle_id string, route string, route_direction string, stop_id string, stop_name string, "
    "destination string, predicted_arrival timestamp_ntz, prediction_made_at timestamp_ntz, "
    "is_delayed boolean, prediction_type string, collected_at timestamp_ntz")

PAYLOAD_SCHEMA = "payload string, collected_at timestamp_ntz"

# Schemas of the published marts, for empty results and readers.
MART_SCHEMAS = {
    "on_time_by_route_hour": (
        "mode string, route string, hour_of_day bigint, day_of_week bigint, day_name string, "
        "observation_count bigint, on_time_count bigint, pct_on_time double, pct_delayed double, "
        "max_collected_at timestamp_ntz"),
    "arrival_history": (
        "mode string, run_number string, vehicle_id string, route string, stop_name string, "
        "stop_id string, destination string, predicted_arrival timestamp_ntz, "
        "prediction_made_at timestamp_ntz, collected_at timestamp_ntz, is_delayed boolean, "
        "hour_of_day bigint, day_of_week bigint, day_name string, minutes_away bigint"),
    "headway_stats": (
        "mode string, route string, stop_id string, stop_name string, destination string, "
        "hour_of_day bigint, day_of_week bigint, day_name string, collected_date date, "
        "observation_count bigint, avg_headway_minutes double, p90_headway_minutes double, "
        "max_headway_minutes bigint"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def input_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of a dataset's files; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(F.count("*"), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
    return f"{row[0]}:{row[1]}"


def read_raw_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw train prediction log (one row per prediction per poll)."""
    return read_table(spark, data_dir, "raw_train_arrivals").select(*RAW_TRAIN_COLUMNS)


def read_raw_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bus prediction log (one row per prediction per poll)."""
    return read_table(spark, data_dir, "raw_bus_predictions").select(*RAW_BUS_COLUMNS)
