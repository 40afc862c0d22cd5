"""Staging: clean raw predictions and derive lead time and time dimensions.

Trains take their time dimensions from the predicted arrival; buses from when
the prediction was made. Both keep every accepted raw row, repeats included.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.time import minutes_between, time_dimensions

# Accepted prediction lead time, in minute boundaries, inclusive.
MIN_LEAD_MINUTES = 0
MAX_LEAD_MINUTES = 90

# (route, hour of predicted arrival) pairs the train feed reports spuriously.
SPURIOUS_TRAIN_ROUTE_HOURS = (("P", 0),)

STAGED_TRAIN_COLUMNS = [
    "run_number", "route", "stop_id", "station_id", "station_name", "stop_desc", "dest_name",
    "direction", "predicted_arrival", "prediction_made_at", "collected_at", "is_delayed",
    "is_scheduled", "is_fault", "heading", "minutes_away", "prediction_hour", "day_of_week",
    "hour_of_day", "day_name",
]

STAGED_BUS_COLUMNS = [
    "vehicle_id", "route", "route_direction", "stop_id", "stop_name", "destination",
    "predicted_arrival", "prediction_made_at", "collected_at", "is_delayed", "prediction_type",
    "minutes_away", "prediction_hour", "day_of_week", "hour_of_day", "day_name",
]


def _lead_ok(lo: int, hi: int):
    return F.coalesce(F.col("minutes_away").between(lo, hi), F.lit(False))


def stage_train(raw: DataFrame, min_lead: int = MIN_LEAD_MINUTES,
                max_lead: int = MAX_LEAD_MINUTES,
                excluded_route_hours: Iterable[tuple[str, int]] = SPURIOUS_TRAIN_ROUTE_HOURS,
                ) -> DataFrame:
    """Staged train predictions.

    Keeps rows that are neither scheduled nor faulty (a NULL flag fails), whose
    lead time is within ``[min_lead, max_lead]`` and whose (route, arrival hour)
    is not excluded; an unknown route in an excluded hour also fails.
    """
    df = raw.withColumns({
        "minutes_away": minutes_between("prediction_made_at", "predicted_arrival"),
        **time_dimensions("predicted_arrival"),
    })
    keep = ((F.col("is_scheduled") == F.lit(False)) & (F.col("is_fault") == F.lit(False))
            & _lead_ok(min_lead, max_lead))
    for route, hour in excluded_route_hours:
        spurious = (F.col("route") == F.lit(route)) & (F.col("hour_of_day") == F.lit(hour))
        keep = keep & F.coalesce(~spurious, F.lit(False))
    return df.filter(F.coalesce(keep, F.lit(False))).select(*STAGED_TRAIN_COLUMNS)


def stage_bus(raw: DataFrame, min_lead: int = MIN_LEAD_MINUTES,
              max_lead: int = MAX_LEAD_MINUTES) -> DataFrame:
    """Staged bus predictions: arrival predictions ('A') with a sane lead time.

    Time dimensions come from ``prediction_made_at``.
    """
    df = raw.withColumns({
        "minutes_away": minutes_between("prediction_made_at", "predicted_arrival"),
        **time_dimensions("prediction_made_at"),
    })
    keep = F.coalesce(F.col("prediction_type") == F.lit("A"), F.lit(False)) & _lead_ok(min_lead, max_lead)
    return df.filter(keep).select(*STAGED_BUS_COLUMNS)


# Both modes in one shape: the columns the visit table keeps, plus 'vehicle'.
CONFORMED_COLUMNS = [
    "mode", "run_number", "vehicle_id", "route", "stop_name", "stop_id", "destination",
    "predicted_arrival", "prediction_made_at", "collected_at", "is_delayed", "hour_of_day",
    "day_of_week", "day_name", "minutes_away",
]

# What a row of a known mode, vehicle and stop says by itself, in the order that decides between rows.
ROW_VALUES = ["collected_at", "predicted_arrival", "prediction_made_at", "route", "stop_name", "destination", "is_delayed"]


def conform_train(stg_train: DataFrame) -> DataFrame:
    """Staged trains in the shared shape: station name is the stop, dest_name the destination."""
    return stg_train.select(
        F.lit("train").alias("mode"), "run_number", F.lit(None).cast("string").alias("vehicle_id"),
        "route", F.col("station_name").alias("stop_name"), "stop_id",
        F.col("dest_name").alias("destination"), "predicted_arrival", "prediction_made_at",
        "collected_at", "is_delayed", "hour_of_day", "day_of_week", "day_name", "minutes_away")


def conform_bus(stg_bus: DataFrame) -> DataFrame:
    """Staged buses in the shared shape: the travel direction is the destination."""
    return stg_bus.select(
        F.lit("bus").alias("mode"), F.lit(None).cast("string").alias("run_number"), "vehicle_id",
        "route", "stop_name", "stop_id", F.col("route_direction").alias("destination"),
        "predicted_arrival", "prediction_made_at", "collected_at", "is_delayed", "hour_of_day",
        "day_of_week", "day_name", "minutes_away")


def combine_modes(stg_train: DataFrame, stg_bus: DataFrame) -> DataFrame:
    """Both modes in one DataFrame (UNION ALL), with ``vehicle`` set per mode."""
    both = conform_train(stg_train).unionByName(conform_bus(stg_bus))
    return both.withColumn("vehicle", F.coalesce(F.col("run_number"), F.col("vehicle_id")))


def conformed_from(mode: Column, vehicle: Column, stop_id: Column, row: Column) -> list[Column]:
    """The shared columns of a staged row from its keys and ``row``, a struct of its ``ROW_VALUES``.

    All other shared columns follow from these, so rows can be stored and moved without them.
    """
    arrival, made = row["predicted_arrival"], row["prediction_made_at"]
    times = time_dimensions(F.when(mode == "train", arrival).otherwise(made))
    derived = {"mode": mode, "run_number": F.when(mode == "train", vehicle), "vehicle_id": F.when(mode == "bus", vehicle),
               "stop_id": stop_id, "minutes_away": minutes_between(made, arrival), **times}
    return [(row[c] if c in ROW_VALUES else derived[c]).alias(c) for c in CONFORMED_COLUMNS]
