"""Operations jobs over the raw logs and the data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import monitoring
from transitlens.operators.quality import quality_checks as run_checks
from transitlens.plans.marts import on_time_frame, staged
from transitlens.sources.tables import read_raw_bus, read_raw_train

DEFAULT_CUTOFF = "2026-03-21 12:00:00"


def raw_row_counts(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return (monitoring.row_counts(read_raw_train(spark, data_dir), "raw_train_arrivals", cutoff)
            .unionByName(monitoring.row_counts(read_raw_bus(spark, data_dir), "raw_bus_predictions", cutoff)))


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return (monitoring.poll_coverage(read_raw_train(spark, data_dir), "train")
            .unionByName(monitoring.poll_coverage(read_raw_bus(spark, data_dir), "bus")))


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (monitoring.duplicate_rows(read_raw_train(spark, data_dir), "raw_train_arrivals")
            .unionByName(monitoring.duplicate_rows(read_raw_bus(spark, data_dir), "raw_bus_predictions")))


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return (monitoring.backfill_report(read_raw_train(spark, data_dir), "train")
            .unionByName(monitoring.backfill_report(read_raw_bus(spark, data_dir), "bus")))


def stop_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus stop names (ids: stop_id) and train station names (ids: station_id) that vary."""
    names = (read_raw_bus(spark, data_dir).select(F.lit("bus").alias("mode"), "stop_name", "stop_id")
             .unionByName(read_raw_train(spark, data_dir).select(
                 F.lit("train").alias("mode"), F.col("station_name").alias("stop_name"),
                 F.col("station_id").alias("stop_id"))))
    return monitoring.stop_name_variants(names)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    stg_train, stg_bus = staged(spark, data_dir)
    return run_checks(stg_train, stg_bus, on_time_frame(spark, data_dir))
