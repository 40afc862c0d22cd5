"""Archiving old raw rows to a date-partitioned Parquet archive.

Each run adds the rows collected before its cutoff that the archive does not
hold yet. Archived rows keep the id of the load that brought them, so an exact
repeat in a later load is a new row, and a run that is repeated adds nothing.
Runs append new files and never rewrite earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.session import one_file_per_partition_open
from transitlens.sources.marts import try_read_parquet
from transitlens.sources.raw_log import LOAD, PARTITION, RawLog


def read_archive(spark: SparkSession, path: str, columns: list[str], schema: str, since: dt.date | None = None) -> DataFrame:
    """The archived rows, on request only those collected on or after a date."""
    df = try_read_parquet(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return (df if since is None else df.where(F.col(PARTITION) >= F.lit(since))).select(*columns)


def archive_raw(log: RawLog, archive_path: str, cutoff: str) -> bool:
    """Archive the log's rows collected strictly before ``cutoff``.

    Returns False (and writes nothing) when the log has no such rows.
    """
    spark = log.spark
    due = log.read(load=True).filter(F.col("collected_at") < F.lit(cutoff).cast("timestamp_ntz"))
    if due.isEmpty():
        return False
    dates = due.select(F.to_date("collected_at").alias(PARTITION)).distinct()
    archived = try_read_parquet(spark, archive_path)
    if archived is not None:
        already = archived.join(dates, PARTITION, "left_semi").select(*log.columns, LOAD)
        due = due.exceptAll(already)
    with one_file_per_partition_open(spark):
        (due.withColumn(PARTITION, F.to_date("collected_at"))
            .write.mode("append").partitionBy(PARTITION).parquet(archive_path))
    return True


def archived_loads(spark: SparkSession, archive_path: str) -> DataFrame:
    """The ids of the loads that an archive holds rows of."""
    df = try_read_parquet(spark, archive_path)
    return spark.createDataFrame([], f"{LOAD} string") if df is None else df.select(LOAD).distinct()


def trim_raw(log: RawLog, archive_path: str, cutoff: str) -> None:
    """Hide the log's rows from before ``cutoff`` that the archive holds; archive up to ``cutoff`` first."""
    log.trim(cutoff, archived_loads(log.spark, archive_path))


def archive_summary(spark: SparkSession, archive_path: str, table_name: str) -> DataFrame:
    """Rows per collection date in an archive."""
    df = try_read_parquet(spark, archive_path)
    if df is None:
        return spark.createDataFrame([], "table_name string, collected_date date, archived_rows bigint")
    return (df.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("archived_rows"))
              .select(F.lit(table_name).alias("table_name"), PARTITION, "archived_rows"))
