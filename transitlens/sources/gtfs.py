"""Static schedules (GTFS): loading as all-text tables.

Schedule files are headed CSV with every column kept as text, so leading
zeros, times past 24:00:00 and quote characters survive. Each load replaces
the stored copy of a table whole; absent files are skipped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.marts import replace_table, try_read_parquet

GTFS_TABLES = ["gtfs_stops", "gtfs_routes", "gtfs_trips", "gtfs_stop_times", "gtfs_calendar",
               "gtfs_calendar_dates"]

# Stored table name -> file name inside a GTFS folder.
GTFS_FILES = {t: t.removeprefix("gtfs_") + ".txt" for t in GTFS_TABLES}


def read_gtfs_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """A GTFS text file with every column as text; empty fields become NULL."""
    try:
        return (spark.read.option("header", True).option("inferSchema", False)
                .option("escape", '"').option("encoding", "UTF-8").csv(path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string; a byte-order mark is dropped from column names."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c.lstrip("\ufeff")) for c in df.columns])


def load_gtfs(spark: SparkSession, source: str, store: str, source_format: str = "csv",
              tables: list[str] | None = None) -> DataFrame:
    """Load schedule tables from ``source`` into ``store``, one folder per table.

    ``source_format`` 'csv' reads ``<source>/<file>.txt`` GTFS files; 'parquet'
    reads ``<source>/<table>.parquet``. Returns one row per loaded table with
    its row count as read back from the store.
    """
    counts = []
    for name in tables or GTFS_TABLES:
        if source_format == "csv":
            df = read_gtfs_csv(spark, f"{source.rstrip('/')}/{GTFS_FILES[name]}")
        elif source_format == "parquet":
            df = try_read_parquet(spark, f"{source.rstrip('/')}/{name}.parquet")
        else:
            raise ValueError(f"unknown source format {source_format!r}")
        if df is None:
            continue
        stored = replace_table(as_text(df), f"{store.rstrip('/')}/{name}")
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_gtfs(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stored schedule table."""
    return spark.read.parquet(f"{store.rstrip('/')}/{name}")
