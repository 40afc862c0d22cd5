"""Operational reports over the raw logs: volumes, outages, repeats, backfill, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.time import hour_start, minute_start


def row_counts(raw: DataFrame, table_name: str, cutoff: str) -> DataFrame:
    """All rows of a log and those collected strictly before ``cutoff`` (due for archiving)."""
    due = F.col("collected_at") < F.lit(cutoff).cast("timestamp_ntz")
    return raw.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(due).alias("due_count")).select(
        F.lit(table_name).alias("table_name"), "row_count", "due_count")


def poll_coverage(raw: DataFrame, mode: str) -> DataFrame:
    """Rows and active minutes per collection hour, from the first to the last hour, gaps included.

    The log is read once. Each hour with rows also brings the empty hours up to
    the next one, so only hours are sorted, never rows.
    """
    per_minute = (raw.filter(F.col("collected_at").isNotNull())
                     .groupBy(minute_start("collected_at").alias("_minute")).agg(F.count(F.lit(1)).alias("_rows")))
    per_hour = (per_minute.groupBy(F.lit(mode).alias("mode"), hour_start("_minute").alias("_hour"))
                          .agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_minutes")))
    one_hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("_hour").over(Window.partitionBy("mode").orderBy("_hour"))
    hours = F.sequence("_hour", F.coalesce(following - one_hour, "_hour"), one_hour)
    active = F.col("hour_start") == F.col("_hour")
    return (per_hour.withColumn("_hours", hours)
                    .select("mode", "_hour", "_rows", "_minutes", F.explode("_hours").alias("hour_start"))
                    .select("mode", "hour_start", F.when(active, F.col("_rows")).otherwise(0).alias("row_count"),
                            F.when(active, F.col("_minutes")).otherwise(0).alias("active_minutes")))


def duplicate_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Per collection date: all rows, distinct rows (NULL equal to NULL) and extra copies.

    Few rows are copies, so they are dealt out before they are counted: no task holds all rows of a file.
    """
    copies = raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.groupBy(F.to_date("collected_at").alias("collected_date"))
                  .agg(F.sum("_copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
                  .select(F.lit(table_name).alias("table_name"), "collected_date",
                          F.col("total_rows").cast("long"), "distinct_rows",
                          (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("extra_copies")))


def backfill_report(raw: DataFrame, mode: str) -> DataFrame:
    """Rows inserted more than an hour after their prediction was made, per collection date."""
    made, coll = F.col("prediction_made_at"), F.col("collected_at")
    delay_minutes = F.floor(F.timestamp_diff("MICROSECOND", made, coll) / F.lit(60_000_000)).cast("long")
    return (raw.groupBy(F.to_date("collected_at").alias("collected_date"))
               .agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_if(coll > made + F.expr("INTERVAL 1 HOUR")).alias("backfilled_rows"),
                    F.count_if(made.isNull()).alias("unknown_rows"),
                    F.max(delay_minutes).alias("max_delay_minutes"))
               .select(F.lit(mode).alias("mode"), "collected_date", "total_rows", "backfilled_rows",
                       "unknown_rows", "max_delay_minutes"))


def unknown_stop_ids(ids: DataFrame, known: DataFrame) -> DataFrame:
    """Ids absent from the schedule, aggregated before the anti-join.

    ``ids`` has mode, id_kind, stop_id, collected_at; ``known`` has stop_id.
    """
    per_id = (ids.filter(F.col("stop_id").isNotNull())
                 .groupBy("mode", "id_kind", "stop_id")
                 .agg(F.count(F.lit(1)).alias("row_count"), F.min("collected_at").alias("first_seen"),
                      F.max("collected_at").alias("last_seen")))
    return per_id.join(known.select("stop_id").distinct(), "stop_id", "left_anti").select(
        "mode", "id_kind", "stop_id", "row_count", "first_seen", "last_seen")


def normalize_name(name):
    """Trimmed, white space runs collapsed to one space, lower case."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def stop_name_variants(names: DataFrame) -> DataFrame:
    """Normalized names with several raw spellings or several stop ids.

    ``names`` has mode, stop_name, stop_id. Rows are first counted per
    (mode, raw name, id), so the per-name lists hold distinct values only.
    """
    per_spelling = (names.filter(F.col("stop_name").isNotNull())
                         .groupBy("mode", "stop_name", "stop_id").agg(F.count(F.lit(1)).alias("_n")))
    grouped = (per_spelling.groupBy("mode", normalize_name("stop_name").alias("normalized_name"))
                           .agg(F.sort_array(F.collect_set("stop_name")).alias("spellings"),
                                F.sort_array(F.collect_set("stop_id")).alias("stop_ids"),
                                F.sum("_n").cast("long").alias("row_count")))
    return grouped.filter((F.size("spellings") > 1) | (F.size("stop_ids") > 1)).select(
        "mode", "normalized_name", "spellings", "stop_ids", "row_count")
