"""Vehicle visits: repeated predictions of one vehicle at one stop, collapsed.

A vehicle approaching a stop is predicted in several polls. Predictions of the
same (mode, vehicle, stop) belong to one visit while consecutive predicted
arrivals are at most an hour apart (inclusive, chained). Equal predicted
arrivals always share a visit. The route plays no part.

Plan: arrivals within one clock hour always share a visit, so rows are first
reduced to one span per (key, clock hour) with its best row and counts. Visits
are formed and numbered on these few spans. Rows are dealt out by key before
that, so one shuffle serves both steps and only its even shares are sorted, not
all the rows that a compact file unfolds to. Only what can't be derived from a
row's keys is carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.time import epoch_hour, epoch_second
from transitlens.operators.staging import CONFORMED_COLUMNS, ROW_VALUES, combine_modes, conformed_from

VISIT_GAP_SECONDS = 3600
VISIT_KEYS = ["mode", "vehicle", "stop_id"]
# The same keys to sort by: few rows share a vehicle, so most comparisons end with the first one.
SORT_KEYS = ["vehicle", "stop_id", "mode"]

HISTORY_COLUMNS = CONFORMED_COLUMNS
HOUR_COLUMNS = [*VISIT_KEYS, "hour", "visit_start", "visit_number", "rows", "latest", "earliest"]


def latest_row_order() -> Column:
    """Ordering struct whose maximum is the most recently collected row.

    Ties go to the later predicted arrival, then the later prediction time,
    then the remaining columns in output order, all descending with NULLs
    last (a NULL field orders below any value). Columns that are equal for all
    rows tied so far are left out.
    """
    return F.struct(*ROW_VALUES)


def earliest_row_order() -> Column:
    """Ordering struct whose minimum is the earliest collected row of a visit."""
    return F.struct(F.coalesce("collected_at", F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")).alias("collected_at"),
                    "predicted_arrival")


def visit_spans(combined: DataFrame, *sets: str) -> DataFrame:
    """First and last predicted arrival, latest and earliest row of each vehicle, stop and clock hour.

    Given columns that tell ``sets`` of rows apart, each set gets its own spans.

    ``combined`` is the output of :func:`combine_modes`. Arrivals within one
    clock hour always share a visit, so these spans are all that the functions
    below need. They come partitioned by ``VISIT_KEYS``.
    """
    rows = combined.select(*sets, *VISIT_KEYS, *ROW_VALUES).repartition(*VISIT_KEYS)
    return rows.groupBy(*sets, *SORT_KEYS, epoch_hour("predicted_arrival").alias("hour")).agg(
        F.min("predicted_arrival").alias("first_arrival"), F.max("predicted_arrival").alias("last_arrival"),
        F.max(latest_row_order()).alias("latest"), F.min(earliest_row_order()).alias("earliest"),
        F.count(F.lit(1)).alias("rows"))


def _with_visits(spans: DataFrame, *order: str) -> DataFrame:
    """Spans with the first arrival of their visit (``visit_start``) and its number for the vehicle and stop.

    No gap within a span is longer than a visit allows, so spans that overlap or
    lie at most that far apart are one visit. Each set of rows gives a vehicle at most
    one span an hour at a stop, so a window holds few rows even for a busy one.
    Spans of a single set can be taken in the ``order`` of their hours, in which they are grouped already.
    """
    gap = F.make_dt_interval(secs=F.lit(VISIT_GAP_SECONDS).cast("decimal(18,6)"))
    in_order = Window.partitionBy(*SORT_KEYS).orderBy(*(order or ("first_arrival", "last_arrival")))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max("last_arrival").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    start = F.when(F.col("_reached").isNull() | (F.col("first_arrival") > F.col("_reached") + gap), F.col("first_arrival"))
    return (spans.withColumn("_reached", reached)
                 .withColumns({"visit_start": F.last(start, ignorenulls=True).over(so_far),
                               "visit_number": F.count(start).over(so_far)}).drop("_reached"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Visits from spans of any number of sets of rows, as if all rows had come together."""
    return (_with_visits(spans).groupBy(*VISIT_KEYS, F.col("visit_start").alias("first_arrival"))
                               .agg(F.max("last_arrival").alias("last_arrival"), F.max("latest").alias("latest")))


def visit_hours(combined: DataFrame) -> DataFrame:
    """The clock hours in which each vehicle was predicted at each stop, with their visit.

    Adds ``rows`` (staged rows in that hour), ``latest`` and ``earliest``
    (ordering structs), ``visit_start`` and ``visit_number``.
    """
    return _with_visits(visit_spans(combined), "hour").select(*HOUR_COLUMNS)


def _join_hours(rows: DataFrame, hours: DataFrame, value: str) -> DataFrame:
    """Staged rows with ``value`` of their clock hour; a struct key makes NULL vehicles and stops match."""
    hours = hours.select(F.struct(*VISIT_KEYS, "hour").alias("_hour"), value)
    key = F.struct(*VISIT_KEYS, epoch_hour("predicted_arrival").alias("hour"))
    return rows.withColumn("_hour", key).join(hours, "_hour").drop("_hour")


def numbers_from_hours(combined: DataFrame, hours: DataFrame) -> DataFrame:
    """Every row of ``combined`` with its visit number, from numbered hours."""
    rows = combined.select("mode", "vehicle", "stop_id", "predicted_arrival", "collected_at")
    return _join_hours(rows, hours, "visit_number")


def visit_numbers(stg_train: DataFrame, stg_bus: DataFrame) -> DataFrame:
    """Every staged row with the number of its visit (1, 2, ... per vehicle and stop).

    Numbers take only each hour's first and last arrival, which are combined before they are shuffled.
    """
    combined = combine_modes(stg_train, stg_bus)
    spans = combined.groupBy(*VISIT_KEYS, epoch_hour("predicted_arrival").alias("hour")).agg(
        F.min("predicted_arrival").alias("first_arrival"), F.max("predicted_arrival").alias("last_arrival"))
    return numbers_from_hours(combined, _with_visits(spans))


def visit_rows(visits: DataFrame) -> DataFrame:
    """The visit table's rows from visits with their keys and ``latest``."""
    return visits.select(*conformed_from(*[F.col(k) for k in VISIT_KEYS], F.col("latest")))


def history_from_hours(hours: DataFrame) -> DataFrame:
    """The visit table from numbered hours: each visit's most recently collected row."""
    # Visit numbers grow with the hours, so the greatest row so far is the current visit's, and its last hour has the
    # greatest of all. Grouping by visit would sort the hours once more.
    in_order = Window.partitionBy(*SORT_KEYS).orderBy("hour")
    so_far = F.max(F.struct("visit_number", "latest")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.lead("visit_number").over(in_order)
    ends = hours.select(*VISIT_KEYS, "visit_number", so_far["latest"].alias("latest"), following.alias("_following"))
    return visit_rows(ends.where(~F.col("_following").eqNullSafe(F.col("visit_number"))))


def arrival_history(stg_train: DataFrame, stg_bus: DataFrame) -> DataFrame:
    """One row per vehicle visit to a stop, both modes: its most recently collected prediction."""
    return history_from_hours(visit_hours(combine_modes(stg_train, stg_bus)))


def prediction_stability(stg_train: DataFrame, stg_bus: DataFrame) -> DataFrame:
    """How far predicted arrivals move between a visit's first and final prediction (see below)."""
    return stability_from_hours(visit_hours(combine_modes(stg_train, stg_bus)))


def stability_from_hours(hours: DataFrame) -> DataFrame:
    """How far predicted arrivals move between a visit's first and final prediction.

    Per mode, route and hour of the final row: visits, visits seen in at least
    two staged rows, mean absolute drift in seconds and visits whose
    prediction moved by more than two minutes.
    """
    visits = hours.groupBy(*VISIT_KEYS, "visit_start").agg(
        F.max("latest").alias("latest"), F.min("earliest").alias("earliest"), F.sum("rows").alias("rows"))
    drift = F.abs(epoch_second(F.col("latest.predicted_arrival")) - epoch_second(F.col("earliest.predicted_arrival")))
    final = {c: F.col(f"_row.{c}") for c in ("mode", "route", "hour_of_day")}
    row = F.struct(*conformed_from(*[F.col(k) for k in VISIT_KEYS], F.col("latest")))
    return (visits.select(row.alias("_row"), "rows", drift.alias("drift"))
            .select(*[c.alias(name) for name, c in final.items()], "rows", "drift")
            .groupBy(*final)
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(F.col("rows") >= 2).alias("multi_poll_visits"),
                 F.avg(F.col("drift").cast("double")).alias("mean_abs_drift_seconds"),
                 F.count_if(F.col("drift") > 120).alias("moved_over_2min")))


def prediction_errors(stg_train: DataFrame, stg_bus: DataFrame) -> DataFrame:
    """Every staged row with its visit's final predicted arrival and its error in seconds.

    The final prediction is the one the visit table keeps. ``error_seconds``
    is the absolute difference between the row's and the final predicted
    arrival (whole seconds).
    """
    combined = combine_modes(stg_train, stg_bus)
    return errors_from_hours(combined, visit_hours(combined))


def errors_from_hours(combined: DataFrame, hours: DataFrame) -> DataFrame:
    """Rows of ``combined`` with their visit's final predicted arrival and the error in seconds."""
    final = F.max(F.struct("latest.collected_at", "latest.predicted_arrival")).over(
        Window.partitionBy(*VISIT_KEYS, "visit_start"))
    finals = hours.withColumn("final_arrival", final["predicted_arrival"])
    return _join_hours(combined, finals, "final_arrival").withColumn(
        "error_seconds", F.abs(epoch_second("predicted_arrival") - epoch_second("final_arrival")))
