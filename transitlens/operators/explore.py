"""Dashboard queries over the headway statistics and on-time marts.

A *service* is a mode, route, destination and stop name. Its stop ids are the
distinct non-NULL ids that carry that name in the statistics, and its rows are
the statistics rows with the same mode, route and destination and one of
those ids. Because one id can carry several spellings of a name, a row can
belong to several services; the roll-ups join the statistics with the
(mode, route, destination, stop_id, stop_name) pairs, whose number is the
number of name variants, not the number of rows.

Roll-ups weight each stored one-decimal mean by its count. To be exactly
repeatable they sum integers: S = sum(tenths(x) * n) and N = sum(n), then
round S / N. The rolled-up "p90" is a count-weighted mean of the stored p90
values, not a percentile of the underlying gaps.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.labels import mode_label, numeric_label_key, route_label
from transitlens.functions.numeric import round_ratio_half_even, round_ratio_half_up, tenths
from transitlens.functions.time import weekday_order

SERVICE = ["mode", "route", "destination", "stop_name"]
CELL = ["hour_of_day", "day_of_week", "day_name"]
MEASURES = ["observation_count", "avg_headway_minutes", "p90_headway_minutes", "max_headway_minutes"]
MATRIX_METRICS = ("avg_headway_minutes", "p90_headway_minutes", "max_headway_minutes", "observation_count")


def service_stops(stats: DataFrame) -> DataFrame:
    """Distinct (mode, route, destination, stop_name, stop_id) of complete services."""
    return (stats.filter(F.col("mode").isNotNull() & F.col("route").isNotNull()
                         & F.col("destination").isNotNull() & F.col("stop_name").isNotNull()
                         & F.col("stop_id").isNotNull())
                 .select(*SERVICE, "stop_id").distinct())


def service_rows(stats: DataFrame, services_from: DataFrame | None = None) -> DataFrame:
    """Statistics rows tagged with every service they belong to.

    ``services_from`` forms the services (default ``stats``); pass the
    unfiltered mart when ``stats`` is a filtered selection.
    """
    services = service_stops(stats if services_from is None else services_from)
    rows = stats.drop("stop_name")
    return rows.join(services, ["mode", "route", "destination", "stop_id"], "inner")


def _rollup(rows: DataFrame, keys: list[str]) -> DataFrame:
    n = F.col("observation_count")
    agg = rows.groupBy(*keys).agg(
        F.sum(n).alias("observation_count"),
        F.sum(tenths("avg_headway_minutes") * n).alias("_s_avg"),
        F.sum(tenths("p90_headway_minutes") * n).alias("_s_p90"),
        F.max("max_headway_minutes").alias("max_headway_minutes"))
    return agg.select(
        *keys, "observation_count",
        (round_ratio_half_up("_s_avg", "observation_count") / F.lit(10.0)).alias("avg_headway_minutes"),
        (round_ratio_half_up("_s_p90", "observation_count") / F.lit(10.0)).alias("p90_headway_minutes"),
        "max_headway_minutes")


def headway_heatmap(stats: DataFrame, services_from: DataFrame | None = None) -> DataFrame:
    """Per service, weekday and hour: summed count, weighted mean and p90, worst headway."""
    return _rollup(service_rows(stats, services_from), [*SERVICE, *CELL])


def filter_day_type(stats: DataFrame, kind: str | None) -> DataFrame:
    """'weekdays' keeps Monday-Friday (1-5), 'weekends' Saturday and Sunday (0, 6)."""
    if kind in (None, "all"):
        return stats
    if kind == "weekdays":
        return stats.filter(F.col("day_of_week").between(1, 5))
    if kind == "weekends":
        return stats.filter(F.col("day_of_week").isin(0, 6))
    raise ValueError(f"unknown day type {kind!r}")


def filter_recent(stats: DataFrame, days: int | None, as_of: str) -> DataFrame:
    """Rows collected on or after ``as_of`` minus ``days`` (no upper bound); None keeps all."""
    if days is None:
        return stats
    return stats.filter(F.col("collected_date") >= F.date_sub(F.lit(as_of).cast("date"), days))


def filter_days_hours(stats: DataFrame, weekdays: Iterable[int] | None = None,
                      hours: tuple[int, int] = (0, 23)) -> DataFrame:
    """Weekday set (empty or None keeps all) and inclusive hour range."""
    out = stats
    weekdays = list(weekdays or [])
    if weekdays:
        out = out.filter(F.col("day_of_week").isin(weekdays))
    return out.filter(F.col("hour_of_day").between(hours[0], hours[1]))


def select_service(stats: DataFrame, mode: str, route: str, stop_ids: Iterable[str],
                   destination: str) -> DataFrame:
    """Rows of one chosen service: three equalities and a stop-id list."""
    return stats.filter((F.col("mode") == mode) & (F.col("route") == route)
                        & (F.col("destination") == destination)
                        & F.col("stop_id").isin(list(stop_ids)))


def headway_trend(stats: DataFrame, weekdays: Iterable[int] | None = None,
                  hours: tuple[int, int] = (0, 23)) -> DataFrame:
    """Per service and collection date: count, weighted mean and p90, worst headway."""
    rows = service_rows(filter_days_hours(stats, weekdays, hours), services_from=stats)
    return _rollup(rows, [*SERVICE, "collected_date"])


def headway_summary(heatmap: DataFrame) -> DataFrame:
    """One line per service re-weighted from rounded heatmap cells (halves to even)."""
    n = F.col("observation_count")
    agg = heatmap.groupBy(*SERVICE).agg(
        F.sum(n).alias("observation_count"),
        F.sum(tenths("avg_headway_minutes") * n).alias("_s_avg"),
        F.sum(tenths("p90_headway_minutes") * n).alias("_s_p90"),
        F.max("max_headway_minutes").alias("max_headway_minutes"))
    return agg.select(
        *SERVICE, F.coalesce(F.col("observation_count"), F.lit(0)).cast("long").alias("observation_count"),
        (round_ratio_half_even("_s_avg", "observation_count") / F.lit(10.0)).alias("avg_headway_minutes"),
        (round_ratio_half_even("_s_p90", "observation_count") / F.lit(10.0)).alias("p90_headway_minutes"),
        "max_headway_minutes")


def selection_summary(cells: DataFrame) -> DataFrame:
    """One summary line over whatever heatmap cells were selected (one service, say).

    An empty selection gives count 0 and NULL measures.
    """
    n = F.col("observation_count")
    agg = cells.agg(
        F.sum(n).alias("_n"),
        F.sum(tenths("avg_headway_minutes") * n).alias("_s_avg"),
        F.sum(tenths("p90_headway_minutes") * n).alias("_s_p90"),
        F.max("max_headway_minutes").alias("max_headway_minutes"))
    return agg.select(
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("observation_count"),
        (round_ratio_half_even("_s_avg", "_n") / F.lit(10.0)).alias("avg_headway_minutes"),
        (round_ratio_half_even("_s_p90", "_n") / F.lit(10.0)).alias("p90_headway_minutes"),
        "max_headway_minutes")


def first_service(stats: DataFrame, chosen: dict[str, str]) -> dict | None:
    """The first service in the order of the selector lists that has the chosen values, with its ``stop_ids``.

    If no service has them, the chosen values alone, without stops; None if nothing was chosen either.
    """
    services = service_stops(stats)
    for name, value in chosen.items():
        services = services.filter(F.col(name) == value)
    row = (services.groupBy(*SERVICE).agg(F.collect_set("stop_id").alias("stop_ids"))
                   .withColumn("label", route_label("route"))
                   .orderBy("mode", numeric_label_key("label").asc_nulls_last(), "label", "route",
                            "destination", "stop_name").first())
    if row is None and not chosen:
        return None
    return dict.fromkeys(SERVICE) | {"stop_ids": []} | chosen if row is None else row.asDict()


def service_view(stats: DataFrame, service: dict | None) -> DataFrame:
    """One service's heatmap cells, daily trend and summary line, told apart by ``part``.

    ``service`` comes from :func:`first_service`, ``stats`` may be filtered. Without rows
    only the summary is left, with count 0; without a service there is nothing.
    """
    chosen = service or dict.fromkeys(SERVICE) | {"stop_ids": []}
    rows = select_service(stats, chosen["mode"], chosen["route"], chosen["stop_ids"], chosen["destination"])
    cells = _rollup(rows, CELL)
    parts = (cells.withColumn("part", F.lit("cell"))
             .unionByName(_rollup(rows, ["collected_date"]).withColumn("part", F.lit("day")), allowMissingColumns=True)
             .unionByName(selection_summary(cells).withColumn("part", F.lit("summary")), allowMissingColumns=True))
    return parts.filter(F.lit(service is not None)).select(
        *[F.lit(chosen[name]).cast("string").alias(name) for name in SERVICE], "part", *CELL, "collected_date", *MEASURES)


def _matrix(cells: DataFrame, keys: list[str], metric: str) -> DataFrame:
    hours = [F.max(F.when(F.col("hour_of_day") == h, F.col(metric).cast("double"))).alias(f"hour_{h}")
             for h in range(24)]
    return (cells.groupBy(*keys, "day_name", "day_of_week").agg(*hours)
                 .select(*keys, "day_name", "day_of_week",
                         weekday_order("day_of_week").alias("weekday_order"),
                         *[f"hour_{h}" for h in range(24)]))


def heatmap_matrix(heatmap: DataFrame, metric: str = "avg_headway_minutes") -> DataFrame:
    """One heatmap measure as a weekday-by-hour matrix per service (all 24 hour columns)."""
    if metric not in MATRIX_METRICS:
        raise ValueError(f"metric must be one of {MATRIX_METRICS}")
    return _matrix(heatmap, SERVICE, metric)


def on_time_matrix(rates: DataFrame) -> DataFrame:
    """On-time percentage as a weekday-by-hour matrix per mode and route."""
    return _matrix(rates.filter(F.col("route").isNotNull()), ["mode", "route"], "pct_on_time")


def list_modes(stats: DataFrame) -> DataFrame:
    """Distinct modes with title-case labels, numbered in code-point order.

    The number of modes is tiny, so the sorted list of all modes is a scalar
    subquery and each mode's position is its place in that list; no window
    over the whole table is needed.
    """
    modes = stats.filter(F.col("mode").isNotNull()).select("mode").distinct()
    ordered = modes.select(F.array_sort(F.collect_list("mode"))).scalar()
    return modes.select("mode", mode_label("mode").alias("label"),
                        F.array_position(ordered, F.col("mode")).cast("long").alias("position"))


def list_routes(stats: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Each mode's routes with labels: numeric labels first by value, then by label."""
    routes = (stats.filter(F.col("mode").isNotNull() & F.col("route").isNotNull())
                   .select("mode", "route").distinct()
                   .withColumn("label", route_label("route", labels)))
    w = Window.partitionBy("mode").orderBy(numeric_label_key("label").asc_nulls_last(), "label", "route")
    return routes.withColumn("position", F.row_number().over(w).cast("long"))


def list_destinations(stats: DataFrame) -> DataFrame:
    """Destinations per mode and route, numbered in code-point order."""
    d = (stats.filter(F.col("mode").isNotNull() & F.col("route").isNotNull()
                      & F.col("destination").isNotNull())
              .select("mode", "route", "destination").distinct())
    w = Window.partitionBy("mode", "route").orderBy("destination")
    return d.withColumn("position", F.row_number().over(w).cast("long"))


def list_stops(stats: DataFrame) -> DataFrame:
    """Stop names per mode, route and destination with the sorted distinct ids carrying each."""
    s = (stats.filter(F.col("mode").isNotNull() & F.col("route").isNotNull()
                      & F.col("destination").isNotNull())
              .groupBy("mode", "route", "destination", "stop_name")
              .agg(F.sort_array(F.collect_set("stop_id")).alias("stop_ids")))
    w = Window.partitionBy("mode", "route", "destination").orderBy(F.col("stop_name").asc_nulls_last())
    return s.withColumn("position", F.row_number().over(w).cast("long"))


# Presentation order of each result, applied when a caller shows it (stored
# tables are written unsorted). NULLs sort last, as in the dashboard.
DISPLAY_ORDER = {
    "arrival_history": [("collected_at", False)],
    "on_time_by_route_hour": [("mode", True), ("route", True), ("day_of_week", True), ("hour_of_day", True)],
    "headway_heatmap": [("day_of_week", True), ("hour_of_day", True)],
    "headway_trend": [("collected_date", True)],
    "list_modes": [("mode", True)],
    "list_destinations": [("destination", True)],
    "list_stops": [("stop_name", True)],
}


def order_for_display(df: DataFrame, result: str) -> DataFrame:
    """Sort a result the way the dashboard shows it (NULLs last)."""
    cols = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last()
            for c, asc in DISPLAY_ORDER[result]]
    return df.orderBy(*cols)
