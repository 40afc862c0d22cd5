"""Timetable queries: scheduled arrivals, service calendar, planned headways.

Schedule values stay text; dates (YYYYMMDD) and times (H:MM:SS, hours past
23 for after-midnight service) are parsed only where a query needs them, and
rows that do not parse are left out of those queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.time import epoch_second
from transitlens.operators.sequence import with_previous

WEEKDAY_COLUMNS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]

_TIME = r"^(\d+):([0-5]\d):([0-5]\d)$"


def scheduled_arrivals(stop_times: DataFrame, stops: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per scheduled stop of a trip, with stop and trip attributes (inner joins)."""
    st = stop_times.select("trip_id", "stop_id", F.col("arrival_time").alias("scheduled_arrival_time"),
                           F.col("departure_time").alias("scheduled_departure_time"), "stop_sequence")
    s = stops.select("stop_id", "stop_name", "stop_lat", "stop_lon")
    t = trips.select("trip_id", "route_id", "direction_id", "service_id")
    return (st.join(s, "stop_id", "inner").join(t, "trip_id", "inner")
              .select("trip_id", "stop_id", "scheduled_arrival_time", "scheduled_departure_time",
                      "stop_sequence", "stop_name", "stop_lat", "stop_lon", "route_id",
                      "direction_id", "service_id"))


def _date(text: str):
    return F.when(F.col(text).rlike(r"^\d{8}$"), F.try_to_date(F.col(text), "yyyyMMdd"))


def service_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Every (service_id, service_date) on which a service runs.

    Weekly patterns between start and end date, minus removals (type '2'),
    plus additions (type '1'). Each calendar row expands to at most its date
    span, so the work grows with services times days, not with trips.
    """
    cal = calendar.select("service_id", _date("start_date").alias("_s"), _date("end_date").alias("_e"),
                          *WEEKDAY_COLUMNS).filter(F.col("_s") <= F.col("_e"))
    days = cal.select("service_id", F.explode(F.sequence("_s", "_e")).alias("service_date"), *WEEKDAY_COLUMNS)
    flags = F.array(*[F.col(c) for c in WEEKDAY_COLUMNS])
    weekly = (days.filter(F.element_at(flags, F.dayofweek("service_date")) == F.lit("1"))
                  .select("service_id", "service_date"))
    exc = (calendar_dates.select("service_id", _date("date").alias("service_date"), "exception_type")
                         .filter(F.col("service_date").isNotNull()))
    removed = exc.filter(F.col("exception_type") == "2").select("service_id", "service_date")
    added = exc.filter(F.col("exception_type") == "1").select("service_id", "service_date")
    return (weekly.join(removed, ["service_id", "service_date"], "left_anti")
                  .unionByName(added).distinct())


def trips_per_route_day(trips: DataFrame, days: DataFrame, routes: DataFrame) -> DataFrame:
    """Scheduled trips per route and date; trips are counted per service before expanding dates."""
    per_service = trips.groupBy("route_id", "service_id").agg(F.count(F.lit(1)).alias("_trips"))
    return (per_service.join(days, "service_id", "inner")
                       .groupBy("route_id", "service_date").agg(F.sum("_trips").alias("trips"))
                       .join(routes.select("route_id", "route_type"), "route_id", "inner")
                       .select("route_id", "route_type", "service_date", F.col("trips").cast("long")))


def arrival_seconds(text: str = "arrival_time"):
    """Seconds after the service day's midnight for H:MM:SS text; NULL if it does not parse."""
    c = F.col(text)
    h = F.regexp_extract(c, _TIME, 1).try_cast("long")
    m = F.regexp_extract(c, _TIME, 2).try_cast("long")
    s = F.regexp_extract(c, _TIME, 3).try_cast("long")
    return F.when(c.rlike(_TIME), h * 3600 + m * 60 + s)


PLANNED_KEYS = ["route_id", "direction_id", "stop_id", "service_id"]


def planned_gaps(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Scheduled arrivals with the gap in seconds to the previous arrival of the same group.

    Groups are (route, direction, stop, service); repeated identical stop
    time lines count once. Uses the bucketed ordered-sequence operator, so a
    very busy stop is split by hour.
    """
    st = stop_times.distinct().select("trip_id", "stop_id", arrival_seconds().alias("arrival_seconds"))
    rows = (st.filter(F.col("arrival_seconds").isNotNull())
              .join(trips.select("trip_id", "route_id", "direction_id", "service_id"), "trip_id", "inner"))
    rows = with_previous(rows, PLANNED_KEYS, "arrival_seconds", [F.col("trip_id").asc_nulls_last()],
                         out="prev_seconds")
    return rows.withColumns({"hour": F.floor(F.col("arrival_seconds") / 3600).cast("long"),
                             "gap_seconds": F.col("arrival_seconds") - F.col("prev_seconds")})


def scheduled_headways(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Planned arrivals and gaps per route, direction, stop, service and hour of the later arrival."""
    gap_min = F.col("gap_seconds") / F.lit(60.0)
    return (planned_gaps(stop_times, trips)
            .groupBy(*PLANNED_KEYS, "hour")
            .agg(F.count(F.lit(1)).alias("scheduled_arrivals"),
                 F.count("gap_seconds").alias("gaps"),
                 F.avg(gap_min).alias("mean_gap_minutes"),
                 F.max(gap_min).alias("max_gap_minutes")))


def headway_vs_schedule(hw: DataFrame, stop_times: DataFrame, trips: DataFrame, days: DataFrame) -> DataFrame:
    """Observed against planned headways per mode, route, stop and hour of day.

    Scheduled arrivals are placed on the dates their service runs (a time past
    24:00:00 falls on the next date), and gaps are taken over all services of a
    route, direction and stop together. Both sides count gaps of 1 to 120
    minutes, by the later arrival's date and hour. Dates without any observed
    headway are left out; on the others, hours that were planned but in which
    nothing was observed count with no observed headways. The mode of a route
    that was never observed is NULL.
    """
    obs = (hw.select("mode", "route", "stop_id", F.to_date("predicted_arrival").alias("day"),
                     F.hour("predicted_arrival").cast("long").alias("hour_of_day"), "headway_minutes")
             .groupBy("mode", "route", "stop_id", "day", "hour_of_day")
             .agg(F.count(F.lit(1)).alias("observed_gaps"), F.sum("headway_minutes").alias("_observed_sum")))
    # A gap may begin on the day before. Services are placed on dates, and other dates dropped, before stop times are joined.
    dates = obs.select(F.explode(F.array("day", F.date_sub("day", 1))).alias("_date")).distinct()
    later = F.floor(arrival_seconds() / 86400).cast("int").alias("_later")
    placed = (stop_times.select("trip_id", later).where("_later is not null").distinct()
              .join(trips.select("trip_id", "service_id"), "trip_id").select("service_id", "_later").distinct()
              .join(days, "service_id").withColumn("_date", F.date_add("service_date", F.col("_later")))
              .join(dates, "_date", "left_semi").select("service_id", "_later", "_date"))
    st = stop_times.distinct().select("trip_id", "stop_id", arrival_seconds().alias("_seconds"), later)
    runs = (st.filter(F.col("_seconds").isNotNull())
              .join(trips.select("trip_id", "route_id", "direction_id", "service_id"), "trip_id")
              .join(placed, ["service_id", "_later"])
              .withColumn("arrival_seconds", F.datediff("_date", F.lit("1970-01-01").cast("date")).cast("long")
                          * 86400 + F.col("_seconds") % 86400))
    runs = with_previous(runs, ["route_id", "direction_id", "stop_id"], "arrival_seconds",
                         [F.col("trip_id").asc_nulls_last()], out="prev_seconds")
    gap = F.col("arrival_seconds") - F.col("prev_seconds")
    plan = (runs.filter(gap.between(60, 7200))
                .groupBy(F.col("route_id").alias("route"), "stop_id",
                         F.date_add(F.lit("1970-01-01").cast("date"),
                                    F.floor(F.col("arrival_seconds") / 86400).cast("int")).alias("day"),
                         (F.floor(F.col("arrival_seconds") / 3600) % 24).cast("long").alias("hour_of_day"))
                .agg(F.count(F.lit(1)).alias("planned_gaps"), F.sum(gap).alias("_planned_sum")))
    modes = obs.select("route", F.col("mode").alias("_mode")).distinct()
    plan = plan.join(obs.select("day").distinct(), "day", "left_semi").join(modes, "route", "left")
    both = (plan.alias("p").join(obs.alias("o"), (F.col("p._mode") == F.col("o.mode")) & F.expr(
                "p.route = o.route AND p.stop_id = o.stop_id AND p.day = o.day AND p.hour_of_day = o.hour_of_day"), "left")
                .select(F.col("p._mode").alias("mode"), "p.route", "p.stop_id", "p.day", "p.hour_of_day", "planned_gaps",
                        "_planned_sum", F.coalesce("observed_gaps", F.lit(0)).alias("observed_gaps"), "_observed_sum"))
    out = (both.groupBy("mode", "route", "stop_id", "hour_of_day")
               .agg(F.countDistinct("day").alias("service_days"),
                    F.sum("observed_gaps").alias("observed_headways"),
                    F.try_divide(F.sum("_observed_sum"), F.sum("observed_gaps")).alias("observed_mean_minutes"),
                    F.sum("planned_gaps").alias("planned_headways"),
                    (F.sum("_planned_sum") / F.sum("planned_gaps") / 60.0).alias("planned_mean_minutes")))
    return out.withColumn("observed_to_planned",
                          F.col("observed_mean_minutes") / F.col("planned_mean_minutes"))


def stop_headway_map(hw: DataFrame, stops: DataFrame) -> DataFrame:
    """Per observed stop with known coordinates: headway count, mean and routes served."""
    per_stop = (hw.groupBy("mode", "stop_id")
                  .agg(F.count(F.lit(1)).alias("observation_count"),
                       F.avg(F.col("headway_minutes").cast("double")).alias("mean_headway_minutes"),
                       F.sort_array(F.collect_set("route")).alias("routes")))
    s = stops.select("stop_id", "stop_name", F.col("stop_lat").try_cast("double").alias("stop_lat"),
                     F.col("stop_lon").try_cast("double").alias("stop_lon"))
    return (per_stop.join(s, "stop_id", "inner")
                    .select("mode", "stop_id", "stop_name", "stop_lat", "stop_lon", "observation_count",
                            "mean_headway_minutes", "routes"))


def service_delivered(history: DataFrame, stop_times: DataFrame, trips: DataFrame, days: DataFrame) -> DataFrame:
    """Planned arrivals and observed visits per route, stop and date.

    Planned arrivals count at stops that were observed at all and from the
    first to the last observed arrival. They are counted per service before
    dates are joined, so stop times are never multiplied by dates; the counts
    of the first and last date leave out what lies before or after.
    """
    bounds = history.agg(F.min("predicted_arrival").alias("first"), F.max("predicted_arrival").alias("last")).select(
        F.to_date("first").alias("first_date"), (epoch_second("first") % 86400).alias("first_second"),
        F.to_date("last").alias("last_date"), (epoch_second("last") % 86400).alias("last_second"))
    first_date, first_second, last_date, last_second = bounds.first()
    seconds = F.col("seconds") % 86400
    begun, over = seconds >= F.lit(first_second), seconds <= F.lit(last_second)
    lines = (stop_times.distinct().select("trip_id", "stop_id", arrival_seconds().alias("seconds"))
             .where(F.col("seconds").isNotNull()).join(history.select("stop_id").distinct(), "stop_id", "left_semi"))
    counts = (lines.join(trips.select("trip_id", F.col("route_id").alias("route"), "service_id").distinct(), "trip_id")
              .groupBy("route", "stop_id", "service_id", F.floor(F.col("seconds") / 86400).cast("int").alias("later"))
              .agg(F.count(F.lit(1)).alias("all"), F.count_if(begun).alias("begun"), F.count_if(over).alias("over"),
                   F.count_if(begun & over).alias("both")))
    date = F.date_add("service_date", F.col("later"))
    count = (F.when((date == F.lit(first_date)) & (date == F.lit(last_date)), F.col("both"))
             .when(date == F.lit(first_date), F.col("begun")).when(date == F.lit(last_date), F.col("over")).otherwise(F.col("all")))
    keys = ["route", "stop_id", "arrival_date"]
    planned = (counts.join(days, "service_id").where(date.between(F.lit(first_date), F.lit(last_date)))
               .groupBy("route", "stop_id", date.alias("arrival_date")).agg(F.sum(count).alias("planned_arrivals"))
               .where("planned_arrivals > 0"))
    observed = (history.where(F.col("route").isNotNull() & F.col("stop_id").isNotNull())
                .groupBy("route", "stop_id", F.to_date("predicted_arrival").alias("arrival_date"))
                .agg(F.count(F.lit(1)).alias("observed_visits")))
    return (planned.join(observed, keys, "full_outer").na.fill(0, ["planned_arrivals", "observed_visits"])
            .select(*keys, "planned_arrivals", "observed_visits",
                    F.try_divide("observed_visits", "planned_arrivals").alias("delivered_ratio")))


# What is checked between the schedule tables, in report order.
SCHEDULE_CHECKS = [
    ("gtfs_stop_times", "unknown_trip"), ("gtfs_stop_times", "unknown_stop"), ("gtfs_stop_times", "bad_time"),
    ("gtfs_stop_times", "time_order"), ("gtfs_trips", "unknown_route"), ("gtfs_trips", "unknown_service"),
    ("gtfs_stops", "unknown_parent"), ("gtfs_calendar", "reversed_dates"),
]

_CLOCK = r"^\d{1,2}:[0-5]\d:[0-5]\d\z"


def _clock(text: str) -> Column:
    return F.when(F.col(text).rlike(_CLOCK), arrival_seconds(text))


def out_of_order(stop_times: DataFrame) -> DataFrame:
    """Stop times whose arrival lies before a departure from an earlier stop of the trip.

    Departures are first reduced to the latest for each place in a trip; a
    running maximum over these places then stands for all stops before.
    """
    number = F.when(F.col("stop_sequence").rlike(r"^\d+\z"), F.col("stop_sequence").try_cast("long"))
    rows = stop_times.withColumns({"_place": number, "_arrival": _clock("arrival_time"), "_departure": _clock("departure_time")})
    before = Window.partitionBy("trip_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    places = (rows.where(F.col("_place").isNotNull()).groupBy("trip_id", "_place").agg(F.max("_departure").alias("_latest"))
              .select("trip_id", "_place", F.max("_latest").over(before).alias("_before")))
    return rows.join(places, ["trip_id", "_place"]).where("_arrival < _before").select(*stop_times.columns)


def broken_rows(stops: DataFrame, routes: DataFrame, trips: DataFrame, stop_times: DataFrame, calendar: DataFrame,
                calendar_dates: DataFrame) -> DataFrame:
    """The rows that break a check between the schedule tables: table_name, check_name, row (as JSON)."""

    def unknown(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
        ids = known.select(F.col(known.columns[0]).alias("_known")).distinct()
        return rows.join(ids, F.col(column) == F.col("_known"), "left_anti")

    def bad(column: str) -> Column:
        return F.col(column).isNotNull() & ~F.col(column).rlike(_CLOCK)

    found = [
        unknown(stop_times, "trip_id", trips.select("trip_id")), unknown(stop_times, "stop_id", stops.select("stop_id")),
        stop_times.where(bad("arrival_time") | bad("departure_time")), out_of_order(stop_times),
        unknown(trips, "route_id", routes.select("route_id")),
        unknown(trips, "service_id", calendar.select("service_id").unionByName(calendar_dates.select("service_id"))),
        unknown(stops.where(F.col("parent_station").isNotNull()), "parent_station", stops.select("stop_id")),
        calendar.where(_date("end_date") < _date("start_date")),
    ]
    out = None
    for (table, check), rows in zip(SCHEDULE_CHECKS, found, strict=True):
        rows = rows.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                           F.to_json(F.struct(*rows.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out
