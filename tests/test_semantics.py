"""Hand-worked cases for the rules that are easy to get subtly wrong."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from handmade import MONDAY, at, bus_rows, train_rows, worked_trains
from transitlens.functions.labels import route_label
from transitlens.operators import explore, headways, on_time, staging, visits
from transitlens.sources.tables import RAW_BUS_SCHEMA, RAW_TRAIN_SCHEMA


def _empty_bus(spark):
    return spark.createDataFrame([], RAW_BUS_SCHEMA)


def _no_trains(spark):
    return staging.stage_train(spark.createDataFrame([], RAW_TRAIN_SCHEMA))


def test_worked_trains_end_to_end(spark):
    stg = staging.stage_train(worked_trains(spark))
    assert stg.count() == 7
    hist = visits.arrival_history(stg, staging.stage_bus(_empty_bus(spark)))
    assert sorted(r["predicted_arrival"] for r in hist.collect()) == [
        at(8, 1, 50), at(8, 6, 10), at(8, 6, 40), at(8, 16), at(8, 36), at(10, 37)]
    hw = headways.headways(hist)
    assert sorted(r["headway_minutes"] for r in hw.collect()) == [5, 10, 20]
    stats = headways.headway_stats(hw).collect()
    assert len(stats) == 1
    s = stats[0]
    assert (s["hour_of_day"], s["day_of_week"], s["observation_count"]) == (8, 1, 3)
    assert (s["avg_headway_minutes"], s["p90_headway_minutes"], s["max_headway_minutes"]) == (11.7, 18.0, 20)


def test_lead_time_and_spurious_route_filters(spark):
    made = at(8, 0)
    rows = [(str(i), "Red", "1", made + dt.timedelta(minutes=lead), made, False, False, False)
            for i, lead in enumerate([-1, 0, 90, 91])]
    rows.append(("9", "Red", "1", None, made, False, False, False))
    kept = staging.stage_train(train_rows(spark, rows)).select("minutes_away").collect()
    assert sorted(r[0] for r in kept) == [0, 90]
    night = [("a", "P", "1", at(0, 59), at(0, 50), False, False, False),
             ("b", "P", "1", at(1, 0), at(0, 50), False, False, False),
             ("c", "Red", "1", at(0, 30), at(0, 20), False, False, False),
             ("d", None, "1", at(0, 30), at(0, 20), False, False, False)]
    kept = staging.stage_train(train_rows(spark, night)).select("run_number").collect()
    assert sorted(r[0] for r in kept) == ["b", "c"]


def test_minute_boundaries_and_clocks(spark):
    sunday = MONDAY - dt.timedelta(days=1)
    bus = bus_rows(spark, [("1", "8", "Northbound", "5", at(0, 10), at(23, 55, day=sunday), False, "A")])
    b = staging.stage_bus(bus).first()
    assert (b["day_of_week"], b["hour_of_day"], b["day_name"], b["minutes_away"]) == (0, 23, "Sunday", 15)
    train = train_rows(spark, [("1", "Red", "1", at(0, 10), at(23, 55, day=sunday), False, False, False),
                               ("2", "Red", "1", at(10, 1, 0), at(10, 0, 59), False, False, False)])
    rows = {r["run_number"]: r for r in staging.stage_train(train).collect()}
    assert (rows["1"]["day_of_week"], rows["1"]["hour_of_day"]) == (1, 0)
    assert rows["2"]["minutes_away"] == 1
    assert rows["1"]["prediction_hour"] == at(0, 0)


def test_visit_gap_is_exact_inclusive_and_chained(spark):
    rows = [("7", "Red", "1", at(8, 0), at(7, 55), False, False, False),
            ("7", "Red", "1", at(9, 0), at(8, 55), False, False, False),
            ("7", "Red", "1", at(10, 0, 1), at(9, 55), False, False, False),
            ("7", "Red", "1", at(10, 0, 1), at(9, 56), False, False, False)]
    stg = staging.stage_train(train_rows(spark, rows))
    got = sorted((r["predicted_arrival"], r["visit_number"])
                 for r in visits.visit_numbers(stg, staging.stage_bus(_empty_bus(spark))).collect())
    assert [n for _, n in got] == [1, 1, 2, 2]


def test_lag_comes_before_the_headway_filter(spark):
    rows = [(str(i), "Red", "1", t, t - dt.timedelta(minutes=5), False, False, False)
            for i, t in enumerate([at(6, 0), at(9, 0), at(9, 10)])]
    hist = visits.arrival_history(staging.stage_train(train_rows(spark, rows)),
                                  staging.stage_bus(_empty_bus(spark)))
    assert [r["headway_minutes"] for r in headways.headways(hist).collect()] == [10]


def test_bus_moving_minute_is_one_visit_but_two_observations(spark):
    bus = bus_rows(spark, [("1", "8", "Northbound", "5", at(8, 5), at(7, 55), False, "A"),
                           ("1", "8", "Northbound", "5", at(8, 6), at(8, 0), False, "A")])
    stg = staging.stage_bus(bus)
    hist = visits.arrival_history(_no_trains(spark), stg)
    assert hist.count() == 1
    assert on_time.bus_observations(stg).count() == 2


def test_rounding_rules(spark):
    cells = spark.createDataFrame(
        [("bus", "8", "N", "Central", 8, 1, "Monday", 1, 10.0, 10.0, 10),
         ("bus", "8", "N", "Central", 9, 1, "Monday", 1, 10.5, 10.5, 11)],
        "mode string, route string, destination string, stop_name string, hour_of_day bigint, "
        "day_of_week bigint, day_name string, observation_count bigint, avg_headway_minutes double, "
        "p90_headway_minutes double, max_headway_minutes bigint")
    assert explore.headway_summary(cells).first()["avg_headway_minutes"] == 10.2
    stats = cells.withColumn("stop_id", F.lit("5")).withColumn("hour_of_day", F.lit(8).cast("long"))
    assert explore.headway_heatmap(stats).first()["avg_headway_minutes"] == 10.3


def test_rolled_up_p90_is_a_weighted_mean(spark):
    stats = spark.createDataFrame(
        [("train", "Red", "1", "Central", "Loop", 8, 1, "Monday", dt.date(2026, 3, 2), 3, 11.7, 18.0, 20),
         ("train", "Red", "1", "Central", "Loop", 8, 1, "Monday", dt.date(2026, 3, 3), 1, 5.0, 5.0, 5)],
        "mode string, route string, stop_id string, stop_name string, destination string, hour_of_day bigint, "
        "day_of_week bigint, day_name string, collected_date date, observation_count bigint, "
        "avg_headway_minutes double, p90_headway_minutes double, max_headway_minutes bigint")
    cell = explore.headway_heatmap(stats).first()
    assert (cell["observation_count"], cell["avg_headway_minutes"], cell["p90_headway_minutes"]) == (4, 10.0, 14.8)
    assert cell["max_headway_minutes"] == 20


def test_empty_selection_summary(spark):
    cells = explore.headway_heatmap(spark.createDataFrame(
        [], "mode string, route string, stop_id string, stop_name string, destination string, "
            "hour_of_day bigint, day_of_week bigint, day_name string, collected_date date, "
            "observation_count bigint, avg_headway_minutes double, p90_headway_minutes double, "
            "max_headway_minutes bigint"))
    row = explore.selection_summary(cells).first()
    assert row["observation_count"] == 0 and row["avg_headway_minutes"] is None


def test_recent_filter_has_no_upper_bound(spark):
    stats = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (22, 23, 30, 31)], "collected_date date")
    kept = explore.filter_recent(stats, 7, "2024-01-30").collect()
    assert sorted(r[0].day for r in kept) == [23, 30, 31]


def test_route_order_and_labels(spark):
    stats = spark.createDataFrame([("bus", r) for r in ["152", "8", "X9", "P", "Brn", "22"]],
                                  "mode string, route string")
    got = sorted((r["position"], r["label"]) for r in explore.list_routes(stats).collect())
    assert [label for _, label in got] == ["8", "22", "152", "Brown", "Purple", "X9"]
    labels = spark.createDataFrame([("brn",), (None,)], "r string").select(route_label("r")).collect()
    assert [r[0] for r in labels] == ["brn", None]


def test_gtfs_csv_load_keeps_text(spark, tmp_path):
    from transitlens.sources.gtfs import load_gtfs, read_gtfs
    src = tmp_path / "gtfs"
    src.mkdir()
    # Made-up schedule lines with a byte-order mark, leading zeros, a time past 24:00 and quotes.
    (src / "stops.txt").write_text('﻿stop_id,stop_name,stop_lat\n007,"Main ""Central"" Station",\n',
                                   encoding="utf-8")
    (src / "stop_times.txt").write_text("trip_id,arrival_time,stop_id\nt1,25:10:00,007\n", encoding="utf-8")
    counts = {r["table_name"]: r["row_count"] for r in load_gtfs(spark, str(src), str(tmp_path / "store")).collect()}
    assert counts == {"gtfs_stops": 1, "gtfs_stop_times": 1}
    stop = read_gtfs(spark, str(tmp_path / "store"), "gtfs_stops").first()
    assert stop["stop_id"] == "007" and stop["stop_name"] == 'Main "Central" Station' and stop["stop_lat"] is None
    assert read_gtfs(spark, str(tmp_path / "store"), "gtfs_stop_times").first()["arrival_time"] == "25:10:00"


def test_plans_have_no_python_udfs_and_prune_columns(spark, sf0001):
    from transitlens.plans import analysis, marts, operations
    for df in [marts.history_frame(spark, sf0001), analysis.prediction_lead_times(spark, sf0001),
               marts.on_time_frame(spark, sf0001)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    counts = operations.raw_row_counts(spark, sf0001)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<collected_at:timestamp_ntz>" in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from compare import rows_of
    from transitlens.plans import marts
    from transitlens.sources.tables import read_raw_bus, read_raw_train
    t = read_raw_train(spark, sf0001)
    b = read_raw_bus(spark, sf0001)
    one = headways.headway_stats(headways.headways(visits.arrival_history(
        staging.stage_train(t.coalesce(1)), staging.stage_bus(b.coalesce(1)))))
    many = headways.headway_stats(headways.headways(visits.arrival_history(
        staging.stage_train(t.repartition(7)), staging.stage_bus(b.repartition(5)))))
    cols = one.columns
    assert rows_of(one.toPandas(), cols) == rows_of(many.toPandas(), cols)


def test_display_order_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), ("bus",), ("train",)], "mode string")
    assert [r[0] for r in explore.order_for_display(df, "list_modes").collect()] == ["bus", "train", None]


def test_headway_vs_schedule_compares_matching_slots(spark):
    from transitlens.operators import schedule
    # Made-up timetable: route 8 at stop 5, every 10 minutes from 08:00, weekdays in March 2026,
    # plus one trip at 25:05 (01:05 the next calendar day).
    times = [f"08:{m:02d}:00" for m in range(0, 60, 10)] + ["25:05:00", "25:15:00"]
    stop_times = spark.createDataFrame([(f"t{i}", t, t, "5", "1", None) for i, t in enumerate(times)],
                                       "trip_id string, arrival_time string, departure_time string, "
                                       "stop_id string, stop_sequence string, stop_headsign string")
    trips = spark.createDataFrame([("8", "WK", f"t{i}", "0", None, None) for i in range(len(times))],
                                  "route_id string, service_id string, trip_id string, direction_id string, "
                                  "block_id string, shape_id string")
    calendar = spark.createDataFrame([("WK", "1", "1", "1", "1", "1", "0", "0", "20260301", "20260331")],
                                     "service_id string, monday string, tuesday string, wednesday string, "
                                     "thursday string, friday string, saturday string, sunday string, "
                                     "start_date string, end_date string")
    dates = spark.createDataFrame([], "service_id string, date string, exception_type string")
    days = schedule.service_days(calendar, dates)
    hw = spark.createDataFrame(
        [("bus", "8", "5", at(8, m), 12) for m in (12, 24, 36, 48)]
        + [("bus", "8", "5", at(1, 15) + dt.timedelta(days=1), 10)],
        "mode string, route string, stop_id string, predicted_arrival timestamp_ntz, headway_minutes bigint")
    got = {r["hour_of_day"]: r for r in schedule.headway_vs_schedule(hw, stop_times, trips, days).collect()}
    assert set(got) == {8, 1}
    assert got[8]["observed_mean_minutes"] == 12.0 and got[8]["planned_mean_minutes"] == 10.0
    assert abs(got[8]["observed_to_planned"] - 1.2) < 1e-9 and got[8]["service_days"] == 2
    # A gap belongs to its later arrival. 25:05 follows 08:50 by more than two hours, which is no headway;
    # 25:15 of two service days falls on dates with observations, one of them observed.
    assert got[1]["planned_mean_minutes"] == 10 and got[1]["observed_headways"] == 1
    # With the observations of hour 8 gone, the planned hour stays.
    rest = schedule.headway_vs_schedule(hw.filter("headway_minutes = 10"), stop_times, trips, days).collect()
    empty = next(r for r in rest if r["hour_of_day"] == 8)
    assert (empty["observed_headways"], empty["observed_mean_minutes"], empty["planned_headways"]) == (0, None, 5)


def test_numbering_windows_are_partitioned(spark, sf0001):
    from transitlens.plans import analysis, dashboard
    for df in [dashboard.list_routes(spark, sf0001), dashboard.list_destinations(spark, sf0001),
               dashboard.list_stops(spark, sf0001), analysis.worst_waits_top10(spark, sf0001)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and "SinglePartition" not in plan
