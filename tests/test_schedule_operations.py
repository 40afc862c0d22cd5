"""Schedule and operations queries against independent DuckDB statements."""

import json

import pytest

from compare import assert_same_rows, duckdb_result
from transitlens.plans import analysis, operations, schedule
from transitlens.plans import reference_sql as R

CASES = [
    (schedule, "gtfs_scheduled_arrivals"), (schedule, "gtfs_service_days"),
    (schedule, "gtfs_trips_per_route_day"), (schedule, "scheduled_headways"),
    (schedule, "stop_headway_map"), (schedule, "unknown_stops"), (operations, "raw_row_counts"),
    (operations, "poll_coverage"), (operations, "duplicate_raw_rows"), (operations, "backfill_report"),
    (operations, "stop_name_variants"), (operations, "quality_checks"),
    (schedule, "service_delivered"), (schedule, "schedule_check"), (analysis, "transfer_waits"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, folder, module, name):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(module, name)(spark, d), duckdb_result(d, getattr(R, name.upper() + "_SQL")))


def test_broken_schedule_rows_are_set_aside(spark, tmp_path):
    """Schedule rows made up for the test, with one fault of each kind and some that only look like one."""
    tables = {
        "stops": ("stop_id string, parent_station string", [("s1", None), ("s2", "s1"), ("s3", "S1")]),
        "routes": ("route_id string", [("r",)]),
        "trips": ("trip_id string, route_id string, service_id string",
                  [("t1", "r", "c"), ("t2", "R", "d"), ("t3", "r", "e"), ("t3", "r", "e")]),
        "stop_times": ("trip_id string, stop_id string, arrival_time string, departure_time string, stop_sequence string", [
            ("t1", "s1", "23:50:00", "24:10:00", "9"), ("t1", "s2", "24:05:00", None, "10"), ("t1", "s2", "24:10:00", None, "11"),
            ("t1", "s2", "9:00:00", "9:00:60", "x"), ("t9", "s1", None, None, "1"), ("t1", "s9", "8:00:00\n", None, "1"),
            ("t2", "s1", "10:00:00", "10:00:00", "1"), ("t2", "s1", "9:59:00", "9:59:00", "1"), ("t2", "s1", "9:59:00", "9:00:00", "2")]),
        "calendar": ("service_id string, start_date string, end_date string",
                     [("c", "20260301", "20260228"), ("c2", "20260301", "20260301"), ("c3", "2026", "1999")]),
        "calendar_dates": ("service_id string", [("d",)]),
    }
    for name, (kind, rows) in tables.items():
        spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/gtfs_{name}.parquet")
    found = schedule.schedule_check(spark, str(tmp_path), f"{tmp_path}/quarantine")
    assert {(r.check_name, r.failures, r.passed) for r in found.collect()} == {
        ("unknown_trip", 1, False), ("unknown_stop", 1, False), ("bad_time", 2, False), ("time_order", 2, False),
        ("unknown_route", 1, False), ("unknown_service", 2, False), ("unknown_parent", 1, False), ("reversed_dates", 1, False)}
    kept = spark.read.parquet(f"{tmp_path}/quarantine").where("check_name = 'time_order'").collect()
    assert {json.loads(r.row)["arrival_time"] for r in kept} == {"24:05:00", "9:59:00"}
