"""Jobs deal rows out before they sort or gather them: a compact file can hold more rows than fit in one task."""

import datetime as dt
import re

import pytest

from transitlens.operators import headways, monitoring, on_time, visits
from transitlens.sources.tables import MART_SCHEMAS, RAW_BUS_SCHEMA, RAW_TRAIN_SCHEMA
from transitlens.plans import marts


def steps_before_first_shuffle(df, *names):
    """The plan's steps with one of ``names`` that have no shuffle below them."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depths = [next((i for i, c in enumerate(line) if c.isalpha()), 0) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if line[depths[i]:].split("(")[0].split(" ")[0] in names:
            below = []
            for depth, other in zip(depths[i + 1:], lines[i + 1:]):
                if depth <= depths[i]:
                    break
                below.append(other)
            if not any("Exchange" in other for other in below):
                found.append(line)
    return found


SORTS = ("Sort", "SortAggregate", "ObjectHashAggregate")


def test_visits_sort_only_dealt_out_rows(spark, sf0001):
    assert not steps_before_first_shuffle(visits.visit_hours(marts.combined_frame(spark, sf0001)), *SORTS)


def test_observations_sort_only_dealt_out_rows(spark, sf0001):
    assert not steps_before_first_shuffle(on_time.observations(*marts.staged(spark, sf0001)), *SORTS)


@pytest.mark.parametrize("job", [headways.headway_stats, headways.headway_percentiles,
                                 headways.approx_headway_percentiles, headways.route_headway_rollup])
def test_percentiles_sort_only_dealt_out_rows(spark, tmp_path, job):
    columns = MART_SCHEMAS["headway_stats"].split(", observation_count")[0]
    spark.createDataFrame([], f"{columns}, headway_minutes bigint").write.parquet(f"{tmp_path}/headways")
    assert not steps_before_first_shuffle(job(spark.read.parquet(f"{tmp_path}/headways")), *SORTS)


def test_route_profile_weighs_repeated_headways(spark):
    rows = [("bus", "8", 7, 1, m) for m in (4, 4, 4, 10, 20)]
    hw = spark.createDataFrame(rows, "mode string, route string, hour_of_day bigint, day_of_week bigint, headway_minutes bigint")
    assert [tuple(r)[4:] for r in headways.route_headway_rollup(hw).collect()] == [(5, 8.4, 16.0, 20)]


def test_copies_are_counted_after_rows_are_dealt_out(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_bus_predictions.parquet")
    assert not steps_before_first_shuffle(monitoring.duplicate_rows(raw, "bus"), "HashAggregate", *SORTS)


def shuffled_columns(df):
    """The names of the columns that each shuffle of the plan moves."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [re.findall(r"(\w+)#", row) for row in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]


def handmade_stages(spark, folder):
    """Staged rows of a data folder that holds one bus, predicted twice for one arrival, and no trains."""
    due = dt.datetime(2026, 3, 2, 8, 10)
    rows = [("1", "8", "North", "7", "Main St", "Loop", due, due - dt.timedelta(minutes=m), False, "A", due - dt.timedelta(minutes=m))
            for m in (9, 4)]
    spark.createDataFrame(rows, RAW_BUS_SCHEMA).write.parquet(f"{folder}/raw_bus_predictions.parquet")
    spark.createDataFrame([], RAW_TRAIN_SCHEMA).write.parquet(f"{folder}/raw_train_arrivals.parquet")
    return marts.staged(spark, str(folder))


def test_observations_are_moved_without_derived_columns(spark, tmp_path):
    moved = shuffled_columns(on_time.observations(*handmade_stages(spark, tmp_path)))
    assert moved and not any({"day_name", "hour_of_day", "day_of_week"} & set(columns) for columns in moved)


def test_gaps_move_each_service_key_once(spark, tmp_path):
    spark.createDataFrame([], MART_SCHEMAS["arrival_history"]).write.parquet(f"{tmp_path}/visits")
    moved = shuffled_columns(headways.headways(spark.read.parquet(f"{tmp_path}/visits")))
    assert moved and not any({"route", "destination"} & set(columns) for columns in moved)


def test_visit_table_is_formed_without_storing_hours(spark, tmp_path):
    handmade_stages(spark, tmp_path)
    assert marts.arrival_history(spark, str(tmp_path)).count() == 1
    stored = {name for _, folder, name, _ in marts._STORED if folder == str(tmp_path)}
    assert stored == {"arrival_history"}


def test_visits_are_formed_with_one_sort(spark, tmp_path):
    plan = visits.arrival_history(*handmade_stages(spark, tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_visit_keeps_its_latest_row_from_any_hour(spark, tmp_path):
    """Made-up polls of one bus: the first visit's latest row is due in the earlier of its two hours."""
    def row(due, collected):
        return ("1", "8", "North", "7", "Main St", "Loop", due, due - dt.timedelta(minutes=9), False, "A", collected)
    day = dt.datetime(2026, 3, 2)
    first, moved, later = (day + dt.timedelta(hours=h, minutes=m) for h, m in ((8, 55), (9, 5), (11, 0)))
    rows = [row(first, first), row(moved, first - dt.timedelta(minutes=5)), row(later, first - dt.timedelta(minutes=1))]
    spark.createDataFrame(rows, RAW_BUS_SCHEMA).write.parquet(f"{tmp_path}/raw_bus_predictions.parquet")
    spark.createDataFrame([], RAW_TRAIN_SCHEMA).write.parquet(f"{tmp_path}/raw_train_arrivals.parquet")
    history = visits.arrival_history(*marts.staged(spark, str(tmp_path)))
    assert sorted(r["predicted_arrival"] for r in history.collect()) == [first, later]
