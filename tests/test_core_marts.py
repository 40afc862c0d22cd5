"""The core marts against independent DuckDB statements of the same definitions."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from transitlens.plans import marts
from transitlens.plans import reference_sql as R

CORE = ["stage_train", "stage_bus", "visit_numbers", "arrival_history", "arrival_gaps", "headways",
        "headway_stats", "train_observations", "bus_observations", "on_time_by_route_hour"]


@pytest.mark.parametrize("name", CORE)
def test_core_mart_matches_reference(spark, sf001, name):
    got = getattr(marts, name)(spark, sf001)
    want = duckdb_result(sf001, getattr(R, name.upper() + "_SQL"))
    assert_same_rows(got, want)


def test_visits_are_formed_from_one_row_an_hour(spark, sf0001):
    """Polls that move an arrival by a minute add no rows to the table that visits are formed from."""
    hours, rows = marts.stored_mart(spark, sf0001, "visit_hours"), marts.combined_frame(spark, sf0001)
    keys = ["mode", "vehicle", "stop_id", F.date_format("predicted_arrival", "yyyy-MM-dd HH")]
    assert hours.count() == rows.select(*keys).distinct().count() < rows.select(*keys[:3], "predicted_arrival").distinct().count()
    assert hours.agg(F.sum("rows")).first()[0] == rows.count()
