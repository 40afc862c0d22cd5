"""Analyses and dashboard queries against independent DuckDB statements."""

import pytest

from compare import assert_same_rows, duckdb_result
from transitlens.plans import analysis, dashboard
from transitlens.plans import reference_sql as R

CASES = [
    (analysis, "service_gaps"), (analysis, "bus_bunching"), (analysis, "headway_regularity"),
    (analysis, "expected_wait"), (analysis, "headway_percentiles"), (analysis, "route_headway_rollup"),
    (analysis, "worst_waits_top10"), (analysis, "route_on_time_summary"),
    (analysis, "on_time_daily_trend"), (analysis, "delay_rate_by_stop"),
    (analysis, "prediction_lead_times"), (analysis, "prediction_stability"),
    (analysis, "daily_visit_counts"), (analysis, "vehicle_daily_activity"),
    (analysis, "prediction_error_by_lead"), (analysis, "stop_on_time_by_hour"),
    (dashboard, "headway_heatmap"), (dashboard, "heatmap_weekdays_recent"),
    (dashboard, "heatmap_weekends"), (dashboard, "headway_trend"), (dashboard, "headway_summary"),
    (dashboard, "heatmap_matrix"), (dashboard, "on_time_matrix"), (dashboard, "list_modes"),
    (dashboard, "list_routes"), (dashboard, "list_destinations"), (dashboard, "list_stops"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, sf001, module, name):
    got = getattr(module, name)(spark, sf001)
    want = duckdb_result(sf001, getattr(R, name.upper() + "_SQL"))
    assert_same_rows(got, want)
