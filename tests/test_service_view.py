"""The page of one service, against values worked out by hand."""

import datetime as dt

import pytest

from transitlens.operators import explore
from transitlens.sources.tables import MART_SCHEMAS

CLARK = ["bus", "22", "North", "Clark"]


@pytest.fixture(scope="module")
def stats(spark):
    def row(route, stop_id, name, destination, hour, weekday, day, n, mean, p90, worst):
        return ("bus", route, stop_id, name, destination, hour, weekday, "", dt.date(2026, 3, day), n, mean, p90, worst)

    return spark.createDataFrame([
        row("22", "s1", "Clark", "North", 8, 1, 2, 2, 10.0, 12.0, 15),
        row("22", "s1", "Clark St", "North", 8, 1, 9, 1, 4.0, 4.0, 4),  # the same stop in another spelling
        row("22", "s2", "Clark", "North", 9, 6, 7, 1, 7.0, 7.0, 7),
        row("9", "s3", "Ashland", "South", 8, 1, 2, 1, 20.0, 20.0, 20),
        row("1", None, "Unknown", "South", 8, 1, 2, 1, 20.0, 20.0, 20),
    ], MART_SCHEMAS["headway_stats"])


def view(stats, service):
    columns = ["part", "hour_of_day", "day_of_week", "collected_date", *explore.MEASURES]
    rows = explore.service_view(stats, service).collect()
    assert all([row[name] for name in explore.SERVICE] == [service[name] for name in explore.SERVICE] for row in rows)
    return sorted((tuple(row[name] for name in columns) for row in rows), key=str)


def test_cells_days_and_summary(stats):
    service = explore.first_service(stats, {"route": "22"})
    assert [service[name] for name in explore.SERVICE] == CLARK
    assert view(stats, service) == sorted([
        ("cell", 8, 1, None, 3, 8.0, 9.3, 15), ("cell", 9, 6, None, 1, 7.0, 7.0, 7),
        ("day", None, None, dt.date(2026, 3, 2), 2, 10.0, 12.0, 15),
        ("day", None, None, dt.date(2026, 3, 7), 1, 7.0, 7.0, 7),
        ("day", None, None, dt.date(2026, 3, 9), 1, 4.0, 4.0, 4),
        ("summary", None, None, None, 4, 7.8, 8.7, 15)], key=str)
    weekend = explore.filter_day_type(stats, "weekends")
    assert [row[0] for row in view(weekend, service)] == ["cell", "day", "summary"]


def test_first_service_follows_the_selector_lists(stats):
    assert explore.first_service(stats, {})["route"] == "9"


def test_choices_without_rows(stats):
    nothing = [("summary", None, None, None, 0, None, None, None)]
    assert view(stats, explore.first_service(stats, {"route": "22", "stop_name": "Nowhere"})) == nothing
    none = stats.limit(0)
    assert view(none, explore.first_service(none, {"route": "22"})) == nothing
    assert explore.service_view(none, explore.first_service(none, {})).count() == 0
