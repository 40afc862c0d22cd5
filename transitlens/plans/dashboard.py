"""Dashboard jobs: heatmaps, trend, summary, matrices and selector lists.

All read the full build of the headway statistics (or on-time) mart of a data
folder. Parameters default to the dashboard's choices.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import explore
from transitlens.plans.marts import stored_mart


def headway_stats_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_mart(spark, data_dir, "headway_stats")


def on_time_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_mart(spark, data_dir, "on_time_by_route_hour")

DEFAULT_AS_OF = "2026-03-28"


def headway_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.headway_heatmap(headway_stats_frame(spark, data_dir))


def heatmap_weekdays_recent(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            days: int = 7) -> DataFrame:
    """Weekday heatmap over collection dates from ``as_of - days`` on (7 days span 8 dates)."""
    stats = headway_stats_frame(spark, data_dir)
    chosen = explore.filter_recent(explore.filter_day_type(stats, "weekdays"), days, as_of)
    return explore.headway_heatmap(chosen, services_from=stats)


def heatmap_weekends(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = headway_stats_frame(spark, data_dir)
    return explore.headway_heatmap(explore.filter_day_type(stats, "weekends"), services_from=stats)


def headway_trend(spark: SparkSession, data_dir: str, weekdays: Iterable[int] | None = None,
                  hours: tuple[int, int] = (0, 23)) -> DataFrame:
    return explore.headway_trend(headway_stats_frame(spark, data_dir), weekdays, hours)


def headway_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.headway_summary(headway_heatmap(spark, data_dir))


def service_view(spark: SparkSession, data_dir: str, mode: str | None = None, route: str | None = None,
                 destination: str | None = None, stop_name: str | None = None, day_type: str | None = None,
                 recent_days: int | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The page of one service: summary, cells and trend. What isn't chosen is taken from the first match."""
    stats = headway_stats_frame(spark, data_dir)
    given = {"mode": mode, "route": route, "destination": destination, "stop_name": stop_name}
    service = explore.first_service(stats, {name: value for name, value in given.items() if value is not None})
    shown = explore.filter_recent(explore.filter_day_type(stats, day_type), recent_days, as_of)
    return explore.service_view(shown, service)


def heatmap_matrix(spark: SparkSession, data_dir: str, metric: str = "avg_headway_minutes") -> DataFrame:
    return explore.heatmap_matrix(headway_heatmap(spark, data_dir), metric)


def on_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.on_time_matrix(on_time_frame(spark, data_dir))


def list_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.list_modes(headway_stats_frame(spark, data_dir))


def list_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.list_routes(headway_stats_frame(spark, data_dir))


def list_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.list_destinations(headway_stats_frame(spark, data_dir))


def list_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.list_stops(headway_stats_frame(spark, data_dir))
