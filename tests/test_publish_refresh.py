"""Publishing gate, mart round trips and the scheduled refresh end to end."""

import logging

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from transitlens.functions.labels import TRAIN_ROUTE_CODES
from transitlens.plans import marts, publish
from transitlens.sources.tables import (
     read_raw_bus, read_raw_train)


@pytest.fixture(scope="module")
def clean_dir(spark, sf0001, tmp_path_factory):
    """A data folder whose raw rows pass every data check (rows the test derives from sf0.001)."""
    d = str(tmp_path_factory.mktemp("clean"))
    train = read_raw_train(spark, sf0001).filter(
        F.col("run_number").isNotNull() & F.col("route").isin(TRAIN_ROUTE_CODES))
    bus = read_raw_bus(spark, sf0001).filter(F.col("route").isNotNull() & F.col("stop_id").isNotNull())
    train.write.parquet(f"{d}/raw_train_arrivals.parquet")
    bus.write.parquet(f"{d}/raw_bus_predictions.parquet")
    return d


def test_publish_only_when_checks_pass(spark, sf0001, clean_dir, tmp_path):
    refused = publish.publish_marts(spark, sf0001, str(tmp_path / "dirty")).collect()
    assert all(not r["published"] and r["row_count"] is None for r in refused)
    assert publish.open_mart(spark, "headway_stats", str(tmp_path / "dirty")).count() == 0
    done = {r["mart_name"]: r for r in publish.publish_marts(spark, clean_dir, str(tmp_path / "clean")).collect()}
    assert all(r["published"] for r in done.values())
    assert done["headway_stats"]["row_count"] == marts.headway_stats_frame(spark, clean_dir).count()
    assert done["arrival_history"]["row_count"] == marts.history_frame(spark, clean_dir).count()


def test_export_round_trip_and_missing_mart(spark, sf0001, tmp_path, caplog):
    root = str(tmp_path / "exported")
    counts = {r["mart_name"]: r["row_count"] for r in publish.export_marts(spark, sf0001, root).collect()}
    for name, built in [("on_time_by_route_hour", marts.on_time_frame(spark, sf0001)),
                        ("arrival_history", marts.history_frame(spark, sf0001)),
                        ("headway_stats", marts.headway_stats_frame(spark, sf0001))]:
        opened = publish.open_mart(spark, name, root)
        assert opened.dtypes == built.dtypes
        assert counts[name] == opened.count()
        assert rows_of(opened.toPandas(), opened.columns) == rows_of(built.toPandas(), built.columns)
        assert spark.table(name).count() == counts[name]
    with caplog.at_level(logging.WARNING):
        missing = publish.open_mart(spark, "on_time_by_route_hour", str(tmp_path / "nowhere"))
    assert missing.count() == 0 and missing.columns == marts.on_time_frame(spark, sf0001).columns
    assert "missing" in caplog.text


STATS, HISTORY, RATES = "headway_stats", "arrival_history", "on_time_by_route_hour"


def content(df):
    return rows_of(df.toPandas(), df.columns)
