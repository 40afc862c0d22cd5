"""Jobs over raw logs that grow, come in several files or are refreshed more than once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlens.functions.labels import numeric_label_key
from transitlens.operators.schedule import service_days
from transitlens.plans import dashboard, marts

TABLES = ("raw_train_arrivals", "raw_bus_predictions")


@pytest.fixture
def split_dir(spark, sf0001, tmp_path):
    """The raw logs of the smallest data folder, each as a folder of three files."""
    for table in TABLES:
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_marts_follow_rows_appended_in_one_session(spark, split_dir):
    before = marts.arrival_history(spark, split_dir).count()
    assert dashboard.list_modes(spark, split_dir).count() == 2
    for table in TABLES:  # the same predictions a year later
        path = f"{split_dir}/{table}.parquet"
        rows = spark.read.parquet(path)
        later = {c: F.col(c) + F.expr("INTERVAL 364 DAYS") for c, kind in rows.dtypes if kind == "timestamp_ntz"}
        rows.withColumns(later).write.parquet(f"{path}-later")
        spark.read.parquet(f"{path}-later").write.mode("append").parquet(path)
    assert marts.arrival_history(spark, split_dir).count() == 2 * before
    staged = marts.combined_frame(spark, split_dir).count()
    assert marts.visit_numbers(spark, split_dir).count() == staged


BODY = '{"ctatt": {"eta": [{"rn": "1", "rt": "Red", "arrT": "%s", "prdt": "2026-03-02T10:00:00"}]}}'
LANDED = dt.datetime(2026, 3, 2, 10)


def test_calendar_that_ends_before_it_starts(spark):
    week = ", ".join(f"{d} string" for d in "monday tuesday wednesday thursday friday saturday sunday".split())
    calendar = spark.createDataFrame([("x", *"1111111", "20260310", "20260301"), ("y", *"1111111", "20260301", "20260301")],
                                     f"service_id string, {week}, start_date string, end_date string")
    none = spark.createDataFrame([], "service_id string, date string, exception_type string")
    assert [r.service_id for r in service_days(calendar, none).collect()] == ["y"]


def test_numeric_labels_of_any_length(spark):
    labels = ["9", "10", "007", "1" + "0" * 50, "9" * 50, "X9"]
    rows = spark.createDataFrame([(x,) for x in labels], "label string")
    ordered = rows.orderBy(numeric_label_key("label").asc_nulls_last(), "label").collect()
    assert [r.label for r in ordered] == ["007", "9", "10", "9" * 50, "1" + "0" * 50, "X9"]
