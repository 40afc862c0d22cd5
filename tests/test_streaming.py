"""Streams equal their batch builds across batch boundaries, replays and restarts."""

import datetime as dt
import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import rows_of
from transitlens.operators import on_time as ot_ops
from transitlens.operators.visits import HISTORY_COLUMNS
from transitlens.plans.marts import history_frame, on_time_frame
from transitlens.sources.tables import (
    PAYLOAD_SCHEMA, RAW_TRAIN_COLUMNS)
from transitlens.streaming.on_time import OnTimeState, bus_candidates, train_candidates


def _land_by_day(src, folder, days):
    """Split a table into one landed file per collection day (in landing order)."""
    t = pq.read_table(src)
    dates = t.column("collected_at").cast("date32").to_pylist()
    for i, day in enumerate(days):
        idx = [j for j, d in enumerate(dates) if d == day]
        pq.write_table(t.take(idx), f"{folder}/part-{i:03d}.parquet")


def _days(path):
    return sorted({d for d in pq.read_table(path).column("collected_at").cast("date32").to_pylist()})


def _landing(data_root, name, first=None):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{data_root}/sf0.001/{name}.parquet"
    days = _days(src)
    _land_by_day(src, folder, days if first is None else days[:first])
    return folder, src, days


def test_on_time_state_replay_is_idempotent(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = OnTimeState(spark, root)
    raw_t = spark.read.parquet(f"{sf0001}/raw_train_arrivals.parquet")
    raw_b = spark.read.parquet(f"{sf0001}/raw_bus_predictions.parquet")
    batch = train_candidates(raw_t).unionByName(bus_candidates(raw_b))
    state.merge(batch)
    state.merge(batch)
    cols = ot_ops.RATE_COLUMNS
    assert rows_of(state.rates().toPandas(), cols) == rows_of(on_time_frame(spark, sf0001).toPandas(), cols)


def _break_off(state, batch):
    """Merge a batch whose new version can't be written."""
    commit = state.marts.commit

    def fail(*_, **__):
        raise OSError("no space left")

    state.marts.commit = fail
    with pytest.raises(OSError):
        state.merge(batch)
    state.marts.commit = commit


def odd_observations():
    return F.minute("collected_at") % 2 == 1
