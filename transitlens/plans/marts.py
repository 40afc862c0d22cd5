"""Jobs that build the core marts from the raw prediction logs.

Every build of a mart (``arrival_history``, ``headways``, ``headway_stats``,
``on_time_by_route_hour``) is written under the warehouse as a new version and
switched in after the write succeeds, replacing the previous build for its
readers without ever rewriting a folder someone may be reading; the job
returns the rows as read back. Each mart is built from the stored mart before it
(visits, then headways, then statistics), so every build reads Parquet and
its lineage is one step long.

Queries over a mart (dashboard, analyses) read the copy this session stored
for the same data folder, and build and store it first when there is none.
A stored copy counts only while the raw logs have the files it was built from
(by name, size and time); new, changed or removed files lead to a new build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import threading

from transitlens.operators import headways as hw_ops
from transitlens.operators import on_time as ot_ops
from transitlens.operators import staging, visits
from transitlens.session import dataset_root
from transitlens.sources.marts import VersionedMarts
from transitlens.sources.tables import input_state, read_raw_bus, read_raw_train, table_path


def mart_root(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_root(spark, data_dir)}/marts"


RAW_TABLES = ("raw_train_arrivals", "raw_bus_predictions")

# (application id, data folder, mart, state of the raw logs) -> folder of the copy stored by this application.
_STORED: dict[tuple[str, str, str, str], str] = {}
_LOCK = threading.Lock()
_BUILD_LOCKS: dict[tuple[str, str, str, str], threading.Lock] = {}


def _stored_key(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str, str]:
    inputs = ",".join(input_state(spark, table_path(data_dir, table)) for table in RAW_TABLES)
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), name, inputs


def _store(spark: SparkSession, data_dir: str, name: str, df: DataFrame,
           partition_by: list[str] | None = None) -> DataFrame:
    """Commit ``df`` as the next version of ``name`` and remember it for the input as it was before."""
    key = _stored_key(spark, data_dir, name)
    store = VersionedMarts(spark, mart_root(spark, data_dir))
    out = store.commit(df, name, partition_by)
    with _LOCK:
        _STORED[key] = store.last_committed
    return out


def stored_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The mart as stored by this session for ``data_dir``, built and stored first if needed.

    Concurrent callers wait for one build instead of building the same mart twice.
    """
    key = _stored_key(spark, data_dir, name)
    with _LOCK:
        build_lock = _BUILD_LOCKS.setdefault(key, threading.Lock())
    with build_lock:
        with _LOCK:
            path = _STORED.get(key)
        if path is None:
            return _BUILDERS[name](spark, data_dir).select(*_COLUMNS[name])
    return spark.read.parquet(path).select(*_COLUMNS[name])


def staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged train and bus predictions of a data folder."""
    return (staging.stage_train(read_raw_train(spark, data_dir)),
            staging.stage_bus(read_raw_bus(spark, data_dir)))


def stage_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_train(read_raw_train(spark, data_dir))


def stage_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_bus(read_raw_bus(spark, data_dir))


def combined_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of both modes in one shape, with ``vehicle``."""
    return staging.combine_modes(*staged(spark, data_dir))


def visit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered visit hours (one per vehicle, stop and clock hour of arrival), stored for the session."""
    return _store(spark, data_dir, "visit_hours", visits.visit_hours(combined_frame(spark, data_dir)))


def visit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.visit_numbers(*staged(spark, data_dir))


def history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit table (the session's stored copy)."""
    return stored_mart(spark, data_dir, "arrival_history")


def headways_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible headways as a lazy plan (not stored)."""
    return hw_ops.headways(history_frame(spark, data_dir))


def headway_stats_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headway statistics mart as a lazy plan (not stored)."""
    return hw_ops.headway_stats(headways_frame(spark, data_dir))


OBSERVATION_COLUMNS = ["mode", "vehicle", "stop_id", "service_date", *ot_ops.OBS_VALUE_COLUMNS, "collected_at"]


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated on-time observations of both modes, stored as the layer the on-time queries read."""
    return _store(spark, data_dir, "observations", ot_ops.observations(*staged(spark, data_dir)))


def observations_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated on-time observations of both modes (the session's stored copy)."""
    return stored_mart(spark, data_dir, "observations")


def on_time_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the on-time rates from the stored observations (not itself stored)."""
    return ot_ops.on_time_rates(observations_frame(spark, data_dir))


def arrival_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visit table and store it, replacing the previous build.

    It is formed in one go, as rows dealt out for their visit hours need no other shuffle to become visits.
    """
    return _store(spark, data_dir, "arrival_history", visits.arrival_history(*staged(spark, data_dir)))


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw_ops.arrival_gaps(stored_mart(spark, data_dir, "arrival_history"))


def headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the headway table from the stored visits and store it, replacing the previous build."""
    return _store(spark, data_dir, "headways", hw_ops.headways(stored_mart(spark, data_dir, "arrival_history")))


def headway_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build headway statistics from the stored headways; store them partitioned by collection date."""
    return _store(spark, data_dir, "headway_stats",
                  hw_ops.headway_stats(stored_mart(spark, data_dir, "headways")), ["collected_date"])


def train_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot_ops.train_observations(stage_train(spark, data_dir)).drop("predicted_arrival")


def bus_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot_ops.bus_observations(stage_bus(spark, data_dir))


def on_time_by_route_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of on-time rates, stored as a new version switched in on success."""
    return _store(spark, data_dir, "on_time_by_route_hour", on_time_frame(spark, data_dir))


_BUILDERS = {
    "visit_hours": visit_hours,
    "observations": observations,
    "arrival_history": arrival_history,
    "headways": headways,
    "headway_stats": headway_stats,
    "on_time_by_route_hour": on_time_by_route_hour,
}

_COLUMNS = {
    "visit_hours": visits.HOUR_COLUMNS,
    "observations": OBSERVATION_COLUMNS,
    "arrival_history": visits.HISTORY_COLUMNS,
    "headways": hw_ops.HEADWAY_COLUMNS,
    "headway_stats": hw_ops.STATS_COLUMNS,
    "on_time_by_route_hour": ot_ops.RATE_COLUMNS,
}
