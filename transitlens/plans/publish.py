"""Publishing the dashboard marts and opening them again.

Three marts are published: ``on_time_by_route_hour``, ``arrival_history`` and
``headway_stats`` (the headway table itself stays internal). All three switch
together, so a dashboard never mixes old and new ones. Publishing is gated on
the data checks; exporting is not.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import headways as hw_ops
from transitlens.operators import on_time as ot_ops
from transitlens.operators import visits
from transitlens.operators.quality import quality_checks as run_checks
from transitlens.plans.marts import history_frame, on_time_frame, staged
from transitlens.session import dataset_root
from transitlens.sources.marts import VersionedMarts, try_read_parquet
from transitlens.sources.tables import MART_SCHEMAS

log = logging.getLogger(__name__)

PUBLISHED_MARTS = ["on_time_by_route_hour", "arrival_history", "headway_stats"]

MART_COLUMNS = {
    "on_time_by_route_hour": ot_ops.RATE_COLUMNS,
    "arrival_history": visits.HISTORY_COLUMNS,
    "headway_stats": hw_ops.STATS_COLUMNS,
}

PARTITIONS = {"headway_stats": ["collected_date"]}


def published_root(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_root(spark, data_dir)}/published"


def write_marts(on_time: DataFrame, history: DataFrame, root: str,
                stats: DataFrame | None = None) -> dict[str, DataFrame]:
    """Store new versions of the three marts under ``root`` and switch readers to all of them at once.

    Without ``stats``, statistics are built from the stored visits. If a write
    fails, readers keep the marts they had.
    """
    update = VersionedMarts(on_time.sparkSession, root).update()
    out = {"on_time_by_route_hour": update.write(on_time, "on_time_by_route_hour"),
           "arrival_history": update.write(history, "arrival_history")}
    if stats is None:
        stats = hw_ops.headway_stats(hw_ops.headways(out["arrival_history"]))
    out["headway_stats"] = update.write(stats, "headway_stats", PARTITIONS["headway_stats"])
    update.switch()
    return out


def _counts(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, written[name].count()) for name in PUBLISHED_MARTS]
    return spark.createDataFrame(rows, "mart_name string, row_count bigint")


def export_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the three marts in full, write each to its own folder and count what reads back."""
    root = root or published_root(spark, data_dir)
    return _counts(spark, write_marts(on_time_frame(spark, data_dir), history_frame(spark, data_dir), root))


def _is_stored_table(spark: SparkSession, table: str) -> bool:
    """A catalog table by that name, not a temporary view (such as one this module registered)."""
    return spark.catalog.tableExists(table) and not spark.catalog.getTable(table).isTemporary


def open_mart(spark: SparkSession, name: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """A published mart registered as a temporary view under its name.

    Looks for a published version under ``root`` first, which may be local or
    remote, then for a plain folder of that name and for a catalog table
    (``table``, default the mart name). A mart that
    was never published is reported in the log and comes back empty, with
    its columns, instead of failing.
    """
    if name not in MART_SCHEMAS:
        raise ValueError(f"unknown mart {name!r}; expected one of {sorted(MART_SCHEMAS)}")
    table = table or name
    df = VersionedMarts(spark, root).current(name, MART_SCHEMAS[name]) if root else None
    if df is None and root:
        df = try_read_parquet(spark, f"{root.rstrip('/')}/{name}")
        if df is not None and "version" in df.columns:  # left by a publication that failed
            df = None
    if df is None:
        if _is_stored_table(spark, table):
            df = spark.table(table)
        else:
            log.warning("mart %s is missing: no table %s and no folder under %s", name, table, root)
            df = spark.createDataFrame([], MART_SCHEMAS[name])
    df = df.select(*MART_COLUMNS[name])
    df.createOrReplaceTempView(name)
    return df


def open_published_mart(spark: SparkSession, data_dir: str, name: str = "headway_stats") -> DataFrame:
    """Export the marts of a data folder, then open one of them as the dashboard does."""
    root = published_root(spark, data_dir)
    export_marts(spark, data_dir, root)
    return open_mart(spark, name, root)


def publish_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the data checks; publish the three marts only if every check passes."""
    stg_train, stg_bus = staged(spark, data_dir)
    on_time = on_time_frame(spark, data_dir)
    checks = run_checks(stg_train, stg_bus, on_time).collect()
    if not all(r["passed"] for r in checks):
        failed = [f"{r['model']}.{r['column_name']} {r['check_name']}" for r in checks if not r["passed"]]
        log.warning("not publishing: failed checks %s", failed)
        return spark.createDataFrame([(n, False, None) for n in PUBLISHED_MARTS],
                                     "mart_name string, published boolean, row_count bigint")
    root = root or published_root(spark, data_dir)
    written = write_marts(on_time, history_frame(spark, data_dir), root)
    return spark.createDataFrame([(n, True, written[n].count()) for n in PUBLISHED_MARTS],
                                 "mart_name string, published boolean, row_count bigint")
