"""Data checks on the staged tables and the on-time mart.

Each table is scanned once; all of its checks are counted in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.labels import TRAIN_ROUTE_CODES

# (model, column, check) in report order.
CHECKS = [
    ("stage_train", "run_number", "not_null"),
    ("stage_train", "route", "not_null"),
    ("stage_train", "minutes_away", "not_null"),
    ("stage_train", "route", "accepted_values"),
    ("stage_bus", "route", "not_null"),
    ("stage_bus", "stop_id", "not_null"),
    ("on_time_by_route_hour", "pct_on_time", "not_null"),
    ("on_time_by_route_hour", "observation_count", "not_null"),
]


def not_null_violations(column: str):
    """Aggregate: rows whose ``column`` is NULL."""
    return F.count_if(F.col(column).isNull())


def accepted_values_violations(column: str, values: list[str]):
    """Aggregate: rows whose non-NULL ``column`` is not one of ``values`` (exact text)."""
    col = F.col(column)
    return F.count_if(col.isNotNull() & ~col.isin(values))


def check_not_null(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """One row per column: NULL count, in one scan of ``df``."""
    return _report(df, model, [(c, "not_null", not_null_violations(c)) for c in columns])


def check_accepted_values(df: DataFrame, model: str, column: str, values: list[str]) -> DataFrame:
    """One row: rows of ``df`` whose ``column`` holds a value outside ``values``."""
    return _report(df, model, [(column, "accepted_values", accepted_values_violations(column, values))])


def _report(df: DataFrame, model: str, checks: list[tuple[str, str, F.Column]]) -> DataFrame:
    counts = df.agg(*[agg.alias(f"_c{i}") for i, (_, _, agg) in enumerate(checks)])
    rows = [F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                     F.lit(check).alias("check_name"), F.col(f"_c{i}").alias("failures"))
            for i, (column, check, _) in enumerate(checks)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _failures(df: DataFrame, model: str, accepted: dict[str, list[str]]) -> DataFrame:
    checks = [c for c in CHECKS if c[0] == model]
    aggs = [(column, check, not_null_violations(column) if check == "not_null"
             else accepted_values_violations(column, accepted[column]))
            for _, column, check in checks]
    return _report(df, model, aggs)


def quality_checks(stg_train: DataFrame, stg_bus: DataFrame, on_time: DataFrame,
                   train_routes: list[str] | None = None) -> DataFrame:
    """One row per check: failures (violating rows, repeats counted) and whether it passed."""
    accepted = {"route": list(train_routes or TRAIN_ROUTE_CODES)}
    out = (_failures(stg_train, "stage_train", accepted)
           .unionByName(_failures(stg_bus, "stage_bus", accepted))
           .unionByName(_failures(on_time, "on_time_by_route_hour", accepted)))
    return out.withColumn("passed", F.col("failures") == 0)
