"""Approximate queries against exact answers computed directly."""

import math

import pytest

from compare import duckdb_result
from transitlens.plans import analysis
from transitlens.plans import reference_sql as R

KEYS = ["mode", "route", "stop_id", "destination", "hour_of_day"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_rank_bound(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = analysis.approx_headway_percentiles(spark, d).toPandas()
    hw = duckdb_result(d, R._HW + "\nSELECT * FROM headways")
    groups = {tuple(None if v != v else v for v in k): sorted(g["headway_minutes"].tolist())
              for k, g in hw.groupby(KEYS, dropna=False)}
    assert len(got) == len(groups)
    for rec in got.itertuples(index=False):
        key = tuple(None if v != v else v for v in (rec.mode, rec.route, rec.stop_id, rec.destination,
                                                    rec.hour_of_day))
        values = groups[key]
        n = len(values)
        assert rec.observation_count == n
        for q, v in ((0.5, rec.p50_headway_minutes), (0.9, rec.p90_headway_minutes),
                     (0.99, rec.p99_headway_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (key, q, v, values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_vehicle_estimate_within_bound(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {(r["mode"], r["route"], r["service_date"]): r
           for r in analysis.approx_distinct_vehicles(spark, d).collect()}
    exact = duckdb_result(d, "WITH " + R.HISTORY_CTES + """
        SELECT mode, route, predicted_arrival::DATE AS service_date, count(*) AS n,
               count(DISTINCT vehicle) AS v
        FROM combined GROUP BY ALL""")
    assert len(exact) == len(got)
    for rec in exact.itertuples(index=False):
        row = got[(rec.mode, None if rec.route != rec.route else rec.route, rec.service_date.date())]
        assert row["row_count"] == rec.n
        est, v = row["distinct_vehicles_estimate"], rec.v
        assert abs(est - v) <= (2 if v < 40 else 0.05 * v)
