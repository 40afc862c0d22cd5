"""Small made-up prediction rows for hand-worked cases."""

import datetime as dt

from transitlens.sources.tables import RAW_BUS_SCHEMA, RAW_TRAIN_SCHEMA

MONDAY = dt.date(2026, 3, 2)


def at(h, m, s=0, day=MONDAY):
    return dt.datetime.combine(day, dt.time(h, m, s))


def train_rows(spark, rows):
    """rows: (run, route, stop_id, predicted, made, delayed, scheduled, fault[, dest])."""
    data = []
    for r in rows:
        run, route, stop, arr, made, late, sched, fault = r[:8]
        dest = r[8] if len(r) > 8 else "Loop"
        collected = None if made is None else made + dt.timedelta(seconds=5)
        data.append((run, route, stop, "40001", "Central", "desc", "30002", dest, "1", arr, made, late,
                     sched, fault, 0, collected or at(0, 0)))
    return spark.createDataFrame(data, RAW_TRAIN_SCHEMA)


def bus_rows(spark, rows):
    """rows: (vehicle, route, direction, stop_id, predicted, made, delayed, type[, collected])."""
    data = []
    for r in rows:
        vid, route, direction, stop, arr, made, late, typ = r[:8]
        collected = r[8] if len(r) > 8 else made + dt.timedelta(seconds=5)
        data.append((vid, route, direction, stop, "Central", "Terminal", arr, made, late, typ, collected))
    return spark.createDataFrame(data, RAW_BUS_SCHEMA)


def worked_trains(spark):
    """One Red stop on Monday: a delayed first visit, gaps of 5, 0, 10, 20 and 121 minutes."""
    return train_rows(spark, [
        ("101", "Red", "30001", at(8, 0, 30), at(7, 50), False, False, False),
        ("101", "Red", "30001", at(8, 1, 50), at(8, 0), True, False, False),
        ("102", "Red", "30001", at(8, 6, 10), at(8, 0), False, False, False),
        ("103", "Red", "30001", at(8, 6, 40), at(8, 0), False, False, False),
        ("104", "Red", "30001", at(8, 16), at(8, 10), False, False, False),
        ("105", "Red", "30001", at(8, 36), at(8, 30), False, False, False),
        ("101", "Red", "30001", at(10, 37), at(10, 30), False, False, False),
        ("106", "Red", "30001", at(8, 20), at(8, 10), False, True, False),
        ("107", "Red", "30001", at(9, 41), at(8, 10), False, False, False),
    ])
