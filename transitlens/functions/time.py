"""Time dimensions over naive wall-clock timestamps.

Every input timestamp is a ``timestamp_ntz`` holding local wall-clock time.
The helpers below never pass through the session time zone: they use only
calendar fields (date, hour, minute, second) of the naive value, so results
are identical in any ``spark.sql.session.timeZone`` and across clock changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Sunday first, indexed by day_of_week (0-6).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]



def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_minute(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to ``ts`` truncated to the minute."""
    ts = _col(ts)
    return (F.datediff(F.to_date(ts), _epoch_date()).cast("long") * 1440
            + F.hour(ts).cast("long") * 60 + F.minute(ts).cast("long"))


def epoch_hour(ts: Column | str) -> Column:
    """Whole hours from 1970-01-01 00:00 to ``ts`` truncated to the hour."""
    ts = _col(ts)
    return F.datediff(F.to_date(ts), _epoch_date()).cast("long") * 24 + F.hour(ts).cast("long")


def epoch_second(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to ``ts`` (fraction dropped)."""
    ts = _col(ts)
    return epoch_minute(ts) * 60 + F.second(ts).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed count of minute boundaries crossed going from ``start`` to ``end``.

    Both sides are truncated to the minute first, so 10:00:59 to 10:01:00 is 1
    and 10:00:00 to 10:00:59 is 0. NULL if either side is NULL.
    """
    return epoch_minute(end) - epoch_minute(start)


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, still a naive timestamp."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def minute_start(ts: Column | str) -> Column:
    """``ts`` truncated to the minute, still a naive timestamp."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def day_of_week(ts: Column | str) -> Column:
    """Weekday as a bigint, 0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("long")


def hour_of_day(ts: Column | str) -> Column:
    """Hour of the day as a bigint, 0-23."""
    return F.hour(_col(ts)).cast("long")


def day_name_of(dow: Column | str) -> Column:
    """Weekday name for a 0 (Sunday) to 6 (Saturday) day number."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, (_col(dow) + 1).cast("int"))


def day_name(ts: Column | str) -> Column:
    """Full English weekday name of ``ts``."""
    return day_name_of(day_of_week(ts))


def weekday_order(dow: Column | str) -> Column:
    """Position of a weekday in a Monday-first week: Monday 0 ... Sunday 6."""
    return ((_col(dow) + 6) % 7).cast("long")


def time_dimensions(ts: Column | str) -> dict[str, Column]:
    """The four time columns the staged tables carry, all derived from ``ts``."""
    return {
        "prediction_hour": hour_start(ts),
        "day_of_week": day_of_week(ts),
        "hour_of_day": hour_of_day(ts),
        "day_name": day_name(ts),
    }
