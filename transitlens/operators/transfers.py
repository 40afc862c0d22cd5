"""Transfers: how long riders wait for another route at the same stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.time import minutes_between
from transitlens.operators.sequence import with_next

MAX_WAIT_MINUTES = 120


def transfer_waits(history: DataFrame, longest: int = MAX_WAIT_MINUTES) -> DataFrame:
    """Waits from each route to each other service of the same stop.

    A visit connects to the next visit of every route and destination that
    serves its stop, except those of its own route. Waits over ``longest``
    minutes and visits that nothing follows count as missed. Each visit is
    multiplied by the services of its stop, never by their visits.
    """
    visits = history.where(F.col("route").isNotNull() & F.col("stop_id").isNotNull())
    targets = visits.select("mode", "stop_id", F.col("route").alias("to_route"),
                            F.col("destination").alias("to_destination"), "predicted_arrival")
    services = targets.select("mode", "stop_id", "to_route", "to_destination").distinct()
    starts = (visits.select("mode", "stop_id", F.col("route").alias("from_route"), "predicted_arrival")
              .join(services, ["mode", "stop_id"]).where("from_route <> to_route"))
    waits = with_next(starts, targets, ["mode", "stop_id", "to_route", "to_destination"], "predicted_arrival", "next_arrival")
    wait = minutes_between("predicted_arrival", "next_arrival")
    wait = F.when(wait <= longest, wait)
    return (waits.withColumn("wait", wait).groupBy("mode", "stop_id", "from_route", "to_route", "to_destination")
            .agg(F.count("wait").alias("connections"), F.count_if(F.col("wait").isNull()).alias("missed"),
                 F.avg("wait").alias("mean_wait_minutes"), F.percentile("wait", 0.9).alias("p90_wait_minutes")))
