"""On-time rates kept current from streamed raw predictions.

Deduplication spans the whole stream, so the stream keeps its observations
as state, stored by service date. A micro-batch

1. stages its rows and appends them to the stored observations;
2. counts the service dates it touches anew, from the best (latest collected)
   row of each observation key (train: run, stop, arrival date; bus: vehicle,
   stop, predicted arrival), and reads no other date;
3. publishes the counts of all dates and the rates that follow from them, each
   as a new version.

Nothing stored is ever overwritten. A batch that breaks off leaves the last
version in place, and its repetition appends rows that change no maximum. The
published rates always equal the full build over every row seen so far (NULL
flags count as neither on time nor delayed). Late and backfilled rows are
merged like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlens.functions.numeric import percent_tenths
from transitlens.operators import on_time as ot_ops
from transitlens.operators.staging import stage_bus, stage_train
from transitlens.session import scratch_table
from transitlens.sources.marts import VersionedMarts
from transitlens.sources.tables import MART_SCHEMAS

OBS_KEY = ["mode", "vehicle", "stop_id", "service_date", "bus_arrival"]
ORDER = ["collected_at", "predicted_arrival", "prediction_made_at", *ot_ops.OBS_VALUE_COLUMNS]
MART = "on_time_stream"
COUNTS = "date_counts"


def train_candidates(raw_train: DataFrame) -> DataFrame:
    """Staged train rows as observation candidates."""
    s = stage_train(raw_train)
    return s.select(F.lit("train").alias("mode"), F.col("run_number").alias("vehicle"), "stop_id",
                    F.to_date("predicted_arrival").alias("service_date"),
                    F.lit(None).cast("timestamp_ntz").alias("bus_arrival"), *ORDER)


def bus_candidates(raw_bus: DataFrame) -> DataFrame:
    """Staged bus rows as observation candidates."""
    s = stage_bus(raw_bus)
    return s.select(F.lit("bus").alias("mode"), F.col("vehicle_id").alias("vehicle"), "stop_id",
                    F.to_date("predicted_arrival").alias("service_date"),
                    F.col("predicted_arrival").alias("bus_arrival"), *ORDER)


class OnTimeState:
    """Stored observations, counts by date and published rates under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.observations = f"{self.root}/observations"
        self.marts = VersionedMarts(spark, f"{self.root}/published")

    def merge(self, candidates: DataFrame) -> None:
        """Store a batch of candidates and count the dates it touches anew."""
        batch = scratch_table(candidates.select(*OBS_KEY, F.struct(*ORDER).alias("best")), self.spark)
        dates = [row.service_date for row in batch.select("service_date").distinct().collect()]
        if not dates:
            return
        batch.write.mode("append").partitionBy("service_date").parquet(self.observations)
        date = F.col("service_date")
        touched = (F.coalesce(date.isin([d for d in dates if d is not None]), F.lit(False))
                   | (date.isNull() & F.lit(None in dates)))
        best = (self.spark.read.schema(batch.schema).parquet(self.observations).where(touched)
                .groupBy(*OBS_KEY).agg(F.max("best").alias("best")))
        counts = (best.select("service_date", "mode", *[F.col("best")[c].alias(c) for c in ORDER])
                  .groupBy("service_date", *ot_ops.RATE_KEYS)
                  .agg(F.count(F.lit(1)).alias("observation_count"),
                       F.count_if(F.col("is_delayed") == F.lit(False)).alias("on_time_count"),
                       F.count_if(F.col("is_delayed")).alias("delayed_count"),
                       F.max("collected_at").alias("max_collected_at")))
        earlier = self.marts.current(COUNTS)
        if earlier is not None:
            counts = earlier.where(~touched).unionByName(counts)
        self.marts.commit(counts, COUNTS)

    def rates(self) -> DataFrame:
        """Current rates: the counts of all dates summed per group."""
        parts = self.marts.current(COUNTS)
        if parts is None:
            return self.spark.createDataFrame([], MART_SCHEMAS["on_time_by_route_hour"])
        agg = parts.groupBy(*ot_ops.RATE_KEYS).agg(
            F.sum("observation_count").cast("long").alias("observation_count"),
            F.sum("on_time_count").cast("long").alias("on_time_count"),
            F.sum("delayed_count").cast("long").alias("delayed_count"),
            F.max("max_collected_at").alias("max_collected_at"))
        return (agg.withColumns({"pct_on_time": percent_tenths("on_time_count", "observation_count"),
                                 "pct_delayed": percent_tenths("delayed_count", "observation_count")})
                   .select(*ot_ops.RATE_COLUMNS))

    def publish(self) -> DataFrame:
        return self.marts.commit(self.rates(), MART)

    def current(self) -> DataFrame | None:
        return self.marts.current(MART)


def start_on_time_stream(train_stream: DataFrame, bus_stream: DataFrame, state: OnTimeState,
                         checkpoint: str, available_now: bool = True,
                         interval: str = "10 minutes") -> StreamingQuery:
    """Start maintaining on-time rates from the two raw prediction streams."""
    candidates = train_candidates(train_stream).unionByName(bus_candidates(bus_stream))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        state.merge(batch)
        state.publish()

    writer = candidates.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
