"""Feed ingest jobs: landed responses to raw logs, quarantine and landing health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from transitlens.session import fresh_folder
from transitlens.sources import feeds
from transitlens.sources.marts import replace_table
from transitlens.sources.raw_log import RawLog
from transitlens.sources.tables import (
    RAW_BUS_COLUMNS, RAW_BUS_SCHEMA, RAW_TRAIN_COLUMNS, RAW_TRAIN_SCHEMA, read_table)


def ingest_train_feed(spark: SparkSession, data_dir: str,
                      routes: Sequence[str] | None = feeds.DEFAULT_TRAIN_ROUTES,
                      raw_log: str | None = None) -> DataFrame:
    """Parse landed train responses and append them to a raw train log.

    Without ``raw_log`` a new log folder is started for this run. Returns the
    log's rows as read back.
    """
    log = RawLog(spark, raw_log or fresh_folder(spark, data_dir, "raw_train_arrivals"),
                 RAW_TRAIN_COLUMNS, RAW_TRAIN_SCHEMA)
    log.append(feeds.parse_train_feed(read_table(spark, data_dir, "train_feed_payloads"), routes))
    return log.read()


def ingest_bus_feed(spark: SparkSession, data_dir: str, raw_log: str | None = None) -> DataFrame:
    """Parse landed bus responses and append them to a raw bus log (see ``ingest_train_feed``)."""
    log = RawLog(spark, raw_log or fresh_folder(spark, data_dir, "raw_bus_predictions"),
                 RAW_BUS_COLUMNS, RAW_BUS_SCHEMA)
    log.append(feeds.parse_bus_feed(read_table(spark, data_dir, "bus_feed_payloads")))
    return log.read()


def rejected_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return (feeds.rejected_payloads(read_table(spark, data_dir, "train_feed_payloads"), "train")
            .unionByName(feeds.rejected_payloads(read_table(spark, data_dir, "bus_feed_payloads"), "bus")))


def bad_payloads(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write landed responses that yield no predictions, with reasons, to a quarantine folder."""
    path = quarantine or fresh_folder(spark, data_dir, "quarantine")
    return replace_table(rejected_frame(spark, data_dir), path)


def landing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, rejected responses, predictions and distinct bodies per feed and hour."""
    return (feeds.landing_summary(read_table(spark, data_dir, "train_feed_payloads"), "train")
            .unionByName(feeds.landing_summary(read_table(spark, data_dir, "bus_feed_payloads"), "bus")))
