"""Mart storage on plain Parquet folders.

Two ways to replace a mart:

* :func:`replace_table` overwrites a folder in one write (tables loaded anew).
* :class:`VersionedMarts` writes every refresh to new version folders and
  then appends one file to a small manifest table; the manifest append is the
  commit point, so readers never see a half-written refresh, several marts
  switch together, and a failed refresh leaves all previous versions current.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "mart string, version string, path string, kind string, committed_at timestamp_ntz, since timestamp_ntz"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)


def try_read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when there is none."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolves the file listing
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class VersionedMarts:
    """Marts under ``root``, each refresh stored as a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"
        self.last_committed: str | None = None

    def _manifest(self) -> DataFrame | None:
        return try_read_parquet(self.spark, self.manifest_path, MANIFEST_SCHEMA)

    def current_entry(self, name: str):
        """The manifest row of the current version of ``name`` (None if never committed)."""
        m = self._manifest()
        if m is None:
            return None
        row = m.filter(F.col("mart") == name).orderBy(F.col("version").desc()).limit(1).collect()
        return row[0] if row else None

    def current_path(self, name: str) -> str | None:
        entry = self.current_entry(name)
        return None if entry is None else entry["path"]

    def current(self, name: str, schema: str | None = None) -> DataFrame | None:
        """The current version of a mart, or None if it was never committed; one that may be empty needs its schema."""
        path = self.current_path(name)
        return None if path is None else (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)

    def pieces(self, name: str) -> list[tuple[Row, dt.datetime | None]]:
        """The versions that make up a mart kept in pieces, newest first, each with its end.

        Such a version replaces all rows from its ``since`` on and leaves the
        earlier ones to the versions before it. A version counts up to the least
        ``since`` of all later ones (None: without end).
        """
        m = self._manifest()
        found, end = [], None
        for row in [] if m is None else m.filter(F.col("mart") == name).orderBy(F.col("version").desc()).collect():
            if end is None or row["since"] is None or row["since"] < end:
                found.append((row, end))
                end = row["since"]
            if row["since"] is None:
                break
        return found

    def update(self) -> "MartUpdate":
        """Start to store new versions of several marts, to be switched in together."""
        return MartUpdate(self)

    def commit(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
               kind: str = "full", since: dt.datetime | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and switch readers to it.

        ``kind`` records how the version was made (for example 'full' or
        'incremental'); it travels with the version in the manifest. So does
        ``since``, for marts kept in :meth:`pieces`.
        """
        update = self.update()
        out = update.write(df, name, partition_by, kind, since)
        update.switch()
        return out


class MartUpdate:
    """New versions of one or more marts, which readers see together or not at all."""

    def __init__(self, marts: VersionedMarts):
        self.marts = marts
        self.version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        self.written: list[tuple[str, str, str, str, dt.datetime | None]] = []

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, kind: str = "full",
              since: dt.datetime | None = None) -> DataFrame:
        """Store ``df`` as the new version of ``name``, which readers don't see yet, and read it back."""
        path = f"{self.marts.root}/{name}/version={self.version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.written.append((name, self.version, path, kind, since))
        return self.marts.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def switch(self) -> None:
        """Switch readers to all new versions, by a single file added to the manifest."""
        if self.written:
            entries = self.marts.spark.createDataFrame(
                self.written, "mart string, version string, path string, kind string, since timestamp_ntz"
            ).withColumn("committed_at", F.localtimestamp())
            entries.coalesce(1).write.mode("append").parquet(self.marts.manifest_path)
            self.marts.last_committed = self.written[-1][2]
