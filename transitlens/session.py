"""Session-level settings: where jobs keep the tables they write.

Jobs that write marts, archives or progress need a folder every executor can
reach. They use ``spark.transitlens.warehouse`` when it is set and otherwise a
``transitlens`` folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import contextlib
import hashlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.transitlens.warehouse"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or "
            f"{WAREHOUSE_CONF} before running jobs that write tables")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/transitlens"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """A folder for tables derived from one input folder.

    Derived tables of different inputs never share a folder, so a rebuild
    replaces only what was built from the same input.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    name = data_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
    return f"{warehouse_root(spark)}/{name}-{tag}"


def fresh_folder(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A new, unused folder for one run of a job (never reused)."""
    return f"{dataset_root(spark, data_dir)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def one_file_per_partition_open(spark: SparkSession, most: int = 100) -> Iterator[None]:
    """Write partitioned tables without sorting rows first: a task keeps up to ``most`` files open instead."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def scratch_table(df, spark: SparkSession | None = None, partition_by: Sequence[str] = ()) -> "DataFrame":
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder and read it back.

    Streaming micro-batches come with a session that plans without adaptive
    execution; given another ``spark``, what follows is planned with that one.
    """
    spark = spark or df.sparkSession
    path = f"{checkpoint_root(spark)}/transitlens-tables/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
