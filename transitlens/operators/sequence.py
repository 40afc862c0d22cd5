"""Ordered-sequence operators that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task. Keys here can be very uneven: a NULL vehicle id forms one group,
and a busy transit center sees a large share of all predictions. Both
operators below therefore partition by (key, time bucket). Within a bucket
they use an ordinary window; what a bucket needs from earlier buckets (the
last timestamp, how many sessions started, the last session start) comes
from a per-(key, bucket) summary table, whose size is the number of
non-empty buckets, not the number of rows. Work per task is bounded by the
rows of one key in one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.time import epoch_second
from transitlens.session import scratch_table

DEFAULT_BUCKET_SECONDS = 3600


def _materialized(df: DataFrame, materialize: bool) -> DataFrame:
    """The input, written once as Parquet under the session's shared checkpoint folder.

    Both operators read their input twice (per-bucket summary and detail).
    Column pruning makes the two reads different plans, so Spark cannot
    reuse one for the other; writing an expensive input once and reading it
    back computes it once and cuts its lineage, so a lost executor
    recomputes from the written table rather than from the raw scans.
    """
    return scratch_table(df) if materialize else df

_KEY = "_seq_key"
_BUCKET = "_seq_bucket"


def _with_key_and_bucket(df: DataFrame, keys: Sequence[str], ts: str, bucket_seconds: int) -> DataFrame:
    # A struct key makes NULL key values group and join with each other.
    # Numeric order columns are taken as seconds; timestamps by their wall-clock seconds.
    is_numeric = dict(df.dtypes)[ts] in ("int", "bigint", "smallint", "tinyint")
    seconds = F.col(ts).cast("long") if is_numeric else epoch_second(ts)
    return df.withColumns({
        _KEY: F.struct(*[F.col(k) for k in keys]),
        _BUCKET: F.floor(seconds / F.lit(bucket_seconds)).cast("long"),
    })


def with_previous(df: DataFrame, keys: Sequence[str], ts: str, tie_order: Sequence[Column] = (),
                  out: str = "prev_ts", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  materialize: bool = False) -> DataFrame:
    """Add ``out``: the ``ts`` of the preceding row within ``keys``.

    Rows are ordered by ``ts`` and then ``tie_order``; NULL key values group
    together. The first row of each key gets NULL. ``ts`` must not be NULL.
    Equivalent to ``F.lag(ts).over(Window.partitionBy(keys).orderBy(ts, *tie_order))``.
    ``materialize`` checkpoints the input first (see :func:`_materialized`).
    """
    d = _with_key_and_bucket(_materialized(df, materialize), keys, ts, bucket_seconds)
    columns = [F.col(_KEY)[c].alias(c) if c in keys else F.col(c) for c in df.columns]
    d = d.drop(*keys)  # The struct holds them already, so they are not moved twice.
    within = Window.partitionBy(_KEY, _BUCKET).orderBy(F.col(ts).asc(), *tie_order)
    d = d.withColumn("_prev_in_bucket", F.lag(ts).over(within))
    edges = d.groupBy(_KEY, _BUCKET).agg(F.max(ts).alias("_bucket_last"))
    edges = edges.select(
        _KEY, _BUCKET,
        F.lag("_bucket_last").over(Window.partitionBy(_KEY).orderBy(_BUCKET)).alias("_prev_bucket_last"))
    d = d.join(edges, [_KEY, _BUCKET], "inner")
    return d.select(*columns, F.coalesce("_prev_in_bucket", "_prev_bucket_last").alias(out))


def number_sessions(points: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    start_col: str = "session_start", number_col: str = "session_number",
                    materialize: bool = False) -> DataFrame:
    """Split each key's timestamps into sessions at gaps longer than ``gap_seconds``.

    ``points`` must hold each (keys, ts) at most once, with ``ts`` not NULL.
    A point starts a session when it is the key's first or comes more than
    ``gap_seconds`` after the previous point; a gap of exactly ``gap_seconds``
    stays in the session, so sessions can chain past the gap length. Adds
    ``start_col`` (the session's first timestamp) and ``number_col`` (1, 2, ...
    per key in time order).
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds).cast("decimal(18,6)"))
    d = _with_key_and_bucket(_materialized(points, materialize), keys, ts, bucket_seconds)
    within = Window.partitionBy(_KEY, _BUCKET).orderBy(ts)
    d = d.withColumn("_prev_in_bucket", F.lag(ts).over(within))
    inner_start = F.col("_prev_in_bucket").isNotNull() & (F.col(ts) > F.col("_prev_in_bucket") + gap)

    summary = d.groupBy(_KEY, _BUCKET).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        F.count_if(inner_start).alias("_inner_starts"),
        F.max(F.when(inner_start, F.col(ts))).alias("_last_inner_start"))
    by_bucket = Window.partitionBy(_KEY).orderBy(_BUCKET)
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prev_bucket_last", F.lag("_last").over(by_bucket))
    first_starts = F.col("_prev_bucket_last").isNull() | (F.col("_first") > F.col("_prev_bucket_last") + gap)
    summary = summary.withColumns({
        "_starts": F.col("_inner_starts") + first_starts.cast("long"),
        "_last_start": F.coalesce(F.col("_last_inner_start"), F.when(first_starts, F.col("_first"))),
    })
    summary = summary.select(
        _KEY, _BUCKET, "_prev_bucket_last",
        F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_starts_before"),
        F.last("_last_start", ignorenulls=True).over(before).alias("_carried_start"))

    d = d.join(summary, [_KEY, _BUCKET], "inner")
    prev = F.coalesce("_prev_in_bucket", "_prev_bucket_last")
    is_start = prev.isNull() | (F.col(ts) > prev + gap)
    d = d.withColumn("_is_start", is_start)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (d.withColumns({
                start_col: F.coalesce(F.last(F.when(F.col("_is_start"), F.col(ts)), ignorenulls=True).over(running),
                                      F.col("_carried_start")),
                number_col: F.col("_starts_before") + F.count_if(F.col("_is_start")).over(running),
            })
            .drop(_KEY, _BUCKET, "_prev_in_bucket", "_prev_bucket_last", "_starts_before",
                  "_carried_start", "_is_start"))


def with_next(points: DataFrame, targets: DataFrame, keys: Sequence[str], ts: str, out: str = "next_ts",
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the earliest ``ts`` of ``targets`` with the same ``keys`` at or after that of each point.

    A forward as-of join. Points and targets run through one window per key and
    time bucket, so they are never paired, and a busy key is spread over tasks.
    NULL key values match each other; ``ts`` must not be NULL. Points without a
    later target get NULL.
    """
    columns = points.columns
    point = _with_key_and_bucket(points, keys, ts, bucket_seconds).withColumn("_target", F.lit(None).cast(dict(points.dtypes)[ts]))
    target = _with_key_and_bucket(targets.select(*keys, ts).distinct(), keys, ts, bucket_seconds).withColumn("_target", F.col(ts))
    both = point.withColumn("_is_point", F.lit(True)).unionByName(
        target.withColumn("_is_point", F.lit(False)), allowMissingColumns=True)
    # Read backwards, the least target so far is the next one; equal times share a frame.
    onward = Window.partitionBy(_KEY, _BUCKET).orderBy(F.col(ts).desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("_next_in_bucket", F.min("_target").over(onward)).where("_is_point")
    first = target.groupBy(_KEY, _BUCKET).agg(F.min(ts).alias("_first"))
    buckets = point.select(_KEY, _BUCKET).distinct().join(first, [_KEY, _BUCKET], "full_outer")
    later = Window.partitionBy(_KEY).orderBy(F.col(_BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(_KEY, _BUCKET, F.min("_first").over(later).alias("_next_bucket_first"))
    return (both.join(buckets, [_KEY, _BUCKET])
                .withColumn(out, F.coalesce("_next_in_bucket", "_next_bucket_first")).select(*columns, out))
