"""Event-time windows, sessions and running counts.

All windows are epoch-aligned ``[start, end)`` intervals in the session time
zone (UTC).  Without ``lateness`` a streaming query counts every row however
late it arrives and keeps every window in state; with ``lateness`` the
watermark (latest event time seen minus ``lateness``) closes windows ending at
or before it, and later rows for them are dropped.  Rows with a null time fall
out of every window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _aggs(aggs: Sequence[Column] | None) -> list[Column]:
    return list(aggs) if aggs else [F.count(F.lit(1)).alias("count")]


def with_event_time(df: DataFrame, time: str, lateness: str | None) -> DataFrame:
    """Declare ``time`` as the event time with ``lateness`` allowed (a watermark).

    A no-op for batch input or when ``lateness`` is None.
    """
    if lateness is None or not df.isStreaming:
        return df
    return df.withWatermark(time, lateness)


def _windowed(df: DataFrame, time: str, window: Column, keys: Sequence[str], aggs, lateness) -> DataFrame:
    timed = with_event_time(df.where(F.col(time).isNotNull()), time, lateness)
    counted = timed.groupBy(window.alias("window"), *keys).agg(*_aggs(aggs))
    names = [c for c in counted.columns if c not in ("window", *keys)]
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        *names,
    )


def tumbling(
    df: DataFrame,
    time: str,
    size: str,
    keys: Sequence[str] = (),
    aggs: Sequence[Column] | None = None,
    *,
    lateness: str | None = None,
) -> DataFrame:
    """Aggregate per ``keys`` in tumbling windows of ``size`` (default: a row count).

    Columns: ``window_start``, ``window_end``, the keys, then the aggregates.
    Partial aggregation runs before the shuffle, so a hot key costs one row
    per task and window.
    """
    return _windowed(df, time, F.window(time, size), keys, aggs, lateness)


def sliding(
    df: DataFrame,
    time: str,
    size: str,
    slide: str,
    keys: Sequence[str] = (),
    aggs: Sequence[Column] | None = None,
    *,
    lateness: str | None = None,
) -> DataFrame:
    """Aggregate in windows of ``size`` starting every ``slide``.

    Each row is copied into size / slide windows before the partial
    aggregation, so the cost grows with that ratio.
    """
    return _windowed(df, time, F.window(time, size, slide), keys, aggs, lateness)


def sessions(
    df: DataFrame,
    time: str,
    gap: str,
    keys: Sequence[str],
    aggs: Sequence[Column] | None = None,
    *,
    lateness: str | None = None,
    split: timedelta | None = timedelta(hours=1),
) -> DataFrame:
    """Per key, merge events into sessions that close after ``gap`` without one.

    A session is ``[first, last + gap)``; events exactly ``gap`` apart share a
    session.  Columns: the keys, ``window_start``, ``window_end``, aggregates
    (default: ``count``).

    On a table, row counts are sessionized in two steps so that a key holding a
    large share of all events is never one task: first per key and ``split``
    time bucket (a hot key spreads over its buckets), then the partial
    sessions of each key are merged, those touching within ``gap`` joining up.
    The second step sees one row per partial session, not per event.  With
    custom ``aggs``, or ``split=None``, one session-window aggregation is used.
    On a stream, sessions need ``lateness`` and are emitted when closed.
    """
    timed = with_event_time(df.where(F.col(time).isNotNull()), time, lateness)
    if df.isStreaming or aggs or split is None:
        counted = timed.groupBy(*keys, F.session_window(time, gap).alias("session")).agg(*_aggs(aggs))
    else:
        width = int(split.total_seconds() * 1_000_000)
        bucket = F.floor(F.unix_micros(time) / F.lit(width)).alias("_bucket")
        partial = timed.groupBy(*keys, bucket, F.session_window(time, gap).alias("_s")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        partial = partial.select(*keys, F.col("_s.start").alias("_start"), F.col("_s.end").alias("_end"), "_n")
        span = F.make_interval(
            secs=((F.unix_micros("_end") - F.unix_micros("_start")) / F.lit(1_000_000)).cast("decimal(18,6)")
        )
        counted = partial.groupBy(*keys, F.session_window("_start", span).alias("session")).agg(
            F.sum("_n").alias("count")
        )
    names = [c for c in counted.columns if c not in ("session", *keys)]
    return counted.select(
        *keys,
        F.col("session.start").alias("window_start"),
        F.col("session.end").alias("window_end"),
        *names,
    )


def running_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key since the start; on a stream the counts are kept as state."""
    return df.groupBy(*keys).count()


def day_watermarks(inputs: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """The watermark that each day's rows meet in a job that takes in one ``day`` at a time.

    Each input is a table, its column for the day of arrival, its event time and the lateness allowed.
    A watermark is the latest time of all earlier days minus that allowance, the smallest of all inputs;
    it is null until each input has had a time.  The result has one row per day.
    """
    latest = [f"_latest{i}" for i in range(len(inputs))]
    days = None
    for name, (rows, day, time, lateness) in zip(latest, inputs):
        own = rows.groupBy(F.col(day).alias("day")).agg((F.max(time) - F.expr(f"INTERVAL {lateness}")).alias(name))
        days = own if days is None else days.join(own, "day", "full_outer")
    # One row per day is left here, so a single ordered window over all of them is small.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    marks = [F.max(name).over(earlier) for name in latest]
    known = days.select("day", *[mark.alias(name) for name, mark in zip(latest, marks)])
    watermark = F.least(*latest) if len(latest) > 1 else F.col(latest[0])
    return known.select("day", F.when(F.concat(*[F.col(c).cast("string") for c in latest]).isNotNull(), watermark).alias("watermark"))
