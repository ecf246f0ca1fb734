"""Lookup enrichment and time-bounded equi-joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(
    events: DataFrame,
    lookup: DataFrame,
    on: str | tuple[str, str],
    how: str = "inner",
    *,
    columns: Sequence[str] | None = None,
    spread: int = 1,
) -> DataFrame:
    """Add the ``lookup`` columns of the matching rows to each event.

    ``on`` is a shared column name, or ``(event_column, lookup_column)``.  Keys
    compare exactly.  An event matching k lookup rows gives k rows; with
    ``how="left_outer"`` an unmatched event (a null key included) gives one row
    with null lookup columns.  The result has one key column, named as in
    ``events``.  ``events`` may be a stream and ``lookup`` a table; Spark
    broadcasts the lookup when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.

    Streams get no adaptive skew handling.  With ``spread`` above 1, the events of a key
    are dealt over so many shuffle keys by a hash of their content, and each
    lookup row is repeated for all of them, so a hot key does not stay in one task.
    """
    if how not in ("inner", "left_outer", "left"):
        raise ValueError("enrich supports inner and left_outer joins")
    left_key, right_key = (on, on) if isinstance(on, str) else on
    keep = [c for c in (columns or lookup.columns) if c != right_key]
    clashes = set(keep) & (set(events.columns) - {left_key})
    if clashes:
        raise ValueError(f"lookup columns {sorted(clashes)} already exist in the events")
    side = lookup.select(F.col(right_key).alias(left_key), *keep)
    if spread <= 1:
        return events.join(side, on=left_key, how=how)
    part = "_part"
    dealt = events.withColumn(part, F.pmod(F.xxhash64(*events.columns), F.lit(spread)).cast("int"))
    repeated = side.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return dealt.join(repeated, on=[left_key, part], how=how).drop(part)


def _micros(d: timedelta) -> int:
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def _interval(d: timedelta) -> Column:
    return F.expr(f"INTERVAL '{_micros(d) / 1_000_000:.6f}' SECOND")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    *,
    lower: timedelta = timedelta(0),
    upper: timedelta = timedelta(hours=1),
    how: str = "inner",
    left_lateness: str | None = None,
    right_lateness: str | None = None,
) -> DataFrame:
    """Pair each left row with every right row of the same key whose time lies in
    ``[left_time + lower, left_time + upper]``, both bounds included.

    Pairing is many to many; null keys or times never pair.  With ``how="left_outer"``
    a left row without a pair comes out once, with null right columns; on
    streams that is when the watermark has passed the end of its range.

    The equality key is widened with a time bucket of width ``upper - lower``: a left
    row goes to the bucket in which its range starts, and a right row to its
    own bucket and the one before, so each pair meets in exactly one bucket.  A key that recurs all
    through the data (a hot ad) is thus split by time and never compared with
    all its rows.  On streams, the latenesses set each side's watermark and the
    time bounds let Spark evict old state; output is in append mode.
    """
    if how not in ("inner", "left_outer"):
        raise ValueError("interval_join supports inner and left_outer joins")
    width = _micros(upper - lower)
    if width <= 0:
        raise ValueError("upper must be after lower")
    if left.isStreaming and left_lateness:
        left = left.withWatermark(left_time, left_lateness)
    if right.isStreaming and right_lateness:
        right = right.withWatermark(right_time, right_lateness)
    left_b = left.withColumn("_bucket", F.floor((F.unix_micros(left_time) + F.lit(_micros(lower))) / F.lit(width)))
    own = F.floor(F.unix_micros(right_time) / F.lit(width))
    right_b = right.where(own.isNotNull()).withColumn("_bucket", F.explode(F.array(own - 1, own)))
    l, r = left_b.alias("l"), right_b.alias("r")
    cond = (
        (F.col(f"l.{left_key}") == F.col(f"r.{right_key}"))
        & (F.col("l._bucket") == F.col("r._bucket"))
        & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}") + _interval(lower))
        & (F.col(f"r.{right_time}") <= F.col(f"l.{left_time}") + _interval(upper))
    )
    joined = l.join(r, cond, how)
    cols = [F.col(f"l.{c}") for c in left.columns] + [F.col(f"r.{c}") for c in right.columns]
    return joined.select(*cols)
