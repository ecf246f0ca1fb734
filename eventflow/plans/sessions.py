"""Jobs over session lines: ``eventId,time`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.columns import parse_time
from eventflow.operators.messages import decode_delimited
from eventflow.operators.windows import sessions
from eventflow.plans.common import run_folder, table
from eventflow.plans.sql import strict_time
from eventflow.session import configure
from eventflow.sources.files import read_lines, read_table
from eventflow.streaming.queries import run_to_end
from eventflow.streaming.sinks import read_output, write_stream

_LINE_TIME = strict_time("string_split(value, ',')[2]")
_PARSED_LINES = f"SELECT string_split(value, ',')[1] AS eventId, {_LINE_TIME} AS event_time FROM session_lines"

# Expected result, as DuckDB SQL: every line as eventId and parsed time.
SESSION_LINE_PARSE_SQL = _PARSED_LINES

# Expected result, as DuckDB SQL: 5-minute-gap sessions per eventId; a gap of exactly
# 5 minutes keeps the session open.
SESSION_EVENT_COUNTS_SQL = f"""
WITH e AS (SELECT * FROM ({_PARSED_LINES}) WHERE event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN event_time <= lag(event_time) OVER (PARTITION BY eventId ORDER BY event_time)
                          + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens FROM e),
s AS (SELECT *, sum(opens) OVER (PARTITION BY eventId ORDER BY event_time
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT eventId, min(event_time) AS window_start, max(event_time) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS count
FROM s GROUP BY eventId, sid
"""


def session_events(spark: SparkSession, tables_dir: str, *, streaming: bool = False) -> DataFrame:
    """Session lines split into ``eventId`` (exact text) and parsed ``event_time``."""
    configure(spark)
    lines = read_table(spark, table(tables_dir, "session_lines"), streaming=streaming)
    rows = decode_delimited(lines, ["eventId", "time"])
    return rows.select("eventId", parse_time("time").alias("event_time"))


def session_line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session line as eventId and parsed time; missing fields are null."""
    return session_events(spark, tables_dir)


def session_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event id, sessions that close after 5 minutes without an event."""
    rows = session_events(spark, tables_dir).where(F.col("event_time").isNotNull())
    return sessions(rows, "event_time", "5 minutes", ["eventId"])


def session_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, from the text logs in ``folder``: sessions begun, their events and their mean length in seconds.

    A session with events past midnight belongs to the day on which it began.
    """
    configure(spark)
    lines = decode_delimited(read_lines(spark, folder), ["eventId", "time"])
    found = sessions(lines.select("eventId", parse_time("time").alias("event_time")), "event_time", "5 minutes", ["eventId"])
    gap = 300
    seconds = (F.unix_micros("window_end") - F.unix_micros("window_start")) / F.lit(1_000_000) - gap
    return found.groupBy(F.to_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("count").alias("events"), F.avg(seconds).alias("mean_seconds")
    )


def session_stream_counts(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes", run_dir: str | None = None) -> DataFrame:
    """Sessions per event id over a stream, each appended once the watermark
    (latest time seen minus ``lateness``) has passed its end."""
    rows = session_events(spark, tables_dir, streaming=True)
    counted = sessions(rows, "event_time", "5 minutes", ["eventId"], lateness=lateness)
    paths = run_folder(spark, "session_stream_counts", run_dir)
    run_to_end(write_stream(counted, paths["out"], paths["checkpoint"], mode="append"))
    return read_output(spark, paths["out"])
