"""Jobs over timed words (topic ``windows_demo``, payload ``time,word``) and
free text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.columns import parse_time
from eventflow.operators.messages import MESSAGE_ID, decode_delimited
from eventflow.operators.text import word_count
from eventflow.operators.windows import sliding, tumbling
from eventflow.plans.common import messages, one_per_message, run_folder, table, upserted
from eventflow.plans.sql import message_text, strict_time
from eventflow.sources.files import read_lines, read_table
from eventflow.streaming.queries import run_to_end
from eventflow.streaming.sinks import read_changelog, read_complete, read_output, write_stream

WORD_KEYS = ["window_start", "window_end", "word"]

_WORD_TIME = strict_time("string_split(text, ',')[1]")
_PARSED_WORDS = (
    f'SELECT "partition", "offset", {_WORD_TIME} AS event_time, '
    f"string_split(text, ',')[2] AS word FROM {message_text('timed_words')}"
)
_TIMED = f"SELECT event_time, word FROM ({_PARSED_WORDS}) WHERE event_time IS NOT NULL"

# Expected result, as DuckDB SQL: each timed word message split and parsed.
TIMED_WORD_PARSE_SQL = _PARSED_WORDS

# Expected result, as DuckDB SQL: words per 10-minute tumbling window, late rows included.
TUMBLING_WORD_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
       word, count(*) AS count
FROM ({_TIMED}) GROUP BY ALL
"""

# Expected result, as DuckDB SQL: words per 10-minute window starting every 5 minutes.
SLIDING_WORD_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - i * INTERVAL 5 MINUTE AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) - i * INTERVAL 5 MINUTE + INTERVAL 10 MINUTE AS window_end,
       word, count(*) AS count
FROM ({_TIMED}), range(2) r(i) GROUP BY ALL
"""

# Expected result, as DuckDB SQL: the windows a 10-minute lateness allowance has closed
# once the whole input is read, with their full counts.
CLOSED_WORD_WINDOWS_SQL = f"""
SELECT * FROM ({TUMBLING_WORD_COUNTS_SQL})
WHERE window_end <= (SELECT max(event_time) FROM ({_TIMED})) - INTERVAL 10 MINUTE
"""

# Expected result, as DuckDB SQL: running count of every space-separated token.
LINE_WORD_COUNT_SQL = """
SELECT token AS value, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS token FROM text_lines)
WHERE token <> '' GROUP BY token
"""

# Expected result, as DuckDB SQL: the lines, as they were staged.
TEXT_LINES_SQL = "SELECT value FROM text_lines"


def timed_words(spark: SparkSession, tables_dir: str, *, streaming: bool = False, split: bool = False) -> DataFrame:
    """Timed word messages split by position and parsed, with message ids."""
    rows = decode_delimited(
        messages(spark, tables_dir, "timed_words", streaming=streaming, split=split), ["time", "word"], keep=MESSAGE_ID
    )
    return rows.select(*MESSAGE_ID, parse_time("time").alias("event_time"), "word")


def _counted_words(spark: SparkSession, tables_dir: str, *, split: bool = False) -> DataFrame:
    rows = timed_words(spark, tables_dir, streaming=True, split=split).where(F.col("event_time").isNotNull())
    return one_per_message(rows).select("event_time", "word")


def _upserted(spark: SparkSession, name: str, counts: DataFrame, run_dir: str | None = None) -> DataFrame:
    return upserted(spark, name, counts, WORD_KEYS, run_dir)


def timed_word_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed word message as partition, offset, parsed event time and word."""
    return one_per_message(timed_words(spark, tables_dir)).select("partition", "offset", "event_time", "word")


def tumbling_word_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed words per 10-minute window, every late row counted, upserted by window and word."""
    counts = tumbling(_counted_words(spark, tables_dir, split=True), "event_time", "10 minutes", ["word"])
    return _upserted(spark, "tumbling_word_counts", counts, run_dir)


def sliding_word_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed words per 10-minute window starting every 5 minutes, every late row counted."""
    counts = sliding(_counted_words(spark, tables_dir, split=True), "event_time", "10 minutes", "5 minutes", ["word"])
    return _upserted(spark, "sliding_word_counts", counts, run_dir)


def clickstream_word_windows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed words per 10-minute window with 10 minutes allowed for late rows.

    Rows for a window the watermark has closed are dropped; the counts table
    is upserted by window and word.
    """
    counts = tumbling(_counted_words(spark, tables_dir), "event_time", "10 minutes", ["word"], lateness="10 minutes")
    return _upserted(spark, "clickstream_word_windows", counts, run_dir)


def closed_word_windows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each word's 10-minute window count, appended once when the 10-minute
    lateness allowance has closed the window."""
    counts = tumbling(_counted_words(spark, tables_dir), "event_time", "10 minutes", ["word"], lateness="10 minutes")
    paths = run_folder(spark, "closed_word_windows", run_dir)
    run_to_end(write_stream(counts, paths["out"], paths["checkpoint"], mode="append"))
    return read_output(spark, paths["out"])


def word_window_changelog(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The update-mode changelog of word window counts (10-minute windows, 10
    minutes of lateness): every emitted row with the micro-batch that emitted it."""
    counts = tumbling(_counted_words(spark, tables_dir), "event_time", "10 minutes", ["word"], lateness="10 minutes")
    paths = run_folder(spark, "word_window_changelog", run_dir)
    run_to_end(write_stream(counts, paths["out"], paths["checkpoint"], mode="update"))
    return read_changelog(spark, paths["out"])


def line_word_count(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running count of every space-separated token over a stream of text lines,
    emitted as the complete table each micro-batch."""
    lines = read_table(spark, table(tables_dir, "text_lines"), streaming=True)
    paths = run_folder(spark, "line_word_count", run_dir)
    run_to_end(write_stream(word_count(lines), paths["out"], paths["checkpoint"], mode="complete"))
    return read_complete(spark, paths["out"])


def ingest_lines(spark: SparkSession, folder: str, name: str = "text_line_ingest", run_dir: str | None = None) -> DataFrame:
    """Stream the text files of ``folder`` into a table of lines.

    Each line is one row with its exact text; the query's checkpoint makes a
    restart continue with the files not yet read, without repeats.
    """
    lines = read_lines(spark, folder, streaming=True)
    paths = run_folder(spark, name, run_dir)
    run_to_end(write_stream(lines, paths["out"], paths["checkpoint"], mode="append"))
    return read_output(spark, paths["out"])
