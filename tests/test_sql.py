"""Jobs against the DuckDB SQL that states their result, on the smallest tables."""

from collections import Counter

import duckdb
import pytest

from eventflow.plans import devices, rate, sessions, words

CASES = {
    "session_line_parse": (sessions.session_line_parse, sessions.SESSION_LINE_PARSE_SQL),
    "session_event_counts": (sessions.session_event_counts, sessions.SESSION_EVENT_COUNTS_SQL),
    "timed_word_parse": (words.timed_word_parse, words.TIMED_WORD_PARSE_SQL),
    "tumbling_word_counts": (words.tumbling_word_counts, words.TUMBLING_WORD_COUNTS_SQL),
    "sliding_word_counts": (words.sliding_word_counts, words.SLIDING_WORD_COUNTS_SQL),
    "closed_word_windows": (words.closed_word_windows, words.CLOSED_WORD_WINDOWS_SQL),
    "line_word_count": (words.line_word_count, words.LINE_WORD_COUNT_SQL),
    "rate_multiples": (rate.rate_multiples, rate.RATE_MULTIPLES_SQL),
    "rate_double_branch": (rate.rate_double_branch, rate.RATE_DOUBLES_SQL),
    "rate_fan_out": (rate.rate_fan_out, rate.RATE_MESSAGES_SQL),
    "topic_landing": (devices.topic_landing, devices.TOPIC_LANDING_SQL),
}
TABLES = ["session_lines", "timed_words", "text_lines", "rate_ticks", "device_feed"]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_root, name):
    tables = f"{tables_root}/sf0.001"
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, tables).collect())
    assert got == want
