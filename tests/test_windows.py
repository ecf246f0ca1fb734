from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from eventflow.operators import running_count, sessions, sliding, tumbling, word_count


def _ts(spark, rows, schema="t string, k string"):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("t", F.to_timestamp("t"))


def test_tumbling_edges_and_nulls(spark):
    df = _ts(spark, [("2024-01-01 12:00:00", "a"), ("2024-01-01 12:09:59", "a"), ("2024-01-01 12:10:00", "a"),
                     (None, "a"), ("2024-01-01 12:01:00", None)])
    got = Counter(tuple(r) for r in tumbling(df, "t", "10 minutes", ["k"]).collect())
    assert got == Counter([
        (datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 12, 10), "a", 2),
        (datetime(2024, 1, 1, 12, 10), datetime(2024, 1, 1, 12, 20), "a", 1),
        (datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 12, 10), None, 1),
    ])


def test_sliding_counts_each_row_twice(spark):
    df = _ts(spark, [("2024-01-01 12:07:00", "a")])
    got = sorted(tuple(r) for r in sliding(df, "t", "10 minutes", "5 minutes", ["k"]).collect())
    assert got == [
        (datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 12, 10), "a", 1),
        (datetime(2024, 1, 1, 12, 5), datetime(2024, 1, 1, 12, 15), "a", 1),
    ]


def test_sessions_exact_gap_and_bridge(spark):
    df = _ts(spark, [
        ("2024-01-01 12:00:00", "x"), ("2024-01-01 12:05:00", "x"),  # exactly one gap apart: one session
        ("2024-01-01 12:10:01", "x"),  # more than a gap later: a new session
        ("2024-01-01 13:00:00", "y"), ("2024-01-01 13:08:00", "y"), ("2024-01-01 13:04:00", "y"),  # bridged
    ])
    got = sorted(tuple(r) for r in sessions(df, "t", "5 minutes", ["k"]).collect())
    assert got == [
        ("x", datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 12, 10), 2),
        ("x", datetime(2024, 1, 1, 12, 10, 1), datetime(2024, 1, 1, 12, 15, 1), 1),
        ("y", datetime(2024, 1, 1, 13), datetime(2024, 1, 1, 13, 13), 3),
    ]


def test_word_count_drops_empty_tokens(spark):
    df = spark.createDataFrame([("  a  b a, ",), ("",), ("A\tb",), ("a",)], "value string")
    got = dict(tuple(r) for r in word_count(df).collect())
    assert got == {"a": 2, "b": 1, "a,": 1, "A\tb": 1}


def test_running_count_null_key(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",)], "k string")
    assert Counter(tuple(r) for r in running_count(df, ["k"]).collect()) == Counter([("a", 2), (None, 1)])


def test_sessions_across_split_buckets(spark):
    df = _ts(spark, [
        ("2024-01-01 12:58:00", "x"), ("2024-01-01 13:02:00", "x"),  # crosses the hour: one session
        ("2024-01-01 13:55:00", "y"), ("2024-01-01 14:00:00", "y"),  # exactly one gap across the hour
        ("2024-01-01 14:00:00", "y"),  # repeated time
    ])
    got = sorted(tuple(r) for r in sessions(df, "t", "5 minutes", ["k"]).collect())
    assert got == [
        ("x", datetime(2024, 1, 1, 12, 58), datetime(2024, 1, 1, 13, 7), 2),
        ("y", datetime(2024, 1, 1, 13, 55), datetime(2024, 1, 1, 14, 5), 3),
    ]


def test_two_step_sessions_equal_one_step(spark):
    import random
    from datetime import timedelta

    rnd = random.Random(7)
    base = datetime(2024, 1, 1)
    rows, t = [], base
    for _ in range(3000):
        t += timedelta(seconds=rnd.choice([1, 30, 200, 299, 300, 301, 900, 4000]))
        rows.append((t.strftime("%Y-%m-%d %H:%M:%S"), rnd.choice(["hot"] * 8 + ["a", "b"])))
    df = _ts(spark, rows)
    two = Counter(tuple(r) for r in sessions(df, "t", "5 minutes", ["k"]).collect())
    one = Counter(tuple(r) for r in sessions(df, "t", "5 minutes", ["k"], split=None).collect())
    assert two == one
