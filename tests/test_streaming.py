"""Streaming behaviour over several micro-batches: one input file per batch."""

import os
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.operators import decode_delimited, distinct_messages, multiples, running_count, tumbling
from eventflow.sources import read_rate_batches, read_table
from eventflow.streaming import (
    merge_upserts, read_changelog, read_complete, read_landed_topics, read_output, read_upserts, run_to_end, write_stream, write_topic
)

SCHEMA = "topic string, partition int, offset bigint, value string"


def _write_batch(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({"topic": pa.array(cols[0], pa.string()), "partition": pa.array(cols[1], pa.int32()),
                      "offset": pa.array(cols[2], pa.int64()), "value": pa.array(cols[3], pa.string())})
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    # The file source takes files in modification-time order; space them out.
    stamp = 1_700_000_000 + 10 * len(os.listdir(folder))
    os.utime(path, (stamp, stamp))


def _words(spark, folder, lateness=None):
    src = read_table(spark, folder, schema=SCHEMA, streaming=True, max_files_per_trigger=1)
    rows = decode_delimited(src, ["time", "word"], keep=["topic", "partition", "offset"])
    rows = distinct_messages(rows).withColumn("time", F.to_timestamp("time"))
    return tumbling(rows, "time", "10 minutes", ["word"], lateness=lateness)


def _msg(offset, text):
    return ("w", 0, offset, text)


def test_upserts_keep_latest_row_per_key(spark, workdir):
    src = os.path.join(workdir, "in")
    _write_batch(src, "b0.parquet", [_msg(0, "2024-01-01 12:01:00,dog"), _msg(1, "2024-01-01 12:02:00,cat")])
    _write_batch(src, "b1.parquet", [_msg(2, "2024-01-01 12:03:00,dog"), _msg(1, "2024-01-01 12:02:00,cat")])
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    run_to_end(write_stream(_words(spark, src), out, ck, mode="update"))
    table = Counter((r.word, r["count"]) for r in read_upserts(spark, out, ["window_start", "window_end", "word"]).collect())
    assert table == Counter({("dog", 2): 1, ("cat", 1): 1})
    log = sorted((r.batch, r.word, r["count"]) for r in read_changelog(spark, out).collect())
    assert log == [(0, "cat", 1), (0, "dog", 1), (1, "dog", 2)]


def test_keys_of_batches_purged_from_the_commit_log_stay(spark, workdir):
    src, out, ck = (os.path.join(workdir, name) for name in ("in", "out", "ck"))
    for i, word in enumerate(["cat", "dog", "dog", "dog", "dog", "dog"]):
        _write_batch(src, f"b{i}.parquet", [_msg(i, f"2024-01-01 12:0{i}:00,{word}")])
    settings = {"spark.sql.streaming.minBatchesToRetain": "2", "spark.sql.streaming.asyncLogPurge.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        run_to_end(write_stream(_words(spark, src), out, ck, mode="update"))
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert "0" not in os.listdir(os.path.join(ck, "commits"))
    table = {r.word: r["count"] for r in read_upserts(spark, out, ["window_start", "window_end", "word"]).collect()}
    assert table == {"cat": 1, "dog": 5}


def test_late_rows_dropped_after_watermark(spark, workdir):
    src = os.path.join(workdir, "in")
    _write_batch(src, "b0.parquet", [_msg(0, "2024-01-01 12:05:00,dog"), _msg(1, "2024-01-01 12:31:00,owl")])
    _write_batch(src, "b1.parquet", [_msg(2, "2024-01-01 12:31:00,owl")])
    _write_batch(src, "b2.parquet", [_msg(3, "2024-01-01 12:06:00,dog"), _msg(4, "2024-01-01 12:25:00,cat")])
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    run_to_end(write_stream(_words(spark, src, lateness="10 minutes"), out, ck, mode="update"))
    table = {(r.window_start, r.word): r["count"] for r in read_upserts(spark, out, ["window_start", "window_end", "word"]).collect()}
    assert table[(datetime(2024, 1, 1, 12, 0), "dog")] == 1  # the 12:06 row came after the window closed
    assert table[(datetime(2024, 1, 1, 12, 20), "cat")] == 1  # its window ends after the watermark
    assert table[(datetime(2024, 1, 1, 12, 30), "owl")] == 2


def test_append_emits_closed_windows_once(spark, workdir):
    src = os.path.join(workdir, "in")
    _write_batch(src, "b0.parquet", [_msg(0, "2024-01-01 12:05:00,dog"), _msg(1, "2024-01-01 12:15:00,dog")])
    _write_batch(src, "b1.parquet", [_msg(2, "2024-01-01 12:40:00,dog")])
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    run_to_end(write_stream(_words(spark, src, lateness="10 minutes"), out, ck, mode="append"))
    got = sorted((r.window_start, r["count"]) for r in read_output(spark, out).collect())
    assert got == [(datetime(2024, 1, 1, 12, 0), 1), (datetime(2024, 1, 1, 12, 10), 1)]


def test_restart_resumes_without_loss_or_repeats(spark, workdir):
    src = os.path.join(workdir, "in")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    _write_batch(src, "b0.parquet", [_msg(0, "2024-01-01 12:01:00,dog"), _msg(1, "2024-01-01 12:02:00,cat")])

    def run():
        s = read_table(spark, src, schema=SCHEMA, streaming=True)
        run_to_end(write_stream(distinct_messages(s), out, ck, mode="append"))

    run()
    _write_batch(src, "b1.parquet", [_msg(1, "2024-01-01 12:02:00,cat"), _msg(2, "2024-01-01 12:03:00,owl")])
    run()
    run()
    assert sorted(r.offset for r in read_output(spark, out).collect()) == [0, 1, 2]


def test_complete_mode_restart_does_not_recount(spark, workdir):
    src = os.path.join(workdir, "in")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")

    def run():
        s = read_table(spark, src, schema=SCHEMA, streaming=True)
        rows = decode_delimited(s, ["time", "word"])
        run_to_end(write_stream(running_count(rows, ["word"]), out, ck, mode="complete"))

    _write_batch(src, "b0.parquet", [_msg(0, "t,dog"), _msg(1, "t,cat")])
    run()
    _write_batch(src, "b1.parquet", [_msg(2, "t,dog")])
    run()
    run()
    assert dict((r.word, r["count"]) for r in read_complete(spark, out).collect()) == {"dog": 2, "cat": 1}


def test_bounded_copy_removal(spark, workdir):
    from pyspark.sql.types import StructType

    src = os.path.join(workdir, "in")
    os.makedirs(src)
    rows = [("w", 0, 0, "a", datetime(2024, 1, 1, 12, 0)), ("w", 0, 0, "a", datetime(2024, 1, 1, 12, 0)),
            ("w", 0, 1, "b", datetime(2024, 1, 1, 12, 1))]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string, timestamp timestamp") \
        .write.parquet(os.path.join(src, "b0"))
    schema = StructType.fromDDL("topic string, partition int, offset bigint, value string, timestamp timestamp")
    s = spark.readStream.schema(schema).parquet(os.path.join(src, "b0"))
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    run_to_end(write_stream(distinct_messages(s, within=("timestamp", "1 day")), out, ck, mode="append"))
    assert sorted(r.offset for r in read_output(spark, out).collect()) == [0, 1]


def test_merged_updates_read_like_all_batches(spark, workdir):
    src, out, ck = (os.path.join(workdir, name) for name in ("in", "out", "ck"))
    keys = ["window_start", "window_end", "word"]

    def run(first, words):
        for i, word in enumerate(words, first):
            _write_batch(src, f"b{i}.parquet", [_msg(i, f"2024-01-01 12:0{i}:00,{word}")])
        run_to_end(write_stream(_words(spark, src), out, ck, mode="update"))

    def table():
        return {r.word: r["count"] for r in read_upserts(spark, out, keys).collect()}

    run(0, ["cat", "dog", "dog"])
    assert not merge_upserts(spark, out, keys, after=4)
    assert merge_upserts(spark, out, keys, after=3) and not merge_upserts(spark, out, keys, after=1)
    assert table() == {"cat": 1, "dog": 2}
    os.makedirs(f"{out}/merged=99-unfinished")  # a merge that was stopped
    run(3, ["dog", "owl"])
    assert table() == {"cat": 1, "dog": 3, "owl": 1}
    files = read_upserts(spark, out, keys).inputFiles()
    assert not any(f"batch={n}/" in file for n in range(3) for file in files)
    assert merge_upserts(spark, out, keys, after=2) and table() == {"cat": 1, "dog": 3, "owl": 1}
    assert [r.batch for r in read_changelog(spark, out).orderBy("batch").collect()] == [0, 1, 2, 3, 4]


def test_complete_output_shows_finished_micro_batches_only(spark, workdir):
    src, out, ck = (os.path.join(workdir, name) for name in ("in", "out", "ck"))

    def run(fails):
        rows = decode_delimited(read_table(spark, src, schema=SCHEMA, streaming=True), ["time", "word"])
        counts = running_count(rows, ["word"])
        if fails:
            counts = counts.withColumn("word", F.when(F.col("word") == "owl", F.raise_error(F.lit("made to fail"))).otherwise(F.col("word")))
        run_to_end(write_stream(counts, out, ck, mode="complete"))

    _write_batch(src, "b0.parquet", [_msg(0, "t,dog"), _msg(1, "t,cat")])
    run(fails=True)
    _write_batch(src, "b1.parquet", [_msg(2, "t,dog"), _msg(3, "t,owl")])
    with pytest.raises(Exception, match="made to fail"):
        run(fails=True)
    assert {r.word: r["count"] for r in read_complete(spark, out).collect()} == {"dog": 1, "cat": 1}
    run(fails=False)
    assert {r.word: r["count"] for r in read_complete(spark, out).collect()} == {"dog": 2, "cat": 1, "owl": 1}


def test_one_query_writes_to_several_topics(spark, workdir):
    src, out, ck = (os.path.join(workdir, name) for name in ("in", "out", "ck"))
    _write_batch(src, "b0.parquet", [("a", 0, 0, "x"), ("b", 0, 0, None), ("a", 0, 1, "ü")])
    rows = read_table(spark, src, schema=SCHEMA, streaming=True).select("topic", F.col("offset").cast("string").alias("key"), "value")
    run_to_end(write_topic(rows, None, ck, landing=out))
    landed = read_landed_topics(spark, out)
    assert sorted((r.topic, r.key.decode(), r.value and r.value.decode()) for r in landed.collect()) == [("a", "0", "x"), ("a", "1", "ü"), ("b", "0", None)]


def test_rate_batches_are_repeatable(spark, workdir):
    for name in ("first", "second"):
        out, ck = os.path.join(workdir, name), os.path.join(workdir, f"{name}-ck")
        for _ in range(2):  # each run takes the next micro-batch
            ticks = read_rate_batches(spark, 50, start=1_700_000_000_000, advance=500, num_partitions=3)
            run_to_end(write_stream(multiples(ticks, double_value=2, triple_value=3), out, ck))
        rows = sorted(tuple(r) for r in read_output(spark, out).collect())
        assert rows == [(v, 2 * v, 3 * v) for v in range(100)]
