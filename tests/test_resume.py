"""Streaming jobs over tables that are folders of files, resumed as files arrive."""

import os
from collections import Counter

import pytest

from eventflow.plans import ads, devices, sessions, words
from eventflow.streaming import read_changelog, run_to_end, write_stream
from eventflow.streaming.queries import wait_any
TABLES = ["device_feed", "ad_impressions", "ad_clicks", "timed_words", "roster_feed", "user_details", "session_lines", "text_lines", "rate_ticks"]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, tables_root, tmp_path_factory):
    """Folders of two files per table, in the order of their rows, and the same with the second file held back."""
    root = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        whole = spark.read.parquet(f"{tables_root}/sf0.001/{name}.parquet").toPandas()
        half = len(whole) // 2 if name != "user_details" else len(whole)
        schema = spark.read.parquet(f"{tables_root}/sf0.001/{name}.parquet").schema
        for part, rows in enumerate((whole[:half], whole[half:])):
            if len(rows):
                spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(root / f"part{part}" / f"{name}.parquet"))
    return root


def _land(tables, part, target):
    for name in TABLES:
        source = tables / f"part{part}" / f"{name}.parquet"
        os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
        for file in source.glob("*.parquet") if source.exists() else ():
            os.link(file, f"{target}/{name}.parquet/{part}-{file.name}")


def test_unfinished_batches_are_not_read(spark, tables, workdir):
    from pyspark.sql import functions as F

    ticks = spark.readStream.schema("timestamp timestamp, value long").parquet(str(tables / "part0" / "rate_ticks.parquet"))
    out, checkpoint = os.path.join(workdir, "out"), os.path.join(workdir, "checkpoint")
    run_to_end(write_stream(ticks.groupBy((F.col("value") % 3).alias("k")).count(), out, checkpoint, mode="update"))
    before = _rows(read_changelog(spark, out))
    os.makedirs(f"{out}/batch=7")
    for file in os.listdir(f"{out}/batch=0"):
        os.link(f"{out}/batch=0/{file}", f"{out}/batch=7/{file}")
    assert before and _rows(read_changelog(spark, out)) == before


def test_waiting_ignores_other_failed_queries(spark, workdir, tables):
    source = spark.readStream.schema("value long").parquet(str(tables / "part0" / "rate_ticks.parquet"))
    bad = source.selectExpr("raise_error('made to fail')").writeStream.format("noop").option("checkpointLocation", f"{workdir}/bad").start()
    with pytest.raises(Exception, match="made to fail"):
        bad.awaitTermination()
    good = write_stream(source, f"{workdir}/out", f"{workdir}/good")
    wait_any({"good": good})
    assert not good.isActive and good.exception() is None


def test_unsupported_output_path_is_refused_before_the_query_starts(spark, tables):
    source = spark.readStream.schema("value long").parquet(str(tables / "part0" / "rate_ticks.parquet"))
    with pytest.raises(ValueError, match="s3a://bucket/out"):
        write_stream(source.groupBy("value").count(), "s3a://bucket/out", "/tmp/unused", mode="update")


def test_pairing_ends_with_its_last_input(spark, tables, workdir):
    """Pairs are out as soon as they are found, so no micro-batch without input follows."""
    target, run_dir = os.path.join(workdir, "in"), os.path.join(workdir, "run")
    for part in (0, 1):
        _land(tables, part, target)
        ads.impression_click_join(spark, target, run_dir=run_dir)
        batches = [name for name in os.listdir(f"{run_dir}/checkpoint/commits") if name.isdigit()]
        assert len(batches) == part + 1
    assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == "true"
