"""Message topics and the counter (rate) source.

A topic row has the broker's envelope: ``key``, ``value`` (bytes), ``topic``,
``partition``, ``offset``, ``timestamp`` and ``timestampType``.  The same shape
is used for topics landed as Parquet, so jobs can read a live broker or a
landed copy alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    *,
    starting_offsets: str = "latest",
    streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to one broker topic; rows have the envelope columns.

    ``starting_offsets`` is ``latest`` (only new messages) or ``earliest``.
    Needs Spark's Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**options)
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def read_rate(spark: SparkSession, rows_per_second: int, *, num_partitions: int | None = None) -> DataFrame:
    """Spark's rate source: a stream of ``timestamp``, ``value`` counting from 0."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if num_partitions:
        reader = reader.option("numPartitions", num_partitions)
    return reader.load()


def read_rate_batches(spark: SparkSession, rows_per_batch: int, *, start: int = 0, advance: int = 1000, num_partitions: int | None = None) -> DataFrame:
    """A repeatable rate source: every micro-batch has exactly ``rows_per_batch`` rows.

    Rows are ``timestamp``, ``value`` counting from 0.  A micro-batch has one time: ``start``, in
    milliseconds since 1970, plus ``advance`` for each one before it.  So every run gives the same rows,
    however fast it is; with an ``availableNow`` trigger each run takes one micro-batch.
    """
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=rows_per_batch, startTimestamp=start, advanceMillisPerBatch=advance
    )
    if num_partitions:
        reader = reader.option("numPartitions", num_partitions)
    return reader.load()
