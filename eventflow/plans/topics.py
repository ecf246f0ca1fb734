"""Publishing to a topic and subscribing to it live.

With ``servers`` both go through the broker (Spark's Kafka connector).
Without, a topic is a landing folder of Parquet message files, written by the
file sink and read by a file stream, which serves the same publish/subscribe
roles for runs without a broker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from eventflow.operators.messages import MESSAGE_ID, decode_json, distinct_messages
from eventflow.plans.common import DEVICE, messages, run_folder
from eventflow.session import join_path, local_path
from eventflow.sources.topics import read_topic
from eventflow.streaming.queries import run_to_end
from eventflow.streaming.sinks import read_landed_topic, read_output, write_stream, write_topic

REPUBLISHED_TOPIC = "device_info_copy"
LANDED_MESSAGE = StructType([StructField("key", BinaryType()), StructField("value", BinaryType())])


def publish_messages(spark: SparkSession, tables_dir: str, root: str, servers: str | None = None):
    """Start a query appending every device_info message (key and value bytes,
    landed copies dropped) to topic ``device_info_copy``, at least once."""
    rows = distinct_messages(messages(spark, tables_dir, "device_feed", streaming=True).select(*MESSAGE_ID, "key", "value"))
    return write_topic(
        rows.select("key", "value"), REPUBLISHED_TOPIC, join_path(root, "checkpoint", "publish"),
        servers=servers, landing=join_path(root, "topics"),
    )


def topic_publish(spark: SparkSession, tables_dir: str, servers: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Publish the device messages to a topic; returns the published rows (landed topics only)."""
    paths = run_folder(spark, "topic_publish", run_dir)
    run_to_end(publish_messages(spark, tables_dir, paths["root"], servers))
    return read_landed_topic(spark, join_path(paths["root"], "topics"), REPUBLISHED_TOPIC)


def subscribe_latest(spark: SparkSession, topic_folder: str | None = None, *, servers: str | None = None,
                     topic: str | None = None) -> DataFrame:
    """A stream of the topic's messages from now on.

    On a broker this starts at the latest offsets.  A landing folder is read as
    a file stream; started before anything is published, it sees only new
    messages.
    """
    if servers:
        return read_topic(spark, servers, topic, starting_offsets="latest").select("key", "value")
    path = local_path(topic_folder)
    if path is not None:
        os.makedirs(path, exist_ok=True)
    return spark.readStream.schema(LANDED_MESSAGE).parquet(topic_folder)


def topic_live_read(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Subscribe to a live topic from its latest offsets, then publish the device
    messages to it; the subscriber decodes each new message as it arrives.

    Returns the decoded events (the five device fields) the subscriber saw.
    """
    paths = run_folder(spark, "topic_live_read", run_dir)
    topic_folder = join_path(paths["root"], "topics", f"topic={REPUBLISHED_TOPIC}")
    live = decode_json(subscribe_latest(spark, topic_folder), DEVICE)
    reader = write_stream(live, paths["out"], join_path(paths["checkpoint"], "read"), mode="append",
                          trigger={"processingTime": "1 second"})
    try:
        run_to_end(publish_messages(spark, tables_dir, paths["root"]))
        reader.processAllAvailable()
    finally:
        reader.stop()
    return read_output(spark, paths["out"]).select(*[F.col(c) for c in DEVICE.fieldNames()])
