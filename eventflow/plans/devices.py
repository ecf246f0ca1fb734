"""Jobs over device events (topic ``device_info``) and the user lookup table.

Payloads are JSON objects with the text fields id, eventTime, clickedResource,
deviceType and osVersion.  Every job decodes first, keeps only the columns it
needs, and then drops landed copies (same partition and offset), so the
shuffle on the message id carries a few short columns, not the payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventflow.functions.columns import parse_time
from eventflow.operators.filters import where_equal
from eventflow.operators.joins import enrich
from eventflow.operators.messages import MESSAGE_ID, decode_json, encode_json, payload_text
from eventflow.operators.ordering import first_n
from eventflow.operators.windows import day_watermarks, running_count, sessions, sliding, tumbling
from eventflow.plans.common import DEVICE, decoded, lookup, messages, one_per_message, run_folder, upserted
from eventflow.session import configure, join_path
from eventflow.sources.files import read_lines
from eventflow.streaming.queries import run_to_end, wait_any
from eventflow.streaming.sinks import merge_upserts, read_complete, read_landed_topic, read_output, read_upserts, write_stream, write_topic

IPHONE_TOPIC = "iPhone_devices"

# Expected result, as DuckDB SQL: every distinct message of the topic, envelope unchanged.
TOPIC_LANDING_SQL = (
    'SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM device_feed'
)
# The clickstream subset of a device event, read as text; eventTime is then parsed.
CLICKSTREAM_TEXT = StructType([StructField(n, StringType()) for n in ("id", "eventTime", "clickedResource")])


def device_events(spark: SparkSession, tables_dir: str, *, streaming: bool = False, split: bool = False, keep=()) -> DataFrame:
    """Decoded device events with the message id columns, one row per landed row."""
    return decoded(messages(spark, tables_dir, "device_feed", streaming=streaming, split=split), DEVICE, keep=keep)


def _with_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", parse_time("eventTime"))


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("event_time").isNotNull())


def _per_message(df: DataFrame, *cols: str) -> DataFrame:
    """One row per message with ``cols``.

    Filters on decoded fields go after this step: placed before it, Spark
    would push them under the decoding projection and parse each payload twice.
    """
    return one_per_message(df.select(*MESSAGE_ID, *cols)).select(*cols)


# ---------------------------------------------------------------- batch jobs


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device events per user in 15-minute windows over the whole history.

    Every event with a valid time counts, however late it arrived; this is the
    final state the watermarked ``device_activity`` stream converges to when
    nothing is dropped.
    """
    events = _timed(_per_message(_with_time(device_events(spark, tables_dir)), "id", "event_time"))
    return tumbling(events, "event_time", "15 minutes", ["id"])


def device_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions of device events, closed after 5 minutes without one."""
    events = _timed(_per_message(_with_time(device_events(spark, tables_dir)), "id", "event_time"))
    return sessions(events, "event_time", "5 minutes", ["id"])


def location_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device events per user location in 15-minute windows.

    Events are first counted per window and user, so the join with the user
    table sees one row per user and window instead of one per event (a user
    holding a tenth of all events costs no more than any other); a user listed
    k times adds its count to each of its k locations.
    """
    events = _timed(_per_message(_with_time(device_events(spark, tables_dir)), "id", "event_time"))
    per_user = tumbling(events, "event_time", "15 minutes", ["id"])
    users = lookup(spark, tables_dir).select("id", "location")
    located = per_user.join(users, on="id", how="inner")
    return located.groupBy("window_start", "window_end", "location").agg(F.sum("count").alias("count"))


def device_payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload as UTF-8 text beside its partition and offset."""
    rows = payload_text(messages(spark, tables_dir, "device_feed"), keep=MESSAGE_ID)
    return one_per_message(rows).select("partition", "offset", "text")


def device_decode(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Decoded device events with parsed event time, one row per message.

    Payloads that are null, empty, not UTF-8 or not one JSON object are also
    written, with partition, offset and raw bytes, to the ``quarantine`` table
    (by default a new folder under ``spark.checkpoint.dir``).  The payloads are
    decoded once into a table under the run folder, which both outputs read.
    """
    raw = messages(spark, tables_dir, "device_feed")
    rows = decoded(raw, DEVICE, keep=["value"], corrupt="undecodable")
    rows = rows.select(
        *MESSAGE_ID, *DEVICE.fieldNames(), parse_time("eventTime").alias("event_time"), "undecodable",
        F.when(F.col("undecodable"), F.col("value")).alias("value"),
    )
    # Decode once into a table; both outputs are read from it.
    paths = run_folder(spark, "device_decode")
    one_per_message(rows).write.parquet(paths["out"])
    decoded_table = spark.read.parquet(paths["out"])
    target = quarantine or join_path(paths["root"], "quarantine")
    (
        decoded_table.where("undecodable")
        .select("partition", "offset", "value")
        .write.mode("errorifexists")
        .parquet(target)
    )
    return decoded_table.select("partition", "offset", *DEVICE.fieldNames(), "event_time")


def device_first_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 device events that sort first by user id (ascending, nulls first).

    Planned as a top-k: each task keeps its first 20, no global sort.
    """
    events = device_events(spark, tables_dir).withColumn("eventTime", parse_time("eventTime"))
    events = _per_message(events, "id", "eventTime", "clickedResource")
    return first_n(events, 20, order_by=["id"])


def add_to_cart_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device events whose clicked resource is exactly ``addToCart``."""
    events = device_events(spark, tables_dir).withColumn("eventTime", parse_time("eventTime"))
    events = _per_message(events, "id", "eventTime", "clickedResource")
    return where_equal(events, "clickedResource", "addToCart")


# ------------------------------------------------------------ streaming jobs


def _upsert_windows(spark: SparkSession, name: str, counts: DataFrame, key: list[str], run_dir: str | None = None) -> DataFrame:
    return upserted(spark, name, counts, ["window_start", "window_end", *key], run_dir)


def device_resource_windows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed device events per clicked resource in 10-minute windows, all late rows counted."""
    events = _timed(_per_message(_with_time(device_events(spark, tables_dir, streaming=True, split=True)), "clickedResource", "event_time"))
    counts = tumbling(events, "event_time", "10 minutes", ["clickedResource"])
    return _upsert_windows(spark, "device_resource_windows", counts, ["clickedResource"], run_dir)


def device_type_sliding(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed device events per device type in 10-minute windows every 5 minutes."""
    events = _timed(_per_message(_with_time(device_events(spark, tables_dir, streaming=True, split=True)), "deviceType", "event_time"))
    counts = sliding(events, "event_time", "10 minutes", "5 minutes", ["deviceType"])
    return _upsert_windows(spark, "device_type_sliding", counts, ["deviceType"], run_dir)


def iphone_user_windows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed iPhone events per user in 15-minute windows."""
    events = _per_message(_with_time(device_events(spark, tables_dir, streaming=True, split=True)), "id", "deviceType", "event_time")
    events = _timed(where_equal(events, "deviceType", "iPhone"))
    counts = tumbling(events, "event_time", "15 minutes", ["id"])
    return _upsert_windows(spark, "iphone_user_windows", counts, ["id"], run_dir)


def add_to_cart_windows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed add-to-cart events in 15-minute windows."""
    events = _per_message(_with_time(device_events(spark, tables_dir, streaming=True, split=True)), "clickedResource", "event_time")
    events = _timed(where_equal(events, "clickedResource", "addToCart"))
    counts = tumbling(events, "event_time", "15 minutes")
    return _upsert_windows(spark, "add_to_cart_windows", counts, [], run_dir)


def user_running_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running count of device messages per user id, as a complete table."""
    events = _per_message(device_events(spark, tables_dir, streaming=True, split=True), "id")
    paths = run_folder(spark, "user_running_counts", run_dir)
    run_to_end(write_stream(running_count(events, ["id"]), paths["out"], paths["checkpoint"], mode="complete"))
    return read_complete(spark, paths["out"])


def _enrich_stream(spark: SparkSession, tables_dir: str, how: str, name: str, run_dir: str | None = None) -> DataFrame:
    events = _per_message(device_events(spark, tables_dir, streaming=True, split=True), *DEVICE.fieldNames())
    users = lookup(spark, tables_dir).select("id", "name", "location")
    joined = enrich(events, users, "id", how, spread=8)
    paths = run_folder(spark, name, run_dir)
    run_to_end(write_stream(joined, paths["out"], paths["checkpoint"], mode="append"))
    return read_output(spark, paths["out"])


def device_enrich_inner(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed device events with the matching users' name and location; unmatched events dropped."""
    return _enrich_stream(spark, tables_dir, "inner", "device_enrich_inner", run_dir)


def device_enrich_left(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streamed device events with the matching users' name and location, or nulls."""
    return _enrich_stream(spark, tables_dir, "left_outer", "device_enrich_left", run_dir)


def iphone_messages(events: DataFrame) -> DataFrame:
    """iPhone events re-encoded as messages: key = user id, value = compact JSON."""
    kept = where_equal(_per_message(events, *DEVICE.fieldNames()), "deviceType", "iPhone")
    return encode_json(kept, "id", DEVICE.fieldNames())


def iphone_device_feed(spark: SparkSession, tables_dir: str, servers: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Forward iPhone device events to topic ``iPhone_devices``.

    With ``servers`` the topic is on the broker; otherwise it is landed as
    Parquet under the run folder and read back.
    """
    paths = run_folder(spark, "iphone_device_feed", run_dir)
    landing = join_path(paths["root"], "topics")
    feed = iphone_messages(device_events(spark, tables_dir, streaming=True, split=True))
    run_to_end(write_topic(feed, IPHONE_TOPIC, paths["checkpoint"], servers=servers, landing=landing))
    landed = read_landed_topic(spark, landing, IPHONE_TOPIC)
    return landed.select(F.col("key").cast("string"), F.col("value").cast("string"))


def device_activity(spark: SparkSession, tables_dir: str, servers: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Two queries off one device stream: 15-minute counts per user with 15
    minutes of lateness (upserted), and the iPhone feed to topic ``iPhone_devices``.

    Each query has its own checkpoint; the job waits until either stops, then
    for the other, and returns the counts table.
    """
    paths = run_folder(spark, "device_activity", run_dir)
    source = device_events(spark, tables_dir, streaming=True)
    events = _timed(_per_message(_with_time(source), "id", "event_time"))
    counts = tumbling(events, "event_time", "15 minutes", ["id"], lateness="15 minutes")
    counts_out = join_path(paths["root"], "counts")
    landing = join_path(paths["root"], "topics")
    queries = {
        "counts": write_stream(counts, counts_out, join_path(paths["checkpoint"], "counts"), mode="update"),
        "iphone": write_topic(
            iphone_messages(source), IPHONE_TOPIC, join_path(paths["checkpoint"], "iphone"),
            servers=servers, landing=landing,
        ),
    }
    wait_any(queries)
    run_to_end(*queries.values())
    keys = ["window_start", "window_end", "id"]
    merge_upserts(spark, counts_out, keys)
    return read_upserts(spark, counts_out, keys)


def device_late_rows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """How many events each 15-minute window loses to a lateness allowance of 15 minutes.

    The topic is landed from its stream with the day on which the broker got each message.  An event is
    lost when its window had closed for a job that takes in one such day at a time.
    """
    rows = _with_time(device_events(spark, tables_dir, streaming=True, keep=["timestamp"]))
    rows = one_per_message(rows.select(*MESSAGE_ID, "event_time", F.to_date("timestamp").alias("day")))
    paths = run_folder(spark, "device_late_rows", run_dir)
    run_to_end(write_stream(_timed(rows).select("day", "event_time"), paths["out"], paths["checkpoint"]))
    events = read_output(spark, paths["out"])
    counts = tumbling(events, "event_time", "15 minutes", ["day"])
    late = counts.join(day_watermarks([(events, "day", "event_time", "15 minutes")]), "day").where("window_end <= watermark")
    return late.groupBy("window_start", "window_end").agg(F.sum("count").alias("late_events"))


def topic_landing(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land every device_info message exactly once, from the earliest offsets.

    Copies (same partition and offset) are dropped with streaming state; the
    Parquet sink commits each micro-batch once, so a stop and restart on the
    same checkpoint neither loses nor repeats a message.
    """
    rows = one_per_message(messages(spark, tables_dir, "device_feed", streaming=True, split=True))
    paths = run_folder(spark, "topic_landing", run_dir)
    run_to_end(write_stream(rows, paths["out"], paths["checkpoint"], mode="append"))
    return read_output(spark, paths["out"])


def ingest_clickstream(spark: SparkSession, folder: str, name: str = "clickstream_ingest", run_dir: str | None = None) -> DataFrame:
    """Stream the JSON-lines files of ``folder`` into a table of id, eventTime, clickedResource.

    Lines decode under the declared clickstream schema: names match
    case-sensitively, a line that is not one JSON object gives nulls, and
    eventTime is a timestamp (null unless ``yyyy-MM-dd HH:mm:ss[.fraction]``).
    The checkpoint makes a restart continue with the unread files, without
    repeats.
    """
    configure(spark)
    lines = decode_json(read_lines(spark, folder, streaming=True), CLICKSTREAM_TEXT)
    rows = lines.select("id", parse_time("eventTime").alias("eventTime"), "clickedResource")
    paths = run_folder(spark, name, run_dir)
    run_to_end(write_stream(rows, paths["out"], paths["checkpoint"], mode="append"))
    return read_output(spark, paths["out"])
