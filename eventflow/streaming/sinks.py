"""Table and topic sinks for streaming queries.

Append mode uses Spark's Parquet file sink, which commits each micro-batch
once through its own log, and complete mode the sink of ``eventflow.streaming.complete``.
Neither takes update mode, so there each task writes its Arrow batches of micro-batch N to
``<path>/batch=N/part-<task>.parquet``.  File names depend only on the batch and
task, so a retried task, or a batch that runs again after a restart, overwrites its own
files.  A batch is finished once the query's checkpoint has committed it or a later
one, and readers use finished batches only.

Readers turn that changelog into a table:

* ``read_upserts`` — the latest row per key (merge on read);
* ``read_changelog`` — every emitted row with its batch id.

``merge_upserts`` merges finished batches into one table, so that readers open few folders
however long a query has run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from eventflow.session import join_path
from eventflow.streaming.complete import CompleteTable, read_complete

BATCH = "batch"
MERGED = "merged"
_TABLE_FILE = "_table.json"
_IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, as tasks will open it, and the path on it."""
    try:
        return fs.FileSystem.from_uri(path)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
        raise ValueError(
            f"update and complete output cannot be written to {path}: use a local, hdfs://, s3:// or gs:// path"
        ) from error


def _batch_writer(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that writes a task's rows to its file and passes none on."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        filesystem, root = fs.FileSystem.from_uri(path)
        folder = f"{root}/{BATCH}={task.getLocalProperty('streaming.sql.batchId')}"
        name = f"part-{task.partitionId():05d}"
        staging = f"{folder}/.{name}-{task.taskAttemptId()}.inprogress"
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                filesystem.create_dir(folder, recursive=True)
                writer = pq.ParquetWriter(staging, batch.schema, filesystem=filesystem)
            writer.write_batch(batch)
        if writer is not None:
            writer.close()
            filesystem.move(staging, f"{folder}/{name}.parquet")
        yield from ()

    return write


def _describe_table(path: str, schema: StructType, checkpoint: str) -> None:
    filesystem, root = _filesystem(path)
    _filesystem(checkpoint)
    filesystem.create_dir(root, recursive=True)
    with filesystem.open_output_stream(f"{root}/{_TABLE_FILE}") as out:
        out.write(json.dumps({"schema": schema.jsonValue(), "checkpoint": checkpoint}).encode())


def _open_table(path: str) -> tuple[StructType, list[int]]:
    """The schema of a table written in update mode, and its finished batches."""
    filesystem, root = _filesystem(path)
    target = f"{root}/{_TABLE_FILE}"
    if filesystem.get_file_info(target).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"no table sink output at {path}")
    with filesystem.open_input_stream(target) as source:
        table = json.loads(source.read().decode())
    written = [name.removeprefix(f"{BATCH}=") for name in _names(path)]
    # Spark commits batches in order and purges old entries of this log, so the last one stands for all before it.
    last = max((int(name) for name in _names(join_path(table["checkpoint"], "commits")) if name.isdigit()), default=-1)
    return StructType.fromJson(table["schema"]), sorted(int(n) for n in written if n.isdigit() and int(n) <= last)


def _names(folder: str) -> list[str]:
    filesystem, root = _filesystem(folder)
    return [info.base_name for info in filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))]


def write_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    mode: str = "append",
    trigger: dict | None = None,
    query_name: str | None = None,
    idle_batches: bool = True,
) -> StreamingQuery:
    """Start a query that writes ``df`` to the table at ``path``.

    ``mode`` is the output mode: ``append`` (each final row once), ``update``
    (the rows changed in each batch) or ``complete`` (the whole result each
    batch).  ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes everything available and stops.  ``checkpoint`` keeps offsets and
    state: starting again on it resumes where the last run stopped.

    When the watermark has moved, Spark runs one more micro-batch without input, which emits closed
    windows and unmatched rows of outer joins.  A query that has neither can do without
    (``idle_batches=False``); old state is then dropped by the next micro-batch with input.
    """
    trigger = trigger or {"availableNow": True}
    if mode == "append":
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
    elif mode == "complete":
        _filesystem(path)
        df.sparkSession.dataSource.register(CompleteTable)
        writer = (
            df.writeStream.format(CompleteTable.name())
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .outputMode("complete")
        )
    elif mode == "update":
        _describe_table(path, df.schema, checkpoint)
        writer = (
            df.mapInArrow(_batch_writer(path), df.schema)
            .writeStream.format("noop")
            .option("checkpointLocation", checkpoint)
            .outputMode("update")
        )
    else:
        raise ValueError(f"unknown output mode {mode!r}")
    if query_name:
        writer = writer.queryName(query_name)
    if idle_batches:
        return writer.trigger(**trigger).start()
    conf = df.sparkSession.conf
    before = conf.get(_IDLE_BATCHES)
    conf.set(_IDLE_BATCHES, "false")  # a query keeps the settings that it was started with
    try:
        return writer.trigger(**trigger).start()
    finally:
        conf.set(_IDLE_BATCHES, before)


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """Every row an update-mode query emitted, with its ``batch`` id."""
    return _read_batches(spark, path, *_open_table(path))


def _read_batches(spark: SparkSession, path: str, schema: StructType, batches: list[int]) -> DataFrame:
    full = StructType(list(schema.fields)).add(BATCH, IntegerType())
    if not batches:
        return spark.createDataFrame([], full)
    folders = [join_path(path, f"{BATCH}={n}") for n in batches]
    return spark.read.schema(full).option("basePath", path).parquet(*folders)


def read_upserts(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an update-mode query: the latest row per key.

    A key is emitted at most once per batch, so the row of its highest batch is
    its latest value.  Null keys are a key like any other.
    """
    schema, batches = _open_table(path)
    last, merged = _last_merge(path)
    log = _read_batches(spark, path, schema, [n for n in batches if n > last])
    if merged:
        log = spark.read.schema(schema).parquet(merged).withColumn(BATCH, F.lit(last)).unionByName(log)
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def _last_merge(path: str) -> tuple[int, str | None]:
    """The last batch that a finished merge holds, and the folder of that merge; -1 and None without one."""
    found = [(int(name.split("=")[1].split("-")[0]), join_path(path, name)) for name in _names(path) if name.startswith(f"{MERGED}=")]
    return next(((n, folder) for n, folder in sorted(found, reverse=True) if "_SUCCESS" in _names(folder)), (-1, None))


def merge_upserts(spark: SparkSession, path: str, keys: Sequence[str], *, after: int = 100) -> bool:
    """Merge an update-mode table's finished batches, if at least ``after`` are not merged yet.

    The latest row per key goes to a folder of its own, from which ``read_upserts`` then starts.
    The batches stay for ``read_changelog``.  Returns whether there was a merge.
    """
    last, _ = _last_merge(path)
    _, batches = _open_table(path)
    if sum(n > last for n in batches) < after:
        return False
    # Batches finished meanwhile may be merged too; reading them again later changes nothing.
    read_upserts(spark, path, keys).write.parquet(join_path(path, f"{MERGED}={batches[-1]}-{uuid.uuid4().hex[:12]}"))
    return True


def read_output(spark: SparkSession, path: str, mode: str = "append", keys: Sequence[str] = ()) -> DataFrame:
    """Read a table written by ``write_stream`` in output mode ``mode``."""
    if mode == "append":
        return spark.read.parquet(path)
    if mode == "update":
        return read_upserts(spark, path, keys)
    if mode == "complete":
        return read_complete(spark, path)
    raise ValueError(f"unknown output mode {mode!r}")


def write_topic(
    df: DataFrame,
    topic: str | None,
    checkpoint: str,
    *,
    servers: str | None = None,
    landing: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append ``key``, ``value`` rows to a topic, at least once.

    With ``topic`` None, each row goes to the topic that its column ``topic`` names, so one
    query serves several topics.
    With ``servers`` the rows go to the broker through Spark's Kafka sink.
    With ``landing`` they go to ``<landing>/topic=<topic>`` as Parquet message
    rows (``key``, ``value`` as bytes), for runs without a broker; read them
    back with ``read_landed_topic``.
    """
    trigger = trigger or {"availableNow": True}
    own = [] if topic else ["topic"]
    rows = df.select(*own, F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if servers:
        writer = (
            rows.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .options(**({"topic": topic} if topic else {}))
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
    elif landing:
        writer = (
            rows.writeStream.format("parquet")
            .option("path", join_path(landing, f"topic={topic}") if topic else landing)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .partitionBy(*own)
        )
    else:
        raise ValueError("write_topic needs servers or a landing folder")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**trigger).start()


def read_landed_topic(spark: SparkSession, landing: str, topic: str) -> DataFrame:
    """Messages written by ``write_topic`` to a landing folder, with ``topic``."""
    path = join_path(landing, f"topic={topic}")
    return spark.read.parquet(path).withColumn("topic", F.lit(topic))


def read_landed_topics(spark: SparkSession, landing: str) -> DataFrame:
    """Messages that one ``write_topic`` query landed for several topics: ``topic``, ``key`` and ``value``."""
    return spark.read.schema("key binary, value binary, topic string").parquet(landing).select("topic", "key", "value")
