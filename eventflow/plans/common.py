"""Inputs and record schemas shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from eventflow.operators.messages import MESSAGE_ID, decode_json, distinct_messages
from eventflow.session import configure, join_path, scratch_dir
from eventflow.sources.files import read_table
from eventflow.sources.topics import ENVELOPE
from eventflow.streaming.queries import run_to_end
from eventflow.streaming.sinks import merge_upserts, read_upserts, write_stream


def _text_schema(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# Device events on topic device_info; every field is text.
DEVICE = _text_schema("id", "eventTime", "clickedResource", "deviceType", "osVersion")
# Ad impressions (topic impressions) and clicks (topic user_clicks).
IMPRESSION = _text_schema("impressionAdId", "impressionTime", "impressionName")
CLICK = _text_schema("userId", "clickAdId", "clickTime")
# Roster records (topic super_heroes); age and year are 32-bit integers.
ROSTER = StructType(
    [
        StructField("Id", StringType()),
        StructField("Name", StringType()),
        StructField("Age", IntegerType()),
        StructField("DeptName", StringType()),
        StructField("YearOfAdmission", IntegerType()),
    ]
)
# The user lookup table.
USER = _text_schema("id", "name", "location")


# Files that a micro-batch takes in, where a job may split its backlog.
FILES_PER_BATCH = 1000


def table(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def messages(spark: SparkSession, tables_dir: str, name: str, *, streaming: bool = False, split: bool = False) -> DataFrame:
    """A landed topic's message rows, as a batch or a stream.

    With ``split`` a backlog is taken in over several micro-batches of ``FILES_PER_BATCH`` files.  Jobs
    with a lateness allowance don't use it: unless files are landed in broker order, rows of
    earlier files would count as late.
    """
    configure(spark)
    return read_table(spark, table(tables_dir, name), schema=ENVELOPE, streaming=streaming,
                      max_files_per_trigger=FILES_PER_BATCH if split else None)


def decoded(
    df: DataFrame,
    schema: StructType,
    *,
    keep: Iterable[str] = (),
    corrupt: str | None = None,
) -> DataFrame:
    """Decode JSON payloads, keeping the message id columns (and ``keep``)."""
    return decode_json(df, schema, keep=[*MESSAGE_ID, *keep], corrupt=corrupt)


def one_per_message(df: DataFrame) -> DataFrame:
    """Drop landed copies of a message.

    Copies are equal in every column, so a table needs no choice among them;
    a stream keeps only message ids as state.
    """
    return distinct_messages(df) if df.isStreaming else df.distinct()


def lookup(spark: SparkSession, tables_dir: str, name: str = "user_details") -> DataFrame:
    """A static lookup table."""
    configure(spark)
    return spark.read.parquet(table(tables_dir, name))


def run_folder(spark: SparkSession, name: str, run_dir: str | None = None) -> dict[str, str]:
    """Output and checkpoint paths of a streaming job.

    A job given the ``run_dir`` of an earlier run resumes it: it reads only what is
    new and adds to the same output.  Without one it starts afresh in a new folder.
    """
    root = run_dir or scratch_dir(spark, name)
    return {"root": root, "out": join_path(root, "out"), "checkpoint": join_path(root, "checkpoint")}


def upserted(spark: SparkSession, name: str, counts: DataFrame, keys: Sequence[str], run_dir: str | None = None) -> DataFrame:
    """Run ``counts`` in update mode as the job ``name`` and return the latest row per key.

    Once a job resumed many times has gathered 100 micro-batches, they are merged.
    """
    paths = run_folder(spark, name, run_dir)
    run_to_end(write_stream(counts, paths["out"], paths["checkpoint"], mode="update"))
    merge_upserts(spark, paths["out"], keys)
    return read_upserts(spark, paths["out"], keys)
