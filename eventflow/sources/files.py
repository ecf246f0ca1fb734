"""File inputs: Parquet tables, JSON-lines files and plain text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _stream_path(path: str) -> str:
    """A path that a file stream accepts for a single file as well as for a folder.

    A stream refuses the plain path of a file, but takes any pattern; this one
    matches only ``path`` itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]" if "." in path.rsplit("/", 1)[-1] else path


def read_table(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | str | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table: a file, or a folder of files.

    As a stream, a folder is watched for new files, each read once.  A stream
    needs ``schema``; when it is not given it is taken from the table as
    it is now.
    """
    if not streaming:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Read JSON-lines files under a declared schema; nothing is inferred.

    Single-quoted JSON is accepted.  A line that is not JSON gives a row of nulls,
    but a line holding an array gives a row per element; to decode exactly one
    object per line, use ``read_lines`` and ``decode_json``.  A field of the wrong type is null; a non-text value of a text
    field keeps its JSON text.  As a stream, new files in the folder are read
    once each.
    """
    opts = {"allowSingleQuotes": "true", "mode": "PERMISSIVE", **options}
    if streaming:
        reader = spark.readStream.schema(schema).options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.json(path)
    return spark.read.schema(schema).options(**opts).json(path)


def read_lines(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One row per line of text, in column ``value``; empty lines are kept."""
    if streaming:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(path)
    return spark.read.text(path)
