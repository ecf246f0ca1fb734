"""A table that a streaming query in complete mode replaces with every micro-batch.

Spark's Python data source interface runs the commit: tasks write Parquet files under
names of their own, and once all have succeeded the driver writes a version file that
lists them.  Readers take the latest version, so they never see half a micro-batch, and a micro-batch
that runs again after a restart replaces its own version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from eventflow.session import join_path


@dataclass
class WrittenFile(WriterCommitMessage):
    """The file that a task wrote, or None if it had no rows."""

    name: str | None


class CompleteTableWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema.json()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        filesystem, root = fs.FileSystem.from_uri(self.path)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if batch.num_rows:
                if writer is None:
                    filesystem.create_dir(f"{root}/files", recursive=True)
                    writer = pq.ParquetWriter(f"{root}/files/{name}", batch.schema, filesystem=filesystem)
                writer.write_batch(batch)
        if writer is None:
            return WrittenFile(None)
        writer.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None], batchId: int) -> None:
        filesystem, root = fs.FileSystem.from_uri(self.path)
        filesystem.create_dir(f"{root}/versions", recursive=True)
        version = {"schema": json.loads(self.schema), "files": [m.name for m in messages if m and m.name]}
        staged = f"{root}/versions/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staged) as out:
            out.write(json.dumps(version).encode())
        filesystem.move(staged, f"{root}/versions/{batchId}.json")

    def abort(self, messages: list[WrittenFile | None], batchId: int) -> None:
        """Delete what the failed micro-batch wrote; no version lists it."""
        filesystem, root = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.name:
                filesystem.delete_file(f"{root}/files/{message.name}")


class CompleteTable(DataSource):
    """The sink ``complete_table``; its option ``path`` names the table's folder."""

    @classmethod
    def name(cls) -> str:
        return "complete_table"

    def streamWriter(self, schema: StructType, overwrite: bool) -> CompleteTableWriter:
        if not overwrite:
            raise ValueError("complete_table takes complete output only")
        return CompleteTableWriter(self.options["path"], schema)


def read_complete(spark: SparkSession, path: str) -> DataFrame:
    """The current table of a complete-mode query: the result of its latest micro-batch."""
    filesystem, root = fs.FileSystem.from_uri(path)
    found = filesystem.get_file_info(fs.FileSelector(f"{root}/versions", allow_not_found=True))
    versions = [int(info.base_name.removesuffix(".json")) for info in found if info.base_name[0].isdigit()]
    if not versions:
        raise FileNotFoundError(f"no complete output at {path}")
    with filesystem.open_input_stream(f"{root}/versions/{max(versions)}.json") as source:
        version = json.loads(source.read().decode())
    schema = StructType.fromJson(version["schema"])
    if not version["files"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[join_path(path, "files", name) for name in version["files"]])
