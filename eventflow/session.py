"""Session settings shared by all jobs, and the scratch folder for streaming state.

Streaming jobs keep checkpoints and output tables under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage (HDFS, S3, ...); it is read from the session and never replaced.  Only a
local-mode session without the setting gets a fresh temporary folder, which is
what tests and single-machine runs want.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    # Payload times carry no zone and are read as UTC; window bounds are UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Streamed sessions of a key are merged within each task before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


# State on local disk instead of the heap, unless the session names another store.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_HEAP = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ON_DISK_SETTINGS = {
    # A micro-batch saves its changes, not all files of the store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows would look up every key before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to ``spark`` and return it.

    Streaming state goes to RocksDB, so that it is not bounded by executor memory; a
    session started with a state store of its own keeps it.
    """
    if _STATE_STORE not in dict(spark.sparkContext.getConf().getAll()) and _ON_HEAP in spark.conf.get(_STATE_STORE, _ON_HEAP):
        spark.conf.set(_STATE_STORE, _ON_DISK)
        for key, value in _ON_DISK_SETTINGS.items():
            spark.conf.set(key, value)
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a new temporary folder is created and registered; on a cluster an
    unset value is an error, since a machine-local folder would lose state when
    an executor or the driver moves.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs need a shared folder for "
            "checkpoints and outputs"
        )
    root = tempfile.mkdtemp(prefix="eventflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``.

    Each run gets its own folder so that no run ever reuses or deletes another
    run's checkpoint or output.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    """Join path parts with '/', keeping URIs such as ``hdfs://`` intact."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def local_path(path: str) -> str | None:
    """The local file path behind ``path``, or None for a remote URI."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
