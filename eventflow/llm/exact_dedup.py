"""Exact de-duplication through an extendible-hash index.

A text's key is the start of its digest.  The leading bits of the key select a
slot of the directory, and each slot names a bucket; an overfull bucket is split
in two, doubling the directory when the bucket already uses all its bits.  A
bucket is thus a range of keys small enough for one task.  The task that owns it
reads its entries in key order, chains texts of equal key and compares their
bytes.  The resulting index is kept in the shared folder.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from eventflow.llm.common import stored, text_function

_KEY_BITS = 64
_MOST_BUCKETS = 1 << 14  # the directory is built on the driver


def _normal(text: str | None) -> bytes:
    """The bytes that decide equality: UTF-8 with A-Z as lower case."""
    return (text or "").encode().lower()


def _digest(data: bytes) -> tuple[int, str]:
    """The key, a signed 64-bit integer, and the full digest in hexadecimal."""
    digest = hashlib.sha256(data)
    return int.from_bytes(digest.digest()[:8], "big", signed=True), digest.hexdigest()


def text_key(text: str | Column) -> Column:
    """``key`` and ``sha256`` of each text; a null text counts as empty."""
    return text_function("key long, sha256 string", lambda: lambda text: _digest(_normal(text)))(text)


def build_directory(counts: dict[int, int], bits: int, capacity: int) -> np.ndarray:
    """The bucket of each slot, given how many keys start with each ``bits``-bit prefix.

    Buckets are numbered in key order.  One that is still overfull at ``bits``
    bits stays as it is.
    """
    filled = np.zeros(1 << bits, dtype=np.int64)
    for prefix, n in counts.items():
        filled[prefix] = n
    depth, slots = 0, [(0, 0)]  # each slot names its bucket by depth and prefix
    waiting = [(0, 0)]
    while waiting:
        own, prefix = waiting.pop()
        span = bits - own
        if own == bits or filled[prefix << span : (prefix + 1) << span].sum() <= capacity:
            continue
        if own == depth:
            slots = [bucket for bucket in slots for _ in range(2)]
            depth += 1
        halves = [(own + 1, 2 * prefix), (own + 1, 2 * prefix + 1)]
        width = 1 << depth - own - 1
        at = prefix << depth - own
        slots[at : at + 2 * width] = [halves[0]] * width + [halves[1]] * width
        waiting += halves
    numbers = {bucket: i for i, bucket in enumerate(dict.fromkeys(slots))}
    return np.array([numbers[bucket] for bucket in slots], dtype=np.int32)


def directory_size(total: int, capacity: int) -> tuple[int, int]:
    """The key bits that a directory for ``total`` keys looks at, and the capacity of its buckets.

    Buckets grow once there would be too many of them, so the bits stay few at any number of keys.
    """
    capacity = max(capacity, -(-total // _MOST_BUCKETS))
    return max(1, (total // capacity).bit_length() + 2), capacity


def _directory(keys: DataFrame, total: int, capacity: int) -> np.ndarray:
    """A directory for a table of keys.  Its size is bounded, whatever the number of rows."""
    bits, capacity = directory_size(total, capacity)
    prefix = F.shiftrightunsigned("key", _KEY_BITS - bits).alias("prefix")
    counts = keys.distinct().groupBy(prefix).count().collect()
    return build_directory({row["prefix"]: row["count"] for row in counts}, bits, capacity)


def _best(ids: list, rows: Iterable[int]) -> int:
    """The row of the largest id, the first of equals; null ids come last."""
    return max(rows, key=lambda i: (ids[i] is not None, ids[i] if ids[i] is not None else 0, -i))


def _distinct(docs: DataFrame, id: str, text: str, directory: np.ndarray, kept: list[str]) -> DataFrame:
    """One row per distinct text: columns ``kept`` of its row of largest id, then key, sha256 and size."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    fields = [StructField(names[f.name], f.dataType) for f in docs.schema.fields]
    extra = [StructField("key", LongType()), StructField("sha256", StringType()), StructField("size", LongType())]
    shift = np.uint64(_KEY_BITS - (len(directory).bit_length() - 1))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies within a batch become one entry before anything is shuffled."""
        for batch in batches:
            groups: dict[bytes, list[int]] = {}
            for i, value in enumerate(batch[names[text]].to_pylist()):
                groups.setdefault(_normal(value), []).append(i)
            ids = batch[names[id]].to_pylist()
            keys, digests = zip(*map(_digest, groups)) if groups else ((), ())
            slots = np.array(keys, dtype=np.int64).astype(np.uint64)
            slots = slots >> shift if len(directory) > 1 else slots * np.uint64(0)
            entries = batch.take(pa.array([_best(ids, rows) for rows in groups.values()], pa.int64()))
            columns = [pa.array(keys, pa.int64()), pa.array(digests, pa.string()), pa.array(map(len, groups.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*entries.columns, *columns, pa.array(directory[slots.astype(np.int64)], pa.int32())],
                names=[*entries.schema.names, "key", "sha256", "size", "bucket"],
            )

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries arrive in key order; ``chain`` holds the distinct texts of the current key."""
        chain: list[list] = []
        current = None
        columns = [*(names[c] for c in kept), "key", "sha256"]

        def emit(done: list[list]) -> Iterator[pa.RecordBatch]:
            for _, links in groupby(done, key=lambda link: link[3][0]):
                links = list(links)
                batch = links[0][3][1]
                rows = batch.select(columns).take(pa.array([link[3][2] for link in links], pa.int64()))
                sizes = pa.array([link[2] for link in links], pa.int64())
                yield pa.RecordBatch.from_arrays([*rows.columns, sizes], names=[*columns, "size"])

        for number, batch in enumerate(batches):
            done: list[list] = []
            values = (batch[c].to_pylist() for c in ("key", names[text], "size", names[id]))
            for i, (key, value, size, identity) in enumerate(zip(*values)):
                if key != current:
                    done += chain
                    chain, current = [], key
                data = _normal(value)
                rank = (identity is not None, identity if identity is not None else 0)
                for link in chain:
                    if link[0] == data:
                        link[2] += size
                        if rank > link[1]:
                            link[1], link[3] = rank, (number, batch, i)
                        break
                else:
                    chain.append([data, rank, size, (number, batch, i)])
            yield from emit(done)
        yield from emit(chain)

    entries = docs.toDF(*names.values()).mapInArrow(collapse, StructType([*fields, *extra, StructField("bucket", IntegerType())]))
    owned = entries.repartition("bucket").sortWithinPartitions("bucket", "key")
    return owned.mapInArrow(own, StructType([f for c, f in zip(docs.columns, fields) if c in kept] + extra))


def exact_duplicates(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", *, capacity: int = 4096) -> DataFrame:
    """For every row, the row that stays of its group of equal texts.

    Texts are equal when they are the same after lower-casing A-Z; null counts
    as empty.  Returns ``id``, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept`` and ``text_sha256``.  Rows that repeat an id and text are
    one document: all are kept or none.  ``capacity`` is the number of distinct keys
    a bucket may hold before it is split; it grows with very large tables.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = stored(spark, docs.select("id", text_key("text").alias("k")).select("id", "k.*"), "text_keys")
    directory = _directory(rows.select("key"), rows.count(), capacity)
    index = stored(spark, _distinct(docs, "id", "text", directory, ["id"]).withColumnRenamed("c0", "keep_id"), "text_index")
    return rows.join(index, ["key", "sha256"]).select(
        F.col("id").alias(id), "keep_id", F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"),
    )


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", *, capacity: int = 4096) -> DataFrame:
    """``docs`` with one row, that of the largest id, of each group of equal texts."""
    keys = stored(spark, docs.select(text_key(text)["key"].alias("key")), "text_keys")
    directory = _directory(keys, keys.count(), capacity)
    return _distinct(docs, id, text, directory, docs.columns).drop("key", "sha256", "size").toDF(*docs.columns)
