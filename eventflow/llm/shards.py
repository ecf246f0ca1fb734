"""Token sequences written in training order.

Training reads sequences in a random order, but disks are fast only when read in sequence.
So the shuffle happens once, when writing: a keyed permutation gives
every sequence its slot in the training order, and slots are written one after
another in files of fixed-size records.  A file's folder names its first slot, so a
reader can start or resume anywhere by arithmetic.  Documents follow each other
without a gap; an index beside the files tells which ones each sequence holds.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import stored
from eventflow.llm.word_tokens import default_vocabulary, word_tokenizer
from eventflow.session import join_path

_ROUNDS = 4
_PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))


def _record(length: int) -> np.dtype:
    """The layout of a record: 16-bit token ids and the line feed that Spark's text writer puts behind them."""
    return np.dtype([("tokens", "<u2", (length,)), ("end", "u1")])


def training_slots(positions: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. total - 1, applied to ``positions``.

    A Feistel network permutes the smallest even-bit range that holds ``total``;
    a value that falls outside 0 .. total - 1 is permuted again until it is inside.
    """
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = positions.astype(np.uint64)
    outside = np.ones(len(slots), dtype=bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in range(_ROUNDS):
            mixed = (right + np.uint64((key * _ROUNDS + turn + 1) % (1 << 64))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        slots[outside] = left << half | right
        outside = slots >= np.uint64(total)
    return slots.astype(np.int64)


def shard_size(total: int) -> int:
    """Sequences per shard: 4,096, and up to 65,536 as the corpus grows."""
    return min(1 << 16, max(1 << 12, 1 << (total >> 12).bit_length()))


def _sequences(docs: DataFrame, id: str, text: str, length: int, end_id: int, vocabulary: str) -> DataFrame:
    """The documents of each partition, one after another, cut every ``length`` tokens."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, at = word_tokenizer(vocabulary).encode, TaskContext.get().partitionId(), 0
        parts, pieces, filled = [], [], 0  # of the sequence being filled
        done: list[tuple[bytes, list[dict], int]] = []

        def hand_over() -> pa.RecordBatch:
            nonlocal at, done
            tokens, held, sizes = zip(*done)
            batch = pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(done), part), pa.int64()), "at": pa.array(np.arange(at, at + len(done)), pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64()), "pieces": pa.array(held, _PIECES), "tokens": pa.array(tokens, pa.binary()),
            })
            at, done = at + len(done), []
            return batch

        for batch in batches:
            for identity, value in zip(batch[0].to_pylist(), batch[1]):
                ids, start = np.append(encode(value.as_py() or ""), end_id).astype("<u2"), 0
                while start < len(ids):
                    n = min(length - filled, len(ids) - start)
                    parts.append(ids[start : start + n].tobytes())
                    pieces.append({"doc_id": identity, "start": start, "length": n})
                    start, filled = start + n, filled + n
                    if filled == length:
                        done.append((b"".join(parts), pieces, filled))
                        parts, pieces, filled = [], [], 0
                    if len(done) == 1000:
                        yield hand_over()
        if filled:
            done.append((b"".join(parts).ljust(2 * length, b"\0"), pieces, filled))
        if done:
            yield hand_over()

    schema = "part long, at long, n_tokens long, pieces array<struct<doc_id:long,start:long,length:long>>, tokens binary"
    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(fill, schema)


def write_shards(
    docs: DataFrame,
    path: str,
    id: str = "doc_id",
    text: str = "text",
    *,
    length: int = 1024,
    per_shard: int | None = None,
    key: int = 0,
    end_id: int = 2,
    vocabulary: str | None = None,
) -> int:
    """Write the token sequences of ``docs`` to ``path`` in training order; return their number.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone.  Ids of
    documents are integers or null.  Sequences have ``length`` tokens, and only the last one of each input
    partition is padded, with zeros.  ``per_shard`` is the number of sequences in a
    file (default: ``shard_size``).  Texts are encoded once, into a table in the session's
    shared folder; the sequences are numbered by their place there.
    """
    vocabulary = vocabulary or default_vocabulary()
    if max(end_id + 1, word_tokenizer(vocabulary).tokenizer.get_vocab_size()) > 1 << 16:
        raise ValueError(f"{vocabulary} has token ids that do not fit in 16 bits")
    filled = stored(docs.sparkSession, _sequences(docs, id, text, length, end_id, vocabulary), "token_sequences")
    counts = {row["part"]: row["n"] for row in filled.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    firsts = np.cumsum([0, *(counts.get(part, 0) for part in range(max(counts, default=0)))])
    per_shard = per_shard or shard_size(total)

    @F.pandas_udf("long")
    def slot(part: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(training_slots(firsts[part.to_numpy()] + at.to_numpy(), total, key))

    placed = filled.withColumn("slot", slot("part", "at"))
    placed.select("slot", "n_tokens", "pieces").write.option("compression", "zstd").parquet(join_path(path, "index"))
    # A string column may hold any bytes; the text writer copies them as they are.
    records = placed.select((F.col("slot") - F.col("slot") % per_shard).alias("first_slot"), "slot", F.col("tokens").cast("string"))
    ordered = records.repartitionByRange(max(1, -(-total // per_shard)), "first_slot").sortWithinPartitions("first_slot", "slot")
    ordered.select("first_slot", "tokens").write.partitionBy("first_slot").text(join_path(path, "shards"))
    return total


def read_shards(spark: SparkSession, path: str, *, length: int = 1024) -> DataFrame:
    """The written sequences: ``slot``, the ``first_slot`` of their file, and ``tokens`` with any padding."""
    layout = _record(length)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content in zip(batch[0].to_pylist(), batch[1]):
                records = np.frombuffer(content.as_buffer(), dtype=layout)
                for at in range(0, len(records), 1024):
                    some = records[at : at + 1024]
                    n = len(some)
                    tokens = pa.ListArray.from_arrays(
                        pa.array(np.arange(n + 1) * length, pa.int32()), pa.array(some["tokens"].ravel().astype(np.int32))
                    )
                    slots = pa.array(np.arange(at, at + n) + first, pa.int64())
                    yield pa.RecordBatch.from_pydict({"slot": slots, "first_slot": pa.array(np.full(n, first), pa.int64()), "tokens": tokens})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(join_path(path, "shards"))
    firsts = F.regexp_extract("path", r"first_slot=(\d+)", 1).cast("long")
    return files.select(firsts, "content").mapInArrow(parse, "slot long, first_slot long, tokens array<int>")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """What each sequence holds: ``slot``, ``n_tokens`` without padding, and ``pieces`` (doc_id, start, length) in order."""
    return spark.read.parquet(join_path(path, "index"))
