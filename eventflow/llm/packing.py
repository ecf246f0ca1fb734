"""Cost-balanced packing of documents into training sequences.

A sequence's training cost grows with its tokens and, because of attention,
with the square of each document's length.  Documents are placed in descending
order of length, each in the cheapest sequence that still has room, and cut
where no sequence can take them whole.  So sequences are full and cost about the same.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.word_tokens import default_vocabulary, word_tokenizer

_COLUMNS = "{id} {type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def place(lengths: list[int], rooms: list[int], linear: float) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int]]]:
    """Pieces (document, start, length, sequence, offset) of documents placed in sequences of given room.

    Also returns (document, start) of what found no room.  A piece of n tokens
    costs ``linear * n + n * n``.
    """
    free, cost = np.array(rooms, dtype=np.int64), np.zeros(len(rooms))
    pieces, left = [], []
    for document in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, rest = 0, lengths[document]
        while rest:
            open = free >= rest
            if not open.any():
                open = free > 0
                if not open.any():
                    left.append((document, start))
                    break
            sequence = int(np.where(open, cost, np.inf).argmin())
            n = min(rest, int(free[sequence]))
            pieces.append((document, start, n, sequence, rooms[sequence] - int(free[sequence])))
            free[sequence] -= n
            cost[sequence] += linear * n + n * n
            start, rest = start + n, rest - n
    return pieces, left


def pack(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    *,
    length: int = 4096,
    end_id: int = 2,
    vocabulary: str | None = None,
    group_tokens: int = 1 << 20,
    linear: float = 8192.0,
    remembered: int = 200_000,
) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most ``length`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is
    that id alone.  Each row is a piece: its document and ``start`` there, ``length``,
    the CRC-32 of its ids as little-endian 32-bit integers, the document's tokens, and
    its sequence and ``offset`` there.  Every input partition is packed by itself in
    groups of ``group_tokens``, without a shuffle.  All sequences are full but a partition's
    last few, whose lengths are powers of two, so none needs padding.
    ``remembered`` is the number of different words whose ids a worker keeps.
    """
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(path, remembered).encode
        end = np.array([end_id], dtype="<u4")
        first = (TaskContext.get().partitionId()) << 33
        waiting: list[tuple] = []  # id, token ids from there on, start, tokens of the document

        def group(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, first
            lengths = [len(ids) for _, ids, _, _ in waiting]
            full, rest = divmod(sum(lengths), length)
            rooms = [length] * full + [1 << b for b in range(rest.bit_length()) if last and rest >> b & 1]
            pieces, left = place(lengths, rooms, linear)
            rows = []
            for document, start, n, sequence, offset in pieces:
                identity, ids, begun, total = waiting[document]
                rows.append((identity, begun + start, n, zlib.crc32(ids[start : start + n].tobytes()), total, first + sequence, offset))
            first += len(rooms)
            waiting = [(i, ids[start:].copy(), begun + start, total) for d, start in left for i, ids, begun, total in [waiting[d]]]
            if rows:
                identities, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(identities, kind), *(pa.array(n, pa.int64()) for n in numbers)], names=names)

        tokens, kind = 0, pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for identity, value in zip(batch[0].to_pylist(), batch[1]):
                ids = np.concatenate([encode(value.as_py() or ""), end])
                waiting.append((identity, ids, 0, len(ids)))
                tokens += len(ids)
                if tokens >= group_tokens:
                    yield from group(last=False)
                    tokens = sum(len(ids) for _, ids, _, _ in waiting)
        yield from group(last=True)

    schema = _COLUMNS.format(id=f"`{id}`", type=docs.schema[id].dataType.simpleString())
    names = [id, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return docs.select(F.col(id), F.col(text)).mapInArrow(run, schema)
