"""How two tokenizers cut the same texts: aligned token groups, and how usual each link is.

Tokens of vocabulary A (byte-level BPE) and vocabulary B (pieces with byte
fallback) are linked where their bytes overlap, and places where both end a token cut a
text into groups.  A link is usual or odd depending on how many documents hold its
pair of ids, which takes an index of the whole corpus.

The index is inverted.  Documents are numbered within blocks, and each pair of ids has, per
block, a bitmap of the documents that link it, stored without its empty bytes.  Further
bitmaps, the multiplicity planes, hold the binary digits of how many more links there
are than one per document.  Blocks hold different documents, so the bitmaps of a pair
combine by adding their bit counts.  Once all pairs are counted, the bitmaps lead back from
each pair to its documents and hand them their scores, without encoding any text again.
"""

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.byte_pairs import SPLIT_PATTERN, codec, load_ranks
from eventflow.llm.common import stored, text_function

_BLOCK = 1 << 12  # documents whose bitmaps are built together
_MOST_LINKS = 1 << 21  # links held before a block is closed early
_ID_BITS = 20  # a link is a 64-bit integer: A's id above these bits, B's id within them
_LONG = 500_000  # characters
_INDEX = (
    "block long, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a int, b int, plane int, at binary, bits binary"
)
_KINDS = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_INDEX_FIELDS = [pa.field(name, _KINDS[kind]) for name, kind in map(str.split, _INDEX.split(","))]


class Aligner:
    """Aligns the tokens of a table of byte-pair ranks (A) and of a model of text pieces (B)."""

    def __init__(self, ranks: str, pieces: str):
        self.ranks = ranks
        known = load_ranks(ranks)
        self.encoding = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.ids = max(*known.values(), len(names)) + 1
        if self.ids > 1 << _ID_BITS:
            raise ValueError(f"vocabularies of more than {1 << _ID_BITS} ids are not supported")
        self.size_a, self.size_b = np.zeros(self.ids, np.int64), np.array(list(map(len, self.b)))
        self.size_a[list(known.values())] = list(map(len, known))
        # Each id as it is written within a group, at the end of A's part and at the end of B's.
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def align(self, text: str) -> tuple[str, int, int, np.ndarray]:
        """Groups, tokens of A and B, and links of a text with a space before it (B's tokenizer adds its own)."""
        ids = self.pieces.encode(text)
        if not text or b"".join(map(self.b.__getitem__, ids)) != b" " + text.encode():
            return "", 0, 0, np.empty(0, np.int64)
        # The library's splitter runs out of stack in white space of a million characters or so.
        encode = self.encoding.encode_ordinary if len(text) < _LONG else codec(self.ranks).encode
        a, b = np.array(encode(" " + text)), np.array(ids)
        end_a, end_b = self.size_a[a].cumsum(), self.size_b[b].cumsum()
        # Between two neighbouring ends lie the shared bytes of one token of each.
        ends = np.union1d(end_a, end_b)
        links = a[np.searchsorted(end_a, ends)] << _ID_BITS | b[np.searchsorted(end_b, ends)]
        last_a = end_b[np.searchsorted(end_b, end_a)] == end_a
        last_b = end_a[np.searchsorted(end_a, end_b)] == end_b
        group = np.concatenate((2 * (last_a.cumsum() - last_a), 2 * (last_b.cumsum() - last_b) + 1))
        written = np.concatenate((a + self.ids * last_a, b + 2 * self.ids * last_b))[np.argsort(group, kind="stable")]
        return "".join(map(self.names.__getitem__, written.tolist()))[:-1], len(a), len(b), links


@lru_cache(maxsize=1)
def aligner(ranks: str, pieces: str) -> Aligner:
    """The aligner of two vocabulary files, loaded once per process."""
    return Aligner(ranks, pieces)


def default_vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def token_groups(text: str | Column, vocabularies: tuple[str, str] | None = None) -> Column:
    """The aligned groups of each text, as ``a1,a2|b1;a3|b2``: ids of A, then of B, group by group.

    '' for a null or empty text and for one that a tokenizer does not give back unchanged.
    """
    paths = vocabularies or default_vocabularies()
    return text_function("groups string", lambda: lambda text: aligner(*paths).align(text)[:1])(text)["groups"]


def link_bitmaps(links: list[np.ndarray]) -> dict[str, pa.Array]:
    """The bitmaps of each pair of ids over a block of documents, given the links of each document.

    Plane 0 marks the documents that link a pair.  Plane k marks those where
    the number of further links has its k-th binary digit set.  ``at`` lists which bytes of the bitmap
    ``bits`` holds, as 16-bit integers; all others are zero.
    """
    documents = np.repeat(np.arange(len(links)), [len(own) for own in links])
    held = np.sort(np.concatenate(links) * _BLOCK + documents)
    first = np.flatnonzero(np.diff(held, prepend=-1))
    found, counts = held[first], np.diff(first, append=len(held))
    planes = []
    for plane in range(1 + int(counts.max() - 1).bit_length()):
        marked = found if plane == 0 else found[(counts - 1 >> plane - 1 & 1).astype(bool)]
        byte = marked >> 3
        first = np.flatnonzero(np.diff(byte, prepend=-1))
        bits = np.bitwise_or.reduceat((1 << (marked & 7)).astype(np.uint8), first) if len(marked) else np.empty(0, np.uint8)
        pair = byte[first] // (_BLOCK >> 3)
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        sizes = np.diff(starts, append=len(pair))
        planes.append((pair[starts], np.full(len(starts), plane), sizes, (byte[first] % (_BLOCK >> 3)).astype("<u2"), bits))
    pair, number, sizes, at, bits = map(np.concatenate, zip(*planes))
    ends = np.concatenate(([0], np.cumsum(sizes)))

    def binary(values: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32).tobytes())
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values.tobytes())])

    return {
        "a": pa.array((pair >> _ID_BITS).astype(np.int32)), "b": pa.array((pair & (1 << _ID_BITS) - 1).astype(np.int32)),
        "plane": pa.array(number.astype(np.int32)), "at": binary(at), "bits": binary(bits),
    }


def alignment_index(docs: DataFrame, id: str = "doc_id", text: str = "text", *, vocabularies: tuple[str, str] | None = None) -> DataFrame:
    """The index of all documents, written to the session's shared folder.

    It has a row per document (``place`` in its ``block``, token figures and a digest of its groups) and
    a row per pair of ids, block and bitmap plane; the columns of the other kind are null.
    """
    paths = vocabularies or default_vocabularies()
    kind = docs.schema[id].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        align = aligner(*paths).align
        rows: list[tuple] = []
        links: list[np.ndarray] = []

        def close() -> Iterator[pa.RecordBatch]:
            """The rows of the documents gathered so far, then their bitmaps."""
            identities, *figures = zip(*rows)
            known = dict(zip(figure_names, (pa.array(values) for values in figures)))
            kinds = [known] + ([link_bitmaps(links)] if any(map(len, links)) else [])
            for columns, found in zip(({"id": pa.array(identities, id_type)}, {}), kinds):
                columns |= found
                n = len(next(iter(found.values())))
                columns["block"] = pa.array(np.full(n, block))
                yield pa.RecordBatch.from_arrays(
                    [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in fields], schema=pa.schema(fields)
                )

        held = 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            fields = [pa.field("id", id_type), *_INDEX_FIELDS]
            for identity, value in zip(batch[0].to_pylist(), batch[1]):
                groups, a, b, own = align(value.as_py() or "")
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((identity, len(rows), a, b, groups.count(";") + 1 if groups else 0, len(own), digest))
                links.append(own)
                held += len(own)
                if len(rows) == _BLOCK or held >= _MOST_LINKS:
                    yield from close()
                    block, held = block + 1, 0
                    rows.clear()
                    links.clear()
        if rows:
            yield from close()

    figure_names = ["place", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    return stored(docs.sparkSession, rows.mapInArrow(build, f"id {kind}, {_INDEX}"), "alignment_index")


def pair_counts(index: DataFrame) -> DataFrame:
    """``documents`` and ``links`` of each pair of ids ``a`` and ``b``, and whether ``a`` has no partner in more documents."""
    weight = F.pow(F.lit(2), F.greatest(F.col("plane") - 1, F.lit(0))).cast("long")
    marked = F.bitmap_count("bits")
    counts = index.where("a is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, marked)).alias("documents"), F.sum(weight * marked).alias("links")
    )
    # A window holds the partners of one id, of which there are no more than the other vocabulary has ids.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def alignment_scores(index: DataFrame) -> DataFrame:
    """Each document's figures and how usual its links are.

    ``count_sum`` adds, over all links, the number of documents that hold the link's
    pair; ``n_best`` counts the links to the partner that A's id has in most documents.
    """
    scored = index.where("a is not null").join(pair_counts(index), ["a", "b"])

    def hand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the scores of each block's documents; rows come block by block."""
        current, sums, best = None, np.zeros(_BLOCK, np.int64), np.zeros(_BLOCK, np.int64)

        def finished() -> pa.RecordBatch:
            places = np.flatnonzero(sums)
            rows = pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), current)), pa.array(places.astype(np.int32)), pa.array(best[places]), pa.array(sums[places])],
                names=["block", "place", "n_best", "count_sum"],
            )
            sums[:], best[:] = 0, 0
            return rows

        for batch in batches:
            blocks = batch["block"].to_numpy()
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(blocks)]):
                if current is not None and blocks[start] != current:
                    yield finished()
                current = blocks[start]
                part = batch.slice(start, end - start)
                bits = [value.as_buffer() for value in part["bits"]]
                sizes = [b.size for b in bits]
                at = np.frombuffer(b"".join(value.as_buffer() for value in part["at"]), "<u2")
                held, bit = np.nonzero(np.unpackbits(np.frombuffer(b"".join(bits), np.uint8), bitorder="little").reshape(-1, 8))
                weight = 1 << np.maximum(part["plane"].to_numpy().astype(np.int64) - 1, 0)
                row, place = np.repeat(np.arange(len(sizes)), sizes)[held], at[held] * 8 + bit
                np.add.at(sums, place, (weight * part["documents"].to_numpy())[row])
                np.add.at(best, place, (weight * part["best"].to_numpy(zero_copy_only=False))[row])
        if current is not None:
            yield finished()

    by_block = scored.select("block", "plane", "at", "bits", "documents", "best").repartition("block").sortWithinPartitions("block")
    scores = by_block.mapInArrow(hand_out, "block long, place int, n_best long, count_sum long")
    found = index.where("place is not null").join(scores, ["block", "place"], "left").fillna(0, ["n_best", "count_sum"])
    return found.select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_tokens(docs: DataFrame, id: str = "doc_id", text: str = "text", *, vocabularies: tuple[str, str] | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in each document, and how usual that is in the corpus.

    Returns ``id``, tokens of A and B, groups, links, ``n_best``, ``count_sum`` and a digest of the groups
    (see ``token_groups`` for the groups themselves).  A text that is null, empty or changed by a
    tokenizer has no tokens: all figures are 0 and the digest is ''.  Rows that repeat an id are documents of their own.
    """
    return alignment_scores(alignment_index(docs, id, text, vocabularies=vocabularies)).withColumnRenamed("id", id)
