import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm.packing import pack, place
from eventflow.llm.shards import read_index, read_shards, shard_size, training_slots, write_shards
from eventflow.llm.word_tokens import default_vocabulary, word_tokenizer


def token_ids(text):
    return np.append(word_tokenizer(default_vocabulary()).encode(text or ""), 2).astype("<u4")


def test_pieces_cover_every_token_once_and_fill_sequences(make_docs, prose):
    texts = [None, "", *(prose(n, n) for n in (3, 50, 400, 5000)), *(prose(30 + i, i) for i in range(200))]
    docs = make_docs(texts).repartition(3)
    rows = pack(docs, length=512, group_tokens=4096).collect()
    sequences, pieces = {}, {}
    for r in rows:
        ids = token_ids(texts[r.doc_id])
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(pieces) == list(range(len(texts)))
    for i, found in [*pieces.items(), *((None, s) for s in sequences.values())]:
        end = 0
        for start, n in sorted(found):
            assert start == end and n > 0
            end += n
        assert end == len(token_ids(texts[i])) if i is not None else end <= 512 and end & end - 1 == 0


def test_costs_are_balanced():
    lengths = [100, 90, 80, 70, 60, 50, 40, 10]
    pieces, left = place(lengths, [250, 250], 1.0)
    assert not left and sum(n for *_, n, _, _ in pieces) == 500
    costs = [sum(n + n * n for _, _, n, s, _ in pieces if s == k) for k in (0, 1)]
    assert max(costs) < 1.2 * min(costs)


def test_repeated_rows_missing_ids_and_empty_tables(make_docs):
    rows = pack(make_docs(["a b", "a b", "c"], [1, 1, None])).collect()
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in rows if not r.start) == [(0, 2), (1, 3), (1, 3)]
    assert pack(make_docs([])).count() == 0


def test_slots_are_a_keyed_permutation():
    for total in (1, 2, 5, 1000, 4097):
        slots = training_slots(np.arange(total), total, key=3)
        assert sorted(slots) == list(range(total))
    assert (training_slots(np.arange(1000), 1000, 3) != training_slots(np.arange(1000), 1000, 4)).any()


def test_shards_round_trip(spark, make_docs, prose, workdir):
    texts = [None, "", *(prose(n, n) for n in (5, 300, 2000))] + [prose(20, i) for i in range(40)]
    ids = [*range(len(texts) - 2), None, 3]  # a missing id and a repeated one
    stored = os.path.join(workdir, "docs")
    make_docs(texts, ids).repartition(4).write.parquet(stored)
    path = os.path.join(workdir, "shards")
    total = write_shards(spark.read.parquet(stored), path, length=64, per_shard=16, key=9)
    rows = {r.slot: r for r in read_shards(spark, path, length=64).collect()}
    index = {r.slot: r for r in read_index(spark, path).collect()}
    assert sorted(rows) == sorted(index) == list(range(total))
    found = []
    for slot, held in index.items():
        assert sum(p.length for p in held.pieces) == held.n_tokens and rows[slot].first_slot == slot - slot % 16
        at = 0
        for piece in held.pieces:
            found.append((piece.doc_id, piece.start, rows[slot].tokens[at : at + piece.length]))
            at += piece.length
        assert not any(rows[slot].tokens[at:])
    tokens = {(i, s, tuple(t)) for i, s, t in found}
    for i, text in zip(ids, texts):
        whole, start = token_ids(text).tolist(), 0
        while start < len(whole):
            n = next(len(t) for d, s, t in tokens if d == i and s == start and list(t) == whole[start : start + len(t)])
            start += n
    assert sum(len(t) for _, _, t in found) == sum(len(token_ids(t)) for t in texts)
    # Documents share sequences, so only each partition's last one is padded.
    assert sum(r.n_tokens < 64 for r in index.values()) <= spark.read.parquet(stored).rdd.getNumPartitions()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path}/shards").select(F.length("content").alias("n"))
    stride = 2 * 64 + 1
    assert sorted(f.n for f in files.collect())[1:] == [16 * stride] * (total // 16 - (total % 16 == 0))


def test_shards_of_an_empty_table(spark, make_docs, workdir):
    stored = os.path.join(workdir, "none")
    make_docs([]).write.parquet(stored)
    path = os.path.join(workdir, "no_shards")
    assert write_shards(spark.read.parquet(stored), path) == 0
    assert read_shards(spark, path).count() == read_index(spark, path).count() == 0


def test_shards_grow_with_the_corpus_and_refuse_wide_ids(make_docs, workdir):
    assert shard_size(10) == 4096 and shard_size(10**10) == 65536
    with pytest.raises(ValueError, match="16 bits"):
        write_shards(make_docs(["a"]), workdir, end_id=1 << 16)
