import hashlib

import numpy as np
import pytest

from eventflow.llm.exact_dedup import build_directory, directory_size, drop_exact_duplicates, exact_duplicates

TEXTS = ["Same Text", None, "", "same text", "ÄB", "äb", "Äb", "other", "SAME TEXT", "long " * 40_000, "LONG " * 40_000]


def brute(texts):
    normal = [(t or "").encode().lower() for t in texts]
    return {i: (max(j for j, u in enumerate(normal) if u == t), normal.count(t), hashlib.sha256(t).hexdigest()) for i, t in enumerate(normal)}


@pytest.mark.parametrize("capacity", [1, 4096])
def test_groups_against_all_comparisons(spark, make_docs, capacity):
    texts = TEXTS + [f"copy {i % 7}" for i in range(300)]
    docs = make_docs(texts).repartition(5)
    rows = exact_duplicates(spark, docs, capacity=capacity).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == brute(texts)
    assert len(rows) == len(texts) and all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    kept = drop_exact_duplicates(spark, docs, capacity=capacity)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({keep for keep, _, _ in brute(texts).values()})


def test_repeated_rows_and_missing_ids(spark, make_docs):
    docs = make_docs(["a", "a", "a", "b", "b"], [1, 1, None, None, None])
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_duplicates(spark, docs).collect()) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert sorted((r.text, r.doc_id) for r in drop_exact_duplicates(spark, docs).collect()) == [("a", 1), ("b", None)]


def test_empty_table(spark, make_docs):
    assert exact_duplicates(spark, make_docs([])).count() == 0
    assert drop_exact_duplicates(spark, make_docs([])).count() == 0


def test_texts_of_equal_key_are_told_apart(spark, make_docs, monkeypatch):
    """With a key that is the same for all texts, only comparing bytes separates them."""
    from pyspark import cloudpickle

    from eventflow.llm import exact_dedup

    monkeypatch.setattr(exact_dedup, "_digest", lambda data: (1, hashlib.sha256(data).hexdigest()))
    cloudpickle.register_pickle_by_value(exact_dedup)
    try:
        rows = exact_duplicates(spark, make_docs(TEXTS).repartition(3)).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(exact_dedup)
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == brute(TEXTS)


def test_directory_stays_small_for_any_number_of_texts():
    for total in (0, 10, 10**6, 10**10, 10**13):
        bits, capacity = directory_size(total, 4096)
        assert bits <= 17 and capacity << bits >= total
    assert directory_size(10**6, 4096)[1] == 4096


def test_directory_splits_overfull_buckets():
    assert build_directory({}, 3, 10).tolist() == [0]
    assert build_directory({0: 5, 1: 5, 7: 5}, 3, 10).tolist() == [0, 1]
    directory = build_directory({0: 9, 1: 9, 2: 1, 7: 5}, 3, 10)
    assert directory.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert np.all(np.diff(directory) >= 0)
