import random
from zlib import crc32

import numpy as np
import pytest

from eventflow.llm import preference, queries


def junk(text, rng):
    """The words of a text as symbol noise, a menu or shouting."""
    words = text.split()
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(w + rng.choice(["###", "$$$", "%%%"]) for w in words)
    return " | ".join(words) if kind == 1 else " ".join(w.upper() + "!!" for w in words)


@pytest.fixture(scope="module")
def examples(prose):
    rng = random.Random(1)
    good = ["\n".join(prose(rng.randint(5, 60)) for _ in range(rng.randint(1, 5))) for _ in range(400)]
    return [(t, "1") for t in good] + [(junk(prose(rng.randint(10, 100)), rng), "0") for _ in range(150)]


def test_held_out_accuracy(examples):
    model = preference.train(examples[::2])
    right = [(model.score(text) >= 0.5) == (label == "1") for text, label in examples[1::2]]
    assert np.mean(right) > 0.97


def test_threshold_is_the_quantile_of_the_poor_share(examples):
    """Labels drawn at random can't be learnt, yet as many texts fall below the threshold as are labelled poor."""
    rng = random.Random(2)
    mixed = [(text, rng.choice("0111")) for text, _ in examples]
    model = preference.train(mixed)
    below = sum(model.score(text) < 0.5 for text, _ in mixed)
    assert abs(below - sum(label == "0" for _, label in mixed)) <= 1


def test_table_gives_the_model_of_all_its_texts(spark, examples):
    rows = [(text, int(label)) for text, label in examples * 12] + [("A text without a label.", None)]
    table = spark.createDataFrame(rows, "text string, label int").repartition(3)
    known = table.select(preference.figures("text").alias("figures"), "label")
    model, expected = preference.train_on_table(known), preference.train(examples * 12)
    assert model.weights == pytest.approx(expected.weights, rel=1e-3, abs=1e-3)
    assert model.threshold == pytest.approx(expected.threshold, rel=1e-3, abs=1e-3)
    alone = preference.train_on_table(known.where("label = 1"))
    assert alone.score("Some words.") == preference.train_on_table(known.where("false")).score("Some words.") == 0.5


def test_long_texts_are_learnt_from(spark, make_docs, prose, workdir):
    """All poor texts are invented noise of over 20,000 characters."""
    poor = " ".join(["river### $$$stone"] * 1500)
    texts = [poor if i % 3 == 0 else prose(60) for i in range(60)]
    make_docs(texts).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    found = queries.quality_scores(spark, workdir).collect()
    assert all(row["predicted"] == int(row["doc_id"] % 3 > 0) for row in found)


def test_one_kind_of_label_and_no_labels():
    for known in ([], [("One text.", "1"), ("Another text.", "1")]):
        model = preference.train(known)
        assert model.score("Some words.") == 0.5 and model.score(" \n") == 0.0


def test_odd_texts(spark, make_docs, examples):
    model = preference.train(examples)
    docs = make_docs([None, "", " \n\t", "x", "…", "世界 " * 20_000, "a" * 300_000, "½ ²"])
    scores = [row[0] for row in docs.orderBy("doc_id").select(preference.preference("text", model)).collect()]
    assert scores[:3] == [0.0, 0.0, 0.0] and all(0 <= s <= 1 for s in scores)
    assert docs.where("false").select(preference.preference("text", model)).count() == 0


def test_quality_scores_of_a_table(spark, make_docs, examples, workdir):
    make_docs([text for text, _ in examples] + [None, ""]).write.parquet(f"{workdir}/documents.parquet")
    rows = [(i, int(label)) for i, (_, label) in enumerate(examples)] + [(len(examples), 0), (10**6, 1)]
    spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    found = {row["doc_id"]: row for row in queries.quality_scores(spark, workdir).collect()}
    assert len(found) == len(examples) + 2
    for i, row in found.items():
        assert row["held_out"] == (crc32(str(i).encode()) % 3 == 1) and row["predicted"] == int(row["score"] >= 0.5)
    held = [i for i, row in found.items() if row["held_out"] and i < len(examples)]
    assert np.mean([found[i]["predicted"] == int(examples[i][1]) for i in held]) > 0.95
