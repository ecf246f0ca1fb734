import random

from eventflow.llm import language, toxicity
from eventflow.llm.samples import labelled_sample

# Invented syllables stand for two languages, and invented insults for toxic text.
SYLLABLES = {"xa": ["ko", "ri", "mata", "sun", "ele", "po"], "yb": ["schtr", "ung", "weg", "über", "kn", "ach"]}
INSULTS = ["grumblewit", "snotfarkle", "dunderklotz"]


def sentences(lang, n, rng, insults=0):
    words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    for _ in range(insults):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words) + "."


def test_language_on_held_out_texts(make_docs):
    rng = random.Random(1)
    model = language.train([(sentences(lang, 40, rng), lang) for lang in SYLLABLES for _ in range(60)], rows=1 << 12)
    truth = [rng.choice(["xa", "yb"]) for _ in range(60)]
    docs = make_docs([*(sentences(lang, 12, rng) for lang in truth), None, "", "123 !?", "ko " * 50_000])
    got = [r.f for r in docs.orderBy("doc_id").select(language.language("text", model).alias("f")).collect()]
    assert [f.lang for f in got[:60]] == truth
    assert all(0 <= f.score <= 1 for f in got)
    assert [(f.lang, f.accepted) for f in got[60:63]] == [("und", False)] * 3 and got[63].lang == "xa"


def test_language_without_examples():
    assert language.train([]).predict("some text") == ("und", 0.0, False)


def test_toxicity_on_held_out_texts(make_docs):
    rng = random.Random(2)
    examples = [(sentences(rng.choice(["xa", "yb"]), 80, rng, insults=4 * toxic), str(toxic)) for toxic in (0, 1) for _ in range(150)]
    model = toxicity.train(examples)
    truth = [i % 2 for i in range(100)]
    docs = make_docs([*(sentences("xa", 60, rng, insults=3 * t) for t in truth), None, "", "ko ri " * 30_000])
    scores = [r.s for r in docs.orderBy("doc_id").select(toxicity.toxicity("text", model).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert sum((s >= 0.7) == t for s, t in zip(scores, truth)) >= 95
    assert scores[100] == scores[101] < 0.5 and scores[102] < 0.5


def test_toxic_phrases_of_ordinary_words(make_docs):
    """Invented phrases whose single words are as common in other texts."""
    rng = random.Random(3)
    words = sorted({"".join(rng.choice(SYLLABLES["xa"] + SYLLABLES["yb"]) for _ in range(rng.randint(1, 3))) for _ in range(400)})
    phrases = [" ".join(rng.sample(words, 4)) for _ in range(6)]

    def text(toxic):
        found = rng.choices(words, k=80)
        for _ in range(3 * toxic):
            found.insert(rng.randrange(80), rng.choice(phrases))
        return " ".join(found)

    model = toxicity.train([(text(i % 2), str(i % 2)) for i in range(400)])
    docs = make_docs([text(i % 2) for i in range(200)])
    scores = [r.s for r in docs.orderBy("doc_id").select(toxicity.toxicity("text", model).alias("s")).collect()]
    assert sum(s >= 0.7 for s in scores[1::2]) >= 50
    assert sum(s >= 0.7 for s in scores[::2]) <= 15


def test_toxicity_without_examples():
    assert toxicity.train([]).curve[0] < 0


def test_sample_is_bounded_and_skips_missing_values(make_docs, spark):
    docs = make_docs([f"text {i}" for i in range(500)] + [None, "x" * 30_000])
    labels = spark.createDataFrame([(i, None if i % 10 == 0 else i % 2) for i in range(502)], "id long, toxic int")
    sample = labelled_sample(docs.select("doc_id", "text"), labels, per_label=50)
    assert 50 <= len(sample) <= 200 and {label for _, label in sample} == {"0", "1"}
    assert all(int(text.split()[1]) % 10 for text, _ in sample)
    assert labelled_sample(docs.select("doc_id", "text"), labels.limit(0), per_label=50) == []


def test_sample_holds_rows_of_a_label_with_over_a_million_times_as_many(spark):
    rows = spark.range(6_000_000)
    sample = labelled_sample(rows.selectExpr("id", "concat('text ', id)"), rows.selectExpr("id", "'en'"), per_label=5)
    assert 1 <= len(sample) <= 10


def test_number_signs_are_no_letters():
    model = language.train([("ko ri mata", "xa"), ("schtr ung weg", "yb")] * 5, rows=1 << 8)
    assert [model.predict(text)[0] for text in ("½ ²", "①②", "٣", "_")] == ["und"] * 4
    assert model.predict("½ é")[0] != "und"
