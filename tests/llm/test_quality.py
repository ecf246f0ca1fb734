import time
from collections import Counter

from pyspark.sql import functions as F

from eventflow.llm.quality import Rules, assess, good_line, quality, repeated_words


def brute_repeats(words):
    spans = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if spans[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(covered)


def test_repeated_words_against_a_plain_count(prose):
    passage = prose(12, 3)
    for text in ["", "a b", "x " * 9, "x " * 8, prose(300, 1), f"{passage} {prose(50, 2)} {passage} {passage}"]:
        words = text.encode().split()
        assert repeated_words(words) == brute_repeats(words)


def test_figures_and_verdicts(make_docs, prose):
    good = "\n".join(prose(30, i) for i in range(5))
    menu = " | ".join(prose(1, i)[:-1] for i in range(60))
    texts = [None, "", good, menu, good + "\nAll rights reserved.", "same same\nsame same\n\n \n#*$%&|<>", "word one two\x0bthree", "spam " * 400 + "."]
    rows = make_docs(texts).orderBy("doc_id").select(quality("text", with_text=True).alias("q")).collect()
    got = [r.q for r in rows]
    assert [q.kept for q in got] == [False, False, True, False, True, False, False, False]
    assert [q.base_failed for q in got] == [True, True, False, False, False, True, True, True]
    assert got[4].cleaned == good and got[2].cleaned == good
    assert (got[5].n_dup_lines, got[5].n_symbols) == (1, 8)
    assert (got[6].n_words, got[6].word_chars) == (3, len(texts[6]) - 2)


def test_long_text_is_read_whole(prose):
    text = "\n".join(prose(20, i) for i in range(3000))
    assert assess(text)[0] == 60_000


def test_every_text_of_a_large_partition_keeps_its_own_figures(spark):
    words = F.when(F.col("id") % 7 > 0, F.repeat(F.lit("word "), (F.col("id") % 7).cast("int")))
    docs = spark.range(0, 12_345, 1, 1).select("id", words.alias("text"))
    found = docs.select("id", quality("text", with_text=True)["n_words"].alias("n"))
    assert found.count() == 12_345
    assert found.where("n <> id % 7").count() == 0


def test_sentence_marks_of_other_scripts_end_a_line():
    for line in ("यह एक वाक्य है।", "یہ ایک جملہ ہے۔", "هل هذه جملة؟", "「これは文です。」", "यह एक वाक्य है।» "):
        assert good_line(line, Rules())
    assert not good_line("यह एक वाक्य है", Rules())


def test_menus_fail_even_with_end_punctuation():
    for line in ("Home / Shop / Cart (3)", "Home » News » Archive:", "home | about us | contact.", "Start · Produkte · Über uns · Hilfe!"):
        assert not good_line(line, Rules())
    for line in ("Choose red / green / blue.", "« Oui » « Non » « Bien ».", "It runs at 3 km/h and/or 4 km/h.", "He said / she said."):
        assert good_line(line, Rules())


def test_long_white_space_takes_no_time():
    start = time.perf_counter()
    spaces = " " * 1_000_000
    assert good_line("Home" + spaces + "and away." + spaces, Rules())
    assert not good_line(f"Home{spaces}|{spaces}News |{spaces}Cart.", Rules())
    assert time.perf_counter() - start < 1
