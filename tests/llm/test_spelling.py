import random
from collections import Counter

from eventflow.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compared_in_full(counts):
    """Every word against every other, by the definition."""
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def variants(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {tuple(row) for row in spelling.spelling_variants(spark, words).collect()}


def test_variants_of_similar_words(spark):
    """Words of few syllables, so that many share their grams and many are one edit apart."""
    rng = random.Random(5)
    syllables = ["an", "ti", "on", "re", "sch", "é", "ing", "a", "ÿ", "th"]
    words = {"".join(rng.choice(syllables) for _ in range(rng.randint(3, 6))) for _ in range(900)}
    for word in list(words)[:300]:
        at = rng.randrange(len(word))
        words.add(word[:at] + rng.choice(["", "x", word[at] + "n"]) + word[at + 1 :])
    counts = {w: rng.choice([3, 3, 4, 6, 12, 24, 48, 400]) for w in words if len(w) >= 5}
    assert variants(spark, counts) == compared_in_full(counts)


def test_words_without_near_ones_long_words_and_ties(spark):
    counts = {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaab": 6, "alone": 9, "z" * 3000: 3, "z" * 2999 + "y": 7, "ab" * 40: 3, "ab" * 40 + "a": 3}
    found = variants(spark, counts)
    assert found == compared_in_full(counts)
    assert ("aaaaa", "aaaaaa", "aaaaaaa", 3, 2, 6) in found


def test_known_grams_bound_the_affected_ones():
    """Any edit leaves at least as many grams as the bound says, whatever the dictionary holds."""
    rng = random.Random(3)
    for _ in range(400):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(5, 14)))
        texts = ["".join(rng.choice("abc^$") for _ in range(rng.randint(3, 8))) for _ in range(40)] + [f"^{word}$"]
        grams = Counter(t[i : i + n] for t in texts for n in range(3, 9) for i in range(len(t) - n + 1))
        known = spelling.GramDictionary.of({g: c for g, c in grams.items() if c >= 2})
        at = rng.randrange(len(word))
        other = rng.choice([word[:at] + word[at + 1 :], word[:at] + "c" + word[at:], word[:at] + "b" + word[at + 1 :]])
        size = min(len(word), len(other))
        longest = min(spelling.LONGEST, (size + 2) // 2)

        def split(text):
            return [text[a:b] for a, b in known.split(text, longest)]

        text = f"^{word}$"
        left = Counter(split(text)) & Counter(split(f"^{other}$"))
        least = len(split(text)) - known.affected(text, known.split(text, longest), longest)
        assert left.total() >= least >= 1
        if size >= 5:
            places = {key for gram, a, b in known.signature(word, size) for key in ((gram, a), (gram, -b))}
            assert places & {key for gram, a, b in known.signature(other, size) for key in ((gram, a), (gram, -b))}


def test_word_counts(spark, make_docs):
    docs = make_docs(["Straße Café café CAFÉS, cafés", None, "", "cafÉs Hello-hello heLLo 'hello' 世界 hellohello", "cafés " * 5000])
    found = {tuple(row) for row in spelling.word_counts(docs).collect()}
    assert found == {("cafés", 5001), ("hello", 4)}
    assert spelling.word_counts(docs.where("false")).count() == 0


def test_no_words(spark):
    nothing = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(spark, nothing).count() == 0
