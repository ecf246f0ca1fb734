"""Spelling variants: words one edit apart, grouped under their most common form.

Comparing all words with each other is out of reach, so words are looked up by
their grams.  Short grams are too common to tell words apart and long ones too
easily broken by an edit, hence grams of variable length: a gram longer than
three letters counts when enough words hold it, and a word is read as the
longest known gram at each place, without those that lie inside another.

One edit changes only some of these grams.  Which ones follows from the
dictionary, so each word has its own bound on how many an edit can affect.  Two
words one edit apart share all others, and meet in one of the rarest
``bound + 1`` grams of each.  No gram is longer than half a word, so an edit never affects all.
Words that meet are then compared letter by letter.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import stored

SHORTEST = 3  # letters in a gram; every gram of this length counts as known
LONGEST = 8
_MOST_COUNTED = 200_000  # different words that a task counts before it hands them over

# One byte per character: letters in lower case (A-Z only), everything else a space.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)


def words_of(text: str) -> list[bytes]:
    """The runs of ``A-Za-z`` and ``À-ÿ`` in a text, with A-Z in lower case, as Latin-1 bytes."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", *, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n`` of all words of ``shortest`` letters or more that occur ``least`` times or more.

    A null or empty text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w.decode("latin-1"): n for w, n in found.items() if len(w) >= shortest}
            found.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(kept, pa.string()), "n": pa.array(kept.values(), pa.int64())})

        for batch in batches:
            for value in batch[0]:
                found.update(words_of(value.as_py() or ""))
                if len(found) >= _MOST_COUNTED:
                    yield counted()
        yield counted()

    parts = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _padded(word: str) -> str:
    """The word with marks at both ends, so that its first and last letters are in as many grams as others."""
    return f"^{word}$"


class GramDictionary(NamedTuple):
    """The known grams and how many words hold each, with those that a letter before or after turns into another."""

    counts: dict[str, int]
    before: frozenset[str]
    after: frozenset[str]

    @classmethod
    def of(cls, counts: dict[str, int]) -> "GramDictionary":
        longer = [gram for gram in counts if len(gram) > SHORTEST]
        return cls(counts, frozenset(g[1:] for g in longer), frozenset(g[:-1] for g in longer))

    def split(self, text: str, longest: int) -> list[tuple[int, int]]:
        """The (start, end) of the longest known gram at each place, without those inside another."""
        spans, reach = [], 0
        for start in range(len(text) - SHORTEST + 1):
            end = start + SHORTEST
            last = min(len(text), start + longest)
            while end < last and text[start : end + 1] in self.counts:
                end += 1
            if end > reach:
                spans.append((start, end))
                reach = end
        return spans

    def affected(self, text: str, spans: list[tuple[int, int]], longest: int) -> int:
        """The most grams of ``text`` that one inserted, deleted or replaced letter can change.

        Those are the grams that hold the letter, the one that ends just before it
        if a new letter could lengthen it, and those after it that could fall inside a new gram.
        """
        hits = [0] * (len(text) + 1)
        for start, end in spans:
            for at in range(start, end):
                hits[at] += 1
            if end - start < longest and text[start:end] in self.after:
                hits[end] += 1
            for at in range(max(0, end - longest), start):
                if text[at + 1 : end] in self.before:
                    hits[at] += 1
        return max(hits[1 : len(text) - 1])

    def signature(self, word: str, size: int) -> list[tuple[str, int, int]]:
        """Grams of a word by which it meets all words one edit apart, with their places from the start and the end.

        ``size`` is the length of the shorter word of a pair.
        """
        text = _padded(word)
        longest = min(LONGEST, (size + 2) // 2)
        spans = self.split(text, longest)
        rarest = sorted(spans, key=lambda span: (self.counts.get(text[slice(*span)], 0), text[slice(*span)], span))
        return [(text[a:b], a, len(text) - b) for a, b in rarest[: self.affected(text, spans, longest) + 1]]


def gram_dictionary(words: DataFrame, *, least: int = 100, most: int = 200_000) -> GramDictionary:
    """The grams that at least ``least`` of the words hold, or more where there would be over ``most`` of them."""
    text, size = F.concat(F.lit("^"), "word", F.lit("$")), F.length("word") + 2
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), size))
    places = F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.substring(text, at, n)))
    grams = words.where(F.length("word") > 0).select(F.explode(F.flatten(places)).alias("gram")).groupBy("gram").count()
    grams = stored(words.sparkSession, grams.where(F.col("count") >= least), "gram_counts")
    # Grams held by c or more words are at most total / c, which bounds what reaches the driver.
    total = grams.agg(F.sum("count")).first()[0] or 0
    found = grams.where(F.col("count") >= total // most).collect()
    return GramDictionary.of({row["gram"]: row["count"] for row in found})


def near_words(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) that one inserted, deleted or replaced letter turns into each other.

    Returns each pair once, as ``word``, ``n``, ``other`` and ``other_n``.
    """
    context = words.sparkSession.sparkContext
    shared = context.broadcast(dictionary)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for offset in range(0, len(batch), 2000):
                part = batch.slice(offset, 2000)
                rows, keys, sides = [], [], []
                for row, word in enumerate(part["word"].to_pylist()):
                    # A pair is looked up under the length of its shorter word, and each word plays both parts.
                    for size in (len(word), len(word) - 1):
                        for gram, start, end in known.signature(word, size):
                            keys += (f"{gram} {start} {size}", f"{gram} -{end} {size}")
                            rows += (row, row)
                            sides += (0, 1) if size == len(word) else (2, 2)
                masks = [sum(1 << b for b in {ord(c) & 63 for c in word}) for word in part["word"].to_pylist()]
                own = pa.table({"word": part["word"], "n": part["n"], "letters": pa.array([m - (m >> 63 << 64) for m in masks], pa.int64())})
                found = own.take(pa.array(rows, pa.int64())).append_column("key", pa.array(keys, pa.string()))
                yield from found.append_column("side", pa.array(sides, pa.int32())).to_batches()

    # A table of words is small next to the work on it, so it is dealt over all cores.
    dealt = words.repartition(max(context.defaultParallelism, words.count() // 50_000))
    keyed = dealt.mapInArrow(look_up, "word string, n long, letters long, key string, side int")
    # Hashed keys are short to sort; words that a collision brings together fail the comparison below.
    keyed = stored(words.sparkSession, keyed.withColumn("key", F.xxhash64("key")), "word_grams")
    # Side 2 is the longer word of a pair.  Words of equal length meet by places from the start (0) alone.
    short, long = keyed.where("side < 2").alias("a"), keyed.where("side <> 1").alias("b")
    # An edit adds and removes at most one letter each, which a comparison of the letters held tells at once.
    alike = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2
    order = (F.col("b.side") == 2) | (F.col("a.word") < F.col("b.word"))
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1
    met = short.join(long, (F.col("a.key") == F.col("b.key")) & order & alike & one_edit)
    return met.select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for each row of ``word`` and ``form``."""
    links = stored(spark, forms.toDF("word", "root"), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        # Each round doubles how far a word looks ahead.
        moved = links.select("word", "root").join(onward, "root", "left")
        links = stored(spark, moved.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(spark: SparkSession, words: DataFrame, *, ratio: int = 2) -> DataFrame:
    """The common form of each of ``words`` (distinct ``word`` with its count ``n``).

    A word's ``form`` is the most frequent word one edit apart (the first in
    code-point order among equals), if it is at least ``ratio`` times as
    frequent; ``root`` follows forms to the last, and is the word itself where it has
    none.  ``n_near`` counts all words one edit apart and ``form_n`` is the form's count.
    """
    words = stored(spark, words.select("word", "n").where("word is not null"), "words")
    pairs = stored(spark, near_words(words, gram_dictionary(words)), "near_words")
    near = pairs.unionByName(pairs.toDF("other", "other_n", "word", "n"))
    rows = words.unionByName(near, allowMissingColumns=True)
    best = F.min(F.when(F.isnotnull("other"), F.struct((-F.col("other_n")).alias("rank"), "other"))).alias("best")
    found = rows.groupBy("word").agg(F.max("n").alias("n"), F.count("other").alias("n_near"), best)
    common = -F.col("best.rank") >= ratio * F.col("n")
    found = found.select(
        "word", "n", "n_near", F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")
    )
    found = stored(spark, found, "word_forms")
    roots = _roots(spark, found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
