"""Line-first quality rules: clean a document line by line, then judge what is left.

Each line is tested for missing punctuation, symbol noise, shouting,
navigation menus, legal boilerplate and word spam.  Lines that fail are
removed.  A document is rejected when the removed lines held too much of its
text, or when it breaks a rule on the whole document (too few words, or too
many words inside repeated passages).
"""

import re
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import Column

from eventflow.llm.common import text_function

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_END = re.compile(r"""[.!?:;…。！？"'”’»)\]]\s*$""")
# The sentence marks of all scripts, such as the danda, with closing quotes and brackets after them.
_SENTENCE_END = regex.compile(r"""\p{Sentence_Terminal}[\p{Pe}\p{Pf}\p{Pi}"'\s]*+$""")
_BOILERPLATE = re.compile(
    r"all rights reserved|licen[sc]ed? under|(released|distributed) under the|terms of (use|service)|privacy policy"
    r"|cookie policy|enable javascript|subscribe to our",
    re.IGNORECASE,
)
_BETWEEN_ENTRIES = re.compile(r"\s[/\\»›>→]+\s|[|·•]")
_SPAN = 8  # words in a repeated passage


class Rules(NamedTuple):
    """Limits of the rules."""

    min_words: int = 20
    max_repeated_percent: int = 30  # of words inside passages found twice or more
    max_symbols_per_word: float = 0.2
    max_upper_share: float = 0.6  # of the letters in a line of five or more words
    min_distinct_share: float = 0.1  # of the words in a line of ten or more words
    max_removed_share: float = 0.5  # of a document's characters, lost with removed lines


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in an eight-word passage that the text holds twice or more."""
    n = len(words) - _SPAN + 1
    if n < 2 or len(set(words)) == len(words):
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.uint64)
    # Sums with odd multipliers may collide but never miss a repeat, so they only pick candidates.
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(_SPAN):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    passages: dict[bytes, list[int]] = {}
    for i in np.union1d(order[1:][same], order[:-1][same]):
        passages.setdefault(codes[i : i + _SPAN].tobytes(), []).append(i)
    covered = np.zeros(len(words), dtype=bool)
    for starts in passages.values():
        if len(starts) > 1:
            for i in starts:
                covered[i : i + _SPAN] = True
    return int(covered.sum())


def menu(line: str) -> bool:
    """Whether a line is a navigation menu or path: mostly short entries between separators.

    Entries start alike, all in lower case or none, unlike the words that a
    sentence lists between slashes.
    """
    entries = [e for e in map(str.strip, _BETWEEN_ENTRIES.split(line)) if e]
    if len(entries) < 3:
        return False
    short = [e for e in entries if e[0].isalnum() and len(e.split()) <= 3]
    return len(short) >= 0.8 * len(entries) and len({e[0].islower() for e in short}) == 1


def good_line(line: str, rules: Rules) -> bool:
    """Whether a line passes every line rule; a line without words does."""
    words = line.split()
    n = len(words)
    if not n:
        return True
    line = " ".join(words)  # long white space would slow the patterns down
    if not (_END.search(line) or _SENTENCE_END.search(line)) or _BOILERPLATE.search(line):
        return False
    if menu(line):
        return False
    if sum(map(line.count, _SYMBOLS)) > max(1, rules.max_symbols_per_word * n):
        return False
    if n >= 10 and len(set(words)) < rules.min_distinct_share * n ** 0.8:
        return False
    if n < 5 or line.islower():
        return True
    letters = sum(map(str.isalpha, line))
    return sum(map(str.isupper, line)) <= rules.max_upper_share * letters


def assess(text: str, rules: Rules = Rules()) -> tuple:
    """The figures, the verdict and the cleaned text of one document."""
    words = text.encode().split()
    n = len(words)
    chars = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(text.count, _SYMBOLS))
    lines = text.split("\n")
    seen, duplicates, kept = set(), 0, []
    for line in lines:
        if line.strip(_SPACES):
            duplicates += line in seen
            seen.add(line)
        if good_line(line, rules):
            kept.append(line)
    repeats = repeated_words(words)
    failed = n < rules.min_words or 100 * repeats > rules.max_repeated_percent * n
    cleaned = text if len(kept) == len(lines) else "\n".join(kept)
    removed = len(text) - len(cleaned)
    return (n, chars, symbols, duplicates, repeats, failed, not failed and removed <= rules.max_removed_share * len(text), cleaned)


_FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def quality(text: str | Column, rules: Rules = Rules(), with_text: bool = False) -> Column:
    """Quality figures and verdict of each text; with ``with_text`` also ``cleaned``, its good lines.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines equal to an earlier one and ``n_repeat_words`` the words in repeated
    eight-word passages.  A null or empty text has no words and is rejected.
    """
    if with_text:
        return text_function(f"{_FIGURES}, cleaned string", lambda: lambda text: assess(text, rules))(text)
    return text_function(_FIGURES, lambda: lambda text: assess(text, rules)[:-1])(text)
