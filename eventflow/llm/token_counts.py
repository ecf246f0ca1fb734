"""Exact token counts at every prefix of a text, from one pass over it.

For a byte-pair vocabulary, the encoding of a prefix is the encoding of a
shorter prefix plus one last token, and that token is the only one that
byte-pair merging would keep apart from what stands before it.  So the counts of all
prefixes follow from each other by dynamic programming.  With them, questions such
as "how many tokens are the first k characters?" or "how much text fits in this
budget?" need no further encoding.
"""

import json
import re
import unicodedata
from array import array
from functools import lru_cache
from operator import sub

import numpy as np
import regex
from pyspark.sql import Column

from eventflow.llm.common import WordCache, text_function
from eventflow.llm.word_tokens import byte_letters, default_vocabulary, split_words

_END = "</w>"
_HEAD, _HEADS = 7, 400_000  # length and number of word beginnings to remember
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")


class PrefixCounter:
    """Token counts of all prefixes under a vocabulary of words split by byte pairs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        pairs = [tuple(pair) for pair in settings["model"]["merges"]]
        self.vocabulary = settings["model"]["vocab"]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.made: dict[str, tuple[int, str, str]] = {}
        for rank, (left, right) in enumerate(pairs):
            self.made.setdefault(left + right, (rank, left, right))
        self.longest = max(map(len, self.vocabulary))
        self.letters = byte_letters()
        special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.kept_apart = WordCache(lambda pair: self.apart(*pair))
        self.pieces = WordCache(self.piece)
        self.words = WordCache(self.steps, limit=200_000)
        self.heads: dict[str, tuple[str, int, int]] = {}

    def apart(self, left: str, right: str) -> bool:
        """Whether merging ends with these two tokens side by side.

        Undoes their merges, latest first, and looks for an earlier merge
        across the border between them.
        """
        left_until = right_until = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if right_made and (not left_made or right_made[0] >= left_made[0]):
                right_until, right = right_made[0], right_made[1]
            elif left_made:
                left_until, left = left_made[0], left_made[2]
            else:
                return True

    def piece(self, piece: str) -> array:
        """The count after each character of a piece of one kind (letters, a digit, or symbols)."""
        data = piece.encode()
        symbols = "".join(map(self.letters.__getitem__, data))
        heads, last, count, counts = self.heads, [""], [0], []
        for end in range(1, len(data) + 1):
            # Many words start alike, so what follows from their first letters is remembered.
            state = heads.get(symbols[:end]) if end <= _HEAD else None
            if state is None:
                state = self.extend(symbols, end, last, count)
                if end <= _HEAD and len(heads) < _HEADS:
                    heads[symbols[:end]] = state
            last.append(state[0])
            count.append(state[1])
            if end == len(data) or data[end] & 0xC0 != 0x80:  # not within a character
                counts.append(state[2])
        return array("i", counts)

    def extend(self, symbols: str, end: int, last: list[str], count: list[int]) -> tuple[str, int, int]:
        """The last token and the count of ``symbols[:end]``, and its count as a whole word."""
        vocabulary, kept_apart = self.vocabulary, self.kept_apart
        token, tokens, whole = "", 0, 0
        for start in range(max(0, end - self.longest), end):
            part = symbols[start:end]
            if not tokens and part in vocabulary and (not start or kept_apart[last[start], part]):
                token, tokens = part, count[start] + 1
                if whole:
                    break
            if not whole and (final := part + _END) in vocabulary and (not start or kept_apart[last[start], final]):
                whole = count[start] + 1
                if tokens:
                    break
        return token, tokens, whole

    def plain(self, text: str) -> list[int]:
        """The count after each character of text without white space or special tokens."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        counts: list[int] = []
        done = 0
        for piece in _PIECES.findall("".join(map(str.lower, text))):
            own = self.pieces[piece]
            if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():
                # Cut short, a contraction is an apostrophe and letters.
                own = [own[0], *(own[0] + n for n in self.pieces[piece[1:]][:-1]), own[-1]]
            counts += [done + n for n in own] if done else own
            done = counts[-1]
        return counts

    def steps(self, word: str) -> bytes:
        """How the count changes with each character of a word, as 32-bit integers."""
        counts: list[int] = []
        at = done = 0
        for match in self.special.finditer(word):
            # Until its last character, a special token reads as plain text.
            own = self.plain(word[at : match.end()])
            before = own[-len(match[0]) - 1] if match.start() > at else 0
            counts += [done + n for n in own[:-1]]
            done += before + 1
            counts.append(done)
            at = match.end()
        if at < len(word):
            counts += [done + n for n in self.plain(word[at:])]
        return array("i", map(sub, counts, [0, *counts])).tobytes()

    def counts(self, text: str) -> np.ndarray:
        """Element k - 1 is the number of tokens in the first k characters.

        Characters are those of the normalised text: composed, lower case, with
        one space between words and none at the ends.
        """
        return np.frombuffer(b"\0\0\0\0".join(map(self.words.__getitem__, split_words(text))), "i4").cumsum()


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """The counter of a vocabulary file, loaded once per process."""
    return PrefixCounter(path)


def prefix_counts(text: str | Column, vocabulary: str | None = None) -> Column:
    """The token count of every prefix, as an array to store beside the text (see ``PrefixCounter.counts``)."""
    path = vocabulary or default_vocabulary()
    return text_function("counts array<int>", lambda: lambda text: (counter(path).counts(text),))(text)["counts"]


def token_budget(text: str | Column, limit: int, vocabulary: str | None = None) -> Column:
    """``n_tokens`` of each text, and ``fitting_chars``, the longest prefix of at most ``limit`` tokens.

    A null or empty text has no tokens.
    """
    path = vocabulary or default_vocabulary()

    def measure(text: str) -> tuple[int, int]:
        counts = counter(path).counts(text)
        total = int(counts[-1]) if len(counts) else 0
        if total <= limit:
            return total, len(counts)
        fitting = np.flatnonzero(counts <= limit)
        return total, int(fitting[-1]) + 1 if len(fitting) else 0

    return text_function("n_tokens long, fitting_chars long", lambda: measure)(text)
