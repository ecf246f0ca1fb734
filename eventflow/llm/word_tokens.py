"""Token ids under a vocabulary that encodes each word by itself.

Such a vocabulary drops white space, so a text's ids are those of its words in
order.  Each distinct word is encoded once by the ``tokenizers`` library and
remembered.
"""

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from eventflow.llm.common import WordCache

# Python's split() also breaks at these four, which Unicode does not count as white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[^\t-\r \x85\xa0  -     　]+")
# Words of Western European letters and symbols; an apostrophe may start a contraction, "<" a special token.
_PLAIN = re.compile(r"[!-&(-/:;=?@A-Za-zÀ-ÖØ-öø-ÿ]+")
_PIECES = re.compile("[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ]+")


def split_words(text: str) -> list[str]:
    """The runs of characters between white space."""
    return _SPACE.findall(text) if _SEPARATORS.search(text) else text.split()


def byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in the vocabulary: printable ones as they are, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes whole texts by looking up their words.

    ``remembered`` bounds the different words and word parts kept in memory, a few times
    that number; fewer take less memory and more time.
    """

    def __init__(self, path: str, remembered: int = 200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.pieces = WordCache(self.encode_piece, limit=2 * remembered)
        self.words = WordCache(self.encode_word, limit=remembered)

    def encode_piece(self, piece: str) -> bytes:
        """The ids of lower-case letters, or of symbols, that the splitter would leave together."""
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def encode_word(self, word: str) -> bytes:
        """The ids of one word, as little-endian 32-bit integers."""
        if _PLAIN.fullmatch(word):
            # The normaliser only lowers the case of such words, and pieces recur in many of them.
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without added special tokens."""
        return np.frombuffer(b"".join(map(self.words.__getitem__, split_words(text))), dtype="<u4")


@lru_cache(maxsize=2)
def word_tokenizer(path: str, remembered: int = 200_000) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once per process."""
    return WordTokenizer(path, remembered)
