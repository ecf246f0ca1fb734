"""Toxicity by compression distance: which dictionary shortens a passage more?

Two zstandard dictionaries are trained, one on ordinary text and one on what
is typical of toxic text.  A passage that uses toxic expressions compresses
better once the toxic dictionary is at hand.  Both compressors also know the
ordinary dictionary, so ordinary wording costs the same in either and cancels
out.  A document's score comes from the passages in which the two lengths
differ most, through a logistic curve fitted to labelled documents.

Insults are few among ordinary words, so one toxic dictionary holds words typical
of toxic text.  A second one is trained on whole passages of toxic texts and knows
phrases of ordinary words too; a dictionary of ordinary passages is its counterpart.
"""

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column

from eventflow.llm.common import text_function

_LEAST = 6  # bytes in a match, so that chance syllables do not count
_WINDOW = 12  # words compressed together


class ToxicityModel(NamedTuple):
    """Dictionaries and the curve that turns length differences into a probability."""

    toxic: bytes
    ordinary: bytes
    curve: tuple[float, ...]  # intercept, then one weight per feature
    toxic_passages: bytes = b""
    ordinary_passages: bytes = b""


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").split()


def _windows(words: list[bytes], size: int = _WINDOW) -> list[bytes]:
    return [b" %b " % b" ".join(words[i : i + size]) for i in range(0, len(words), size)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=256, dict_size=len(content), strategy=zstandard.STRATEGY_BTLAZY2, min_match=_LEAST,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


class _Distance:
    """Length differences between the compressors with toxic and with ordinary dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes, toxic_passages: bytes, ordinary_passages: bytes):
        self.words = _compressor(ordinary), _compressor(toxic + ordinary)
        self.passages = _compressor(ordinary_passages + ordinary), _compressor(toxic_passages + ordinary)

    def features(self, text: str) -> tuple[float, ...]:
        """By words: the two largest savings in a window, and the sum of the 40 largest of three bytes or more.

        By passages: the two largest savings, and the mean of all.
        """
        windows = _windows(_words(text))
        by_words, by_passages = (
            sorted((len(plain.compress(w)) - len(both.compress(w)) for w in windows), reverse=True) + [0, 0]
            for plain, both in (self.words, self.passages)
        )
        most, second = (min(max(n, 0), 12) for n in by_words[:2])
        total = min(sum(n for n in by_words[:40] if n >= 3), 40)
        first, next_one = (max(n, 0) for n in by_passages[:2])
        return most / 4, second / 4, total / 10, first / 4, next_one / 4, max(sum(by_passages) / max(len(windows), 1), 0)


def typical_words(toxic: Iterable[str], ordinary: Iterable[str], least: int = 12, ratio: float = 8.0) -> set[bytes]:
    """Words far likelier in toxic text.

    Counts different preceding words, not occurrences: a word that copies of one
    document repeat always follows the same word.
    """

    def settings(texts: Iterable[str]) -> tuple[Counter, int]:
        pairs = {pair for text in texts for words in [_words(text)] for pair in zip([b"", *words], words)}
        return Counter(word for _, word in pairs), len(pairs) + 1

    (there, there_all), (here, here_all) = settings(toxic), settings(ordinary)
    return {w for w, n in there.items() if len(w) > 3 and n >= least and n / there_all > ratio * (here[w] + 1) / here_all}


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Content of a trained dictionary; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def train(examples: list[tuple[str, str]], *, toxic_bytes: int = 3072, ordinary_bytes: int = 16384, passage_bytes: int = 2048) -> ToxicityModel:
    """Fit a model to (text, label) pairs, label '1' marking toxic texts.

    Half of the texts train the dictionaries; the curve is fitted to the others.
    """
    texts = {label: [text for text, found in examples if found == label] for label in ("0", "1")}
    split = {label: (found[::2], found[1::2]) for label, found in texts.items()}
    telling = typical_words(split["1"][0], split["0"][0])
    toxic_samples = []
    for text in split["1"][0]:
        found = [word for word in _words(text) if word in telling]
        toxic_samples += _windows(found, 6)
    ordinary_samples = [window for text in split["0"][0] for window in _windows(_words(text), 40)]
    toxic, ordinary = _dictionary(toxic_samples, toxic_bytes), _dictionary(ordinary_samples, ordinary_bytes)
    # Training keeps the most frequent passages; rarer expressions are put in front.
    toxic = b"".join(b" %b" % word for word in sorted(telling) if word not in toxic) + b" " + toxic
    passages = [_dictionary([w for text in split[label][0] for w in _windows(_words(text))], passage_bytes) for label in ("1", "0")]
    if not all(split[label][1] for label in ("0", "1")) or not ordinary:
        return ToxicityModel(toxic, ordinary or b" ", (-3.0, *[0.0] * 6), *passages)
    distance = _Distance(toxic, ordinary, *passages)
    rows = [(1.0, *distance.features(text)) for label in ("0", "1") for text in split[label][1]]
    marks = np.array([int(label) for label in ("0", "1") for _ in split[label][1]], float)
    return ToxicityModel(toxic, ordinary, _logistic(np.array(rows), marks), *passages)


def _logistic(rows: np.ndarray, marks: np.ndarray, penalty: float = 1e-2) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (chance - marks) + penalty * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return tuple(map(float, weights))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """The probability from 0 to 1 that each text is toxic; an empty or null text gets a low one."""

    def make():
        distance = _Distance(model.toxic, model.ordinary, model.toxic_passages, model.ordinary_passages)
        first, *weights = model.curve
        return lambda text: (float(1 / (1 + np.exp(-first - np.dot(weights, distance.features(text))))),)

    return text_function("score double", make)(text)["score"]
