"""Document quality learnt from preferences: which of two texts is the better one?

The Bradley-Terry model gives every document a worth, and says that the chance of
one being preferred to another grows with the difference of their worths.
Here a worth is a weighted sum of figures on how a text is written (its punctuation, capitals,
words, lines and repetition), so the weights learnt from labelled pairs apply to any
document.  A quantile of the worths of the labelled texts separates the good from the poor.

Every good text is compared with every poor one.  Their number is the product of both, so texts are summed up by
side and worth first: those within a twentieth of a unit of worth meet the other side together.
"""

import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import stored, text_function

_STOPS = ".!?…。！？।۔؟:;"
_BIN_WIDTH, _MOST_BINS = 0.05, 1000
_PROSE_MARKS = frozenset(_STOPS + ",'\"’‘“”«»„()-–—、，")


@lru_cache(maxsize=1 << 16)
def _kind(character: str) -> str:
    """u, l: upper case and other letters; d: digits; p: marks usual in prose; s: spaces; o: other marks and symbols."""
    if character.isspace():
        return "s"
    if character in _PROSE_MARKS:
        return "p"
    category = unicodedata.category(character)
    return "u" if category in ("Lu", "Lt") else "l" if category[0] in "LM" else "d" if category[0] == "N" else "o"


def text_figures(text: str) -> list[float]:
    """What the model weighs; each figure is a share or a logarithm, so long and short texts compare."""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    kinds = dict.fromkeys("uldpso", 0)
    for character in set(text):
        kinds[_kind(character)] += text.count(character)
    letters, marks = kinds["u"] + kinds["l"], kinds["p"] + kinds["o"]
    n, size = max(len(words), 1), max(len(text) - kinds["s"], 1)
    return [
        np.log1p(len(words)),
        np.log(size / n),
        len(set(words)) / n,
        np.log1p(len(set(words))) / np.log1p(n),
        len(set(lines)) / max(len(lines), 1),
        sum(line.rstrip()[-1] in _STOPS for line in lines) / max(len(lines), 1),
        kinds["u"] / max(letters, 1),
        letters / size,
        kinds["d"] / size,
        min(kinds["p"] / n, 2.0),
        min(kinds["o"] / n, 2.0),
        kinds["o"] / max(marks, 1),
    ]


class PreferenceModel(NamedTuple):
    """Weights of the text figures, and the worth that separates good from poor texts."""

    weights: np.ndarray
    threshold: float

    def score(self, text: str) -> float:
        """From 0 to 1: the chance that the text is preferred to one at the threshold; 0 without words."""
        if not text.strip():
            return 0.0
        worth = float(np.dot(self.weights, text_figures(text)))
        return float(1 / (1 + np.exp(np.clip(self.threshold - worth, -50, 50))))


def _tally(rows: np.ndarray, better: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts summed up by side and worth: keys, and for each the number of texts, their figures and products of figures.

    A key is twice the bin of the worth, plus one for good texts; the outermost bins are open.
    """
    bins = np.clip(np.floor(rows @ weights / _BIN_WIDTH), -_MOST_BINS, _MOST_BINS).astype(np.int64)
    one, other = np.triu_indices(rows.shape[1])
    return _summed(2 * bins + better, np.hstack([np.ones((len(rows), 1)), rows, rows[:, one] * rows[:, other]]))


def _summed(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` added up per key, in the order of keys."""
    order = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(sums[order], starts) if len(keys) else sums


def _step(keys: np.ndarray, sums: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Newton's step on the mean logistic loss of all pairs of a good and a poor text."""
    size = len(weights)
    one, other = np.triu_indices(size)

    def side(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        products = np.zeros((len(rows), size, size))
        products[:, one, other] = products[:, other, one] = rows[:, size + 1 :]
        return rows[:, 0], rows[:, 1 : size + 1], products

    (n_good, good, good_products), (n_poor, poor, poor_products) = side(sums[keys % 2 == 1]), side(sums[keys % 2 == 0])
    ahead = (good @ weights / n_good)[:, None] - poor @ weights / n_poor
    wrong = 1 / (1 + np.exp(np.clip(ahead, -50, 50)))  # the model's chance that the poor text is preferred
    doubt = wrong * (1 - wrong)
    pairs = n_good.sum() * n_poor.sum()
    slope = ((wrong.T @ n_good) @ poor - (wrong @ n_poor) @ good) / pairs + penalty * weights
    crossed = good.T @ doubt @ poor
    bend = np.tensordot(doubt @ n_poor, good_products, 1) + np.tensordot(doubt.T @ n_good, poor_products, 1) - crossed - crossed.T
    return np.linalg.solve(bend / pairs + penalty * np.eye(size), slope)


def _fit(tally: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, penalty: float) -> np.ndarray:
    """The weights of least loss; ``tally`` sums up all texts under given weights."""
    weights = np.zeros(size)
    for _ in range(30):
        step = _step(*tally(weights), weights, penalty)
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def train(examples: list[tuple[str, str]], *, good: str = "1", penalty: float = 5e-5) -> PreferenceModel:
    """Fit a model to (text, label) pairs; texts labelled ``good`` are preferred to all others.

    Learns from every pair of a good and a poor text.  The threshold is the
    quantile of all worths at the share of poor texts, so as many labelled texts lie
    below it as are labelled poor.  With labels of one kind only, every text with words scores 0.5.
    """
    better = np.array([label == good for _, label in examples], dtype=bool)
    if not better.any() or better.all():
        return PreferenceModel(np.zeros(len(text_figures(""))), 0.0)
    rows = np.array([text_figures(text) for text, _ in examples])
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    weights = _fit(lambda weights: _tally((rows - centre) / scale, better, weights), rows.shape[1], penalty) / scale
    return PreferenceModel(weights, float(np.quantile(rows @ weights, np.mean(~better), method="midpoint")))


def figures(text: str | Column) -> Column:
    """The ``text_figures`` of each text as an array."""
    return text_function("figures array<double>", lambda: lambda text: (text_figures(text),))(text)["figures"]


def train_on_table(known: DataFrame, *, good: str = "1", penalty: float = 5e-5) -> PreferenceModel:
    """``train`` on every row of a table with the columns ``figures`` and ``label``, of any size.

    Rows without a label are left out.  The figures are stored once in the session's shared folder.  Each step
    of the fit sums them up by side and worth where they lie, so the driver gets a few thousand
    sums however many texts there are.
    """
    size = len(text_figures(""))
    known = known.where("label is not null").select("figures", (F.col("label").cast("string") == good).alias("better"))
    known = stored(known.sparkSession, known, "text_figures")
    each = [F.col("figures")[i] for i in range(size)]
    n, n_good, *spread = known.agg(
        F.count(F.lit(1)), F.count_if("better"), *map(F.avg, each), *map(F.stddev_pop, each)
    ).first()
    if n_good in (0, n):
        return PreferenceModel(np.zeros(size), 0.0)
    centre, scale = np.array(spread[:size]), np.array(spread[size:]) + 1e-9
    names = [f"sum_{i}" for i in range(1 + size + size * (size + 1) // 2)]

    def tally(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, sums = np.zeros(0, np.int64), np.zeros((0, len(names)))
            for batch in batches:
                rows = batch["figures"].flatten().to_numpy().reshape(-1, size)
                more = _tally((rows - centre) / scale, batch["better"].to_numpy(zero_copy_only=False), weights)
                keys, sums = _summed(np.append(keys, more[0]), np.vstack([sums, more[1]]))
            yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, sums.T.copy())], ["key", *names])

        parts = known.mapInArrow(sum_up, ", ".join(["key long", *(f"{name} double" for name in names)]))
        found = parts.groupBy("key").agg(*(F.sum(name).alias(name) for name in names)).toPandas()
        return found["key"].to_numpy(), found[names].to_numpy()

    weights = _fit(tally, size, penalty) / scale
    worth = reduce(Column.__add__, (figure * float(weight) for figure, weight in zip(each, weights)))
    # The two worths between which the share of poor texts ends; exact up to 100,000 texts, then to that fraction of them.
    ends = [(n - n_good) / n, (n - n_good + 1) / n]
    return PreferenceModel(weights, float(np.mean(known.agg(F.percentile_approx(worth, ends, 100_000)).first()[0])))


def preference(text: str | Column, model: PreferenceModel) -> Column:
    """The quality of each text from 0 to 1, 0.5 at the model's threshold; 0 for a null text or one without words."""
    return text_function("score double", lambda: lambda text: (model.score(text),))(text)["score"]
