"""Language identification with averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its character n-grams, which are
hashed to a fixed number of rows.  Embeddings and classifier are learnt
together by stochastic gradient descent.  Texts held back from training set the
temperature of the probabilities and the score below which a prediction
is rejected.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from eventflow.llm.common import text_function

UNKNOWN = "und"
_SIZES = (2, 3, 4)


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; digits and number signs such as ½ are none."""
    return any(map(str.isalpha, text))


class LanguageModel(NamedTuple):
    """A trained classifier; ``weights`` holds each n-gram row's share of each language's logit."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    min_score: float

    def probabilities(self, text: str) -> np.ndarray:
        rows = ngram_rows(text, len(self.weights))
        logits = (self.weights[rows].mean(axis=0) + self.bias) / self.temperature
        exp = np.exp(logits - logits.max())
        return exp / exp.sum()

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its probability, and whether that is high enough to trust."""
        if not has_letter(text) or not self.languages:
            return UNKNOWN, 0.0, False
        chances = self.probabilities(text)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.min_score)


def ngram_rows(text: str, rows: int) -> np.ndarray:
    """The embedding row of each character n-gram of a text, spaces included."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    found, mixed = [], points
    for size in range(2, max(_SIZES) + 1):
        mixed = mixed[: len(points) - size + 1] * np.uint32(16777619) ^ points[size - 1 :]
        if size in _SIZES:
            found.append((mixed * np.uint32(2654435769) >> np.uint32(12)) % np.uint32(rows))
    return np.concatenate(found)


def train(
    examples: list[tuple[str, str]],
    *,
    rows: int = 1 << 15,
    width: int = 16,
    epochs: int = 5,
    rate: float = 0.5,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model to (text, language) pairs; without pairs it answers ``und``.

    Each text also teaches one of its lines, so that short texts are known too.
    A fifth of the texts is held back for calibration: accepted
    predictions are then right at least at the rate ``precision``.
    """
    languages = sorted({language for _, language in examples})
    random = np.random.default_rng(seed)
    order = random.permutation(len(examples))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.normal(0, 0.1, (rows, width)).astype(np.float32)
    softmax = np.zeros((len(languages), width), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, done = max(1, 2 * epochs * len(used)), 0
    for _ in range(epochs):
        for i in random.permutation(used):
            text, language = examples[i]
            lines = [line for line in text.split("\n") if has_letter(line)] or [text]
            for part in (text, lines[random.integers(len(lines))]):
                found, counts = np.unique(ngram_rows(part, rows), return_counts=True)
                share = (counts / counts.sum()).astype(np.float32)[:, None]
                mean = (embeddings[found] * share).sum(axis=0)
                logits = softmax @ mean + bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[languages.index(language)] -= 1
                step = rate * (1 - done / steps)
                # The embeddings' step is scaled up: each row carries only a small share of the mean.
                embeddings[found] -= step * 50 * share * (softmax.T @ error)
                softmax -= step * np.outer(error, mean)
                bias -= step * 0.1 * error
                done += 1
    model = LanguageModel(languages, embeddings @ softmax.T, bias, 1.0, 0.0)
    return calibrate(model, [examples[i] for i in held], precision)


def calibrate(model: LanguageModel, held: list[tuple[str, str]], precision: float) -> LanguageModel:
    """Choose the temperature of best likelihood, then the lowest score that keeps ``precision``."""
    held = [(text, language) for text, language in held if has_letter(text)]
    if not held:
        return model
    right = [model.languages.index(language) for _, language in held]

    def loss(temperature: float) -> float:
        tried = model._replace(temperature=temperature)
        return -sum(np.log(tried.probabilities(text)[k] + 1e-12) for (text, _), k in zip(held, right))

    model = model._replace(temperature=min((0.25, 0.5, 0.7, 1.0, 1.5, 2.0, 4.0), key=loss))
    scored = sorted(((score, found == language) for (text, language) in held for found, score, _ in [model.predict(text)]), reverse=True)
    correct = np.cumsum([ok for _, ok in scored])
    enough = np.flatnonzero(correct >= precision * np.arange(1, len(scored) + 1))
    return model._replace(min_score=float(scored[enough[-1]][0]) if len(enough) else 1.0)


def language(text: str | Column, model: LanguageModel) -> Column:
    """``lang``, ``score`` and ``accepted`` of each text; ``und`` with score 0 where there is no letter."""
    return text_function("lang string, score double, accepted boolean", lambda: model.predict)(text)
