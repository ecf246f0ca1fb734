"""Tokens of text lines and their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenize(df: DataFrame, col: str = "value", *, sep: str = " ", alias: str = "value") -> DataFrame:
    """One row per token of ``col`` split at each ``sep`` character.

    Empty tokens, from leading, trailing or repeated separators, are dropped;
    case, punctuation, tabs and Unicode form stay part of a token.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    tokens = df.select(F.explode(F.split(F.col(col), pattern)).alias(alias))
    return tokens.where(F.length(alias) > 0)


def word_count(df: DataFrame, col: str = "value", *, sep: str = " ") -> DataFrame:
    """Count of every token over all lines: ``value``, ``count``.

    Map-side partial counts keep the shuffle to one row per word and task.
    """
    return tokenize(df, col, sep=sep).groupBy("value").count()
