"""Sorting and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ascending sort, nulls first; strings compare by code point."""
    return df.orderBy(*[F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys])


def first_n(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` when given.

    With an order this plans as a top-k (each task keeps its best ``n``), never
    as a full sort of the input.
    """
    if order_by:
        df = sort_by(df, order_by)
    return df.limit(n)
