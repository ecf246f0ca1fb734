"""Column derivations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns, e.g. ``derive(df, double_value=F.col("value") * 2)``."""
    return df.withColumns(exprs)


def multiples(df: DataFrame, col: str = "value", **factors: int) -> DataFrame:
    """``col`` beside named integer multiples of it, e.g. ``double_value=2``."""
    return df.select(col, *[(F.col(col) * F.lit(n)).alias(name) for name, n in factors.items()])
