"""What the text operators share: per-text column functions, a word cache, scratch tables."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.session import scratch_dir


def text_function(schema: str, make: Callable[[], Callable[[str], tuple]]) -> Callable[[str | Column], Column]:
    """A column function that turns each text into a struct of ``schema``.

    ``make`` runs once per task and returns the function applied to each text,
    so models and vocabularies load once.  A null text is passed on as ''.
    Results are handed over every 1,000 texts, so a worker holds few at a time.
    """
    names = StructType.fromDDL(schema).names

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        each = make()
        for texts in batches:
            for start in range(0, len(texts), 1000):
                rows = [each(t if isinstance(t, str) else "") for t in texts[start : start + 1000]]
                yield pd.DataFrame(rows, columns=names)

    return apply


class WordCache(dict):
    """Remembers ``compute(word)`` for the last 400,000 to 800,000 different short words.

    Words of natural text repeat, so most look-ups are hits; the limit bounds
    the memory of a worker that sees ever new words.  When the newer words reach ``limit``, they
    replace the older ones, from which a word still in use is taken over.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        self.compute, self.limit, self.longest = compute, limit, longest
        self.older: dict = {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


def bound_batches(spark: SparkSession, texts: int = 1000, size: str = "8m") -> None:
    """Let Spark hand the session's Python workers at most so many texts, or bytes, at a time.

    A worker holds a batch several times over, and with Spark's default of 10,000 rows
    long texts take hundreds of megabytes.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(texts))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later jobs then start from files that outlive any executor.
    """
    path = scratch_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
