"""Prepare a corpus for training: clean, de-duplicate, remove secrets, pack.

Each stage takes the rows that the one before it kept, written as Parquet and read back.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import credentials, exact_dedup, packing, quality, simhash
from eventflow.llm.common import bound_batches
from eventflow.session import join_path, scratch_dir


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text, and its length in ``n_chars`` where there is such a column."""
    changed = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return changed
    kind = docs.schema["n_chars"].dataType
    return changed.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that fail the quality rules."""
    bound_batches(spark)
    judged = docs.select(F.struct(*docs.columns).alias("doc"), quality.quality("text", with_text=True).alias("found"))
    kept = judged.where("found.kept").select("doc.*", F.col("found.cleaned").alias("cleaned text"))
    return _with_text(kept, F.col("cleaned text")).select(*docs.columns)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    bound_batches(spark)
    return exact_dedup.drop_exact_duplicates(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates.

    Rows without an id are in no group and stay.
    """
    bound_batches(spark)
    groups = simhash.near_duplicates(spark, docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    bound_batches(spark)
    return _with_text(docs, credentials.redact("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece."""
    bound_batches(spark)
    # The workers of earlier stages stay in use, so few words are kept.
    return packing.pack(docs, remembered=20_000)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
