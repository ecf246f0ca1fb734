"""The text operators applied to the ``documents`` table with production settings.

Each query takes ``(spark, tables_dir)`` and returns one row per document, or
per piece or sequence where it says so.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import (
    alignment, byte_pairs, credentials, exact_dedup, language, packing, preference, quality, shards, simhash, token_counts, toxicity
)
from eventflow.llm.common import text_function
from eventflow.llm.samples import labelled_sample
from eventflow.session import join_path, scratch_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, "documents.parquet"))


def _fold(id: str, folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(id).cast("string").cast("binary")), F.lit(folds))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the known kinds, and the spans of all."""
    found = _documents(spark, tables_dir).select("doc_id", credentials.secret_spans("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ("assign", "access", "hex"))
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text decoded from them."""
    path = byte_pairs.default_ranks()

    def digests(text: str) -> tuple[int, str, str]:
        codec = byte_pairs.codec(path)
        ids = codec.encode(text)
        return len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    figures = text_function("n_tokens long, ids_sha256 string, decoded_sha256 string", lambda: digests)
    return _documents(spark, tables_dir).select("doc_id", figures("text").alias("f")).select("doc_id", "f.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them; ``held_out`` marks the others."""
    docs = _documents(spark, tables_dir)
    known = docs.where(_fold("doc_id", 4) != 2).select("doc_id", "lang")
    model = language.train(labelled_sample(docs.select("doc_id", "text"), known, per_label=500))
    found = docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), language.language("text", model).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.lang").alias("lang_pred"), "f.score", "f.accepted")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(spark, _documents(spark, tables_dir))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; one row per piece."""
    return packing.pack(_documents(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of each document and whether it is kept."""
    return _documents(spark, tables_dir).select("doc_id", quality.quality("text").alias("f")).select("doc_id", "f.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(spark, _documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_totals(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, whether it exceeds the budget, and how much of it fits."""
    found = _documents(spark, tables_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.token_budget("text", limit).alias("f")
    )
    return found.select("doc_id", "n_bytes", "f.n_tokens", (F.col("f.n_tokens") > limit).alias("over_limit"), "f.fitting_chars")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of two thirds; ``held_out`` marks the others."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(join_path(tables_dir, "labels.parquet")).where(_fold("doc_id", 3) != 1).select("doc_id", "toxic")
    model = toxicity.train(labelled_sample(docs.select("doc_id", "text"), labels, per_label=1500))
    scored = docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learnt from the labels of two thirds; ``held_out`` marks the others."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(join_path(tables_dir, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    # Figures are made before the join, so that no text is shuffled.
    known = docs.where((_fold("doc_id", 3) != 1) & (F.length("text") > 0)).select("doc_id", preference.figures("text").alias("figures"))
    model = preference.train_on_table(known.join(labels, "doc_id"))
    scored = docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), preference.preference("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens align in each document, and how usual these links are among all documents."""
    return alignment.align_tokens(_documents(spark, tables_dir))


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All token sequences, written in training order and read back: the pieces of documents in each, and a checksum of its ids."""
    path = scratch_dir(spark, "training_shards")
    shards.write_shards(_documents(spark, tables_dir), path, key=20240301)
    checksum = F.crc32(F.array_join("tokens", ",").cast("binary")).alias("ids_crc32")
    return shards.read_shards(spark, path).select("slot", "first_slot", checksum).join(shards.read_index(spark, path), "slot")
