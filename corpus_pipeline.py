"""Corpus preparation from raw documents to token ids.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps, with
the columns it was given; the last one returns token ids.  ``run`` writes the
result of every stage to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.llm.byte_pairs import read_tokenizer, round_trip
from diamondmart.llm.decontamination import without_leaks
from diamondmart.llm.near_duplicates import near_duplicates
from diamondmart.llm.secrets import without_secrets
from diamondmart.llm.toxicity import fit, held_out, score
from diamondmart.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.5 or more; the model learns from ``labels``."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return docs.where(score(F.col("text"), fit(docs, labels)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``, exact or with few edits."""
    return without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts, nested ones too; every document stays."""
    clean = docs.withColumn("text", without_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    both = docs.select("doc_id", "text", round_trip(F.col("text"), read_tokenizer()).alias("both"))
    return both.select("doc_id", F.col("both.ids").alias("token_ids"), F.size("both.ids").cast("long").alias("n_tokens"),
                       (F.col("both.decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
