"""From raw documents to packed training sequences.

Each stage takes (spark, documents, table folder) and returns what it keeps.
All stages but the last return documents with their columns; every result is
written before the next stage reads it, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridframes.llm import decontamination, language, near_duplicates, packing, secrets
from gridframes.plans.materialize import Workspace


def in_a_known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with a language: only texts without a letter go, whatever language the model finds."""
    return language.keep_identified(docs, language.learn(docs, "doc_id", "text", "lang"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def with_secrets_redacted(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secrets.redact(docs, length_column="n_chars" if "n_chars" in docs.columns else None)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", in_a_known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_text),
    ("secrets", with_secrets_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``base``."""
    work = Workspace(spark, "corpus")
    rows = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES:
        kept = work.keep(stage(spark, rows, base))
        if hasattr(rows, "_workspace_path"):
            work.drop(rows)
        rows = kept
    return rows
