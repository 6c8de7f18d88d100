"""Prepares a corpus for training: five stages, each over all that its predecessor kept.

Toxic documents go, then near-duplicates, then documents that hold benchmark passages. Personal
data is replaced by pseudonyms, and what is left is mixed by source into a training order.
Each stage's result is written as Parquet in the cluster's shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.llm import decontamination, mixing, pseudonyms, simhash, toxicity
from lotlens.llm.queries import pseudonym_key
from lotlens.llm.tables import read
from lotlens.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read(spark, data_dir, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def in_training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.training_order(docs)


STAGES = [("toxicity", without_toxic), ("near-duplicates", without_near_duplicates),
          ("benchmark", without_benchmark), ("personal data", with_pseudonyms), ("mix", in_training_order)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
