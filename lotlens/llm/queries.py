"""Each operator applied to its table in a folder of tables.

Every function takes ``(spark, data_dir)`` and returns one DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm import (context_tree, decontamination, language, neighbours, pseudonyms, quality,
                         repeated_passages, simhash, toxicity, url_trust)
from lotlens.llm.tables import read


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms: ``spark.lotlens.pseudonymKey``, or a public one for trials."""
    return spark.conf.get("spark.lotlens.pseudonymKey", "public trial key")


def _in_fold(id_col: str, folds: int) -> Column:
    """Whether a row is held out: its id's checksum leaves a remainder of two."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 2


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, begin, end, edits``."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced: ``doc_id, text, replaced``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark), count_col="replaced")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: ``doc_id, fingerprint, component_id``."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of each document: ``doc_id, severity, toxic``."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each document under a model of six sevenths of them.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.
    """
    return context_tree.score_texts(read(spark, data_dir, "documents"), _in_fold("doc_id", 7))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed: ``page_id, host, path, rule, verdict, trust, distrust``."""
    return url_trust.judge(read(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document by models of three quarters of them.

    ``doc_id, held_out, lang_pred, score, cross_entropy, known``.
    """
    docs = read(spark, data_dir, "documents")
    models = language.fit(docs.where(~_in_fold("doc_id", 4)))
    return language.identify(docs, models) \
        .select("doc_id", _in_fold("doc_id", 4).alias("held_out"), "lang_pred", "score", "cross_entropy", "known")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half of all documents drawn for their likeness to good ones: ``doc_id, log_weight, selected``."""
    return quality.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth: ``query_id, rank, vec_id, score``."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages of 20 words that stood earlier.

    ``doc_id, n_words, n_removed, kept_sha256``, the last the digest of the kept words.
    """
    kept = repeated_passages.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
