"""Ready-made jobs over a folder of tables, one for each text and vector operator.

Every job reads its whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import (
    divergence, exact_dedup, language_id, length_buckets, licenses, line_dedup, mixing, packing, secrets, simhash, toxicity,
    vector_search, whitening,
)

#: Target shares of tokens: good prose, poor text and toxic text; the last two are upper limits.
MIX = {"good": 0.92, "poor": 0.05, "toxic": 0.03}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer, by default the word tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth vector, over all vectors."""
    vectors = _table(spark, sf_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and decision for every document; a quarter of the labels is held out."""
    docs = _table(spark, sf_dir, "documents")
    held_out = language_id.held_out(2, 4)
    labels = _table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit(docs.select("doc_id", "text", "lang").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.DECISION).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, with spans; a fifth of the documents is held out of learning."""
    docs = _table(spark, sf_dir, "documents")
    held_out = language_id.held_out(0, 5)
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4096."""
    return packing.pack(_table(spark, sf_dir, "documents"), tokenizer_file(), capacity=4096)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the known patterns, and all spans as text."""
    found = secrets.find_secrets(_table(spark, sf_dir, "documents"))
    counts = [secrets.count_kind(F.col("base_spans"), kind).alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.span_text(F.col("base_spans")), 256).alias("base_sha256"),
        secrets.span_text(F.array_sort(F.concat("base_spans", "random_spans"))).alias("spans"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.drop_repeated_passages(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = _table(spark, sf_dir, "documents")
    return licenses.find_licenses(docs, licenses.fit(docs))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal text."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with fingerprints at most four bits apart."""
    return simhash.near_duplicate_groups(_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)


def domain_model(docs: DataFrame, labels: DataFrame) -> mixing.DomainModel:
    """Learn the domains good, poor and toxic from the labels of quality and toxicity."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor"))
    return mixing.fit_domains(docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text have their target shares."""
    docs = _table(spark, sf_dir, "documents")
    return mixing.document_rates(docs, domain_model(docs, _table(spark, sf_dir, "labels")), MIX)


def diverging_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one off."""
    return divergence.source_divergence(_table(spark, sf_dir, "documents"))


def unpadded_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens cut into sequences whose lengths are powers of two, up to 2048."""
    return length_buckets.cut_documents(_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=2048)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector along the eight main components of all, each with variance 1."""
    whitened = whitening.whiten(_table(spark, sf_dir, "embeddings"), components=8)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
