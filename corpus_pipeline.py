"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ferry.llm import language_id, line_dedup, mixing, packing, queries, simhash
from ferry.session import checkpoint_dir, remove_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language, which is filled in where it was missing; those without any letters go."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; whole copies have nothing left and go."""
    out = line_dedup.drop_repeated_passages(docs)
    return out.where("removed_lines = 0 OR trim(BOTH ' \t\r\n' FROM text) <> ''").select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ``doc_id``."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen so that good, poor and toxic text have their target shares of tokens."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return mixing.mix(docs, queries.domain_model(docs, labels), queries.MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4096."""
    return packing.pack(docs, queries.tokenizer_file(), capacity=4096)


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", remove_repeated_passages),
    ("SimHash near-dedup", remove_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again.

    A stage's result goes as soon as the next one is written; the last one stays.
    """
    folder = f"{checkpoint_dir(spark) or spark.conf.get('spark.sql.warehouse.dir')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
        docs = spark.read.parquet(path)
    return docs
