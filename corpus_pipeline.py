"""From raw documents to token ids: known languages, no copies, sources in proportion, encoded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dataloom.llm import byte_bpe, exact_dedup, language_id, mixing, simhash
from dataloom.llm.queries import weights_in_turn
from dataloom.session import load_table, written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a known language."""
    return language_id.drop_unidentified(docs, language_id.learn(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most 3 bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share, at most three epochs."""
    return mixing.mix(docs, weights_in_turn, max_epochs=3.0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, repeated as the mix asks."""
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_documents(docs, ranks).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is written and read again by the next."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
