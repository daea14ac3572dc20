"""Reports over a whole corpus: each reads its table, applies one operator and derives checksums."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm import (byte_bpe, collocations, embedding_dedup, exact_dedup, language_id, mixing, piece_bpe, secrets, sharding, simhash,
                          substring_dedup, token_counts, whitening)
from dataloom.operators.windows import sequence_number
from dataloom.session import load_table

# Weights that the sources take in turn, in order of their names.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 16


def exact_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one that stays for its text and the size of its group."""
    found = exact_dedup.exact_duplicates(load_table(spark, base, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def weights_in_turn(sources: DataFrame) -> DataFrame:
    """Weighs sources 5, 2, 1 and again 5, in order of their names by code point, null last."""
    turn = F.pmod(F.col("position") - 1, F.lit(len(SOURCE_WEIGHTS))).cast("int")
    weight = F.element_at(F.array(*[F.lit(w) for w in SOURCE_WEIGHTS]), turn + 1)
    return sequence_number(sources, ["source"], out="position").withColumn("weight", weight).drop("position")


def source_mix_report(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, at most three epochs."""
    mixed = mixing.mix_report(load_table(spark, base, "documents"), weights_in_turn, max_epochs=3.0)
    return mixed.withColumnRenamed("id", "doc_id")


def shard_report(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    placed = sharding.shard_documents(load_table(spark, base, "documents"), sharding.layout(SHARDS), sharding.layout(SHARDS + 1))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def simhash_report(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 bits apart."""
    found = simhash.near_duplicates(load_table(spark, base, "documents"), shingle=3, distance=3)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encoding_report(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with checksums of its token ids and of what they decode to.

    ``tokenizer_dir`` holds the rank file; the default is the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = byte_bpe.load_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return _encoding_digests(byte_bpe.encode_documents(load_table(spark, base, "documents"), ranks))


def _encoding_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def piece_encoding_report(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under a SentencePiece model, end id included, with checksums of ids and decoded text.

    ``tokenizer_dir`` holds the model; the default is the folder that ``TOKENIZER_DIR`` names.
    """
    model = piece_bpe.load_model(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return _encoding_digests(piece_bpe.encode_documents(load_table(spark, base, "documents"), model))


def language_report(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them by a checksum of the id."""
    docs = load_table(spark, base, "documents")
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    held_out = F.coalesce(part == 2, F.lit(False))
    model = language_id.learn(docs.where(~held_out))
    return language_id.predict(docs, model, F.col("doc_id"), held_out.alias("held_out"))


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """The secrets of every document: counts and checksum of the pattern matches, and all spans."""
    docs = load_table(spark, base, "documents")
    found = secrets.find_secrets(docs, secrets.learn(docs))

    def line(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    matches = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select(F.col("id").alias("doc_id"), *map(count, secrets.PATTERNS), F.sha2(line(matches).cast("binary"), 256).alias("base_sha256"),
                        line(F.col("spans")).alias("spans"))


def embedding_report(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings: cosine of at least 0.98 within a label."""
    found = embedding_dedup.near_vectors(load_table(spark, base, "embeddings"), min_cosine=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def whitening_report(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding along the 32 strongest components of all of them, scaled to variance 1."""
    return whitening.whiten(load_table(spark, base, "embeddings"), components=32).withColumnRenamed("id", "vec_id")


def collocation_report(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of every language: 2 to 4 words that occur 30 times or more."""
    return collocations.collocations(load_table(spark, base, "documents"), top=2000, least=30, covered=80)


def token_count_report(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pre-tokens and unigram tokens of every document; ``tokenizer_dir`` as in ``encoding_report``."""
    ranks = byte_bpe.load_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    counted = token_counts.count_tokens(load_table(spark, base, "documents"), ranks)
    return counted.withColumnRenamed("id", "doc_id")


def repeated_passage_report(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document repeat passages of 13 words from documents with smaller ids."""
    found = substring_dedup.drop_repeated_passages(load_table(spark, base, "documents"), window=13)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
