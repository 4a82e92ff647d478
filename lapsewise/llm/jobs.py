"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.llm import (
    chunked_tokens, line_copies, quality_classifier, repeated_passages, sequence_packing, shard_table, shingle_join, source_mix,
    token_shards, vector_copies, vector_search,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copies_of_vectors(spark, data_dir):
    return vector_copies.near_copies(_table(spark, data_dir, "embeddings"))


def stored_tokens(spark, data_dir):
    return token_shards.stored_report(_table(spark, data_dir, "documents"))


def nearest_vectors(spark, data_dir):
    """Every twentieth vector asks for its neighbours among all."""
    embeddings = _table(spark, data_dir, "embeddings")
    return vector_search.nearest(embeddings, embeddings.where("vec_id % 20 = 0"))


def packed_sequences(spark, data_dir):
    return sequence_packing.packing_report(_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark, data_dir):
    return repeated_passages.removal_report(_table(spark, data_dir, "documents"))


def mixed_sources(spark, data_dir):
    return source_mix.mix_report(_table(spark, data_dir, "documents"))


def repeated_line_removal(spark, data_dir):
    return line_copies.line_report(_table(spark, data_dir, "documents"))


def document_quality(spark, data_dir):
    return quality_classifier.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_shards(spark, data_dir):
    return shard_table.document_shards(_table(spark, data_dir, "documents"))


def linked_documents(spark, data_dir):
    return shingle_join.linked_documents(_table(spark, data_dir, "documents"))


def tokens_and_back(spark, data_dir):
    return chunked_tokens.round_trip_report(_table(spark, data_dir, "documents"))
