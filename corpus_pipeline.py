"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept and works on all of them.
``run`` writes each stage's result under ``spark.checkpoint.dir`` and reads it back for the
next. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import line_copies, quality_classifier, sequence_packing, shingle_join, source_mix
from lapsewise.llm.workspace import kept

# Share of a document's characters in lines of one earlier document that makes it a copy of that one.
COPY_SHARE = 0.7
# Longer than most documents, so that few are cut where a block drawn for the mix ends.
MIX_BLOCK_WORDS = 1024


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars for the text as it is now."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the folder's labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.with_quality(docs, quality_classifier.train(docs, labels))
    return scored.where(F.col("score") >= quality_classifier.ACCEPTED).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that repeat an earlier one; documents of which nothing else was left go.

    Copies of one document stay whole for the next stage, which keeps one of them.
    """
    left = line_copies.without_line_copies(docs, copy_share=COPY_SHARE)
    return _measured(left.where("n_removed = 0 or btrim(text, ' \\t\\n\\r') != ''"), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group linked by common shingles."""
    return shingle_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the amounts that the sources' weights ask for; one taken twice or with gaps has several rows."""
    return _measured(source_mix.mixed_documents(docs, block_words=MIX_BLOCK_WORDS), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and places in the training sequences."""
    return sequence_packing.packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
