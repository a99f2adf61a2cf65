"""Cleans a documents table for language-model training and encodes it.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``, works on what the stage
before it kept and returns the documents it keeps, with their columns; the last returns token ids.
``run`` applies them all to ``folder/documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.byte_bpe import encode_documents
from surgeline.llm.decontamination import leaked_passages
from surgeline.llm.digest_index import DigestIndex, bucket_count
from surgeline.llm.labelled import held_out
from surgeline.llm.near_duplicates import near_duplicates
from surgeline.llm.storage import shared_path, stored
from surgeline.llm.toxicity import train_toxicity, without_toxic
from surgeline.sources.tables import read_table


KEY = "document_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row: its id, or its place in the order of ids where some are
    missing or repeated."""
    if docs.where("doc_id IS NULL").isEmpty() and docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn(KEY, F.col("doc_id"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.withColumn(KEY, F.monotonically_increasing_id()), "keyed-documents")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not among the ``doc_id`` of ``dropped``."""
    keys = stored(dropped.select(F.col("doc_id").alias(KEY)).distinct(), "dropped-keys")
    return docs.join(keys, KEY, "left_anti").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are toxic with a probability of 0.7 or more."""
    return without_toxic(docs, train_toxicity(docs, read_table(spark, folder, "labels"), ~held_out("doc_id", 3, 1)))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    docs = _keyed(docs)
    index = DigestIndex(spark, shared_path(spark, "digest-index"), bucket_count(docs.count()))
    return _without(docs, index.add(docs, KEY).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    docs = _keyed(docs)
    return _without(docs, near_duplicates(docs, KEY, percent=80).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _keyed(docs)
    return _without(docs, leaked_passages(docs, read_table(spark, folder, "benchmark"), KEY))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with their count and digests."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``; what a stage keeps is written to the shared
    folder before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
