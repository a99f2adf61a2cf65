"""The corpus operators with production parameters, over a folder of tables.

Every function takes ``(spark, folder)``, reads ``folder/<table>.parquet`` whole and returns one
result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.byte_bpe import encode_documents
from surgeline.llm.curve_shards import curve_shards
from surgeline.llm.decontamination import leaked_passages
from surgeline.llm.digest_index import DigestIndex, bucket_count
from surgeline.llm.host_reputation import Rule, judge_urls, url_parts
from surgeline.llm.labelled import held_out
from surgeline.llm.markov_model import language_model_scores
from surgeline.llm.near_duplicates import near_duplicates
from surgeline.llm.personal_data import PATTERNS, personal_data, spans_of
from surgeline.llm.piece_counts import piece_counts
from surgeline.llm.quality_network import quality_scores, train_quality
from surgeline.llm.storage import shared_path
from surgeline.llm.toxicity import toxicity_scores, train_toxicity
from surgeline.sources.tables import read_table

URL_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece counts of every document, to budget training tokens."""
    return piece_counts(read_table(spark, folder, "documents"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another, by a new digest index filled with all of them."""
    docs = read_table(spark, folder, "documents")
    index = DigestIndex(spark, shared_path(spark, "digest-index"), bucket_count(docs.count()))
    return index.add(docs)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    return encode_documents(read_table(spark, folder, "documents"), with_ids=False)


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, also with light edits."""
    return leaked_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data(read_table(spark, folder, "documents"))
    kinds = [*PATTERNS, "secret"]
    spans = F.concat("certain", "added")
    ordered = F.concat(*(F.array_sort(spans_of(spans, k)) for k in kinds))
    joined = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(F.size(spans_of(F.col("certain"), k)).cast("long").alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(joined(F.col("certain")), 256).alias("base_sha256"), joined(ordered).alias("spans"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page. A page's address ends in the id of its document, whose labels say
    whether the page turned out bad (low quality or toxic)."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    host, path = url_parts(F.col("url"))
    labels = read_table(spark, folder, "labels").select("doc_id", F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0).alias("bad"))
    outcomes = (pages.select(host.alias("host"), F.regexp_extract(path, r"/([0-9]+)(?:/|\.html)?$", 1).try_cast("bigint").alias("doc_id"))
                .join(labels, "doc_id").select("host", "bad"))
    return judge_urls(pages, outcomes, URL_RULES)


def _labelled_scores(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from three quarters of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return _labelled_scores(quality_scores(docs, train_quality(docs, labels, ~held_out("doc_id", 4, 2))), 4, 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return _labelled_scores(toxicity_scores(docs, train_toxicity(docs, labels, ~held_out("doc_id", 3, 1))), 3, 1)


def document_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document by a hidden Markov model of six sevenths of them."""
    return language_model_scores(read_table(spark, folder, "documents"), held_out("doc_id", 7, 2))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal row counts, each with a narrow range of source, language, length
    and id, so that filters on any of them skip most shards."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                         F.crc32(text).alias("text_crc32"))
    return curve_shards(docs, ["source", "lang", "n_chars", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
