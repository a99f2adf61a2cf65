"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one row for each distinct text
seen so far. A new batch is reduced to one row per digest, sort-merge anti-joined with the index
bucket by bucket, so the index itself is never shuffled, and what is new is appended.
"""

from __future__ import annotations

import hashlib
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.storage import exists, stored

WHITESPACE = " \t\n\x0b\x0c\r"
DIGESTS_PER_BUCKET = 1_000_000


def bucket_count(documents: int) -> int:
    """Buckets for an index that starts with this many documents: a power of two, 4 at least."""
    return max(4, 1 << math.ceil(math.log2(max(1, documents / DIGESTS_PER_BUCKET))))


class DigestIndex:
    """The index stored at ``path``, a folder that all executors share. An index that exists there
    is opened with the number of buckets it was made with, which a small table beside it holds;
    otherwise a new one gets ``buckets`` buckets."""

    SCHEMA = "digest binary, keep_id bigint, batch string"

    def __init__(self, spark: SparkSession, path: str, buckets: int = 4):
        layout = f"{path}-layout"
        if exists(spark, layout):
            buckets = spark.read.parquet(layout).first()["buckets"]
        else:
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(layout)
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:24]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({self.SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
        """Deduplicate ``docs`` within itself and against the index, and append its new texts.

        Name the ``batch`` if the job may be stopped before its result is saved: the same documents
        added again under that name get the same result, because what the batch itself left in the
        index doesn't count as known.

        Texts are equal when identical after deleting ASCII white space; null counts as empty. Of
        equal texts in the batch, the one with the most code points in its original form stays,
        then the smallest id. If the index already holds the text, its id stays and the whole batch
        group goes. Returns one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``
        (rows of this batch with the text), ``kept`` and ``text_sha256``. Rows that repeat an id
        and a text are all marked like that id; ids are integers, and a row without one stays only
        if no other row has its text. Other columns are ignored.
        """
        text = F.coalesce(F.col(text_col), F.lit(""))
        digests = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.char_length(text).alias("n_chars"),
                                     F.unhex(F.sha2(F.translate(text, WHITESPACE, "").cast("binary"), 256)).alias("digest")), "digests")
        order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
        groups = stored(digests.groupBy("digest").agg(F.min(order)["doc_id"].alias("new_id"), F.count("*").alias("group_size")), "digest-groups")
        batch = batch or uuid.uuid4().hex
        known = self.rows().where(F.col("batch") != batch).select("digest", F.col("keep_id").alias("known_id"), F.lit(True).alias("known"))
        decided = stored(groups.join(known.hint("merge"), "digest", "left"), "digest-decisions")
        fresh = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        (fresh.select("digest", F.col("new_id").alias("keep_id"), F.lit(batch).alias("batch")).repartition(self.buckets, "digest")
         .write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest").mode("append").saveAsTable(self.table))
        keep = F.when(F.col("known"), F.col("known_id")).otherwise(F.col("new_id"))
        return (digests.join(decided, "digest")
                .select("doc_id", keep.alias("keep_id"), "group_size",
                        (F.col("known").isNull() & F.col("doc_id").eqNullSafe(keep)).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256")))
