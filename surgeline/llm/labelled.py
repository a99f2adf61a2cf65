"""A bounded sample of labelled documents for training classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str, text_col: str, label_col: str,
                    max_rows: int) -> tuple[list[bytes], list[int]]:
    """Texts and labels (0/1) of at most ``max_rows`` labelled documents for which ``learn_from``
    holds, chosen by a hash of the id. Rows without an id or a label are left out, and so are
    repeats of an id; a null text counts as empty."""
    wanted = (labels.where(learn_from & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("labelled_id")).agg(F.max(label_col).alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(wanted), "labelled_id").dropDuplicates(["labelled_id"]).orderBy(F.xxhash64("labelled_id"), "labelled_id").collect())
    return [(row["text"] or "").encode() for row in rows], [int(row["label"]) for row in rows]
