"""Grouping of tables with far more rows than a task can hold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 500_000


def spread(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` of about ``rows`` rows, shuffled by ``keys`` into parts of at most ``PART_ROWS`` on average.

    A grouping by ``keys`` then needs the same memory per task however large the table is. Without it,
    tasks group while they read, and one file block can hold tens of millions of compressed readings.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / PART_ROWS)), *keys)


def latest_values(df: DataFrame, keys: list[str], time: str, value: str, rows: int) -> DataFrame:
    """(keys, time, value) at the latest ``time`` of each key; of several values at that time the
    greatest, null only if all are null. ``time`` must not be null; ``rows`` as for :func:`spread`."""
    stamps = spread(df.select(*keys, time, value), keys, rows).groupBy(*keys, time).agg(F.max(value).alias(value))
    return stamps.groupBy(*keys).agg(F.max(time).alias(time), F.max_by(value, time).alias(value))
