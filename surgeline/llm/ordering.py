"""Positions in a sorted order, without any task seeing a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.llm.storage import stored


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``position`` (from 0, ascending in ``order`` within each group) and
    ``group_rows``. Nulls come first; ``group`` columns must not be null.

    Rows are spread over ranges of the whole order, so a large group covers many partitions. A table
    with one row for each group of a partition then says how many of the group came before it.
    """
    placed = stored(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                    .withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}), "sorted-rows")
    runs = placed.groupBy("_part", *group).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*group)
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("_part", *group, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(whole).alias("group_rows"))
    return (placed.join(runs, ["_part", *group]).withColumn("position", F.col("_place") + F.col("_shift"))
            .drop("_part", "_place", "_shift"))
