"""Gap filling along time within a partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_down_up(df: DataFrame, partition_cols: list[str], order_cols: list[str], col: str) -> DataFrame:
    """Fill nulls from the nearest earlier value, else from the nearest later value."""
    before = (Window.partitionBy(*partition_cols).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = (Window.partitionBy(*partition_cols).orderBy(*order_cols)
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return df.withColumn(col, F.coalesce(F.last(col, ignorenulls=True).over(before),
                                         F.first(col, ignorenulls=True).over(after)))
