"""Text expressions used to build model feature names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_feature_name(metric_name, org_name) -> Column:
    """Model-safe name of a (metric, organisation) pair.

    Parentheses are removed from the metric name, the organisation name follows after a space,
    spaces and '&' become '.', every other ASCII punctuation character becomes '.', and a name
    starting with a digit gets an 'X' in front. Case is kept.
    """
    m = F.col(metric_name) if isinstance(metric_name, str) else metric_name
    o = F.col(org_name) if isinstance(org_name, str) else org_name
    name = F.concat(F.regexp_replace(m, r"[()]", ""), F.lit(" "), o)
    name = F.regexp_replace(name, r"[ &]", ".")
    name = F.regexp_replace(name, r"\p{Punct}", ".")
    return F.when(name.rlike(r"^[0-9]"), F.concat(F.lit("X"), name)).otherwise(name)


def count_char(col, char: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (F.length(c) - F.length(F.replace(c, F.lit(char), F.lit("")))).cast("int")
