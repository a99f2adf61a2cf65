"""Table sources: typed readers for the project's tables.

Each table is a Parquet dataset under a base folder (``<base>/<name>.parquet``); readers select
columns lazily so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six-column readings schema, as stored by the ingest job.
READINGS_SCHEMA = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("metrics_id", T.LongType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metrics_org", T.StringType()),
    T.StructField("org_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

API_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("metric_codes", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pressure_readings").select(*READING_COLUMNS)


def ed_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ed_visits")


def ambulance_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ambulance_incidents")


def api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def metric_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_lookup")


def org_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "org_lookup")


def clean_name(name: str) -> str:
    """A column name in lower snake case: letters and digits stay, anything else becomes one underscore."""
    words = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    return re.sub(r"[^0-9a-z]+", "_", words.lower()).strip("_")


def read_lookup_csv(spark: SparkSession, path: str, code_type: str = "string") -> DataFrame:
    """(code, name) of a lookup kept as CSV with a header, whatever the case, spacing and order of its
    columns and whatever further columns it has. Codes that are not of ``code_type`` become null."""
    table = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True)
    table = table.toDF(*map(clean_name, table.columns))
    return table.select(F.col("code").try_cast(code_type).alias("code"), "name")


def forecast_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "forecast_scores")


def holiday_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "holiday_calendar")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file becomes a glob
    matching just that file, so its parent folder serves as the stream's base folder."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path
