"""Session helpers: a sensible SparkSession for batch jobs and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps stay zone-free and AQE re-plans shuffles.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "surgeline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the base settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises if the cluster names none."""
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(folder)
    return folder
