"""Session helpers: where jobs write their tables and recommended settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.reelscore.output.dir"

# Settings recommended for large runs; ``build_session`` applies them and
# the README explains each one.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reelscore", **conf: str) -> SparkSession:
    """Create (or fetch) a session with the recommended settings.

    ``conf`` keys use underscores in place of dots, e.g.
    ``spark_sql_shuffle_partitions="2000"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages by writing there. The setting must name storage
    that every executor sees; the library never invents a machine-local one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS or object storage)"
        )
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder of the tables that jobs write.

    ``spark.reelscore.output.dir`` wins when set; otherwise tables go to a
    ``reelscore`` folder inside the shared checkpoint folder.
    """
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/reelscore"


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of one output table below :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def job_path(spark: SparkSession, folder: str, job: str, *parts: str) -> str:
    """Path of a table that ``job`` writes for the input ``folder``.

    Every job and input has a folder of its own, so no job replaces what another
    one returned.
    """
    source = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_path(spark, source, job, *parts)
