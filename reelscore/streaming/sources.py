"""File stream sources over a folder of raw tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelscore.schemas import RAW_SCHEMAS
from reelscore.sources.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` is a folder of files rather than one file."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return False
    base = path.rstrip("/").split("://")[-1].lstrip("/")
    return any(f.split("://")[-1].lstrip("/").rstrip("/") != base for f in files)


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the files of raw table ``name`` in ``folder`` with its declared schema.

    A table stored as a folder (``name.parquet/`` with part files) is
    streamed as that folder; otherwise the files named ``name*.parquet`` in
    ``folder`` are. Files are picked up in modification order; each
    micro-batch takes at most ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)
