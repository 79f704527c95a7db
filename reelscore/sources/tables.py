"""Access to a folder of raw input tables, as Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscore.schemas import RAW_SCHEMAS
from reelscore.sources.files import path_exists, read_csv

# Names of the CSV files in a MovieLens download.
CSV_FILES = {
    "ratings": "ratings.csv",
    "movies": "movies.csv",
    "user_tags": "tags.csv",
    "genome_tags": "genome-tags.csv",
    "genome_scores": "genome-scores.csv",
}


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan raw table ``name`` with its declared schema.

    ``<name>.parquet`` is read if it exists, else the table's CSV file, whose
    columns are taken by position. Declaring the schema keeps every job on the
    same types whatever the files say, and lets Catalyst prune columns and push
    filters into the Parquet scan.
    """
    parquet = table_path(folder, name)
    csv = f"{folder.rstrip('/')}/{CSV_FILES.get(name, name + '.csv')}"
    if not path_exists(spark, parquet) and path_exists(spark, csv):
        return read_csv(spark, csv, RAW_SCHEMAS[name])
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(parquet)
