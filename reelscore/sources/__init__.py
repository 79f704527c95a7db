"""Readers and writers of raw and cleaned tables."""

from reelscore.sources.files import (
    read_csv,
    read_parquet,
    read_partition,
    read_tag_dictionary_csv,
    write_by_category,
    write_csv,
    write_parquet,
)
from reelscore.sources.tables import read_raw, table_path

__all__ = [
    "read_csv",
    "read_parquet",
    "read_partition",
    "read_raw",
    "read_tag_dictionary_csv",
    "table_path",
    "write_by_category",
    "write_csv",
    "write_parquet",
]
