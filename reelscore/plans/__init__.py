"""Named end-to-end jobs.

Each job is a function ``job(spark, folder, **params) -> DataFrame`` that reads
the raw tables in ``folder`` (one Parquet file per table, see
``reelscore.sources.tables``) and returns its result lazily, except for the
writes a job is defined to make.
"""
