"""Readers and writers: round trips through fresh folders, partition pruning, CSV quirks.

Rows below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscore.operators import cleaning
from reelscore.sources import files


def test_parquet_round_trip_replaces_output(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="rt-"), "t")
    files.write_parquet(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), path)
    files.write_parquet(spark.createDataFrame([(3, "c")], "k long, v string"), path)
    assert [tuple(r) for r in files.read_parquet(spark, path).collect()] == [(3, "c")]


def test_csv_round_trip_with_header_quotes_and_arrays(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "report")
    df = spark.createDataFrame(
        [(1, 'Long Road, The "Cut"', ["Drama", "War"]), (2, None, [])],
        "movie_id long, title string, categories array<string>",
    )
    files.write_csv(df, path, single_file=True)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "movie_id,title,categories"
    schema = T.StructType(
        [
            T.StructField("movie_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("categories", T.StringType()),
        ]
    )
    back = {r.movie_id: r for r in files.read_csv(spark, path, schema).collect()}
    assert back[1].title == 'Long Road, The "Cut"' and back[1].categories == "Drama|War"
    assert back[2].title is None


def test_tag_dictionary_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="dict-")
    with open(os.path.join(folder, "genome-tags.csv"), "wb") as fh:
        fh.write(b"tagId,tag\n1, dark ,\n2,\"a, b\"\n2,A B\n3\nx,bad id\n4,caf\xe9\n")
    raw = files.read_tag_dictionary_csv(spark, os.path.join(folder, "genome-tags.csv"))
    got = {r.tag_id: r.tag_name for r in cleaning.tag_dictionary(raw).collect()}
    assert got[1] == "dark" and got[2] == "a, b" and 3 not in got
    assert got[4] == "caf�"


def test_partitioned_write_prunes_on_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="part-"), "members")
    df = spark.createDataFrame(
        [(1, "Drama", 1.0), (2, "Drama", 2.0), (3, "Sci-Fi", 3.0), (4, "Film-Noir", 4.0)],
        "movie_id long, category string, avg_rating double",
    )
    files.write_by_category(df, path)
    folders = sorted(f for f in os.listdir(path) if f.startswith("category="))
    assert folders == ["category=Drama", "category=Film-Noir", "category=Sci-Fi"]
    one = files.read_partition(spark, path, "category", "Sci-Fi")
    assert [(r.movie_id, r.category) for r in one.collect()] == [(3, "Sci-Fi")]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(category" in plan and "Sci-Fi" in plan
    assert sorted(r.movie_id for r in files.read_parquet(spark, path).collect()) == [1, 2, 3, 4]


def test_keyed_sample_is_repeatable_across_partitionings(spark):
    from reelscore.operators.profiling import sample_rows

    df = spark.range(0, 2000).withColumn("k", F.col("id") * 7)
    a = {r.id for r in sample_rows(df.repartition(3), 0.3, None, 5, key="k").collect()}
    b = {r.id for r in sample_rows(df.repartition(11), 0.3, None, 5, key="k").collect()}
    assert a == b and 450 < len(a) < 750
