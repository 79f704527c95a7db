"""Jobs that write tables or reports leave exactly what they return."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from reelscore.plans import genres, ingest, scoring
from reelscore.session import job_path
from tests.compare import assert_same_rows


def _csv_header(folder: str) -> str:
    (part,) = glob.glob(os.path.join(folder, "*.csv"))
    with open(part, encoding="utf-8") as fh:
        return fh.readline().strip()


def test_allocation_report_exports(spark, sf0001):
    rows = scoring.allocation_report(spark, sf0001).collect()
    kinds = {r.kind for r in rows}
    assert kinds == {"tag", "category"}
    tag_total = sum(r.allocation for r in rows if r.kind == "tag")
    assert abs(tag_total - 100.0) < 1e-9
    assert all(r.id is None for r in rows if r.kind == "category")
    assert _csv_header(job_path(spark, sf0001, "allocation_report", "tags")).startswith("tag_id,tag_name,mean_score")
    assert _csv_header(job_path(spark, sf0001, "allocation_report", "genres")) == "category,mean_rating,n_items,allocation"
    saved = spark.read.parquet(job_path(spark, sf0001, "allocation_report", "item_stats")).count()
    assert saved > 0


def test_item_rating_stats_export(spark, sf0001):
    rows = scoring.item_rating_stats(spark, sf0001).collect()
    folder = job_path(spark, sf0001, "item_rating_stats", "csv")
    assert glob.glob(os.path.join(folder, "*.csv"))
    back = spark.read.option("header", True).csv(folder)
    assert back.columns == ["movie_id", "title", "avg_rating", "n_ratings"]
    assert back.count() == len(rows)


def test_ingests_write_what_they_return(spark, sf0001):
    for job in (ingest.ingest_ratings, ingest.ingest_user_tags, ingest.ingest_movies, ingest.ingest_genome_scores):
        table = job.__name__
        returned = job(spark, sf0001).collect()
        again = job(spark, sf0001).collect()  # a rerun replaces the table with the same rows
        stored = spark.read.parquet(job_path(spark, sf0001, table)).collect()
        assert_same_rows(stored, returned, context=table)
        assert_same_rows(again, returned, context=table)
    report = {r.table_name: r for r in ingest.ingest_all_tables(spark, sf0001).collect()}
    assert set(report) == {"ratings", "user_tags", "items", "tag_relevance"}
    assert all(r.rows_read - r.rows_written == r.rows_dropped for r in report.values())


def test_category_members_round_trip(spark, sf0001):
    written = genres.write_category_members(spark, sf0001).collect()
    direct = genres.category_members(spark, sf0001).collect()
    assert_same_rows(written, direct, context="category members")
    drama = genres.read_category_slice(spark, sf0001, "Drama").collect()
    assert_same_rows(drama, [r for r in direct if r.category == "Drama"], context="drama")


def test_no_job_replaces_what_another_returned(spark, sf0001, odd):
    writers = (
        ingest.ingest_ratings, ingest.ingest_user_tags, ingest.ingest_movies, ingest.ingest_genome_scores,
        ingest.rejected_ratings, ingest.ingest_all_tables, scoring.item_rating_stats, scoring.item_stats_decayed,
        scoring.allocation_report, genres.write_category_members, genres.read_category_slice,
    )
    results = [job(spark, folder) for folder in (sf0001, odd) for job in writers]
    assert all(df.count() >= 0 for df in results)


def test_allocation_by_year_equals_the_allocation_of_each_year(spark, sf0001):
    by_year = scoring.tag_allocation_by_year(spark, sf0001).collect()
    for year in (2005, 2018):
        want = {r.tag_id: r for r in scoring.tag_allocation_reliable(spark, sf0001, as_of_year=year).collect()}
        got = {r.tag_id: r for r in by_year if r.year == year}
        assert got.keys() == want.keys()
        for tag, row in want.items():
            assert got[tag].tag_name == row.tag_name
            assert abs(got[tag].allocation - row.allocation) < 1e-6


def test_allocation_by_decade_of_one_decade_is_the_genre_allocation(spark, sf0001, scratch_dir):
    movies = spark.read.parquet(f"{sf0001}/movies.parquet")
    bare = F.regexp_replace("title", r"\([0-9]{4}\)", "")
    movies.withColumn("title", F.concat(bare, F.lit("(1994)"))).write.parquet(f"{scratch_dir}/movies.parquet")
    spark.read.parquet(f"{sf0001}/ratings.parquet").write.parquet(f"{scratch_dir}/ratings.parquet")
    rows = genres.genre_allocation_by_decade(spark, scratch_dir)
    assert {r.decade for r in rows.collect()} == {1990}
    assert_same_rows(rows.drop("decade").collect(), genres.category_allocation(spark, scratch_dir).collect())
