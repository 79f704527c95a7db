"""reelscore: a Spark-native ratings analytics library.

It cleans raw movie-rating, catalogue and tag tables into typed tables, scores
items by recency, popularity and consistency, rolls those scores up to curated
tags and genres, turns them into percentage allocations of an investment and
summarises their distributions. Every operator is a lazy ``DataFrame ->
DataFrame`` function built from Spark's own column expressions, so the same
code runs on a laptop in ``local[*]`` mode or on a large cluster.

Sub-packages:

* ``functions``  - column expressions (time conversion, decay, scores, bins)
* ``sources``    - readers and writers of raw and cleaned tables
* ``operators``  - the relational building blocks (cleaning, statistics,
  tags, genres, distributions, sketches, merges, similarity)
* ``plans``      - named end-to-end jobs that read a folder of raw tables
* ``streaming``  - Structured Streaming versions of the ingest and rollups
"""

__version__ = "0.1.0"
