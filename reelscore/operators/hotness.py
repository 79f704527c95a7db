"""Recency-weighted "hotness" of ratings and of engagement counters.

Both decay by whole weeks with ``exp(-8 x^2)``, ``x = max(weeks - 1, 0)``, so
nothing decays within the first week and values vanish after about ten
weeks. Ages are counted in UTC calendar days up to the ``as_of`` date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.scoring import hotness_decay, rounded_weeks
from reelscore.functions.time import as_of_date, utc_date


def rating_hotness(ratings: DataFrame, as_of: str | _dt.datetime = "2018-09-26 07:59:09") -> DataFrame:
    """Each valid rating with ``weeks`` of age and ``hotness = max(ln r, 1) * decay``.

    The log is floored at 1; ratings of 0 or below have NULL hotness.
    """
    days = F.datediff(F.lit(as_of_date(as_of)), F.to_date("ts"))
    weeks = rounded_weeks(days)
    base = F.when(F.col("rating") > 0, F.greatest(F.ln("rating"), F.lit(1.0)))
    return ratings.withColumn("weeks", weeks).withColumn("hotness", base * hotness_decay("weeks"))


def latest_reading(counters: DataFrame) -> DataFrame:
    """Each movie's newest counter reading, whatever the arrival order.

    ``max`` of a struct led by ``snapshot_at`` picks the newest reading
    (readings with equal times are copies); it combines map-side like any
    aggregate, so no reading list is ever built. ``uploaded_at`` is any
    non-null value of the movie (all agree).
    """
    newest = F.max(
        F.struct("snapshot_at", "plays", "downloads", "likes", "favourites")
    ).alias("r")
    return counters.groupBy("movie_id").agg(newest, F.max("uploaded_at").alias("uploaded_at")).select(
        "movie_id",
        "uploaded_at",
        F.col("r.snapshot_at").alias("snapshot_at"),
        F.col("r.plays").alias("plays"),
        F.col("r.downloads").alias("downloads"),
        F.col("r.likes").alias("likes"),
        F.col("r.favourites").alias("favourites"),
    )


def engagement_hotness(latest: DataFrame, as_of: str | _dt.datetime = "2018-09-26 07:59:09") -> DataFrame:
    """Hotness of one reading per movie.

    ``s = plays + 2 downloads + 3 likes + 4 favourites``, ``base = ln(max(s, 1))``
    and the weekly decay from the UTC upload date. NULL counters or a
    missing upload time give NULL.
    """
    s = F.col("plays") + F.lit(2) * F.col("downloads") + F.lit(3) * F.col("likes") + F.lit(4) * F.col("favourites")
    days = F.datediff(F.lit(as_of_date(as_of)), utc_date("uploaded_at"))
    base = F.ln(F.greatest(F.col("weighted_count"), F.lit(1)).cast("double"))
    return (
        latest.withColumn("weighted_count", s)
        .withColumn("weeks", rounded_weeks(days))
        .select(
            "movie_id",
            "snapshot_at",
            "weighted_count",
            "weeks",
            (F.when(F.col("weighted_count").isNotNull(), base) * hotness_decay("weeks")).alias("hotness"),
        )
    )
