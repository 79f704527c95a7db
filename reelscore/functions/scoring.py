"""Scoring formulas: yearly decay, popularity, excess and weekly hotness decay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decayed_rating(rating: Column | str, ts: Column | str, as_of_year: int) -> Column:
    """``rating / (as_of_year + 1 - year(ts))``; NULL for years after ``as_of_year``.

    A rating from the anchor year keeps its value, one from the year before is
    halved, and so on. The mean of decayed values is a plain mean, not a
    weighted one.
    """
    year = F.year(_col(ts))
    return F.when(year <= F.lit(as_of_year), _col(rating) / (F.lit(as_of_year + 1) - year))


def popularity_score(n_ratings: Column | str, avg_rating: Column | str) -> Column:
    """``ln(n_ratings) * avg_rating``: 0 for one rating, NULL for none."""
    return F.ln(_col(n_ratings)) * _col(avg_rating)


def excess_over(value: Column | str, threshold: float) -> Column:
    """Percentage by which ``value`` exceeds a positive ``threshold``."""
    if not threshold > 0:
        raise ValueError("threshold must be positive")
    t = float(threshold)
    return (_col(value) - F.lit(t)) / F.lit(t) * F.lit(100.0)


def rounded_weeks(days: Column | str) -> Column:
    """Whole weeks in an integer day count, rounded to the nearest integer.

    ``days / 7`` never ends in exactly one half for whole days, so rounding
    is ``floor((2 days + 7) / 14)``: plain arithmetic in generated code rather
    than a decimal rounding per row.
    """
    return F.floor((F.lit(2) * _col(days) + F.lit(7)) / F.lit(14.0)).cast("bigint")


def hotness_decay(weeks: Column | str) -> Column:
    """``exp(-8 x^2)`` with ``x = max(weeks - 1, 0)``: no decay within a week.

    NULL weeks stay NULL (``greatest`` alone would skip them).
    """
    w = _col(weeks)
    x = F.greatest(w - F.lit(1), F.lit(0)).cast("double")
    return F.when(w.isNotNull(), F.exp(F.lit(-8.0) * x * x))
