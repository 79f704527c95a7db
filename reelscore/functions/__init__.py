"""Column expressions shared by the operators."""

from reelscore.functions.binning import left_open_bin, bins_frame
from reelscore.functions.scoring import (
    decayed_rating,
    excess_over,
    hotness_decay,
    popularity_score,
    rounded_weeks,
)
from reelscore.functions.time import (
    epoch_ntz,
    epoch_to_ntz,
    month_start,
    ntz_to_epoch_ms,
    utc_date,
)

__all__ = [
    "bins_frame",
    "decayed_rating",
    "epoch_ntz",
    "epoch_to_ntz",
    "excess_over",
    "hotness_decay",
    "left_open_bin",
    "month_start",
    "ntz_to_epoch_ms",
    "popularity_score",
    "rounded_weeks",
    "utc_date",
]
