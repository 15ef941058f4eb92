"""Settings of the forecast: dates, week frames, weights and factors.

Weeks run backwards from the anchor: week w of day d is
floor((anchor - d) / 7 days), so week 0 ends on the anchor and a larger week
number is older. The scoring frame covers weeks 0..7 and the training frame
weeks 7..14, whose label is week 0.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class ForecastSettings:
    # Forecast anchor: week 0 is the seven days ending on this date.
    anchor: dt.date = dt.date(2018, 3, 16)
    # Dates at which product age is measured for the two frames.
    train_age_date: dt.date = dt.date(2018, 3, 16)
    score_age_date: dt.date = dt.date(2018, 5, 7)
    # Number of newest weeks that are smoothed (weeks 0..14).
    history_weeks: int = 15
    # Weeks per frame and the first week of each frame.
    frame_weeks: int = 8
    score_offset: int = 0
    train_offset: int = 7
    # Recency weights of the decayed level on smoothed weeks offset..offset+7,
    # newest first. The training list weights week 12 by 5 and week 13 by 0,
    # which is how the original job computes it.
    score_level_weights: tuple[int, ...] = (13, 7, 6, 5, 4, 3, 2, 1)
    train_level_weights: tuple[int, ...] = (13, 7, 6, 5, 4, 5, 0, 1)
    # Multipliers of raw units of training weeks 8..14 (applied after smoothing).
    train_rescale: tuple[str, ...] = ("1.1", "1.2", "1", "0.6", "0.7", "0.8", "0.9")
    # Season factor by goods_season code; other codes and NULL give 1.
    season_factors: tuple[tuple[int, float], ...] = ((4, 0.5), (1, 0.9), (2, 0.9), (3, 0.9))
    # Multipliers that spread one weekly level over the five forecast weeks.
    horizon: tuple[float, ...] = (1.0, 1.3, 1.7, 2.23125, 0.74375)
    # Clicks of window i: the single week offset+i-1 (False) or a running sum (True).
    cumulative_clicks: bool = False
    # Boosted-tree model.
    n_trees: int = 70
    seed: int = 666
    max_depth: int = 3
    step_size: float = 0.1
    max_bins: int = 32
    # Partitions of the cached training set, at any size; raise it with the cluster.
    training_partitions: int = 8
    # Value that stands in for a missing feature when the model vector is built.
    missing_value: float = -1.0e9

    @property
    def level_divisor(self) -> int:
        return sum(self.score_level_weights)

    def rescale_decimals(self) -> list[Decimal]:
        return [Decimal(x) for x in self.train_rescale]

    def frame_offset(self, frame: str) -> int:
        return self.score_offset if frame == "score" else self.train_offset

    def level_weights(self, frame: str) -> tuple[int, ...]:
        return self.score_level_weights if frame == "score" else self.train_level_weights

    def age_date(self, frame: str) -> dt.date:
        return self.score_age_date if frame == "score" else self.train_age_date

    def at_anchor(self, anchor: dt.date) -> "ForecastSettings":
        """The same forecast replayed at another anchor, ages shifted alike."""
        shift = anchor - self.anchor
        return replace(
            self,
            anchor=anchor,
            train_age_date=self.train_age_date + shift,
            score_age_date=self.score_age_date + shift,
        )


FRAMES = ("score", "train")

DEFAULT_SETTINGS = ForecastSettings()

# The job with its two likely slips fixed: training weights equal the scoring
# weights, and clicks accumulate over the window like the other series.
CORRECTED_SETTINGS = replace(
    DEFAULT_SETTINGS,
    train_level_weights=DEFAULT_SETTINGS.score_level_weights,
    cumulative_clicks=True,
)
