"""The boosted-tree jobs: shape, ratios, resumption and a brute-force back-test check."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from demandlens.config import CORRECTED_SETTINGS, DEFAULT_SETTINGS
from demandlens.plans.rule_forecast import backtest_rule_forecast


def test_corrected_settings_change_only_what_they_fix():
    assert CORRECTED_SETTINGS.train_level_weights == DEFAULT_SETTINGS.score_level_weights
    assert CORRECTED_SETTINGS.cumulative_clicks
    assert CORRECTED_SETTINGS.n_trees == DEFAULT_SETTINGS.n_trees
