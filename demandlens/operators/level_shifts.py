"""Weeks in which a SKU's sales level changed lastingly, by the best cut of its series into runs.

The cost of a run is how far its weeks lie from its median, and every run
costs a fixed amount more, so a new one starts only where the level changes
for long enough. The cheapest cut is found by dynamic programming over the
possible starts of the last run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WEEKS = 4
RUN_COST = 5.0
MOST_WEEKS = 52
# Sums of costs closer than this are equal.
EQUAL = 1e-9


def run_costs(levels: np.ndarray) -> np.ndarray:
    """``costs[r, i, j]``: distance of weeks i..j-1 of row r from their median, for runs that are long enough."""
    rows, weeks = levels.shape
    costs = np.full((rows, weeks + 1, weeks + 1), np.inf)
    for length in range(LEAST_WEEKS, weeks + 1):
        runs = np.sort(np.lib.stride_tricks.sliding_window_view(levels, length, axis=1), axis=2)
        half = length // 2
        starts = np.arange(weeks - length + 1)
        costs[:, starts, starts + length] = runs[:, :, length - half :].sum(axis=2) - runs[:, :, :half].sum(axis=2)
    return costs


def best_starts(levels: np.ndarray) -> np.ndarray:
    """``starts[r, j]``: where the last run begins in the cheapest cut of the first j weeks of row r.

    Of equally cheap cuts, the one with the latest start is taken. It is -1
    where there are too few weeks for a run.
    """
    rows, weeks = levels.shape
    costs = run_costs(levels)
    least = np.full((rows, weeks + 1), np.inf)
    least[:, 0] = 0
    starts = np.full((rows, weeks + 1), -1)
    for end in range(LEAST_WEEKS, weeks + 1):
        totals = least[:, :end] + costs[:, :end, end] + RUN_COST
        least[:, end] = totals.min(axis=1)
        equal = totals <= least[:, end, None] + EQUAL
        latest = end - 1 - equal[:, ::-1].argmax(axis=1)
        starts[:, end] = np.where(np.isfinite(least[:, end]), latest, -1)
    return starts


def runs_of(starts: np.ndarray) -> list[tuple[int, int]]:
    """The runs ``(first week, end)`` of one row of ``best_starts``, oldest first."""
    end, runs = len(starts) - 1, []
    while end > 0 and starts[end] >= 0:
        runs.append((int(starts[end]), end))
        end = starts[end]
    return runs[::-1]


# Series handled at once; it bounds the memory of a task.
_ROWS = 256


def _shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for weeks, group in batch.groupby(batch["units"].str.len()):
            for at in range(0, len(group), _ROWS):
                part = group.iloc[at : at + _ROWS]
                units = np.array(part["units"].tolist(), float).reshape(len(part), weeks)
                for sku, last, row, starts in zip(part["sku_id"], part["last_day"], units, best_starts(np.sqrt(np.maximum(units, 0))), strict=True):
                    runs = runs_of(starts)
                    levels = [float(np.median(row[a:b])) for a, b in runs]
                    for (a, b), before, after in zip(runs[1:], levels, levels[1:], strict=False):
                        found.append((sku, last - dt.timedelta(days=7 * (weeks - a) - 1), b - a, before, after))
        yield pd.DataFrame(found, columns=["sku_id", "week_start", "weeks", "level_before", "level_after"])


def level_shifts(counted: DataFrame, anchor: dt.date) -> DataFrame:
    """One row per lasting change: its first day, how many weeks the new level held, and both median weekly units.

    A SKU's series runs from the week of its first record, at most 52 weeks
    back, to the week that ends at ``anchor``. Weeks without sales are 0. Square
    roots of the units are compared, so that busy SKUs don't change level
    with every fluctuation. Series too short for a run give no row.
    """
    units = [F.coalesce(F.sum(F.when(F.col("own_week") == w, F.col("goods_num"))), F.lit(0)).cast("double") for w in reversed(range(MOST_WEEKS))]
    series = counted.where("own_week >= 0").groupBy("sku_id").agg(F.max("own_week").alias("oldest_week"), F.array(*units).alias("units"))
    weeks = F.least(F.col("oldest_week") + 1, F.lit(MOST_WEEKS))
    series = series.where(weeks >= 2 * LEAST_WEEKS).select("sku_id", F.lit(anchor).alias("last_day"), F.slice("units", MOST_WEEKS + 1 - weeks, weeks).alias("units"))
    return series.mapInPandas(_shifts, "sku_id string, week_start date, weeks int, level_before double, level_after double")
