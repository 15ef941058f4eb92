"""Croston's method for demand that comes in rare weeks, with the Syntetos-Boylan correction.

The method tracks two things over the weeks in which a SKU sold: the usual
size of such a week's sales, and the usual gap between two such weeks. Their
quotient is the mean weekly demand. It is a little too high, because the gap
stands in the divisor, and the correction takes that off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight of a new observation in both averages.
SMOOTHING = 0.1
# The correction: 1 - SMOOTHING / 2.
CORRECTION = 0.95


def sold_weeks(weekly: DataFrame, recent: int) -> DataFrame:
    """Per SKU: its oldest week, the weeks with positive units (oldest first) and the units of weeks 0..recent-1.

    Takes one row per SKU and week. A SKU has at most one entry per week of
    its history, so the arrays stay short.
    """
    sold = F.when(F.col("goods_num") > 0, F.struct(F.col("own_week").alias("week"), F.col("goods_num").cast("double").alias("units")))
    units = [F.coalesce(F.sum(F.when(F.col("own_week") == w, F.col("goods_num"))), F.lit(0)) for w in range(recent)]
    return weekly.groupBy("sku_id").agg(
        F.max("own_week").alias("oldest_week"),
        F.sort_array(F.collect_list(sold), asc=False).alias("sold"),
        F.array(*units).alias("recent"),
    )


def demand_rate(sold: Column, anchor_week: Column) -> Column:
    """Struct ``(size, gap, rate)`` at the end of ``anchor_week``, from weeks sold up to then.

    Both averages start as the plain means over that history, which runs from
    the first sold week, and take up each later sold week in order. Size and
    gap are NULL and the rate is 0 where nothing was sold.
    """
    past = F.filter(sold, lambda x: x["week"] >= anchor_week)
    first = F.get(past, 0)["week"]
    weeks = F.nullif(F.size(past), F.lit(0))
    total = F.aggregate(past, F.lit(0.0), lambda total, x: total + x["units"])
    start = F.struct((total / weeks).alias("size"), ((first - anchor_week + 1) / weeks).alias("gap"), first.alias("last"))

    def take_up(state: Column, x: Column) -> Column:
        size = state["size"] + SMOOTHING * (x["units"] - state["size"])
        gap = state["gap"] + SMOOTHING * ((state["last"] - x["week"]) - state["gap"])
        return F.struct(size.alias("size"), gap.alias("gap"), x["week"].alias("last"))

    later = F.filter(past, lambda x: x["week"] < first)
    return F.aggregate(
        later,
        start,
        take_up,
        lambda s: F.struct(s["size"].alias("size"), s["gap"].alias("gap"), F.coalesce(CORRECTION * s["size"] / s["gap"], F.lit(0.0)).alias("rate")),
    )
