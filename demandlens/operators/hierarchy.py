"""Statistics of a SKU's group: goods, brand, top category, category path.

Group totals are an aggregate per key joined back to the rows, not a window
over the key: a window sends a whole group to one task, while the aggregate
combines partial sums map-side, so even a key holding a third of all rows
costs only one small row per task before the shuffle. The join back is an
equi-join on the key and the window (frame, i), which spreads a hot key over
sixteen join keys; adaptive execution broadcasts the aggregate when it is
small at run time and splits skewed join partitions otherwise.

Rules: groups hold the rows given (target SKUs); a NULL key gets a NULL
total; a group of only NULL values totals 0; shares are NULL when either
side is NULL or the total is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.ratios import safe_ratio


def group_totals(
    rows: DataFrame,
    key: str,
    values: dict[str, str],
    by: Sequence[str] = ("frame", "i"),
    means: dict[str, str] | None = None,
) -> DataFrame:
    """``total_name = sum(value)`` per (key, by...) for each ``values`` item.

    ``means`` adds averages of non-NULL values the same way.
    """
    aggs = [F.coalesce(F.sum(v), F.lit(0.0)).cast("double").alias(t) for t, v in values.items()]
    for t, v in (means or {}).items():
        aggs.append(F.avg(F.col(v).cast("double")).alias(t))
    return rows.where(F.col(key).isNotNull()).groupBy(key, *by).agg(*aggs)


def with_group_totals(
    rows: DataFrame,
    key: str,
    values: dict[str, str],
    by: Sequence[str] = ("frame", "i"),
    means: dict[str, str] | None = None,
) -> DataFrame:
    """Add the ``group_totals`` of a row's group to every row."""
    return rows.join(group_totals(rows, key, values, by, means), [key, *by], "left")


def share(value: str, total: str):
    return safe_ratio(F.col(value), F.col(total))


def group_share(rows: DataFrame, key: str, value: str, total_name: str, by=("frame", "i")) -> DataFrame:
    """Rows with the group total of ``value`` and the row's share of it."""
    out = with_group_totals(rows, key, {total_name: value}, by)
    return out.withColumn("share", share(value, total_name))


def path_stats(rows: DataFrame, value: str = "sales_win", by=("frame", "i")) -> DataFrame:
    """Path total and mean, the row's share of the total and its gap to the mean."""
    out = with_group_totals(rows, "cat_path", {"path_total": value}, by, means={"path_mean": value})
    return out.withColumn("share", share(value, "path_total")).withColumn(
        "gap", F.col(value).cast("double") - F.col("path_mean")
    )


def value_ranks(rows: DataFrame, group: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """Ascending rank of every distinct ``value`` within ``group``, ties sharing their mean position.

    The rank of v is (rows below v) + (rows equal to v + 1) / 2. It is
    computed from a histogram of distinct values per group, so the sort
    runs over distinct values, not rows, and a group holding a third of all
    rows is still a short sort. NULL values have no rank.
    """
    group = list(group)
    hist = rows.where(F.col(value).isNotNull()).groupBy(*group, value).agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return hist.withColumn("_below", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(
        *group,
        value,
        (F.col("_below") + (F.col("_n") + 1) / F.lit(2.0)).alias(out),
    )


def average_rank(rows: DataFrame, group: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """Add to every row the rank of its value (see ``value_ranks``); NULL values get a NULL rank."""
    return rows.join(value_ranks(rows, group, value, out), [*group, value], "left")
