"""Exact order statistics and cut-offs of values spread over the cluster.

Sorting a group to find one of its values would gather it in one task. Here
the values are counted in ranges first, and only the range that holds the
wanted position is looked at more closely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges per factor e of the values: neighbours differ by a fortieth of a percent.
_RANGES = 4096


def value_at_rank(rows: DataFrame, keys: Sequence[str], value: str, rank: Callable[[Column], Column]) -> DataFrame:
    """Per group, the value at position ``rank(n)`` of its ``n`` values in ascending order, as ``value``.

    Values are non-negative numbers, NULLs are left out, and NULL is a key like
    any other. ``rows`` is read twice: once to count the values of each group
    by range, once to count the distinct values of the range that holds the
    position. Both counts are combined before the shuffle, so repeated values
    and large groups cost little.
    """
    ranged = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("value"), F.floor(F.log1p(value) * _RANGES).alias("range"))
    group = Window.partitionBy(*keys)
    upward = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ranged.groupBy(*keys, "range").agg(F.count("*").alias("n"))
    counts = counts.select(*keys, "range", "n", F.sum("n").over(upward.orderBy("range")).alias("upto"), rank(F.sum("n").over(group)).alias("rank"))
    wanted = counts.where("rank between upto - n + 1 and upto").select(*[F.col(k).alias(f"{k}_") for k in keys], F.col("range").alias("range_"), (F.col("rank") - (F.col("upto") - F.col("n"))).alias("rank"))

    same = F.col("range") == F.col("range_")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_"))
    near = ranged.join(wanted, same).groupBy(*keys, "rank", "value").agg(F.count("*").alias("n"))
    near = near.withColumn("upto", F.sum("n").over(upward.orderBy("value")))
    return near.where("rank between upto - n + 1 and upto").select(*keys, "value")


def cut_off(rows: DataFrame, value: str, amount: str, wanted: int, pieces: int = 1024) -> tuple[int, int]:
    """The smallest of the highest whole-number values whose amounts reach ``wanted``, and what is left for it.

    Returns ``(c, rest)``: all rows above c together hold ``wanted - rest``,
    and those at c at least ``rest``. If all rows hold less than ``wanted``, c
    is below every value. Each round adds up the amounts in at most
    ``pieces`` equal ranges and goes on within one of them, so a few rounds
    find the cut-off among any number of rows, and the driver sees sums only.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    if low is None or wanted <= 0:
        return (0 if high is None else high), 0
    while True:
        width = (high - low) // pieces + 1
        piece = F.expr(f"({value} - {low}L) div {width}L")
        sums = {r["piece"]: r["amount"] for r in rows.where(F.col(value).between(low, high)).groupBy(piece.alias("piece")).agg(F.sum(amount).alias("amount")).collect()}
        for piece_no in sorted(sums, reverse=True):
            if sums[piece_no] >= wanted:
                break
            wanted -= sums[piece_no]
        else:
            return low - 1, wanted
        low, high = low + piece_no * width, min(high, low + (piece_no + 1) * width - 1)
        if low == high:
            return low, wanted
