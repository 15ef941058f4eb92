"""Forecasts of a hierarchy that add up, by weighted least squares on its tree.

Every node has a value of its own, ``base``. Wanted are values r with every
parent the sum of its children that minimise the sum of (r - base)^2 / w over
all nodes, w being 1 + |base|. What the nodes below a parent cost, given their
sum R, is again a parabola in R. So one pass up the tree reduces each subtree
to such a parabola, with its lowest point ``fit`` and its width ``spread``, and
one pass down hands each parent's value to its children in proportion to
their spreads. No matrix is formed, and each pass is one aggregate or join per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def median_of(values: Sequence[Column]) -> Column:
    """The median of several columns, the mean of the middle two for an even count."""
    ordered = F.array_sort(F.array(*values))
    n = len(values)
    return (F.get(ordered, (n - 1) // 2) + F.get(ordered, n // 2)) / 2


def reconcile(leaves: DataFrame, levels: Sequence[Sequence[str]], series: Sequence[str]) -> list[DataFrame]:
    """One table per level, top first: its key columns, ``base`` and the reconciled ``value``.

    ``levels`` lists the key columns of each level from the top to the leaves,
    each holding those above it; NULL is a key like any other. ``series`` are
    the leaves' columns of past values. A node's series is the sum of its
    leaves', and its base is the median of that series. ``leaves`` is read
    several times and should be a written table.
    """
    def with_base(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("base", median_of([F.col(c) for c in series]))
        return rows.withColumn("width", 1 + F.abs("base"))

    lowest = with_base(leaves.select(*levels[-1], *series))
    tables = [lowest.select("*", F.col("base").alias("fit"), F.col("width").alias("spread"))]
    for keys in reversed(levels[:-1]):
        sums = [F.sum(c).alias(c) for c in series]
        parents = with_base(tables[0].groupBy(*keys).agg(*sums, F.sum("fit").alias("below"), F.sum("spread").alias("below_spread")))
        spread = 1 / (1 / F.col("width") + 1 / F.col("below_spread"))
        fit = spread * (F.col("base") / F.col("width") + F.col("below") / F.col("below_spread"))
        tables.insert(0, parents.select("*", fit.alias("fit"), spread.alias("spread")))

    done = [tables[0].withColumn("value", F.col("fit"))]
    for keys, children in zip(levels, tables[1:], strict=False):
        share = (F.col("value") - F.col("below")) / F.col("below_spread")
        parents = done[-1].select(*[F.col(k).alias(f"parent_{k}") for k in keys], share.alias("share"))
        own_parent = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"parent_{k}")) for k in keys])
        value = F.col("fit") + F.col("spread") * F.col("share")
        done.append(children.join(parents, own_parent, "left").select(*children.columns, value.alias("value")))
    return [table.select(*keys, "base", "value") for keys, table in zip(levels, done, strict=True)]
