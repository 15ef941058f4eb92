"""How strongly units sold react to price, per category, thin categories leaning on their parents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.categories import CATEGORY_LEVELS
from demandlens.functions.prices import parse_price
from demandlens.operators.catalog import distinct_mapping

# Less price variation than this is number noise.
LEAST_VARIATION = 1e-9


def category_steps() -> Column:
    """The category ids of a goods from the top down, up to the first missing one."""
    levels = F.array(*CATEGORY_LEVELS)
    ends = F.transform(levels, lambda c, i: F.when(c.isNull() | (c == -1), i))
    return F.slice(levels, 1, F.coalesce(F.array_min(ends), F.lit(len(CATEGORY_LEVELS))))


def price_moments(counted: DataFrame) -> DataFrame:
    """Per SKU: its priced sales, and the sums of squares and products of their log prices and log units.

    Both logarithms are taken from the SKU's own means, so SKUs of any price
    level can be added up and only price changes of a SKU matter.
    """
    sold = counted.select("sku_id", F.col("goods_num").alias("units"), parse_price("goods_price").alias("price")).where("units > 0 and price > 0")
    x, y = F.log("price"), F.log("units")
    return sold.groupBy("sku_id").agg(F.count("*").alias("n_rows"), F.regr_sxx(y, x).alias("xx"), F.regr_sxy(y, x).alias("xy"))


def price_response(counted: DataFrame, sku_goods: DataFrame, goods_info: DataFrame) -> DataFrame:
    """One row per category at any depth, and one for everything at depth 0.

    ``own`` is the slope of a category's log units on its log prices, which is
    the elasticity its sales alone suggest. ``elasticity`` adds the parent's
    elasticity to it with the weight of one unit of squared log price, so it
    is close to the parent's where prices hardly changed.

    Moments are summed per category path first. Only these few sums are
    repeated for the categories above, each of which then looks up its ancestors.
    """
    catalog = distinct_mapping(sku_goods).join(goods_info.select("goods_id", category_steps().alias("path")), "goods_id")
    path = F.coalesce("path", F.array().cast("array<int>"))
    lowest = price_moments(counted).join(catalog.select("sku_id", "path"), "sku_id", "left").groupBy(path.alias("path")).agg(*[F.sum(c).alias(c) for c in ("n_rows", "xx", "xy")])

    above = F.transform(F.sequence(F.lit(0), F.size("path")), lambda depth: F.slice("path", 1, depth))
    nodes = lowest.select(F.explode(above).alias("path"), "n_rows", "xx", "xy").groupBy("path").agg(*[F.sum(c).alias(c) for c in ("n_rows", "xx", "xy")])

    own = F.when(F.col("xx") >= LEAST_VARIATION, F.col("xy") / F.col("xx"))
    ancestors = nodes.select(F.col("path").alias("above"), F.struct(F.size("path").alias("depth"), "xx", "xy", own.alias("own")).alias("sums"))
    lines = nodes.select("path", "n_rows", F.explode(above).alias("above")).join(ancestors, "above")
    line = lines.groupBy("path").agg(F.first("n_rows").alias("n_rows"), F.sort_array(F.collect_list("sums")).alias("line"))
    elasticity = F.aggregate(F.slice("line", 2, len(CATEGORY_LEVELS)), F.get("line", 0)["own"], lambda parent, node: (node["xy"] + parent) / (node["xx"] + 1))
    ids = [F.get("path", i).alias(c) for i, c in enumerate(CATEGORY_LEVELS)]
    return line.select(F.size("path").alias("depth"), *ids, "n_rows", F.element_at("line", -1)["own"].alias("own"), elasticity.alias("elasticity"))
