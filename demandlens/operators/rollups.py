"""Roll-ups of counted sales and traffic over goods, weeks and categories.

All of these are aggregates with map-side partial aggregation, so a hot
goods or category costs a few partial rows per task rather than a hot
shuffle partition. Sales are first summed to one row per SKU and week, so
counting rows counts SKUs exactly. HyperLogLog++ sketches
(``approx_count_distinct``) serve where an estimate suffices; they merge
across partitions like any partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.prices import parse_price
from demandlens.functions.ratios import safe_ratio
from demandlens.operators.catalog import distinct_mapping
from demandlens.operators.sales import weekly_sku_sales


def goods_weekly_sales(counted: DataFrame, sku_goods: DataFrame) -> DataFrame:
    """Units per goods and week over its mapped SKUs, and how many SKUs sold."""
    rows = weekly_sku_sales(counted).join(distinct_mapping(sku_goods), "sku_id", "inner")
    return rows.groupBy("goods_id", "own_week").agg(
        F.sum("goods_num").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("skus"),
    )


def launch_demand_curve(
    counted: DataFrame, sku_goods: DataFrame, goods_info: DataFrame, opened: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Mean units of goods in each week since their listing date, per top-level category.

    A goods counts in the weeks that lie wholly between ``start`` and ``end``,
    also where it sold nothing. A NULL category is a group of its own.
    """
    first = F.greatest(F.ceil(F.datediff(F.lit(start), "open_date") / 7), F.lit(0)).cast("int")
    last = F.floor((F.datediff(F.lit(end), "open_date") - 6) / 7).cast("int")
    goods = goods_info.select("goods_id", "cat_level1_id").join(opened.select("goods_id", "open_date"), "goods_id")
    goods = goods.select("*", first.alias("first_week"), last.alias("last_week")).where("first_week <= last_week")
    weeks = goods.select("cat_level1_id", F.explode(F.sequence("first_week", "last_week")).alias("age_week"))
    listed = weeks.groupBy("cat_level1_id", "age_week").agg(F.count(F.lit(1)).alias("goods"))

    age = F.floor(F.datediff("data_date", "open_date") / 7).cast("int")
    sold = counted.join(distinct_mapping(sku_goods).join(goods, "goods_id"), "sku_id").withColumn("week", age)
    sold = sold.where(F.col("week").between(F.col("first_week"), F.col("last_week")))
    sold = sold.groupBy(F.col("cat_level1_id").alias("category"), "week").agg(F.sum("goods_num").alias("sold"))
    same = F.col("cat_level1_id").eqNullSafe(F.col("category")) & (F.col("age_week") == F.col("week"))
    units = F.coalesce("sold", F.lit(0)).cast("bigint")
    return listed.join(sold, same, "left").select("cat_level1_id", "age_week", "goods", units.alias("units"), (units / F.col("goods")).alias("mean_units"))


# Price gaps up to this are number noise, not a discount.
PRICE_NOISE = 0.005


def promotion_uplift(counted: DataFrame, sku_goods: DataFrame) -> DataFrame:
    """Units per goods on discounted days against what the same SKUs sell at full price.

    A SKU's base is its mean units over full-price days. SKUs without both
    kinds of days, and records without both prices, are left out. Sales are
    summed to one row per SKU before they meet the mapping.
    """
    gap = parse_price("orginal_shop_price") - parse_price("goods_price")
    priced = counted.select("sku_id", "goods_num", (gap > PRICE_NOISE).alias("promo")).where("promo is not null")
    per_sku = priced.groupBy("sku_id").agg(
        F.count(F.when(F.col("promo"), True)).alias("days"),
        F.sum(F.when(F.col("promo"), F.col("goods_num"))).alias("units"),
        F.avg(F.when(~F.col("promo"), F.col("goods_num"))).alias("base"),
    )
    rows = per_sku.where("days > 0 and base is not null").join(distinct_mapping(sku_goods), "sku_id", "inner")
    sums = rows.groupBy("goods_id").agg(
        F.sum("days").alias("promo_days"),
        F.sum("units").cast("bigint").alias("promo_units"),
        F.sum(F.col("base") * F.col("days")).alias("base_units"),
    )
    return sums.withColumn("uplift", safe_ratio(F.col("promo_units"), F.col("base_units")))


def weekly_conversion_rates(
    weekly_traffic: DataFrame, counted: DataFrame, sku_goods: DataFrame, weeks: int = 15
) -> DataFrame:
    """Units per click and add-to-carts per click, per goods and recent week.

    Units are summed to (goods, week) before they meet the traffic rows, so
    the join is between two tables of one row per goods and week.
    """
    recent = weekly_traffic.where(F.col("own_week").between(0, weeks - 1))
    units = (
        weekly_sku_sales(counted.where(F.col("own_week").between(0, weeks - 1)))
        .join(distinct_mapping(sku_goods), "sku_id", "inner")
        .groupBy("goods_id", "own_week")
        .agg(F.sum("goods_num").alias("units"))
    )
    rows = recent.join(units, ["goods_id", "own_week"], "left")
    return rows.select(
        "goods_id",
        "own_week",
        F.col("goods_click").alias("clicks"),
        F.col("cart_click").alias("carts"),
        F.col("sales_uv").alias("buyers"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        safe_ratio(F.coalesce(F.col("units"), F.lit(0)), F.col("goods_click")).alias("units_per_click"),
        safe_ratio(F.col("cart_click"), F.col("goods_click")).alias("cart_rate"),
    )


def category_weekly_rollup(catalog_sales: DataFrame) -> DataFrame:
    """Weekly units and SKUs rolled up levels 3 -> 2 -> 1 -> total.

    Takes one row per SKU and week. These are summed per level-3 category, and
    only those sums go through ``rollup``, which emits every level at once;
    ``grouping_id`` tells a rolled-up NULL from a NULL category value, which
    forms its own group.
    """
    keys = ("own_week", "cat_level1_id", "cat_level2_id", "cat_level3_id")
    lowest = catalog_sales.groupBy(*keys).agg(F.sum("goods_num").alias("units"), F.count(F.lit(1)).alias("skus"))
    g = lowest.rollup(*keys).agg(
        F.grouping_id(*keys).alias("gid"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("skus").alias("skus"),
    )
    depth = (
        F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    )
    return g.where(F.col("gid").isin(0, 1, 3, 7)).select(
        "own_week",
        depth.cast("int").alias("depth"),
        "cat_level1_id",
        "cat_level2_id",
        "cat_level3_id",
        "units",
        "skus",
    )


def approx_active_skus(catalog_sales: DataFrame, key: str = "cat_level1_id", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct selling SKUs per key and week (relative error ``rsd``)."""
    return catalog_sales.groupBy(key, "own_week").agg(
        F.approx_count_distinct("sku_id", rsd).cast("double").alias("active_skus")
    )


def approx_group_quantiles(
    rows: DataFrame, key: str, value: str, accuracy: int = 10000
) -> DataFrame:
    """Exact group size and approximate median and 90th percentile of ``value``.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    group holding a third of all rows is summarised map-side; rank error is
    at most 1/accuracy of the group size.
    """
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_skus"),
        F.percentile_approx(F.col(value).cast("double"), [0.5, 0.9], accuracy).alias("q"),
    ).select(key, "n_skus", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
