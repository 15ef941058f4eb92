"""Catalog operators: the SKU-to-goods mapping and goods attributes.

The mapping may repeat rows; they collapse to one. A SKU's goods is kept
only when the catalog has a row for it, as the forecast reads every goods
attribute through that row. All joins here are equi-joins on identifiers
matched exactly; NULL keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.categories import CATEGORY_LEVELS, category_path

ATTRIBUTES = ("brand_id", "goods_season") + CATEGORY_LEVELS


def distinct_mapping(sku_goods: DataFrame) -> DataFrame:
    return sku_goods.select("sku_id", "goods_id").distinct()


def sku_catalog(sku_goods: DataFrame, goods_info: DataFrame) -> DataFrame:
    """Each mapped SKU whose goods has a catalog row, with attributes and path."""
    info = goods_info.select("goods_id", *ATTRIBUTES).withColumn("cat_path", category_path())
    return distinct_mapping(sku_goods).join(info, "goods_id", "inner").select(
        "sku_id", "goods_id", *ATTRIBUTES, "cat_path"
    )


def target_goods_map(targets: DataFrame, sku_goods: DataFrame) -> DataFrame:
    """Goods of each target SKU from the raw mapping; NULL when unmapped."""
    return targets.select("sku_id").join(distinct_mapping(sku_goods), "sku_id", "left")


def distinct_target_goods(targets: DataFrame, sku_goods: DataFrame) -> DataFrame:
    """Goods with at least one target SKU, and how many target SKUs map to each."""
    mapped = distinct_mapping(sku_goods).join(targets.select("sku_id"), "sku_id", "left_semi")
    return mapped.groupBy("goods_id").agg(F.countDistinct("sku_id").alias("targets"))


def target_catalog_goods(targets: DataFrame, sku_goods: DataFrame, goods_info: DataFrame) -> DataFrame:
    """Each target SKU with its goods if the catalog has it, else NULL goods.

    One row per target; attributes come from ``goods_facts`` later.
    """
    known = distinct_mapping(sku_goods).join(
        goods_info.select("goods_id"), "goods_id", "left_semi"
    )
    return targets.select("sku_id").join(known, "sku_id", "left")


def goods_attributes(goods_info: DataFrame) -> DataFrame:
    return goods_info.select("goods_id", *ATTRIBUTES).withColumn("cat_path", category_path())
