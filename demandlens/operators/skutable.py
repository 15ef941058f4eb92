"""The one-row-per-target-SKU table every frame is cut from.

Joins are ordered so that only one of them is keyed by ``goods_id`` on the
SKU side: SKU facts (targets, mapping, weekly sales, prices) are joined on
``sku_id``, which is never hot; goods facts (catalog attributes, weekly
traffic, listing date) are first joined with each other at one row per
goods; then one join attaches goods facts to SKUs. A goods with a very
large number of SKUs makes that one join skewed, which adaptive execution
splits (or avoids by broadcasting the goods side when it is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.operators.catalog import goods_attributes, target_catalog_goods
from demandlens.operators.sales import PRICE_COLUMNS, counted_sales, sku_sales_facts, sku_sales_pivot
from demandlens.operators.traffic import goods_open_date, goods_traffic_pivot

NO_PATH = "nan_nan_nan_nan_nan"


def goods_facts(
    goods_info: DataFrame,
    daily: DataFrame | None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Catalog attributes, weekly traffic and listing date, one row per goods."""
    goods = goods_attributes(goods_info)
    if daily is not None:
        traffic = goods_traffic_pivot(daily, settings, settings.history_weeks)
        goods = goods.join(traffic, "goods_id", "left").join(
            goods_open_date(daily).select("goods_id", "open_date"), "goods_id", "left"
        )
    return goods


def target_sku_table(
    targets: DataFrame,
    sales: DataFrame,
    sku_goods: DataFrame,
    goods_info: DataFrame,
    daily: DataFrame | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    with_prices: bool = False,
    counted: DataFrame | None = None,
) -> DataFrame:
    """One row per target SKU with weekly series, attributes, traffic and age.

    ``goods_id`` is the SKU's goods when the catalog has it, else NULL, and
    then every goods column is NULL and ``cat_path`` is ``nan_nan_nan_nan_nan``.
    Weekly sales are NULL for a SKU without counted records.
    """
    if counted is None:
        keep = ("goods_num",) + (PRICE_COLUMNS if with_prices else ())
        counted = counted_sales(sales, settings, keep=keep)
    facts = (
        sku_sales_facts(counted, settings.history_weeks)
        if with_prices
        else sku_sales_pivot(counted, settings.history_weeks)
    )
    skus = target_catalog_goods(targets, sku_goods, goods_info).join(facts, "sku_id", "left")
    table = skus.join(goods_facts(goods_info, daily, settings), "goods_id", "left")
    table = table.withColumn("cat_path", F.coalesce(F.col("cat_path"), F.lit(NO_PATH)))
    if daily is not None:
        table = table.withColumn(
            "onsale_train", F.datediff(F.lit(settings.train_age_date), F.col("open_date"))
        ).withColumn("onsale_test", F.datediff(F.lit(settings.score_age_date), F.col("open_date")))
    return table
