"""Data-quality checks of the feeds and the catalog.

Each feed check tags every distinct row with the first failing reason, so
one pass splits the feed into passing rows (the curated table) and failures
(the quarantine). Membership tests against the mapping are left joins with
a marker column, which Spark plans as a shuffle or broadcast hash join
depending on the mapping's runtime size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.dates import compact_date
from demandlens.functions.prices import is_bad_price
from demandlens.operators.catalog import ATTRIBUTES
from demandlens.operators.traffic import COUNTS

SALES_FIELDS = ("data_date", "sku_id", "goods_num", "goods_price", "orginal_shop_price", "load_time")
TRAFFIC_FIELDS = ("data_date", "goods_id") + COUNTS + ("onsale_days",)


def _first_reason(checks: list[tuple[str, object]]):
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def known_skus(sku_goods: DataFrame) -> DataFrame:
    """Mapped SKU ids with a ``_known`` marker, for a left join."""
    return sku_goods.select("sku_id").distinct().withColumn("_known", F.lit(True))


def sales_reason():
    """First failing check of a sales row joined to ``known_skus``, or NULL."""
    return _first_reason([
        ("bad_date", compact_date("data_date").isNull()),
        ("unknown_sku", F.col("_known").isNull()),
        ("bad_quantity", F.col("goods_num").isNull() | (F.col("goods_num") < 1)),
        ("bad_price", is_bad_price("goods_price") | is_bad_price("orginal_shop_price")),
    ])


def tag_sales_records(sales: DataFrame, sku_goods: DataFrame) -> DataFrame:
    """Distinct sales rows with ``reason``: the first failing check, or NULL."""
    rows = sales.select(*SALES_FIELDS).distinct().join(known_skus(sku_goods), "sku_id", "left")
    return rows.select(*SALES_FIELDS, sales_reason().alias("reason"))


def tag_traffic_rows(daily: DataFrame, sku_goods: DataFrame) -> DataFrame:
    goods = sku_goods.select("goods_id").distinct().withColumn("_known", F.lit(True))
    rows = daily.select(*TRAFFIC_FIELDS).distinct().join(goods, "goods_id", "left")
    bad_count = None
    for c in COUNTS:
        cond = F.col(c).isNull() | (F.col(c) < 0)
        bad_count = cond if bad_count is None else (bad_count | cond)
    reason = _first_reason([
        ("bad_date", compact_date("data_date").isNull()),
        ("unknown_goods", F.col("_known").isNull()),
        ("bad_count", bad_count),
        ("missing_onsale_days", F.col("onsale_days").isNull() | (F.col("onsale_days") < 0)),
    ])
    return rows.select(*TRAFFIC_FIELDS, reason.alias("reason"))


def catalog_issues(goods_info: DataFrame, sku_goods: DataFrame, targets: DataFrame) -> DataFrame:
    """(table_name, key_value, issue) for every catalog problem found."""
    m = sku_goods.select("sku_id", "goods_id")
    per_sku = m.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("goods_id").alias("n_goods"),
        F.countDistinct("sku_id", "goods_id").alias("n_pairs"),
    )
    repeated_row = per_sku.where(F.col("n") > F.col("n_pairs")).select(
        F.lit("goods_sku_relation").alias("table_name"), F.col("sku_id").alias("key_value"), F.lit("repeated_row").alias("issue")
    )
    conflicting = per_sku.where(F.col("n_goods") >= 2).select(
        F.lit("goods_sku_relation").alias("table_name"), F.col("sku_id").alias("key_value"), F.lit("conflicting_goods").alias("issue")
    )
    no_info = m.join(goods_info.select("goods_id"), "goods_id", "left_anti").select(
        F.lit("goods_sku_relation").alias("table_name"), F.col("sku_id").alias("key_value"), F.lit("goods_without_info").alias("issue")
    ).distinct()
    missing = None
    for c in ATTRIBUTES:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    missing_attr = goods_info.where(missing).select(
        F.lit("goodsinfo").alias("table_name"), F.col("goods_id").alias("key_value"), F.lit("missing_attribute").alias("issue")
    ).distinct()
    repeated_goods = goods_info.groupBy("goods_id").count().where(F.col("count") > 1).select(
        F.lit("goodsinfo").alias("table_name"), F.col("goods_id").alias("key_value"), F.lit("repeated_goods").alias("issue")
    )
    unknown_target = targets.select("sku_id").join(m.select("sku_id"), "sku_id", "left_anti").select(
        F.lit("forecast_targets").alias("table_name"), F.col("sku_id").alias("key_value"), F.lit("unknown_target").alias("issue")
    ).distinct()
    repeated_target = targets.groupBy("sku_id").count().where(F.col("count") > 1).select(
        F.lit("forecast_targets").alias("table_name"), F.col("sku_id").alias("key_value"), F.lit("repeated_target").alias("issue")
    )
    out = repeated_row
    for part in (conflicting, no_info, missing_attr, repeated_goods, unknown_target, repeated_target):
        out = out.unionByName(part)
    return out


def orphan_targets(
    targets: DataFrame, sku_goods: DataFrame, goods_info: DataFrame, sales: DataFrame, daily: DataFrame
) -> DataFrame:
    """Per target SKU: does it have a mapping, a catalog row, sales, traffic?"""
    mapping = sku_goods.select("sku_id", "goods_id").distinct()
    info = goods_info.select("goods_id").distinct().withColumn("_info", F.lit(True))
    sold = (
        sales.where(compact_date("data_date").isNotNull()).select("sku_id").distinct()
        .withColumn("_sales", F.lit(True))
    )
    seen = (
        daily.where(compact_date("data_date").isNotNull()).select("goods_id").distinct()
        .withColumn("_traffic", F.lit(True))
    )
    per_goods = mapping.join(info, "goods_id", "left").join(seen, "goods_id", "left")
    per_sku = per_goods.groupBy("sku_id").agg(
        F.lit(True).alias("_mapped"),
        F.max(F.coalesce(F.col("_info"), F.lit(False))).alias("_info"),
        F.max(F.coalesce(F.col("_traffic"), F.lit(False))).alias("_traffic"),
    )
    rows = targets.select("sku_id").join(per_sku, "sku_id", "left").join(sold, "sku_id", "left")
    return rows.select(
        "sku_id",
        F.coalesce(F.col("_mapped"), F.lit(False)).alias("has_mapping"),
        F.coalesce(F.col("_info"), F.lit(False)).alias("has_info"),
        F.coalesce(F.col("_sales"), F.lit(False)).alias("has_sales"),
        F.coalesce(F.col("_traffic"), F.lit(False)).alias("has_traffic"),
    )
