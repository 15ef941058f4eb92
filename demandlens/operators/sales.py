"""Sales feed operators.

The feed holds one record per SKU and sales day, in arrival order, with
exact re-sends, later corrected versions and late arrivals. A *counted*
record is the latest version (largest ``load_time``) of its
``(sku_id, data_date)``, with a real date; a NULL ``goods_num`` counts as 0.
Identifiers are matched exactly as written.

Partitioning: ``counted_sales`` clusters the feed by ``sku_id`` once. The
version pick per (SKU, day), the weekly sums per (SKU, week) and the per-SKU
wide row all group by keys that contain ``sku_id``, so they reuse that one
shuffle instead of adding one each. A SKU holds at most a few hundred
records, so the key is never hot, even when one goods has a huge number of
SKUs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.functions.dates import compact_date, utc_day, week_index, within_days
from demandlens.functions.prices import parse_price
from demandlens.operators.partitions import cluster_by

PRICE_COLUMNS = ("goods_price", "orginal_shop_price")


def dated_sales(sales: DataFrame) -> DataFrame:
    """Records with a real date; ``data_date`` becomes a DATE."""
    return sales.withColumn("data_date", compact_date("data_date")).where(
        F.col("data_date").isNotNull()
    )


def counted_sales(
    sales: DataFrame,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    keep: Sequence[str] = ("goods_num",),
    null_units_as_zero: bool = True,
    days: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """The latest version of each (sku_id, data_date), tagged with ``own_week``.

    Output: sku_id, data_date DATE, own_week INT, load_time, and the ``keep``
    columns of the winning record. Only the requested columns are carried
    through the shuffle. Each is picked by itself, which Spark can hash
    instead of sort when all are numbers; records of one SKU and day with
    equal load times are copies. ``days`` limits the scan to sales days
    between two dates, inclusive.
    """
    if days:
        sales = sales.where(within_days("data_date", *days))
    dated = cluster_by(dated_sales(sales), "sku_id")
    latest = dated.groupBy("sku_id", "data_date").agg(
        F.max("load_time").alias("load_time"),
        *[F.max_by(c, "load_time").alias(c) for c in keep],
    )
    out = latest.select(
        "sku_id",
        "data_date",
        week_index("data_date", settings.anchor).alias("own_week"),
        "load_time",
        *keep,
    )
    if null_units_as_zero and "goods_num" in keep:
        out = out.withColumn("goods_num", F.coalesce(F.col("goods_num"), F.lit(0).cast("bigint")))
    return out


def weekly_sku_sales(counted: DataFrame) -> DataFrame:
    """Units per SKU and week, every week present kept."""
    return counted.groupBy("sku_id", "own_week").agg(F.sum("goods_num").alias("goods_num"))


def week_sum(week: int, value: str = "goods_num") -> Column:
    return F.sum(F.when(F.col("own_week") == week, F.col(value)).otherwise(F.lit(0)))


def sku_sales_pivot(counted: DataFrame, weeks: int = 15) -> DataFrame:
    """One row per SKU with any counted record: ``sales_0..sales_{weeks-1}``.

    Weeks without a record are 0, and the columns are fixed by ``weeks``
    whatever weeks occur. Conditional sums build all columns in one
    aggregate, with no separate pivot job.
    """
    return counted.groupBy("sku_id").agg(
        *[week_sum(w).cast("bigint").alias(f"sales_{w}") for w in range(weeks)]
    )


def parsed_prices(sales: DataFrame) -> DataFrame:
    """The records with prices as numbers, which Spark can group by hashing; texts it has to sort."""
    return sales.withColumns({c: parse_price(c) for c in PRICE_COLUMNS})


def price_means(counted: DataFrame) -> list[Column]:
    """Plain means over counted records, skipping missing prices; prices may be texts or parsed."""
    types = dict(counted.dtypes)
    paid, listed = (F.col(c) if types[c] == "double" else parse_price(c) for c in PRICE_COLUMNS)
    return [
        (F.sum(listed) / F.count(listed)).alias("orginal_shop_price"),
        (F.sum(paid) / F.count(paid)).alias("goods_price"),
    ]


def sku_mean_prices(counted: DataFrame) -> DataFrame:
    """Mean list and paid price per SKU and the mean discount amount."""
    return counted.groupBy("sku_id").agg(*price_means(counted)).withColumn(
        "discount", F.col("orginal_shop_price") - F.col("goods_price")
    )


def sku_sales_facts(counted: DataFrame, weeks: int = 15) -> DataFrame:
    """Weekly columns, mean prices and discount of each SKU in one aggregate."""
    return counted.groupBy("sku_id").agg(
        *[week_sum(w).cast("bigint").alias(f"sales_{w}") for w in range(weeks)],
        *price_means(counted),
    ).withColumn("discount", F.col("orginal_shop_price") - F.col("goods_price"))


def stage_weekly_sales(sales: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every counted record with its date and week; NULL units stay NULL."""
    counted = counted_sales(
        sales, settings, keep=("goods_num",) + PRICE_COLUMNS, null_units_as_zero=False
    )
    return counted.select(
        "sku_id", "data_date", "own_week", "goods_num", *PRICE_COLUMNS, "load_time"
    )


def clean_sales_prices(sales: DataFrame) -> DataFrame:
    """Every record, repeats included, with dates and prices parsed."""
    return sales.select(
        "sku_id",
        compact_date("data_date").alias("data_date"),
        "load_time",
        parse_price("goods_price").alias("goods_price"),
        parse_price("orginal_shop_price").alias("orginal_shop_price"),
    )


def sales_trend(counted: DataFrame, start, end, grain: str = "month") -> DataFrame:
    """Units and selling SKUs per period between two dates, inclusive.

    Records are first summed per SKU and period, where they already lie
    together, so SKUs are then counted without a distinct count.
    """
    rows = counted.where(F.col("data_date").between(F.lit(start), F.lit(end)))
    per_sku = rows.groupBy("sku_id", F.trunc("data_date", grain).alias("period")).agg(F.sum("goods_num").alias("units"))
    return per_sku.groupBy("period").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("skus"),
    )


def distinct_records(sales: DataFrame) -> DataFrame:
    """Dated records with exact repeats collapsed.

    Records equal in sku_id, data_date and load_time are copies of one
    another, so those three columns identify a record.
    """
    dated = cluster_by(dated_sales(sales), "sku_id")
    return dated.dropDuplicates(["sku_id", "data_date", "load_time"])


def late_sales_report(sales: DataFrame) -> DataFrame:
    """Per sales day: distinct records, those over a day late, largest delay."""
    rows = distinct_records(sales).withColumn(
        "delay", F.datediff(utc_day("load_time"), F.col("data_date"))
    )
    return rows.groupBy("data_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay") > 1, True)).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def sales_restatements(sales: DataFrame) -> DataFrame:
    """SKU-days reported more than once, with first and last reported units."""
    rows = distinct_records(sales)
    g = rows.groupBy("sku_id", "data_date").agg(
        F.countDistinct("load_time").alias("versions"),
        F.min_by("goods_num", "load_time").alias("first_goods_num"),
        F.max_by("goods_num", "load_time").alias("last_goods_num"),
        F.min("load_time").alias("first_load_time"),
        F.max("load_time").alias("last_load_time"),
    )
    return g.where(F.col("versions") >= 2)
