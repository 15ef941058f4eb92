"""Traffic feed operators: one row per goods and day of page traffic.

Exact re-sends are collapsed and rows with an impossible date are dropped.
``distinct_traffic`` clusters by ``goods_id`` once, so de-duplication, weekly
sums and per-goods rows share one shuffle; a goods has one row per day, so
no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.functions.dates import compact_date, week_index
from demandlens.operators.partitions import cluster_by

COUNTS = ("goods_click", "cart_click", "favorites_click", "sales_uv")
TRAFFIC_COLUMNS = ("goods_id", "data_date") + COUNTS + ("onsale_days",)


def typed_date(daily: DataFrame):
    """``data_date`` as a DATE: parsed from yyyyMMdd, or as is in a staged table."""
    if dict(daily.dtypes).get("data_date") == "date":
        return F.col("data_date")
    return compact_date("data_date")


def clustered_traffic(daily: DataFrame) -> DataFrame:
    """Rows with a real date, those of one goods together; ``data_date`` becomes a DATE."""
    typed = daily.select(*TRAFFIC_COLUMNS).withColumn("data_date", typed_date(daily))
    return cluster_by(typed.where(F.col("data_date").isNotNull()), "goods_id")


def distinct_traffic(daily: DataFrame) -> DataFrame:
    """Distinct rows with a real date; ``data_date`` becomes a DATE."""
    return clustered_traffic(daily).distinct()


def dedupe_goods_traffic(daily: DataFrame) -> DataFrame:
    return distinct_traffic(daily).select(*TRAFFIC_COLUMNS)


def tag_weeks(traffic: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return traffic.withColumn("own_week", week_index("data_date", settings.anchor))


def weekly_goods_traffic(daily: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Plain weekly sums of the four counts per goods; NULL counts skipped."""
    rows = tag_weeks(distinct_traffic(daily), settings)
    return rows.groupBy("goods_id", "own_week").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS]
    )


def goods_traffic_pivot(
    daily: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS, weeks: int = 15
) -> DataFrame:
    """One row per goods with any traffic: ``<count>_<w>`` for w < weeks, 0 if absent."""
    rows = tag_weeks(distinct_traffic(daily), settings)
    aggs = []
    for c in COUNTS:
        for w in range(weeks):
            aggs.append(
                F.sum(F.when(F.col("own_week") == w, F.coalesce(F.col(c), F.lit(0))).otherwise(0))
                .cast("bigint")
                .alias(f"{c}_{w}")
            )
    return rows.groupBy("goods_id").agg(*aggs)


def goods_open_date(daily: DataFrame) -> DataFrame:
    """Listing date per goods from its first row: earliest date, then fewest days on sale.

    ``min`` of a (date, days) struct picks that row in one partial
    aggregate, independent of file order.
    """
    rows = (
        daily.select("goods_id", typed_date(daily).alias("d"), "onsale_days")
        .where(F.col("d").isNotNull() & F.col("onsale_days").isNotNull())
    )
    first = rows.groupBy("goods_id").agg(F.min(F.struct("d", "onsale_days")).alias("f"))
    return first.select(
        "goods_id",
        F.col("f.d").alias("first_date"),
        F.col("f.onsale_days").alias("onsale_days"),
        F.date_sub(F.col("f.d"), F.col("f.onsale_days")).alias("open_date"),
    )


def open_date_conflicts(daily: DataFrame) -> DataFrame:
    """Goods whose rows imply two or more listing dates."""
    rows = (
        distinct_traffic(daily)
        .where(F.col("onsale_days").isNotNull())
        .withColumn("implied", F.date_sub(F.col("data_date"), F.col("onsale_days")))
    )
    g = rows.groupBy("goods_id").agg(
        F.countDistinct("implied").alias("n_dates"),
        F.min("implied").alias("min_open_date"),
        F.max("implied").alias("max_open_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.where(F.col("n_dates") >= 2)


def listing_age_report(daily: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per goods: listing date, age at both age dates, and rows that imply another date.

    The listing date is chosen as in ``goods_open_date``; every distinct row
    with ``onsale_days`` implies a date ``data_date - onsale_days``, and the
    report counts the rows whose implied date differs and the largest gap.
    The listing date, the join back and the counts all group by
    ``goods_id``, so they share the one de-duplication shuffle.
    """
    rows = (
        distinct_traffic(daily)
        .where(F.col("onsale_days").isNotNull())
        .withColumn("implied", F.date_sub(F.col("data_date"), F.col("onsale_days")))
    )
    first = rows.groupBy("goods_id").agg(F.min(F.struct("data_date", "onsale_days")).alias("f"))
    opened = first.select("goods_id", F.date_sub(F.col("f.data_date"), F.col("f.onsale_days")).alias("open_date"))
    g = rows.join(opened, "goods_id").groupBy("goods_id", "open_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("implied") != F.col("open_date"), True)).alias("disagreeing_rows"),
        F.max(F.abs(F.datediff(F.col("implied"), F.col("open_date")))).alias("max_gap_days"),
    )
    return g.select(
        "goods_id",
        "open_date",
        F.datediff(F.lit(settings.train_age_date), F.col("open_date")).alias("age_at_train"),
        F.datediff(F.lit(settings.score_age_date), F.col("open_date")).alias("age_at_score"),
        "n_rows",
        "disagreeing_rows",
        "max_gap_days",
    )


def stage_target_traffic(
    daily: DataFrame, target_goods: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Distinct traffic rows of goods that have a target SKU, with their week.

    The traffic is clustered by goods first, so the join with a goods list
    too long to broadcast works in the same small partitions as the
    de-duplication, without a shuffle of its own. A semi-join would be moved
    before the clustering.
    """
    kept = clustered_traffic(daily).join(target_goods.select("goods_id").distinct(), "goods_id")
    rows = tag_weeks(kept.distinct(), settings)
    return rows.select("goods_id", "data_date", "own_week", *COUNTS, "onsale_days")
