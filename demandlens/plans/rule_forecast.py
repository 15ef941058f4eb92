"""Forecasts without a model: decayed smoothed level x season factor x horizon.

The scoring-frame level of each target SKU is its weekly demand; the season
factor of its goods scales it, and fixed multipliers spread it over the five
forecast weeks. Roll-ups to goods and brand feed replenishment and buying
plans, and the back-test replays the rule at past anchors against the units
that were actually sold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.functions.smoother import level_coefficients
from demandlens.operators.forecast import WEEKS, horizon_columns, roll_up_forecast, season_factor
from demandlens.operators.catalog import target_catalog_goods
from demandlens.operators.sales import counted_sales, sku_sales_pivot
from demandlens.operators.series import level_column
from demandlens.plans.sql_fragments import (
    COUNTED_SALES_CTE,
    SEASON_SQL,
    TARGET_GOODS_CTE,
    level_sql,
    sales_pivot_cte,
)
from demandlens.sources.tables import CATALOG, MAPPING, SALES, TARGETS, read_table


def level_rows(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per target SKU: goods, brand, season, season factor and scoring level."""
    targets, sales, sku_goods, goods_info = (
        read_table(spark, data_dir, n) for n in (TARGETS, SALES, MAPPING, CATALOG)
    )
    pivot = sku_sales_pivot(counted_sales(sales, settings), settings.history_weeks)
    attrs = goods_info.select("goods_id", "brand_id", "goods_season")
    rows = (
        target_catalog_goods(targets, sku_goods, goods_info)
        .join(pivot, "sku_id", "left")
        .join(attrs, "goods_id", "left")
    )
    return rows.select(
        "sku_id",
        "goods_id",
        "brand_id",
        "goods_season",
        season_factor("goods_season", settings).alias("factor"),
        level_column("score", settings).alias("level"),
    )


def season_adjusted_level(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    rows = level_rows(spark, data_dir, settings)
    return rows.select("sku_id", "goods_season", "factor", (F.col("level") * F.col("factor")).alias("adjusted"))


def _forecast_rows(spark, data_dir, settings) -> DataFrame:
    rows = level_rows(spark, data_dir, settings)
    return rows.select("sku_id", "goods_id", "brand_id", *horizon_columns(F.col("level") * F.col("factor"), settings))


def rule_based_forecast(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _forecast_rows(spark, data_dir, settings).select("sku_id", *WEEKS)


def forecast_by_goods(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return roll_up_forecast(_forecast_rows(spark, data_dir, settings), "goods_id")


def forecast_by_brand(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return roll_up_forecast(_forecast_rows(spark, data_dir, settings), "brand_id")


BACKTEST_STEPS = tuple(range(5, 13))


def weekly_history(spark: SparkSession, data_dir: str, weeks: int, settings: ForecastSettings, by: Sequence[str] = ()) -> DataFrame:
    """Per target SKU: its oldest week with a record, season factor and units ``s`` of weeks 0..weeks-1.

    Both series columns are NULL for a SKU without any counted record.
    """
    targets, sales, sku_goods, goods_info = (
        read_table(spark, data_dir, n) for n in (TARGETS, SALES, MAPPING, CATALOG)
    )
    per_sku = counted_sales(sales, settings).groupBy("sku_id").agg(
        F.max("own_week").alias("oldest_week"),
        F.array(
            *[F.sum(F.when(F.col("own_week") == w, F.col("goods_num")).otherwise(0)) for w in range(weeks)]
        ).alias("s"),
    )
    return (
        target_catalog_goods(targets, sku_goods, goods_info)
        .join(per_sku, "sku_id", "left")
        .join(goods_info.select("goods_id", "goods_season", *by), "goods_id", "left")
        .select("sku_id", *by, "oldest_week", "s", season_factor("goods_season", settings).alias("factor"))
    )


def level_at(k: Column | int, settings: ForecastSettings, series: str = "s") -> Column:
    """Decayed level at the anchor ``k`` weeks back, from an array of weekly units."""
    coefs, det = level_coefficients(settings.history_weeks, 0, tuple(settings.score_level_weights))
    terms = [F.lit(c) * F.get(F.col(series), F.lit(j) + k) for j, c in enumerate(coefs) if c]
    return reduce(Column.__add__, terms).cast("double") / F.lit(float(settings.level_divisor * det))


def backtest_rule_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    steps: Sequence[int] = BACKTEST_STEPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rule forecast replayed at anchors ``anchor - 7k`` and scored against actual units.

    Past anchors are whole weeks before the main anchor, so week w of anchor
    k is main week k + w. Each SKU's weekly units of main weeks 0..max(k)+14
    are gathered into one array in the per-SKU aggregate; every anchor is a
    shifted read of that array, and the error sums are a 40-group aggregate
    with map-side combining. There is no join per anchor.

    ``by`` names catalog columns (for example ``cat_level1_id``) that split
    every (k, j) row further; a SKU without a catalog row, or with a NULL
    value, falls in the NULL group.
    """
    by = list(by)
    rows = weekly_history(spark, data_dir, max(steps) + settings.history_weeks, settings, by)
    k = F.col("k")
    by_anchor = rows.select("*", F.explode(F.array(*[F.lit(x) for x in steps])).alias("k"))
    y = F.when(F.col("oldest_week") >= k, level_at(k, settings) * F.col("factor"))
    scored = by_anchor.select(*by, "k", y.alias("y"), "s").where(F.col("y").isNotNull())
    return forecast_errors(scored, settings, by)


def forecast_errors(scored: DataFrame, settings: ForecastSettings, by: Sequence[str] = ()) -> DataFrame:
    """Errors of weekly levels ``y`` at anchors ``k`` against the units ``s`` of main weeks 0.., per (k, j)."""
    horizon = F.array(
        *[F.struct(F.lit(j).alias("j"), F.lit(m).alias("m")) for j, m in enumerate(settings.horizon, start=1)]
    )
    per_week = scored.select(*by, "k", "y", "s", F.inline(horizon)).select(
        *by,
        "k",
        "j",
        (F.col("y") * F.col("m")).alias("forecast"),
        F.get(F.col("s"), F.col("k") - F.col("j")).alias("actual"),
    )
    g = per_week.groupBy(*by, "k", "j").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("forecast").alias("forecast"),
        F.sum("actual").cast("bigint").alias("actual"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_error"),
    )
    return g.select(
        *by,
        F.col("k").cast("int").alias("k"),
        F.col("j").cast("int").alias("j"),
        F.date_sub(F.lit(settings.anchor), F.col("k") * 7).alias("anchor"),
        "skus",
        "forecast",
        "actual",
        "abs_error",
        F.when(F.col("actual") != 0, F.col("abs_error") / F.col("actual")).alias("wape"),
    )


def backtest_rule_forecast_by_category(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The rule back-test split by top-level category, to show where the rule fails."""
    return backtest_rule_forecast(spark, data_dir, settings, BACKTEST_STEPS, by=("cat_level1_id",))


# Standard deviations of forecast error that cover 95% of cases.
SERVICE_FACTOR = 1.645


def safety_stock(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    steps: Sequence[int] = BACKTEST_STEPS,
) -> DataFrame:
    """Five-week demand per target SKU and the stock that covers its usual forecast error.

    The rule forecast is replayed at the anchors ``anchor - 7k`` from the SKU's
    first counted day on; ``error_rms`` is the root mean square of its error
    over the whole horizon. Every anchor reads the SKU's own row, so nothing is
    shuffled beyond the weekly sums. A SKU without past anchors has no error
    and no safety stock, one without any record has no forecast either.
    """
    rows = weekly_history(spark, data_dir, max(steps) + settings.history_weeks, settings)

    def forecast(k: int) -> Column:
        return level_at(k, settings) * F.col("factor") * F.lit(sum(settings.horizon))

    def squared_error(k: int) -> Column:
        sold = reduce(Column.__add__, [F.get(F.col("s"), F.lit(k - j)) for j in range(1, len(settings.horizon) + 1)])
        return F.when(F.col("oldest_week") >= k, F.pow(forecast(k) - sold, F.lit(2.0))).otherwise(0.0)

    anchors = reduce(Column.__add__, [F.when(F.col("oldest_week") >= k, 1).otherwise(0) for k in steps])
    squares = reduce(Column.__add__, [squared_error(k) for k in steps])
    rows = rows.select("sku_id", forecast(0).alias("forecast"), anchors.alias("anchors"), squares.alias("squares"))
    rms = F.sqrt(F.col("squares") / F.nullif("anchors", F.lit(0)))
    return rows.select("sku_id", "forecast", "anchors", rms.alias("error_rms"), (SERVICE_FACTOR * rms).alias("safety_stock"))


# Checking SQL (DuckDB): the same results stated in SQL.

_LEVEL_ROWS_SQL = f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte()}, {TARGET_GOODS_CTE},
lr AS (
  SELECT tg.sku_id, tg.goods_id, g.brand_id, g.goods_season, {SEASON_SQL} AS factor,
         {level_sql('score', prefix='p.')} AS level
  FROM target_goods tg LEFT JOIN sales_pivot p ON tg.sku_id = p.sku_id LEFT JOIN goodsinfo g ON tg.goods_id = g.goods_id
),
fc AS (
  SELECT sku_id, goods_id, brand_id,
    {", ".join(f"level * factor * {m!r} AS week{j}" for j, m in enumerate(DEFAULT_SETTINGS.horizon, start=1))}
  FROM lr
)"""

SEASON_ADJUSTED_LEVEL_SQL = f"""{_LEVEL_ROWS_SQL}
SELECT sku_id, goods_season, factor, level * factor AS adjusted FROM lr"""

RULE_BASED_FORECAST_SQL = f"""{_LEVEL_ROWS_SQL}
SELECT sku_id, week1, week2, week3, week4, week5 FROM fc"""


def _rollup_sql(key: str) -> str:
    return f"""{_LEVEL_ROWS_SQL}
SELECT {key}, count(*) AS skus, sum(week1) AS week1, sum(week2) AS week2, sum(week3) AS week3,
       sum(week4) AS week4, sum(week5) AS week5
FROM fc WHERE {key} IS NOT NULL GROUP BY {key}"""


FORECAST_BY_GOODS_SQL = _rollup_sql("goods_id")
FORECAST_BY_BRAND_SQL = _rollup_sql("brand_id")


def _past_levels_sql(by: tuple[str, ...] = ()) -> str:
    """Table lv: per target SKU and past anchor k, the season-adjusted level y."""
    settings = DEFAULT_SETTINGS
    goods_keys = "".join(f"g.{c}, " for c in by)
    coefs, det = level_coefficients(15, 0, tuple(settings.score_level_weights))
    span = max(BACKTEST_STEPS) + 15
    level_by_k = " ".join(
        f"WHEN {k} THEN CAST(("
        + " + ".join(f"{c} * sales_{k + j}" for j, c in enumerate(coefs) if c)
        + f") AS DOUBLE) / {float(settings.level_divisor * det)!r}"
        for k in BACKTEST_STEPS
    )
    return f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte(span)}, {TARGET_GOODS_CTE},
oldest AS (SELECT sku_id, max(own_week) AS oldest_week FROM counted GROUP BY sku_id),
base AS (
  SELECT tg.sku_id, {goods_keys}o.oldest_week, {SEASON_SQL} AS factor, {", ".join(f"p.sales_{w}" for w in range(span))}
  FROM target_goods tg LEFT JOIN sales_pivot p ON tg.sku_id = p.sku_id
  LEFT JOIN oldest o ON tg.sku_id = o.sku_id LEFT JOIN goodsinfo g ON tg.goods_id = g.goods_id
),
ks AS (SELECT * FROM range({min(BACKTEST_STEPS)}, {max(BACKTEST_STEPS) + 1}) t(k)),
lv AS (
  SELECT b.*, ks.k, CASE WHEN b.oldest_week >= ks.k THEN (CASE ks.k {level_by_k} END) * b.factor END AS y
  FROM base b, ks
)"""


def _backtest_sql(by: tuple[str, ...] = ()) -> str:
    settings = DEFAULT_SETTINGS
    keys = "".join(f"{c}, " for c in by)
    actual_by = " ".join(f"WHEN {w} THEN sales_{w}" for w in range(max(BACKTEST_STEPS)))
    mults = ", ".join(f"({j}, {m!r})" for j, m in enumerate(settings.horizon, start=1))
    return f"""{_past_levels_sql(by)},
pw AS (
  SELECT {keys}lv.k, h.j, lv.y * h.m AS forecast,
         CASE lv.k - h.j {actual_by} END AS actual
  FROM lv, (VALUES {mults}) h(j, m) WHERE lv.y IS NOT NULL
)
SELECT {keys}CAST(k AS INTEGER) AS k, CAST(j AS INTEGER) AS j, CAST(DATE '{settings.anchor}' - CAST(7 * k AS INTEGER) AS DATE) AS anchor,
       count(*) AS skus, sum(forecast) AS forecast, CAST(sum(actual) AS BIGINT) AS actual,
       sum(abs(forecast - actual)) AS abs_error,
       CASE WHEN sum(actual) <> 0 THEN sum(abs(forecast - actual)) / sum(actual) END AS wape
FROM pw GROUP BY {keys}k, j"""


BACKTEST_RULE_FORECAST_SQL = _backtest_sql()
BACKTEST_RULE_FORECAST_BY_CATEGORY_SQL = _backtest_sql(("cat_level1_id",))

_SOLD_AFTER_SQL = " ".join(
    f"WHEN {k} THEN " + " + ".join(f"sales_{k - j}" for j in range(1, 6)) for k in BACKTEST_STEPS
)

SAFETY_STOCK_SQL = f"""{_past_levels_sql()},
errors AS (
  SELECT sku_id, count(*) AS anchors, sqrt(avg(power(y * 6.975 - (CASE k {_SOLD_AFTER_SQL} END), 2))) AS error_rms
  FROM lv WHERE y IS NOT NULL GROUP BY sku_id
)
SELECT sku_id, {level_sql('score')} * factor * 6.975 AS forecast, CAST(coalesce(anchors, 0) AS INTEGER) AS anchors,
       error_rms, 1.645 * error_rms AS safety_stock
FROM base LEFT JOIN errors USING (sku_id)"""

__all__ = [
    "level_rows",
    "weekly_history",
    "level_at",
    "forecast_errors",
    "season_adjusted_level",
    "rule_based_forecast",
    "forecast_by_goods",
    "forecast_by_brand",
    "backtest_rule_forecast",
    "backtest_rule_forecast_by_category",
    "safety_stock",
]
