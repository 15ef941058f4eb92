"""Feed, catalog and roll-up jobs over the raw inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.functions.dates import newest_weeks, within_days
from demandlens.operators import catalog as C
from demandlens.operators import rollups as R
from demandlens.operators import sales as S
from demandlens.operators import traffic as TR
from demandlens.operators.validation import catalog_issues, orphan_targets
from demandlens.plans.sql_fragments import (
    CAT_PATH_SQL,
    COUNTED_SALES_CTE,
    TRAFFIC_CTE,
    compact_date_sql,
    price_sql,
    sales_pivot_cte,
)
from demandlens.session import new_work_dir
from demandlens.sources.sinks import read_staged, write_table
from demandlens.sources.tables import CATALOG, MAPPING, SALES, TARGETS, TRAFFIC, read_table


def _counted(spark, data_dir, settings=DEFAULT_SETTINGS, keep=("goods_num",), days=None) -> DataFrame:
    return S.counted_sales(read_table(spark, data_dir, SALES), settings, keep=keep, days=days)


# Sales feed -----------------------------------------------------------------

def weekly_sku_sales(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return S.weekly_sku_sales(_counted(spark, data_dir, settings))


WEEKLY_SKU_SALES_SQL = f"""WITH {COUNTED_SALES_CTE}
SELECT sku_id, own_week, CAST(sum(goods_num) AS BIGINT) AS goods_num FROM counted GROUP BY sku_id, own_week"""


def sku_sales_pivot(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return S.sku_sales_pivot(_counted(spark, data_dir, settings), settings.history_weeks)


SKU_SALES_PIVOT_SQL = f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte()}
SELECT * FROM sales_pivot"""


def sku_mean_prices(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    counted = _counted(spark, data_dir, settings, keep=("goods_num",) + S.PRICE_COLUMNS)
    return S.sku_mean_prices(counted)


SKU_MEAN_PRICES_SQL = f"""WITH {COUNTED_SALES_CTE},
p AS (SELECT sku_id, avg({price_sql('orginal_shop_price')}) AS orginal_shop_price,
             avg({price_sql('goods_price')}) AS goods_price FROM counted GROUP BY sku_id)
SELECT sku_id, orginal_shop_price, goods_price, orginal_shop_price - goods_price AS discount FROM p"""


def stage_weekly_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write every counted record with its date and week; return the staged table.

    The forecast step reads every week (prices are means over the whole
    history), so the table is not partitioned by week: each file holds the
    records of a set of SKUs, as the de-duplication shuffle clustered them,
    and file counts grow with the data, not with data times weeks.
    """
    out = out_dir or new_work_dir(spark, "staged-sales")
    staged = S.stage_weekly_sales(read_table(spark, data_dir, SALES), settings)
    write_table(staged, out)
    return read_staged(spark, out).select(
        "sku_id", "data_date", "own_week", "goods_num", "goods_price", "orginal_shop_price", "load_time"
    )


STAGE_WEEKLY_SALES_SQL = f"""WITH {COUNTED_SALES_CTE}
SELECT sku_id, data_date, own_week, raw_goods_num AS goods_num, goods_price, orginal_shop_price, load_time
FROM counted"""


def clean_sales_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.clean_sales_prices(read_table(spark, data_dir, SALES))


CLEAN_SALES_PRICES_SQL = f"""SELECT sku_id, {compact_date_sql('data_date')} AS data_date, load_time,
  {price_sql('goods_price')} AS goods_price, {price_sql('orginal_shop_price')} AS orginal_shop_price
FROM goodsale"""

TREND_START = dt.date(2017, 3, 17)
TREND_END = dt.date(2018, 3, 16)


def sales_trend(spark: SparkSession, data_dir: str, start: dt.date = TREND_START, end: dt.date = TREND_END) -> DataFrame:
    """Monthly units and selling SKUs over one year, the table behind a sales chart."""
    return S.sales_trend(_counted(spark, data_dir, days=(start, end)), start, end, "month")


SALES_TREND_SQL = f"""WITH {COUNTED_SALES_CTE}
SELECT CAST(date_trunc('month', data_date) AS DATE) AS period, CAST(sum(goods_num) AS BIGINT) AS units,
       count(DISTINCT sku_id) AS skus
FROM counted WHERE data_date BETWEEN DATE '{TREND_START}' AND DATE '{TREND_END}' GROUP BY 1"""


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.late_sales_report(read_table(spark, data_dir, SALES))


_DISTINCT_RECORDS_SQL = f"""rec AS (
  SELECT DISTINCT sku_id, {compact_date_sql('data_date')} AS data_date, load_time, goods_num
  FROM goodsale WHERE {compact_date_sql('data_date')} IS NOT NULL)"""

LATE_SALES_REPORT_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
r AS (SELECT data_date, CAST(CAST(floor(epoch(load_time) / 86400) AS INTEGER) + DATE '1970-01-01' - data_date AS INTEGER) AS delay FROM rec)
SELECT data_date, count(*) AS n_rows, count(*) FILTER (WHERE delay > 1) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days FROM r GROUP BY data_date"""


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_restatements(read_table(spark, data_dir, SALES))


SALES_RESTATEMENTS_SQL = f"""WITH {_DISTINCT_RECORDS_SQL}
SELECT sku_id, data_date, count(DISTINCT load_time) AS versions,
       arg_min_null(goods_num, load_time) AS first_goods_num, arg_max_null(goods_num, load_time) AS last_goods_num,
       min(load_time) AS first_load_time, max(load_time) AS last_load_time
FROM rec GROUP BY sku_id, data_date HAVING count(DISTINCT load_time) >= 2"""


# Traffic feed ---------------------------------------------------------------

def dedupe_goods_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the curated traffic table (one typed row per goods and day) and return it."""
    out = out_dir or new_work_dir(spark, "curated-traffic")
    write_table(TR.dedupe_goods_traffic(read_table(spark, data_dir, TRAFFIC)), out)
    return read_staged(spark, out).select(*TR.TRAFFIC_COLUMNS)


DEDUPE_GOODS_TRAFFIC_SQL = f"""WITH {TRAFFIC_CTE}
SELECT goods_id, data_date, goods_click, cart_click, favorites_click, sales_uv, onsale_days FROM traffic"""


def weekly_goods_traffic(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return TR.weekly_goods_traffic(read_table(spark, data_dir, TRAFFIC), settings)


WEEKLY_GOODS_TRAFFIC_SQL = f"""WITH {TRAFFIC_CTE}
SELECT goods_id, own_week,
  CAST(coalesce(sum(goods_click), 0) AS BIGINT) AS goods_click, CAST(coalesce(sum(cart_click), 0) AS BIGINT) AS cart_click,
  CAST(coalesce(sum(favorites_click), 0) AS BIGINT) AS favorites_click, CAST(coalesce(sum(sales_uv), 0) AS BIGINT) AS sales_uv
FROM traffic_weeks GROUP BY goods_id, own_week"""


def goods_open_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.goods_open_date(read_table(spark, data_dir, TRAFFIC))


GOODS_OPEN_DATE_SQL = f"""WITH r AS (
  SELECT goods_id, {compact_date_sql('data_date')} AS d, onsale_days FROM goodsdaily
  WHERE {compact_date_sql('data_date')} IS NOT NULL AND onsale_days IS NOT NULL),
f AS (SELECT goods_id, min(d) AS first_date FROM r GROUP BY goods_id),
g AS (SELECT r.goods_id, f.first_date, min(r.onsale_days) AS onsale_days FROM r JOIN f ON r.goods_id = f.goods_id AND r.d = f.first_date GROUP BY r.goods_id, f.first_date)
SELECT goods_id, first_date, onsale_days, CAST(first_date - onsale_days AS DATE) AS open_date FROM g"""


def goods_listing_age_report(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Listing date and age of each goods, and how many of its traffic rows disagree with it."""
    return TR.listing_age_report(read_table(spark, data_dir, TRAFFIC), settings)


GOODS_LISTING_AGE_REPORT_SQL = f"""WITH {TRAFFIC_CTE},
r AS (SELECT goods_id, data_date, onsale_days, CAST(data_date - onsale_days AS DATE) AS implied
      FROM traffic WHERE onsale_days IS NOT NULL),
f AS (SELECT goods_id, CAST(data_date - onsale_days AS DATE) AS open_date FROM r
      QUALIFY row_number() OVER (PARTITION BY goods_id ORDER BY data_date, onsale_days) = 1)
SELECT r.goods_id, f.open_date,
       CAST(DATE '{DEFAULT_SETTINGS.train_age_date}' - f.open_date AS INTEGER) AS age_at_train,
       CAST(DATE '{DEFAULT_SETTINGS.score_age_date}' - f.open_date AS INTEGER) AS age_at_score,
       count(*) AS n_rows, count(*) FILTER (WHERE r.implied <> f.open_date) AS disagreeing_rows,
       CAST(max(abs(r.implied - f.open_date)) AS INTEGER) AS max_gap_days
FROM r JOIN f ON r.goods_id = f.goods_id GROUP BY r.goods_id, f.open_date"""


def open_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.open_date_conflicts(read_table(spark, data_dir, TRAFFIC))


OPEN_DATE_CONFLICTS_SQL = f"""WITH {TRAFFIC_CTE},
r AS (SELECT goods_id, CAST(data_date - onsale_days AS DATE) AS implied FROM traffic WHERE onsale_days IS NOT NULL)
SELECT goods_id, count(DISTINCT implied) AS n_dates, min(implied) AS min_open_date, max(implied) AS max_open_date,
       count(*) AS rows
FROM r GROUP BY goods_id HAVING count(DISTINCT implied) >= 2"""


def stage_target_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write traffic of goods with a target SKU, tagged with week; return it."""
    out = out_dir or new_work_dir(spark, "staged-traffic")
    targets, sku_goods, daily = (read_table(spark, data_dir, n) for n in (TARGETS, MAPPING, TRAFFIC))
    goods = C.distinct_target_goods(targets, sku_goods)
    write_table(TR.stage_target_traffic(daily, goods, settings), out)
    return read_staged(spark, out).select(
        "goods_id", "data_date", "own_week", *TR.COUNTS, "onsale_days"
    )


STAGE_TARGET_TRAFFIC_SQL = f"""WITH {TRAFFIC_CTE}
SELECT goods_id, data_date, own_week, goods_click, cart_click, favorites_click, sales_uv, onsale_days
FROM traffic_weeks
WHERE goods_id IN (SELECT m.goods_id FROM goods_sku_relation m JOIN forecast_targets t ON m.sku_id = t.sku_id)"""


# Catalog --------------------------------------------------------------------

def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sku_catalog(read_table(spark, data_dir, MAPPING), read_table(spark, data_dir, CATALOG))


SKU_CATALOG_SQL = f"""SELECT m.sku_id, m.goods_id, g.brand_id, g.goods_season, g.cat_level1_id, g.cat_level2_id,
  g.cat_level3_id, g.cat_level4_id, g.cat_level5_id, {CAT_PATH_SQL.replace('cat_level', 'g.cat_level')} AS cat_path
FROM (SELECT DISTINCT sku_id, goods_id FROM goods_sku_relation) m JOIN goodsinfo g ON m.goods_id = g.goods_id"""


def target_goods_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.target_goods_map(read_table(spark, data_dir, TARGETS), read_table(spark, data_dir, MAPPING))


TARGET_GOODS_MAP_SQL = """SELECT t.sku_id, m.goods_id FROM forecast_targets t
LEFT JOIN (SELECT DISTINCT sku_id, goods_id FROM goods_sku_relation) m ON t.sku_id = m.sku_id"""


def distinct_target_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_target_goods(read_table(spark, data_dir, TARGETS), read_table(spark, data_dir, MAPPING))


DISTINCT_TARGET_GOODS_SQL = """SELECT m.goods_id, count(DISTINCT m.sku_id) AS targets
FROM goods_sku_relation m JOIN forecast_targets t ON m.sku_id = t.sku_id GROUP BY m.goods_id"""


def orphan_targets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t, m, g, s, d = (read_table(spark, data_dir, n) for n in (TARGETS, MAPPING, CATALOG, SALES, TRAFFIC))
    return orphan_targets(t, m, g, s, d)


ORPHAN_TARGETS_REPORT_SQL = f"""SELECT t.sku_id,
  EXISTS (SELECT 1 FROM goods_sku_relation m WHERE m.sku_id = t.sku_id) AS has_mapping,
  EXISTS (SELECT 1 FROM goods_sku_relation m JOIN goodsinfo g ON m.goods_id = g.goods_id WHERE m.sku_id = t.sku_id) AS has_info,
  EXISTS (SELECT 1 FROM goodsale s WHERE s.sku_id = t.sku_id AND {compact_date_sql('s.data_date')} IS NOT NULL) AS has_sales,
  EXISTS (SELECT 1 FROM goods_sku_relation m JOIN goodsdaily d ON m.goods_id = d.goods_id
          WHERE m.sku_id = t.sku_id AND {compact_date_sql('d.data_date')} IS NOT NULL) AS has_traffic
FROM forecast_targets t"""


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_issues(
        read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, MAPPING), read_table(spark, data_dir, TARGETS)
    )


VALIDATE_CATALOG_SQL = """
SELECT 'goods_sku_relation' AS table_name, sku_id AS key_value, 'repeated_row' AS issue
  FROM goods_sku_relation GROUP BY sku_id HAVING count(*) > count(DISTINCT goods_id)
UNION ALL
SELECT 'goods_sku_relation', sku_id, 'conflicting_goods' FROM goods_sku_relation GROUP BY sku_id HAVING count(DISTINCT goods_id) >= 2
UNION ALL
SELECT DISTINCT 'goods_sku_relation', sku_id, 'goods_without_info' FROM goods_sku_relation WHERE goods_id NOT IN (SELECT goods_id FROM goodsinfo)
UNION ALL
SELECT DISTINCT 'goodsinfo', goods_id, 'missing_attribute' FROM goodsinfo
  WHERE brand_id IS NULL OR goods_season IS NULL OR cat_level1_id IS NULL OR cat_level2_id IS NULL
     OR cat_level3_id IS NULL OR cat_level4_id IS NULL OR cat_level5_id IS NULL
UNION ALL
SELECT 'goodsinfo', goods_id, 'repeated_goods' FROM goodsinfo GROUP BY goods_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'forecast_targets', sku_id, 'unknown_target' FROM forecast_targets WHERE sku_id NOT IN (SELECT sku_id FROM goods_sku_relation)
UNION ALL
SELECT 'forecast_targets', sku_id, 'repeated_target' FROM forecast_targets GROUP BY sku_id HAVING count(*) > 1"""


# Roll-ups -------------------------------------------------------------------

def goods_weekly_sales(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return R.goods_weekly_sales(_counted(spark, data_dir, settings), read_table(spark, data_dir, MAPPING))


GOODS_WEEKLY_SALES_SQL = f"""WITH {COUNTED_SALES_CTE}
SELECT m.goods_id, c.own_week, CAST(sum(c.goods_num) AS BIGINT) AS units, count(DISTINCT c.sku_id) AS skus
FROM counted c JOIN (SELECT DISTINCT sku_id, goods_id FROM goods_sku_relation) m ON c.sku_id = m.sku_id
GROUP BY m.goods_id, c.own_week"""


def launch_demand_curve(spark: SparkSession, data_dir: str, start: dt.date = TREND_START, end: dt.date = TREND_END) -> DataFrame:
    """Weekly demand by weeks since listing, to plan new goods without sales history."""
    mapping, info, daily = (read_table(spark, data_dir, n) for n in (MAPPING, CATALOG, TRAFFIC))
    return R.launch_demand_curve(_counted(spark, data_dir, days=(start, end)), mapping, info, TR.goods_open_date(daily), start, end)


LAUNCH_DEMAND_CURVE_SQL = f"""WITH {COUNTED_SALES_CTE}, opened AS ({GOODS_OPEN_DATE_SQL}),
g AS (SELECT i.goods_id, i.cat_level1_id, o.open_date FROM goodsinfo i JOIN opened o ON i.goods_id = o.goods_id),
w AS (SELECT g.*, CAST(n AS INTEGER) AS age_week FROM g, range(0, 2000) r(n)
      WHERE open_date + CAST(7 * n AS INTEGER) >= DATE '{TREND_START}' AND open_date + CAST(7 * n + 6 AS INTEGER) <= DATE '{TREND_END}'),
s AS (SELECT m.goods_id, c.data_date, sum(c.goods_num) AS units
      FROM counted c JOIN (SELECT DISTINCT sku_id, goods_id FROM goods_sku_relation) m ON c.sku_id = m.sku_id GROUP BY ALL),
u AS (SELECT w.cat_level1_id, w.goods_id, w.age_week, coalesce(sum(s.units), 0) AS units
      FROM w LEFT JOIN s ON w.goods_id = s.goods_id AND s.data_date BETWEEN w.open_date + 7 * w.age_week AND w.open_date + 7 * w.age_week + 6
      GROUP BY ALL)
SELECT cat_level1_id, age_week, count(*) AS goods, CAST(sum(units) AS BIGINT) AS units, sum(units) / count(*) AS mean_units
FROM u GROUP BY cat_level1_id, age_week"""


def promotion_uplift(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How much more each goods sells on discounted days than at full price, to plan promotions."""
    counted = _counted(spark, data_dir, settings, keep=("goods_num",) + S.PRICE_COLUMNS)
    return R.promotion_uplift(counted, read_table(spark, data_dir, MAPPING))


PROMOTION_UPLIFT_SQL = f"""WITH {COUNTED_SALES_CTE},
p AS (SELECT sku_id, goods_num, {price_sql('orginal_shop_price')} - {price_sql('goods_price')} > 0.005 AS promo FROM counted),
s AS (SELECT sku_id, count(*) FILTER (WHERE promo) AS days, sum(goods_num) FILTER (WHERE promo) AS units,
             avg(goods_num) FILTER (WHERE NOT promo) AS base
      FROM p GROUP BY sku_id HAVING bool_or(promo) AND NOT bool_and(promo)),
g AS (SELECT m.goods_id, CAST(sum(days) AS BIGINT) AS promo_days, CAST(sum(units) AS BIGINT) AS promo_units,
             sum(base * days) AS base_units
      FROM s JOIN (SELECT DISTINCT sku_id, goods_id FROM goods_sku_relation) m ON s.sku_id = m.sku_id GROUP BY m.goods_id)
SELECT *, CASE WHEN base_units <> 0 THEN promo_units / base_units END AS uplift FROM g"""


def weekly_conversion_rates(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    days = newest_weeks(settings.anchor, settings.history_weeks)
    weekly = TR.weekly_goods_traffic(read_table(spark, data_dir, TRAFFIC).where(within_days("data_date", *days)), settings)
    return R.weekly_conversion_rates(
        weekly, _counted(spark, data_dir, settings, days=days), read_table(spark, data_dir, MAPPING), settings.history_weeks
    )


WEEKLY_CONVERSION_RATES_SQL = f"""WITH {TRAFFIC_CTE}, {COUNTED_SALES_CTE},
tw AS (SELECT goods_id, own_week, CAST(coalesce(sum(goods_click), 0) AS BIGINT) AS clicks,
              CAST(coalesce(sum(cart_click), 0) AS BIGINT) AS carts, CAST(coalesce(sum(sales_uv), 0) AS BIGINT) AS buyers
       FROM traffic_weeks WHERE own_week BETWEEN 0 AND 14 GROUP BY goods_id, own_week),
u AS (SELECT m.goods_id, c.own_week, sum(c.goods_num) AS units
      FROM counted c JOIN (SELECT DISTINCT sku_id, goods_id FROM goods_sku_relation) m ON c.sku_id = m.sku_id
      GROUP BY m.goods_id, c.own_week)
SELECT tw.goods_id, tw.own_week, clicks, carts, buyers, CAST(coalesce(u.units, 0) AS BIGINT) AS units,
  CASE WHEN clicks <> 0 THEN CAST(coalesce(u.units, 0) AS DOUBLE) / clicks END AS units_per_click,
  CASE WHEN clicks <> 0 THEN CAST(carts AS DOUBLE) / clicks END AS cart_rate
FROM tw LEFT JOIN u ON tw.goods_id = u.goods_id AND tw.own_week = u.own_week"""


def _catalog_sales(spark, data_dir, settings, weeks: int = 52) -> DataFrame:
    """Units per SKU and week 0..weeks-1, for SKUs whose goods has a catalog row."""
    weekly = S.weekly_sku_sales(_counted(spark, data_dir, settings, days=newest_weeks(settings.anchor, weeks)))
    cat = C.sku_catalog(read_table(spark, data_dir, MAPPING), read_table(spark, data_dir, CATALOG))
    return weekly.join(cat.select("sku_id", "cat_level1_id", "cat_level2_id", "cat_level3_id", "cat_path"), "sku_id", "inner")


def category_weekly_rollup(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return R.category_weekly_rollup(_catalog_sales(spark, data_dir, settings))


_CATALOG_SALES_SQL = f"""{COUNTED_SALES_CTE},
cs AS (SELECT c.sku_id, c.own_week, c.goods_num, g.cat_level1_id, g.cat_level2_id, g.cat_level3_id
       FROM counted c JOIN (SELECT DISTINCT sku_id, goods_id FROM goods_sku_relation) m ON c.sku_id = m.sku_id
       JOIN goodsinfo g ON m.goods_id = g.goods_id WHERE c.own_week BETWEEN 0 AND 51)"""

CATEGORY_WEEKLY_ROLLUP_SQL = f"""WITH {_CATALOG_SALES_SQL}
SELECT own_week, 3 AS depth, cat_level1_id, cat_level2_id, cat_level3_id, CAST(sum(goods_num) AS BIGINT) AS units, count(DISTINCT sku_id) AS skus
  FROM cs GROUP BY own_week, cat_level1_id, cat_level2_id, cat_level3_id
UNION ALL
SELECT own_week, 2, cat_level1_id, cat_level2_id, NULL, CAST(sum(goods_num) AS BIGINT), count(DISTINCT sku_id)
  FROM cs GROUP BY own_week, cat_level1_id, cat_level2_id
UNION ALL
SELECT own_week, 1, cat_level1_id, NULL, NULL, CAST(sum(goods_num) AS BIGINT), count(DISTINCT sku_id) FROM cs GROUP BY own_week, cat_level1_id
UNION ALL
SELECT own_week, 0, NULL, NULL, NULL, CAST(sum(goods_num) AS BIGINT), count(DISTINCT sku_id) FROM cs GROUP BY own_week"""


def approx_active_skus_by_category(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return R.approx_active_skus(_catalog_sales(spark, data_dir, settings), "cat_level1_id", rsd=0.01)


# Exact counts the estimates are checked against (within 5%).
EXACT_ACTIVE_SKUS_BY_CATEGORY_SQL = f"""WITH {_CATALOG_SALES_SQL}
SELECT cat_level1_id, own_week, CAST(count(DISTINCT sku_id) AS DOUBLE) AS active_skus FROM cs GROUP BY cat_level1_id, own_week"""


def approx_path_sales_quantiles(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Median and 90th percentile of eight-week units of selling SKUs per category path."""
    counted = _counted(spark, data_dir, settings)
    per_sku = counted.groupBy("sku_id").agg(
        F.sum(F.when(F.col("own_week").between(0, settings.frame_weeks - 1), F.col("goods_num")).otherwise(0)).alias("v")
    )
    cat = C.sku_catalog(read_table(spark, data_dir, MAPPING), read_table(spark, data_dir, CATALOG))
    rows = per_sku.join(cat.select("sku_id", "cat_path").distinct(), "sku_id", "inner")
    return R.approx_group_quantiles(rows, "cat_path", "v")


# Values per SKU the approximate quantiles are checked against.
PATH_SALES_VALUES_SQL = f"""WITH {COUNTED_SALES_CTE}
SELECT {CAT_PATH_SQL.replace('cat_level', 'g.cat_level')} AS cat_path, s.v
FROM (SELECT sku_id, sum(CASE WHEN own_week BETWEEN 0 AND 7 THEN goods_num ELSE 0 END) AS v FROM counted GROUP BY sku_id) s
JOIN (SELECT DISTINCT sku_id, goods_id FROM goods_sku_relation) m ON s.sku_id = m.sku_id
JOIN goodsinfo g ON m.goods_id = g.goods_id"""

