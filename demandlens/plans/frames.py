"""Per-target-SKU series and hierarchy features, by frame and window.

Rows of the window jobs are (sku_id, frame, i) for frame 'score' (weeks
0..7) and 'train' (weeks 7..14, units of weeks 8..14 rescaled) and i = 1..8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, FRAMES, ForecastSettings
from demandlens.operators import hierarchy as H
from demandlens.operators.catalog import target_catalog_goods
from demandlens.operators.sales import counted_sales, sku_sales_pivot
from demandlens.operators.series import frames_table, long_windows, smoothed_columns
from demandlens.operators.skutable import goods_facts, target_sku_table
from demandlens.operators.traffic import goods_open_date, goods_traffic_pivot
from demandlens.session import new_work_dir
from demandlens.sources.sinks import read_staged, write_table
from demandlens.sources.tables import CATALOG, MAPPING, SALES, TARGETS, TRAFFIC, read_table
from demandlens.plans.sql_fragments import (
    CAT_PATH_SQL,
    COUNTED_SALES_CTE,
    TARGET_GOODS_CTE,
    TRAFFIC_CTE,
    level_sql,
    sales_pivot_cte,
    compact_date_sql,
    smoothed_sql,
    frame_value_sql,
    window_sql,
)


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def target_sales(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Targets with their weekly sales columns (NULL for SKUs without sales)."""
    targets, sales = _read(spark, data_dir, TARGETS, SALES)
    pivot = sku_sales_pivot(counted_sales(sales, settings), settings.history_weeks)
    return targets.select("sku_id").join(pivot, "sku_id", "left")


def _both_frames(table: DataFrame, settings: ForecastSettings, **kw) -> DataFrame:
    return frames_table(table, FRAMES, settings, **kw)


def kalman_smoothed_sales(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw and smoothed units of weeks 0..14 for every SKU with counted sales."""
    (sales,) = _read(spark, data_dir, SALES)
    pivot = sku_sales_pivot(counted_sales(sales, settings), settings.history_weeks)
    wide = pivot.select("sku_id", *[F.col(f"sales_{w}") for w in range(settings.history_weeks)], *smoothed_columns(settings))
    structs = [
        F.struct(
            F.lit(w).alias("own_week"),
            F.col(f"sales_{w}").alias("sales"),
            F.col(f"sales_smo_{w}").alias("smoothed"),
        )
        for w in range(settings.history_weeks)
    ]
    return wide.select("sku_id", F.inline(F.array(*structs)))


def decayed_demand_level(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    frames = _both_frames(target_sales(spark, data_dir, settings), settings, with_traffic=False)
    return frames.select("sku_id", "frame", F.col("decayed_level").alias("level"))


def sales_mean_median(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    frames = _both_frames(target_sales(spark, data_dir, settings), settings, with_traffic=False)
    return frames.select("sku_id", "frame", "mean_sale", "median_sale")


def cumulative_sales_windows(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    frames = _both_frames(target_sales(spark, data_dir, settings), settings, with_traffic=False)
    return long_windows(frames, ("sku_id",), ("sales_win",), settings.frame_weeks)


def _target_traffic_table(spark: SparkSession, data_dir: str, settings: ForecastSettings) -> DataFrame:
    targets, sku_goods, goods_info, daily = _read(spark, data_dir, TARGETS, MAPPING, CATALOG, TRAFFIC)
    goods = goods_info.select("goods_id").join(
        goods_traffic_pivot(daily, settings, settings.history_weeks), "goods_id", "inner"
    )
    return target_catalog_goods(targets, sku_goods, goods_info).join(goods, "goods_id", "left")


def _traffic_frames(spark, data_dir, settings) -> DataFrame:
    """Traffic windows per target SKU and frame, with sales columns absent."""
    table = _target_traffic_table(spark, data_dir, settings)
    for w in range(settings.history_weeks):
        table = table.withColumn(f"sales_{w}", F.lit(None).cast("bigint"))
    return _both_frames(table, settings, keep=("goods_id",))


def cumulative_traffic_windows(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    frames = _traffic_frames(spark, data_dir, settings)
    return long_windows(
        frames, ("sku_id",), ("click_win", "cart_win", "favorites_win", "uv_win"), settings.frame_weeks
    )


def goods_click_shares(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    rows = long_windows(_traffic_frames(spark, data_dir, settings), ("sku_id", "goods_id"), ("click_win",), settings.frame_weeks)
    out = H.group_share(rows, "goods_id", "click_win", "click_total")
    return out.select("sku_id", "frame", "i", "click_total", "share")


def _target_sales_goods(spark, data_dir, settings, daily: bool = False, prices: bool = False) -> DataFrame:
    targets, sales, sku_goods, goods_info = _read(spark, data_dir, TARGETS, SALES, MAPPING, CATALOG)
    traffic = read_table(spark, data_dir, TRAFFIC) if daily else None
    return target_sku_table(targets, sales, sku_goods, goods_info, traffic, settings, with_prices=prices)


HIER_KEYS = ("sku_id", "goods_id", "brand_id", "cat_level1_id", "cat_path")


def window_rows(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Long rows (sku, hierarchy keys, frame, i, sales_win) of target SKUs."""
    table = _target_sales_goods(spark, data_dir, settings)
    frames = _both_frames(table, settings, with_traffic=False, keep=HIER_KEYS[1:])
    return long_windows(frames, HIER_KEYS, ("sales_win",), settings.frame_weeks)


def goods_level_shares(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    out = H.group_share(window_rows(spark, data_dir, settings), "goods_id", "sales_win", "goods_total")
    return out.select("sku_id", "frame", "i", "goods_total", "share")


def brand_level_shares(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    out = H.group_share(window_rows(spark, data_dir, settings), "brand_id", "sales_win", "brand_total")
    return out.select("sku_id", "frame", "i", "brand_total", "share")


def category_level_shares(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    out = H.group_share(window_rows(spark, data_dir, settings), "cat_level1_id", "sales_win", "cat1_total")
    return out.select("sku_id", "frame", "i", "cat1_total", "share")


def path_level_stats(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    out = H.path_stats(window_rows(spark, data_dir, settings))
    return out.select("sku_id", "frame", "i", "cat_path", "path_total", "path_mean", "share", "gap")


def path_sales_rank(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    out = H.average_rank(window_rows(spark, data_dir, settings), ("cat_path", "frame", "i"), "sales_win")
    return out.select("sku_id", "frame", "i", "cat_path", "rank")


def sales_per_click(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    table = _target_sales_goods(spark, data_dir, settings, daily=True)
    frames = _both_frames(table, settings)
    return long_windows(frames, ("sku_id",), ("sales_per_click",), settings.frame_weeks).withColumnRenamed(
        "sales_per_click", "ratio"
    )


TRAFFIC_WINDOWS = ("click_win", "cart_win", "favorites_win", "uv_win")


def feature_table(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every windowed feature per target SKU, frame and window, for model work.

    The windows are written once. The totals, means and ranks of all groups
    are aggregates over that table, joined back to it.
    """
    table = _target_sales_goods(spark, data_dir, settings, daily=True)
    measures = ("sales_win", *TRAFFIC_WINDOWS, "sales_per_click")
    path = new_work_dir(spark, "feature-windows")
    write_table(long_windows(_both_frames(table, settings, keep=HIER_KEYS[1:]), HIER_KEYS, measures, settings.frame_weeks), path)
    rows = read_staged(spark, path)

    by = ["frame", "i"]
    out = rows.join(H.group_totals(rows, "goods_id", {"goods_total": "sales_win", "click_total": "click_win"}), ["goods_id", *by], "left")
    out = out.join(H.group_totals(rows, "brand_id", {"brand_total": "sales_win"}), ["brand_id", *by], "left")
    out = out.join(H.group_totals(rows, "cat_level1_id", {"cat1_total": "sales_win"}), ["cat_level1_id", *by], "left")
    paths = H.group_totals(rows, "cat_path", {"path_total": "sales_win"}, means={"path_mean": "sales_win"})
    out = out.join(paths, ["cat_path", *by], "left")
    out = out.join(H.value_ranks(rows, ["cat_path", *by], "sales_win", "path_rank"), ["cat_path", *by, "sales_win"], "left")
    return out.select(
        "sku_id",
        *by,
        *measures,
        "goods_total",
        H.share("sales_win", "goods_total").alias("goods_share"),
        "click_total",
        H.share("click_win", "click_total").alias("click_share"),
        "brand_total",
        H.share("sales_win", "brand_total").alias("brand_share"),
        "cat1_total",
        H.share("sales_win", "cat1_total").alias("cat1_share"),
        "path_total",
        H.share("sales_win", "path_total").alias("path_share"),
        "path_mean",
        (F.col("sales_win") - F.col("path_mean")).alias("path_gap"),
        "path_rank",
    )


def training_labels(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Week-0 units per target SKU: 0 if it sold only in other weeks, NULL if never."""
    targets, sales, sku_goods, goods_info = _read(spark, data_dir, TARGETS, SALES, MAPPING, CATALOG)
    pivot = sku_sales_pivot(counted_sales(sales, settings), 1)
    return (
        target_catalog_goods(targets, sku_goods, goods_info)
        .join(pivot, "sku_id", "left")
        .select("sku_id", "goods_id", F.col("sales_0").alias("label"))
    )


def sku_product_age(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    targets, sku_goods, goods_info, daily = _read(spark, data_dir, TARGETS, MAPPING, CATALOG, TRAFFIC)
    opened = goods_open_date(daily).select("goods_id", "open_date")
    return (
        target_catalog_goods(targets, sku_goods, goods_info)
        .join(opened, "goods_id", "left")
        .select(
            "sku_id",
            "open_date",
            F.datediff(F.lit(settings.train_age_date), F.col("open_date")).alias("onsale_train"),
            F.datediff(F.lit(settings.score_age_date), F.col("open_date")).alias("onsale_test"),
        )
    )


__all__ = [
    "kalman_smoothed_sales",
    "decayed_demand_level",
    "sales_mean_median",
    "cumulative_sales_windows",
    "cumulative_traffic_windows",
    "goods_click_shares",
    "goods_level_shares",
    "brand_level_shares",
    "category_level_shares",
    "path_level_stats",
    "path_sales_rank",
    "sales_per_click",
    "feature_table",
    "training_labels",
    "sku_product_age",
    "goods_facts",
]


# Checking SQL (DuckDB) of the jobs above.


_FRAMES_SQL = "(VALUES ('score'), ('train')) AS f(frame)"
_FRAME_I_SQL = "(SELECT frame, i FROM (VALUES ('score'), ('train')) a(frame), range(1, 9) b(i)) AS fi"


def _case_frame(expr_of) -> str:
    return "CASE frame WHEN 'score' THEN " + expr_of("score") + " ELSE " + expr_of("train") + " END"


def _case_frame_i(expr_of) -> str:
    parts = " ".join(
        f"WHEN frame = '{fr}' AND i = {i} THEN {expr_of(fr, i)}" for fr in ("score", "train") for i in range(1, 9)
    )
    return f"CASE {parts} END"


TARGET_SALES_CTES = f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte()},
target_sales AS (SELECT t.sku_id, {", ".join(f"p.sales_{w}" for w in range(15))}
                 FROM forecast_targets t LEFT JOIN sales_pivot p ON t.sku_id = p.sku_id)"""

KALMAN_SMOOTHED_SALES_SQL = f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte()}
SELECT sku_id, w AS own_week,
  CASE w {" ".join(f"WHEN {w} THEN sales_{w}" for w in range(15))} END AS sales,
  CASE w {" ".join(f"WHEN {w} THEN {smoothed_sql(w)}" for w in range(15))} END AS smoothed
FROM sales_pivot, range(0, 15) r(w)"""

DECAYED_DEMAND_LEVEL_SQL = f"""{TARGET_SALES_CTES}
SELECT sku_id, frame, {_case_frame(level_sql)} AS level
FROM target_sales, {_FRAMES_SQL}"""


def _mean_sql(frame: str) -> str:
    return "CAST((" + " + ".join(frame_value_sql(frame, k) for k in range(8)) + ") AS DOUBLE) / 8"


def _median_sql(frame: str) -> str:
    arr = "list_sort([" + ", ".join(f"CAST({frame_value_sql(frame, k)} AS DECIMAL(30,4))" for k in range(8)) + "])"
    return f"CASE WHEN sales_0 IS NOT NULL THEN CAST(({arr}[4] + {arr}[5]) AS DOUBLE) / 2 END"


SALES_MEAN_MEDIAN_SQL = f"""{TARGET_SALES_CTES}
SELECT sku_id, frame, {_case_frame(_mean_sql)} AS mean_sale, {_case_frame(_median_sql)} AS median_sale
FROM target_sales, {_FRAMES_SQL}"""

CUMULATIVE_SALES_WINDOWS_SQL = f"""{TARGET_SALES_CTES}
SELECT sku_id, frame, CAST(i AS INTEGER) AS i, {_case_frame_i(window_sql)} AS sales_win
FROM target_sales, {_FRAME_I_SQL}"""

_NO_PATH = "'nan_nan_nan_nan_nan'"

WINDOW_ROWS_CTES = f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte()}, {TARGET_GOODS_CTE},
base AS (
  SELECT tg.sku_id, tg.goods_id, gi.brand_id, gi.cat_level1_id,
         coalesce({CAT_PATH_SQL.replace('cat_level', 'gi.cat_level')}, {_NO_PATH}) AS cat_path,
         {", ".join(f"p.sales_{w}" for w in range(15))}
  FROM target_goods tg
  LEFT JOIN sales_pivot p ON tg.sku_id = p.sku_id
  LEFT JOIN goodsinfo gi ON tg.goods_id = gi.goods_id
),
wins AS (
  SELECT sku_id, goods_id, brand_id, cat_level1_id, cat_path, frame, CAST(i AS INTEGER) AS i,
         {_case_frame_i(window_sql)} AS sales_win
  FROM base, {_FRAME_I_SQL}
)"""


def _share_sql(key: str, total: str) -> str:
    return f"""{WINDOW_ROWS_CTES},
tot AS (SELECT {key}, frame, i, CAST(coalesce(sum(sales_win), 0) AS DOUBLE) AS {total}
        FROM wins WHERE {key} IS NOT NULL GROUP BY {key}, frame, i)
SELECT w.sku_id, w.frame, w.i, t.{total},
       CASE WHEN t.{total} <> 0 THEN w.sales_win / t.{total} END AS share
FROM wins w LEFT JOIN tot t ON w.{key} = t.{key} AND w.frame = t.frame AND w.i = t.i"""


GOODS_LEVEL_SHARES_SQL = _share_sql("goods_id", "goods_total")
BRAND_LEVEL_SHARES_SQL = _share_sql("brand_id", "brand_total")
CATEGORY_LEVEL_SHARES_SQL = _share_sql("cat_level1_id", "cat1_total")

PATH_LEVEL_STATS_SQL = f"""{WINDOW_ROWS_CTES},
tot AS (SELECT cat_path, frame, i, CAST(coalesce(sum(sales_win), 0) AS DOUBLE) AS path_total,
               avg(sales_win) AS path_mean
        FROM wins GROUP BY cat_path, frame, i)
SELECT w.sku_id, w.frame, w.i, w.cat_path, t.path_total, t.path_mean,
       CASE WHEN t.path_total <> 0 THEN w.sales_win / t.path_total END AS share,
       w.sales_win - t.path_mean AS gap
FROM wins w LEFT JOIN tot t ON w.cat_path = t.cat_path AND w.frame = t.frame AND w.i = t.i"""

PATH_SALES_RANK_SQL = f"""{WINDOW_ROWS_CTES}
SELECT sku_id, frame, i, cat_path,
  CASE WHEN sales_win IS NOT NULL THEN
    rank() OVER (PARTITION BY cat_path, frame, i ORDER BY sales_win ASC NULLS LAST)
    + (count(*) OVER (PARTITION BY cat_path, frame, i, sales_win) - 1) / 2.0 END AS rank
FROM wins"""

TRAFFIC_WIDE_CTE = f"""{TRAFFIC_CTE},
traffic_pivot AS (
  SELECT goods_id,
  {", ".join(f"CAST(coalesce(sum({c}) FILTER (WHERE own_week = {w}), 0) AS BIGINT) AS {c}_{w}" for c in ("goods_click", "cart_click", "favorites_click", "sales_uv") for w in range(15))}
  FROM traffic_weeks GROUP BY goods_id
)"""


def _click_sql(frame: str, i: int) -> str:
    o = 0 if frame == "score" else 7
    return f"goods_click_{o + i - 1}"


def _running_sql(col: str):
    def f(frame: str, i: int) -> str:
        o = 0 if frame == "score" else 7
        return "(" + " + ".join(f"{col}_{o + k}" for k in range(i)) + ")"
    return f


TARGET_TRAFFIC_SQL = f"""WITH {TARGET_GOODS_CTE}, {TRAFFIC_WIDE_CTE},
tt AS (SELECT tg.sku_id, tg.goods_id, tp.* EXCLUDE (goods_id)
       FROM target_goods tg LEFT JOIN traffic_pivot tp ON tg.goods_id = tp.goods_id)"""

CUMULATIVE_TRAFFIC_WINDOWS_SQL = f"""{TARGET_TRAFFIC_SQL}
SELECT sku_id, frame, CAST(i AS INTEGER) AS i,
  {_case_frame_i(_click_sql)} AS click_win,
  {_case_frame_i(_running_sql('cart_click'))} AS cart_win,
  {_case_frame_i(_running_sql('favorites_click'))} AS favorites_win,
  {_case_frame_i(_running_sql('sales_uv'))} AS uv_win
FROM tt, {_FRAME_I_SQL}"""

GOODS_CLICK_SHARES_SQL = f"""{TARGET_TRAFFIC_SQL},
rows AS (SELECT sku_id, goods_id, frame, CAST(i AS INTEGER) AS i, {_case_frame_i(_click_sql)} AS click_win
         FROM tt, {_FRAME_I_SQL}),
tot AS (SELECT goods_id, frame, i, CAST(coalesce(sum(click_win), 0) AS DOUBLE) AS click_total
        FROM rows WHERE goods_id IS NOT NULL GROUP BY goods_id, frame, i)
SELECT r.sku_id, r.frame, r.i, t.click_total,
       CASE WHEN t.click_total <> 0 THEN r.click_win / t.click_total END AS share
FROM rows r LEFT JOIN tot t ON r.goods_id = t.goods_id AND r.frame = t.frame AND r.i = t.i"""

SALES_PER_CLICK_SQL = f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte()}, {TARGET_GOODS_CTE}, {TRAFFIC_WIDE_CTE},
base AS (SELECT tg.sku_id, {", ".join(f"p.sales_{w}" for w in range(15))}, tp.* EXCLUDE (goods_id)
         FROM target_goods tg LEFT JOIN sales_pivot p ON tg.sku_id = p.sku_id
         LEFT JOIN traffic_pivot tp ON tg.goods_id = tp.goods_id),
r AS (SELECT sku_id, frame, CAST(i AS INTEGER) AS i, {_case_frame_i(window_sql)} AS sales_win,
             {_case_frame_i(_click_sql)} AS click_win FROM base, {_FRAME_I_SQL})
SELECT sku_id, frame, i, CASE WHEN click_win <> 0 THEN sales_win / click_win END AS ratio FROM r"""



def _total_sql(key: str, value: str = "sales_win") -> str:
    return f"""CASE WHEN {key} IS NOT NULL THEN
    CAST(coalesce(sum({value}) OVER (PARTITION BY {key}, frame, i), 0) AS DOUBLE) END"""


def _ratio_sql(value: str, total: str) -> str:
    return f"CASE WHEN {total} <> 0 THEN {value} / {total} END"


FEATURE_TABLE_SQL = f"""{WINDOW_ROWS_CTES}, {TRAFFIC_WIDE_CTE},
traffic_wins AS (
  SELECT tg.sku_id, frame, CAST(i AS INTEGER) AS i,
    {_case_frame_i(_click_sql)} AS click_win,
    {_case_frame_i(_running_sql('cart_click'))} AS cart_win,
    {_case_frame_i(_running_sql('favorites_click'))} AS favorites_win,
    {_case_frame_i(_running_sql('sales_uv'))} AS uv_win
  FROM target_goods tg LEFT JOIN traffic_pivot tp ON tg.goods_id = tp.goods_id, {_FRAME_I_SQL}
),
both_wins AS (SELECT * FROM wins JOIN traffic_wins USING (sku_id, frame, i)),
totals AS (
  SELECT *, {_total_sql('goods_id')} AS goods_total, {_total_sql('goods_id', 'click_win')} AS click_total,
    {_total_sql('brand_id')} AS brand_total, {_total_sql('cat_level1_id')} AS cat1_total,
    {_total_sql('cat_path')} AS path_total, avg(sales_win) OVER (PARTITION BY cat_path, frame, i) AS path_mean,
    CASE WHEN sales_win IS NOT NULL THEN
      rank() OVER (PARTITION BY cat_path, frame, i ORDER BY sales_win ASC NULLS LAST)
      + (count(*) OVER (PARTITION BY cat_path, frame, i, sales_win) - 1) / 2.0 END AS path_rank
  FROM both_wins
)
SELECT sku_id, frame, i, sales_win, click_win, cart_win, favorites_win, uv_win,
  {_ratio_sql('sales_win', 'click_win')} AS sales_per_click,
  goods_total, {_ratio_sql('sales_win', 'goods_total')} AS goods_share,
  click_total, {_ratio_sql('click_win', 'click_total')} AS click_share,
  brand_total, {_ratio_sql('sales_win', 'brand_total')} AS brand_share,
  cat1_total, {_ratio_sql('sales_win', 'cat1_total')} AS cat1_share,
  path_total, {_ratio_sql('sales_win', 'path_total')} AS path_share,
  path_mean, sales_win - path_mean AS path_gap, path_rank
FROM totals"""

TRAINING_LABELS_SQL = f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte(1)}, {TARGET_GOODS_CTE}
SELECT tg.sku_id, tg.goods_id, p.sales_0 AS label
FROM target_goods tg LEFT JOIN sales_pivot p ON tg.sku_id = p.sku_id"""

OPEN_DATE_CTE = """
open_rows AS (
  SELECT goods_id, {d} AS d, onsale_days FROM goodsdaily
  WHERE {d} IS NOT NULL AND onsale_days IS NOT NULL
),
opened AS (
  SELECT goods_id, arg_min(d, (d, onsale_days)) AS first_date,
         arg_min(onsale_days, (d, onsale_days)) AS onsale_days
  FROM open_rows GROUP BY goods_id
)""".replace("{d}", "(" + compact_date_sql("data_date") + ")")

SKU_PRODUCT_AGE_SQL = f"""WITH {TARGET_GOODS_CTE}, {OPEN_DATE_CTE},
od AS (SELECT goods_id, CAST(first_date - CAST(onsale_days AS INTEGER) AS DATE) AS open_date FROM opened)
SELECT tg.sku_id, od.open_date,
       CAST(DATE '{DEFAULT_SETTINGS.train_age_date}' - od.open_date AS INTEGER) AS onsale_train,
       CAST(DATE '{DEFAULT_SETTINGS.score_age_date}' - od.open_date AS INTEGER) AS onsale_test
FROM target_goods tg LEFT JOIN od ON tg.goods_id = od.goods_id"""
