"""SQL building blocks of the DuckDB queries that state what the jobs return.

Each job that SQL can state has a ``*_SQL`` constant beside it, written for
DuckDB over the five raw tables registered as views under their own names.
These fragments hold the rules every such query shares: which sales record
counts, how weeks are numbered, how a category path is written. The week
and smoother constants come from ``demandlens.config`` and
``demandlens.functions.smoother`` so that both sides use the same settings.
"""

from __future__ import annotations

from demandlens.config import DEFAULT_SETTINGS
from demandlens.functions.smoother import level_coefficients, smoother_numerators

ANCHOR = DEFAULT_SETTINGS.anchor.isoformat()

# A yyyyMMdd integer as a date, NULL unless it is a real 8-digit date.
def compact_date_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} BETWEEN 10000101 AND 99991231 "
        f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


def week_sql(col: str, anchor: str = ANCHOR) -> str:
    return f"CAST(floor((DATE '{anchor}' - {col}) / 7) AS INTEGER)"


PRICE_RE = r"[0-9]+(\.[0-9]+)?"


def price_sql(col: str) -> str:
    s = f"replace({col}, ',', '')"
    return f"CASE WHEN regexp_full_match({s}, '{PRICE_RE}') THEN CAST({s} AS DOUBLE) END"


# Counted sales: latest load_time per (sku_id, day) with a real date.
COUNTED_SALES_CTE = f"""
sales_dated AS (
  SELECT sku_id, goods_num, goods_price, orginal_shop_price, load_time,
         {compact_date_sql('data_date')} AS d
  FROM goodsale
),
counted AS (
  SELECT sku_id, d AS data_date, {week_sql('d')} AS own_week,
         CAST(coalesce(goods_num, 0) AS BIGINT) AS goods_num,
         goods_num AS raw_goods_num, goods_price, orginal_shop_price, load_time
  FROM sales_dated
  WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku_id, d ORDER BY load_time DESC) = 1
)"""


def sales_pivot_cte(weeks: int = 15) -> str:
    cols = ",\n  ".join(
        f"CAST(coalesce(sum(goods_num) FILTER (WHERE own_week = {w}), 0) AS BIGINT) AS sales_{w}"
        for w in range(weeks)
    )
    return f"""
sales_pivot AS (
  SELECT sku_id,
  {cols}
  FROM counted GROUP BY sku_id
)"""


# Traffic: distinct rows with a real date.
TRAFFIC_CTE = f"""
traffic AS (
  SELECT DISTINCT goods_id, {compact_date_sql('data_date')} AS data_date,
         goods_click, cart_click, favorites_click, sales_uv, onsale_days
  FROM goodsdaily
  WHERE {compact_date_sql('data_date')} IS NOT NULL
),
traffic_weeks AS (
  SELECT *, {week_sql('data_date')} AS own_week FROM traffic
)"""

# Target SKUs with their goods when the catalog has it.
TARGET_GOODS_CTE = """
mapping AS (SELECT DISTINCT sku_id, goods_id FROM goods_sku_relation),
known AS (SELECT m.sku_id, m.goods_id FROM mapping m WHERE m.goods_id IN (SELECT goods_id FROM goodsinfo)),
target_goods AS (
  SELECT t.sku_id, k.goods_id FROM forecast_targets t LEFT JOIN known k ON t.sku_id = k.sku_id
)"""

# Season factor of a goodsinfo row; 1 where there is none.
SEASON_SQL = "CASE WHEN goods_season = 4 THEN 0.5 WHEN goods_season IN (1, 2, 3) THEN 0.9 ELSE 1.0 END"

CAT_PATH_SQL = " || '_' || ".join(
    f"coalesce(CAST(cat_level{i}_id AS VARCHAR), 'nan')" for i in range(1, 6)
)


def level_sql(frame: str, settings=DEFAULT_SETTINGS, prefix: str = "") -> str:
    """Decayed level of a frame over columns sales_0..sales_14 as one exact quotient."""
    coefs, det = level_coefficients(
        settings.history_weeks, settings.frame_offset(frame), tuple(settings.level_weights(frame))
    )
    terms = " + ".join(f"{c} * {prefix}sales_{j}" for j, c in enumerate(coefs) if c)
    return f"CAST(({terms}) AS DOUBLE) / {float(settings.level_divisor * det)!r}"


def smoothed_sql(week: int, n: int = 15, prefix: str = "") -> str:
    num, det = smoother_numerators(n)
    terms = " + ".join(f"{c} * {prefix}sales_{j}" for j, c in enumerate(num[week]) if c)
    return f"CAST(({terms}) AS DOUBLE) / {float(det)!r}"


def frame_value_sql(frame: str, k: int, settings=DEFAULT_SETTINGS, prefix: str = "") -> str:
    """Lag k of a frame: raw units, training weeks 8..14 rescaled as decimals."""
    o = settings.frame_offset(frame)
    w = o + k
    col = f"CAST({prefix}sales_{w} AS DECIMAL(20,0))"
    if frame == "train" and k >= 1:
        return f"({col} * CAST({settings.train_rescale[k - 1]} AS DECIMAL(4,2)))"
    return col


def window_sql(frame: str, i: int, settings=DEFAULT_SETTINGS, prefix: str = "") -> str:
    return "CAST((" + " + ".join(frame_value_sql(frame, k, settings, prefix) for k in range(i)) + ") AS DOUBLE)"
