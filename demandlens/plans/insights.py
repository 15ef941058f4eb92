"""Reports on how single SKUs and categories sell: price response, level changes and bulk sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.functions.smoother import level_coefficients
from demandlens.operators import level_shifts, price_response as response
from demandlens.operators.catalog import distinct_mapping
from demandlens.operators.forecast import season_factor
from demandlens.operators.sales import counted_sales, week_sum
from demandlens.plans.rule_forecast import level_at
from demandlens.plans.sql_fragments import COUNTED_SALES_CTE, SEASON_SQL, level_sql, price_sql, sales_pivot_cte
from demandlens.sources.tables import CATALOG, MAPPING, SALES, read_table


def price_response(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Price elasticity of every category, for price planning."""
    counted = counted_sales(read_table(spark, data_dir, SALES), settings, keep=("goods_num", "goods_price"))
    return response.price_response(counted, read_table(spark, data_dir, MAPPING), read_table(spark, data_dir, CATALOG))


def _price_response_sql() -> str:
    ids = [f"cat_level{i}_id" for i in range(1, 6)]
    known = " ".join(f"WHEN coalesce({c}, -1) = -1 THEN {i}" for i, c in enumerate(ids))
    kept = ", ".join(f"CASE WHEN depth >= {i} THEN {c} END AS {c}" for i, c in enumerate(ids, start=1))
    levels = ["e0 AS (SELECT *, own AS elasticity FROM nodes WHERE depth = 0)"]
    for depth in range(1, 6):
        same = " AND ".join(f"n.{c} = p.{c}" for c in ids[: depth - 1]) or "true"
        levels.append(f"e{depth} AS (SELECT n.*, (n.xy + p.elasticity) / (n.xx + 1) AS elasticity FROM nodes n JOIN e{depth - 1} p ON {same} WHERE n.depth = {depth})")
    union = " UNION ALL ".join(f"SELECT depth, {', '.join(ids)}, n_rows, own, elasticity FROM e{d}" for d in range(6))
    return f"""WITH {COUNTED_SALES_CTE},
used AS (SELECT sku_id, ln({price_sql('goods_price')}) AS x, ln(goods_num) AS y FROM counted WHERE goods_num > 0 AND {price_sql('goods_price')} > 0),
centred AS (SELECT sku_id, x - avg(x) OVER (PARTITION BY sku_id) AS x, y - avg(y) OVER (PARTITION BY sku_id) AS y FROM used),
paths AS (
  SELECT m.sku_id, {', '.join(ids)}, CASE {known} ELSE 5 END AS lowest
  FROM (SELECT DISTINCT sku_id, goods_id FROM goods_sku_relation) m JOIN goodsinfo USING (goods_id)
),
placed AS (
  SELECT x, y, depth, {kept} FROM centred LEFT JOIN paths USING (sku_id), range(0, 6) t(depth) WHERE depth <= coalesce(lowest, 0)
),
sums AS (SELECT depth, {', '.join(ids)}, count(*) AS n_rows, sum(x * x) AS xx, sum(x * y) AS xy FROM placed GROUP BY ALL),
nodes AS (SELECT *, CASE WHEN xx >= 1e-9 THEN xy / xx END AS own FROM sums),
{', '.join(levels)}
SELECT CAST(depth AS INTEGER) AS depth, * EXCLUDE (depth) FROM ({union})"""


PRICE_RESPONSE_SQL = _price_response_sql()


def demand_level_shifts(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Lasting changes of every SKU's weekly sales level over the last year."""
    return level_shifts.level_shifts(counted_sales(read_table(spark, data_dir, SALES), settings), settings.anchor)


# A record with more units than this many typical days is a bulk sale.
BULK_DAYS = 20


def bulk_sales_report(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sales records far above what the SKU usually sells a day, and how much each moves its forecast.

    A typical day is the median over the days with sales. The forecast is a
    weighted sum of weekly units, so the effect of one record is its surplus
    over a typical day times the weight of its week. Weeks that the forecast
    doesn't look at have the weight 0.

    A SKU's days are gathered in one row, of which only bulk sales go on.
    """
    counted = counted_sales(read_table(spark, data_dir, SALES), settings)
    day = F.struct("data_date", "own_week", "goods_num")
    skus = counted.groupBy("sku_id").agg(
        F.median(F.when(F.col("goods_num") > 0, F.col("goods_num"))).alias("typical"),
        F.array(*[week_sum(w) for w in range(settings.history_weeks)]).alias("s"),
        F.collect_list(day).alias("days"),
    )
    bulk = F.filter("days", lambda d: d["goods_num"] > BULK_DAYS * F.col("typical"))
    rows = skus.select("sku_id", "typical", level_at(0, settings).alias("level"), F.inline(bulk))

    seasons = distinct_mapping(read_table(spark, data_dir, MAPPING)).join(read_table(spark, data_dir, CATALOG).select("goods_id", "goods_season"), "goods_id")
    rows = rows.join(seasons, "sku_id", "left")
    scale = season_factor("goods_season", settings) * F.lit(sum(settings.horizon))
    coefs, det = level_coefficients(settings.history_weeks, 0, tuple(settings.score_level_weights))
    weights = F.array(*[F.lit(c / (settings.level_divisor * det)) for c in coefs])
    weight = F.coalesce(F.get(weights, F.col("own_week")), F.lit(0.0))
    effect = (F.col("goods_num") - F.col("typical")) * weight * scale
    return rows.select("sku_id", "data_date", "goods_num", "typical", (F.col("level") * scale).alias("forecast"), effect.alias("forecast_effect"))


_SHIFTED = [f"sales_{w} - CASE WHEN own_week = {w} THEN b.goods_num - typical ELSE 0 END AS sales_{w}" for w in range(15)]

BULK_SALES_REPORT_SQL = f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte()},
typical AS (SELECT sku_id, median(goods_num) AS typical FROM counted WHERE goods_num > 0 GROUP BY sku_id),
bulk AS (SELECT c.sku_id, data_date, own_week, goods_num, typical FROM counted c JOIN typical USING (sku_id) WHERE goods_num > {BULK_DAYS} * typical),
instead AS (SELECT b.sku_id, data_date, {', '.join(_SHIFTED)} FROM bulk b JOIN sales_pivot USING (sku_id)),
factors AS (SELECT DISTINCT sku_id, {SEASON_SQL} AS factor FROM goods_sku_relation JOIN goodsinfo USING (goods_id)),
levels AS (
  SELECT b.*, {level_sql('score', prefix='p.')} AS level, {level_sql('score', prefix='i.')} AS other
  FROM bulk b JOIN sales_pivot p ON p.sku_id = b.sku_id JOIN instead i ON i.sku_id = b.sku_id AND i.data_date = b.data_date
)
SELECT l.sku_id, data_date, goods_num, typical, level * 6.975 * coalesce(factor, 1) AS forecast, (level - other) * 6.975 * coalesce(factor, 1) AS forecast_effect
FROM levels l LEFT JOIN factors f ON f.sku_id = l.sku_id"""
