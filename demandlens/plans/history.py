"""Jobs over the history of the sales feed: what was known when, and forecasts judged by it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.functions.dates import end_of_day, week_index
from demandlens.functions.smoother import level_coefficients
from demandlens.operators import history as H
from demandlens.operators.sales import dated_sales
from demandlens.plans.rule_forecast import BACKTEST_STEPS, forecast_errors, level_at, weekly_history
from demandlens.plans.sql_fragments import COUNTED_SALES_CTE, SEASON_SQL, TARGET_GOODS_CTE, compact_date_sql
from demandlens.session import new_work_dir
from demandlens.sources.sinks import read_staged, write_table
from demandlens.sources.tables import SALES, read_table


def sales_as_of(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the history table of the sales feed and return it.

    ``sales_known_at`` reads the table at ``table_dir`` as of past moments. A
    later run on the same folder replaces the table once it is complete.
    """
    path = table_dir or new_work_dir(spark, "sales-history")
    write_table(H.sales_history(read_table(spark, data_dir, SALES)), path)
    return read_staged(spark, path)


SALES_AS_OF_SQL = f"""WITH r AS (
  SELECT DISTINCT sku_id, {compact_date_sql('data_date')} AS data_date, goods_num, goods_price, orginal_shop_price, load_time
  FROM goodsale WHERE {compact_date_sql('data_date')} IS NOT NULL)
SELECT sku_id, data_date, goods_num, goods_price, orginal_shop_price, load_time AS valid_from,
       (SELECT min(l.load_time) FROM r l WHERE l.sku_id = r.sku_id AND l.data_date = r.data_date AND l.load_time > r.load_time) AS valid_to
FROM r"""


def sales_known_at(spark: SparkSession, table_dir: str, moments: Sequence[dt.datetime]) -> DataFrame:
    """The sales table as known at each moment, from a written history table."""
    return H.known_at(read_staged(spark, table_dir), moments)


def backtest_rule_forecast_as_known(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS, steps: Sequence[int] = BACKTEST_STEPS
) -> DataFrame:
    """The rule back-test with forecasts made only from records loaded by the end of their anchor day.

    Late arrivals and later corrections are unknown to the forecast, as they
    were then, but count in the units it is judged by. SKUs without a known
    record at an anchor are left out there. Columns are those of
    ``backtest_rule_forecast``, so the two show what late data costs.

    All anchors are served by one aggregate per SKU and day, which picks the
    version that was the newest at each of them.
    """
    anchors = {k: settings.anchor - dt.timedelta(days=7 * k) for k in steps}
    dated = dated_sales(read_table(spark, data_dir, SALES)).repartition("sku_id")
    days = dated.groupBy("sku_id", "data_date").agg(
        F.min("load_time").alias("first_load"),
        *[F.max_by("goods_num", F.when(F.col("load_time") <= F.lit(end_of_day(a)), F.col("load_time"))).alias(f"units_{k}") for k, a in anchors.items()],
    )
    week = week_index("data_date", settings.anchor)

    def weekly_units(k: int) -> list[Column]:
        return [F.coalesce(F.sum(F.when(week == k + w, F.col(f"units_{k}"))), F.lit(0)) for w in range(settings.history_weeks)]

    then = days.groupBy("sku_id").agg(
        *[F.max((F.col("data_date") <= F.lit(a)) & (F.col("first_load") <= F.lit(end_of_day(a)))).alias(f"known_{k}") for k, a in anchors.items()],
        *[F.array(*weekly_units(k)).alias(f"then_{k}") for k in steps],
    )
    views = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"known_{k}").alias("known"), F.col(f"then_{k}").alias("then")) for k in steps])
    then = then.select("sku_id", F.inline(views)).where("known")
    now = weekly_history(spark, data_dir, max(steps), settings)
    level = level_at(0, settings, "then") * F.col("factor")
    return forecast_errors(now.join(then, "sku_id").select("k", level.alias("y"), "s"), settings)


def _known_errors_sql() -> str:
    settings = DEFAULT_SETTINGS
    coefs, det = level_coefficients(settings.history_weeks, 0, tuple(settings.score_level_weights))
    weights = ", ".join(f"({w}, {c})" for w, c in enumerate(coefs))
    horizon = ", ".join(f"({j}, {m!r})" for j, m in enumerate(settings.horizon, start=1))
    return f"""WITH {COUNTED_SALES_CTE}, {TARGET_GOODS_CTE},
anchors AS (SELECT k, DATE '{settings.anchor}' - CAST(7 * k AS INTEGER) AS a FROM range({min(BACKTEST_STEPS)}, {max(BACKTEST_STEPS) + 1}) t(k)),
seen AS (
  SELECT k, a, sku_id, d, coalesce(goods_num, 0) AS units FROM sales_dated, anchors
  WHERE d <= a AND load_time < CAST(a + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (PARTITION BY k, sku_id, d ORDER BY load_time DESC) = 1
),
levels AS (
  SELECT k, a, sku_id, CAST(sum(units * coalesce(c, 0)) AS DOUBLE) / {float(settings.level_divisor * det)!r} AS level
  FROM seen LEFT JOIN (VALUES {weights}) x(w, c) ON w = (a - d) // 7 GROUP BY k, a, sku_id
),
scored AS (
  SELECT k, a, l.sku_id, j, level * m * {SEASON_SQL} AS forecast
  FROM levels l JOIN target_goods USING (sku_id) LEFT JOIN goodsinfo USING (goods_id), (VALUES {horizon}) h(j, m)
),
sold AS (SELECT sku_id, own_week, sum(goods_num) AS units FROM counted GROUP BY sku_id, own_week),
judged AS (
  SELECT k, j, a, forecast, coalesce(units, 0) AS actual FROM scored s LEFT JOIN sold ON sold.sku_id = s.sku_id AND own_week = k - j
)
SELECT CAST(k AS INTEGER) AS k, CAST(j AS INTEGER) AS j, a AS anchor, count(*) AS skus, sum(forecast) AS forecast, CAST(sum(actual) AS BIGINT) AS actual,
       sum(abs(forecast - actual)) AS abs_error, CASE WHEN sum(actual) <> 0 THEN sum(abs(forecast - actual)) / sum(actual) END AS wape
FROM judged GROUP BY k, j, a"""


BACKTEST_RULE_FORECAST_AS_KNOWN_SQL = _known_errors_sql()
