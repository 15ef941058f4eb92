"""Forecasts and stock decisions for planners, all from counted sales and the rule's season factors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.functions.dates import newest_weeks
from demandlens.operators import croston
from demandlens.operators.allocation import allocate, exact_price
from demandlens.operators.catalog import target_catalog_goods
from demandlens.operators.forecast import horizon_columns, season_factor
from demandlens.operators.reconciliation import reconcile
from demandlens.operators.sales import counted_sales, sku_sales_pivot, week_sum, weekly_sku_sales
from demandlens.operators.selection import value_at_rank
from demandlens.plans.rule_forecast import BACKTEST_STEPS, level_at, weekly_history
from demandlens.plans.sql_fragments import COUNTED_SALES_CTE, SEASON_SQL, TARGET_GOODS_CTE, level_sql, price_sql, sales_pivot_cte
from demandlens.session import new_work_dir
from demandlens.sources.sinks import read_staged, write_table
from demandlens.sources.tables import CATALOG, MAPPING, SALES, TARGETS, read_table

HORIZON_WEEKS = len(DEFAULT_SETTINGS.horizon)


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a written table, for jobs that read them more than once."""
    path = new_work_dir(rows.sparkSession, name)
    write_table(rows, path)
    return read_staged(rows.sparkSession, path)


def _sum(columns: list[Column]) -> Column:
    return reduce(Column.__add__, columns)


# Rarely sold SKUs ------------------------------------------------------------

def intermittent_demand(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Five-week forecast per target SKU by Croston's method, with its error at past anchors.

    The anchors are those of ``safety_stock``, from the SKU's first counted day
    on, so the two errors can be compared SKU by SKU. A SKU without any record
    has no forecast. One that never sold has the forecast 0.
    """
    weekly = weekly_sku_sales(counted_sales(read_table(spark, data_dir, SALES), settings))
    series = croston.sold_weeks(weekly, max(BACKTEST_STEPS))
    anchors = F.array(*[F.lit(k) for k in (0, *BACKTEST_STEPS)])
    rates = F.transform(anchors, lambda k: F.struct(k.alias("k"), croston.demand_rate(F.col("sold"), k).alias("state")))
    series = series.select("sku_id", "oldest_week", "recent", rates.alias("rates"))
    targets, sku_goods, goods_info = (read_table(spark, data_dir, n) for n in (TARGETS, MAPPING, CATALOG))
    rows = target_catalog_goods(targets, sku_goods, goods_info).join(series, "sku_id", "left").join(goods_info.select("goods_id", "goods_season"), "goods_id", "left")

    factor = sum(settings.horizon) * season_factor("goods_season", settings)
    judged = F.filter(F.slice("rates", 2, len(BACKTEST_STEPS)), lambda r: r["k"] <= F.col("oldest_week"))
    sold = lambda k: F.aggregate(F.slice("recent", k - HORIZON_WEEKS + 1, HORIZON_WEEKS), F.lit(0).cast("bigint"), lambda total, units: total + units)
    errors = F.transform(judged, lambda r: r["state"]["rate"] * F.col("factor") - sold(r["k"]))
    squares = F.aggregate(errors, F.lit(0.0), lambda total, e: total + e * e)
    now = F.get("rates", 0)["state"]
    rows = rows.withColumn("factor", factor)
    anchors = F.coalesce(F.size(judged), F.lit(0))
    return rows.select(
        "sku_id",
        now["size"].alias("size"),
        now["gap"].alias("gap"),
        (now["rate"] * F.col("factor")).alias("forecast"),
        F.when(F.col("rates").isNull(), 0).otherwise(anchors).alias("anchors"),
        F.sqrt(squares / F.nullif(anchors, F.lit(0))).alias("error_rms"),
    )


# The averages after their start are sums with falling weights, which SQL can state without going week by week.
INTERMITTENT_DEMAND_SQL = f"""WITH {COUNTED_SALES_CTE}, {TARGET_GOODS_CTE},
weekly AS (SELECT sku_id, own_week, sum(goods_num) AS units FROM counted GROUP BY sku_id, own_week),
oldest AS (SELECT sku_id, max(own_week) AS oldest_week FROM weekly GROUP BY sku_id),
anchors AS (SELECT unnest([0, {", ".join(map(str, BACKTEST_STEPS))}]) AS k),
sold AS (
  SELECT sku_id, k, own_week, units, row_number() OVER w AS i, count(*) OVER (PARTITION BY sku_id, k) AS m,
         lag(own_week) OVER w - own_week AS since
  FROM weekly, anchors WHERE units > 0 AND own_week >= k WINDOW w AS (PARTITION BY sku_id, k ORDER BY own_week DESC)
),
states AS (
  SELECT sku_id, k,
         avg(units) * power(0.9, max(m) - 1) + coalesce(sum(0.1 * power(0.9, m - i) * units) FILTER (WHERE i > 1), 0) AS size,
         (max(own_week) - k + 1) / max(m) * power(0.9, max(m) - 1) + coalesce(sum(0.1 * power(0.9, m - i) * since) FILTER (WHERE i > 1), 0) AS gap
  FROM sold GROUP BY sku_id, k
),
forecasts AS (
  SELECT o.sku_id, a.k, size, gap, coalesce(0.95 * size / gap, 0) * 6.975 * {SEASON_SQL} AS forecast,
         (SELECT coalesce(sum(units), 0) FROM weekly w WHERE w.sku_id = o.sku_id AND own_week BETWEEN a.k - 5 AND a.k - 1) AS actual
  FROM oldest o CROSS JOIN anchors a LEFT JOIN states s ON s.sku_id = o.sku_id AND s.k = a.k
  JOIN target_goods t ON t.sku_id = o.sku_id LEFT JOIN goodsinfo USING (goods_id)
  WHERE a.k = 0 OR oldest_week >= a.k
),
errors AS (SELECT sku_id, count(*) AS anchors, sqrt(avg(power(forecast - actual, 2))) AS error_rms FROM forecasts WHERE k > 0 GROUP BY sku_id)
SELECT t.sku_id, size, gap, forecast, CAST(coalesce(anchors, 0) AS INTEGER) AS anchors, error_rms
FROM forecast_targets t LEFT JOIN forecasts f ON f.sku_id = t.sku_id AND k = 0 LEFT JOIN errors e ON e.sku_id = t.sku_id"""


# A hierarchy that adds up ----------------------------------------------------

def reconciled_forecast(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Five-week forecasts of target SKUs, their goods and top-level categories that add up.

    Each node brings its own typical week, the median of the newest eight.
    Steady groups thereby correct their erratic members, and the reverse.
    SKUs without a goods in the catalog share one goods node without an id,
    under the category without an id. SKUs without any record have no node.
    """
    targets, sales, sku_goods, goods_info = (read_table(spark, data_dir, n) for n in (TARGETS, SALES, MAPPING, CATALOG))
    pivot = sku_sales_pivot(counted_sales(sales, settings), settings.frame_weeks)
    rows = target_catalog_goods(targets, sku_goods, goods_info).join(pivot, "sku_id")
    rows = rows.join(goods_info.select("goods_id", "cat_level1_id", "goods_season"), "goods_id", "left")
    series = [f"sales_{w}" for w in range(settings.frame_weeks)]
    adjusted = [(F.col(c) * season_factor("goods_season", settings)).alias(c) for c in series]
    leaves = _written(rows.select("cat_level1_id", "goods_id", "sku_id", *adjusted), "hierarchy")

    keys = ("cat_level1_id", "goods_id", "sku_id")
    tables = reconcile(leaves, [keys[:1], keys[:2], keys], series)
    levels = []
    for level, table in zip(("category", "goods", "sku"), tables, strict=True):
        ids = [F.col(k) if k in table.columns else F.lit(None).cast("string").alias(k) for k in keys]
        levels.append(table.select(F.lit(level).alias("level"), *ids, "base", *horizon_columns(F.col("value"), settings)))
    return reduce(DataFrame.unionByName, levels)


# Ranges around the forecast --------------------------------------------------

# Percent of cases that a range is meant to hold.
INTERVAL_PERCENT = 90
# Weeks back from an anchor at which the errors for its ranges were made; all their outcomes were known by then.
ERROR_STEPS = (5, 6, 7)


def forecast_intervals(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Five-week demand per target SKU with a range that past errors in its category suggest.

    Errors are measured against the size of the forecast. The range is as wide
    as all but a tenth of the errors that were known at the anchor. ``coverage``
    tells how often such ranges, built in the same way five weeks earlier, held
    what was sold since. SKUs without a record up to the anchor have no row, and
    SKUs without a category form a group of their own.
    """
    past = {"now": ERROR_STEPS, "before": tuple(ERROR_STEPS[0] + k for k in ERROR_STEPS)}
    steps = sorted({*past["now"], *past["before"]})
    history = weekly_history(spark, data_dir, max(steps) + settings.history_weeks, settings, ("cat_level1_id",))

    def forecast(k: int) -> Column:
        return level_at(k, settings) * F.col("factor") * F.lit(sum(settings.horizon))

    def error(k: int) -> Column:
        sold = _sum([F.get("s", k - j) for j in range(1, HORIZON_WEEKS + 1)])
        return F.when(F.col("oldest_week") >= k, F.abs(forecast(k) - sold) / (1 + F.abs(forecast(k))))

    rows = history.where("oldest_week >= 0").select("sku_id", "cat_level1_id", forecast(0).alias("forecast"), *[error(k).alias(f"error_{k}") for k in steps])
    rows = _written(rows, "forecast-errors")
    labelled = [F.struct(F.lit(when).alias("known"), F.col(f"error_{k}").alias("error")) for when, ks in past.items() for k in ks]
    errors = rows.select("cat_level1_id", F.inline(F.array(*labelled)))
    position = lambda n: F.least(F.floor((INTERVAL_PERCENT * (n + 1) + 99) / 100), n)
    widths = value_at_rank(errors, ["cat_level1_id", "known"], "error", position)
    widths = widths.groupBy("cat_level1_id").agg(*[F.max(F.when(F.col("known") == when, F.col("value"))).alias(when) for when in past])

    joined = rows.withColumnRenamed("cat_level1_id", "category").join(widths, F.col("category").eqNullSafe(F.col("cat_level1_id")), "left")
    newest = F.col(f"error_{ERROR_STEPS[0]}")
    held = joined.where(newest.isNotNull() & F.col("before").isNotNull()).groupBy("category").agg(F.avg((newest <= F.col("before") + 1e-9).cast("double")).alias("coverage"))
    out = joined.drop("cat_level1_id").join(held.withColumnRenamed("category", "cat_level1_id"), F.col("category").eqNullSafe(F.col("cat_level1_id")), "left")
    reach = F.col("now") * (1 + F.abs("forecast"))
    lower = F.when(reach.isNotNull(), F.greatest(F.col("forecast") - reach, F.lit(0.0)))
    return out.select("sku_id", F.col("category").alias("cat_level1_id"), "forecast", lower.alias("lower"), (F.col("forecast") + reach).alias("upper"), "coverage")


def _intervals_sql() -> str:
    weeks = [(k, ", ".join(f"sales_{k + w} AS sales_{w}" for w in range(15)), " + ".join(f"sales_{k - j}" for j in range(1, 6)) if k else "NULL") for k in (0, 5, 6, 7, 10, 11, 12)]
    shifted = " UNION ALL ".join(f"SELECT sku_id, {k} AS k, {columns}, {sold} AS sold FROM sales_pivot" for k, columns, sold in weeks)
    return f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte(27)}, {TARGET_GOODS_CTE},
oldest AS (SELECT sku_id, max(own_week) AS oldest_week FROM counted GROUP BY sku_id),
shifted AS ({shifted}),
f AS (
  SELECT s.sku_id, k, cat_level1_id AS cat, {level_sql('score')} * 6.975 * {SEASON_SQL} AS f, sold
  FROM shifted s JOIN oldest o ON s.sku_id = o.sku_id AND oldest_week >= k
  JOIN target_goods t ON t.sku_id = s.sku_id LEFT JOIN goodsinfo g ON g.goods_id = t.goods_id
),
e AS (SELECT cat, k, abs(f - sold) / (1 + abs(f)) AS e FROM f WHERE k > 0),
ranked AS (
  SELECT cat, k >= 10 AS old, e, row_number() OVER (PARTITION BY cat, k >= 10 ORDER BY e) AS i, count(*) OVER (PARTITION BY cat, k >= 10) AS n FROM e
),
q AS (SELECT cat, old, e AS q FROM ranked WHERE i = least((9 * (n + 1) + 9) // 10, n)),
held AS (
  SELECT e.cat, avg(CASE WHEN e <= q + 1e-9 THEN 1.0 ELSE 0.0 END) AS coverage
  FROM e JOIN q ON e.cat IS NOT DISTINCT FROM q.cat AND old WHERE k = 5 GROUP BY e.cat
)
SELECT sku_id, f.cat AS cat_level1_id, f AS forecast, CASE WHEN q IS NOT NULL THEN greatest(f - q * (1 + abs(f)), 0) END AS lower,
       f + q * (1 + abs(f)) AS upper, coverage
FROM f LEFT JOIN q ON f.cat IS NOT DISTINCT FROM q.cat AND NOT old LEFT JOIN held ON f.cat IS NOT DISTINCT FROM held.cat
WHERE k = 0"""


FORECAST_INTERVALS_SQL = _intervals_sql()


# Stock -----------------------------------------------------------------------

# Past spans of one forecast horizon whose sales stand for the possible demand.
DEMAND_SPANS = 10


def stock_allocation(spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stock for half of the typical five-week demand, given to the SKUs where it earns the most.

    Past five-week spans are taken as equally likely demands. A SKU's next unit
    is worth its price times the share of spans that would have sold it.
    SKUs without a readable price or without sales in all spans are left out.
    """
    counted = counted_sales(read_table(spark, data_dir, SALES), settings, keep=("goods_num", "goods_price"))
    price = exact_price("goods_price")
    spans = [F.greatest(_sum([week_sum(w) for w in range(i * HORIZON_WEEKS, (i + 1) * HORIZON_WEEKS)]), F.lit(0)) for i in range(DEMAND_SPANS)]
    skus = counted.withColumn("price", price).groupBy("sku_id").agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), F.col("data_date"))).alias("price"),
        F.array_sort(F.array(*spans)).alias("demands"),
    )
    skus = skus.where(F.col("price").isNotNull() & (F.get("demands", DEMAND_SPANS - 1) > 0)).join(read_table(spark, data_dir, TARGETS).select("sku_id"), "sku_id", "left_semi")
    skus = _written(skus.withColumn("cents", (F.col("price") * 100).cast("bigint")), "possible-demands")

    typical = skus.agg(F.sum(F.get("demands", DEMAND_SPANS // 2 - 1))).first()[0] or 0
    given = allocate(skus, typical // 2)
    rows = skus.join(given, "sku_id", "left").select("sku_id", "price", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "demands")
    sold = F.aggregate("demands", F.lit(0).cast("bigint"), lambda total, d: total + F.least(d, F.col("units")))
    return rows.select("sku_id", "price", "units", (sold / DEMAND_SPANS).alias("expected_sales"))


STOCK_ALLOCATION_SQL = f"""WITH {COUNTED_SALES_CTE}, {sales_pivot_cte(50)},
prices AS (
  SELECT sku_id, arg_max(CAST(round(CAST(replace(goods_price, ',', '') AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)), data_date) AS price
  FROM counted WHERE {price_sql('goods_price')} IS NOT NULL GROUP BY sku_id
),
demands AS (
  SELECT sku_id, price, list_sort([{", ".join("greatest(" + " + ".join(f"sales_{5 * i + j}" for j in range(5)) + ", 0)" for i in range(10))}]) AS d
  FROM sales_pivot JOIN prices USING (sku_id) WHERE sku_id IN (SELECT sku_id FROM forecast_targets)
),
skus AS (SELECT * FROM demands WHERE d[10] > 0),
steps AS (SELECT sku_id, price * (11 - i) AS worth, d[i] - coalesce(d[i - 1], 0) AS n FROM skus, range(1, 11) t(i) WHERE d[i] > coalesce(d[i - 1], 0)),
tiers AS (SELECT sku_id, worth, sum(n) AS n FROM steps GROUP BY sku_id, worth),
placed AS (SELECT sku_id, n, coalesce(sum(n) OVER (ORDER BY worth DESC, sku_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken FROM tiers),
stock AS (SELECT sum(d[5]) // 2 AS stock FROM skus),
given AS (SELECT sku_id, sum(greatest(least(n, stock - taken), 0)) AS units FROM placed, stock GROUP BY sku_id)
SELECT sku_id, price, CAST(units AS BIGINT) AS units, list_sum(list_transform(d, lambda x: least(x, units))) / 10 AS expected_sales
FROM skus JOIN given USING (sku_id)"""
