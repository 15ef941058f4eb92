"""A table of forecasts that is kept current as sales records arrive.

The table has one row per target SKU with the weekly units its forecast was
made from. A refresh works out anew only the SKUs that have records from the
given time on, and lays those that changed over the rows before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.operators.catalog import target_catalog_goods
from demandlens.operators.forecast import season_factor
from demandlens.operators.sales import counted_sales, dated_sales, week_sum
from demandlens.plans.rule_forecast import level_at
from demandlens.plans.sql_fragments import COUNTED_SALES_CTE, SEASON_SQL, TARGET_GOODS_CTE, level_sql, sales_pivot_cte
from demandlens.session import new_work_dir
from demandlens.sources.sinks import is_committed, read_staged, write_table
from demandlens.sources.tables import CATALOG, MAPPING, SALES, TARGETS, read_table

# Records loaded before this moment were known to the run that the report compares with.
PREVIOUS_RUN = dt.datetime(2018, 3, 18, tzinfo=dt.timezone.utc)


def _forecasts(targets: DataFrame, sales: DataFrame, sku_goods: DataFrame, goods_info: DataFrame, settings: ForecastSettings) -> DataFrame:
    """``(sku_id, s, forecast)`` per target SKU; both are NULL for a SKU without any record."""
    series = counted_sales(sales, settings).groupBy("sku_id").agg(F.array(*[week_sum(w) for w in range(settings.history_weeks)]).alias("s"))
    rows = target_catalog_goods(targets, sku_goods, goods_info).join(series, "sku_id", "left").join(goods_info.select("goods_id", "goods_season"), "goods_id", "left")
    forecast = level_at(0, settings) * season_factor("goods_season", settings) * F.lit(sum(settings.horizon))
    return rows.select("sku_id", "s", forecast.alias("forecast"))


class ForecastTable:
    """The forecasts at ``root``: the rows of a full run, and the changed rows laid over them."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> None:
        self._spark, self._data_dir, self._settings = spark, data_dir, settings
        self._full, self._changes = f"{root.rstrip('/')}/full", f"{root.rstrip('/')}/changes"

    def _inputs(self) -> tuple[DataFrame, ...]:
        return tuple(read_table(self._spark, self._data_dir, name) for name in (TARGETS, SALES, MAPPING, CATALOG))

    def run(self, known_before: dt.datetime | None = None) -> None:
        """Forecast all target SKUs from the records loaded before a moment, or from all."""
        if is_committed(self._spark, self._changes):
            raise ValueError("the table has been refreshed since its full run; start a new one")
        targets, sales, *catalog = self._inputs()
        if known_before:
            sales = sales.where(F.col("load_time") < F.lit(known_before))
        write_table(_forecasts(targets, sales, *catalog, self._settings), self._full)

    def read(self) -> DataFrame:
        """The current forecasts, ``(sku_id, s, forecast)``."""
        full = read_staged(self._spark, self._full)
        if not is_committed(self._spark, self._changes):
            return full
        changes = read_staged(self._spark, self._changes).select(*full.columns)
        return full.join(changes.select("sku_id"), "sku_id", "left_anti").unionByName(changes)

    def refresh(self, loaded_from: dt.datetime) -> DataFrame:
        """Renew the SKUs with records loaded from a moment on; return those that changed, with old and new values.

        Their series are summed from all their records rather than adjusted, so
        a refresh that is repeated, or that overlaps the last one, does no harm.
        A SKU whose weekly units stay the same keeps its row.
        """
        targets, sales, *catalog = self._inputs()
        touched = dated_sales(sales.where(F.col("load_time") >= F.lit(loaded_from))).select("sku_id").distinct()
        touched = targets.join(touched, "sku_id", "left_semi")
        renewed = _forecasts(touched, sales.join(touched, "sku_id", "left_semi"), *catalog, self._settings)
        old = self.read().select("sku_id", F.col("s").alias("old_s"), F.col("forecast").alias("old_forecast"))
        changed = renewed.join(old, "sku_id", "left").where(~F.col("s").eqNullSafe(F.col("old_s")))
        run = new_work_dir(self._spark, "changed-forecasts")
        write_table(changed, run)
        changed = read_staged(self._spark, run)

        rows = changed.select("sku_id", "s", "forecast")
        if is_committed(self._spark, self._changes):
            before = read_staged(self._spark, self._changes)
            rows = rows.unionByName(before.join(rows.select("sku_id"), "sku_id", "left_anti"))
        write_table(rows, self._changes)
        return changed


def refresh_forecast(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, settings: ForecastSettings = DEFAULT_SETTINGS, previous_run: dt.datetime = PREVIOUS_RUN
) -> DataFrame:
    """Forecasts that changed since the previous run, with their old and new values.

    Without a table of that run at ``table_dir``, it is made first from the
    records known by then. The old forecast is NULL where that run knew no
    record of the SKU.
    """
    root = table_dir or new_work_dir(spark, "forecasts")
    table = ForecastTable(spark, data_dir, root, settings)
    if not is_committed(spark, f"{root.rstrip('/')}/full"):
        table.run(known_before=previous_run)
    total = lambda series: F.coalesce(F.aggregate(series, F.lit(0).cast("bigint"), lambda total, units: total + units), F.lit(0))
    return table.refresh(previous_run).select("sku_id", "old_forecast", F.col("forecast").alias("new_forecast"), (total("s") - total("old_s")).alias("units_change"))


def _run_sql(name: str, sales: str) -> str:
    """CTEs ``<name>_pivot`` and ``<name>`` of one run over a table of sales."""
    ctes = f"{COUNTED_SALES_CTE}, {sales_pivot_cte()}".replace("FROM goodsale", f"FROM {sales}")
    for table in ("sales_dated", "counted", "sales_pivot"):
        ctes = ctes.replace(table, f"{name}_{table}")
    weeks = " + ".join(f"sales_{w}" for w in range(15))
    return f"""{ctes},
{name} AS (
  SELECT t.sku_id, [{", ".join(f"sales_{w}" for w in range(15))}] AS s, coalesce({weeks}, 0) AS units, {level_sql('score')} * 6.975 * {SEASON_SQL} AS forecast
  FROM target_goods t JOIN {name}_sales_pivot p ON p.sku_id = t.sku_id LEFT JOIN goodsinfo USING (goods_id)
)"""


REFRESH_FORECAST_SQL = f"""WITH {TARGET_GOODS_CTE},
earlier AS (SELECT * FROM goodsale WHERE load_time < TIMESTAMPTZ '{PREVIOUS_RUN.isoformat(sep=' ')}'),
{_run_sql('previous', 'earlier')},
{_run_sql('present', 'goodsale')}
SELECT n.sku_id, o.forecast AS old_forecast, n.forecast AS new_forecast, CAST(n.units - coalesce(o.units, 0) AS BIGINT) AS units_change
FROM present n LEFT JOIN previous o ON o.sku_id = n.sku_id WHERE n.s IS DISTINCT FROM o.s"""
