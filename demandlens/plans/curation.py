"""Curation jobs: upsert, resumable incremental ingest and feed validation."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators.curation import CURRENT_COLUMNS, CuratedSales, incoming_records
from demandlens.operators.validation import SALES_FIELDS, TRAFFIC_FIELDS, tag_sales_records, tag_traffic_rows
from demandlens.plans.sql_fragments import compact_date_sql, price_sql
from demandlens.session import new_work_dir, read_marker, write_marker
from demandlens.sources.sinks import read_staged, write_table
from demandlens.sources.tables import MAPPING, SALES, TRAFFIC, read_table


def upsert_sales_versions(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the sales feed into the curated table, in ``batches`` load-time slices.

    Each slice is one merge; later versions replace earlier ones whatever
    the slice order, and merging a slice twice changes nothing.
    """
    table = CuratedSales(spark, table_dir or new_work_dir(spark, "curated-sales"))
    sales = read_table(spark, data_dir, SALES)
    for lo, hi in load_time_slices(sales, batches):
        table.merge(incoming_records(sales.where(_in_slice(lo, hi))))
    return table.read()


UPSERT_SALES_VERSIONS_SQL = f"""WITH r AS (
  SELECT DISTINCT sku_id, {compact_date_sql('data_date')} AS data_date, goods_num, goods_price, orginal_shop_price, load_time
  FROM goodsale WHERE {compact_date_sql('data_date')} IS NOT NULL)
SELECT sku_id, data_date, arg_max_null(goods_num, load_time) AS goods_num, arg_max_null(goods_price, load_time) AS goods_price,
       arg_max_null(orginal_shop_price, load_time) AS orginal_shop_price, max(load_time) AS load_time,
       count(DISTINCT load_time) AS versions
FROM r GROUP BY sku_id, data_date"""


def load_time_slices(sales: DataFrame, batches: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Split the feed's load-time range into equal half-open slices (lo, hi]."""
    lo, hi = sales.agg(F.min("load_time"), F.max("load_time")).first()
    if lo is None:
        return []
    start = lo - dt.timedelta(microseconds=1)
    step = (hi - start) / batches
    edges = [start + step * k for k in range(batches)] + [hi]
    return list(zip(edges[:-1], edges[1:]))


def _in_slice(lo, hi):
    return (F.col("load_time") > F.lit(lo)) & (F.col("load_time") <= F.lit(hi))


_DAY_MICROS = 86_400_000_000


def resume_sales_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, step_days: int = 28
) -> DataFrame:
    """Load what is new in the feed, ``step_days`` days of arrivals per batch.

    A progress file holds how many records of each arrival day (UTC) have been
    merged into the curated table. Every start counts the feed again and merges
    the days whose count has changed, so files that land later are loaded,
    whatever their load times. A day merged twice, or merged but not yet
    recorded when the job stopped, changes nothing: the merge is idempotent.
    """
    root = (work_dir or new_work_dir(spark, "sales-ingest")).rstrip("/")
    progress_path = f"{root}/_progress.json"
    table = CuratedSales(spark, f"{root}/curated_sales")
    sales = read_table(spark, data_dir, SALES)
    text = read_marker(spark, progress_path)
    done = json.loads(text) if text else {}
    day = F.floor(F.unix_micros("load_time") / _DAY_MICROS)
    counts = {str(r["day"]): r["n"] for r in sales.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    pending = sorted(int(d) for d, n in counts.items() if done.get(d) != n)
    for first in range(0, len(pending), step_days):
        days = pending[first : first + step_days]
        arrived = F.col("load_time").between(F.timestamp_micros(F.lit(days[0] * _DAY_MICROS)), F.timestamp_micros(F.lit((days[-1] + 1) * _DAY_MICROS)))
        table.merge(incoming_records(sales.where(arrived & day.isin(days))))
        done |= {str(d): counts[str(d)] for d in days}
        write_marker(spark, progress_path, json.dumps(done))
    return table.read().select(*CURRENT_COLUMNS)


RESUME_SALES_INGEST_SQL = f"""WITH r AS (
  SELECT DISTINCT sku_id, {compact_date_sql('data_date')} AS data_date, goods_num, goods_price, orginal_shop_price, load_time
  FROM goodsale WHERE {compact_date_sql('data_date')} IS NOT NULL)
SELECT sku_id, data_date, arg_max_null(goods_num, load_time) AS goods_num, arg_max_null(goods_price, load_time) AS goods_price,
       arg_max_null(orginal_shop_price, load_time) AS orginal_shop_price, max(load_time) AS load_time
FROM r GROUP BY sku_id, data_date"""


def _split_write(tagged: DataFrame, root: str) -> None:
    """One pass writes both outcomes: partitions ``table=curated`` and ``table=quarantine``."""
    out = tagged.withColumn("table", F.when(F.col("reason").isNull(), "curated").otherwise("quarantine"))
    write_table(out, root, partition_by=("table",))


def _quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_staged(spark, root).where(F.col("table") == "quarantine")


def validate_sales_feed(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write passing rows to the curated table and failures to the quarantine; return failures."""
    root = work_dir or new_work_dir(spark, "checked-sales")
    tagged = tag_sales_records(read_table(spark, data_dir, SALES), read_table(spark, data_dir, MAPPING))
    _split_write(tagged, root)
    return _quarantine(spark, root).select(*SALES_FIELDS, "reason")


def _bad_price_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND ({price_sql(col)}) IS NULL)"


VALIDATE_SALES_FEED_SQL = f"""WITH r AS (SELECT DISTINCT * FROM goodsale),
t AS (SELECT r.*, CASE
    WHEN {compact_date_sql('r.data_date')} IS NULL THEN 'bad_date'
    WHEN r.sku_id NOT IN (SELECT sku_id FROM goods_sku_relation) THEN 'unknown_sku'
    WHEN r.goods_num IS NULL OR r.goods_num < 1 THEN 'bad_quantity'
    WHEN {_bad_price_sql('r.goods_price')} OR {_bad_price_sql('r.orginal_shop_price')} THEN 'bad_price'
  END AS reason FROM r)
SELECT data_date, sku_id, goods_num, goods_price, orginal_shop_price, load_time, reason FROM t WHERE reason IS NOT NULL"""


def validate_traffic_feed(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    root = work_dir or new_work_dir(spark, "checked-traffic")
    tagged = tag_traffic_rows(read_table(spark, data_dir, TRAFFIC), read_table(spark, data_dir, MAPPING))
    _split_write(tagged, root)
    return _quarantine(spark, root).select(*TRAFFIC_FIELDS, "reason")


VALIDATE_TRAFFIC_FEED_SQL = f"""WITH r AS (SELECT DISTINCT * FROM goodsdaily),
t AS (SELECT r.*, CASE
    WHEN {compact_date_sql('r.data_date')} IS NULL THEN 'bad_date'
    WHEN r.goods_id NOT IN (SELECT goods_id FROM goods_sku_relation) THEN 'unknown_goods'
    WHEN r.goods_click IS NULL OR r.goods_click < 0 OR r.cart_click IS NULL OR r.cart_click < 0
      OR r.favorites_click IS NULL OR r.favorites_click < 0 OR r.sales_uv IS NULL OR r.sales_uv < 0 THEN 'bad_count'
    WHEN r.onsale_days IS NULL OR r.onsale_days < 0 THEN 'missing_onsale_days'
  END AS reason FROM r)
SELECT data_date, goods_id, goods_click, cart_click, favorites_click, sales_uv, onsale_days, reason FROM t WHERE reason IS NOT NULL"""
