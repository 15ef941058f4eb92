"""Streaming jobs over a landing folder of feed files.

Every ``start_*`` function returns a running ``StreamingQuery`` whose state
lives in ``checkpoint_dir``; starting it again with the same folders after a
stop continues from the last committed micro-batch. Every ``*_state``
function reads the job's output folder back as the current table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.functions.dates import compact_date, utc_day, week_index
from demandlens.functions.smoother import decayed_level
from demandlens.operators.curation import CuratedSales, incoming_records
from demandlens.operators.sales import week_sum
from demandlens.operators.traffic import COUNTS, TRAFFIC_COLUMNS
from demandlens.operators.validation import SALES_FIELDS, known_skus, sales_reason
from demandlens.session import path_exists
from demandlens.sources.tables import SALES, SCHEMAS, TRAFFIC
from demandlens.streaming.state import ArrivalLog


def feed_stream(spark: SparkSession, landing_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _new_attempt() -> str:
    return uuid.uuid4().hex[:12]


def _write_attempt(batch: DataFrame, out_dir: str, batch_id: int, attempt: str, partition_by: Sequence[str] = ()) -> None:
    """Write one attempt at a batch, then record it in ``<out_dir>/_commits``.

    The record is written only after the data write has committed, so an
    attempt that died half-way is never read.
    """
    batch.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{out_dir}/batch_id={batch_id}/attempt={attempt}")
    spark = batch.sparkSession
    record = spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string").coalesce(1)
    record.write.mode("errorifexists").parquet(f"{out_dir}/_commits/{batch_id}-{attempt}")


def _batch_writer(out_dir: str):
    """foreachBatch sink: each attempt at batch n writes ``<out_dir>/batch_id=<n>/attempt=<id>``.

    A batch replayed after a failure writes the same rows again under a new
    attempt; readers keep one committed attempt per batch (``committed_rows``),
    so the output counts every batch once and no earlier attempt is overwritten.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(batch, out_dir, batch_id, _new_attempt())

    return write


def committed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of one committed attempt per batch (the smallest id), with ``batch_id``."""
    rows = spark.read.parquet(out_dir)
    commits = spark.read.parquet(f"{out_dir}/_commits/*")
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def _start(rows: DataFrame, out_dir: str, checkpoint_dir: str, mode: str = "update") -> StreamingQuery:
    return _start_batches(rows, _batch_writer(out_dir), checkpoint_dir, mode)


def _start_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str, mode: str = "append") -> StreamingQuery:
    return rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint_dir).start()


def latest_updates(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The last emitted row of every key across all micro-batch outputs."""
    return _latest(committed_rows(spark, out_dir), keys)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """A batch has one row per key, so each column can be picked by itself, which Spark can hash."""
    cols = [c for c in rows.columns if c != "batch_id"]
    latest = rows.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in cols if c not in keys])
    return latest.select(*cols)


# Weekly SKU sales ------------------------------------------------------------

DAY_VERSIONS = "sku_id string, own_week int, day int, load_ns bigint, units bigint"


def _day_versions(sales: DataFrame, settings: ForecastSettings) -> DataFrame:
    dated = sales.withColumn("d", compact_date("data_date")).where(F.col("d").isNotNull())
    return dated.select(
        "sku_id",
        week_index("d", settings.anchor).alias("own_week"),
        F.datediff(F.lit(settings.anchor), F.col("d")).alias("day"),
        F.unix_micros("load_time").alias("load_ns"),
        F.coalesce(F.col("goods_num"), F.lit(0)).cast("bigint").alias("units"),
    )


def _newest_days(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """Units of each SKU and day at its newest version; ``updated`` marks days with rows in this batch."""
    rows = arrived.withColumn("updated", F.lit(True)).unionByName(earlier.withColumn("updated", F.lit(False)))
    return rows.repartition("sku_id").groupBy("sku_id", "own_week", "day").agg(
        F.max_by("units", "load_ns").alias("goods_num"), F.max("updated").alias("updated")
    )


def start_weekly_sku_sales(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Weekly units per (SKU, week); a restated day replaces its earlier version.

    Every batch sums the weeks it touches anew, from all their records so far.
    """
    log = ArrivalLog(spark, f"{checkpoint_dir}/records", DAY_VERSIONS)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _day_versions(batch, settings).withColumn("period", F.floor(F.col("own_week") / 4).cast("int"))
        days = _newest_days(*log.add(batch_id, rows))
        weeks = days.groupBy("sku_id", "own_week").agg(F.sum("goods_num").alias("goods_num"), F.max("updated").alias("updated"))
        _write_attempt(weeks.where("updated").drop("updated"), out_dir, batch_id, _new_attempt())

    return _start_batches(feed_stream(spark, landing_dir, SALES), write, checkpoint_dir)


def weekly_sku_sales_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_updates(spark, out_dir, ["sku_id", "own_week"])


# Decayed level ---------------------------------------------------------------

# What stands for all records of a SKU outside the smoothed weeks.
UNSMOOTHED = {"own_week": -1, "day": -1, "load_ns": 0, "units": 0}

def start_decayed_level(
    spark: SparkSession,
    landing_dir: str,
    targets: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Scoring-frame decayed level per target SKU, updated as sales arrive.

    Only records of target SKUs are kept, each day at its newest version. Of weeks
    that aren't smoothed, a batch keeps one row per SKU: they only show that it has sold.
    """
    log = ArrivalLog(spark, f"{checkpoint_dir}/records", DAY_VERSIONS)
    weeks = settings.history_weeks

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _day_versions(batch, settings).join(targets.select("sku_id"), "sku_id", "left_semi")
        smoothed = F.col("own_week").between(0, weeks - 1)
        rows = rows.select("sku_id", *[F.when(smoothed, F.col(c)).otherwise(F.lit(other)).alias(c) for c, other in UNSMOOTHED.items()])
        newest = rows.groupBy("sku_id", "own_week", "day").agg(F.max_by("units", "load_ns").alias("units"), F.max("load_ns").alias("load_ns"))
        arrived, earlier = log.add(batch_id, newest.withColumn("period", F.lit(0)))
        days = _newest_days(arrived, earlier)
        level = decayed_level([week_sum(w) for w in range(weeks)], settings.score_offset, tuple(settings.score_level_weights), settings.level_divisor)
        levels = days.groupBy("sku_id").agg(level.alias("level"), F.max("updated").alias("updated"))
        _write_attempt(levels.where("updated").drop("updated"), out_dir, batch_id, _new_attempt())

    return _start_batches(feed_stream(spark, landing_dir, SALES), write, checkpoint_dir)


def decayed_level_state(spark: SparkSession, out_dir: str, targets: DataFrame) -> DataFrame:
    """One row per target SKU; NULL level for targets that never sold."""
    levels = latest_updates(spark, out_dir, ["sku_id"])
    return targets.select("sku_id").join(levels, "sku_id", "left")


# Goods traffic ---------------------------------------------------------------

def start_goods_traffic(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Weekly traffic sums per goods; a re-sent (goods, day) row is dropped however late.

    De-duplication keeps one key per goods and day in the state store (use
    the RocksDB provider of ``RECOMMENDED_CONF``); the weekly sums are an ordinary
    streaming aggregate in update mode.
    """
    stream = feed_stream(spark, landing_dir, TRAFFIC).select(*TRAFFIC_COLUMNS)
    typed = stream.withColumn("data_date", compact_date("data_date")).where(F.col("data_date").isNotNull())
    unique = typed.dropDuplicates(["goods_id", "data_date"])
    weekly = unique.withColumn("own_week", week_index("data_date", settings.anchor)).groupBy("goods_id", "own_week").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS]
    )
    return _start(weekly, out_dir, checkpoint_dir)


def goods_traffic_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_updates(spark, out_dir, ["goods_id", "own_week"])


# Silent goods ---------------------------------------------------------------

# Days without traffic after which a goods counts as silent.
SILENT_DAYS = 14


def start_silent_goods(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Per goods with new traffic: its newest day, and every pause of two weeks or more before it.

    The state store keeps the days on which each goods had traffic, a number
    per goods and day. So rows may come late, repeated and in any order: one that
    falls into a pause ends or splits it.
    """
    days = feed_stream(spark, landing_dir, TRAFFIC).select("goods_id", F.unix_date(compact_date("data_date")).alias("day"))
    seen = days.where(F.col("day").isNotNull()).groupBy("goods_id").agg(F.sort_array(F.collect_set("day")).alias("days"))
    following = F.transform("days", lambda day, i: F.struct(day.alias("last_day"), F.get("days", i + 1).alias("resumed")))
    pauses = F.filter(following, lambda p: p["resumed"] - p["last_day"] > SILENT_DAYS)
    return _start(seen.select("goods_id", F.array_max("days").alias("newest"), pauses.alias("pauses")), out_dir, checkpoint_dir)


def silent_goods_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per silence so far: its last day with traffic, the day traffic resumed (if it has) and its length.

    Whether a goods is silent now depends on the newest day of all goods, so
    that is settled here and needs no update of goods without new rows.
    """
    goods = latest_updates(spark, out_dir, ["goods_id"])
    newest = goods.agg(F.max("newest")).first()[0]
    lasting = F.when(F.lit(newest) - F.col("newest") >= SILENT_DAYS, F.array(F.struct(F.col("newest").alias("last_day"), F.lit(None).cast("int").alias("resumed"))))
    every = F.concat("pauses", F.coalesce(lasting, F.array().cast("array<struct<last_day:int,resumed:int>>")))
    silent = F.coalesce(F.col("resumed") - 1, F.lit(newest)) - F.col("last_day")
    return goods.select("goods_id", F.inline(every)).select(
        "goods_id", F.date_from_unix_date("last_day").alias("last_day"), F.date_from_unix_date("resumed").alias("resumed"), silent.cast("int").alias("silent_days")
    )


# Late sales report ----------------------------------------------------------

RECORD_KEY = ["sku_id", "data_date", "load_time"]


def _record_log(spark: SparkSession, checkpoint_dir: str) -> ArrivalLog:
    return ArrivalLog(spark, f"{checkpoint_dir}/records", "sku_id string, data_date int, load_us bigint")


def _first_arrivals(batch: DataFrame, batch_id: int, log: ArrivalLog) -> DataFrame:
    """The batch without repeats and without records of earlier batches, however late a file lands.

    A record sent again has its old ``load_time``, so only records loaded in
    the same four weeks are compared.
    """
    period = F.coalesce(F.floor(F.unix_seconds("load_time") / (28 * 86400)), F.lit(0)).cast("int")
    _, earlier = log.add(batch_id, batch.select("sku_id", "data_date", F.unix_micros("load_time").alias("load_us"), period.alias("period")))
    earlier = earlier.select("sku_id", "data_date", F.timestamp_micros("load_us").alias("load_time"), F.lit(True).alias("seen"))
    rows = batch.withColumn("seen", F.lit(False)).unionByName(earlier, allowMissingColumns=True)
    others = [c for c in batch.columns if c not in RECORD_KEY]
    picks = [F.first(F.struct(*others)).alias("r")] if others else []
    records = rows.repartition("sku_id").groupBy(*RECORD_KEY).agg(F.max("seen").alias("seen"), *picks)
    return records.where("not seen").select(*RECORD_KEY, *["r.*"] * len(picks))


def start_late_sales_report(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Records, late records and the longest delay per sales day.

    Every batch adds its new records to the totals that earlier batches wrote.
    """
    log = _record_log(spark, checkpoint_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = _first_arrivals(batch.select(*RECORD_KEY), batch_id, log)
        dated = new.withColumn("data_date", compact_date("data_date")).where(F.col("data_date").isNotNull())
        delay = F.datediff(utc_day("load_time"), F.col("data_date"))
        report = dated.withColumn("delay", delay).groupBy("data_date").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay") > 1, True)).alias("late_rows"),
            F.max("delay").cast("int").alias("max_delay_days"),
        ).withColumn("updated", F.lit(True))
        if path_exists(spark, f"{out_dir}/_commits"):
            before = _latest(committed_rows(spark, out_dir).where(F.col("batch_id") < batch_id), ["data_date"])
            report = report.unionByName(before.withColumn("updated", F.lit(False)))
        totals = report.groupBy("data_date").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.max("max_delay_days").alias("max_delay_days"),
            F.max("updated").alias("updated"),
        )
        _write_attempt(totals.where("updated").drop("updated"), out_dir, batch_id, _new_attempt())

    return _start_batches(feed_stream(spark, landing_dir, SALES), write, checkpoint_dir)


def late_sales_report_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_updates(spark, out_dir, ["data_date"])


# Quarantine ------------------------------------------------------------------

def start_sales_quarantine(
    spark: SparkSession,
    landing_dir: str,
    sku_goods: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Passing rows go to the curated table, failures with their reason to the quarantine table.

    The tables are the partitions ``table=curated`` and ``table=quarantine`` of
    the output, so one write fills both and one record commits both.
    """
    log = _record_log(spark, checkpoint_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = _first_arrivals(batch, batch_id, log).join(known_skus(sku_goods), "sku_id", "left")
        tagged = new.select(*SALES_FIELDS, sales_reason().alias("reason"))
        table = F.when(F.col("reason").isNull(), "curated").otherwise("quarantine")
        _write_attempt(tagged.withColumn("table", table), out_dir, batch_id, _new_attempt(), ["table"])

    return _start_batches(feed_stream(spark, landing_dir, SALES), write, checkpoint_dir)


def quarantine_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return committed_rows(spark, out_dir).where("table = 'quarantine'").select(*SALES_FIELDS, "reason")


def accepted_sales_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return committed_rows(spark, out_dir).where("table = 'curated'").select(*SALES_FIELDS)


# Upsert ----------------------------------------------------------------------

def start_sales_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Merge every micro-batch into the curated table keyed by sku_id and data_date.

    The merge keeps the newest ``load_time`` per key, so an older version
    arriving later changes nothing, and replaying a batch is harmless.
    """
    stream = feed_stream(spark, landing_dir, SALES)

    def merge(batch: DataFrame, batch_id: int) -> None:
        CuratedSales(batch.sparkSession, table_dir).merge(incoming_records(batch))

    return _start_batches(stream, merge, checkpoint_dir)


def sales_upsert_state(spark: SparkSession, table_dir: str) -> DataFrame:
    return CuratedSales(spark, table_dir).read().drop("versions")


__all__ = [
    "feed_stream",
    "latest_updates",
    "start_weekly_sku_sales",
    "weekly_sku_sales_state",
    "start_decayed_level",
    "decayed_level_state",
    "start_goods_traffic",
    "goods_traffic_state",
    "start_silent_goods",
    "silent_goods_state",
    "start_late_sales_report",
    "late_sales_report_state",
    "start_sales_quarantine",
    "quarantine_state",
    "accepted_sales_state",
    "start_sales_upsert",
    "sales_upsert_state",
]
