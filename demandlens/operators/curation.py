"""Curated sales table: one current record per (sku_id, data_date).

The table is kept as versioned folders partitioned by sales month, plus a
small manifest that names, for every month, the version folder holding its
current rows. A merge reads only the months its incoming rows touch
(partition pruning), resolves each key to its latest ``load_time``, writes
those months into a new version folder and then records a new manifest in one
atomic rename. Untouched months are never rewritten, readers always see a
complete version, and a merge that dies before the rename leaves the table
as it was. Merging the same rows again yields the same rows, so replaying a
batch after a failure is harmless.

Every key also keeps the distinct ``load_time`` values it has seen, so the
number of versions survives incremental loads without double counting.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.operators.sales import dated_sales
from demandlens.session import marker_number, path_exists, read_marker, write_marker

RECORD = ("goods_num", "goods_price", "orginal_shop_price")
CURRENT_COLUMNS = ("sku_id", "data_date", "goods_num", "goods_price", "orginal_shop_price", "load_time")


def latest_per_key(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Resolve rows (already dated) to one record per key, with its seen load times.

    ``carry`` names columns that depend only on the key (such as the sales
    month); they lead the partitioning keys, so rows already partitioned by
    them are resolved without another shuffle and come out sorted by them.
    One sort serves the pick and the load times. Few keys have several rows,
    so only those pay for merging their load times.
    """
    versions = Window.partitionBy(*carry, "sku_id", "data_date").orderBy(F.col("load_time").desc())
    every = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.withColumn("_nth", F.row_number().over(versions)).withColumn("_seen", F.collect_list("load_times").over(every))
    merged = F.array_sort(F.array_distinct(F.flatten("_seen")))
    return ranked.where(F.col("_nth") == 1).select(
        "sku_id", "data_date", *RECORD, "load_time", F.when(F.size("_seen") == 1, F.col("load_times")).otherwise(merged).alias("load_times"), *carry
    )


def incoming_records(sales: DataFrame) -> DataFrame:
    """Raw feed rows with a real date, shaped as curated rows."""
    return dated_sales(sales).select(
        "sku_id", "data_date", *RECORD, "load_time", F.array("load_time").alias("load_times")
    )


class CuratedSales:
    """A curated sales table rooted at ``root`` on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest.json"

    def manifest(self) -> dict:
        text = read_marker(self.spark, self.manifest_path)
        return json.loads(text) if text else {"version": 0, "months": {}}

    def _month_paths(self, manifest: dict, months=None) -> list[str]:
        chosen = manifest["months"] if months is None else {m: manifest["months"][m] for m in months if m in manifest["months"]}
        return [f"{self.root}/{v}/data_month={m}" for m, v in sorted(chosen.items())]

    def _read_paths(self, paths: list[str]) -> DataFrame | None:
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def read(self) -> DataFrame:
        """Current rows with ``versions``; empty when nothing was merged yet."""
        df = self._read_paths(self._month_paths(self.manifest()))
        if df is None:
            schema = "sku_id string, data_date date, goods_num bigint, goods_price string, orginal_shop_price string, load_time timestamp, load_times array<timestamp>"
            df = self.spark.createDataFrame([], schema)
        return df.select(*CURRENT_COLUMNS, F.size("load_times").cast("bigint").alias("versions"))

    def merge(self, incoming: DataFrame) -> int:
        """Merge curated-shaped rows; returns the new version number (unchanged if empty).

        Fails if another merge has recorded a version in the meantime.
        """
        base = marker_number(self.spark, self.manifest_path)
        manifest = self.manifest()
        month = F.date_format("data_date", "yyyy-MM")
        touched = [r[0] for r in incoming.select(month.alias("m")).distinct().collect()]
        if not touched:
            return manifest["version"]
        current = self._read_paths(self._month_paths(manifest, touched))
        rows = incoming
        if current is not None:
            rows = current.select(*incoming.columns).unionByName(rows)
        # One shuffle by (month, SKU) serves both the version pick and the
        # month-partitioned write: each task writes few months' files.
        clustered = rows.withColumn("data_month", month).repartition("data_month", "sku_id")
        merged = latest_per_key(clustered, carry=("data_month",))
        version = manifest["version"] + 1
        folder = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
        merged.write.mode("errorifexists").partitionBy("data_month").parquet(f"{self.root}/{folder}")
        months = dict(manifest["months"])
        for m in touched:
            months[m] = folder
        write_marker(self.spark, self.manifest_path, json.dumps({"version": version, "months": months}), after=base)
        return version

    def exists(self) -> bool:
        return path_exists(self.spark, self.manifest_path)
