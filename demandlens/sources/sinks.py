"""Writers of staged and output tables, with a commit marker instead of overwrites.

Every write of a table goes to a new folder ``<path>/run-<id>`` that no
other write uses; when the write has finished, the marker
``<path>/_committed`` is set to that folder's name. Readers read only the
committed folder, so a write that died half-way is never seen, a resumed
job skips exactly the steps that committed, and nothing that an earlier
run wrote is deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from demandlens.session import read_marker, write_marker

# Keep identifiers as they are: no trimming, and an empty text is not a missing one.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N"}
FORECAST_COLUMNS = ("sku_id", "week1", "week2", "week3", "week4", "week5")


def new_run_path(path: str) -> str:
    return f"{path.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, path: str, run_path: str) -> None:
    write_marker(spark, f"{path.rstrip('/')}/_committed", run_path.rstrip("/").rsplit("/", 1)[-1])


def committed_path(spark: SparkSession, path: str) -> str | None:
    name = read_marker(spark, f"{path.rstrip('/')}/_committed")
    return f"{path.rstrip('/')}/{name.strip()}" if name else None


def is_committed(spark: SparkSession, path: str) -> bool:
    return committed_path(spark, path) is not None


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write Parquet to a new run folder of ``path`` and commit it."""
    run = new_run_path(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run)
    commit(df.sparkSession, path, run)
    return path


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The committed Parquet table at ``path``."""
    run = committed_path(spark, path)
    if run is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(run)


def export_forecast_csv(forecast: DataFrame, path: str) -> str:
    """Write ``sku_id, week1..week5`` as headed CSV files in a new run folder and commit it."""
    run = new_run_path(path)
    forecast.select(*FORECAST_COLUMNS).write.mode("errorifexists").options(**CSV_OPTIONS).csv(run)
    commit(forecast.sparkSession, path, run)
    return path
