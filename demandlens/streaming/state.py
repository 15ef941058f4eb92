"""Sales records that a stream has taken in, kept for later micro-batches.

A record can be sent again or restated weeks later and in any order, so a
running sum cannot simply add units. Each micro-batch adds its records to an
``ArrivalLog``, partitioned by period, and compares them only with earlier
records of the periods it touches.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandlens.session import list_names, read_marker, write_marker

# So many folders of like age are merged into one, so a log of n batches has
# few folders and each record is rewritten about log(n) times.
FOLD = 8


class ArrivalLog:
    """Rows by micro-batch below ``root``, partitioned by their column ``period``.

    A replayed batch replaces what its earlier attempt added, and ``earlier``
    never shows rows of the batch itself, so every attempt sees the same log.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = T.StructType.fromDDL(f"{schema}, period int")

    def _folders(self, before: int) -> list[tuple[int, int, str]]:
        """(last batch, times merged, name) of the folders with batches below ``before``."""
        text = read_marker(self.spark, f"{self.root}/_folders")
        return [tuple(f) for f in json.loads(text or "[]") if f[0] < before]

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*[f"{self.root}/{n}" for n in names])
        return rows.select(*self.schema.names)

    def _write(self, rows: DataFrame, batch_id: int) -> str:
        name = f"added={batch_id}-{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.names).write.mode("errorifexists").partitionBy("period").parquet(f"{self.root}/{name}")
        return name

    def _fold(self, folders: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        while len(folders) >= FOLD and len({merged for _, merged, _ in folders[-FOLD:]}) == 1:
            last, merged, _ = folders[-1]
            rows = self._read([name for *_, name in folders[-FOLD:]]).hint("rebalance", "period")
            folders = folders[:-FOLD] + [(last, merged + 1, self._write(rows, last))]
        return folders

    def add(self, batch_id: int, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add a batch; returns its rows, and all earlier rows of the periods that they touch."""
        folders = self._fold(self._folders(batch_id))
        name = self._write(rows, batch_id)
        write_marker(self.spark, f"{self.root}/_folders", json.dumps([*folders, (batch_id, 0, name)]))
        parts = [n for n in list_names(self.spark, f"{self.root}/{name}") if n.startswith("period=")]
        earlier = self._read([n for *_, n in folders])
        return self._read([name]), earlier.where(earlier["period"].isin([int(p.partition("=")[2]) for p in parts]))
