"""Every version of the sales records, with the time for which each was the newest known.

The feed only ever adds records, so what was known at a moment follows from
the load times: of every SKU and day, the version loaded last until then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators.sales import PRICE_COLUMNS, distinct_records

HISTORY_COLUMNS = ("sku_id", "data_date", "goods_num", *PRICE_COLUMNS, "valid_from", "valid_to")


def sales_history(sales: DataFrame) -> DataFrame:
    """One row per version of a dated record, valid from its load time up to that of the next version.

    The newest version has no end. Re-sent records count once, and a version
    that repeats the values before it is a version all the same. The repeats
    and the next load time are found in the one shuffle by SKU.
    """
    versions = Window.partitionBy("sku_id", "data_date").orderBy("load_time")
    rows = distinct_records(sales).withColumn("valid_to", F.lead("load_time").over(versions))
    return rows.withColumnRenamed("load_time", "valid_from").select(*HISTORY_COLUMNS)


def known_at(history: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """The sales table as it was known at each of several moments, told apart by ``known_at``.

    Moments must carry a time zone. Each version lists the moments that fall
    into its validity, so all tables come from one pass without a join.
    """
    if any(m.tzinfo is None for m in moments):
        raise ValueError("moments need a time zone")
    asked = F.array(*[F.lit(m) for m in sorted(set(moments))]).cast("array<timestamp>")
    seen = F.filter(asked, lambda m: (F.col("valid_from") <= m) & (F.col("valid_to").isNull() | (m < F.col("valid_to"))))
    return history.select(F.explode(seen).alias("known_at"), *HISTORY_COLUMNS)
