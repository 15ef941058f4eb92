"""Stock shared out among SKUs by what each further unit is expected to earn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.prices import PRICE_TEXT
from demandlens.operators.selection import cut_off
from demandlens.session import new_work_dir
from demandlens.sources.sinks import read_staged, write_table


def exact_price(c: str) -> Column:
    """A price text as an exact number rounded half up to cents; NULL if it isn't readable."""
    text = F.regexp_replace(c, ",", "")
    return F.round(F.when(text.rlike(PRICE_TEXT), text.try_cast("decimal(38,18)")), 2).cast("decimal(18,2)")


def unit_worths(skus: DataFrame) -> DataFrame:
    """``(sku_id, worth, units)``: how many of a SKU's units are worth how much.

    Takes ``cents`` and the ascending possible ``demands`` of each SKU. Its
    n-th unit sells in the cases with a demand of at least n, so all units
    between two neighbouring demands are worth the same: the price times the
    number of cases above. Worths are whole numbers, which compare exactly.
    """
    steps = F.transform("demands", lambda d, i: F.struct((F.col("cents") * (F.size("demands") - i)).alias("worth"), (d - F.coalesce(F.get("demands", i - 1), F.lit(0))).alias("units")))
    return skus.select("sku_id", F.inline(steps)).where("units > 0")


def _in_order(ties: DataFrame) -> DataFrame:
    """``ties`` with ``before``, the units of all SKUs of smaller id.

    The rows are sorted into ranges of ids and written. Running sums are taken
    within each range, on top of the totals of the ranges before it.
    """
    spark = ties.sparkSession
    path = new_work_dir(spark, "ties")
    write_table(ties.repartitionByRange("sku_id").withColumn("part", F.spark_partition_id()), path)
    rows = read_staged(spark, path)
    before, offsets = 0, []
    for part, units in sorted((r["part"], r["units"]) for r in rows.groupBy("part").agg(F.sum("units").alias("units")).collect()):
        offsets.append((part, before))
        before += units
    within = Window.partitionBy("part").orderBy("sku_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(spark.createDataFrame(offsets, "part int, offset long"), "part")
    return rows.select("sku_id", "units", (F.col("offset") + F.coalesce(F.sum("units").over(within), F.lit(0))).alias("before"))


def allocate(skus: DataFrame, stock: int) -> DataFrame:
    """``(sku_id, units)`` of every SKU that gets any: the ``stock`` units worth most, equal worth to smaller ids first.

    The worth of the last stocked unit is searched for by repeated sums. Each
    SKU then takes its units above it, and what is left goes to those at it.
    ``skus`` is read several times and should be a written table.
    """
    worths = unit_worths(skus)
    least, rest = cut_off(worths, "worth", "units", stock)
    above = worths.where(F.col("worth") > least).select("sku_id", "units")
    at = worths.where(F.col("worth") == least).groupBy("sku_id").agg(F.sum("units").alias("units"))
    at = _in_order(at).select("sku_id", F.greatest(F.least("units", rest - F.col("before")), F.lit(0)).alias("units"))
    return above.unionByName(at).groupBy("sku_id").agg(F.sum("units").alias("units"))
