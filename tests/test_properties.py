"""Properties that hold whatever the data: smoothing, shares, ranks, partitioning, model fit."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from demandlens.functions.smoother import smoother_numerators
from demandlens.operators import hierarchy as H
from demandlens.plans import frames, reports


def test_constant_series_smooths_to_itself():
    num, det = smoother_numerators(15)
    assert all(sum(row) == det for row in num)


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**6), min_size=15, max_size=15))
def test_smoothing_stays_within_the_input_range(series):
    num, det = smoother_numerators(15)
    x = [sum(c * v for c, v in zip(row, series)) / det for row in num]
    assert min(series) - 1e-6 <= min(x) and max(x) <= max(series) + 1e-6


def test_shares_sum_to_one_per_group(spark, small_dir):
    rows = frames.window_rows(spark, small_dir)
    for key in ("goods_id", "brand_id", "cat_level1_id", "cat_path"):
        out = H.group_share(rows, key, "sales_win", "total")
        bad = (
            out.where(F.col(key).isNotNull() & (F.col("total") > 0))
            .groupBy(key, "frame", "i")
            .agg(F.sum("share").alias("s"))
            .where(F.abs(F.col("s") - 1) > 1e-9)
            .count()
        )
        assert bad == 0, key


def test_hot_and_null_groups(spark):
    # Made-up rows: one key holds most rows, one key is NULL, some values are NULL.
    rows = [("hot", float(v)) for v in range(500)] + [("cold", 3.0), ("cold", None), (None, 7.0), ("zero", 0.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7).withColumn("frame", F.lit("score")).withColumn("i", F.lit(1))
    got = {(r["k"], r["v"]): r for r in H.group_share(df, "k", "v", "t").collect()}
    assert got[("hot", 10.0)]["t"] == sum(range(500))
    assert got[("cold", 3.0)]["share"] == 1.0
    assert got[(None, 7.0)]["t"] is None and got[(None, 7.0)]["share"] is None
    assert got[("zero", 0.0)]["t"] == 0.0 and got[("zero", 0.0)]["share"] is None
    assert got[("cold", None)]["share"] is None


def test_ranks_sum_to_triangle_numbers(spark, small_dir):
    ranks = frames.path_sales_rank(spark, small_dir)
    g = ranks.where(F.col("rank").isNotNull()).groupBy("cat_path", "frame", "i").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s")
    )
    assert g.where(F.abs(F.col("s") - F.col("n") * (F.col("n") + 1) / 2) > 1e-6).count() == 0
    assert g.count() > 0


def test_average_rank_with_ties(spark):
    # Made-up values with ties and a NULL.
    df = spark.createDataFrame([("a", v) for v in (5, 1, 5, 3, None, 5)], "g string, v int")
    got = sorted((r["v"], r["rank"]) for r in H.average_rank(df, ["g"], "v").collect() if r["v"] is not None)
    assert got == [(1, 1.0), (3, 2.0), (5, 4.0), (5, 4.0), (5, 4.0)]


@pytest.mark.parametrize("job", [reports.weekly_sku_sales, frames.decayed_demand_level, frames.path_level_stats])
def test_results_do_not_depend_on_partitioning(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, job(spark, small_dir).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        b = sorted(map(tuple, job(spark, small_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
