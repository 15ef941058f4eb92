"""Large inputs are grouped in more partitions, not in larger ones."""

from __future__ import annotations

from demandlens.operators import partitions
from demandlens.operators.sales import sales_restatements
from demandlens.operators.traffic import distinct_traffic, stage_target_traffic
from demandlens.sources.tables import SALES, TRAFFIC, read_table


def test_partitions_grow_with_the_input(spark, small_dir, monkeypatch):
    sales, daily = (read_table(spark, small_dir, name) for name in (SALES, TRAFFIC))
    few = sales_restatements(sales), distinct_traffic(daily)
    monkeypatch.setattr(partitions, "PARTITION_BYTES", 1000)
    many = sales_restatements(sales), distinct_traffic(daily)
    for source, a, b in zip((sales, daily), few, many):
        assert b.rdd.getNumPartitions() == partitions.input_bytes(source) // 1000 > 8
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_mid_sized_feed_gets_more_partitions_than_cores(spark, small_dir, monkeypatch):
    monkeypatch.setattr(partitions, "input_bytes", lambda df: 100 << 20)
    assert distinct_traffic(read_table(spark, small_dir, TRAFFIC)).rdd.getNumPartitions() == 25


def test_a_well_compressed_feed_is_split_by_its_rows(spark, tmp_path, monkeypatch):
    row = "20180301 as data_date, 'GD' || id % 50 as goods_id, 1L as goods_click, 1L as cart_click, 1L as favorites_click, 1L as sales_uv, 1 as onsale_days"
    spark.range(20_000).selectExpr(*row.split(", ")).write.parquet(f"{tmp_path}/{TRAFFIC}.parquet")
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 1000)
    rows = distinct_traffic(read_table(spark, str(tmp_path), TRAFFIC))
    assert rows.rdd.getNumPartitions() == 20 and rows.count() == 50


def test_target_traffic_is_joined_in_the_partitions_it_is_grouped_in(spark, small_dir, monkeypatch):
    """The feed is shuffled once, by the number of its rows, even if the goods list can't be broadcast."""
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 100)
    daily = read_table(spark, small_dir, TRAFFIC)
    goods = daily.select("goods_id").distinct()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        staged = stage_target_traffic(daily, goods)
        plan = staged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("REPARTITION_BY_NUM") == 1 and plan.count("Exchange hashpartitioning") == 2
        assert staged.count() == distinct_traffic(daily).where("goods_id is not null").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
