"""Curated sales: idempotent merges and an ingest that resumes after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from demandlens.operators.curation import CuratedSales, incoming_records, latest_per_key
from demandlens.plans import curation as C
from demandlens.session import new_work_dir
from tests.oracle import compare


def feed_folder(spark, rows):
    """A data folder whose sales feed holds ``rows``."""
    folder = new_work_dir(spark, "feed")
    rows.write.parquet(f"{folder}/goodsale.parquet")
    return folder


@pytest.mark.parametrize("first_half", ["load_time < '2017-10-01'", "pmod(hash(sku_id), 2) = 0"])
def test_ingest_loads_what_arrives_after_its_first_start(spark, small_dir, first_half):
    sales = spark.read.parquet(f"{small_dir}/goodsale.parquet")
    folder, work = feed_folder(spark, sales.where(first_half)), new_work_dir(spark, "ingest-test")
    partial = C.resume_sales_ingest(spark, folder, work).count()
    sales.where(f"not ({first_half})").write.mode("append").parquet(f"{folder}/goodsale.parquet")
    full = C.resume_sales_ingest(spark, folder, work)
    assert 0 < partial < full.count()
    compare(full, C.RESUME_SALES_INGEST_SQL, small_dir)


def test_ingest_resumes_after_a_stop(spark, small_dir, monkeypatch):
    work, merge, left = new_work_dir(spark, "ingest-test"), CuratedSales.merge, [3]

    def failing_merge(self, rows):
        left[0] -= 1
        if left[0] < 0:
            raise InterruptedError
        return merge(self, rows)

    monkeypatch.setattr(CuratedSales, "merge", failing_merge)
    with pytest.raises(InterruptedError):
        C.resume_sales_ingest(spark, small_dir, work, step_days=60)
    monkeypatch.setattr(CuratedSales, "merge", merge)
    compare(C.resume_sales_ingest(spark, small_dir, work, step_days=60), C.RESUME_SALES_INGEST_SQL, small_dir)


def test_a_merge_fails_when_the_table_has_moved_on(spark, small_dir, monkeypatch):
    sales = incoming_records(spark.read.parquet(f"{small_dir}/goodsale.parquet"))
    path = new_work_dir(spark, "moving")
    late, manifest = CuratedSales(spark, path), CuratedSales.manifest
    july = sales.where("month(data_date) = 7")

    def overtaken(self):
        found = manifest(self)
        monkeypatch.setattr(CuratedSales, "manifest", manifest)
        CuratedSales(spark, path).merge(sales.where("month(data_date) = 6"))
        return found

    monkeypatch.setattr(CuratedSales, "manifest", overtaken)
    with pytest.raises(RuntimeError, match="concurrently"):
        late.merge(july)
    late.merge(july)
    assert {r[0] for r in late.read().selectExpr("month(data_date)").distinct().collect()} == {6, 7}


def test_merging_twice_changes_nothing(spark, small_dir):
    table = new_work_dir(spark, "upsert-twice")
    once = C.upsert_sales_versions(spark, small_dir, table, batches=3)
    compare(once, C.UPSERT_SALES_VERSIONS_SQL, small_dir)
    twice = C.upsert_sales_versions(spark, small_dir, table, batches=2)
    compare(twice, C.UPSERT_SALES_VERSIONS_SQL, small_dir)


def test_a_merge_resolves_versions_in_one_sort(spark):
    at = lambda hour: dt.datetime(2018, 3, 1, hour)
    # Made-up records: a copy, an older version that comes with the load times of an earlier merge, and a single record.
    rows = [("A", 5, at(3), [at(3)]), ("A", 5, at(3), [at(3)]), ("A", 4, at(2), [at(1), at(2)]), ("B", None, at(1), [at(1)])]
    records = spark.createDataFrame(rows, "sku_id string, goods_num bigint, load_time timestamp, load_times array<timestamp>")
    records = records.selectExpr("*", "date'2018-03-01' data_date", "'1' goods_price", "'2' orginal_shop_price", "'2018-03' data_month")
    latest = latest_per_key(records.repartition("data_month", "sku_id"), carry=("data_month",))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
    got = {r["sku_id"]: (r["goods_num"], r["load_time"], r["load_times"]) for r in latest.collect()}
    assert got == {"A": (5, at(3), [at(1), at(2), at(3)]), "B": (None, at(1), [at(1)])}
