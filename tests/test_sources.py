"""Inputs read the same from headed CSV as from Parquet."""

from __future__ import annotations

from demandlens.plans import frames, reports
from demandlens.session import new_work_dir
from demandlens.sources.tables import TABLE_NAMES, read_table


def test_jobs_run_over_csv_inputs(spark, small_dir):
    csv_dir = new_work_dir(spark, "csv-inputs")
    for name in TABLE_NAMES:
        # Ids carry meaningful spaces and load times microseconds; keep both.
        read_table(spark, small_dir, name).write.options(
            header=True,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        ).csv(f"{csv_dir}/{name}.csv")
    for job, key in ((reports.weekly_sku_sales, ["sku_id", "own_week"]), (frames.decayed_demand_level, ["sku_id", "frame"])):
        a = {tuple(r[k] for k in key): r for r in job(spark, small_dir).collect()}
        b = {tuple(r[k] for k in key): r for r in job(spark, csv_dir).collect()}
        assert a == b


def test_csv_reads_by_name_and_casts_softly(spark):
    path = new_work_dir(spark, "csv-odd")
    # Made-up rows: an extra column, columns out of order and malformed numbers.
    rows = [
        ("x", "SK1", "59.9", "20180301", "3", "69.9", "2018-03-01T08:00:00.123456Z"),
        ("y", "SK2", "--", "not-a-date", "many", "", "soon"),
    ]
    schema = "extra string, sku_id string, goods_price string, data_date string, goods_num string, orginal_shop_price string, load_time string"
    spark.createDataFrame(rows, schema).write.option("header", True).csv(f"{path}/goodsale.csv")
    got = {r["sku_id"]: r for r in read_table(spark, path, "goodsale").collect()}
    assert got["SK1"]["data_date"] == 20180301 and got["SK1"]["goods_num"] == 3
    assert got["SK1"]["load_time"].microsecond == 123456
    assert got["SK2"]["data_date"] is None and got["SK2"]["goods_num"] is None
    assert got["SK2"]["load_time"] is None and got["SK2"]["goods_price"] == "--"
