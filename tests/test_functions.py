"""Column expressions on hand-written odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demandlens.functions import compact_date, is_bad_price, parse_price, week_index


def test_prices(spark):
    # Made-up price texts covering the formats the feed carries.
    texts = ["1,299.00", "59.90", "59.9", "59", "28.910000000000007", None, "", "--", "N/A", "NaN", "59.9.0", "５９"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = {r["p"]: (r["v"], r["bad"]) for r in df.select("p", parse_price("p").alias("v"), is_bad_price("p").alias("bad")).collect()}
    assert got["1,299.00"] == (1299.0, False)
    assert got["59.90"] == (59.9, False)
    assert got["59"] == (59.0, False)
    assert abs(got["28.910000000000007"][0] - 28.91) < 1e-9
    assert got[None] == (None, False)
    for junk in ["", "--", "N/A", "NaN", "59.9.0", "５９"]:
        assert got[junk] == (None, True), junk


def test_compact_dates(spark):
    values = [20180316, 20171131, 0, 2017113, 20160229, 20170229, None, 99999999]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = {r["d"]: r["x"] for r in df.select("d", compact_date("d").alias("x")).collect()}
    assert got[20180316] == dt.date(2018, 3, 16)
    assert got[20160229] == dt.date(2016, 2, 29)
    for bad in (20171131, 0, 2017113, 20170229, None, 99999999):
        assert got[bad] is None, bad


def test_week_index(spark):
    anchor = dt.date(2018, 3, 16)
    days = [dt.date(2018, 3, 16), dt.date(2018, 3, 10), dt.date(2018, 3, 9), dt.date(2018, 3, 17), dt.date(2018, 3, 23), dt.date(2018, 3, 24)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["w"] for r in df.select("d", week_index("d", anchor).alias("w")).collect()}
    assert [got[d] for d in days] == [0, 0, 1, -1, -1, -2]
