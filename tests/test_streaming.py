"""Streaming jobs keep the same state as the batch jobs, across a restart.

The feed below is made up for the test: repeats, a restated day, an older
version that arrives after a newer one, a bad date and a NULL unit count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS
from demandlens.operators.sales import counted_sales, weekly_sku_sales
from demandlens.session import new_work_dir
from demandlens.sources.tables import SALES, SCHEMAS, TRAFFIC
from demandlens.streaming import jobs as J
from demandlens.streaming.state import FOLD, ArrivalLog

T0 = dt.datetime(2018, 3, 1, 8, 0, 0)


def _row(sku, day, units, hours, price="59.90"):
    return (day, sku, units, price, "69.90", T0 + dt.timedelta(hours=hours))


FIRST = [
    _row("SK1", 20180312, 3, 0),
    _row("SK1", 20180312, 3, 0),
    _row("SK1", 20180305, 2, 1),
    _row("SK2", 20180314, None, 2),
    _row("SK2", 20171131, 9, 3),
    _row("SK3", 20180301, 7, 4),
]
SECOND = [
    _row("SK1", 20180312, 5, 30),
    _row("SK3", 20180301, 1, 2),
    _row("sk1 ", 20180312, 4, 31),
    _row("SK4", 20180320, 6, 32),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS[SALES])


def test_weekly_units_and_upsert_survive_a_restart(spark):
    landing = new_work_dir(spark, "landing-test")
    out = new_work_dir(spark, "weekly-test")
    table = new_work_dir(spark, "upsert-test")
    ck1 = new_work_dir(spark, "ck-weekly")
    ck2 = new_work_dir(spark, "ck-upsert")

    _frame(spark, FIRST).write.mode("append").parquet(landing)
    q1 = J.start_weekly_sku_sales(spark, landing, out, ck1)
    q2 = J.start_sales_upsert(spark, landing, table, ck2)
    q1.processAllAvailable()
    q2.processAllAvailable()
    q1.stop()
    q2.stop()

    _frame(spark, SECOND).write.mode("append").parquet(landing)
    q1 = J.start_weekly_sku_sales(spark, landing, out, ck1)
    q2 = J.start_sales_upsert(spark, landing, table, ck2)
    q1.processAllAvailable()
    q2.processAllAvailable()
    q1.stop()
    q2.stop()

    whole = _frame(spark, FIRST + SECOND)
    want = {
        (r["sku_id"], r["own_week"]): r["goods_num"]
        for r in weekly_sku_sales(counted_sales(whole, DEFAULT_SETTINGS)).collect()
    }
    got = {(r["sku_id"], r["own_week"]): r["goods_num"] for r in J.weekly_sku_sales_state(spark, out).collect()}
    assert got == want
    assert got[("SK1", 0)] == 5
    assert got[("SK1", 1)] == 2
    assert got[("SK2", 0)] == 0
    assert got[("SK3", 2)] == 7
    assert got[("SK4", -1)] == 6

    current = {(r["sku_id"], str(r["data_date"])): r for r in J.sales_upsert_state(spark, table).collect()}
    assert current[("SK1", "2018-03-12")]["goods_num"] == 5
    assert current[("SK3", "2018-03-01")]["goods_num"] == 7
    assert ("SK2", "2017-11-31") not in current
    assert current[("sk1 ", "2018-03-12")]["goods_num"] == 4
    assert len(current) == len({(r[1], r[0]) for r in FIRST + SECOND if r[0] != 20171131})


def test_uncommitted_attempts_are_not_read(spark):
    out = new_work_dir(spark, "attempts-test")
    rows = spark.createDataFrame([("SK1", 0, 5)], "sku_id string, own_week int, goods_num bigint")
    J._write_attempt(rows, out, 0, "b-committed")
    # Made-up leftover of an attempt that died before its commit record was written.
    spark.createDataFrame([("SK1", 0, 999)], "sku_id string, own_week int, goods_num bigint").write.parquet(
        f"{out}/batch_id=0/attempt=a-unfinished"
    )
    # A replay of the same batch that did commit: same rows, second attempt.
    J._write_attempt(rows, out, 0, "c-replayed")
    got = [tuple(r) for r in J.weekly_sku_sales_state(spark, out).select("sku_id", "own_week", "goods_num").collect()]
    assert got == [("SK1", 0, 5)]


def test_a_file_that_lands_weeks_late_is_counted_once(spark):
    landing, out, checkpoint = (new_work_dir(spark, n) for n in ("landing", "late-out", "late-checkpoint"))
    rejected, rejected_checkpoint = new_work_dir(spark, "rejected"), new_work_dir(spark, "rejected-checkpoint")
    mapping = new_work_dir(spark, "mapping")
    spark.createDataFrame([("SK1", "GD1")], "sku_id string, goods_id string").write.parquet(mapping)
    known = spark.read.parquet(mapping)
    newest, late = (20180301, "SK1", 1, "1", "1", dt.datetime(2018, 3, 2)), (20180209, "SK9", 2, "1", "1", dt.datetime(2018, 2, 10))
    for rows in ([newest], [late], [late, newest]):
        spark.createDataFrame(rows, SCHEMAS[SALES]).write.mode("append").parquet(landing)
        for query in (J.start_late_sales_report(spark, landing, out, checkpoint), J.start_sales_quarantine(spark, landing, known, rejected, rejected_checkpoint)):
            query.processAllAvailable()
            query.stop()
    report = {r["data_date"].isoformat(): r["n_rows"] for r in J.late_sales_report_state(spark, out).collect()}
    assert report == {"2018-03-01": 1, "2018-02-09": 1}
    assert [r["sku_id"] for r in J.quarantine_state(spark, rejected).collect()] == ["SK9"]


def test_silences_do_not_depend_on_the_order_of_traffic(spark):
    landing, out, checkpoint = (new_work_dir(spark, n) for n in ("landing", "silent-out", "silent-checkpoint"))
    day = lambda goods, d: (int(f"2018{d:04d}"), goods, None, 0, 0, 0, 1)
    # Made-up traffic: a pause that a late row splits, one that lasts, one a day too short, and a date that doesn't exist.
    batches = [[day("split", 101), day("split", 228), day("gone", 105), day("short", 101)], [day("split", 228), day("split", 120), day("short", 115), day("gone", 231)], [day("short", 128)]]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS[TRAFFIC]).write.mode("append").parquet(landing)
        query = J.start_silent_goods(spark, landing, out, checkpoint)
        query.processAllAvailable()
        query.stop()
    got = {(r["goods_id"], str(r["last_day"]), str(r["resumed"]), r["silent_days"]) for r in J.silent_goods_state(spark, out).collect()}
    assert got == {("split", "2018-01-01", "2018-01-20", 18), ("split", "2018-01-20", "2018-02-28", 38), ("gone", "2018-01-05", "None", 54), ("short", "2018-01-28", "None", 31)}


def test_sales_streams_keep_no_row_per_key_in_the_state_store(spark):
    landing, mapping = new_work_dir(spark, "landing"), new_work_dir(spark, "mapping")
    _frame(spark, FIRST).write.parquet(landing)
    spark.createDataFrame([("SK1", "GD1")], "sku_id string, goods_id string").write.parquet(mapping)
    known = spark.read.parquet(mapping)
    starts = [
        lambda out, ck: J.start_weekly_sku_sales(spark, landing, out, ck),
        lambda out, ck: J.start_decayed_level(spark, landing, known, out, ck),
        lambda out, ck: J.start_late_sales_report(spark, landing, out, ck),
        lambda out, ck: J.start_sales_quarantine(spark, landing, known, out, ck),
    ]
    for start in starts:
        query = start(new_work_dir(spark, "out"), new_work_dir(spark, "checkpoint"))
        query.processAllAvailable()
        progress = [p for p in query.recentProgress if p["numInputRows"]]
        query.stop()
        assert progress and not any(p["stateOperators"] for p in progress)


def test_an_old_record_does_not_reset_the_level(spark):
    landing, out, checkpoint = (new_work_dir(spark, n) for n in ("landing", "level-out", "level-checkpoint"))
    targets = spark.createDataFrame([("SK1",), ("SK2",), ("SK3",)], "sku_id string")
    levels = []
    for rows in ([_row("SK1", 20180312, 41, 0)], [_row("SK1", 20160105, 7, 1), _row("SK2", 20160105, 7, 1)]):
        _frame(spark, rows).write.mode("append").parquet(landing)
        query = J.start_decayed_level(spark, landing, targets, out, checkpoint)
        query.processAllAvailable()
        query.stop()
        levels.append({r["sku_id"]: r["level"] for r in J.decayed_level_state(spark, out, targets).collect()})
    assert levels[0]["SK1"] > 0 and levels[0]["SK2"] is None
    assert levels[1] == {"SK1": levels[0]["SK1"], "SK2": 0.0, "SK3": None}


def test_an_arrival_log_merges_folders_and_loses_nothing(spark):
    log = ArrivalLog(spark, new_work_dir(spark, "log"), "n int")
    for batch in range(FOLD + 2):
        for _ in range(2):  # the second attempt replaces the first
            arrived, earlier = log.add(batch, spark.createDataFrame([(batch, 0), (batch, batch + 1)], "n int, period int"))
            assert sorted(r["n"] for r in arrived.collect()) == [batch, batch]
            assert sorted(r["n"] for r in earlier.collect()) == list(range(batch))
    assert len(log._folders(FOLD + 2)) == 3


def test_one_write_fills_the_curated_and_the_quarantine_table(spark):
    landing, mapping, out = (new_work_dir(spark, n) for n in ("landing", "mapping", "checked"))
    _frame(spark, FIRST).write.parquet(landing)
    spark.createDataFrame([("SK1", "GD1"), ("SK2", "GD1")], "sku_id string, goods_id string").write.parquet(mapping)
    query = J.start_sales_quarantine(spark, landing, spark.read.parquet(mapping), out, new_work_dir(spark, "checkpoint"))
    query.processAllAvailable()
    query.stop()
    accepted = [(r["sku_id"], r["data_date"]) for r in J.accepted_sales_state(spark, out).collect()]
    rejected = {(r["sku_id"], r["reason"]) for r in J.quarantine_state(spark, out).collect()}
    assert sorted(accepted) == [("SK1", 20180305), ("SK1", 20180312)]
    assert rejected == {("SK2", "bad_quantity"), ("SK2", "bad_date"), ("SK3", "unknown_sku")}
    assert spark.read.parquet(f"{out}/_commits/*").count() == 1


def test_the_level_logs_a_day_once_and_old_sales_once_per_sku(spark):
    landing, checkpoint = new_work_dir(spark, "landing"), new_work_dir(spark, "checkpoint")
    restated = [_row("SK1", 20180312, 3, 0), _row("SK1", 20180312, 5, 30), _row("SK1", 20180312, 4, 2)]
    _frame(spark, restated + [_row("SK1", 20160105, 7, 1), _row("SK1", 20160106, 7, 1)]).write.parquet(landing)
    targets = spark.createDataFrame([("SK1",)], "sku_id string")
    query = J.start_decayed_level(spark, landing, targets, new_work_dir(spark, "out"), checkpoint)
    query.processAllAvailable()
    query.stop()
    assert sorted(r["units"] for r in spark.read.parquet(f"{checkpoint}/records/added=*").collect()) == [0, 5]
