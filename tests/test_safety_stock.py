"""Safety stock from made-up sales of three SKUs, with the expected values worked out by a direct solve."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from demandlens.plans.rule_forecast import safety_stock
from demandlens.session import new_work_dir
from demandlens.sources.tables import SCHEMAS
from tests.test_smoother import solve

ANCHOR = dt.date(2018, 3, 16)
LOADED = dt.datetime(2018, 3, 20)


def _sale(sku: str, week: int, units: int | None) -> tuple:
    day = ANCHOR - dt.timedelta(days=7 * week)
    return int(day.strftime("%Y%m%d")), sku, units, "1", "1", LOADED


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = new_work_dir(spark, "safety-stock")
    sales = [_sale("steady", w, 10) for w in range(40)] + [_sale("new", w, 4 * w + 1) for w in range(7)] + [_sale("late", 1, None)]
    tables = {
        "goodsale": sales,
        "goods_sku_relation": [("steady", "G1"), ("new", "G4")],
        "goodsinfo": [("G1", *[1] * 7, 5, 0), ("G4", *[1] * 7, 5, 4)],
        "forecast_targets": [("steady",), ("new",), ("late",), ("never",)],
    }
    for name, rows in tables.items():
        spark.createDataFrame([dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _forecast(weekly: list[int], factor: float) -> float:
    level = solve(np.array((weekly + [0] * 15)[:15], float))[:8] @ [13, 7, 6, 5, 4, 3, 2, 1] / 41
    return level * factor * 6.975


def test_values(spark, data_dir):
    got = {r["sku_id"]: tuple(r)[1:] for r in safety_stock(spark, data_dir).collect()}
    assert got["steady"] == pytest.approx((69.75, 8, 19.75, 1.645 * 19.75))
    new = [4 * w + 1 for w in range(7)]
    errors = [_forecast(new[k:], 0.5) - sum(new[k - 5 : k]) for k in (5, 6)]
    rms = np.sqrt(np.mean(np.square(errors)))
    assert got["new"] == pytest.approx((_forecast(new, 0.5), 2, rms, 1.645 * rms))
    assert got["late"] == (0.0, 0, None, None)
    assert got["never"] == (None, 0, None, None)
