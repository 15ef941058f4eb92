"""Planning and insight jobs on small made-up tables, against plain calculations."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.operators import level_shifts, selection
from demandlens.operators.history import known_at, sales_history
from demandlens.operators.reconciliation import reconcile
from demandlens.plans import insights, planning, refresh
from demandlens.session import new_work_dir
from demandlens.sources.tables import SALES, SCHEMAS

ANCHOR = dt.date(2018, 3, 16)
UTC = dt.timezone.utc


def _sale(sku: str, days_back: int, units: int | None, price: str | None = "10", loaded: dt.datetime = dt.datetime(2018, 3, 17, tzinfo=UTC)) -> tuple:
    return int((ANCHOR - dt.timedelta(days=days_back)).strftime("%Y%m%d")), sku, units, price, "20", loaded


def _folder(spark, sales: list[tuple], catalog: dict[str, tuple] | None = None) -> str:
    """A data folder; ``catalog`` maps SKUs to (goods, top category, season), a goods of None being unmapped."""
    catalog = catalog or dict.fromkeys({s[1] for s in sales}, (None, None, None))
    goods = {g: (g, category, *[-1] * 6, 1, season) for g, category, season in catalog.values() if g}
    tables = {
        "goodsale": sales,
        "goods_sku_relation": [(sku, g) for sku, (g, _, _) in catalog.items() if g],
        "goodsinfo": list(goods.values()),
        "forecast_targets": [(sku,) for sku in catalog],
    }
    folder = new_work_dir(spark, "planning-test")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


# What was known when ---------------------------------------------------------

def test_sales_known_at_past_moments(spark):
    hour = lambda h: dt.datetime(2018, 3, 1, h, tzinfo=UTC)
    rows = [_sale("a", 0, 5, loaded=hour(3)), _sale("a", 0, 5, loaded=hour(3)), _sale("a", 0, None, loaded=hour(1)), _sale("a", 0, 5, loaded=hour(8)), _sale("a", 1, 2, loaded=hour(4))]
    history = sales_history(spark.createDataFrame(rows, SCHEMAS[SALES]))
    assert history.count() == 4
    got = {(r["at"], r["data_date"].day, r["goods_num"]) for r in known_at(history, [hour(h) for h in (0, 1, 3, 7, 9)]).select(F.hour("known_at").alias("at"), "data_date", "goods_num").collect()}
    assert got == {(1, 16, None), (3, 16, 5), (7, 16, 5), (7, 15, 2), (9, 16, 5), (9, 15, 2)}
    with pytest.raises(ValueError, match="time zone"):
        known_at(history, [dt.datetime(2018, 3, 1)])


# Croston ---------------------------------------------------------------------

def _croston(units: list[float]) -> tuple[float, float]:
    """Size and gap after a newest-first weekly series, week by week."""
    weeks = units[::-1]
    while weeks and weeks[0] <= 0:
        weeks = weeks[1:]
    sold = [i for i, u in enumerate(weeks) if u > 0]
    size, gap = np.mean([weeks[i] for i in sold]), len(weeks) / len(sold)
    for before, i in itertools.pairwise(sold):
        size += 0.1 * (weeks[i] - size)
        gap += 0.1 * (i - before - gap)
    return size, gap


def test_intermittent_demand(spark):
    weekly = [0, 3, 0, 0, 0, 0, 1, 0, 8, 0, 0, 2, 0, 0]
    sales = [_sale("rare", 7 * w, u) for w, u in enumerate(weekly) if u] + [_sale("never", 40, None), _sale("future", -2, 4)]
    catalog = {"rare": ("G", 1, 4), "never": (None, None, None), "future": (None, None, None), "unknown": (None, None, None)}
    got = {r["sku_id"]: tuple(r)[1:] for r in planning.intermittent_demand(spark, _folder(spark, sales, catalog)).collect()}
    rate = lambda k: 0.95 * np.divide(*_croston(weekly[k:])) * 6.975 * 0.5
    errors = [rate(k) - sum(weekly[k - 5 : k]) for k in range(5, 12)]
    assert got["rare"] == pytest.approx((*_croston(weekly), rate(0), 7, np.sqrt(np.mean(np.square(errors)))))
    assert got["never"] == (None, None, 0.0, 1, 0.0)
    assert got["future"] == (None, None, 0.0, 0, None)
    assert got["unknown"] == (None, None, None, 0, None)


# Forecasts that add up -------------------------------------------------------

def test_reconciled_values_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(3)
    leaves = [(c, g, f"s{i}", *map(float, rng.poisson(4, 3))) for i, (c, g) in enumerate([(1, "x"), (1, "x"), (1, "y"), (None, "z"), (None, None), (None, None), (2, "w")])]
    rows = spark.createDataFrame(leaves, "c int, g string, s string, u0 double, u1 double, u2 double")
    keys = ("c", "g", "s")
    tables = reconcile(rows, [keys[:1], keys[:2], keys], ["u0", "u1", "u2"])
    got = {tuple(r)[: len(r) - 2]: (r["base"], r["value"]) for table in tables for r in table.collect()}

    # Every node's value is a sum of leaf values, so the problem is a weighted regression on the leaves.
    nodes = sorted(got, key=str)
    below = np.array([[leaf[: len(node)] == node for leaf in leaves] for node in nodes], float)
    base = np.median(below @ np.array([leaf[3:] for leaf in leaves]), axis=1)
    weight = 1 / np.sqrt(1 + np.abs(base))
    solution = np.linalg.lstsq(below * weight[:, None], base * weight, rcond=None)[0]
    assert len(got) == 3 + 5 + 7
    assert [got[n][0] for n in nodes] == pytest.approx(base)
    assert [got[n][1] for n in nodes] == pytest.approx(below @ solution)


def test_reconciled_forecast_adds_up(spark, odd_dir):
    rows = planning.reconciled_forecast(spark, odd_dir).toPandas()
    sums = rows.groupby("level")[["week1", "week2", "week3", "week4", "week5"]].sum()
    assert np.allclose(sums.loc["sku"], sums.loc["goods"]) and np.allclose(sums.loc["sku"], sums.loc["category"])
    assert not rows.duplicated(["level", "cat_level1_id", "goods_id", "sku_id"]).any()


# Order statistics ------------------------------------------------------------

def test_value_at_rank_and_cut_off_equal_sorting(spark):
    rng = np.random.default_rng(5)
    values = {None: rng.exponential(3, 400), 1: np.repeat([0.0, 2.5], 300), 2: np.array([7.0])}
    rows = spark.createDataFrame([(k, float(v)) for k, some in values.items() for v in some] + [(3, None)], "k int, v double")
    got = {r["k"]: r["value"] for r in selection.value_at_rank(rows, ["k"], "v", lambda n: F.ceil(n * 0.7)).collect()}
    assert got == {k: sorted(v)[int(np.ceil(len(v) * 0.7)) - 1] for k, v in values.items()}

    worth = [(int(v), int(n)) for v, n in zip(rng.integers(0, 10**7, 500) // 50 * 50, rng.integers(0, 9, 500), strict=True)]
    table = spark.createDataFrame(worth, "value long, amount long")
    for wanted in (1, 700, sum(n for _, n in worth)):
        left = wanted
        for value in sorted({v for v, _ in worth}, reverse=True):
            held = sum(n for v, n in worth if v == value)
            if held >= left:
                break
            left -= held
        assert selection.cut_off(table, "value", "amount", wanted, pieces=7) == (value, left)
    assert selection.cut_off(table.where("false"), "value", "amount", 3) == (0, 0)


def test_stock_goes_where_it_earns_most(spark):
    spans = {"a": ([4] * 10, "10.00"), "b": ([0] * 4 + [1, 2, 3, 4, 5, 6], "1,000.005"), "c": ([4] * 10, "10"), "free": ([2] * 10, "0"), "odd": ([9] * 10, "n/a")}
    sales = [_sale(sku, 35 * i, n, price) for sku, (demands, price) in spans.items() for i, n in enumerate(demands)]
    got = {r["sku_id"]: (float(r["price"]), r["units"], r["expected_sales"]) for r in planning.stock_allocation(spark, _folder(spark, sales)).collect()}
    # Stock: half of 4 + 1 + 4 + 2, so 5 units; all of them earn more in b than elsewhere.
    assert got == {"a": (10.0, 0, 0.0), "b": (1000.01, 5, 2.0), "c": (10.0, 0, 0.0), "free": (0.0, 0, 0.0)}


# Level shifts ----------------------------------------------------------------

def _cuts(weeks: int):
    """All cuts of a series into runs of at least four weeks, as tuples of starts."""
    for n in range(weeks // 4):
        for inner in itertools.combinations(range(4, weeks - 3), n):
            starts = (0, *inner)
            if all(b - a >= 4 for a, b in itertools.pairwise((*starts, weeks))):
                yield starts


def test_level_shifts_equal_trying_all_cuts():
    rng = np.random.default_rng(7)
    series = np.sqrt(np.concatenate([rng.poisson(rng.choice([1, 60], (40, 5)).repeat(3, axis=1)), np.zeros((1, 15)), np.full((1, 15), 9)]))
    for row, starts in zip(series, level_shifts.best_starts(series), strict=True):
        def cost(cut):
            return sum(np.abs(row[a:b] - np.median(row[a:b])).sum() + 5 for a, b in itertools.pairwise((*cut, len(row))))

        cuts = list(_cuts(len(row)))
        least = min(map(cost, cuts))
        best = max((c for c in cuts if cost(c) <= least + 1e-9), key=lambda c: c[::-1])
        assert [a for a, _ in level_shifts.runs_of(starts)] == list(best)


def test_level_shift_report(spark):
    rise = [_sale("rise", 7 * w, 100 if w < 6 else 1) for w in range(60)]
    sales = rise + [_sale("short", 7 * w, 100 if w < 3 else 1) for w in range(7)] + [_sale("flat", 7 * w, 3) for w in range(30)]
    got = insights.demand_level_shifts(spark, _folder(spark, sales)).collect()
    assert [tuple(r) for r in got] == [("rise", ANCHOR - dt.timedelta(days=41), 6, 1.0, 100.0)]


# Refresh ---------------------------------------------------------------------

def test_refreshed_table_equals_a_full_run(spark, odd_dir):
    root, other = new_work_dir(spark, "refreshed"), new_work_dir(spark, "full")
    early, late = dt.datetime(2018, 3, 10, tzinfo=UTC), dt.datetime(2018, 3, 18, tzinfo=UTC)
    rows = lambda table: {r["sku_id"]: (r["s"], r["forecast"]) for r in table.read().collect()}
    refreshed, full = refresh.ForecastTable(spark, odd_dir, root), refresh.ForecastTable(spark, odd_dir, other)
    refreshed.run(known_before=early)
    before = rows(refreshed)
    changed = {r["sku_id"] for r in refreshed.refresh(early).collect()}
    full.run()
    after = rows(full)
    assert rows(refreshed) == after
    assert changed == {sku for sku in after if after[sku][0] != before[sku][0]}
    # A second refresh finds nothing new and leaves the table right.
    assert refreshed.refresh(late).count() == 0
    assert rows(refreshed) == after
    with pytest.raises(ValueError, match="refreshed"):
        refreshed.run()
