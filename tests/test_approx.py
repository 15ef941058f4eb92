"""Approximate roll-ups against exact answers computed in DuckDB."""

from __future__ import annotations

import math

from demandlens.plans import reports as R
from tests.oracle import duck


def test_active_skus_within_five_percent(spark, mid_dir):
    got = {(r[0], r[1]): r[2] for r in R.approx_active_skus_by_category(spark, mid_dir).collect()}
    want = duck(R.EXACT_ACTIVE_SKUS_BY_CATEGORY_SQL, mid_dir)
    exact = {
        (None if isinstance(c, float) and math.isnan(c) else int(c), int(w)): v
        for c, w, v in want[["cat_level1_id", "own_week", "active_skus"]].itertuples(index=False, name=None)
    }
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_path_quantiles_within_one_percent_of_rank(spark, mid_dir):
    got = {r["cat_path"]: r for r in R.approx_path_sales_quantiles(spark, mid_dir).collect()}
    values = duck(R.PATH_SALES_VALUES_SQL, mid_dir)
    groups = values.groupby("cat_path")["v"].apply(lambda s: sorted(float(x) for x in s)).to_dict()
    assert got.keys() == groups.keys()
    for path, vs in groups.items():
        n = len(vs)
        r = got[path]
        assert r["n_skus"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks, (path, col)
            assert min(abs(k - target) for k in ranks) <= slack, (path, col, r[col])
