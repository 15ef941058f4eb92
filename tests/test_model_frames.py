"""The model's frames and base prediction agree with the jobs that have checking SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from demandlens.operators.sales import parsed_prices, sku_mean_prices, stage_weekly_sales
from demandlens.plans import frames
from demandlens.sources.tables import SALES, read_table


def _close(a: pd.Series, b: pd.Series) -> bool:
    both_null = a.isna() & b.isna()
    diff = (a.astype(float) - b.astype(float)).abs() <= 1e-9 * (1 + b.astype(float).abs())
    return bool((both_null | diff.fillna(False)).all())


def test_sales_with_parsed_prices_are_staged_by_hashing(spark, small_dir):
    sales = read_table(spark, small_dir, SALES)
    parsed = stage_weekly_sales(parsed_prices(sales))
    assert "SortAggregate" not in parsed._jdf.queryExecution().executedPlan().toString()
    means = [{r["sku_id"]: (r["goods_price"], r["orginal_shop_price"]) for r in sku_mean_prices(c).collect()} for c in (parsed, stage_weekly_sales(sales))]
    assert means[0].keys() == means[1].keys()
    assert all(a == pytest.approx(b) for a, b in ((means[0][k], means[1][k]) for k in means[0]))
