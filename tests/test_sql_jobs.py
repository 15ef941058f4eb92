"""Each job with checking SQL gives the same rows as that SQL run in DuckDB.

Jobs are found by name: a function ``name`` beside a constant ``NAME_SQL``
in the plans modules. Runs on the smallest scale and on the odd-rows copy
(nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from demandlens.plans import curation, frames, history, insights, planning, refresh, reports, rule_forecast
from tests.oracle import compare

MODULES = (frames, reports, rule_forecast, curation, history, planning, insights, refresh)


def _jobs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=name))
    return out


JOBS = _jobs()


def test_every_plans_module_has_jobs():
    assert len(JOBS) >= 52


@pytest.mark.parametrize("job, sql", JOBS)
def test_small_scale(spark, small_dir, job, sql):
    compare(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job, sql", JOBS)
def test_odd_rows(spark, odd_dir, job, sql):
    compare(job(spark, odd_dir), sql, odd_dir)
