"""Shape of the physical plans: no Python evaluation and nothing funnelled into one task."""

from __future__ import annotations

import pytest

from demandlens.plans import reports
from tests.test_sql_jobs import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, sql", JOBS)
def test_batch_jobs_stay_in_the_jvm_and_partitioned(spark, small_dir, job, sql):
    plan = _plan(job(spark, small_dir))
    for node in PYTHON_NODES:
        assert node not in plan, node
    # An unpartitioned window, global sort or keyless aggregate would gather rows into one task.
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [reports.sales_trend, reports.category_weekly_rollup, reports.approx_active_skus_by_category, reports.weekly_conversion_rates],
)
def test_date_ranges_reach_the_scan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "GreaterThanOrEqual(data_date" in plan
