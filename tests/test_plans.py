"""Physical-plan properties of the analytics jobs."""

import pytest

from paddock import jobs
from paddock.plans import sql


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sql.available())
def test_no_python_and_no_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_top_laps_limit_each_circuit_before_the_shuffle(spark, sf001):
    df = jobs.top_laps_per_circuit(spark, sf001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() \
        or "WindowGroupLimit" in _plan(df)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.laps_led(spark, sf001))
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,position:int>" in plan
    assert "PushedFilters: [IsNotNull(position), EqualTo(position,1)]" in plan
