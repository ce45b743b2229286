"""Plan shape: no Python evaluation, no cartesian products, filters pushed into the scan."""

import pytest

from carbonlens.plans import cities, facts, places, refresh

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [facts.build_co2_facts, facts.build_sif_facts, refresh.refresh_facts, places.within_site, places.nearest_city],
    ids=lambda f: f.__name__,
)
def test_fact_plans_stay_in_the_jvm(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_flagship_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(cities.city_quadrants(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_mode_and_quality_filters_reach_the_scan(spark, sf001):
    plan = _plan(facts.build_co2_facts(spark, sf001))
    assert "PushedFilters: [IsNotNull(quality_flag), IsNotNull(mode_code), EqualTo(quality_flag,0), EqualTo(mode_code,4)" in plan
