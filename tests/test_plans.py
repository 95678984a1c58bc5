"""Check plans against their DuckDB reference SQL on sample, edge-case and empty data."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, document, write_snapshot
from trailsift.plans.registry import discover_plans, get_reference_sql
from trailsift.session import session_setting

PLANS = discover_plans()
EXACT_PLANS = [name for name, plan in PLANS.items() if get_reference_sql(plan)]
APPROXIMATE_PLANS = [name for name in PLANS if name not in EXACT_PLANS]


def run_checks_concurrently(request, check_fn):
    """Check the selected plans concurrently, since one small plan would leave most cores idle."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    plan_names = {item.callspec.params["name"] for item in tests}
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check_fn, PLANS[name]) for name in sorted(plan_names)}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def assert_matches_reference(plan):
        assert_matches_sql(plan(spark, data_dir), data_dir, get_reference_sql(plan))

    # Disable AQE coalescing for the edge-case rows so they span partitions, as large data would.
    coalesce_enabled = str(request.param != "odd_dir")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", coalesce_enabled
    ):
        return run_checks_concurrently(request, assert_matches_reference)


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.fixture(scope="module")
def results_of_no_events(request, spark, empty_dir):
    return run_checks_concurrently(
        request, lambda plan: plan(spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", APPROXIMATE_PLANS)
def test_approximate_plan_returns_no_rows_for_empty_input(results_of_no_events, name):
    assert results_of_no_events[name].result() == []


@pytest.fixture(scope="module")
def results_of_one_event(request, spark, tmp_path_factory):
    documents = [document("", event_id=code, workstation="pc") for code in (7, None)]
    data_dir = write_snapshot(tmp_path_factory.mktemp("single"), winlog_docs=documents)
    return run_checks_concurrently(
        request, lambda plan: plan(spark, data_dir).collect()
    )


@pytest.mark.parametrize("name", APPROXIMATE_PLANS)
def test_approximate_plan_returns_finite_values_for_single_event_type(
    results_of_one_event, name
):
    values = [value for row in results_of_one_event[name].result() for value in row]
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
