"""Plan shape: no Python UDFs, no nested-loop joins, pruned and pushed-down scans."""

import inspect

import pytest
from pyspark.sql import functions as F

from stridelake.operators.activities import canonical_activities
from stridelake.operators.compare import ride_points
from stridelake.plans import compare, documents, population, review, sync
from tests.builders import activity_rows

# Jobs that only build a plan (the stateful ones write when called).
STATEFUL = {"session_sync", "ledger_update", "run_session_sync", "write_review", "write_comparison", "athlete_percentiles"}
JOBS = [
    getattr(m, n)
    for m in (review, compare, population, sync, documents)
    for n in sorted(dir(m))
    if callable(getattr(m, n))
    and getattr(getattr(m, n), "__module__", "") == m.__name__
    and not n.startswith("_")
    and n not in STATEFUL
    and list(inspect.signature(getattr(m, n)).parameters)[:2] == ["spark", "data_dir"]
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_nested_loops(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in (
        "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
        "CartesianProduct", "SinglePartition",
    ):
        assert node not in plan, node


def test_all_jobs_checked():
    assert len(JOBS) >= 55


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(review.annual_totals(spark, sf0001))
    assert "activityName" not in plan and "startTimeGMT" not in plan


def test_sync_bounds_reach_the_scan(spark, sf0001):
    plan = _plan(sync.sync_dry_run(spark, sf0001))
    assert "PushedFilters: [IsNotNull(calendarDate), LessThanOrEqual(calendarDate" in plan
    assert "GreaterThanOrEqual(calendarDate" in plan


def test_leaderboard_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(population.population_hours_leaderboard(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_partial_aggregation_before_shuffle(spark, sf0001):
    plan = _plan(review.annual_totals(spark, sf0001))
    assert "partial_sum" in plan


def test_a_heavy_account_is_spread_over_tasks(spark):
    rows = [(i, "road_biking", f"{2023 + i % 2}-01-01 10:00:00", 60.0, 1000.0, None, None, None) for i in range(400)]
    acts = canonical_activities(activity_rows(spark, rows))
    thresholds = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in thresholds}
    try:
        for k, v in thresholds.items():
            spark.conf.set(k, v)
        points = ride_points(acts, 2023, 2024)
        per_task = points.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in per_task) == 400
    assert len(per_task) > 2
