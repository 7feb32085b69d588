"""Reports over the ingested canonical store equal reports over raw exports."""

import os

from stridelake.operators import compare, review
from stridelake.plans import common, ingest
from stridelake.sources.tables import read_activity_records


def test_reports_from_store_match_raw(spark, sf0001, scratch):
    path = os.path.join(scratch, "store")
    ingest.ingest_activities(read_activity_records(spark, sf0001), path)
    store = ingest.read_store(spark, path)
    raw = common.activities(spark, sf0001)
    for build in (review.year_review, review.sport_distribution, review.weekday_hour_heatmap):
        assert sorted(build(store).collect()) == sorted(build(raw).collect())
    a = compare.year_comparison(store, 2024, 2025).collect()
    b = compare.year_comparison(raw, 2024, 2025).collect()
    assert sorted(a) == sorted(b)


def test_store_scan_needs_no_deduplication(spark, sf0001, scratch):
    path = os.path.join(scratch, "store2")
    ingest.ingest_activities(read_activity_records(spark, sf0001), path)
    plan = review.annual_totals(ingest.read_store(spark, path).where("year = 2024"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PartitionFilters: [isnotnull(year" in plan
