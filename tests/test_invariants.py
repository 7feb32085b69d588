"""Invariants that must hold on any input, checked on the odd tables."""

import pytest
from pyspark.sql import functions as F

from stridelake.operators import review
from stridelake.plans import common, review as review_jobs, sync


@pytest.fixture(scope="module")
def acts(spark, odd):
    return common.activities(spark, odd)


def test_pieces_sum_to_positive_durations(acts):
    pieces = review.split_by_hour(acts).groupBy("activity_id").agg(F.sum("hours").alias("h"))
    want = acts.where("duration_s > 0").select("activity_id", (F.col("duration_s") / 3600).alias("w"))
    joined = want.join(pieces, "activity_id", "left")
    assert joined.where(F.col("h").isNull() | (F.abs(F.col("h") - F.col("w")) > 1e-6)).count() == 0


def test_shares_and_percents_sum_to_one(acts):
    s = review.sport_share(acts).groupBy("athlete_id", "year").agg(F.sum("share").alias("t")).where("t is not null")
    assert s.where(F.abs(F.col("t") - 1) > 1e-9).count() == 0
    d = review.sport_distribution(acts).groupBy("athlete_id", "year").agg(F.sum("percent").alias("t")).where("t is not null")
    assert d.where(F.abs(F.col("t") - 100) > 1e-7).count() == 0


def test_heatmap_cells_sum_to_year_hours(acts):
    h = review.weekday_hour_heatmap(acts).groupBy("athlete_id", "year").agg(F.sum("hours").alias("h"))
    w = acts.where("duration_s > 0").groupBy("athlete_id", "year").agg((F.sum("duration_s") / 3600).alias("w"))
    assert h.join(w, ["athlete_id", "year"]).where(F.abs(F.col("h") - F.col("w")) > 1e-6).count() == 0


def test_one_athlete_alone_gives_the_same_rows(spark, odd, acts):
    full = review.annual_totals(acts)
    athlete = full.first()["athlete_id"]
    alone = review.annual_totals(acts.where(F.col("athlete_id") == athlete))
    assert sorted(alone.collect()) == sorted(full.where(F.col("athlete_id") == athlete).collect())


def test_results_do_not_depend_on_the_session_zone(spark, odd):
    def snapshot():
        return (
            sorted(review_jobs.hourly_split(spark, odd).collect()),
            sorted(sync.session_timing(spark, odd).collect()),
            sorted(review_jobs.annual_review(spark, odd).collect()),
        )

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before[0] == after[0] and before[2] == after[2]
    assert [r[:-3] + r[-2:] for r in before[1]] == [r[:-3] + r[-2:] for r in after[1]]
