"""Streaming totals equal the batch totals across batches, repeats and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from stridelake.operators.activities import canonical_activities
from stridelake.operators.review import annual_totals, daily_calories
from stridelake.sources import schemas
from stridelake.sources.tables import read_activity_records
from stridelake.streaming.activity_totals import current_totals, start_totals_stream


def _stream(spark, land):
    return spark.readStream.schema(schemas.ACTIVITY_RECORDS).option("maxFilesPerTrigger", 1).parquet(land)


def test_totals_across_batches_and_restart(spark, sf0001, scratch):
    raw = read_activity_records(spark, sf0001)
    land = os.path.join(scratch, "landing")
    out_a, out_d = os.path.join(scratch, "annual"), os.path.join(scratch, "daily")
    # Arrival in fetch order; the second drop repeats rows of the first.
    early = raw.where(F.col("fetched_at") < "2023-06-01")
    late = raw.where(F.col("fetched_at") >= "2023-06-01")
    early.coalesce(1).write.parquet(os.path.join(land, "part1"))
    for out, daily in ((out_a, False), (out_d, True)):
        start_totals_stream(_stream(spark, land + "/*"), out, daily=daily).awaitTermination()
    late.unionByName(early.limit(20)).coalesce(1).write.parquet(os.path.join(land, "part2"))
    for out, daily in ((out_a, False), (out_d, True)):
        start_totals_stream(_stream(spark, land + "/*"), out, daily=daily).awaitTermination()
    # An old export arriving last: copies of early rows plus rows held back
    # until now must still count exactly once.
    held = early.where(F.col("activity_id") % 5 == 0)
    raw = raw.exceptAll(held).unionByName(held)
    early.limit(50).unionByName(early.limit(50)).coalesce(1).write.parquet(os.path.join(land, "part3"))
    for out, daily in ((out_a, False), (out_d, True)):
        start_totals_stream(_stream(spark, land + "/*"), out, daily=daily).awaitTermination()

    acts = canonical_activities(raw)
    want = annual_totals(acts).drop("elevation_m")
    got = current_totals(spark, out_a)
    assert got.count() == want.count()
    diff = got.join(want, ["athlete_id", "year"]).where(
        (F.abs(got.hours - want.hours) > 1e-9) | (got.activities != want.activities) | (F.abs(got.calories - want.calories) > 1e-6)
    )
    assert diff.count() == 0
    want_d = daily_calories(acts).groupBy("athlete_id", "date").agg(F.sum("calories").alias("c"))
    got_d = current_totals(spark, out_d, daily=True)
    assert got_d.count() == want_d.count()
    assert got_d.join(want_d, ["athlete_id", "date"]).where(F.abs(F.col("calories") - F.col("c")) > 1e-6).count() == 0


def test_replayed_batch_adds_nothing(spark, sf0001, scratch):
    from stridelake.streaming.activity_totals import process_batch

    raw = read_activity_records(spark, sf0001)
    out = os.path.join(scratch, "replay")
    process_batch(raw, 0, out)
    first = sorted(current_totals(spark, out).collect())
    process_batch(raw, 0, out)
    process_batch(raw.limit(100), 1, out)
    assert sorted(current_totals(spark, out).collect()) == first


def test_totals_over_many_batches(spark, sf0001, scratch, monkeypatch):
    from stridelake.streaming import activity_totals

    monkeypatch.setattr(activity_totals, "FULL_EVERY", 2)
    raw = read_activity_records(spark, sf0001)
    out = os.path.join(scratch, "many")
    for batch_id in range(4):
        activity_totals.process_batch(raw.where(F.col("activity_id") % 4 == batch_id), batch_id, out)

    def by_key(totals):
        return {(r.athlete_id, r.year): (r.activities, pytest.approx(r.hours)) for r in totals.collect()}

    want = annual_totals(canonical_activities(raw))
    assert by_key(want) == {(r.athlete_id, r.year): (r.activities, r.hours) for r in current_totals(spark, out).collect()}
