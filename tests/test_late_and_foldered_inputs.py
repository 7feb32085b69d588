"""Late listings, tables stored as folders, empty tables, and athletes with one odd sport."""

import datetime as dt
import os

import pytest

from stridelake.operators.activities import canonical_activities
from stridelake.operators.compare import sport_mix_shift
from stridelake.plans import review, streams, sync
from stridelake.plans.common import activities
from tests.builders import activity_rows

TABLES = ("calendar_pages", "weight_docs", "stress_docs", "sync_ledger", "activity_records")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, sf0001):
    """The small tables as folders of part files, all listings fetched in 2026."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "calendar_pages":
            late = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
            table = table.selectExpr(*(f"timestamp '{late:%Y-%m-%d %H:%M:%S}' AS fetched_at" if c == "fetched_at" else c for c in table.columns))
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_late_listings_are_synced(spark, folders):
    expected = sync.unsynced_basketball_events(spark, folders).count()
    assert expected > 0
    assert sync.session_sync(spark, folders).count() == expected
    assert sync.activity_payloads(spark, folders).count() == expected
    assert sync.ledger_update(spark, folders).where("newly").count() == expected


def test_streams_read_folders(spark, folders):
    assert streams.session_sync_stream(spark, folders).count() == sync.session_sync(spark, folders).count()
    totals = {(r.athlete_id, r.year): r.activities for r in streams.streaming_annual_totals(spark, folders).collect()}
    assert totals == {(r.athlete_id, r.year): r.activities for r in review.annual_totals(spark, folders).collect()}


def test_streams_read_empty_tables(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/activity_records.parquet").limit(0).write.parquet(os.path.join(scratch, "activity_records.parquet"))
    assert streams.streaming_annual_totals(spark, scratch).count() == 0
    assert streams.streaming_daily_calories(spark, scratch).count() == 0


def test_unreadable_start_stops_year_filtered_jobs(spark, scratch):
    activity_rows(spark, [(1, "running", "not a time", 60.0, None, None, None, None)]).write.parquet(os.path.join(scratch, "activity_records.parquet"))
    with pytest.raises(Exception):
        activities(spark, scratch, years=[2024]).count()


def test_athlete_with_only_other_sports_keeps_a_row_per_year(spark):
    acts = canonical_activities(activity_rows(spark, [
        (1, "tennis", "2024-03-01 10:00:00", 3600.0, None, None, None, None),
        (1, "tennis", "2025-03-01 10:00:00", 7200.0, None, None, None, None),
    ]))
    found = {(r.year, r.sport, r.hours, r.percent) for r in sport_mix_shift(acts, 2024, 2025).collect()}
    assert found == {(2024, "Other", 0.0, None), (2025, "Other", 0.0, None)}
