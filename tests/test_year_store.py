"""The incremental year store: first loads, refreshes, and unfinished loads."""

import datetime as dt

from pyspark.sql import functions as F

from stridelake.plans.ingest import load_missing_years, refresh_stale_years, stored_activities, stored_year_changes
from tests.builders import activity_rows


def test_refresh_replaces_only_years_with_later_activities(spark, scratch):
    store, log = f"{scratch}/store", f"{scratch}/log"

    def fetched(day, athlete_id, activity_id, start, seconds):
        row = activity_rows(spark, [(activity_id, "running", start, seconds, None, None, None, None)], athlete_id)
        return row.withColumn("fetched_at", F.lit(dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)))

    first = fetched(1, 1, 10, "2024-03-01 10:00:00", 3600.0).unionByName(fetched(1, 2, 20, "2024-03-01 10:00:00", 3600.0))
    late = fetched(9, 1, 11, "2024-05-01 10:00:00", 7200.0).unionByName(fetched(9, 1, 12, "2023-05-01 10:00:00", 7200.0))
    stored_at = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)
    assert load_missing_years(first, store, log, now=stored_at) == 0
    assert refresh_stale_years(first, store, log) is None

    raw = first.unionByName(late).unionByName(late)
    assert refresh_stale_years(raw, store, log) == 1
    assert refresh_stale_years(raw, store, log) is None
    found = {(r.athlete_id, r.year): tuple(r)[2:6] for r in stored_year_changes(spark, store, log, since_load=0).collect()}
    assert found == {(1, 2024): (1, 2, 1.0, 3.0), (2, 2024): (1, 1, 1.0, 1.0)}

    # A load that stopped before it recorded itself does not show.
    spark.read.parquet(f"{store}/load_id=1").write.partitionBy("year").parquet(f"{store}/load_id=2")
    assert stored_activities(spark, store, log).count() == 3
