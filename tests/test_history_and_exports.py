"""Hand-worked records, overlaps, percentiles, sent sessions and export files.

All rows are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest

from stridelake.operators.activities import canonical_activities
from stridelake.operators.after_sync import review_after_sync, sent_session_changes
from stridelake.operators.history import double_logged_time, record_progression
from stridelake.operators.population import athlete_percentiles
from stridelake.operators.review import annual_totals
from stridelake.operators.sync import calendar_events, sync_sessions
from stridelake.plans.ingest import import_year_exports
from stridelake.session import Scratch
from stridelake.sources import schemas
from tests.builders import SYNC_RANGE, UTC, activity_rows, calendar_page, ledger, sync_inputs


def test_records_are_strict_and_cross_months(spark):
    acts = canonical_activities(activity_rows(spark, [
        (1, "running", "2023-01-31 10:00:00", 3600.0, 5000.0, None, None, None),
        (2, "running", "2023-02-01 10:00:00", 3600.0, 4000.0, 0.0, None, None),  # equals, shorter, zero
        (3, "running", "2023-02-02 10:00:00", None, 6000.0, 300.0, None, None),
        (4, "walking", "2023-02-03 10:00:00", 7200.0, None, None, None, None),  # another sport
        (5, "running", "2024-01-01 10:00:00", 7200.0, 5500.0, 300.0, None, None),
        (5, "running", "2024-01-01 10:00:00", 7200.0, 5500.0, 300.0, None, None),  # repeated row
    ]))
    rows = {(r.measure, r.activity_id): (r.value, r.previous_best) for r in record_progression(acts).collect()}
    assert rows == {
        ("duration", 1): (1.0, None), ("distance", 1): (5.0, None), ("distance", 3): (6.0, 5.0),
        ("calories", 3): (300.0, None), ("duration", 4): (2.0, None), ("duration", 5): (2.0, 1.0),
    }


def test_overlaps_inside_across_midnight_and_touching(spark):
    raw = activity_rows(spark, [
        (1, "running", "2023-05-01 22:00:00", 4 * 3600.0, None, None, None, None),  # to 02:00 next day
        (2, "running", "2023-05-01 23:00:00", 1800.0, None, None, None, None),  # inside the first
        (3, "running", "2023-05-02 01:00:00", 7200.0, None, None, None, None),  # reaches into it from the next day
        (4, "running", "2023-05-02 03:00:00", 3600.0, None, None, None, None),  # only touches
        (5, "running", "2023-05-09 03:00:00", 0.0, None, None, None, None),
        (6, "running", "2024-05-09 03:00:00", 3600.0, None, None, None, None),
    ])
    rows = {r.year: tuple(r)[2:] for r in double_logged_time(raw.unionByName(raw)).collect()}
    assert rows == {2023: (7.5, 6.0, 3), 2024: (1.0, 1.0, 0)}


def test_percentiles_with_ties_and_a_lone_athlete(spark):
    raw = None
    for athlete, (year, seconds) in enumerate([(2023, 0.0), (2023, 3600.0), (2023, 3600.0), (2023, 7200.0), (2024, 60.0)]):
        row = activity_rows(spark, [(athlete, "running", f"{year}-01-01 10:00:00", seconds, None, None, None, None)], athlete)
        raw = row if raw is None else raw.unionByName(row)
    rows = athlete_percentiles(annual_totals(canonical_activities(raw)), Scratch(spark, "test")).collect()
    found = {r.athlete_id: (r.athletes, r.hours_percentile, r.km_percentile) for r in rows}
    third = pytest.approx(100 / 3)
    assert found == {0: (4, 0.0, 0.0), 1: (4, third, 0.0), 2: (4, third, 0.0), 3: (4, 100.0, 0.0), 4: (1, None, None)}


def test_sent_sessions_that_changed(spark):
    later = dt.datetime(2025, 7, 1, tzinfo=UTC)
    day = "2025-03-03T"
    first = [
        ("same", "Training", f"{day}18:00:00Z", f"{day}19:00:00Z"),
        ("moved", "Training", f"{day}18:00:00Z", f"{day}19:00:00Z"),
        ("all-day", "Training", f"{day}18:00:00Z", f"{day}19:00:00Z"),
        ("never sent", "Training", f"{day}18:00:00Z", f"{day}19:00:00Z"),
    ]
    second = [
        ("same", "Training", f"{day}19:00:00+01:00", f"{day}20:00:00+01:00"),
        ("moved", "Yoga", f"{day}20:00:00Z", f"{day}20:30:00Z"),
        ("all-day", "Training", None, None),
    ]
    events = calendar_events(calendar_page(spark, [(1, 7, dt.datetime(2025, 6, 1, tzinfo=UTC), first), (2, 7, later, second)]))
    sent = ledger(spark, [(7, "same"), (7, "same"), (7, "moved"), (7, "all-day"), (7, "unknown")])
    rows = {r.event_id: (r.current_summary, r.current_duration_s, r.changed) for r in sent_session_changes(events, sent, *SYNC_RANGE).collect()}
    assert rows == {"same": ("Training", 3600, False), "moved": ("Yoga", 1800, True), "all-day": ("Training", None, True)}


def test_review_counts_new_sessions(spark):
    pages, weights, docs, seed = sync_inputs(spark)
    sessions = sync_sessions(calendar_events(pages), weights, docs, seed, *SYNC_RANGE)
    acts = canonical_activities(activity_rows(spark, [
        (1, "running", "2025-03-02 10:00:00", 3600.0, None, 100.0, None, None),
        (2, "basketball", "2025-03-03 19:00:00", None, None, None, None, None),
        (3, "running", "2024-03-02 10:00:00", 3600.0, None, 100.0, None, None),
    ], athlete_id=7))
    row = review_after_sync(acts, sessions, 2025).first()
    # Six sessions: five on 3 to 7 March, one on 20 March.
    assert (row.activities, row.new_sessions, row.hours, row.basketball_hours) == (8, 6, 9.5, 8.5)
    assert (row.rest_days, row.active_streak) == (365 - 7, 6)


def test_only_whole_export_files_are_imported(spark, scratch):
    one = {
        "activityId": 5.0, "activityName": "Trägt \"auf\"", "activityType": {"typeKey": "running"},
        "startTimeLocal": "2023-01-02 03:04:05", "duration": 1800, "distance": 5000.5, "other": [1, {"a": 2}],
    }
    good = json.dumps([one, {**one, "activityId": 6, "activityType": "running"}, {**one, "activityId": 7, "activityType": None}])
    bodies = [good, "[]", good[:-1], good[:-40], good + "]", good + "}", good + ", []", good + " x", json.dumps(one), "", None, f" {good}\n"]
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    exports = spark.createDataFrame([(k, 2023, now, body) for k, body in enumerate(bodies)], schemas.YEAR_EXPORTS)
    out = os.path.join(scratch, "exports")
    import_year_exports(exports, out)
    import_year_exports(exports, out)
    rows = spark.read.parquet(f"{out}/activities").orderBy("athlete_id", "activity_id").collect()
    assert [(r.athlete_id, r.activity_id, r.sport) for r in rows] == [
        (k, i, sport) for k in (0, 11) for i, sport in ((5, "Running"), (6, "Other"), (7, "Other"))
    ]
    assert (rows[0].name, rows[0].duration_hours, rows[0].distance_km, rows[0].calories) == ("Trägt \"auf\"", 0.5, 5.0005, 0.0)
    unreadable = spark.read.parquet(f"{out}/unreadable").collect()
    assert sorted(r.athlete_id for r in unreadable) == [2, 3, 4, 5, 6, 7, 8, 9, 10]


def test_rerun_after_files_were_repaired_or_damaged(spark, scratch):
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    body = '[{"activityId": 5, "startTimeLocal": "%d-05-01 10:00:00", "duration": 60}]'
    out = os.path.join(scratch, "exports")

    def imported(files):
        import_year_exports(spark.createDataFrame([(1, year, now, text) for year, text in files], schemas.YEAR_EXPORTS), out)
        return [sorted(r.year for r in spark.read.parquet(f"{out}/{name}").collect()) for name in ("activities", "unreadable")]

    assert imported([(2022, body % 2022), (2023, body % 2023), (2024, "[{")]) == [[2022, 2023], [2024]]
    assert imported([(2023, "[{"), (2024, body % 2024)]) == [[2022, 2024], [2023]]
    assert imported([(2023, "[]")]) == [[2022, 2024], []]
