"""Training phases, the daily log and session corrections on made-up rows."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from stridelake.operators import sync as sync_ops
from stridelake.operators.activities import canonical_activities
from stridelake.operators.after_sync import session_corrections
from stridelake.operators.day_log import athlete_day_log
from stridelake.operators.training_phases import _cuts, phase_cuts, training_phases
from stridelake.plans import sync
from tests.builders import F1, SYNC_RANGE, UTC, activity_rows, calendar_page, ledger, ms, stress_docs, weight_docs


def all_cuts(hours):
    """The best cuts by trying every way to cut the series."""
    n, total = len(hours), sum((h - sum(hours) / len(hours)) ** 2 for h in hours)
    found = []
    for count in range(n // 3):
        for inner in itertools.combinations(range(3, n - 2), count):
            cuts = [0, *inner, n]
            if all(b - a >= 3 for a, b in itertools.pairwise(cuts)):
                parts = [hours[a:b] for a, b in itertools.pairwise(cuts)]
                cost = sum(sum((h - sum(p) / len(p)) ** 2 for h in p) for p in parts) + len(parts) * total * math.log(n) / n
                found.append((round(cost, 6), len(parts), cuts[:-1]))
    return min(found)[2]


def test_phases_equal_all_ways_to_cut():
    rng = random.Random(3)
    for _ in range(150):
        hours = [float(rng.choice([0, 0, 1, 5, 20])) if rng.random() < 0.4 else 5.0 * (i // 5 % 3) for i in range(rng.randrange(6, 15))]
        assert phase_cuts(np.array(hours)) == all_cuts(hours), hours
    # Equal cost on both sides: the earlier cut counts.
    assert phase_cuts(np.array([0.0, 0, 0, 5, 10, 10, 10])) == [0, 3]
    assert phase_cuts(np.array([0.1] * 30)) == phase_cuts(np.array([1.0, 9, 9, 9, 9])) == [0]


def test_phases_of_a_table_equal_those_of_each_series(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.choice([0, 1, 5, 20])) if rng.random() < 0.4 else 5.0 * (k // 5 % 3) for k in range(rng.randrange(1, 50))]) for i in range(60)]
    rows += [(60, [0.1] * 30), (61, [0.0, 0.0, 0.0, 5.0, 10.0, 10.0, 10.0])]
    found = _cuts(spark.createDataFrame(rows, "id int, hours array<double>")).collect()
    assert {r.id: r.cuts for r in found} == {i: phase_cuts(np.array(hours)) for i, hours in rows}


def test_planted_change_in_training(spark):
    days = [(f"2023-{m:02}-05", 3600.0) for m in range(10, 13)] + [(f"2024-{m:02}-05", 7 * 3600.0) for m in (1, 2, 3, 4)]
    rows = [(i, None, f"{day} 10:00:00", seconds, None, None, None, None) for i, (day, seconds) in enumerate(days)]
    rows += [(90, None, "2024-07-01 00:00:00", None, None, None, None, None), (0, *rows[0][1:])]
    found = sorted(training_phases(canonical_activities(activity_rows(spark, rows))).collect())
    assert [tuple(r) for r in found] == [
        (1, dt.date(2023, 10, 1), 3, 1.0, None), (1, dt.date(2024, 1, 1), 4, 7.0, 1.0), (1, dt.date(2024, 5, 1), 3, 0.0, 7.0),
    ]


def test_sources_of_a_day_do_not_multiply(spark):
    acts = canonical_activities(activity_rows(spark, [
        (1, "running", "2025-03-03 07:00:00", 1800.0, None, 300.0, None, None), (2, None, "2025-03-03 23:30:00", 5400.0, None, None, None, None),
        (3, None, "2024-12-31 23:59:59", 60.0, None, 1.0, None, None), (4, None, "2025-01-01 00:00:00", None, None, None, None, None),
    ]))
    day = dt.date(2025, 3, 3)
    weights = sync_ops.weight_by_day(weight_docs(spark, [(1, day, 80000.0), (1, day, 80000.0), (1, dt.date(2025, 3, 9), None), (1, dt.date(2025, 3, 8), 75.0)]))
    samples = sync_ops.stress_samples(stress_docs(spark, [(1, day, [[1, 10], [2, 21], [3, -1], [4, 0]]), (1, dt.date(2025, 3, 7), [[5, -2]])]))
    events = sync_ops.calendar_events(calendar_page(spark, [(1, 1, F1, [
        ("a", "Basketball", "2025-03-03T18:00:00Z", "2025-03-03T19:00:00Z"), ("b", "Training", "2025-03-03T23:30:00Z", "2025-03-04T01:00:00Z"),
    ])]))
    sessions = sync_ops.session_times(sync_ops.unsynced_sessions(events, ledger(spark, [(9, "x")]), *SYNC_RANGE))
    found = {r.date: tuple(r)[2:] for r in athlete_day_log(acts, weights, samples, sessions, 2025).collect()}
    assert found == {
        dt.date(2025, 1, 1): (0.0, 0.0, 2450.0, None, 0, None, 0),
        day: (2.0, 300.0, 2750.0, 80.0, 2, 15.5, 1),
        dt.date(2025, 3, 4): (0.0, 0.0, 2450.0, None, 0, None, 1),
        dt.date(2025, 3, 8): (0.0, 0.0, 2450.0, 75.0, 0, None, 0),
    }


def test_changed_and_vanished_sessions_are_corrected(spark):
    first = [(i, "Basketballtraining", f"2025-03-0{d}T18:00:00Z", f"2025-03-0{d}T19:00:00Z") for i, d in [("keep", 3), ("moved", 4), ("renamed", 5), ("all day", 6), ("gone", 7), ("new", 8)]]
    later = [
        ("keep", "Basketballtraining", "2025-03-03T19:00:00+01:00", "2025-03-03T20:00:00+01:00"),
        ("moved", "Basketballtraining", "2025-03-10T18:00:00Z", "2025-03-10T20:00:00Z"), ("renamed", "Yoga", *first[2][2:]), ("all day", "Basketballtraining", None, None),
    ]
    pages = calendar_page(spark, [(1, 7, dt.datetime(2025, 3, 1, tzinfo=UTC), first), (2, 7, dt.datetime(2025, 3, 12, tzinfo=UTC), later)])
    pages = pages.replace("", "2025-03-01T00:00:00Z", "time_min").replace("", "2025-03-12T00:00:00Z", "time_max")
    known = ledger(spark, [(7, i) for i in ("keep", "moved", "renamed", "all day", "gone", "unlisted")] + [(7, "keep")])
    weights = weight_docs(spark, [(7, dt.date(2025, 3, 10), 80.0)])
    readings = [[ms("2025-03-10T20:00:00Z") + k * 60_000, 71] for k in range(10)]
    found = session_corrections(pages, weights, stress_docs(spark, [(7, dt.date(2025, 3, 10), readings)]), known, *SYNC_RANGE).collect()
    rows = {r.event_id: tuple(r)[2:] for r in found}
    assert len(rows) == len(found)
    gone = ("delete", None, None, None, 800, None)
    assert rows == {
        "keep": ("keep", "Basketballtraining", dt.datetime(2025, 3, 3, 19), 3600, 800, 800),
        "moved": ("replace", "Basketballtraining", dt.datetime(2025, 3, 10, 19), 7200, 800, 1536),
        "renamed": gone, "all day": gone, "gone": gone,
    }


def test_corrections_are_written_once(spark, odd, scratch):
    checked = sync.write_corrections(spark, odd, scratch)
    due = checked.where("action != 'keep'").count()
    assert due and checked.where("action = 'keep'").count()
    stored = lambda: spark.read.parquet(f"{scratch}/corrections").count()
    assert stored() == due
    sync.write_corrections(spark, odd, scratch)
    sync.write_corrections(spark, odd, scratch, batch_id=1)
    assert stored() == due
