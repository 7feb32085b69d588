"""Small raw tables built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from stridelake.operators import sync as sync_ops
from stridelake.sources import schemas

UTC = dt.timezone.utc


def activity_rows(spark, rows, athlete_id=1):
    """rows: (id, typeKey, startTimeLocal, duration, distance, calories, elevation, speed)."""
    fetched = dt.datetime(2026, 1, 1, tzinfo=UTC)
    data = [
        (i, athlete_id, f"activity {i}", None if k is None else (k, None), start, start, dur, dist, cal, elev, spd, fetched)
        for i, k, start, dur, dist, cal, elev, spd in rows
    ]
    return spark.createDataFrame(data, schemas.ACTIVITY_RECORDS)


# The hand-worked activities: one athlete comparing 2023 with the leap year 2024.
HAND_WORKED = [
    (1, "road_biking", "2023-01-02 10:30:00", 7200.0, 50000.0, 1000.0, 400.0, 7.0),
    (2, "running", "2023-01-03 23:30:00", 3600.0, 10000.0, 600.0, None, 2.8),
    (3, "yoga", "2023-03-15 18:00:00", 7200.0, None, None, None, None),
    (4, "cycling", "2024-02-28 07:00:00", 900.0, 5000.0, 100.0, 20.0, 5.5),
    (5, "basketball", "2024-02-29 19:00:00", 5400.0, None, 1200.0, None, None),
    (6, "gravel_cycling", "2024-03-01 09:00:00", 10800.0, 49999.0, 1500.0, 900.0, 4.6),
    (7, None, "2024-12-31 23:00:00", 4500.0, None, 300.0, None, None),
]


def calendar_page(spark, pages):
    """pages: (page_id, athlete_id, fetched_at, [(id, summary, start, end), ...])."""
    data = []
    for page_id, athlete_id, fetched_at, items in pages:
        its = [
            (i, s, (a, None if a else "2025-01-01", None), (b, None if b else "2025-01-02", None), None)
            for i, s, a, b in items
        ]
        data.append((page_id, athlete_id, fetched_at, "", "", None, None, its))
    return spark.createDataFrame(data, schemas.CALENDAR_PAGES)


def weight_docs(spark, rows):
    """rows: (athlete_id, date, weight or None)."""
    fetched = dt.datetime(2026, 1, 1, tzinfo=UTC)
    return spark.createDataFrame(
        [(a, d, None if w is None else (w, None), fetched) for a, d, w in rows], schemas.WEIGHT_DOCS
    )


def stress_docs(spark, rows):
    """rows: (athlete_id, date, [[ts_ms, level], ...])."""
    return spark.createDataFrame(rows, schemas.STRESS_DOCS)


def ledger(spark, rows):
    return spark.createDataFrame(
        [(a, e, dt.datetime(2025, 1, 1, tzinfo=UTC)) for a, e in rows], schemas.SYNC_LEDGER
    )


def ms(text: str) -> int:
    return int(dt.datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp() * 1000)



# Hand-worked sync sessions (made up for the tests): the sync range, the
# listing time, the sessions and their expected weight, base calories,
# multiplier and final calories.
SYNC_RANGE = sync_ops.sync_range(None, "2025-01-01", "2025-12-31")

F1 = dt.datetime(2025, 6, 1, tzinfo=UTC)

SESSIONS = [
    # (id, title, start, end, stored weight, samples: (count, level))
    ("a", "Basketballtraining", "2025-03-03T18:00:00Z", "2025-03-03T19:30:00Z", None, (10, 60)),
    ("b", "Falken (Heim)", "2025-03-04T18:00:00Z", "2025-03-04T20:00:00Z", 80000.0, (10, 71)),
    ("c", "🏀 Halle", "2025-03-05T18:00:00Z", "2025-03-05T19:00:00Z", 300.0, (9, 90)),
    ("d", "Training", "2025-03-06T18:00:00Z", "2025-03-06T19:00:00Z", 75.0, (10, 25)),
    ("e", "Adler (Auswärts)", "2025-03-07T18:00:00Z", "2025-03-07T20:00:00Z", None, (10, 70)),
]
EXPECTED_SESSIONS = {  # kg, base, multiplier, final
    "a": (100.0, 1200.0, 1.1, 1320),
    "b": (80.0, 836.0, 1.2, 1003),
    "c": (300.0, 2400.0, 1.0, 2400),
    "d": (75.0, 600.0, 0.8, 480),
    "e": (100.0, 1045.0, 1.1, 1149),
}


def sync_inputs(spark):
    """Calendar, weight, stress and ledger rows for the hand-worked sessions."""
    items = [(i, t, s, e) for i, t, s, e, _, _ in SESSIONS]
    items += [
        ("m", "Training", "2025-03-20T22:30:00Z", "2025-03-20T23:30:00Z"),  # crosses midnight
        ("x1", "Krafttraining", "2025-03-08T18:00:00Z", "2025-03-08T19:00:00Z"),
        ("x2", None, "2025-03-08T18:00:00Z", "2025-03-08T19:00:00Z"),
        ("x3", "Basketball", None, None),  # all-day entry
        ("x4", "Basketball", "2025-03-09T18:00:00Z", "2025-03-09T19:00:00Z"),  # already sent
        ("x5", "TRAINING", "2025-03-09T18:00:00Z", "2025-03-09T19:00:00Z"),
        ("x6", "Basketball", "2024-03-09T18:00:00Z", "2024-03-09T19:00:00Z"),  # before the range
    ]
    pages = calendar_page(spark, [(1, 7, F1, items)])
    weights = weight_docs(spark, [(7, dt.date.fromisoformat(e[:10]), w) for _, _, _, e, w, _ in SESSIONS if w is not None])
    docs = []
    for _, _, _, end, _, (n, level) in SESSIONS:
        t0 = ms(end)
        docs.append((7, dt.date.fromisoformat(end[:10]), [[t0 + k * 180_000, level] for k in range(n)]))
    end_m = ms("2025-03-20T23:30:00Z")
    docs.append((7, dt.date(2025, 3, 20), [[end_m + k * 300_000, 80] for k in range(5)]))
    docs.append((7, dt.date(2025, 3, 21), [[end_m + 1_800_000 + k * 300_000, 80] for k in range(10)]))
    return pages, weights, stress_docs(spark, docs), ledger(spark, [(7, "x4")])
