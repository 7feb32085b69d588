"""Cancelled sessions, matched recordings, last weights and stress episodes on made-up rows."""

import datetime as dt
import random

from stridelake.operators import session_checks, stress, sync
from stridelake.sources import schemas
from tests.builders import SYNC_RANGE, UTC, activity_rows, ledger, ms, stress_docs, sync_inputs, weight_docs

HOUR = dt.timedelta(hours=1)


def day(n, hour=0):
    return dt.datetime(2025, 3, n, hour, tzinfo=UTC)


def iso(moment):
    return moment.isoformat().replace("+00:00", "Z")


def listing_pages(spark, pages):
    """pages: (fetched day, first and last day asked for, token, next token, [(id, title, start)])."""
    rows = []
    for number, (fetched, first, last, token, following, items) in enumerate(pages):
        listed = [(i, t, (a and iso(a), None, None), (a and iso(a + HOUR), None, None), None) for i, t, a in items]
        rows.append((number, 7, day(fetched), iso(day(first)), iso(day(last)), token, following, listed))
    return spark.createDataFrame(rows, schemas.CALENDAR_PAGES)


def test_cancelled_sessions(spark):
    gone, moved, kept, renamed = (("gone", "Training", day(3, 18)), ("moved", "Training", day(4, 18)), ("kept", "Basketball", day(5, 18)), ("renamed", "Training", day(5, 9)))
    pages = listing_pages(spark, [
        (6, 1, 6, None, "a", [gone, moved]),
        (6, 1, 6, "a", None, [kept, renamed]),
        # Covers all four, but its second page is missing.
        (7, 1, 7, None, "b", []),
        # Complete in three pages; one session was moved, one lost its keyword.
        (8, 2, 8, None, "c", [("moved", "Training", day(6, 18))]),
        (8, 2, 8, "d", None, [("renamed", "Zahnarzt", day(5, 9))]),
        (8, 2, 8, "c", "d", [kept]),
        # Complete, but begins after all sessions.
        (9, 7, 9, None, None, []),
    ])
    found = session_checks.session_cancellations(pages, ledger(spark, [(7, "gone"), (7, "gone")]), *SYNC_RANGE)
    rows = {r.event_id: (r.last_listed_at.day, r.last_checked_at.day, r.cancelled, r.sent) for r in found.collect()}
    assert rows == {"gone": (6, 8, True, True), "moved": (8, 8, False, False), "kept": (8, 8, False, False), "renamed": (8, 8, False, False)}


def test_listings_with_gaps_loops_or_two_beginnings_are_incomplete(spark):
    chains = {
        1: [(None, None)], 2: [(None, "x")], 3: [("x", None)], 4: [(None, "x"), ("x", "y"), ("y", None)],
        5: [(None, None), ("x", "x")], 6: [(None, "x"), ("x", None), ("x", None)], 7: [(None, None), (None, None)], 8: [(None, "x"), ("x", "x")],
    }
    pages = listing_pages(spark, [(fetched, 1, 9, *tokens, []) for fetched, chain in chains.items() for tokens in chain])
    assert sorted(r.fetched_at.day for r in session_checks.complete_listings(pages).collect()) == [1, 4]


def test_session_once_listed_all_day_has_no_times(spark):
    pages = listing_pages(spark, [(6, 1, 6, None, None, [("s", "Training", day(3, 18))]), (7, 1, 7, None, None, [("s", None, None)])])
    row = session_checks.session_cancellations(pages, ledger(spark, []), *SYNC_RANGE).first()
    assert (row.summary, row.start_at, row.last_checked_at, row.cancelled) == (None, None, None, False)


def greedy(sessions, recordings):
    """One partner each, by shared time, session start, event id and activity id."""
    pairs = sorted(
        (-(min(e, b) - max(s, a)), s, event, activity)
        for event, s, e in sessions for activity, a, b in recordings if min(e, b) > max(s, a)
    )
    partners = {}
    for shared, _, event, activity in pairs:
        if event not in partners and activity not in {p[0] for p in partners.values()}:
            partners[event] = (activity, -shared)
    return partners


def test_recordings_equal_greedy_pairing(spark):
    rng = random.Random(6)
    start = dt.datetime(2025, 3, 1, tzinfo=UTC)
    sessions, recordings = [], []
    for i in range(150):
        begin = rng.randrange(0, 60 * 24 * 12, 15)
        sessions.append((f"e{i:03}", begin, begin + rng.choice((0, 30, 60, 90, 120))))
    for i in range(150):
        begin = rng.randrange(0, 60 * 24 * 12, 15)
        recordings.append((i, begin, begin + rng.choice((0, 30, 60, 90, 60 * 30))))
    at = lambda minute: start + dt.timedelta(minutes=minute)
    table = spark.createDataFrame([(1, i, at(s), at(e), 5) for i, s, e in sessions], "athlete_id long, event_id string, start_at timestamp, end_at timestamp, final_calories long")
    raw = activity_rows(spark, [(i, "yoga", f"{at(s):%Y-%m-%d %H:%M:%S}", (e - s) * 60.0, None, float(i), None, None) for i, s, e in recordings])
    other = activity_rows(spark, [(900, "yoga", "2025-03-02 00:00:00", 9e5, None, None, None, None)], athlete_id=2)
    found = session_checks.session_recordings(table, raw.unionByName(raw).unionByName(other)).collect()
    assert len(found) == len(sessions)
    expected = greedy(sessions, recordings)
    assert len(expected) > 40
    assert {r.event_id: (r.activity_id, r.shared_s / 60) for r in found if r.activity_id is not None} == expected
    assert all(r.recorded_calories == r.activity_id and r.type_key == "yoga" for r in found if r.activity_id is not None)


def test_last_weight_is_the_latest_earlier_one(spark):
    pages, weights, docs, sent = sync_inputs(spark)
    # Session a is on the 3rd, b on the 4th; e on the 7th has no weight of its day.
    early = weight_docs(spark, [(7, dt.date(2025, 3, 1), 90000.0), (7, dt.date(2025, 3, 2), None), (8, dt.date(2025, 3, 3), 50000.0), (7, dt.date(2025, 12, 1), 10.0)])
    weights = weights.unionByName(early).unionByName(early)
    sessions = sync.sync_sessions(sync.calendar_events(pages), weights, docs, sent, *SYNC_RANGE)
    rows = {r.event_id: r for r in session_checks.session_last_weight(sessions, sync.weight_by_day(weights)).collect()}
    assert len(rows) == 6
    seen = {i: (r.weight_kg, r.final_calories, r.last_weight_kg, r.age_days, r.last_weight_calories) for i, r in rows.items()}
    assert seen["a"] == (100.0, 1320, 90.0, 2, 1188)
    assert seen["b"] == (80.0, 1003, 80.0, 0, 1003)
    assert seen["e"] == (100.0, 1149, 75.0, 1, 862)
    assert sessions.count() == 6
    none = session_checks.session_last_weight(sessions, sync.weight_by_day(weights.where("athlete_id = 8"))).first()
    assert (none.last_weight_kg, none.weighed_on, none.age_days, none.last_weight_calories) == (None, None, None, None)


def test_stress_episodes_equal_a_plain_loop(spark):
    rng = random.Random(8)
    begin = ms("2025-03-01T00:00:00Z")
    points = [[begin + rng.randrange(4 * 86_400) * 1000 // 60_000 * 60_000, rng.choice((-1, 30, 70, 71, 90))] for _ in range(900)]
    points += [[begin, None], [None, 80], [begin], [begin + 90 * 86_400_000, 99], [begin + 90 * 86_400_000 + 900_000, 80], [begin + 90 * 86_400_000 + 1_800_001, 80]]
    docs = [(1, dt.date(2025, 3, 1 + k), points[k::3]) for k in range(3)] + [(1, dt.date(2025, 3, 9), None), (2, dt.date(2025, 3, 1), [[begin, 70]])]
    highest = {}
    for point in points:
        if len(point) == 2 and None not in point and point[1] > 70:
            highest[point[0]] = max(point[1], highest.get(point[0], 0))
    episodes = []
    for moment in sorted(highest):
        if not episodes or moment - episodes[-1][-1] > 900_000:
            episodes.append([])
        episodes[-1].append(moment)
    expected = {(e[0], e[-1], len(e), sum(highest[m] for m in e) / len(e), max(highest[m] for m in e)) for e in episodes}
    found = stress.stress_episodes(stress_docs(spark, docs)).selectExpr("unix_millis(start_at)", "unix_millis(end_at)", "readings", "mean_level", "peak_level")
    assert len(expected) > 20 and {tuple(r) for r in found.collect()} == expected
