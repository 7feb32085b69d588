"""Session sync on hand-built calendar, weight and stress rows (all made up)."""

import datetime as dt
import os

import pytest

from stridelake.operators import sync as ops
from stridelake.plans.sync import SyncStore, ledger_state, sync_batch
from stridelake.sources import schemas
from stridelake.streaming.session_sync import emitted, start_sync_stream
from tests.builders import (
    EXPECTED_SESSIONS as EXPECTED,
    F1,
    SYNC_RANGE,
    UTC,
    calendar_page,
    ledger,
    ms,
    stress_docs,
    sync_inputs,
)

LO, HI = SYNC_RANGE


def _run(spark, same_day_only=True):
    pages, weights, docs, led = sync_inputs(spark)
    s = ops.sync_sessions(ops.calendar_events(pages), weights, docs, led, LO, HI, same_day_only=same_day_only)
    return {r["event_id"]: r for r in s.collect()}


def test_hand_worked_sessions(spark):
    got = _run(spark)
    assert set(got) == {"a", "b", "c", "d", "e", "m"}
    for i, (kg, base, mult, final) in EXPECTED.items():
        r = got[i]
        assert (r["weight_kg"], r["multiplier"], r["final_calories"]) == (pytest.approx(kg), mult, final)
        assert r["base_calories"] == pytest.approx(base)
    assert got["b"]["kind"] == "SPIEL" and got["a"]["kind"] == "TRAINING"
    assert got["a"]["start_local"] == dt.datetime(2025, 3, 3, 19, 0)
    assert got["a"]["payload"]["summaryDTO"]["startTimeLocal"] == "2025-03-03T19:00:00.000"


def test_midnight_window(spark):
    assert _run(spark)["m"]["final_calories"] == 800
    assert _run(spark, same_day_only=False)["m"]["final_calories"] == 960


def test_window_edges(spark):
    end = "2025-04-01T19:00:00Z"
    t = ms(end)
    points = [[t, 50], [t + 7_200_000, 50], [t - 1, 90], [t + 7_200_001, 90], [t + 60_000, 0],
              [t + 60_000, -1], [t + 60_000, None], [t + 60_000]]
    pages = calendar_page(spark, [(1, 7, F1, [("w", "Training", "2025-04-01T18:00:00Z", end)])])
    docs = stress_docs(spark, [(7, dt.date(2025, 4, 1), points)])
    s = ops.session_times(ops.unsynced_sessions(ops.calendar_events(pages), ledger(spark, []), LO, HI))
    r = ops.post_session_stress(s, docs).collect()[0]
    assert (r["sample_count"], r["mean_stress"]) == (2, 50.0)


def test_earliest_qualifying_version(spark):
    later = F1 + dt.timedelta(days=3)
    pages = calendar_page(spark, [
        (2, 7, later, [("v", "Basketball neu", "2025-05-01T18:00:00Z", "2025-05-01T19:00:00Z")]),
        (1, 7, F1, [("v", "Zahnarzt", "2025-05-01T18:00:00Z", "2025-05-01T19:00:00Z"),
                    ("u", "Basketball alt", "2025-05-02T18:00:00Z", "2025-05-02T19:00:00Z")]),
        (3, 7, later, [("u", "Basketball neu", "2025-05-02T18:00:00Z", "2025-05-02T19:30:00Z")]),
    ])
    got = {r["event_id"]: r["summary"] for r in ops.unsynced_sessions(ops.calendar_events(pages), ledger(spark, []), LO, HI).collect()}
    assert got == {"v": "Basketball neu", "u": "Basketball alt"}


def test_range_needs_now_without_dates():
    with pytest.raises(ValueError):
        ops.sync_range(None, "2025-01-01", None)


def test_seven_day_default_range():
    now = dt.datetime(2025, 3, 10, 12, tzinfo=UTC)
    assert ops.sync_range(now, "2025-01-01", None) == (now - dt.timedelta(days=7), now)
    lo, hi = ops.sync_range(now, "2025-01-01", "2025-01-31")
    assert (lo.isoformat(), hi.isoformat()) == ("2025-01-01T00:00:00+00:00", "2025-01-31T23:59:59+00:00")


def test_store_replay_and_dry_run(spark, scratch):
    pages, weights, docs, led = sync_inputs(spark)
    events = ops.calendar_events(pages)
    store = SyncStore(spark, os.path.join(scratch, "store"))
    dry = sync_batch(store, events, weights, docs, led, 0, LO, HI, dry_run=True)
    assert dry.count() == 6 and store.outbox_rows() is None and store.ledger_rows() is None
    first = sorted(r["event_id"] for r in sync_batch(store, events, weights, docs, led, 0, LO, HI).collect())
    replay = sorted(r["event_id"] for r in sync_batch(store, events, weights, docs, led, 0, LO, HI).collect())
    assert first == replay == ["a", "b", "c", "d", "e", "m"]
    assert sync_batch(store, events, weights, docs, led, 1, LO, HI).count() == 0
    assert store.outbox_rows().count() == 6
    state = {(r["event_id"], r["newly"]) for r in ledger_state(store, led).collect()}
    assert state == {("x4", False)} | {(i, True) for i in first}


def test_stream_emits_each_session_once_across_restarts(spark, scratch):
    pages, weights, docs, led = sync_inputs(spark)
    rows = pages.collect()[0]
    items = rows["items"]
    land = os.path.join(scratch, "landing")
    store = os.path.join(scratch, "store")

    def drop(page_id, its):
        spark.createDataFrame([(page_id, 7, F1 + dt.timedelta(days=page_id), "", "", None, None, its)],
                              schemas.CALENDAR_PAGES).coalesce(1).write.mode("append").parquet(land)

    drop(1, items[:3])
    start_sync_stream(spark.readStream.schema(schemas.CALENDAR_PAGES).parquet(land), weights, docs, led, store, LO, HI).awaitTermination()
    drop(2, items[2:])  # overlaps the first listing
    drop(3, items)
    start_sync_stream(spark.readStream.schema(schemas.CALENDAR_PAGES).parquet(land), weights, docs, led, store, LO, HI).awaitTermination()
    out = sorted(r["event_id"] for r in emitted(spark, store).collect())
    assert out == ["a", "b", "c", "d", "e", "m"]


def test_batch_retried_after_crash_between_outbox_and_ledger(spark, scratch):
    pages, weights, docs, led = sync_inputs(spark)
    events = ops.calendar_events(pages)
    store = SyncStore(spark, os.path.join(scratch, "store"))
    # The first attempt wrote its outbox partition and stopped before the ledger.
    partial = ops.sync_sessions(events, weights, docs, led, LO, HI).select(*ops.SESSION_COLUMNS, "payload")
    partial.write.parquet(f"{store.outbox}/batch_id=0")
    assert store.ledger_rows() is None
    retried = sorted(r["event_id"] for r in sync_batch(store, events, weights, docs, led, 0, LO, HI).collect())
    assert retried == ["a", "b", "c", "d", "e", "m"]
    assert store.outbox_rows().count() == 6
    assert sorted(r["event_id"] for r in store.ledger_rows().collect()) == retried
    assert sync_batch(store, events, weights, docs, led, 1, LO, HI).count() == 0


def test_window_events_default_week(spark):
    now = dt.datetime(2025, 5, 10, 12, tzinfo=UTC)
    pages = calendar_page(spark, [
        (1, 7, now - dt.timedelta(days=2), [("w", "Training", "2025-05-08T18:00:00Z", "2025-05-08T19:00:00Z"),
                                          ("old", "Training", "2025-04-20T18:00:00Z", "2025-04-20T19:00:00Z")]),
        (2, 7, now - dt.timedelta(days=1), [("w", "Training neu", "2025-05-08T18:00:00Z", "2025-05-08T19:30:00Z")]),
        (3, 7, now + dt.timedelta(days=1), [("w", "Training später", "2025-05-08T18:00:00Z", "2025-05-08T20:00:00Z")]),
    ])
    lo, hi = ops.sync_range(now)
    got = {r["event_id"]: r["summary"] for r in ops.window_events(ops.calendar_events(pages), lo, hi, now).collect()}
    assert got == {"w": "Training neu"}
