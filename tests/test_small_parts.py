"""Small building blocks: year unions, ledger export, year selection."""

import os

from pyspark.sql import functions as F

from stridelake.operators import sync as sync_ops
from stridelake.operators.activities import canonical_activities, select_years, union_years
from stridelake.plans.sync import SyncStore, export_ledger, sync_batch
from tests.builders import activity_rows, ledger
from tests.builders import SYNC_RANGE, sync_inputs

LO, HI = SYNC_RANGE


def test_union_years_keeps_repeats_and_fills_missing_columns(spark):
    a = activity_rows(spark, [(1, "running", "2023-01-01 10:00:00", 60.0, None, None, None, None)])
    b = activity_rows(spark, [(1, "running", "2023-01-01 10:00:00", 60.0, None, None, None, None)]).drop("averageSpeed")
    u = union_years(a, b)
    assert u.count() == 2
    assert u.where(F.col("averageSpeed").isNull()).count() == 2
    assert canonical_activities(u).count() == 1


def test_select_years(spark):
    a = canonical_activities(activity_rows(spark, [
        (1, "running", "2023-12-31 23:59:59", 60.0, None, None, None, None),
        (2, "running", "2024-01-01 00:00:00", 60.0, None, None, None, None),
    ]))
    assert [r["activity_id"] for r in select_years(a, [2024]).collect()] == [2]
    filtered = canonical_activities(activity_rows(spark, [
        (1, "running", "2023-12-31 23:59:59", 60.0, None, None, None, None),
        (2, "running", "2024-01-01 00:00:00", 60.0, None, None, None, None),
    ]), years=[2023])
    assert [r["activity_id"] for r in filtered.collect()] == [1]


def test_export_ledger_compacts_seed_and_batches(spark, scratch):
    pages, weights, docs, seed = sync_inputs(spark)
    store = SyncStore(spark, os.path.join(scratch, "store"))
    events = sync_ops.calendar_events(pages)
    sync_batch(store, events, weights, docs, seed, 0, LO, HI)
    sync_batch(store, events, weights, docs, seed, 0, LO, HI)
    out = os.path.join(scratch, "ledger")
    export_ledger(store, seed.unionByName(ledger(spark, [(7, "x4")])), out)
    rows = spark.read.parquet(out).collect()
    ids = sorted(r["event_id"] for r in rows)
    assert ids == sorted(["x4", "a", "b", "c", "d", "e", "m"])
    assert len(ids) == len(set(ids))


def test_weight_trend_uses_a_calendar_range(spark):
    import datetime as dt

    from tests.builders import weight_docs

    docs = weight_docs(spark, [(7, dt.date(2025, 1, 1), 80000.0), (7, dt.date(2025, 1, 2), 82.0),
                               (7, dt.date(2025, 1, 3), None), (7, dt.date(2025, 1, 10), 90.0)])
    rows = {r["date"].day: r for r in sync_ops.weight_trend(sync_ops.weight_by_day(docs)).collect()}
    assert rows[2]["trend_kg"] == 81.0 and rows[2]["weighed_days"] == 2
    assert rows[3]["weight_kg"] is None and rows[3]["trend_kg"] == 81.0
    assert rows[10]["trend_kg"] == 90.0 and rows[10]["weighed_days"] == 1


def test_session_load_by_week(spark):
    pages, weights, docs, seed = sync_inputs(spark)
    s = sync_ops.sync_sessions(sync_ops.calendar_events(pages), weights, docs, seed, LO, HI)
    weeks = {r["week_start"].isoformat(): (r["sessions"], r["minutes"]) for r in sync_ops.session_load_by_week(s).collect()}
    assert weeks == {"2025-03-03": (5, 90.0 + 120 + 60 + 60 + 120), "2025-03-17": (1, 60.0)}
