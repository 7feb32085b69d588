"""Fitness, live streaks, date ranges and volume subtotals on made-up activities."""

import datetime as dt
import math
import random

from stridelake.operators import date_ranges, streaks
from stridelake.operators.activities import canonical_activities
from stridelake.operators.population import training_volume_totals
from stridelake.operators.training_load import fitness_and_fatigue
from stridelake.sources.tables import stream_table
from stridelake.streaming import live_streaks
from tests.builders import activity_rows


def on_days(spark, days, athlete_id=1, first_id=0):
    rows = [(first_id + i, "running", f"{day} 07:00:00", 600.0, 1000.0, 100.0, None, None) for i, day in enumerate(days)]
    return activity_rows(spark, rows, athlete_id)


def test_fitness_equals_a_daily_loop_over_decades(spark):
    rng = random.Random(4)
    begin = dt.date(1990, 1, 1)
    loads = {begin + dt.timedelta(days=d): float(rng.randrange(2000)) for d in rng.sample(range(9000), 1500)}
    loads |= {dt.date(2024, 2, 28): 500.0, dt.date(2024, 3, 1): 0.0}
    rows = [(i, None, f"{day} 23:00:00", None, None, load, None, None) for i, (day, load) in enumerate(loads.items())]
    rows += [(9000, None, f"{min(loads)} 01:00:00", None, None, 70.0, None, None), (9001, None, f"{min(loads)} 02:00:00", None, None, None, None, None)]
    loads[min(loads)] += 70
    found = {r.date: r for r in fitness_and_fatigue(canonical_activities(activity_rows(spark, rows))).collect()}
    fitness = fatigue = 0.0
    day = min(loads)
    while day <= max(loads):
        load = loads.get(day, 0.0)
        fitness += (load - fitness) / 42
        fatigue += (load - fatigue) / 7
        row = found.pop(day)
        assert row.load == load
        assert math.isclose(row.fitness, fitness, rel_tol=1e-9, abs_tol=1e-9) and math.isclose(row.fatigue, fatigue, rel_tol=1e-9, abs_tol=1e-9), day
        day += dt.timedelta(days=1)
    assert not found


def test_late_upload_joins_two_streaks(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    batches = [
        ["2024-12-30", "2024-12-31", "2025-01-02"],
        ["2025-03-01", "2025-03-02", "2025-03-02"],
        ["2025-01-01"],
    ]

    def run():
        live_streaks.start_streak_stream(stream_table(spark, source, "activity_records", 1), out).awaitTermination()
        row = next(r for r in live_streaks.current_streaks(spark, out).collect() if r.athlete_id == 1)
        return (row.active_days, row.longest_days, str(row.longest_start), row.latest_days, str(row.latest_start), row.longest_rest_days)

    seen = []
    for number, days in enumerate(batches):
        on_days(spark, days, first_id=10 * number).coalesce(1).write.mode("append").parquet(source)
        seen.append(run())
    on_days(spark, ["1969-12-31", "1970-01-01"], athlete_id=2).coalesce(1).write.mode("append").parquet(source)
    seen.append(run())
    assert seen == [
        (3, 2, "2024-12-30", 1, "2025-01-02", 1),
        (5, 2, "2024-12-30", 2, "2025-03-01", 57),
        (6, 4, "2024-12-30", 2, "2025-03-01", 57),
        (6, 4, "2024-12-30", 2, "2025-03-01", 57),
    ]
    # A batch that runs again writes the same tables.
    before = sorted(live_streaks.current_streaks(spark, out).collect())
    live_streaks.process_batch(on_days(spark, ["1969-12-31", "1970-01-01"], athlete_id=2), 3, out)
    assert sorted(live_streaks.current_streaks(spark, out).collect()) == before and len(before) == 2


def test_streaks_are_kept_beyond_full_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(live_streaks, "FULL_EVERY", 2)
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=d) for d in (0, 5, 1, 4, 2, 3, 9)]
    live_streaks.process_batch(on_days(spark, ["2020-02-28", "2020-02-29"], athlete_id=2), 0, scratch)
    for batch_id, day in enumerate(days, 1):
        live_streaks.process_batch(on_days(spark, [day]), batch_id, scratch)
    rows = {r.athlete_id: (r.active_days, r.longest_days, r.latest_days, r.longest_rest_days) for r in live_streaks.current_streaks(spark, scratch).collect()}
    assert rows == {1: (7, 6, 1, 3), 2: (2, 2, 2, 0)}


def test_bitmaps_merge_in_any_order(spark):
    table = lambda days: streaks.day_bitmaps(spark.createDataFrame([(1, day) for day in days], "athlete_id long, date date"))
    rng = random.Random(1)
    days = [dt.date(1969, 6, 1) + dt.timedelta(days=rng.randrange(400)) for _ in range(300)]
    whole = streaks.streaks(table(days)).collect()
    assert streaks.streaks(streaks.merge_bitmaps(table(days[200:]), table(days[:150]), table(days[100:250]))).collect() == whole
    assert whole[0].active_days == len(set(days))


def test_date_ranges_from_stored_days(spark, scratch):
    rng = random.Random(9)
    begin = dt.date(2023, 12, 1)
    rows, burned = [], {}
    for i in range(6000):
        athlete, day = rng.randrange(400), begin + dt.timedelta(days=rng.randrange(90))
        calories = rng.choice((None, 0.0, float(rng.randrange(50, 900))))
        rows.append((i, athlete, day, calories))
        burned[athlete, day] = burned.get((athlete, day), 0) + (calories or 0)
    activities = spark.createDataFrame(rows, "activity_id long, athlete_id long, date date, calories double").fillna(0.0)
    date_ranges.day_figures(activities).write.parquet(f"{scratch}/days")
    asked = [(begin, begin), (begin, dt.date(2024, 2, 28)), (dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2030, 1, 1), dt.date(2030, 1, 2)), (begin, dt.date(2023, 1, 1))]
    found = date_ranges.range_figures(spark, spark.read.parquet(f"{scratch}/days"), asked * 2).collect()
    assert sorted((r.first_date, r.last_date) for r in found) == sorted(asked)
    for row in found:
        inside = [(a, c) for (a, day), c in burned.items() if row.first_date <= day <= row.last_date]
        athletes, values = len({a for a, _ in inside}), sorted(c for _, c in inside if c > 0)
        assert abs(row.athletes_est - athletes) <= (1 if athletes < 20 else 0.05 * athletes)
        assert row.workout_days == len(values)
        for share, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            if not values:
                assert value is None
                continue
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            slack = 0.01 * len(values) + 1
            assert ranks and ranks[0] <= share * len(values) + slack and ranks[-1] >= share * len(values) - slack


def test_calendar_ranges():
    ranges = date_ranges.calendar_ranges([2023, 2024])
    assert len(ranges) == 34
    assert {(dt.date(2024, 2, 1), dt.date(2024, 2, 29)), (dt.date(2023, 10, 1), dt.date(2023, 12, 31)), (dt.date(2024, 1, 1), dt.date(2024, 12, 31))} <= set(ranges)


def test_volume_subtotals_tell_missing_keys_from_totals(spark):
    rows = [
        (1, "running", "2024-01-05 08:00:00", 3600.0, 10000.0, 500.0, None, None),
        (2, None, "2024-01-06 08:00:00", 1800.0, None, None, None, None),
        (3, "Running", "2025-01-06 08:00:00", None, 5000.0, 100.0, None, None),
    ]
    raw = activity_rows(spark, rows).unionByName(activity_rows(spark, rows[:1])).unionByName(activity_rows(spark, [(4, "running", "2024-02-01 08:00:00", 3600.0, 0.0, 1.0, None, None)], 2))
    found = {tuple(r)[:6]: tuple(r)[6:] for r in training_volume_totals(canonical_activities(raw)).collect()}
    assert found[None, None, None, True, True, True] == (2, 4, 2.5, 15.0, 601.0)
    assert found[None, None, None, True, True, False] == (1, 1, 0.5, 0.0, 0.0)
    assert found[None, 1, "running", True, False, False] == (1, 1, 1.0, 10.0, 500.0)
    assert found[2024, None, "running", False, True, False] == (2, 2, 2.0, 10.0, 501.0)
    # By all three, by year and month, year and key, month and key, each alone, none.
    assert len(found) == 4 + 3 + 3 + 4 + 2 + 2 + 3 + 1
