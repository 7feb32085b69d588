"""Edge cases on hand-built activities (all rows made up for the tests)."""

import pytest

from stridelake.operators import compare, review
from stridelake.operators.activities import canonical_activities
from tests.builders import activity_rows


def acts(spark, rows, athlete_id=1):
    return canonical_activities(activity_rows(spark, rows, athlete_id))


def test_null_and_zero_durations(spark):
    a = acts(spark, [
        (1, "running", "2024-05-01 10:00:00", None, 1000.0, 50.0, None, 3.0),
        (2, "running", "2024-05-02 10:00:00", 0.0, 1000.0, 60.0, None, 3.0),
        (3, "running", "2024-05-03 10:00:00", 1800.0, 1000.0, 70.0, None, 3.0),
    ])
    t = review.annual_totals(a).first()
    assert (t["hours"], t["activities"]) == (0.5, 3)
    assert review.split_by_hour(a).count() == 1
    h = {r["measure"]: r["activity_id"] for r in review.season_highlights(a).collect()}
    assert h["duration"] == 3
    days = review.day_stats(review.active_days(a)).first()
    assert days["active_days"] == 3 and days["active_streak"] == 3


def test_all_durations_null_gives_no_duration_highlight(spark):
    a = acts(spark, [(1, "basketball", "2024-05-01 10:00:00", None, None, 300.0, None, None)])
    measures = {r["measure"] for r in review.season_highlights(a).collect()}
    assert measures == {"calories"}


def test_share_of_exactly_five_percent_is_kept(spark):
    a = acts(spark, [
        (1, "road_biking", "2024-05-01 10:00:00", 68400.0, 1000.0, 1.0, None, 3.0),
        (2, "running", "2024-05-02 10:00:00", 3600.0, 1000.0, 1.0, None, 3.0),
        (3, "yoga", "2024-05-03 10:00:00", 0.0, None, 1.0, None, None),
    ])
    got = {r["sport"]: r["percent"] for r in review.sport_distribution(a).collect()}
    assert got == pytest.approx({"Cycling": 95.0, "Running": 5.0, "Other": 0.0})


def test_athlete_with_one_year_is_not_compared(spark):
    both = activity_rows(spark, [
        (1, "running", "2024-05-01 10:00:00", 3600.0, 1000.0, 1.0, None, 3.0),
        (2, "running", "2025-05-01 10:00:00", 3600.0, 1000.0, 1.0, None, 3.0),
    ], athlete_id=1)
    one = activity_rows(spark, [(3, "running", "2025-05-01 10:00:00", 3600.0, 1000.0, 1.0, None, 3.0)], athlete_id=2)
    a = canonical_activities(both.unionByName(one))
    for df in (
        compare.year_comparison(a, 2024, 2025), compare.top_sports(a, 2024, 2025),
        compare.sport_mix_shift(a, 2024, 2025), compare.monthly_hours_two_years(a, 2024, 2025),
        compare.cumulative_hours(a, 2024, 2025), compare.ride_points(a, 2024, 2025),
        compare.workout_day_calories(a, 2024, 2025), compare.athletes_with_both_years(a, 2024, 2025),
    ):
        assert {r["athlete_id"] for r in df.select("athlete_id").distinct().collect()} <= {1}


def test_two_activities_on_one_day(spark):
    a = acts(spark, [
        (1, "running", "2024-05-01 07:00:00", 3600.0, 1000.0, 300.0, None, 3.0),
        (2, "basketball", "2024-05-01 19:00:00", 3600.0, None, 500.0, None, None),
    ])
    d = review.daily_calories(a).collect()
    assert [(r["date"].isoformat(), r["calories"]) for r in d] == [("2024-05-01", 800.0)]
    assert review.day_stats(review.active_days(a)).first()["rest_days"] == 365


def test_box_plot_outlier(spark):
    rows = [(i, "running", f"2024-05-0{i} 10:00:00", 600.0, 1.0, 100.0, None, 3.0) for i in range(1, 5)]
    rows.append((5, "running", "2024-05-05 10:00:00", 600.0, 1.0, 1000.0, None, 3.0))
    rows.append((6, "running", "2025-05-01 10:00:00", 600.0, 1.0, 100.0, None, 3.0))
    b = compare.calorie_box_stats(acts(spark, rows), 2024, 2025).where("year = 2024").first()
    assert (b["q1"], b["median"], b["q3"]) == (100.0, 100.0, 100.0)
    assert (b["whisker_low"], b["whisker_high"], b["outliers"], b["n"]) == (100.0, 100.0, 1, 5)


def test_clock_change_is_ignored(spark):
    # 2024-03-31 is the spring clock change in Central Europe; wall-clock
    # arithmetic keeps the span at two hours.
    a = acts(spark, [(1, "running", "2024-03-31 01:30:00", 7200.0, 1.0, 1.0, None, 3.0)])
    got = [(r["hour"], r["hours"]) for r in review.split_by_hour(a).orderBy("piece_start").collect()]
    assert got == [(1, 0.5), (2, 1.0), (3, 0.5)]


def test_repeated_rows_count_once(spark):
    row = (1, "running", "2024-05-01 10:00:00", 3600.0, 1000.0, 100.0, 10.0, 3.0)
    a = acts(spark, [row, row, row])
    t = review.annual_totals(a).first()
    assert (t["activities"], t["hours"], t["calories"]) == (1, 1.0, 100.0)


def test_forgotten_stop_spans_days_and_the_year_end(spark):
    # A three-day activity started late on 30 December: every clock hour gets
    # a piece, the year stays the start's year, and the pieces sum exactly.
    a = acts(spark, [(1, "walking", "2024-12-30 22:15:00", 3 * 86400.0, 1.0, 1.0, None, 1.0)])
    pieces = review.split_by_hour(a).collect()
    assert len(pieces) == 73
    assert {p["year"] for p in pieces} == {2024}
    assert sum(p["hours"] for p in pieces) == pytest.approx(72.0)
    heat = review.weekday_hour_heatmap(a).where("hours IS NOT NULL").collect()
    assert sum(r["hours"] for r in heat) == pytest.approx(72.0)
