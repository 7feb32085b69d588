"""Hand-worked expectations for one athlete comparing 2023 with 2024."""

import datetime as dt

import pytest

from stridelake.operators import compare, review
from stridelake.operators.activities import canonical_activities
from tests.builders import HAND_WORKED, activity_rows


@pytest.fixture(scope="module")
def acts(spark):
    return canonical_activities(activity_rows(spark, HAND_WORKED)).cache()


def rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_year_comparison(acts):
    got = {r["metric"]: r for r in rows(compare.year_comparison(acts, 2023, 2024), "metric")}
    expected = {
        "Hours": (5.0, 6.0, "+20.0%"),
        "Activities": (3, 4, "+33.3%"),
        "Distance km": (60.0, 54.999, "-8.3%"),
        "Elevation m": (400, 920, "+130.0%"),
        "Calories": (1600, 3100, "+93.8%"),
        "Rest days": (362, 362, "0.0%"),
        "Longest active streak": (2, 3, "+50.0%"),
        "Longest rest streak": (291, 304, "+4.5%"),
    }
    assert set(got) == set(expected)
    for m, (v1, v2, label) in expected.items():
        assert got[m]["value1"] == pytest.approx(v1)
        assert got[m]["value2"] == pytest.approx(v2)
        assert got[m]["label"] == label


def test_rejects_same_year(acts):
    with pytest.raises(ValueError):
        compare.year_comparison(acts, 2024, 2024)


def test_sport_distribution_merges_small_sports(acts):
    got = {r["sport"]: r["percent"] for r in rows(review.sport_distribution(acts).where("year = 2024"), "sport")}
    assert got == pytest.approx({"Cycling": 50.0, "Basketball": 25.0, "Other": 25.0})


def test_sport_mix_shift_replace_and_merge(acts):
    rep = {(r["year"], r["sport"]): r["percent"] for r in rows(compare.sport_mix_shift(acts, 2023, 2024), "year")}
    assert rep == pytest.approx({
        (2023, "Cycling"): 66.6667, (2023, "Running"): 33.3333, (2023, "Basketball"): 0.0, (2023, "Other"): 0.0,
        (2024, "Cycling"): 63.1579, (2024, "Basketball"): 31.5789, (2024, "Other"): 5.2632, (2024, "Running"): 0.0,
    }, abs=1e-3)
    mer = {(r["year"], r["sport"]): r["percent"] for r in rows(compare.sport_mix_shift(acts, 2023, 2024, other="merge"), "year")}
    assert mer == pytest.approx({
        (2023, "Cycling"): 40.0, (2023, "Running"): 20.0, (2023, "Other"): 40.0, (2023, "Basketball"): 0.0,
        (2024, "Cycling"): 50.0, (2024, "Basketball"): 25.0, (2024, "Other"): 25.0, (2024, "Running"): 0.0,
    })


def test_calorie_box_quartiles(acts):
    got = {r["year"]: (r["q1"], r["median"], r["q3"], r["n"]) for r in rows(compare.calorie_box_stats(acts, 2023, 2024), "year")}
    assert got[2023] == pytest.approx((700.0, 800.0, 900.0, 2))
    assert got[2024] == pytest.approx((250.0, 750.0, 1275.0, 4))


def test_hour_split_pieces(acts):
    got = rows(review.split_by_hour(acts), "activity_id", "piece_start")
    by = {}
    for r in got:
        by.setdefault(r["activity_id"], []).append((r["year"], r["weekday"], r["hour"], round(r["hours"], 6)))
    assert by[1] == [(2023, 0, 10, 0.5), (2023, 0, 11, 1.0), (2023, 0, 12, 0.5)]
    assert by[2] == [(2023, 1, 23, 0.5), (2023, 2, 0, 0.5)]
    assert by[7] == [(2024, 1, 23, 1.0), (2024, 2, 0, 0.25)]
    assert got[0]["piece_start"] == dt.datetime(2023, 1, 2, 10, 30)


def test_heatmap_nulls_whole_absent_weekdays(acts):
    h = rows(review.weekday_hour_heatmap(acts).where("year = 2023"), "weekday", "hour")
    assert len(h) == 168
    assert all(r["hours"] is None for r in h if r["weekday"] >= 3)
    assert all(r["hours"] is not None for r in h if r["weekday"] < 3)
    assert sum(r["hours"] for r in h if r["hours"] is not None) == pytest.approx(5.0)
    wide = rows(review.weekday_hour_heatmap_wide(acts).where("year = 2023"), "weekday")
    assert wide[0]["h11"] == 1.0 and wide[0]["h00"] == 0.0 and wide[3]["h00"] is None


def test_monthly_hours_two_years(acts):
    got = {r["month"]: (r["hours1"], r["hours2"]) for r in rows(compare.monthly_hours_two_years(acts, 2023, 2024), "month")}
    assert got[2] == pytest.approx((0.0, 1.75))
    assert got[4] == (None, None)
    assert len(got) == 12


def test_calorie_trend(acts):
    got = {r["date"]: r["trend_14d"] for r in rows(review.calorie_trend(acts).where("year = 2023"), "date")}
    assert len(got) == 365
    assert got[dt.date(2023, 1, 1)] == pytest.approx(2450.0)
    assert got[dt.date(2023, 1, 2)] == pytest.approx(2950.0)
    assert got[dt.date(2023, 1, 3)] == pytest.approx(2983.333333)
    assert got[dt.date(2023, 1, 16)] == pytest.approx(2492.857143)
    assert got[dt.date(2023, 1, 17)] == pytest.approx(2450.0)


def test_cumulative_hours_day_366(acts):
    last = rows(compare.cumulative_hours(acts, 2023, 2024).where("year = 2024"), "day_of_year")[-1]
    assert (last["day_of_year"], last["cum_hours"]) == (365, pytest.approx(4.75))
    last = rows(compare.cumulative_hours(acts, 2023, 2024, last_day=366).where("year = 2024"), "day_of_year")[-1]
    assert (last["day_of_year"], last["cum_hours"]) == (366, pytest.approx(6.0))


def test_highlights_and_ties(acts):
    h = {(r["year"], r["measure"]): r for r in rows(review.season_highlights(acts), "year")}
    assert h[(2023, "duration")]["activity_id"] == 1
    assert h[(2024, "calories")]["activity_id"] == 6
    ride = rows(review.fastest_long_ride(acts), "year")
    assert [(r["year"], r["activity_id"], round(r["speed_kmh"], 6)) for r in ride] == [(2023, 1, 25.2)]


def test_top_sports_and_per_sport_comparison(acts):
    top = [(r["sport"], r["hours"]) for r in rows(compare.top_sports(acts, 2023, 2024), "rank")]
    assert top == [("Cycling", 5.0), ("Other", 3.25), ("Basketball", 1.5), ("Running", 1.0), ("Commuting (Bike)", 0.25)]
    b = {r["metric"]: r for r in rows(compare.top_sport_comparison(acts, 2023, 2024).where("sport = 'Basketball'"), "metric")}
    assert b["Hours"]["value1"] == 0.0 and b["Hours"]["value2"] == 1.5 and b["Hours"]["label"] == "+∞%"
    assert "Distance km" not in b and "Elevation m" not in b


def test_active_plus_rest_is_year_length(acts):
    for r in review.day_stats(review.active_days(acts)).collect():
        assert r["active_days"] + r["rest_days"] == r["days_in_year"]
