"""Population figures for any range of dates, from sketches stored per day.

A day's sketches describe which athletes trained and what a workout day burned.
Sketches of several days merge into that of all of them, so a range is answered
from at most one small row per day, without the activities.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Errors of about 1% in distinct athletes and 0.3% in ranks.
DISTINCT_LOG_SIZE = 14
QUANTILE_SIZE = 1000
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def day_figures(activities: DataFrame) -> DataFrame:
    """One row per date: sketches of its athletes and workout-day calories, and the number of workout days.

    A workout day is an athlete's day with calories above 0.
    """
    days = activities.groupBy("date", "athlete_id").agg(F.sum("calories").alias("calories"))
    burned = F.expr("CASE WHEN calories > 0 THEN calories END")
    return days.groupBy("date").agg(
        F.hll_sketch_agg("athlete_id", DISTINCT_LOG_SIZE).alias("athletes"),
        F.count(burned).alias("workout_days"),
        F.kll_sketch_agg_double(burned, QUANTILE_SIZE).alias("calories"),
    )


def calendar_ranges(years: Iterable[int]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every month, quarter and year."""
    starts = [(year, month, length) for year in years for length in (1, 3, 12) for month in range(1, 13, length)]
    following = [dt.date(year + (month + length > 12), (month + length - 1) % 12 + 1, 1) for year, month, length in starts]
    return [(dt.date(year, month, 1), end - dt.timedelta(days=1)) for (year, month, _), end in zip(starts, following, strict=True)]


def range_figures(spark: SparkSession, figures: DataFrame, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated athletes, exact workout days and estimated calorie quartiles of each range of dates.

    ``figures`` is what :func:`day_figures` gave, usually read from where it is
    stored. Both ends belong to a range; a range given twice has one row, and one
    without activities has zeros and no quartiles.
    """
    asked = spark.createDataFrame(sorted(set(ranges)), "first_date date, last_date date")
    days = asked.selectExpr("*", "explode(if(first_date <= last_date, sequence(first_date, last_date), array())) AS date")
    merged = days.join(figures, "date").groupBy("first_date", "last_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("athletes")).alias("athletes_est"),
        F.sum("workout_days").alias("workout_days"),
        F.expr("kll_merge_agg_double(if(workout_days > 0, calories, null)) AS calories"),
    )
    quartiles = [f"CASE WHEN workout_days > 0 THEN kll_sketch_get_quantile_double(calories, {share}D) END AS {name}" for name, share in QUARTILES.items()]
    return asked.join(merged, ["first_date", "last_date"], "left").selectExpr(
        "first_date", "last_date", "coalesce(athletes_est, 0L) AS athletes_est", "coalesce(workout_days, 0L) AS workout_days", *quartiles
    )
