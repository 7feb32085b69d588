"""Year-over-year comparison jobs for every athlete with both years.

``y1`` and ``y2`` default to 2024 and 2025; comparing a year with itself is
rejected. ``write_comparison`` stores the results under a ``years=<y1>_<y2>``
folder, replacing only that pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import compare as ops
from stridelake.operators.presentation import ordered
from stridelake.plans.common import activities
from stridelake.session import Scratch

Y1, Y2 = ops.DEFAULT_YEARS


def athletes_with_both_years(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """The comparison population and each year's activity count."""
    return ops.athletes_with_both_years(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2)


def year_comparison(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """Eight core metrics side by side with change labels."""
    return ops.year_comparison(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2)


def sport_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete, year and sport: hours, count, mean hours, km, elevation, calories."""
    return ops.sport_year_metrics(activities(spark, data_dir)).drop("seconds")


def top_sports(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """The five sports with most combined hours per athlete."""
    return ops.top_sports(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2)


def top_sport_comparison(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """Per-sport metric comparison of each athlete's top five sports."""
    return ops.top_sport_comparison(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2)


def sport_mix_shift(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """Two-year sport mix, Other replaced by the minor sports' sum."""
    return ops.sport_mix_shift(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2, other="replace")


def sport_mix_shift_merge(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """Two-year sport mix, minor sports merged into Other's own hours."""
    return ops.sport_mix_shift(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2, other="merge")


def workout_day_calories(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """Calories of each workout day of the two years."""
    return ops.workout_day_calories(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2)


def calorie_box_stats(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """Box-plot statistics of workout-day calories per athlete and year."""
    return ops.calorie_box_stats(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2)


def monthly_hours_two_years(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """Hours per month of the two years side by side."""
    return ops.monthly_hours_two_years(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2)


def cumulative_hours(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2, last_day: int = 365) -> DataFrame:
    """Running hours by day of year for both years."""
    return ops.cumulative_hours(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2, last_day)


def ride_points(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """Distance and elevation of every ride of the two years."""
    return ops.ride_points(activities(spark, data_dir, years=ops.check_years(y1, y2)), y1, y2)


def comparison_tables(acts: DataFrame, y1: int, y2: int) -> dict[str, DataFrame]:
    return {
        "core": ops.year_comparison(acts, y1, y2),
        "by_sport": ops.top_sport_comparison(acts, y1, y2),
        "monthly_hours": ops.monthly_hours_two_years(acts, y1, y2),
        "cumulative_hours": ops.cumulative_hours(acts, y1, y2),
        "sport_mix": ops.sport_mix_shift(acts, y1, y2),
        "calorie_box_stats": ops.calorie_box_stats(acts, y1, y2),
        "ride_points": ops.ride_points(acts, y1, y2),
    }


def write_comparison(spark: SparkSession, data_dir: str, out_dir: str, y1: int = Y1, y2: int = Y2) -> dict[str, str]:
    """Store every comparison table partitioned by the year pair.

    The de-duplicated activities of the two years are written once and every
    table is built from that copy.
    """
    y1, y2 = ops.check_years(y1, y2)
    scratch = Scratch(spark, "comparison")
    acts = scratch.save(activities(spark, data_dir, years=(y1, y2)), "activities")
    paths = {}
    for name, df in comparison_tables(acts, y1, y2).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        ordered(df).write.mode("overwrite").parquet(f"{path}/years={y1}_{y2}")
        paths[name] = path
    scratch.drop()
    return paths
