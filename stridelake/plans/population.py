"""Population jobs: one answer over all athletes at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import date_ranges, fitting, population as ops, quality
from stridelake.operators.review import active_days, annual_totals
from stridelake.plans.common import activities
from stridelake.session import Scratch, run_dir
from stridelake.sources.tables import read_activity_records, read_cached_years


def population_hours_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the hundred athletes with most training hours."""
    return ops.hours_leaderboard(activities(spark, data_dir))


def streak_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the hundred athletes with the longest active streak."""
    return ops.streak_leaderboard(active_days(activities(spark, data_dir, dedupe=False)))


def sport_popularity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes, activities, hours and hour share per sport and year."""
    return ops.sport_popularity(activities(spark, data_dir))


def population_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-by-hour hours over all athletes per year."""
    return ops.population_heatmap(activities(spark, data_dir))


def weekly_training_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training volume per athlete and calendar week."""
    return ops.weekly_training_hours(activities(spark, data_dir))


def approx_annual_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of annual hours across athletes per year."""
    return ops.approx_annual_hours_quantiles(activities(spark, data_dir))


def approx_daily_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active athletes per date (repeats cannot add one)."""
    return ops.approx_daily_active_athletes(activities(spark, data_dir, dedupe=False))


def approx_calorie_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate workout-day calorie quartiles per athlete-year."""
    return ops.approx_calorie_box_stats(activities(spark, data_dir))


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of raw activity rows per athlete and year."""
    return quality.activity_quality_report(read_activity_records(spark, data_dir))


def late_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities fetched after their year was stored."""
    return quality.late_activities(activities(spark, data_dir), read_cached_years(spark, data_dir))


def calorie_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calories-per-hour rate fitted per sport."""
    return fitting.calorie_rate_fit(activities(spark, data_dir))


def athlete_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing of every athlete among all athletes of a year."""
    return ops.athlete_percentiles(annual_totals(activities(spark, data_dir)), Scratch(spark, "athlete_percentiles"))


def training_volume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume by year, month and type key with all subtotals."""
    return ops.training_volume_totals(activities(spark, data_dir))


def date_range_figures(spark: SparkSession, data_dir: str, ranges=None) -> DataFrame:
    """Athletes and workout-day calories of date ranges, from figures stored per day.

    Without ``ranges``, every month, quarter and year of 2021 to 2025 is answered.
    """
    path = run_dir(spark, "day_figures")
    date_ranges.day_figures(activities(spark, data_dir)).write.parquet(path)
    return date_ranges.range_figures(spark, spark.read.parquet(path), ranges or date_ranges.calendar_ranges(range(2021, 2026)))
