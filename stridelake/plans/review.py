"""Year-in-review jobs: one result per athlete and year.

``write_review`` runs the whole review and stores every table beside the
summary, partitioned by year, replacing only the years it computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import history, training_load
from stridelake.operators import review as ops
from stridelake.operators import training_phases as phases
from stridelake.operators.presentation import ordered
from stridelake.plans.common import activities
from stridelake.session import Scratch
from stridelake.sources.tables import read_activity_records, write_years


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training volume per athlete and year."""
    return ops.annual_totals(activities(spark, data_dir))


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and rest days per athlete-year (repeated rows cannot change them)."""
    days = ops.active_days(activities(spark, data_dir, dedupe=False))
    return ops.day_stats(days).select("athlete_id", "year", "days_in_year", "active_days", "rest_days")


def longest_active_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive active days per athlete-year and its first day."""
    days = ops.active_days(activities(spark, data_dir, dedupe=False))
    return ops.day_stats(days).select(
        "athlete_id", "year", F.col("active_streak").alias("streak_days"), "streak_start"
    )


def longest_rest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of inactive days per athlete-year, edges of the year included."""
    days = ops.active_days(activities(spark, data_dir, dedupe=False))
    return ops.day_stats(days).select("athlete_id", "year", "rest_streak")


def streak_history(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Every active run of at least ``min_days`` days per athlete-year."""
    return ops.streak_history(ops.active_days(activities(spark, data_dir, dedupe=False)), min_days)


def record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity that set a personal record in its sport."""
    return history.record_progression(activities(spark, data_dir))


def double_logged_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training time per athlete-year that overlapping recordings count twice."""
    return history.double_logged_time(read_activity_records(spark, data_dir))


def season_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record activities per athlete-year: longest, farthest, most calories."""
    return ops.season_highlights(activities(spark, data_dir))


def fastest_long_ride(spark: SparkSession, data_dir: str, min_km: float = 50.0) -> DataFrame:
    """Fastest ride of at least ``min_km`` per athlete-year."""
    return ops.fastest_long_ride(activities(spark, data_dir), min_km)


def annual_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-in-review summary per athlete-year."""
    return ops.year_review(activities(spark, data_dir))


def sport_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per sport and their share of the athlete-year's hours."""
    return ops.sport_share(activities(spark, data_dir))


def sport_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sport distribution with sports under 5% merged into Other."""
    return ops.sport_distribution(activities(spark, data_dir))


def daily_active_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active calories per athlete and start date."""
    return ops.daily_calories(activities(spark, data_dir)).select("athlete_id", "year", "date", "calories")


def calorie_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy with resting calories and a trailing 14-day mean."""
    return ops.calorie_trend(activities(spark, data_dir))


def hourly_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each activity cut into weekday-hour pieces."""
    return ops.split_by_hour(activities(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours on the weekday-by-hour grid, long form."""
    return ops.weekday_hour_heatmap(activities(spark, data_dir))


def sport_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per sport on the weekday-by-hour grid (cells with training only)."""
    return ops.sport_heatmap(activities(spark, data_dir))


def weekday_hour_heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours on the weekday-by-hour grid, one row per weekday."""
    return ops.weekday_hour_heatmap_wide(activities(spark, data_dir))


def monthly_sport_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per month and sport, sports present that year."""
    return ops.monthly_sport_hours(activities(spark, data_dir))


def review_tables(acts: DataFrame) -> dict[str, DataFrame]:
    """Every table of the year review, computed from one activity table."""
    return {
        "summary": ops.year_review(acts),
        "highlights": ops.season_highlights(acts),
        "sport_distribution": ops.sport_distribution(acts),
        "calorie_trend": ops.calorie_trend(acts),
        "heatmap": ops.weekday_hour_heatmap(acts),
        "monthly_sport_hours": ops.monthly_sport_hours(acts),
    }


def fitness_and_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term fitness and short-term fatigue of every athlete, day by day."""
    return training_load.fitness_and_fatigue(activities(spark, data_dir))


def training_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of every athlete's history in which the monthly hours kept one level."""
    return phases.training_phases(activities(spark, data_dir))


def write_review(spark: SparkSession, data_dir: str, out_dir: str, years=None) -> dict[str, str]:
    """Compute the review for ``years`` (all when None) and store it.

    Each table goes to ``out_dir/<table>`` partitioned by year. The requested
    years are replaced, also where one has no rows any more; earlier output for
    other years survives. The de-duplicated activities are
    written once and every table is built from that copy. Returns the
    written paths.
    """
    scratch = Scratch(spark, "review")
    acts = scratch.save(activities(spark, data_dir, years=years), "activities")
    paths = {}
    for name, df in review_tables(acts).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_years(ordered(df, ("year",)), path, years or ())
        paths[name] = path
    scratch.drop()
    return paths
