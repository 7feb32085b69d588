"""Population views over all athletes at once.

Leaderboards use ``row_number() <= k`` per year, which Spark plans as a
partial top-k before the shuffle (``WindowGroupLimit``), so each year's final
ranking sees at most ``k`` rows per map task. Distinct-athlete counts are
pre-aggregated per athlete before they are counted, so a heavy account adds
one row per cell, not one per activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.activities import KEY, hours_sum, km_sum, sum0
from stridelake.operators.review import (
    HOURS_PER_WEEK,
    annual_totals,
    daily_calories,
    day_stats,
    split_by_hour,
)
from stridelake.session import Scratch

LEADERBOARD_SIZE = 100
QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)
QUARTILES = (0.25, 0.5, 0.75)
# Yearly totals that athletes are compared in, and the columns of their percentiles.
STANDINGS = {
    "hours": "hours_percentile",
    "km": "km_percentile",
    "elevation_m": "elevation_percentile",
    "calories": "calories_percentile",
}


def _top_per_year(df: DataFrame, order_col: str, k: int) -> DataFrame:
    w = Window.partitionBy("year").orderBy(F.desc(order_col), F.asc("athlete_id"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def hours_leaderboard(activities: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Per year, the ``k`` athletes with most hours; ties by athlete id."""
    totals = annual_totals(activities)
    return _top_per_year(totals, "hours", k).select("year", "rank", "athlete_id", "hours", "activities")


def streak_leaderboard(days: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Per year, the ``k`` athletes with the longest active streak."""
    stats = day_stats(days).select(*KEY, F.col("active_streak").alias("streak_days"))
    return _top_per_year(stats, "streak_days", k).select("year", "rank", "athlete_id", "streak_days")


def sport_popularity(activities: DataFrame) -> DataFrame:
    """Athletes, activities, hours and share of the year's hours per sport."""
    per_athlete = activities.groupBy("year", "sport", "athlete_id").agg(
        sum0("duration_s").alias("seconds"), F.count(F.lit(1)).alias("activities")
    )
    g = per_athlete.groupBy("year", "sport").agg(
        F.count(F.lit(1)).alias("athletes"),
        F.sum("activities").alias("activities"),
        (F.sum("seconds") / 3600.0).alias("hours"),
    )
    total = F.sum("hours").over(Window.partitionBy("year"))
    return g.select(
        "year", "sport", "athletes", "activities", "hours",
        F.try_divide(F.col("hours"), F.when(total != 0, total)).alias("share"),
    )


def population_heatmap(activities: DataFrame) -> DataFrame:
    """Weekday-by-hour hours over all athletes per year, with contributing athletes.

    Every year with activities gets all 168 cells, 0 where nothing happened.
    """
    pieces = split_by_hour(activities, keep_empty=True)
    per_athlete = pieces.groupBy("year", "weekday", "hour", "athlete_id").agg(F.expr("sum(hours) AS hours"))
    cells = per_athlete.groupBy("year", "weekday", "hour").agg(
        F.expr("sum(hours) AS hours"), F.expr("count(athlete_id) AS athletes")
    )
    entry = "struct(weekday * 24 + hour, struct(hours, athletes))"
    years = cells.groupBy("year").agg(
        F.expr(f"map_from_entries(collect_list({entry}) FILTER (WHERE weekday IS NOT NULL)) AS m")
    )
    grid = years.selectExpr("year", "m", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS cell")
    return grid.selectExpr(
        "year", "CAST(cell div 24 AS INT) AS weekday", "CAST(cell % 24 AS INT) AS hour",
        "coalesce(try_element_at(m, cell).hours, 0.0D) AS hours",
        "coalesce(try_element_at(m, cell).athletes, 0L) AS athletes",
    )


def weekly_training_hours(activities: DataFrame) -> DataFrame:
    """Volume per athlete and Monday-starting week of the start date."""
    week_start = F.date_sub(F.col("date"), F.weekday(F.col("date")))
    return activities.groupBy("athlete_id", week_start.alias("week_start")).agg(
        hours_sum().alias("hours"), F.count(F.lit(1)).alias("activities"), km_sum().alias("km")
    )


def approx_annual_hours_quantiles(
    activities: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of athletes' annual hours per year.

    ``percentile_approx`` keeps a bounded sketch per year, so its memory does
    not grow with the number of athletes; the rank error is at most
    ``n / accuracy``.
    """
    totals = annual_totals(activities)
    g = totals.groupBy("year").agg(
        F.percentile_approx("hours", list(probs), accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return g.select(
        "year", "n", F.posexplode(ps).alias("i", "p"), "q"
    ).select("year", "p", F.col("q")[F.col("i")].alias("hours_q"), "n")


def approx_daily_active_athletes(activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct athletes starting an activity on each date.

    HyperLogLog++ with a 1% relative standard deviation keeps the estimate
    well inside 5% while the sketch per date stays a few kilobytes.
    """
    return activities.groupBy("date").agg(
        F.approx_count_distinct("athlete_id", rsd).alias("athletes_est")
    )


def approx_calorie_box_stats(activities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate workout-day calorie quartiles for every athlete-year at once."""
    days = daily_calories(activities).where(F.col("calories") > 0)
    g = days.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("calories", list(QUARTILES), accuracy).alias("q"),
    )
    return g.select(
        *KEY, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def athlete_percentiles(totals: DataFrame, scratch: Scratch) -> DataFrame:
    """Exact standing of every athlete-year among the year's other athletes.

    ``totals`` comes from :func:`annual_totals`. A percentile is the share of
    the other athletes whose total is strictly lower, from 0 to 100, and null
    for an athlete alone in a year. The distinct totals are range-partitioned,
    so no task ranks a whole year: the athletes below a value are those of the
    lower partitions and those counted before it in its own.
    """
    totals = scratch.save(totals.select(*KEY, *STANDINGS), "totals")
    stacked = ", ".join(f"'{m}', {m}" for m in STANDINGS)
    tall = totals.selectExpr(*KEY, f"stack({len(STANDINGS)}, {stacked}) AS (measure, value)")
    values = tall.groupBy("year", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    values = values.repartitionByRange("year", "measure", "value").withColumn("part", F.spark_partition_id())
    values = scratch.save(values, "values")

    earlier = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    parts = values.groupBy("year", "measure", "part").agg(F.sum("n").alias("n")).selectExpr(
        "year", "measure", "part", f"coalesce(sum(n) OVER (PARTITION BY year, measure ORDER BY part {earlier}), 0) AS lower_parts"
    )
    below = values.join(parts, ["year", "measure", "part"]).selectExpr(
        "year", "measure", "value",
        f"lower_parts + coalesce(sum(n) OVER (PARTITION BY year, measure, part ORDER BY value {earlier}), 0) AS below",
    )
    ranked = tall.join(below, ["year", "measure", "value"]).groupBy(*KEY).agg(
        *[F.expr(f"max(CASE WHEN measure = '{m}' THEN value END) AS {m}") for m in STANDINGS],
        *[F.expr(f"max(CASE WHEN measure = '{m}' THEN below END) AS {m}_below") for m in STANDINGS],
    )
    athletes = totals.groupBy("year").agg(F.count(F.lit(1)).alias("athletes"))
    columns = [c for m, name in STANDINGS.items() for c in (m, f"try_divide(100.0D * {m}_below, athletes - 1) AS {name}")]
    return ranked.join(athletes, "year").selectExpr(*KEY, "athletes", *columns)


def training_volume_totals(activities: DataFrame) -> DataFrame:
    """Volume by year, month and type key, with subtotals for every combination of them.

    A column that a row sums over is null and flagged by ``all_years``,
    ``all_months`` or ``all_types``, which tells it from activities without a type
    key. An athlete counts once per row. Activities are summed per athlete
    first, so the eight levels are made from these few rows.
    """
    levels = ["year", "month", "type_key"]
    sums = {"activities": "count(1)", "seconds": "coalesce(sum(duration_s), 0D)", "metres": "coalesce(sum(distance_m), 0D)", "calories": "coalesce(sum(calories_raw), 0D)"}
    parts = activities.groupBy(*levels, "athlete_id").agg(*(F.expr(f"{total} AS {name}") for name, total in sums.items()))
    flags = [F.expr(f"grouping({column}) = 1 AS {flag}") for column, flag in zip(levels, ("all_years", "all_months", "all_types"), strict=True)]
    return parts.cube(*levels).agg(
        *flags, F.count_distinct("athlete_id").alias("athletes"), F.sum("activities").alias("activities"),
        F.expr("sum(seconds) / 3600D AS hours"), F.expr("sum(metres) / 1000D AS km"), F.sum("calories").alias("calories"),
    )
