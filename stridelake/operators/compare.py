"""Two-year comparison operators.

Every comparison covers only athletes with activities in both years. That
test is made on per-athlete-year aggregates (two rows per athlete), never by
shuffling raw activities by athlete, so a heavy account cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.labels import delta_label_sql, delta_pct_sql
from stridelake.functions.sports import OTHER, RIDE_TYPE_KEYS
from stridelake.operators.activities import KEY, select_years, sum0
from stridelake.operators.review import (
    SHARE_THRESHOLD,
    daily_calories,
    daily_summary,
    day_stats,
    yearly_total_columns,
)

PARTS = 16
DEFAULT_YEARS = (2024, 2025)

CORE_METRICS = [
    ("Hours", "hours"),
    ("Activities", "activities"),
    ("Distance km", "km"),
    ("Elevation m", "elevation_m"),
    ("Calories", "calories"),
    ("Rest days", "rest_days"),
    ("Longest active streak", "active_streak"),
    ("Longest rest streak", "rest_streak"),
]

SPORT_METRICS = [
    ("Hours", "hours"),
    ("Activities", "activities"),
    ("Avg hours", "avg_hours"),
    ("Distance km", "km"),
    ("Elevation m", "elevation_m"),
    ("Calories", "calories"),
]


def check_years(y1: int, y2: int) -> tuple[int, int]:
    """Validate a year pair; comparing a year with itself is rejected."""
    y1, y2 = int(y1), int(y2)
    if y1 == y2:
        raise ValueError("the two compared years must differ")
    return y1, y2


def athletes_with_both_years(activities: DataFrame, y1: int, y2: int) -> DataFrame:
    """Athletes with activities in both years, with each year's activity count."""
    y1, y2 = check_years(y1, y2)
    counts = select_years(activities, [y1, y2]).groupBy("athlete_id").agg(
        F.count(F.when(F.col("year") == y1, 1)).alias("activities1"),
        F.count(F.when(F.col("year") == y2, 1)).alias("activities2"),
    )
    return counts.where((F.col("activities1") > 0) & (F.col("activities2") > 0))


def _in_both_years(per_year: DataFrame) -> DataFrame:
    """Keep the rows of athletes whose aggregated rows cover both years.

    ``per_year`` is already aggregated (a few rows per athlete), so the window
    over each athlete is small whatever the athlete's raw volume.
    """
    marked = per_year.selectExpr("*", "size(collect_set(year) OVER (PARTITION BY athlete_id)) AS _years")
    return marked.where("_years = 2").drop("_years")


def require_both_years(activities: DataFrame, athletes: DataFrame) -> DataFrame:
    """Keep the activities of the comparison population.

    An athlete's activities are dealt over ``PARTS`` parts by their id, and the
    list of athletes is repeated for each, so a very active account is spread
    over several tasks.
    """
    parts = athletes.select("athlete_id", F.expr(f"explode(sequence(0L, {PARTS - 1}L)) AS _part"))
    dealt = activities.withColumn("_part", F.expr(f"pmod(xxhash64(activity_id), {PARTS}L)"))
    return dealt.join(parts, ["athlete_id", "_part"], "left_semi").drop("_part")


def with_delta(pairs: DataFrame) -> DataFrame:
    """Add the percent change and its label to ``value1``/``value2`` rows."""
    return pairs.selectExpr(
        "*",
        f"{delta_pct_sql('value1', 'value2')} AS delta_pct",
        f"{delta_label_sql('value1', 'value2')} AS label",
    )


def _align(long: DataFrame, key: list[str], y1: int, y2: int) -> DataFrame:
    """Put both years' values of each (key, metric) side by side."""
    return long.groupBy(*key, "metric").agg(
        F.expr(f"max(CASE WHEN year = {int(y1)} THEN value END) AS value1"),
        F.expr(f"max(CASE WHEN year = {int(y2)} THEN value END) AS value2"),
    )


def _unpivot(df: DataFrame, key: list[str], metrics: list[tuple[str, str]]) -> DataFrame:
    rows = ", ".join(f"named_struct('metric', '{name}', 'value', CAST({col} AS DOUBLE))" for name, col in metrics)
    return df.selectExpr(*key, f"inline(array({rows}))")


def core_year_stats(activities: DataFrame, years) -> DataFrame:
    """Totals, rest days and both streaks per athlete-year of ``years``.

    Computed in one pass over per-day rows (see :func:`day_stats`). The day
    rows (at most 366 per athlete and year, however many activities) are
    hash-partitioned by athlete alone, which serves the per-athlete-year
    windows and the later per-athlete alignment of the two years with a
    single shuffle.
    """
    daily = daily_summary(select_years(activities, years)).repartition("athlete_id")
    return day_stats(daily, yearly_total_columns())


def year_comparison(activities: DataFrame, y1: int, y2: int) -> DataFrame:
    """Eight core metrics per athlete with both years' values and the change."""
    y1, y2 = check_years(y1, y2)
    stats = core_year_stats(activities, [y1, y2])
    pairs = _align(_unpivot(stats, KEY, CORE_METRICS), ["athlete_id"], y1, y2)
    both = pairs.where(F.col("value1").isNotNull() & F.col("value2").isNotNull())
    return with_delta(both).select(
        "athlete_id", "metric", "value1", "value2", "delta_pct", "label"
    )


def sport_year_metrics(activities: DataFrame) -> DataFrame:
    """Hours, count, mean hours, km, elevation and calories per sport and year."""
    g = activities.groupBy(*KEY, "sport").agg(
        F.expr("coalesce(sum(duration_s), 0.0D) AS seconds"),
        F.expr("count(1) AS activities"),
        F.expr("coalesce(sum(distance_m), 0.0D) AS metres"),
        F.expr("coalesce(sum(elevation_raw), 0.0D) AS elevation_m"),
        F.expr("coalesce(sum(calories_raw), 0.0D) AS calories"),
    )
    return g.selectExpr(
        *KEY,
        "sport",
        "seconds / 3600.0D AS hours",
        "activities",
        "coalesce(try_divide(seconds / 3600.0D, activities), 0.0D) AS avg_hours",
        "metres / 1000.0D AS km",
        "elevation_m",
        "calories",
        "seconds",
    )


def _both_year_sport_metrics(activities: DataFrame, y1: int, y2: int) -> DataFrame:
    """Sport metrics of the two years for athletes present in both."""
    metrics = sport_year_metrics(select_years(activities, [y1, y2]))
    return _in_both_years(metrics)


_RANK = "row_number() OVER (PARTITION BY athlete_id ORDER BY hours DESC, sport ASC)"


def top_sports(activities: DataFrame, y1: int, y2: int, k: int = 5) -> DataFrame:
    """Up to ``k`` sports with most hours over both years; ties by label."""
    y1, y2 = check_years(y1, y2)
    m = _both_year_sport_metrics(activities, y1, y2)
    combined = m.groupBy("athlete_id", "sport").agg(F.expr("sum(seconds) / 3600.0D AS hours"))
    ranked = combined.selectExpr("*", f"{_RANK} AS rank").where(f"rank <= {int(k)}")
    return ranked.selectExpr("athlete_id", "CAST(rank AS INT) AS rank", "sport", "hours")


def top_sport_comparison(activities: DataFrame, y1: int, y2: int, k: int = 5) -> DataFrame:
    """Metric-by-metric comparison of each athlete's top ``k`` sports.

    A sport absent from one year counts 0 there; metrics whose two values sum
    to 0 are left out.
    """
    y1, y2 = check_years(y1, y2)
    m = _both_year_sport_metrics(activities, y1, y2)
    fields = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for _, c in SPORT_METRICS)
    combined = m.groupBy("athlete_id", "sport").agg(
        F.expr("sum(seconds) / 3600.0D AS hours"),
        *[F.expr(f"max(CASE WHEN year = {y} THEN named_struct({fields}) END) AS y{i}") for i, y in ((1, y1), (2, y2))],
    )
    ranked = combined.selectExpr("*", f"{_RANK} AS rank").where(f"rank <= {int(k)}")
    rows = ", ".join(
        f"named_struct('metric', '{name}', 'value1', coalesce(y1.{c}, 0.0D), 'value2', coalesce(y2.{c}, 0.0D))"
        for name, c in SPORT_METRICS
    )
    long = ranked.selectExpr("athlete_id", "sport", "CAST(rank AS INT) AS rank", f"inline(array({rows}))")
    kept = long.where("value1 + value2 > 0")
    return with_delta(kept).select(
        "athlete_id", "sport", "rank", "metric", "value1", "value2", "delta_pct", "label"
    )


def sport_mix_shift(
    activities: DataFrame,
    y1: int,
    y2: int,
    threshold: float = SHARE_THRESHOLD,
    other: str = "replace",
) -> DataFrame:
    """Sport mix of both years, keeping sports that reach ``threshold`` in either.

    ``other="replace"`` sets Other to the sum of the sports not kept, dropping
    Other's own hours when Other is itself kept; ``other="merge"`` adds the
    sports not kept to Other's own hours. Other is always present; a sport
    absent from a year gets 0. Percents rescale each year to 100.
    """
    if other not in ("replace", "merge"):
        raise ValueError("other must be 'replace' or 'merge'")
    y1, y2 = check_years(y1, y2)
    m = _both_year_sport_metrics(activities, y1, y2).selectExpr(
        *KEY, "sport", "hours",
        "try_divide(hours, sum(hours) OVER (PARTITION BY athlete_id, year)) AS share",
    )
    m = m.selectExpr(
        "*", f"coalesce(max(share >= {float(threshold)!r}D) OVER (PARTITION BY athlete_id, sport), false) AS kept"
    )
    if other == "replace":
        m = m.withColumn("hours", F.expr(f"if(sport = '{OTHER}' AND kept, 0.0D, hours)"))
        label = f"CASE WHEN kept THEN sport ELSE '{OTHER}' END"
    else:
        label = f"CASE WHEN kept AND sport != '{OTHER}' THEN sport ELSE '{OTHER}' END"
    cells = m.groupBy(*KEY, F.expr(f"{label} AS label")).agg(F.expr("sum(hours) AS hours"))
    # Labels of an athlete are few (one per sport label at most), so they are
    # gathered per athlete and crossed with the two years by generators.
    per_athlete = cells.groupBy("athlete_id").agg(
        F.expr(
            "map_from_entries(collect_list(named_struct("
            "'k', concat_ws('|', CAST(year AS STRING), label), 'hours', hours))) AS m"
        ),
        F.expr(f"array_union(collect_set(label), array('{OTHER}')) AS labels"),
    )
    grid = per_athlete.selectExpr(
        "athlete_id", "m", "labels", f"explode(array({int(y1)}, {int(y2)})) AS year"
    ).selectExpr("athlete_id", "year", "m", "explode(labels) AS sport")
    out = grid.selectExpr(
        "athlete_id", "CAST(year AS INT) AS year", "sport",
        "coalesce(try_element_at(m, concat_ws('|', CAST(year AS STRING), sport)), 0.0D) AS hours",
    )
    total = "sum(hours) OVER (PARTITION BY athlete_id, year)"
    return out.selectExpr("*", f"try_divide(100.0D * hours, CASE WHEN {total} != 0 THEN {total} END) AS percent")


def workout_day_calories(activities: DataFrame, y1: int, y2: int) -> DataFrame:
    """Days of both years whose summed active calories are above 0."""
    y1, y2 = check_years(y1, y2)
    acts = select_years(activities, [y1, y2])
    daily = _in_both_years(daily_calories(acts))
    return daily.where(F.col("calories") > 0).select("athlete_id", "year", "date", "calories")


def box_stats(values: DataFrame, key: list[str], value: str, whisker: float = 1.5) -> DataFrame:
    """Exact quartiles (linear interpolation), whiskers and outlier count.

    The quartiles are computed as a window aggregate over each key's values,
    so the whisker pass that follows reuses the same partitioning.
    """
    w = Window.partitionBy(*key)
    v = values.select(*key, F.col(value).alias("v"))
    v = v.withColumn("q", F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    iqr = q3 - q1
    lo_fence = q1 - F.lit(whisker) * iqr
    hi_fence = q3 + F.lit(whisker) * iqr
    g = v.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.col("q")).alias("q"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_high"),
        F.count(F.when((F.col("v") < lo_fence) | (F.col("v") > hi_fence), 1)).alias("outliers"),
    )
    return g.select(
        *key,
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        "whisker_low",
        "whisker_high",
        "outliers",
    )


def calorie_box_stats(activities: DataFrame, y1: int, y2: int, whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics of workout-day calories per athlete and year."""
    days = workout_day_calories(activities, y1, y2)
    return box_stats(days, KEY, "calories", whisker)


def _dense_values(cells: DataFrame, key: list[str], index: str, lo: int, hi: int, value: str) -> DataFrame:
    """Expand per-key cells to every index in ``lo..hi`` (absent ones null)."""
    per_key = cells.groupBy(*key).agg(
        F.map_from_entries(F.collect_list(F.struct(index, value))).alias("m")
    )
    grid = per_key.select(*key, "m", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(index))
    return grid.select(*key, F.col(index).cast("int").alias(index), F.try_element_at("m", F.col(index)).alias(value))


def monthly_hours_two_years(activities: DataFrame, y1: int, y2: int) -> DataFrame:
    """Hours per month of both years side by side.

    0 where one year has no activity in the month, both null when neither has.
    """
    y1, y2 = check_years(y1, y2)
    acts = select_years(activities, [y1, y2])
    cells = acts.groupBy("athlete_id", "month").agg(
        F.struct(
            (sum0(F.when(F.col("year") == y1, F.col("duration_s"))) / 3600.0).alias("hours1"),
            (sum0(F.when(F.col("year") == y2, F.col("duration_s"))) / 3600.0).alias("hours2"),
        ).alias("h"),
        F.count(F.when(F.col("year") == y1, 1)).alias("n1"),
        F.count(F.when(F.col("year") == y2, 1)).alias("n2"),
    )
    both = F.sum("n1").over(Window.partitionBy("athlete_id")) * F.sum("n2").over(Window.partitionBy("athlete_id"))
    cells = cells.withColumn("_both", both).where(F.col("_both") > 0)
    dense = _dense_values(cells, ["athlete_id"], "month", 1, 12, "h")
    return dense.select("athlete_id", "month", F.col("h.hours1").alias("hours1"), F.col("h.hours2").alias("hours2"))


def cumulative_hours(activities: DataFrame, y1: int, y2: int, last_day: int = 365) -> DataFrame:
    """Running hours by day of year for both years, aligned by day number.

    ``last_day=365`` drops day 366 of a leap year, so the last value can fall
    below the annual total; 366 includes it.
    """
    y1, y2 = check_years(y1, y2)
    acts = select_years(activities, [y1, y2])
    cells = _in_both_years(
        acts.groupBy(*KEY, "day_of_year").agg(sum0("duration_s").alias("seconds"))
    )
    dense = _dense_values(cells, KEY, "day_of_year", 1, last_day, "seconds")
    w = Window.partitionBy(*KEY).orderBy("day_of_year").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.coalesce(F.col("seconds"), F.lit(0.0))).over(w) / 3600.0
    return dense.select(*KEY, "day_of_year", running.alias("cum_hours"))


def ride_points(activities: DataFrame, y1: int, y2: int) -> DataFrame:
    """Distance and elevation of every ride of both years (the scatter data)."""
    y1, y2 = check_years(y1, y2)
    acts = select_years(activities, [y1, y2])
    both = athletes_with_both_years(acts, y1, y2)
    rides = acts.where(F.col("type_key").isin(list(RIDE_TYPE_KEYS)))
    return require_both_years(rides, both).select(
        "athlete_id", "activity_id", "year",
        F.col("distance_km").alias("km"), F.col("elevation_gain").alias("elevation_m"),
    )
