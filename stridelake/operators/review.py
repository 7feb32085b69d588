"""Per athlete-year review operators.

Every result is keyed by ``(athlete_id, year)``. Aggregates run as partial
(map-side) plus final aggregation, so a very heavy account costs one partial
row per map task before its shuffle. Windows only ever run over per-day or
per-cell rows of one athlete-year (at most 366 or 168 rows), never over raw
activities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.sports import OTHER, RIDE_TYPE_KEYS
from stridelake.functions.timeparts import MICROS_PER_HOUR
from stridelake.operators.activities import KEY, hours_sum, km_sum, sum0

RESTING_KCAL = 2450.0
TREND_DAYS = 14
SHARE_THRESHOLD = 0.05
HOURS_PER_WEEK = 7 * 24


# --------------------------------------------------------------------------
# Totals
# --------------------------------------------------------------------------


def total_columns() -> list[Column]:
    return [
        hours_sum().alias("hours"),
        F.count(F.lit(1)).alias("activities"),
        km_sum().alias("km"),
        sum0("elevation_raw").alias("elevation_m"),
        sum0("calories_raw").alias("calories"),
    ]


def annual_totals(activities: DataFrame) -> DataFrame:
    """Hours, activity count, km, elevation and calories per athlete-year."""
    return activities.groupBy(*KEY).agg(*total_columns())


# --------------------------------------------------------------------------
# Active days, rest days and streaks
# --------------------------------------------------------------------------


def active_days(activities: DataFrame) -> DataFrame:
    """Distinct start dates per athlete-year; any activity makes a day active."""
    return activities.select(*KEY, "date").distinct()


# The longest run with the earliest start is the maximum of one long key,
# ``length * scale + (scale - 1 - (start day number + offset))``, so the pick
# is a plain numeric max (a hash aggregation) rather than a struct minimum.
_RUN_KEY_SCALE = 1_000_000
_RUN_KEY_OFFSET = 500_000


def day_stats(days: DataFrame, extra: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Rest days and both streaks per athlete-year from its distinct active dates.

    Consecutive dates share ``date - row_number``, which labels each run of
    active days (gaps and islands); the gap before each date measures the
    inactive run it ends, and the year's edges close the first and last runs.
    One window over each athlete-year's dates (at most 366 rows) labels the
    runs; the runs and then the athlete-years are hash aggregations that
    reuse the window's partitioning, so no further shuffle or sort follows.

    ``extra`` maps names to ``(per_run, per_year)`` SQL aggregates: the first
    runs over the day rows of a run, the second over the runs' results under
    the same name (for example ``("sum(seconds)", "sum(hours) / 3600.0D")``).
    """
    extra = extra or {}
    w = "OVER (PARTITION BY athlete_id, year ORDER BY date)"
    d = days.selectExpr(
        "*", f"date_sub(date, row_number() {w}) AS island", f"lag(date) {w} AS prev"
    )
    runs = d.groupBy(*KEY, "island").agg(
        F.expr("count(1) AS run_len"),
        F.expr("min(date) AS run_start"),
        F.expr("max(date) AS run_end"),
        F.expr(
            "max(CASE WHEN prev IS NULL THEN datediff(date, make_date(year, 1, 1)) "
            "ELSE datediff(date, prev) - 1 END) AS inner_gap"
        ),
        *[F.expr(f"{per_run} AS {n}") for n, (per_run, _) in extra.items()],
    )
    run_key = (
        f"CAST(run_len AS BIGINT) * {_RUN_KEY_SCALE} + ({_RUN_KEY_SCALE - 1 - _RUN_KEY_OFFSET} - unix_date(run_start))"
    )
    stats = runs.groupBy(*KEY).agg(
        F.expr("sum(run_len) AS active_days"),
        F.expr("max(inner_gap) AS inner_gap"),
        F.expr("max(run_end) AS last_date"),
        F.expr(f"max({run_key}) AS best"),
        *[F.expr(f"{per_year} AS {n}") for n, (_, per_year) in extra.items()],
    )
    diy = "dayofyear(make_date(year, 12, 31))"
    return stats.selectExpr(
        *KEY,
        f"CAST({diy} AS INT) AS days_in_year",
        "CAST(active_days AS INT) AS active_days",
        f"CAST({diy} - active_days AS INT) AS rest_days",
        f"CAST(best div {_RUN_KEY_SCALE} AS INT) AS active_streak",
        f"date_from_unix_date({_RUN_KEY_SCALE - 1 - _RUN_KEY_OFFSET} - best % {_RUN_KEY_SCALE}) AS streak_start",
        "CAST(greatest(inner_gap, datediff(make_date(year, 12, 31), last_date)) AS INT) AS rest_streak",
        *extra,
    )


# --------------------------------------------------------------------------
# Highlights
# --------------------------------------------------------------------------


def _record(value: str, when: str | None = None, extra: str = "") -> str:
    """SQL aggregate picking the row with the greatest ``value``.

    Ties go to the earliest start, then the lowest activity id. It is a plain
    ``min`` over a struct, so it combines map-side like any other aggregate.
    """
    s = (
        f"named_struct('neg', -({value}), 'start_time', start_time, 'activity_id', activity_id, "
        f"'date', date, 'sport', sport{extra})"
    )
    return f"min(CASE WHEN {when} THEN {s} END)" if when else f"min({s})"


def long_ride_sql(min_km: float = 50.0) -> str:
    keys = ", ".join(f"'{k}'" for k in RIDE_TYPE_KEYS)
    return f"type_key IN ({keys}) AND distance_m >= {float(min_km) * 1000.0!r}D"


def is_long_ride(min_km: float = 50.0) -> Column:
    return F.expr(long_ride_sql(min_km))


def highlight_columns(min_km: float = 50.0) -> list[Column]:
    return [
        F.expr(_record("duration_hours", "duration_hours IS NOT NULL") + " AS longest"),
        F.expr(_record("distance_km") + " AS farthest"),
        F.expr(_record("calories") + " AS most_calories"),
        F.expr(
            _record("coalesce(speed_ms, 0.0D)", long_ride_sql(min_km), ", 'km', distance_km, 'speed_kmh', speed_kmh")
            + " AS fastest_ride"
        ),
    ]


def season_highlights(activities: DataFrame) -> DataFrame:
    """Longest, farthest and highest-calorie activity per athlete-year.

    One row per measure; the duration row is absent when every duration is
    null and the distance row when the greatest distance is 0.
    """
    h = activities.groupBy(*KEY).agg(*highlight_columns()[:3])
    rows = F.array(
        F.struct(F.lit("duration").alias("measure"), F.col("longest").alias("r")),
        F.struct(F.lit("distance").alias("measure"), F.col("farthest").alias("r")),
        F.struct(F.lit("calories").alias("measure"), F.col("most_calories").alias("r")),
    )
    out = h.select(*KEY, F.inline(rows))
    out = out.where(F.col("r").isNotNull())
    out = out.where((F.col("measure") != "distance") | (F.col("r.neg") < 0))
    return out.select(
        *KEY,
        "measure",
        F.col("r.activity_id").alias("activity_id"),
        F.col("r.date").alias("date"),
        F.col("r.sport").alias("sport"),
        (-F.col("r.neg") + F.lit(0.0)).alias("value"),
    )


def fastest_long_ride(activities: DataFrame, min_km: float = 50.0) -> DataFrame:
    """Fastest ride of at least ``min_km`` per athlete-year; none gives no row."""
    rides = activities.where(is_long_ride(min_km))
    best = rides.groupBy(*KEY).agg(highlight_columns(min_km)[3].alias("r"))
    return best.select(
        *KEY,
        F.col("r.activity_id").alias("activity_id"),
        F.col("r.date").alias("date"),
        F.col("r.km").alias("km"),
        F.col("r.speed_kmh").alias("speed_kmh"),
    )


def daily_summary(activities: DataFrame, highlights: bool = False) -> DataFrame:
    """Per athlete and active day: count and summed raw measures (and records).

    Day rows are the unit the yearly roll-ups and streak windows work on; the
    highlight records are minima over structs, so per-day records roll up to
    the year's records exactly.
    """
    aggs = [
        F.expr("count(1) AS n"),
        F.expr("coalesce(sum(duration_s), 0.0D) AS seconds"),
        F.expr("coalesce(sum(distance_m), 0.0D) AS metres"),
        F.expr("coalesce(sum(elevation_raw), 0.0D) AS elevation"),
        F.expr("coalesce(sum(calories_raw), 0.0D) AS kcal"),
    ]
    if highlights:
        aggs += highlight_columns()
    return activities.groupBy(*KEY, "date").agg(*aggs)


def yearly_total_columns() -> dict[str, tuple[str, str]]:
    """Year totals rolled up from :func:`daily_summary` rows, per run then per year."""
    return {
        "hours": ("sum(seconds)", "sum(hours) / 3600.0D"),
        "activities": ("sum(n)", "sum(activities)"),
        "km": ("sum(metres)", "sum(km) / 1000.0D"),
        "elevation_m": ("sum(elevation)", "sum(elevation_m)"),
        "calories": ("sum(kcal)", "sum(calories)"),
    }


def year_review_detail(activities: DataFrame) -> DataFrame:
    """Totals, consistency and the highlight records (as structs) per athlete-year.

    One aggregation per athlete-day, then one pass over each athlete-year's
    day rows computes the streaks, rest days, totals and records together,
    so the whole summary needs no join.
    """
    daily = daily_summary(activities, highlights=True)
    records = {c: (f"min({c})", f"min({c})") for c in ("longest", "farthest", "most_calories", "fastest_ride")}
    return day_stats(daily, {**yearly_total_columns(), **records})


def year_review(activities: DataFrame) -> DataFrame:
    """One summary row per athlete-year: totals, consistency and highlights."""
    joined = year_review_detail(activities)
    farthest = F.when(F.col("farthest.neg") < 0, F.col("farthest.activity_id"))
    return joined.select(
        *KEY,
        "hours",
        "activities",
        "km",
        "elevation_m",
        "calories",
        "rest_days",
        "active_streak",
        F.col("longest.activity_id").alias("longest_activity_id"),
        farthest.alias("farthest_activity_id"),
        F.col("most_calories.activity_id").alias("most_calories_activity_id"),
        F.col("fastest_ride.speed_kmh").alias("fastest_ride_kmh"),
    )


# --------------------------------------------------------------------------
# Sport shares
# --------------------------------------------------------------------------


def sport_hours(activities: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Summed seconds and hours per key and sport."""
    g = activities.groupBy(*key, "sport").agg(F.expr("coalesce(sum(duration_s), 0.0D) AS seconds"))
    return g.selectExpr("*", "seconds / 3600.0D AS hours")


def sport_share(activities: DataFrame) -> DataFrame:
    """Hours per sport and their fraction of the athlete-year's hours."""
    return sport_hours(activities).selectExpr(
        *KEY, "sport", "hours", "try_divide(hours, sum(hours) OVER (PARTITION BY athlete_id, year)) AS share"
    )


def sport_distribution(
    activities: DataFrame, threshold: float = SHARE_THRESHOLD
) -> DataFrame:
    """Sports under ``threshold`` of the hours merge into Other (the donut data).

    A share of exactly ``threshold`` is kept. When the year has no hours at
    all no share reaches the threshold and everything is reported as Other.
    """
    shares = sport_share(activities)
    label = f"CASE WHEN share >= {float(threshold)!r}D THEN sport ELSE '{OTHER}' END AS sport"
    merged = shares.groupBy(*KEY, F.expr(label)).agg(F.expr("sum(hours) AS hours"))
    return merged.selectExpr(
        *KEY, "sport", "hours",
        "try_divide(100.0D * hours, sum(hours) OVER (PARTITION BY athlete_id, year)) AS percent",
    )


# --------------------------------------------------------------------------
# Daily calories and the calorie trend
# --------------------------------------------------------------------------


def daily_calories(activities: DataFrame) -> DataFrame:
    """Active calories per athlete and start date (an activity counts wholly
    toward the day it started)."""
    return activities.groupBy("athlete_id", "year", "date").agg(
        sum0("calories_raw").alias("calories")
    )


def dense_days(daily: DataFrame, value: str) -> DataFrame:
    """Give every day of each athlete-year a row, 0 where nothing happened.

    Each active day also makes the days up to the next one, and the first
    those since 1 January, so no calendar is joined or searched.
    """
    by_date = "OVER (PARTITION BY athlete_id, year ORDER BY date)"
    spans = daily.selectExpr(
        *KEY, value, "date AS active_day",
        f"if(lag(date) {by_date} IS NULL, make_date(year, 1, 1), date) AS first_day",
        f"coalesce(date_sub(lead(date) {by_date}, 1), make_date(year, 12, 31)) AS last_day",
    )
    days = spans.selectExpr(*KEY, value, "active_day", "explode(sequence(first_day, last_day)) AS date")
    return days.selectExpr(*KEY, "date", f"if(date = active_day, {value}, 0.0D) AS {value}")


def calorie_trend(
    activities: DataFrame, resting: float = RESTING_KCAL, days: int = TREND_DAYS
) -> DataFrame:
    """Daily total energy with resting calories and its trailing mean.

    The first ``days - 1`` days of a year average the days available; the
    window never reaches into another year.
    """
    daily = daily_calories(activities).withColumnRenamed("calories", "active")
    dense = dense_days(daily, "active")
    totals = dense.selectExpr(*KEY, "date", "active", f"active + {float(resting)!r}D AS total")
    w = f"OVER (PARTITION BY athlete_id, year ORDER BY date ROWS BETWEEN {int(days) - 1} PRECEDING AND CURRENT ROW)"
    return totals.selectExpr("*", f"avg(total) {w} AS trend_14d")


# --------------------------------------------------------------------------
# Hour split and the weekday-by-hour heat map
# --------------------------------------------------------------------------


def split_by_hour(activities: DataFrame, keep: tuple[str, ...] = (), keep_empty: bool = False) -> DataFrame:
    """Cut each activity's wall-clock span at full clock hours.

    Works in integer microseconds of wall-clock time: the span
    ``[s, e)`` is exploded over the clock hours it touches, and each piece is
    the overlap of the span with its hour. Weekday 0 is Monday (1 January
    1970, hour 0, was a Thursday). The year stays the start's year. Null or
    non-positive durations give no pieces; with ``keep_empty`` they give one
    row whose weekday, hour and hours are null. ``keep`` names further
    activity columns carried onto each piece.
    """
    h = MICROS_PER_HOUR
    keep = list(keep)
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    spans = activities if keep_empty else activities.where("duration_s > 0")
    spans = spans.selectExpr(
        "athlete_id", "activity_id", "year", *keep,
        f"timestampdiff(MICROSECOND, {epoch}, start_time) AS s",
        f"timestampdiff(MICROSECOND, {epoch}, start_time) + CAST(round(duration_s * 1000000.0D) AS BIGINT) AS e",
    )
    touched = f"sequence(s div {h}, (e - 1) div {h})"
    touched = f"explode_outer(if(e > s, {touched}, NULL))" if keep_empty else f"explode({touched})"
    spans = spans if keep_empty else spans.where("e > s")
    pieces = spans.selectExpr("athlete_id", "activity_id", "year", *keep, "s", "e", f"{touched} AS h")
    lo = f"greatest(s, h * {h})"
    hi = f"least(e, (h + 1) * {h})"
    return pieces.selectExpr(
        "athlete_id",
        "activity_id",
        "year",
        *keep,
        f"timestampadd(MICROSECOND, {lo}, {epoch}) AS piece_start",
        "CAST(pmod(h div 24 + 3, 7) AS INT) AS weekday",
        "CAST(pmod(h, 24) AS INT) AS hour",
        f"if(h IS NULL, NULL, ({hi} - {lo}) / {float(h)!r}D) AS hours",
    )


def _weekdays(pieces: DataFrame) -> DataFrame:
    """Seven rows per athlete-year with ``by_hour``, the hours at 0 to 23 o'clock.

    ``by_hour`` is null on a weekday without any piece.
    """
    sums = ", ".join(f"coalesce(sum(hours) FILTER (WHERE hour = {hour}), 0.0D)" for hour in range(24))
    days = pieces.groupBy(*KEY, "weekday").agg(F.expr(f"array({sums}) AS by_hour"))
    weeks = days.groupBy(*KEY).agg(F.expr("map_from_entries(collect_list(struct(weekday, by_hour))) AS week"))
    weeks = weeks.selectExpr(*KEY, "week", "explode(sequence(0, 6)) AS weekday")
    return weeks.selectExpr(*KEY, "weekday", "try_element_at(week, weekday) AS by_hour")


def weekday_hour_heatmap(activities: DataFrame) -> DataFrame:
    """Hours on a Monday-to-Sunday by 0-23 grid, 168 rows per athlete-year.

    An empty cell is 0 on a weekday that has some piece and null on a weekday
    without any.
    """
    by_hour = "coalesce(by_hour, array_repeat(CAST(NULL AS DOUBLE), 24))"
    return _weekdays(split_by_hour(activities)).selectExpr(*KEY, "weekday", f"posexplode({by_hour}) AS (hour, hours)")


def sport_heatmap(activities: DataFrame) -> DataFrame:
    """Hours per athlete-year, sport, weekday and hour, for cells with training.

    The time-of-day heat map split by sport; pieces are summed per cell with
    partial aggregation, and empty cells have no row.
    """
    pieces = split_by_hour(activities, keep=("sport",))
    return pieces.groupBy(*KEY, "sport", "weekday", "hour").agg(F.expr("sum(hours) AS hours"))


def weekday_hour_heatmap_wide(activities: DataFrame) -> DataFrame:
    """The heat map with one row per athlete-year and weekday, hours as columns."""
    hours = [f"by_hour[{hour}] AS h{hour:02d}" for hour in range(24)]
    return _weekdays(split_by_hour(activities)).selectExpr(*KEY, "weekday", *hours)


# --------------------------------------------------------------------------
# Monthly hours per sport
# --------------------------------------------------------------------------


def monthly_sport_hours(activities: DataFrame) -> DataFrame:
    """Month-by-sport hours for the sports present that year, no 5% merge.

    Each athlete-year gets 12 months times its sports. A month without any
    activity is null for every sport; other gaps are 0. The at most
    12 x (number of labels) cells of an athlete-year are gathered into one map.
    """
    cells = activities.groupBy(*KEY, "month", "sport").agg(
        sum0("duration_s").alias("seconds")
    )
    per_year = cells.groupBy(*KEY).agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.concat_ws("|", F.col("month").cast("string"), "sport").alias("k"),
                    F.col("seconds"),
                )
            )
        ).alias("m"),
        F.collect_set("sport").alias("sports"),
        F.collect_set("month").alias("months"),
    )
    grid = per_year.select(
        *KEY,
        "m",
        "months",
        "sports",
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
    ).select(*KEY, "m", "months", "month", F.explode("sports").alias("sport"))
    key = F.concat_ws("|", F.col("month").cast("string"), F.col("sport"))
    hours = F.when(
        F.array_contains("months", F.col("month")),
        F.coalesce(F.try_element_at("m", key), F.lit(0.0)) / 3600.0,
    )
    return grid.select(*KEY, F.col("month").cast("int").alias("month"), "sport", hours.alias("hours"))


def streak_history(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Every run of at least ``min_days`` consecutive active days per athlete-year.

    Runs are labelled by ``date - row_number`` within the athlete-year's
    dates, as in :func:`day_stats`; runs never continue across years.
    """
    w = Window.partitionBy(*KEY).orderBy("date")
    d = days.select(*KEY, "date").withColumn("island", F.date_sub("date", F.row_number().over(w)))
    runs = d.groupBy(*KEY, "island").agg(
        F.min("date").alias("streak_start"), F.max("date").alias("streak_end"), F.count(F.lit(1)).alias("n")
    )
    return runs.where(F.col("n") >= min_days).select(
        *KEY, "streak_start", "streak_end", F.col("n").cast("int").alias("days")
    )
