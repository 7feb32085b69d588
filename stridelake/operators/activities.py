"""The canonical activity table derived from raw exports.

Raw rows may repeat (a re-export gives an identical copy), so the canonical
table keeps one row per ``activity_id``. The de-duplication shuffles on the
activity id, which spreads even a very heavy account evenly over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.sports import sport_label_sql
from stridelake.functions.timeparts import parse_local_start

KEY = ["athlete_id", "year"]


# Text columns of an activity row. Copies are identical, so grouping by them
# together with the id changes nothing, and it keeps every aggregation buffer
# fixed-width, which lets the de-duplication run as a hash aggregation.
_TEXT_KEYS = ("activity_id", "startTimeLocal", "type_key")


def distinct_activities(rows: DataFrame) -> DataFrame:
    """One row per activity id of projected raw rows (repeats are identical copies)."""
    columns = rows.columns
    keys = [c for c in _TEXT_KEYS if c in columns]
    others = [c for c in columns if c not in keys]
    return rows.groupBy(*keys).agg(*[F.expr(f"first({c}) AS {c}") for c in others])


def _clean_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# Raw columns the canonical table is built from, as SQL expressions; NaN
# compares above every number in Spark, so it is read as missing.
_RAW_PROJECTION = [
    "athlete_id",
    "activity_id",
    "startTimeLocal",
    "activityType.typeKey AS type_key",
    f"{_clean_sql('duration')} AS duration_s",
    f"{_clean_sql('distance')} AS distance_m",
    f"{_clean_sql('calories')} AS calories_raw",
    f"{_clean_sql('elevationGain')} AS elevation_raw",
    f"{_clean_sql('averageSpeed')} AS speed_ms",
    "fetched_at",
]

_START_SQL = "to_timestamp_ntz(startTimeLocal, 'yyyy-MM-dd HH:mm:ss')"

# Derived columns of the canonical table; the start-time parse is a common
# subexpression that Spark evaluates once per row.
_CANONICAL_PROJECTION = [
    "athlete_id",
    "activity_id",
    f"year({_START_SQL}) AS year",
    f"month({_START_SQL}) AS month",
    f"to_date({_START_SQL}) AS date",
    f"dayofyear({_START_SQL}) AS day_of_year",
    f"{_START_SQL} AS start_time",
    f"{sport_label_sql('type_key')} AS sport",
    "type_key",
    "duration_s",
    "distance_m",
    "calories_raw",
    "elevation_raw",
    "speed_ms",
    "duration_s / 3600.0D AS duration_hours",
    "coalesce(distance_m, 0.0D) / 1000.0D AS distance_km",
    "coalesce(calories_raw, 0.0D) AS calories",
    "coalesce(elevation_raw, 0.0D) AS elevation_gain",
    "coalesce(speed_ms, 0.0D) * 3.6D AS speed_kmh",
    "fetched_at",
]


def time_part_columns(start: Column) -> list[Column]:
    """Calendar parts of a wall-clock start."""
    return [
        F.to_date(start).alias("date"),
        F.year(start).alias("year"),
        F.month(start).alias("month"),
        F.dayofyear(start).alias("day_of_year"),
    ]


def raw_in_years(raw: DataFrame, years) -> DataFrame:
    """Raw rows whose wall-clock start falls in ``years``.

    Copies of an activity are identical, so filtering before de-duplication
    keeps the result exact and shuffles only the requested years. A start
    time that cannot be read stops the job, as it does without a year filter.
    """
    return raw.where(F.year(parse_local_start(F.col("startTimeLocal"))).isin([int(y) for y in years]))


def canonical_activities(raw: DataFrame, dedupe: bool = True, years=None) -> DataFrame:
    """Normalise raw activity rows into the canonical activity table.

    Raw measures keep their nulls (``duration_s``, ``distance_m``, ...) so
    that each aggregate can apply its own null rule; the display measures
    follow the export's conventions: hours keep a null duration, everything
    else reads null as 0.

    ``dedupe=False`` skips the de-duplication for callers that only need the
    set of active dates, which repeated rows cannot change. ``years`` keeps
    only activities starting in those years, before the de-duplication.
    """
    if years is not None:
        raw = raw_in_years(raw, years)
    df = raw.selectExpr(*_RAW_PROJECTION)
    if dedupe:
        df = distinct_activities(df)
    return df.selectExpr(*_CANONICAL_PROJECTION)


def select_years(activities: DataFrame, years) -> DataFrame:
    """Keep activities starting in the requested years, all in one pass."""
    return activities.where(F.col("year").isin([int(y) for y in years]))


def union_years(*frames: DataFrame) -> DataFrame:
    """Append yearly tables by column name, null-filling missing columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def sum0(c) -> Column:
    """Sum that reads null as 0 and gives 0 for a group of nulls."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def hours_sum(duration_col: str = "duration_s") -> Column:
    """Hours of a group: summed raw seconds (nulls as 0) divided once."""
    return sum0(F.col(duration_col)) / 3600.0


def km_sum(distance_col: str = "distance_m") -> Column:
    return sum0(F.col(distance_col)) / 1000.0
