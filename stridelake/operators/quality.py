"""Data-quality and completeness reports over raw activity rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.sports import known_type
from stridelake.functions.timeparts import MICROS_PER_SECOND, parse_local_start

SECONDS_PER_DAY = 86_400


def activity_quality_report(raw: DataFrame) -> DataFrame:
    """Row, repeat and field-quality counts per athlete and start year.

    Raw rows are first collapsed per activity id with their copy count (one
    shuffle on the id, which spreads heavy accounts), then counted per
    athlete-year on the de-duplicated rows.
    """
    # Copies are identical, so the text columns can join the grouping key;
    # that keeps the aggregation buffers fixed-width (hash aggregation).
    per_activity = raw.groupBy(
        "activity_id", "startTimeLocal", F.col("activityType.typeKey").alias("type_key")
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("athlete_id").alias("athlete_id"),
        F.first("duration").alias("duration"),
        F.first("calories").alias("calories"),
        F.max(F.col("activityType").isNull()).alias("type_missing"),
    )
    year = F.year(parse_local_start(F.col("startTimeLocal")))
    no_type = F.col("type_missing") | F.col("type_key").isNull()
    return per_activity.groupBy("athlete_id", year.alias("year")).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_activities"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count(F.when(F.col("duration").isNull(), 1)).alias("null_duration"),
        F.count(F.when(F.col("duration") <= 0, 1)).alias("zero_duration"),
        F.count(F.when(F.col("duration") > SECONDS_PER_DAY, 1)).alias("over_day"),
        F.count(F.when(no_type, 1)).alias("no_type"),
        F.count(F.when(F.col("type_key").isNotNull() & ~known_type(F.col("type_key")), 1)).alias("unknown_type"),
        F.count(F.when(F.col("calories").isNull(), 1)).alias("no_calories"),
    )


def late_activities(activities: DataFrame, cached_years: DataFrame) -> DataFrame:
    """Activities fetched after their athlete-year was stored, so missing from it.

    ``cached_years`` has one row per stored athlete-year. It is joined as it
    is stored, so that Spark can split the rows of a very active account.
    """
    joined = activities.join(cached_years, ["athlete_id", "year"], "inner").where(
        F.col("fetched_at") > F.col("cached_at")
    )
    lag = F.expr(
        f"(unix_micros(fetched_at) - unix_micros(cached_at)) div {SECONDS_PER_DAY * MICROS_PER_SECOND}"
    )
    return joined.select(
        "athlete_id", "year", "activity_id", "cached_at", "fetched_at", lag.cast("int").alias("lag_days")
    )
