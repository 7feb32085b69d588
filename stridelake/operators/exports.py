"""Activities from yearly export files, one JSON list per athlete and year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stridelake.functions.sports import sport_label_sql

# The type is read as text, because some exports name it instead of describing
# it; the id as a decimal, because numbers may be written with decimals.
LISTED_ACTIVITY = (
    "activityId DECIMAL(28, 4), activityName STRING, activityType STRING, startTimeLocal STRING, "
    "duration DOUBLE, distance DOUBLE, calories DOUBLE, elevationGain DOUBLE, averageSpeed DOUBLE"
)
TYPE_KEY = "get_json_object(activityType, '$.typeKey')"


def parse_exports(exports: DataFrame) -> DataFrame:
    """Add ``listed``, the activities of each file; null where the file is unreadable.

    A file counts only as a whole: its body must be one complete JSON list.
    The JSON functions stop after the first complete value, so the body is read
    inside a list and inside an object; text after it breaks one of the two.
    """
    body = f"from_json(concat('{{\"listed\":', body, '}}'), 'listed ARRAY<STRUCT<{LISTED_ACTIVITY}>>').listed"
    whole = "json_array_length(concat('[', body, ']')) = 1 AND json_array_length(body) IS NOT NULL"
    return exports.selectExpr("athlete_id", "year", "exported_at", f"CASE WHEN {whole} THEN {body} END AS listed")


def exported_activities(parsed: DataFrame) -> DataFrame:
    """One canonical row per activity of the readable files of :func:`parse_exports`."""
    rows = parsed.selectExpr("athlete_id", "year", "inline(listed)").where("activityId IS NOT NULL")
    return rows.selectExpr(
        "athlete_id", "CAST(activityId AS BIGINT) AS activity_id", "year", "activityName AS name",
        "to_timestamp_ntz(startTimeLocal, 'yyyy-MM-dd HH:mm:ss') AS start_time",
        f"{sport_label_sql(TYPE_KEY)} AS sport",
        "duration / 3600.0D AS duration_hours",
        "coalesce(distance, 0.0D) / 1000.0D AS distance_km",
        "coalesce(calories, 0.0D) AS calories",
        "coalesce(elevationGain, 0.0D) AS elevation_gain",
        "coalesce(averageSpeed, 0.0D) * 3.6D AS speed_kmh",
    )
