"""One log line per athlete and day from all that is recorded about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.activities import hours_sum, sum0, union_years
from stridelake.operators.review import RESTING_KCAL


def athlete_day_log(activities: DataFrame, weights: DataFrame, samples: DataFrame, sessions: DataFrame, year: int) -> DataFrame:
    """Training, energy, weight, stress and calendar sessions of each day of ``year``.

    A day has a row if anything was recorded: an activity, a weight, a stress
    reading above 0 or a session. The sources are appended and summed up by
    day in one shuffle, so that several rows of one never multiply another's.
    """
    parts = [
        activities.select("athlete_id", "date", "duration_s", "calories"),
        weights.where("weight_kg IS NOT NULL").select("athlete_id", "date", "weight_kg"),
        samples.where("level > 0").select("athlete_id", "date", "level"),
        sessions.selectExpr("athlete_id", "to_date(start_local) AS date", "1 AS session"),
    ]
    days = union_years(*(part.where(F.year("date") == int(year)) for part in parts)).groupBy("athlete_id", "date")
    return days.agg(
        hours_sum().alias("hours"), sum0("calories").alias("active_calories"), (sum0("calories") + RESTING_KCAL).alias("total_calories"),
        F.max("weight_kg").alias("weight_kg"), F.count("level").alias("stress_readings"), F.avg("level").alias("mean_stress"),
        F.count("session").alias("sessions"),
    )
