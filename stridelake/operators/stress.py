"""Spells of high stress over an athlete's whole series of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.sync import STRESS_BANDS, stress_samples

GAP_MINUTES = 15


def stress_episodes(stress_docs: DataFrame, above: int = STRESS_BANDS[0][0], gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Runs of readings above ``above`` that lie at most ``gap_minutes`` apart.

    The documents of an athlete form one series, so an episode may cross
    midnight. Lower and missing readings between two high ones do not end it.
    Of several high readings at one moment the highest counts. A single one is
    an episode that starts and ends with it.
    """
    high = stress_samples(stress_docs).where(F.col("level") > above)
    moments = high.groupBy("athlete_id", "ts").agg(F.max("level").alias("level"))
    # Readings are whole milliseconds; the half one more keeps a gap of exactly this length together.
    gap = f"{int(gap_minutes)} minutes 500 microseconds"
    return moments.groupBy("athlete_id", F.session_window("ts", gap)).agg(
        F.min("ts").alias("start_at"), F.max("ts").alias("end_at"), F.count("*").alias("readings"),
        F.avg("level").alias("mean_level"), F.max("level").alias("peak_level"),
    ).drop("session_window")
