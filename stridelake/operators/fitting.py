"""Data-driven calorie rates, the measured counterpart of fixed MET factors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calorie_rate_fit(activities: DataFrame) -> DataFrame:
    """Least-squares calories-per-hour slope through the origin per sport.

    ``rate = sum(c*h) / sum(h^2)`` comes from one aggregation. The error needs
    the fitted rate, so a second pass joins the per-sport rates back; that
    table has one row per sport label, a fixed small set, so it is broadcast.
    """
    rows = activities.where((F.col("duration_s") > 0) & F.col("calories_raw").isNotNull()).select(
        "sport", (F.col("duration_s") / 3600.0).alias("h"), F.col("calories_raw").alias("c")
    )
    rates = rows.groupBy("sport").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("c") * F.col("h")) / F.sum(F.col("h") * F.col("h"))).alias("rate"),
    )
    resid = rows.join(F.broadcast(rates), "sport").select(
        "sport", "n", "rate", F.pow(F.col("c") - F.col("rate") * F.col("h"), 2).alias("sq")
    )
    return resid.groupBy("sport", "n", "rate").agg(F.sqrt(F.avg("sq")).alias("rmse")).select(
        "sport", "n", "rate", "rmse"
    )
