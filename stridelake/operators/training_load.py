"""Fitness and fatigue: training load remembered with exponential decay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days that one running sum covers. Weights grow towards its start, and stay
# small over so few days; sums of whole blocks are only ever multiplied by less than 1.
BLOCK_DAYS = 64


def _decayed(days: float) -> str:
    """Sum of all loads so far, each worth ``1 / days`` at first and less by that share every day (SQL)."""
    keep = f"{1 - 1 / days!r}D"
    blocks = f"aggregate(ends_{days}, 0D, (sum, block) -> sum * power({keep}, {BLOCK_DAYS}) + block)"
    return f"in_block_{days} + {blocks} * power({keep}, place + 1)"


def fitness_and_fatigue(activities: DataFrame, fitness_days: int = 42, fatigue_days: int = 7) -> DataFrame:
    """Training load, fitness and fatigue of every day from the first to the last activity.

    The load of a day is its calories, 0 without any. Both figures move towards
    it every day, by a 42nd and a seventh of the distance, from 0 before the
    first day. They go on over New Year and fall towards 0 in a long break.

    One row per day, so an athlete's rows are bounded by the calendar. Days are
    summed up within blocks, and the blocks before are carried on.
    """
    spans = (int(fitness_days), int(fatigue_days))
    loads = activities.groupBy("athlete_id", "date").agg(F.sum("calories").alias("load"))
    following = "lead(date) OVER (PARTITION BY athlete_id ORDER BY date)"
    first = "min(date) OVER (PARTITION BY athlete_id)"
    dense = loads.selectExpr("athlete_id", "load", "date AS active", f"{first} AS first", f"coalesce(date_sub({following}, 1), date) AS until")
    dense = dense.selectExpr("athlete_id", "load", "active", "first", "explode(sequence(active, until)) AS date")
    dense = dense.selectExpr(
        "athlete_id", "date", "if(date = active, load, 0D) AS load",
        f"datediff(date, first) div {BLOCK_DAYS} AS block", f"datediff(date, first) % {BLOCK_DAYS} AS place",
    )
    keep = {days: f"{1 - 1 / days!r}D" for days in spans}
    running = "OVER (PARTITION BY athlete_id, block ORDER BY date)"
    summed = dense.selectExpr("*", *(f"sum(load / {days} * power({keep[days]}, -place)) {running} * power({keep[days]}, place) AS in_block_{days}" for days in keep))
    earlier = "OVER (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carried = summed.selectExpr("*", *(f"collect_list(if(place = {BLOCK_DAYS - 1}, in_block_{days}, null)) {earlier} AS ends_{days}" for days in keep))
    return carried.selectExpr("athlete_id", "date", "load", f"{_decayed(spans[0])} AS fitness", f"{_decayed(spans[1])} AS fatigue")
