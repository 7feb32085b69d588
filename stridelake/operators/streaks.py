"""Runs of training days over an athlete's whole history.

Active days are kept as bitmaps: one 64-bit number holds 64 days, and two
numbers of the same days merge by ``OR``. So a day may be reported any number of
times, in any order and years late, without a change to the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_DAYS = 64
BLOCK = ["athlete_id", "block"]


def day_bitmaps(days: DataFrame) -> DataFrame:
    """One bitmap per athlete and ``block`` of 64 days from ``athlete_id`` and ``date``."""
    numbered = days.where("date IS NOT NULL").selectExpr("athlete_id", "unix_date(date) AS day")
    bits = numbered.selectExpr("athlete_id", f"floor(day / {BLOCK_DAYS}) AS block", f"shiftleft(1L, pmod(day, {BLOCK_DAYS})) AS days")
    return bits.groupBy(*BLOCK).agg(F.bit_or("days").alias("days"))


def merge_bitmaps(*bitmaps: DataFrame) -> DataFrame:
    """The days that any of the bitmap tables has."""
    merged = bitmaps[0]
    for other in bitmaps[1:]:
        merged = merged.unionByName(other)
    return merged.groupBy(*BLOCK).agg(F.bit_or("days").alias("days"))


def streaks(bitmaps: DataFrame) -> DataFrame:
    """Longest and latest run of consecutive days per athlete, and the longest rest between two runs.

    Runs go on across New Year. Of equally long ones the earliest counts.
    """
    days = bitmaps.selectExpr("athlete_id", f"inline(transform(filter(sequence(0, {BLOCK_DAYS - 1}), i -> getbit(days, i) = 1), i -> struct(cast(block * {BLOCK_DAYS} + i AS int) AS day)))")
    by_day = "OVER (PARTITION BY athlete_id ORDER BY day)"
    runs = days.selectExpr("athlete_id", "day", f"day - lag(day) {by_day} - 1 AS rest", f"day - cast(row_number() {by_day} AS int) AS run")
    runs = runs.groupBy("athlete_id", "run").agg(F.expr("min(day) AS first_day"), F.expr("cast(count(1) AS int) AS days"), F.expr("max(rest) AS rest"))
    found = runs.groupBy("athlete_id").agg(
        F.expr("sum(days) AS active_days"), F.expr("min(struct(-days AS days, first_day)) AS longest"),
        F.expr("max(struct(first_day, days)) AS latest"), F.expr("coalesce(max(rest), 0) AS longest_rest_days"),
    )
    return found.selectExpr(
        "athlete_id", "active_days", "-longest.days AS longest_days", "date_from_unix_date(longest.first_day) AS longest_start",
        "latest.days AS latest_days", "date_from_unix_date(latest.first_day) AS latest_start", "longest_rest_days",
    )
