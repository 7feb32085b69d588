"""Personal records and double-logged time over an athlete's activities.

Both need each activity's predecessors in time. They are first compared within
a month or day, so that a very active account spreads over many tasks; only
the few rows or figures left of each are then compared across the whole span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.timeparts import MICROS_PER_HOUR

MEASURES = {"duration": "duration_hours", "distance": "distance_km", "calories": "calories"}
EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def record_progression(activities: DataFrame) -> DataFrame:
    """Every activity that beat all earlier ones of its athlete and sport.

    One row per activity and measure (duration in hours, distance in
    kilometres, calories). Equal starts are ordered by activity id; a missing
    value counts as 0 and an equalled record is none. ``previous_best`` is null
    for the first record.
    """
    month = f"OVER (PARTITION BY athlete_id, sport, year, month ORDER BY start_time, activity_id {EARLIER})"
    measured = activities.selectExpr(
        "athlete_id", "sport", "year", "month", "start_time", "activity_id", "date",
        *[f"coalesce({column}, 0.0D) AS {name}" for name, column in MEASURES.items()],
    )
    best = measured.selectExpr("*", *[f"coalesce(max({m}) {month}, 0.0D) AS earlier_{m}" for m in MEASURES])
    values = ", ".join(f"IF({m} > earlier_{m}, named_struct('measure', '{m}', 'value', {m}), NULL)" for m in MEASURES)
    monthly = best.selectExpr(
        "athlete_id", "sport", "start_time", "activity_id", "date", f"inline(array_compact(array({values})))"
    )
    history = f"OVER (PARTITION BY athlete_id, sport, measure ORDER BY start_time, activity_id {EARLIER})"
    return monthly.selectExpr("*", f"max(value) {history} AS previous_best").where(
        "previous_best IS NULL OR value > previous_best"
    ).select("athlete_id", "sport", "measure", "activity_id", "date", "value", "previous_best")


def double_logged_time(raw: DataFrame) -> DataFrame:
    """Recorded and covered hours per athlete-year, and the activities that overlap.

    Every activity covers the time from its UTC start to its duration later,
    in whole microseconds; activities without a duration above zero are left
    out. Spans are taken in order of their start: a span adds the time after
    the latest end before it, and it overlaps if it starts before that end or
    ends after the next start.
    """
    start = "to_timestamp_ntz(startTimeGMT, 'yyyy-MM-dd HH:mm:ss')"
    spans = raw.selectExpr(
        "activity_id", "athlete_id",
        "year(to_timestamp_ntz(startTimeLocal, 'yyyy-MM-dd HH:mm:ss')) AS year",
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {start}) AS begin",
        "CAST(round(nanvl(duration, 0.0D) * 1000000) AS BIGINT) AS micros",
    ).where("micros > 0")
    spans = spans.groupBy("activity_id").agg(
        *[F.first(c).alias(c) for c in ("athlete_id", "year", "begin", "micros")]
    ).selectExpr("*", "begin + micros AS finish", f"begin div {24 * MICROS_PER_HOUR} AS day")

    days = spans.groupBy("athlete_id", "year", "day").agg(F.expr("min(begin) AS first_begin"), F.expr("max(finish) AS last_finish"))
    by_day = "OVER (PARTITION BY athlete_id, year ORDER BY day"
    days = days.selectExpr(
        "athlete_id", "year", "day",
        f"max(last_finish) {by_day} {EARLIER}) AS days_before", f"lead(first_begin) {by_day}) AS day_after",
    )
    in_day = "OVER (PARTITION BY athlete_id, year, day ORDER BY begin, activity_id"
    ordered = spans.join(days, ["athlete_id", "year", "day"]).selectExpr(
        "athlete_id", "year", "begin", "finish", "micros",
        f"greatest(days_before, max(finish) {in_day} {EARLIER})) AS covered_to",
        f"coalesce(lead(begin) {in_day}), day_after) AS next_begin",
    )
    return ordered.groupBy("athlete_id", "year").agg(
        F.expr(f"sum(micros) / {float(MICROS_PER_HOUR)}D AS recorded_hours"),
        F.expr(f"sum(greatest(0L, finish - greatest(begin, covered_to))) / {float(MICROS_PER_HOUR)}D AS covered_hours"),
        F.expr("count_if(coalesce(covered_to > begin, false) OR coalesce(next_begin < finish, false)) AS overlapping_activities"),
    )
