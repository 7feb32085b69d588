"""Training documents in Markdown, one per athlete-year or athlete.

A document opens with the year in one sentence and goes on with tables. Each
is a column expression over one row of figures, so documents are rendered
where the rows are; ``concat_ws`` leaves out lines that are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.labels import fixed_sql
from stridelake.operators.activities import KEY
from stridelake.operators.compare import top_sport_comparison, year_comparison
from stridelake.operators.review import year_review_detail


def _lines(*parts: str) -> str:
    """SQL that puts the parts on lines of their own; null parts are skipped."""
    return f"concat_ws('\\n', {', '.join(parts)})"


def _row(*cells: str) -> str:
    """SQL for a table row; null if a cell is."""
    return "concat('| ', " + ", ' | ', ".join(cells) + ", ' |')"


def review_documents(activities: DataFrame) -> DataFrame:
    """One document per athlete and year: the year in a sentence, weekly averages, and its records.

    The records table names the value, sport and date of the longest and
    farthest activities, the one with most calories, and the fastest ride of
    50 km or more, as far as the year has them.
    """
    days = "day(last_day(make_date(year, 2, 1))) + 337"
    weeks = f"(({days}) / 7.0D)"

    def record(name: str, value: str, of: str, present: str, sport: str) -> str:
        return f"if({present}, {_row(repr(name), value, sport, f'cast({of}.date AS string)')}, null)"

    text = _lines(
        "concat('# Training in ', year)",
        "''",
        f"concat('Athlete ', athlete_id, ' was active on ', {days} - rest_days, ' of ', {days}, ' days, at most ', active_streak, ' in a row.')",
        "''",
        "'| | Whole year | Per week |'",
        "'| --- | ---: | ---: |'",
        _row("'Activities'", "activities", fixed_sql(f"activities / {weeks}", 1)),
        _row("'Hours'", fixed_sql("hours", 1), fixed_sql(f"hours / {weeks}", 1)),
        _row("'Kilometres'", fixed_sql("km", 0), fixed_sql(f"km / {weeks}", 1)),
        _row("'Metres climbed'", fixed_sql("elevation_m", 0), fixed_sql(f"elevation_m / {weeks}", 0)),
        _row("'Active kcal'", fixed_sql("calories", 0), fixed_sql(f"calories / {weeks}", 0)),
        "''",
        "'| Record | Value | Sport | Date |'",
        "'| --- | ---: | --- | --- |'",
        record("Longest", f"concat({fixed_sql('-longest.neg', 1)}, ' h')", "longest", "longest IS NOT NULL", "longest.sport"),
        record("Farthest", f"concat({fixed_sql('-farthest.neg', 1)}, ' km')", "farthest", "farthest.neg < 0", "farthest.sport"),
        record("Most calories", f"concat({fixed_sql('-most_calories.neg', 0)}, ' kcal')", "most_calories", "most_calories IS NOT NULL", "''"),
        record("Fastest 50 km ride", f"concat({fixed_sql('fastest_ride.speed_kmh', 1)}, ' km/h')", "fastest_ride", "fastest_ride IS NOT NULL", "''"),
    )
    return year_review_detail(activities).select(*KEY, F.expr(text).alias("markdown"))


# Metrics of the two comparison tables, with decimals.
VOLUME = {"Hours": 1, "Activities": 0, "Distance km": 0, "Elevation m": 0, "Calories": 0}
REGULARITY = {"Rest days": 0, "Longest active streak": 0, "Longest rest streak": 0}


def comparison_documents(activities: DataFrame, y1: int, y2: int) -> DataFrame:
    """One document per athlete with both years: volume, regularity, and the top sports side by side.

    The sports share one table, a row each, with hours, sessions and
    kilometres of either year and the change in hours.
    """

    def figures(df: DataFrame, keys: list[str]) -> DataFrame:
        entry = F.struct("metric", F.struct(F.coalesce("value1", F.lit(0.0)).alias("a"), F.coalesce("value2", F.lit(0.0)).alias("b"), "label"))
        return df.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("m"))

    def metric_row(name: str, decimals: int) -> str:
        return _row(f"'{name}'", fixed_sql(f"m['{name}'].a", decimals), fixed_sql(f"m['{name}'].b", decimals), f"m['{name}'].label")

    def pair(name: str, decimals: int) -> str:
        a, b = (fixed_sql(f"coalesce(m['{name}'].{side}, 0.0D)", decimals) for side in "ab")
        return f"concat({a}, ' → ', {b})"

    sports = figures(top_sport_comparison(activities, y1, y2), ["athlete_id", "rank", "sport"])
    row = _row("sport", pair("Hours", 1), pair("Activities", 0), pair("Distance km", 0), "coalesce(m['Hours'].label, '')")
    sports = sports.selectExpr("athlete_id", f"struct(rank, {row} AS line) AS row").groupBy("athlete_id")
    sports = sports.agg(F.expr("array_join(transform(array_sort(collect_list(row)), r -> r.line), '\\n')").alias("sports"))
    heading = [f"'| | {y1} | {y2} | Change |'", "'| --- | ---: | ---: | ---: |'"]
    text = _lines(
        f"'# {y1} and {y2} side by side'", "''", "concat('Athlete ', athlete_id)",
        "''", "'## Volume'", "''", *heading, *(metric_row(*m) for m in VOLUME.items()),
        "''", "'## Regularity'", "''", *heading, *(metric_row(*m) for m in REGULARITY.items()),
        "''", "'## Sports with most hours'", "''",
        "'| Sport | Hours | Sessions | Kilometres | Change in hours |'", "'| --- | --- | --- | --- | ---: |'", "sports",
    )
    core = figures(year_comparison(activities, y1, y2), ["athlete_id"])
    return core.join(sports, "athlete_id", "left").selectExpr("athlete_id", f"{text} AS markdown")
