"""Reference SQL (DuckDB) for the two-year comparison jobs (2024 vs 2025)."""

from stridelake.plans.sql_common import ACTIVITIES_CTE, CALENDAR_CTE, with_ctes

_BOTH = """
both_years AS (
  SELECT athlete_id FROM a WHERE year IN (2024, 2025)
  GROUP BY athlete_id HAVING count(DISTINCT year) = 2
),
b AS (SELECT * FROM a WHERE year IN (2024, 2025) AND athlete_id IN (SELECT athlete_id FROM both_years))"""

_LABEL = """
  CASE WHEN value1 = 0 THEN NULL ELSE (value2 - value1) / value1 * 100 END AS delta_pct,
  CASE WHEN value1 = 0 THEN '+∞%'
       WHEN (value2 - value1) / value1 * 100 > 0 THEN '+' || printf('%.1f', (value2 - value1) / value1 * 100) || '%'
       ELSE printf('%.1f', (value2 - value1) / value1 * 100) || '%' END AS label"""

ATHLETES_WITH_BOTH_YEARS = with_ctes(ACTIVITIES_CTE, body="""
SELECT athlete_id, count(*) FILTER (WHERE year = 2024) AS activities1,
       count(*) FILTER (WHERE year = 2025) AS activities2
FROM a GROUP BY athlete_id
HAVING count(*) FILTER (WHERE year = 2024) > 0 AND count(*) FILTER (WHERE year = 2025) > 0
""")

YEAR_COMPARISON = with_ctes(ACTIVITIES_CTE, _BOTH, CALENDAR_CTE, """
per_year AS (
  SELECT t.athlete_id, t.year, t.hours, t.activities, t.km, t.elevation_m, t.calories,
         dc.days_in_year - dc.active_days AS rest_days, s.len AS active_streak,
         coalesce(r.len, 0) AS rest_streak
  FROM (SELECT athlete_id, year, coalesce(sum(duration), 0) / 3600 AS hours, count(*) AS activities,
               coalesce(sum(distance), 0) / 1000 AS km, coalesce(sum(elevationGain), 0) AS elevation_m,
               coalesce(sum(calories), 0) AS calories
        FROM b GROUP BY athlete_id, year) t
  JOIN day_counts dc USING (athlete_id, year)
  JOIN active_streaks s USING (athlete_id, year)
  LEFT JOIN rest_streaks r USING (athlete_id, year)
),
long AS (
  UNPIVOT (SELECT athlete_id, year,
                  CAST(hours AS DOUBLE) AS "Hours", CAST(activities AS DOUBLE) AS "Activities",
                  CAST(km AS DOUBLE) AS "Distance km", CAST(elevation_m AS DOUBLE) AS "Elevation m",
                  CAST(calories AS DOUBLE) AS "Calories", CAST(rest_days AS DOUBLE) AS "Rest days",
                  CAST(active_streak AS DOUBLE) AS "Longest active streak",
                  CAST(rest_streak AS DOUBLE) AS "Longest rest streak"
           FROM per_year)
  ON COLUMNS(* EXCLUDE (athlete_id, year)) INTO NAME metric VALUE value
),
pairs AS (
  SELECT l1.athlete_id, l1.metric, l1.value AS value1, l2.value AS value2
  FROM long l1 JOIN long l2 ON l1.athlete_id = l2.athlete_id AND l1.metric = l2.metric
  WHERE l1.year = 2024 AND l2.year = 2025
)""", body="SELECT athlete_id, metric, value1, value2," + _LABEL + " FROM pairs")

_SPORT_YEAR = """
sy AS (
  SELECT athlete_id, year, sport, coalesce(sum(duration), 0) / 3600 AS hours,
         count(*) AS activities, coalesce(sum(distance), 0) / 1000 AS km,
         coalesce(sum(elevationGain), 0) AS elevation_m, coalesce(sum(calories), 0) AS calories
  FROM b GROUP BY athlete_id, year, sport
),
top AS (
  SELECT * FROM (
    SELECT athlete_id, sport, hours,
           row_number() OVER (PARTITION BY athlete_id ORDER BY hours DESC, sport) AS rank
    FROM (SELECT athlete_id, sport, coalesce(sum(duration), 0) / 3600 AS hours
          FROM b GROUP BY athlete_id, sport))
  WHERE rank <= 5
)"""

SPORT_YEAR_METRICS = with_ctes(ACTIVITIES_CTE, body="""
SELECT athlete_id, year, sport, coalesce(sum(duration), 0) / 3600 AS hours, count(*) AS activities,
       coalesce(sum(duration), 0) / 3600 / count(*) AS avg_hours,
       coalesce(sum(distance), 0) / 1000 AS km, coalesce(sum(elevationGain), 0) AS elevation_m,
       coalesce(sum(calories), 0) AS calories
FROM a GROUP BY athlete_id, year, sport
""")

TOP_SPORTS = with_ctes(ACTIVITIES_CTE, _BOTH, _SPORT_YEAR, body="""
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, sport, hours FROM top
""")

TOP_SPORT_COMPARISON = with_ctes(ACTIVITIES_CTE, _BOTH, _SPORT_YEAR, """
vals AS (
  SELECT t.athlete_id, t.sport, CAST(t.rank AS INTEGER) AS rank,
         coalesce(s1.hours, 0) AS h1, coalesce(s2.hours, 0) AS h2,
         coalesce(s1.activities, 0) AS n1, coalesce(s2.activities, 0) AS n2,
         coalesce(s1.hours / s1.activities, 0) AS a1, coalesce(s2.hours / s2.activities, 0) AS a2,
         coalesce(s1.km, 0) AS k1, coalesce(s2.km, 0) AS k2,
         coalesce(s1.elevation_m, 0) AS e1, coalesce(s2.elevation_m, 0) AS e2,
         coalesce(s1.calories, 0) AS c1, coalesce(s2.calories, 0) AS c2
  FROM top t
  LEFT JOIN sy s1 ON s1.athlete_id = t.athlete_id AND s1.sport = t.sport AND s1.year = 2024
  LEFT JOIN sy s2 ON s2.athlete_id = t.athlete_id AND s2.sport = t.sport AND s2.year = 2025
),
long AS (
  SELECT athlete_id, sport, rank, 'Hours' AS metric, h1 AS value1, h2 AS value2 FROM vals
  UNION ALL SELECT athlete_id, sport, rank, 'Activities', CAST(n1 AS DOUBLE), CAST(n2 AS DOUBLE) FROM vals
  UNION ALL SELECT athlete_id, sport, rank, 'Avg hours', a1, a2 FROM vals
  UNION ALL SELECT athlete_id, sport, rank, 'Distance km', k1, k2 FROM vals
  UNION ALL SELECT athlete_id, sport, rank, 'Elevation m', e1, e2 FROM vals
  UNION ALL SELECT athlete_id, sport, rank, 'Calories', c1, c2 FROM vals
)""", body="SELECT athlete_id, sport, rank, metric, value1, value2," + _LABEL + " FROM long WHERE value1 + value2 > 0")

_MIX = """
sh AS (
  SELECT athlete_id, year, sport, coalesce(sum(duration), 0) / 3600 AS hours
  FROM b GROUP BY athlete_id, year, sport
),
shares AS (
  SELECT *, CASE WHEN sum(hours) OVER (PARTITION BY athlete_id, year) = 0 THEN NULL
                 ELSE hours / sum(hours) OVER (PARTITION BY athlete_id, year) END AS share
  FROM sh
),
kept AS (SELECT DISTINCT athlete_id, sport FROM shares WHERE share >= 0.05),
labels AS (
  SELECT athlete_id, sport FROM kept
  UNION SELECT athlete_id, 'Other' FROM both_years
),
yrs AS (SELECT 2024 AS year UNION ALL SELECT 2025)"""


def _mix(other_expr: str) -> str:
    return with_ctes(ACTIVITIES_CTE, _BOTH, _MIX, f"""
cells AS (
  SELECT l.athlete_id, CAST(y.year AS INTEGER) AS year, l.sport,
         CASE WHEN l.sport <> 'Other'
              THEN coalesce((SELECT hours FROM sh WHERE sh.athlete_id = l.athlete_id AND sh.year = y.year AND sh.sport = l.sport), 0)
              ELSE {other_expr} END AS hours
  FROM labels l, yrs y
)""", body="""
SELECT athlete_id, year, sport, hours,
       CASE WHEN sum(hours) OVER (PARTITION BY athlete_id, year) = 0 THEN NULL
            ELSE 100 * hours / sum(hours) OVER (PARTITION BY athlete_id, year) END AS percent
FROM cells
""")


_NOT_KEPT = """coalesce((SELECT sum(hours) FROM sh WHERE sh.athlete_id = l.athlete_id AND sh.year = y.year
                        AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.athlete_id = sh.athlete_id AND k.sport = sh.sport)), 0)"""

SPORT_MIX_SHIFT = _mix(_NOT_KEPT)

SPORT_MIX_SHIFT_MERGE = _mix(
    _NOT_KEPT
    + """ + coalesce((SELECT hours FROM sh WHERE sh.athlete_id = l.athlete_id AND sh.year = y.year
                     AND sh.sport = 'Other'
                     AND EXISTS (SELECT 1 FROM kept k WHERE k.athlete_id = l.athlete_id AND k.sport = 'Other')), 0)"""
)

_WORKOUT_DAYS = """
wd AS (
  SELECT athlete_id, year, date, coalesce(sum(calories), 0) AS calories
  FROM b GROUP BY athlete_id, year, date HAVING coalesce(sum(calories), 0) > 0
)"""

WORKOUT_DAY_CALORIES = with_ctes(ACTIVITIES_CTE, _BOTH, _WORKOUT_DAYS, body="""
SELECT athlete_id, year, date, calories FROM wd
""")

CALORIE_BOX_STATS = with_ctes(ACTIVITIES_CTE, _BOTH, _WORKOUT_DAYS, """
q AS (
  SELECT athlete_id, year, count(*) AS n,
         quantile_cont(calories, 0.25) AS q1, quantile_cont(calories, 0.5) AS median,
         quantile_cont(calories, 0.75) AS q3
  FROM wd GROUP BY athlete_id, year
),
w AS (
  SELECT q.*, min(wd.calories) FILTER (WHERE wd.calories >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(wd.calories) FILTER (WHERE wd.calories <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q JOIN wd USING (athlete_id, year) GROUP BY ALL
)""", body="""
SELECT w.athlete_id, w.year, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM wd WHERE wd.athlete_id = w.athlete_id AND wd.year = w.year
          AND (wd.calories < w.whisker_low OR wd.calories > w.whisker_high)) AS outliers
FROM w
""")

MONTHLY_HOURS_TWO_YEARS = with_ctes(ACTIVITIES_CTE, _BOTH, body="""
SELECT t.athlete_id, CAST(m.month AS INTEGER) AS month,
       CASE WHEN count(b.activity_id) > 0 THEN coalesce(sum(b.duration) FILTER (WHERE b.year = 2024), 0) / 3600 END AS hours1,
       CASE WHEN count(b.activity_id) > 0 THEN coalesce(sum(b.duration) FILTER (WHERE b.year = 2025), 0) / 3600 END AS hours2
FROM both_years t
CROSS JOIN (SELECT range + 1 AS month FROM range(12)) m
LEFT JOIN b ON b.athlete_id = t.athlete_id AND b.month = m.month
GROUP BY t.athlete_id, m.month
""")

CUMULATIVE_HOURS = with_ctes(ACTIVITIES_CTE, _BOTH, body="""
SELECT athlete_id, year, day_of_year,
       sum(sec) OVER (PARTITION BY athlete_id, year ORDER BY day_of_year
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 3600 AS cum_hours
FROM (
  SELECT t.athlete_id, CAST(y.year AS INTEGER) AS year, CAST(d.day AS INTEGER) AS day_of_year,
         coalesce(sum(b.duration), 0) AS sec
  FROM both_years t
  CROSS JOIN (SELECT 2024 AS year UNION ALL SELECT 2025) y
  CROSS JOIN (SELECT range + 1 AS day FROM range(365)) d
  LEFT JOIN b ON b.athlete_id = t.athlete_id AND b.year = y.year AND b.day_of_year = d.day
  GROUP BY ALL)
""")

RIDE_POINTS = with_ctes(ACTIVITIES_CTE, _BOTH, body="""
SELECT athlete_id, activity_id, year, coalesce(distance, 0) / 1000 AS km,
       coalesce(elevationGain, 0) AS elevation_m
FROM b WHERE type_key IN ('road_biking', 'gravel_cycling')
""")
