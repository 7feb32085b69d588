"""Reference SQL (DuckDB) for the year-review jobs, used by the tests."""

from stridelake.plans.sql_common import ACTIVITIES_CTE, CALENDAR_CTE, PIECES_CTE, with_ctes

ANNUAL_TOTALS = with_ctes(ACTIVITIES_CTE, body="""
SELECT athlete_id, year,
       coalesce(sum(duration), 0) / 3600 AS hours,
       count(*) AS activities,
       coalesce(sum(distance), 0) / 1000 AS km,
       coalesce(sum(elevationGain), 0) AS elevation_m,
       coalesce(sum(calories), 0) AS calories
FROM a GROUP BY athlete_id, year
""")

REST_DAYS = with_ctes(ACTIVITIES_CTE, CALENDAR_CTE, body="""
SELECT athlete_id, year, CAST(days_in_year AS INTEGER) AS days_in_year,
       CAST(active_days AS INTEGER) AS active_days,
       CAST(days_in_year - active_days AS INTEGER) AS rest_days
FROM day_counts
""")

LONGEST_ACTIVE_STREAK = with_ctes(ACTIVITIES_CTE, CALENDAR_CTE, body="""
SELECT athlete_id, year, CAST(len AS INTEGER) AS streak_days, start AS streak_start
FROM active_streaks
""")

LONGEST_REST_STREAK = with_ctes(ACTIVITIES_CTE, CALENDAR_CTE, body="""
SELECT ay.athlete_id, ay.year, CAST(coalesce(r.len, 0) AS INTEGER) AS rest_streak
FROM ay LEFT JOIN rest_streaks r ON ay.athlete_id = r.athlete_id AND ay.year = r.year
""")

_HIGHLIGHT_ROWS = """
measures AS (
  SELECT athlete_id, year, 'duration' AS measure, activity_id, date, sport,
         duration / 3600 AS value, start_time FROM a WHERE duration IS NOT NULL
  UNION ALL
  SELECT athlete_id, year, 'distance', activity_id, date, sport,
         coalesce(distance, 0) / 1000, start_time FROM a
  UNION ALL
  SELECT athlete_id, year, 'calories', activity_id, date, sport,
         coalesce(calories, 0), start_time FROM a
),
records AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, year, measure
                                 ORDER BY value DESC, start_time, activity_id) AS rn
    FROM measures) WHERE rn = 1 AND NOT (measure = 'distance' AND value <= 0)
),
rides AS (
  SELECT * FROM (
    SELECT athlete_id, year, activity_id, date, distance / 1000 AS km,
           coalesce(averageSpeed, 0) * 3.6 AS speed_kmh,
           row_number() OVER (PARTITION BY athlete_id, year
                              ORDER BY coalesce(averageSpeed, 0) DESC, start_time, activity_id) AS rn
    FROM a WHERE type_key IN ('road_biking', 'gravel_cycling') AND distance >= 50000)
  WHERE rn = 1
)"""

SEASON_HIGHLIGHTS = with_ctes(ACTIVITIES_CTE, _HIGHLIGHT_ROWS, body="""
SELECT athlete_id, year, measure, activity_id, date, sport, value FROM records
""")

FASTEST_LONG_RIDE = with_ctes(ACTIVITIES_CTE, _HIGHLIGHT_ROWS, body="""
SELECT athlete_id, year, activity_id, date, km, speed_kmh FROM rides
""")

ANNUAL_REVIEW = with_ctes(ACTIVITIES_CTE, CALENDAR_CTE, _HIGHLIGHT_ROWS, body="""
SELECT t.athlete_id, t.year, t.hours, t.activities, t.km, t.elevation_m, t.calories,
       CAST(dc.days_in_year - dc.active_days AS INTEGER) AS rest_days,
       CAST(s.len AS INTEGER) AS active_streak,
       (SELECT activity_id FROM records r WHERE r.athlete_id = t.athlete_id AND r.year = t.year AND r.measure = 'duration') AS longest_activity_id,
       (SELECT activity_id FROM records r WHERE r.athlete_id = t.athlete_id AND r.year = t.year AND r.measure = 'distance') AS farthest_activity_id,
       (SELECT activity_id FROM records r WHERE r.athlete_id = t.athlete_id AND r.year = t.year AND r.measure = 'calories') AS most_calories_activity_id,
       (SELECT speed_kmh FROM rides r WHERE r.athlete_id = t.athlete_id AND r.year = t.year) AS fastest_ride_kmh
FROM (
  SELECT athlete_id, year, coalesce(sum(duration), 0) / 3600 AS hours, count(*) AS activities,
         coalesce(sum(distance), 0) / 1000 AS km, coalesce(sum(elevationGain), 0) AS elevation_m,
         coalesce(sum(calories), 0) AS calories
  FROM a GROUP BY athlete_id, year) t
JOIN day_counts dc ON dc.athlete_id = t.athlete_id AND dc.year = t.year
JOIN active_streaks s ON s.athlete_id = t.athlete_id AND s.year = t.year
""")

_SPORT_SHARES = """
sh AS (
  SELECT athlete_id, year, sport, coalesce(sum(duration), 0) / 3600 AS hours
  FROM a GROUP BY athlete_id, year, sport
),
shares AS (
  SELECT *, CASE WHEN sum(hours) OVER (PARTITION BY athlete_id, year) = 0 THEN NULL
                 ELSE hours / sum(hours) OVER (PARTITION BY athlete_id, year) END AS share
  FROM sh
)"""

SPORT_HOUR_SHARE = with_ctes(ACTIVITIES_CTE, _SPORT_SHARES, body="""
SELECT athlete_id, year, sport, hours, share FROM shares
""")

SPORT_DISTRIBUTION = with_ctes(ACTIVITIES_CTE, _SPORT_SHARES, body="""
SELECT athlete_id, year, sport, hours,
       CASE WHEN sum(hours) OVER (PARTITION BY athlete_id, year) = 0 THEN NULL
            ELSE 100 * hours / sum(hours) OVER (PARTITION BY athlete_id, year) END AS percent
FROM (
  SELECT athlete_id, year, CASE WHEN share >= 0.05 THEN sport ELSE 'Other' END AS sport,
         sum(hours) AS hours
  FROM shares GROUP BY ALL)
""")

DAILY_ACTIVE_CALORIES = with_ctes(ACTIVITIES_CTE, body="""
SELECT athlete_id, year, date, coalesce(sum(calories), 0) AS calories
FROM a GROUP BY athlete_id, year, date
""")

CALORIE_TREND = with_ctes(ACTIVITIES_CTE, CALENDAR_CTE, body="""
SELECT athlete_id, year, date, active, total,
       avg(total) OVER (PARTITION BY athlete_id, year ORDER BY date
                        ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS trend_14d
FROM (
  SELECT c.athlete_id, c.year, c.d AS date, coalesce(dc.cal, 0) AS active,
         coalesce(dc.cal, 0) + 2450 AS total
  FROM cal c LEFT JOIN (
    SELECT athlete_id, year, date, coalesce(sum(calories), 0) AS cal FROM a GROUP BY ALL) dc
  ON c.athlete_id = dc.athlete_id AND c.year = dc.year AND c.d = dc.date)
""")

HOURLY_SPLIT = with_ctes(ACTIVITIES_CTE, PIECES_CTE, body="""
SELECT athlete_id, activity_id, year, piece_start, weekday, hour, hours FROM pieces
""")

_CELLS = """
cells AS (
  SELECT athlete_id, year, weekday, hour, sum(hours) AS hours FROM pieces GROUP BY ALL
),
grid AS (
  SELECT k.athlete_id, k.year, w.weekday, h.hour
  FROM (SELECT DISTINCT athlete_id, year FROM cells) k,
       (SELECT CAST(range AS INTEGER) AS weekday FROM range(7)) w,
       (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
),
heat AS (
  SELECT g.athlete_id, g.year, g.weekday, g.hour,
         CASE WHEN EXISTS (SELECT 1 FROM cells x WHERE x.athlete_id = g.athlete_id
                           AND x.year = g.year AND x.weekday = g.weekday)
              THEN coalesce(c.hours, 0) END AS hours
  FROM grid g LEFT JOIN cells c
    ON c.athlete_id = g.athlete_id AND c.year = g.year AND c.weekday = g.weekday AND c.hour = g.hour
)"""

WEEKDAY_HOUR_HEATMAP = with_ctes(ACTIVITIES_CTE, PIECES_CTE, _CELLS, body="""
SELECT athlete_id, year, weekday, hour, hours FROM heat
""")

WEEKDAY_HOUR_HEATMAP_WIDE = with_ctes(ACTIVITIES_CTE, PIECES_CTE, _CELLS, body="""
SELECT athlete_id, year, weekday,
""" + ",\n".join(
    f"  max(CASE WHEN hour = {h} THEN hours END) AS h{h:02d}" for h in range(24)
) + """
FROM heat GROUP BY athlete_id, year, weekday
""")

MONTHLY_SPORT_HOURS = with_ctes(ACTIVITIES_CTE, body="""
SELECT s.athlete_id, s.year, CAST(m.month AS INTEGER) AS month, s.sport,
       CASE WHEN EXISTS (SELECT 1 FROM a x WHERE x.athlete_id = s.athlete_id
                         AND x.year = s.year AND x.month = m.month)
            THEN coalesce((SELECT sum(coalesce(duration, 0)) FROM a x WHERE x.athlete_id = s.athlete_id
                           AND x.year = s.year AND x.month = m.month AND x.sport = s.sport), 0) / 3600
       END AS hours
FROM (SELECT DISTINCT athlete_id, year, sport FROM a) s,
     (SELECT range + 1 AS month FROM range(12)) m
""")

STREAK_HISTORY = with_ctes(ACTIVITIES_CTE, CALENDAR_CTE, """
runs AS (
  SELECT athlete_id, year, min(d) AS streak_start, max(d) AS streak_end, count(*) AS n FROM (
    SELECT *, sum(CASE WHEN active THEN 0 ELSE 1 END) OVER (PARTITION BY athlete_id, year ORDER BY d) AS g
    FROM flags) WHERE active GROUP BY athlete_id, year, g
)""", body="""
SELECT athlete_id, year, streak_start, streak_end, CAST(n AS INTEGER) AS days FROM runs WHERE n >= 3
""")

SPORT_HEATMAP = with_ctes(ACTIVITIES_CTE, PIECES_CTE, body="""
SELECT athlete_id, year, sport, weekday, hour, sum(hours) AS hours
FROM pieces GROUP BY athlete_id, year, sport, weekday, hour
""")

RECORD_PROGRESSION = with_ctes(ACTIVITIES_CTE, """
tall AS (
  SELECT athlete_id, sport, 'duration' AS measure, activity_id, date, start_time, coalesce(duration / 3600, 0) AS value FROM a
  UNION ALL
  SELECT athlete_id, sport, 'distance', activity_id, date, start_time, coalesce(distance, 0) / 1000 FROM a
  UNION ALL
  SELECT athlete_id, sport, 'calories', activity_id, date, start_time, coalesce(calories, 0) FROM a
),
ranked AS (
  SELECT *, max(value) OVER (PARTITION BY athlete_id, sport, measure ORDER BY start_time, activity_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM tall
)""", body="""
SELECT athlete_id, sport, measure, activity_id, date, value, CASE WHEN best > 0 THEN best END AS previous_best
FROM ranked WHERE value > 0 AND value > coalesce(best, 0)
""")

# Covered time from the boundaries of all spans: a stretch between two
# boundaries counts once if any span is open on it.
DOUBLE_LOGGED_TIME = """
WITH spans AS (
  SELECT activity_id, athlete_id, CAST(year(strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS year,
         epoch_us(strptime(startTimeGMT, '%Y-%m-%d %H:%M:%S')) AS b,
         epoch_us(strptime(startTimeGMT, '%Y-%m-%d %H:%M:%S')) + CAST(round(duration * 1e6) AS BIGINT) AS e
  FROM (SELECT DISTINCT ON (activity_id) * FROM activity_records) WHERE duration > 0
),
edges AS (
  SELECT athlete_id, year, t, sum(d) AS d FROM (
    SELECT athlete_id, year, b AS t, 1 AS d FROM spans UNION ALL SELECT athlete_id, year, e, -1 FROM spans)
  GROUP BY ALL
),
covered AS (
  SELECT athlete_id, year, sum(CASE WHEN open > 0 THEN next - t END) AS us FROM (
    SELECT athlete_id, year, t, lead(t) OVER w AS next, sum(d) OVER w AS open FROM edges
    WINDOW w AS (PARTITION BY athlete_id, year ORDER BY t))
  GROUP BY ALL
),
flagged AS (
  SELECT s.*, EXISTS (SELECT 1 FROM spans o WHERE o.athlete_id = s.athlete_id AND o.year = s.year
                        AND o.activity_id <> s.activity_id AND o.b < s.e AND s.b < o.e) AS shared
  FROM spans s
)
SELECT athlete_id, year, CAST(sum(e - b) AS DOUBLE) / 3.6e9 AS recorded_hours,
       CAST(any_value(us) AS DOUBLE) / 3.6e9 AS covered_hours, count(*) FILTER (WHERE shared) AS overlapping_activities
FROM flagged JOIN covered USING (athlete_id, year) GROUP BY athlete_id, year
"""
