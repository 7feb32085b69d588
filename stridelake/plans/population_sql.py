"""Reference SQL (DuckDB) for the population and data-quality jobs."""

from stridelake.plans.sql_common import ACTIVITIES_CTE, CALENDAR_CTE, PIECES_CTE, with_ctes

POPULATION_HOURS_LEADERBOARD = with_ctes(ACTIVITIES_CTE, body="""
SELECT year, CAST(rank AS INTEGER) AS rank, athlete_id, hours, activities FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY hours DESC, athlete_id) AS rank FROM (
    SELECT athlete_id, year, coalesce(sum(duration), 0) / 3600 AS hours, count(*) AS activities
    FROM a GROUP BY athlete_id, year))
WHERE rank <= 100
""")

STREAK_LEADERBOARD = with_ctes(ACTIVITIES_CTE, CALENDAR_CTE, body="""
SELECT year, CAST(rank AS INTEGER) AS rank, athlete_id, CAST(len AS INTEGER) AS streak_days FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY len DESC, athlete_id) AS rank
  FROM active_streaks)
WHERE rank <= 100
""")

SPORT_POPULARITY_BY_YEAR = with_ctes(ACTIVITIES_CTE, body="""
SELECT year, sport, athletes, activities, hours,
       CASE WHEN sum(hours) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE hours / sum(hours) OVER (PARTITION BY year) END AS share
FROM (SELECT year, sport, count(DISTINCT athlete_id) AS athletes, count(*) AS activities,
             coalesce(sum(duration), 0) / 3600 AS hours
      FROM a GROUP BY year, sport)
""")

POPULATION_HEATMAP = with_ctes(ACTIVITIES_CTE, PIECES_CTE, body="""
SELECT y.year, CAST(w.range AS INTEGER) AS weekday, CAST(h.range AS INTEGER) AS hour,
       coalesce(sum(p.hours), 0) AS hours, count(DISTINCT p.athlete_id) AS athletes
FROM (SELECT DISTINCT year FROM a) y CROSS JOIN range(7) w CROSS JOIN range(24) h
LEFT JOIN pieces p ON p.year = y.year AND p.weekday = w.range AND p.hour = h.range
GROUP BY ALL
""")

WEEKLY_TRAINING_HOURS = with_ctes(ACTIVITIES_CTE, body="""
SELECT athlete_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
       coalesce(sum(duration), 0) / 3600 AS hours, count(*) AS activities,
       coalesce(sum(distance), 0) / 1000 AS km
FROM a GROUP BY ALL
""")

ACTIVITY_QUALITY_REPORT = with_ctes(ACTIVITIES_CTE, """
raw_counts AS (
  SELECT athlete_id, CAST(year(strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS year,
         count(*) AS rows, count(DISTINCT activity_id) AS distinct_activities
  FROM activity_records GROUP BY ALL
),
field_counts AS (
  SELECT athlete_id, year,
         count(*) FILTER (WHERE duration IS NULL) AS null_duration,
         count(*) FILTER (WHERE duration <= 0) AS zero_duration,
         count(*) FILTER (WHERE duration > 86400) AS over_day,
         count(*) FILTER (WHERE type_key IS NULL) AS no_type,
         count(*) FILTER (WHERE type_key IS NOT NULL AND type_key NOT IN
           ('basketball', 'road_biking', 'gravel_cycling', 'cycling', 'running',
            'strength_training', 'virtual_ride', 'walking', 'hiking')) AS unknown_type,
         count(*) FILTER (WHERE calories IS NULL) AS no_calories
  FROM a GROUP BY ALL
)""", body="""
SELECT r.athlete_id, r.year, r.rows, r.distinct_activities, r.rows - r.distinct_activities AS repeated_rows,
       f.null_duration, f.zero_duration, f.over_day, f.no_type, f.unknown_type, f.no_calories
FROM raw_counts r JOIN field_counts f USING (athlete_id, year)
""")

LATE_ACTIVITY_REPORT = with_ctes(ACTIVITIES_CTE, body="""
SELECT a.athlete_id, a.year, a.activity_id, c.cached_at, a.fetched_at,
       CAST((epoch_us(a.fetched_at) - epoch_us(c.cached_at)) // 86400000000 AS INTEGER) AS lag_days
FROM a JOIN (SELECT DISTINCT athlete_id, year, cached_at FROM cached_years) c
  ON a.athlete_id = c.athlete_id AND a.year = c.year
WHERE a.fetched_at > c.cached_at
""")

CALORIE_RATE_FIT = with_ctes(ACTIVITIES_CTE, """
pts AS (SELECT sport, duration / 3600 AS h, calories AS c FROM a
        WHERE duration > 0 AND calories IS NOT NULL),
fit AS (SELECT sport, count(*) AS n, sum(c * h) / sum(h * h) AS rate FROM pts GROUP BY sport)""",
body="""
SELECT fit.sport, fit.n, fit.rate, sqrt(avg((pts.c - fit.rate * pts.h) * (pts.c - fit.rate * pts.h))) AS rmse
FROM fit JOIN pts USING (sport) GROUP BY fit.sport, fit.n, fit.rate
""")

ATHLETE_PERCENTILES = with_ctes(ACTIVITIES_CTE, """
t AS (
  SELECT athlete_id, year, coalesce(sum(duration), 0) / 3600 AS hours, coalesce(sum(distance), 0) / 1000 AS km,
         coalesce(sum(elevationGain), 0) AS elevation_m, coalesce(sum(calories), 0) AS calories,
         count(*) OVER (PARTITION BY year) AS athletes
  FROM a GROUP BY athlete_id, year
)""", body="""
SELECT athlete_id, year, athletes,
       hours, CASE WHEN athletes > 1 THEN 100.0::DOUBLE * (rank() OVER (PARTITION BY year ORDER BY hours) - 1) / (athletes - 1) END AS hours_percentile,
       km, CASE WHEN athletes > 1 THEN 100.0::DOUBLE * (rank() OVER (PARTITION BY year ORDER BY km) - 1) / (athletes - 1) END AS km_percentile,
       elevation_m, CASE WHEN athletes > 1 THEN 100.0::DOUBLE * (rank() OVER (PARTITION BY year ORDER BY elevation_m) - 1) / (athletes - 1) END AS elevation_percentile,
       calories, CASE WHEN athletes > 1 THEN 100.0::DOUBLE * (rank() OVER (PARTITION BY year ORDER BY calories) - 1) / (athletes - 1) END AS calories_percentile
FROM t
""")

TRAINING_VOLUME_TOTALS = with_ctes(ACTIVITIES_CTE, body="""
SELECT year, month, type_key, grouping(year) = 1 AS all_years, grouping(month) = 1 AS all_months, grouping(type_key) = 1 AS all_types,
       count(DISTINCT athlete_id) AS athletes, count(*) AS activities, coalesce(sum(duration), 0) / 3600 AS hours,
       coalesce(sum(distance), 0) / 1000 AS km, coalesce(sum(calories), 0) AS calories
FROM a GROUP BY CUBE (year, month, type_key)
""")
