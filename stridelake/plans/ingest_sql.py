"""Reference SQL (DuckDB) for the canonical activity table."""

from stridelake.plans.sql_common import ACTIVITIES_CTE, with_ctes

ACTIVITY_INGEST = with_ctes(ACTIVITIES_CTE, body="""
SELECT athlete_id, activity_id, year, month, date, day_of_year, start_time, sport,
       duration / 3600 AS duration_hours, coalesce(distance, 0) / 1000 AS distance_km,
       coalesce(calories, 0) AS calories, coalesce(elevationGain, 0) AS elevation_gain,
       coalesce(averageSpeed, 0) * 3.6 AS speed_kmh
FROM a
""")

YEAR_EXPORT_IMPORT = """
WITH listed AS (
  SELECT athlete_id, year, unnest(CAST(body AS JSON[])) AS j
  FROM (SELECT * FROM year_exports WHERE json_valid(body) AND json_type(body) = 'ARRAY')
)
SELECT athlete_id, CAST(CAST(j->>'activityId' AS DOUBLE) AS BIGINT) AS activity_id, year, j->>'activityName' AS name,
       strptime(j->>'startTimeLocal', '%Y-%m-%d %H:%M:%S') AS start_time,
       CASE j->'activityType'->>'typeKey'
         WHEN 'basketball' THEN 'Basketball' WHEN 'road_biking' THEN 'Cycling' WHEN 'gravel_cycling' THEN 'Cycling'
         WHEN 'cycling' THEN 'Commuting (Bike)' WHEN 'running' THEN 'Running' WHEN 'strength_training' THEN 'Strength'
         WHEN 'virtual_ride' THEN 'Virtual Cycling' WHEN 'walking' THEN 'Walking/Hiking' WHEN 'hiking' THEN 'Walking/Hiking'
         ELSE 'Other' END AS sport,
       CAST(j->>'duration' AS DOUBLE) / 3600 AS duration_hours,
       coalesce(CAST(j->>'distance' AS DOUBLE), 0) / 1000 AS distance_km,
       coalesce(CAST(j->>'calories' AS DOUBLE), 0) AS calories,
       coalesce(CAST(j->>'elevationGain' AS DOUBLE), 0) AS elevation_gain,
       coalesce(CAST(j->>'averageSpeed' AS DOUBLE), 0) * 3.6 AS speed_kmh
FROM listed
"""
