"""Reference SQL (DuckDB) for the streaming totals: the batch totals they must equal."""

from stridelake.plans.sql_common import ACTIVITIES_CTE, with_ctes

STREAMING_ANNUAL_TOTALS = with_ctes(ACTIVITIES_CTE, body="""
SELECT athlete_id, year, coalesce(sum(duration), 0) / 3600 AS hours, count(*) AS activities,
       coalesce(sum(distance), 0) / 1000 AS km, coalesce(sum(calories), 0) AS calories
FROM a GROUP BY athlete_id, year
""")

STREAMING_DAILY_CALORIES = with_ctes(ACTIVITIES_CTE, body="""
SELECT athlete_id, date, coalesce(sum(calories), 0) AS calories, count(*) AS activities
FROM a GROUP BY athlete_id, date
""")

LIVE_STREAKS = with_ctes(ACTIVITIES_CTE, """
d AS (SELECT DISTINCT athlete_id, date FROM a),
r AS (
  SELECT athlete_id, min(date) AS first, max(date) AS last, CAST(count(*) AS INTEGER) AS len
  FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY date) AS INTEGER) AS g FROM d)
  GROUP BY athlete_id, g
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY len DESC, first) AS by_length,
         row_number() OVER (PARTITION BY athlete_id ORDER BY first DESC) AS by_date,
         first - lag(last) OVER (PARTITION BY athlete_id ORDER BY first) - 1 AS rest
  FROM r
)""", body="""
SELECT athlete_id, CAST(sum(len) AS BIGINT) AS active_days,
       max(len) FILTER (WHERE by_length = 1) AS longest_days, max(first) FILTER (WHERE by_length = 1) AS longest_start,
       max(len) FILTER (WHERE by_date = 1) AS latest_days, max(first) FILTER (WHERE by_date = 1) AS latest_start,
       CAST(coalesce(max(rest), 0) AS INTEGER) AS longest_rest_days
FROM n GROUP BY athlete_id
""")
