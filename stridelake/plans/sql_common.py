"""Shared pieces of the reference SQL used to check the jobs with DuckDB.

The statements read the raw tables as views named after them and restate
each job's definition independently of the Spark plan (dense calendars where
the job uses gaps and islands, explicit unions where it uses struct minima).
"""

# Distinct activities with parsed wall-clock start, calendar parts and the
# sport label of each exact type key.
ACTIVITIES_CTE = """
acts AS (
  SELECT DISTINCT ON (activity_id) * FROM activity_records
),
a AS (
  SELECT athlete_id, activity_id,
         strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS start_time,
         CAST(strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
         CAST(year(strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS year,
         CAST(month(strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS month,
         CAST(dayofyear(strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS day_of_year,
         activityType.typeKey AS type_key,
         CASE activityType.typeKey
           WHEN 'basketball' THEN 'Basketball'
           WHEN 'road_biking' THEN 'Cycling'
           WHEN 'gravel_cycling' THEN 'Cycling'
           WHEN 'cycling' THEN 'Commuting (Bike)'
           WHEN 'running' THEN 'Running'
           WHEN 'strength_training' THEN 'Strength'
           WHEN 'virtual_ride' THEN 'Virtual Cycling'
           WHEN 'walking' THEN 'Walking/Hiking'
           WHEN 'hiking' THEN 'Walking/Hiking'
           ELSE 'Other' END AS sport,
         duration, distance, calories, elevationGain, averageSpeed, fetched_at
  FROM acts
)"""

# Every calendar day of each athlete-year with activities, flagged active.
CALENDAR_CTE = """
ay AS (SELECT DISTINCT athlete_id, year FROM a),
cal AS (
  SELECT athlete_id, year,
         CAST(unnest(generate_series(make_date(year, 1, 1)::TIMESTAMP,
                                     make_date(year, 12, 31)::TIMESTAMP,
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM ay
),
flags AS (
  SELECT c.athlete_id, c.year, c.d, ad.date IS NOT NULL AS active
  FROM cal c
  LEFT JOIN (SELECT DISTINCT athlete_id, year, date FROM a) ad
    ON c.athlete_id = ad.athlete_id AND c.year = ad.year AND c.d = ad.date
),
active_runs AS (
  SELECT athlete_id, year, count(*) AS len, min(d) AS start FROM (
    SELECT *, sum(CASE WHEN active THEN 0 ELSE 1 END)
                OVER (PARTITION BY athlete_id, year ORDER BY d) AS g
    FROM flags) WHERE active GROUP BY athlete_id, year, g
),
active_streaks AS (
  SELECT athlete_id, year, len, start FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, year ORDER BY len DESC, start) AS rn
    FROM active_runs) WHERE rn = 1
),
rest_streaks AS (
  SELECT athlete_id, year, max(len) AS len FROM (
    SELECT athlete_id, year, g, count(*) AS len FROM (
      SELECT *, sum(CASE WHEN active THEN 1 ELSE 0 END)
                  OVER (PARTITION BY athlete_id, year ORDER BY d) AS g
      FROM flags) WHERE NOT active GROUP BY athlete_id, year, g)
  GROUP BY athlete_id, year
),
day_counts AS (
  SELECT athlete_id, year, count(*) AS days_in_year,
         count(*) FILTER (WHERE active) AS active_days
  FROM flags GROUP BY athlete_id, year
)"""

# Pieces of each activity cut at clock hours, in wall-clock microseconds.
PIECES_CTE = """
spans AS (
  SELECT athlete_id, activity_id, year, sport,
         epoch_us(start_time) AS s,
         epoch_us(start_time) + CAST(round(duration * 1e6) AS BIGINT) AS e
  FROM a WHERE duration > 0
),
hrs AS (
  SELECT athlete_id, activity_id, year, sport, s, e,
         unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h
  FROM spans WHERE e > s
),
pieces AS (
  SELECT athlete_id, activity_id, year, sport,
         make_timestamp(greatest(s, h * 3600000000)) AS piece_start,
         CAST(isodow(make_timestamp(greatest(s, h * 3600000000))) - 1 AS INTEGER) AS weekday,
         CAST(hour(make_timestamp(greatest(s, h * 3600000000))) AS INTEGER) AS hour,
         (least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000)) / 3600000000.0 AS hours
  FROM hrs
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body
