"""Reference SQL (DuckDB) for the session-sync jobs over the 2025 range."""

from stridelake.plans.sql_common import ACTIVITIES_CTE, with_ctes

# Listed event occurrences, one per element of a page's items.
EVENTS_CTE = """
ev AS (
  SELECT page_id, athlete_id, fetched_at, CAST(pos AS INTEGER) AS item_pos,
         item.id AS event_id, item.summary AS summary,
         item.start.dateTime AS start_raw, item."end".dateTime AS end_raw
  FROM (SELECT page_id, athlete_id, fetched_at,
               unnest(range(len(items))) AS pos, unnest(items) AS item
        FROM calendar_pages)
)"""

# New basketball sessions of 2025: keyword, timed, overlapping, not sent,
# the version from the earliest qualifying listing.
SESSIONS_CTE = EVENTS_CTE + """,
q AS (
  SELECT *, CAST(start_raw AS TIMESTAMPTZ) AS start_at, CAST(end_raw AS TIMESTAMPTZ) AS end_at
  FROM (SELECT * FROM ev
        WHERE (contains(summary, '🏀') OR contains(summary, 'Basketballtraining')
               OR contains(summary, 'Basketball') OR contains(summary, 'Training')
               OR contains(summary, '(Heim)') OR contains(summary, '(Auswärts)'))
          AND length(start_raw) > 0 AND length(end_raw) > 0)
),
r AS (
  SELECT * FROM q
  WHERE end_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' AND start_at < TIMESTAMPTZ '2025-12-31 23:59:59+00'
),
v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, event_id
                                 ORDER BY fetched_at, page_id, start_at, summary, end_at, item_pos) AS rn
    FROM r) WHERE rn = 1
),
s AS (
  SELECT * FROM v WHERE NOT EXISTS (
    SELECT 1 FROM sync_ledger l WHERE l.athlete_id = v.athlete_id AND l.event_id = v.event_id)
),
t AS (
  SELECT s.*, timezone('Europe/Berlin', start_at) AS start_local,
         CAST(trunc((epoch_us(end_at) - epoch_us(start_at)) / 1000000) AS BIGINT) AS duration_s,
         CASE WHEN contains(summary, '(Heim)') OR contains(summary, '(Auswärts)') THEN 'SPIEL'
              ELSE 'TRAINING' END AS kind,
         CAST(left(end_raw, 10) AS DATE) AS stress_date
  FROM s
),
wd AS (
  SELECT athlete_id, calendarDate, max(totalAverage.weight) AS weight_raw
  FROM weight_docs GROUP BY athlete_id, calendarDate
),
tw AS (
  SELECT t.*, CAST(t.start_local AS DATE) AS weight_date, t.duration_s / 60 AS minutes,
         coalesce(CASE WHEN wd.weight_raw > 300 THEN wd.weight_raw / 1000 ELSE wd.weight_raw END, 100.0) AS weight_kg
  FROM t LEFT JOIN wd ON wd.athlete_id = t.athlete_id AND wd.calendarDate = CAST(t.start_local AS DATE)
),
pts AS (
  SELECT athlete_id, calendarDate, p[1] AS ts, p[2] AS level
  FROM (SELECT athlete_id, calendarDate, unnest(stressValuesArray) AS p FROM stress_docs)
  WHERE len(p) >= 2 AND p[2] > 0
),
st AS (
  SELECT tw.athlete_id, tw.event_id, count(pts.level) AS sample_count, avg(pts.level) AS mean_stress
  FROM tw LEFT JOIN pts ON pts.athlete_id = tw.athlete_id AND pts.calendarDate = tw.stress_date
     AND pts.ts BETWEEN epoch_ms(tw.end_at) AND epoch_ms(tw.end_at) + 7200000
  GROUP BY tw.athlete_id, tw.event_id
),
full_rows AS (
  SELECT tw.*, st.sample_count, st.mean_stress,
         CAST(CASE WHEN st.sample_count < 10 THEN 1.0 WHEN st.mean_stress > 70 THEN 1.2
              WHEN st.mean_stress > 55 THEN 1.1 WHEN st.mean_stress > 40 THEN 1.0
              WHEN st.mean_stress > 25 THEN 0.9 ELSE 0.8 END AS DOUBLE) AS multiplier,
         CASE WHEN st.sample_count < 10 THEN 'few_samples' WHEN st.mean_stress > 70 THEN 'gt70'
              WHEN st.mean_stress > 55 THEN 'gt55' WHEN st.mean_stress > 40 THEN 'gt40'
              WHEN st.mean_stress > 25 THEN 'gt25' ELSE 'le25' END AS band,
         CASE WHEN kind = 'SPIEL'
              THEN (minutes * 0.35 / 60) * 6 * weight_kg + (minutes * 0.20 / 60) * 10 * weight_kg
                   + (minutes * 0.45 / 60) * 2.5 * weight_kg
              ELSE (minutes / 60) * 8 * weight_kg END AS base_calories
  FROM tw JOIN st USING (athlete_id, event_id)
),
synced AS (
  SELECT *, CAST(trunc(base_calories * multiplier) AS BIGINT) AS final_calories FROM full_rows
)"""

CALENDAR_EVENTS = with_ctes(EVENTS_CTE, body="""
SELECT page_id, item_pos, athlete_id, fetched_at, event_id, summary, start_raw, end_raw,
       start_raw IS NULL OR length(start_raw) = 0 AS all_day
FROM ev
""")

CALENDAR_EVENT_VERSIONS = with_ctes(EVENTS_CTE, body="""
SELECT athlete_id, event_id, summary,
       CASE WHEN length(start_raw) > 0 THEN CAST(start_raw AS TIMESTAMPTZ) END AS start_at,
       CASE WHEN length(end_raw) > 0 THEN CAST(end_raw AS TIMESTAMPTZ) END AS end_at,
       first_seen, listings
FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, event_id ORDER BY fetched_at DESC, page_id DESC, item_pos DESC) AS rn,
         min(fetched_at) OVER (PARTITION BY athlete_id, event_id) AS first_seen,
         count(DISTINCT page_id) OVER (PARTITION BY athlete_id, event_id) AS listings
  FROM ev)
WHERE rn = 1
""")

WEIGHT_BY_DAY = """
SELECT athlete_id, calendarDate AS date, weight_raw,
       CASE WHEN weight_raw > 300 THEN weight_raw / 1000 ELSE weight_raw END AS weight_kg
FROM (SELECT DISTINCT athlete_id, calendarDate, totalAverage.weight AS weight_raw FROM weight_docs)
"""

STRESS_SAMPLES = """
SELECT athlete_id, date, ts_ms, make_timestamptz(ts_ms * 1000) AS ts, level FROM (
  SELECT athlete_id, calendarDate AS date, p[1] AS ts_ms, p[2] AS level
  FROM (SELECT athlete_id, calendarDate, unnest(stressValuesArray) AS p FROM stress_docs)
  WHERE len(p) >= 2)
WHERE ts_ms IS NOT NULL AND level IS NOT NULL
"""

SYNCED_ID_SET = """
SELECT athlete_id, event_id, min(synced_at) AS first_synced_at FROM sync_ledger GROUP BY ALL
"""

SYNC_WINDOW_EVENTS = with_ctes(EVENTS_CTE, body="""
SELECT athlete_id, event_id, summary, start_at, end_at FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, event_id ORDER BY fetched_at DESC, page_id DESC, start_at DESC, summary DESC) AS rn
  FROM (SELECT *, CAST(start_raw AS TIMESTAMPTZ) AS start_at, CAST(end_raw AS TIMESTAMPTZ) AS end_at
        FROM (SELECT * FROM ev WHERE length(start_raw) > 0 AND length(end_raw) > 0
                                 AND fetched_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'))
  WHERE end_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' AND start_at < TIMESTAMPTZ '2025-12-31 23:59:59+00')
WHERE rn = 1
""")

UNSYNCED_BASKETBALL_EVENTS = with_ctes(SESSIONS_CTE, body="""
SELECT athlete_id, event_id, summary, start_at, end_at FROM s
""")

SESSION_TIMING = with_ctes(SESSIONS_CTE, body="""
SELECT athlete_id, event_id, kind, start_local, duration_s, minutes, weight_date, stress_date FROM tw
""")

POST_SESSION_STRESS = with_ctes(SESSIONS_CTE, body="""
SELECT athlete_id, event_id, sample_count, mean_stress FROM st
""")

POST_SESSION_STRESS_TWO_DAY = with_ctes(SESSIONS_CTE, """
w0 AS (
  SELECT tw.athlete_id, tw.event_id, pts.ts, pts.level FROM tw JOIN pts
    ON pts.athlete_id = tw.athlete_id AND pts.calendarDate = tw.stress_date
   AND pts.ts BETWEEN epoch_ms(tw.end_at) AND epoch_ms(tw.end_at) + 7200000
),
w1 AS (
  SELECT tw.athlete_id, tw.event_id, pts.ts, pts.level FROM tw JOIN pts
    ON pts.athlete_id = tw.athlete_id AND pts.calendarDate = tw.stress_date + 1
   AND pts.ts BETWEEN epoch_ms(tw.end_at) AND epoch_ms(tw.end_at) + 7200000
),
both_days AS (
  SELECT * FROM w0
  UNION ALL
  SELECT * FROM w1 WHERE NOT EXISTS (
    SELECT 1 FROM w0 WHERE w0.athlete_id = w1.athlete_id AND w0.event_id = w1.event_id
      AND w0.ts = w1.ts AND w0.level = w1.level)
),
agg AS (
  SELECT tw.athlete_id, tw.event_id, count(b.level) AS sample_count, avg(b.level) AS mean_stress
  FROM tw LEFT JOIN both_days b ON b.athlete_id = tw.athlete_id AND b.event_id = tw.event_id
  GROUP BY tw.athlete_id, tw.event_id
)""", body="""
SELECT athlete_id, event_id, sample_count, mean_stress,
       CAST(CASE WHEN sample_count < 10 THEN 1.0 WHEN mean_stress > 70 THEN 1.2
            WHEN mean_stress > 55 THEN 1.1 WHEN mean_stress > 40 THEN 1.0
            WHEN mean_stress > 25 THEN 0.9 ELSE 0.8 END AS DOUBLE) AS multiplier
FROM agg
""")

STRESS_INTENSITY_MULTIPLIER = with_ctes(SESSIONS_CTE, body="""
SELECT athlete_id, event_id, band, multiplier FROM synced
""")

MULTIPLIER_BAND_COUNTS = with_ctes(SESSIONS_CTE, body="""
SELECT athlete_id, band, count(*) AS sessions FROM synced GROUP BY ALL
""")

SESSION_BASE_CALORIES = with_ctes(SESSIONS_CTE, body="""
SELECT athlete_id, event_id, kind, minutes, weight_kg, base_calories FROM synced
""")

ACTIVITY_PAYLOADS = with_ctes(SESSIONS_CTE, body="""
SELECT athlete_id, event_id, 'basketball' AS type_key, 2 AS access_type_id, 'private' AS access_type_key,
       'Europe/Berlin' AS time_zone, summary AS activity_name, false AS auto_calc_calories,
       strftime(start_local, '%Y-%m-%dT%H:%M:%S.000') AS start_time_local, 0.0::DOUBLE AS distance,
       CAST(duration_s AS DOUBLE) AS duration, CAST(final_calories AS DOUBLE) AS calories
FROM synced
""")

SESSION_SYNC = with_ctes(SESSIONS_CTE, body="""
SELECT athlete_id, event_id, summary, kind, start_local, duration_s, weight_kg, sample_count,
       mean_stress, multiplier, base_calories, final_calories
FROM synced
""")

SYNC_DRY_RUN = SESSION_SYNC

LEDGER_UPDATE = with_ctes(SESSIONS_CTE, body="""
SELECT DISTINCT athlete_id, event_id, false AS newly FROM sync_ledger
UNION ALL
SELECT athlete_id, event_id, true FROM s
""")

SYNC_CALORIE_CHECK = with_ctes(SESSIONS_CTE, """
rec AS (
  SELECT athlete_id, CAST(strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
         count(*) AS n, sum(coalesce(calories, 0)) AS kcal
  FROM (SELECT DISTINCT ON (activity_id) * FROM activity_records)
  WHERE activityType.typeKey = 'basketball' AND startTimeLocal >= '2025-01-01' AND startTimeLocal < '2026-01-01'
  GROUP BY ALL
)""", body="""
SELECT s.athlete_id, s.event_id, CAST(s.start_local AS DATE) AS date, s.final_calories,
       coalesce(rec.n, 0) AS recorded_activities, rec.kcal AS recorded_calories,
       CASE WHEN rec.kcal > 0 THEN s.final_calories / rec.kcal END AS ratio
FROM synced s LEFT JOIN rec ON rec.athlete_id = s.athlete_id AND rec.date = CAST(s.start_local AS DATE)
""")

SESSION_LOAD_BY_WEEK = with_ctes(SESSIONS_CTE, body="""
SELECT athlete_id, CAST(date_trunc('week', CAST(start_local AS DATE)) AS DATE) AS week_start,
       count(*) AS sessions, sum(minutes) AS minutes, CAST(sum(final_calories) AS BIGINT) AS final_calories
FROM synced GROUP BY ALL
""")

WEIGHT_TREND = """
WITH w AS (
  SELECT DISTINCT athlete_id, calendarDate AS date,
         CASE WHEN totalAverage.weight > 300 THEN totalAverage.weight / 1000 ELSE totalAverage.weight END AS weight_kg
  FROM weight_docs
)
SELECT a.athlete_id, a.date, a.weight_kg, avg(b.weight_kg) AS trend_kg, count(b.weight_kg) AS weighed_days
FROM w a JOIN w b ON a.athlete_id = b.athlete_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.athlete_id, a.date, a.weight_kg
"""

REVIEW_AFTER_SYNC = with_ctes(SESSIONS_CTE, """
training AS (
  SELECT athlete_id, CAST(strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, duration, calories,
         coalesce(activityType.typeKey = 'basketball', false) AS basketball, false AS new
  FROM (SELECT DISTINCT ON (activity_id) * FROM activity_records)
  WHERE startTimeLocal >= '2025-01-01' AND startTimeLocal < '2026-01-01'
  UNION ALL
  SELECT athlete_id, CAST(start_local AS DATE), duration_s, final_calories, true, true
  FROM synced WHERE year(start_local) = 2025
),
runs AS (
  SELECT athlete_id, count(*) AS len FROM (
    SELECT athlete_id, date - CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY date) AS INTEGER) AS g
    FROM (SELECT DISTINCT athlete_id, date FROM training))
  GROUP BY athlete_id, g
)""", body="""
SELECT athlete_id, coalesce(sum(duration), 0) / 3600 AS hours, count(*) AS activities, coalesce(sum(calories), 0) AS calories,
       coalesce(sum(duration) FILTER (WHERE basketball), 0) / 3600 AS basketball_hours,
       count(*) FILTER (WHERE new) AS new_sessions, CAST(365 - count(DISTINCT date) AS INTEGER) AS rest_days,
       CAST((SELECT max(len) FROM runs WHERE runs.athlete_id = training.athlete_id) AS INTEGER) AS active_streak
FROM training GROUP BY athlete_id
""")

SENT_SESSION_CHANGES = with_ctes(SESSIONS_CTE, """
latest AS (
  SELECT athlete_id, event_id, summary, start_at, date_part('epoch', end_at)::BIGINT - date_part('epoch', start_at)::BIGINT AS seconds FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, event_id
                                 ORDER BY fetched_at DESC, page_id DESC, start_at NULLS LAST, summary NULLS FIRST) AS rn
    FROM (SELECT *, CASE WHEN length(start_raw) > 0 AND length(end_raw) > 0 THEN CAST(start_raw AS TIMESTAMPTZ) END AS start_at,
                    CASE WHEN length(start_raw) > 0 AND length(end_raw) > 0 THEN CAST(end_raw AS TIMESTAMPTZ) END AS end_at
          FROM ev)) WHERE rn = 1
),
sent AS (
  SELECT *, date_part('epoch', end_at)::BIGINT - date_part('epoch', start_at)::BIGINT AS seconds FROM v
  WHERE EXISTS (SELECT 1 FROM sync_ledger l WHERE l.athlete_id = v.athlete_id AND l.event_id = v.event_id)
)""", body="""
SELECT sent.athlete_id, sent.event_id, sent.summary AS sent_summary, latest.summary AS current_summary,
       sent.start_at AS sent_start, latest.start_at AS current_start,
       sent.seconds AS sent_duration_s, latest.seconds AS current_duration_s,
       sent.summary IS DISTINCT FROM latest.summary OR sent.start_at IS DISTINCT FROM latest.start_at
         OR sent.seconds IS DISTINCT FROM latest.seconds AS changed
FROM sent JOIN latest USING (athlete_id, event_id)
""")

# Listings whose pages lead from the first to the last without a gap.
SESSION_CANCELLATIONS = "WITH RECURSIVE " + EVENTS_CTE + """,
p AS (SELECT athlete_id, fetched_at, time_min, time_max, page_id, page_token, next_page_token FROM calendar_pages),
walk AS (
  SELECT *, 1 AS steps FROM p WHERE page_token IS NULL
  UNION ALL
  SELECT p.*, w.steps + 1 FROM walk w JOIN p
    ON p.athlete_id = w.athlete_id AND p.fetched_at = w.fetched_at AND p.time_min = w.time_min
   AND p.time_max = w.time_max AND p.page_token = w.next_page_token
  WHERE w.steps < 1000
),
complete AS (
  SELECT athlete_id, fetched_at, CAST(time_min AS TIMESTAMPTZ) AS lo, CAST(time_max AS TIMESTAMPTZ) AS hi
  FROM (SELECT athlete_id, fetched_at, time_min, time_max, count(*) AS pages FROM p GROUP BY ALL)
  JOIN (SELECT athlete_id, fetched_at, time_min, time_max, count(*) AS walked, max(steps) AS steps,
               count(*) FILTER (WHERE next_page_token IS NULL) AS ends
        FROM walk GROUP BY ALL) USING (athlete_id, fetched_at, time_min, time_max)
  WHERE pages = walked AND pages = steps AND ends = 1
),
keys AS (
  SELECT DISTINCT athlete_id, event_id
  FROM (SELECT *, CAST(start_raw AS TIMESTAMPTZ) AS s, CAST(end_raw AS TIMESTAMPTZ) AS e FROM ev
        WHERE length(start_raw) > 0 AND length(end_raw) > 0
          AND (contains(summary, '🏀') OR contains(summary, 'Basketball') OR contains(summary, 'Training')
               OR contains(summary, '(Heim)') OR contains(summary, '(Auswärts)')))
  WHERE e > TIMESTAMPTZ '2025-01-01 00:00:00+00' AND s < TIMESTAMPTZ '2025-12-31 23:59:59+00'
),
cur AS (
  SELECT athlete_id, event_id, summary, start_at, end_at, fetched_at AS last_listed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, event_id
                                 ORDER BY fetched_at DESC, page_id DESC, start_at NULLS LAST, summary NULLS LAST, end_at) AS rn
    FROM (SELECT athlete_id, event_id, summary, fetched_at, page_id,
                 CASE WHEN length(start_raw) > 0 THEN CAST(start_raw AS TIMESTAMPTZ) END AS start_at,
                 CASE WHEN length(end_raw) > 0 THEN CAST(end_raw AS TIMESTAMPTZ) END AS end_at
          FROM ev JOIN keys USING (athlete_id, event_id)))
  WHERE rn = 1
),
checked AS (
  SELECT cur.*, (SELECT max(c.fetched_at) FROM complete c
                 WHERE c.athlete_id = cur.athlete_id AND c.lo <= cur.start_at AND cur.end_at <= c.hi) AS last_checked_at
  FROM cur
)
SELECT athlete_id, event_id, summary, start_at, end_at, last_listed_at, last_checked_at,
       coalesce(last_checked_at > last_listed_at, false) AS cancelled,
       EXISTS (SELECT 1 FROM sync_ledger l WHERE l.athlete_id = checked.athlete_id AND l.event_id = checked.event_id) AS sent
FROM checked
"""

SESSION_LAST_WEIGHT = with_ctes(SESSIONS_CTE, """
known AS (
  SELECT athlete_id, calendarDate AS day, CASE WHEN weight_raw > 300 THEN weight_raw / 1000 ELSE weight_raw END AS kg
  FROM wd WHERE weight_raw IS NOT NULL
),
best AS (
  SELECT f.athlete_id, f.event_id, max(k.day) AS weighed_on
  FROM synced f LEFT JOIN known k ON k.athlete_id = f.athlete_id AND k.day <= f.weight_date
  GROUP BY f.athlete_id, f.event_id
)""", body="""
SELECT s.athlete_id, s.event_id, s.weight_kg, s.final_calories, k.kg AS last_weight_kg, b.weighed_on,
       CAST(s.weight_date - b.weighed_on AS INTEGER) AS age_days,
       CAST(trunc(multiplier * CASE WHEN kind = 'SPIEL'
         THEN (minutes * 0.35 / 60) * 6 * k.kg + (minutes * 0.20 / 60) * 10 * k.kg + (minutes * 0.45 / 60) * 2.5 * k.kg
         ELSE (minutes / 60) * 8 * k.kg END) AS BIGINT) AS last_weight_calories
FROM synced s JOIN best b USING (athlete_id, event_id)
LEFT JOIN known k ON k.athlete_id = s.athlete_id AND k.day = b.weighed_on
""")

STRESS_EPISODES = """
WITH high AS (
  SELECT athlete_id, p[1] AS ts, max(p[2]) AS level
  FROM (SELECT athlete_id, unnest(stressValuesArray) AS p FROM stress_docs)
  WHERE len(p) >= 2 AND p[1] IS NOT NULL AND p[2] > 70 GROUP BY ALL
),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY athlete_id ORDER BY ts) > 900000, true) AS begins FROM high
),
numbered AS (
  SELECT *, sum(CASE WHEN begins THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id ORDER BY ts) AS episode FROM marked
)
SELECT athlete_id, make_timestamptz(min(ts) * 1000) AS start_at, make_timestamptz(max(ts) * 1000) AS end_at,
       count(*) AS readings, avg(level) AS mean_level, max(level) AS peak_level
FROM numbered GROUP BY athlete_id, episode
"""

# Every source summed up by day first, then joined on the days of all of them.
ATHLETE_DAY_LOG = with_ctes(ACTIVITIES_CTE, SESSIONS_CTE, """
da AS (SELECT athlete_id, date, coalesce(sum(duration), 0) / 3600 AS hours, coalesce(sum(calories), 0) AS kcal FROM a GROUP BY ALL),
dw AS (SELECT athlete_id, calendarDate AS date, CASE WHEN weight_raw > 300 THEN weight_raw / 1000 ELSE weight_raw END AS kg FROM wd WHERE weight_raw IS NOT NULL),
dp AS (SELECT athlete_id, calendarDate AS date, count(*) AS readings, avg(level) AS level FROM pts WHERE ts IS NOT NULL GROUP BY ALL),
ds AS (SELECT athlete_id, CAST(timezone('Europe/Berlin', start_at) AS DATE) AS date, count(*) AS sessions FROM v
       WHERE event_id IS NOT NULL AND athlete_id IS NOT NULL GROUP BY ALL),
days AS (SELECT athlete_id, date FROM da UNION SELECT athlete_id, date FROM dw UNION SELECT athlete_id, date FROM dp UNION SELECT athlete_id, date FROM ds)""", body="""
SELECT days.athlete_id, days.date, coalesce(hours, 0) AS hours, coalesce(kcal, 0) AS active_calories, coalesce(kcal, 0) + 2450 AS total_calories,
       kg AS weight_kg, coalesce(readings, 0) AS stress_readings, level AS mean_stress, coalesce(sessions, 0) AS sessions
FROM days
LEFT JOIN da ON da.athlete_id IS NOT DISTINCT FROM days.athlete_id AND da.date = days.date
LEFT JOIN dw ON dw.athlete_id IS NOT DISTINCT FROM days.athlete_id AND dw.date = days.date
LEFT JOIN dp ON dp.athlete_id IS NOT DISTINCT FROM days.athlete_id AND dp.date = days.date
LEFT JOIN ds ON ds.athlete_id IS NOT DISTINCT FROM days.athlete_id AND ds.date = days.date
WHERE year(days.date) = 2025
""")
