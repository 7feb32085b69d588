"""Session sync: calendar entries to activity records with estimated calories.

The chain is written as joins over whole tables instead of per-event lookups:

* calendar pages are flattened into one row per listed event occurrence;
* one version per event is picked with a ``min`` over a struct (a partial
  aggregate, no window), then events already in the ledger are removed with
  an anti join on the same key, so only the ledger side is shuffled;
* body weight is an equi-join on the start's local date;
* post-session stress is an equi-join of each session to the one stress
  document of its end date, and the two-hour window is applied to that
  document's points with array functions, so samples are never exploded.

All thresholds and factors below are keyword arguments of the operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.timeparts import wall_clock_sql

# Title fragments that mark a calendar entry as a basketball session; the
# test is a case-sensitive substring match.
KEYWORDS = ("🏀", "Basketball", "Training", "(Heim)", "(Auswärts)")
# Title fragments that mark a game (home or away) rather than a practice.
GAME_MARKERS = ("(Heim)", "(Auswärts)")
GAME_KIND = "SPIEL"
TRAINING_KIND = "TRAINING"

DEFAULT_TZ = "Europe/Berlin"
FALLBACK_WEIGHT_KG = 100.0
# A stored weight above this is in grams.
GRAMS_THRESHOLD = 300.0

# Game phases as (share of the session, MET factor); practice is one phase.
GAME_PHASES = ((0.35, 6.0), (0.20, 10.0), (0.45, 2.5))
TRAINING_MET = 8.0

STRESS_WINDOW_MS = 2 * 3600 * 1000
MIN_STRESS_SAMPLES = 10
# Mean post-session stress bands, checked in order with a strict ">":
# (lower bound, multiplier, band name); anything lower is LOW_BAND.
STRESS_BANDS = ((70, 1.2, "gt70"), (55, 1.1, "gt55"), (40, 1.0, "gt40"), (25, 0.9, "gt25"))
LOW_BAND = (0.8, "le25")
FEW_SAMPLES = (1.0, "few_samples")

ACTIVITY_TYPE_KEY = "basketball"
ACCESS_TYPE_ID = 2
ACCESS_TYPE_KEY = "private"
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'.000'"

LOOKBACK_DAYS = 7


# --------------------------------------------------------------------------
# Inputs
# --------------------------------------------------------------------------


def calendar_events(pages: DataFrame) -> DataFrame:
    """One row per listed event occurrence; empty or null pages add nothing."""
    items = pages.select(
        "page_id", "athlete_id", "fetched_at", F.posexplode("items").alias("item_pos", "item")
    )
    start_raw = F.col("item.start.dateTime")
    return items.select(
        "page_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        "athlete_id",
        "fetched_at",
        F.col("item.id").alias("event_id"),
        F.col("item.summary").alias("summary"),
        start_raw.alias("start_raw"),
        F.col("item.end.dateTime").alias("end_raw"),
        (start_raw.isNull() | (F.length(start_raw) == 0)).alias("all_day"),
    )


def instant_sql(text: str) -> str:
    """ISO-8601 instant with offset or ``Z``; empty or null text gives null (SQL)."""
    return f"CASE WHEN length({text}) > 0 THEN to_timestamp({text}) END"


def parse_instant(text: str) -> Column:
    return F.expr(instant_sql(text))


def event_versions(events: DataFrame) -> DataFrame:
    """Latest listed version of every event, with first sighting and listing count."""
    latest = F.struct(
        "fetched_at", "page_id", "item_pos", "summary", "start_raw", "end_raw"
    )
    per_page = events.groupBy("athlete_id", "event_id", "page_id").agg(
        F.max(latest).alias("v"), F.min("fetched_at").alias("seen")
    )
    per_event = per_page.groupBy("athlete_id", "event_id").agg(
        F.max("v").alias("v"),
        F.min("seen").alias("first_seen"),
        F.count(F.lit(1)).alias("listings"),
    )
    return per_event.select(
        "athlete_id",
        "event_id",
        F.col("v.summary").alias("summary"),
        parse_instant("v.start_raw").alias("start_at"),
        parse_instant("v.end_raw").alias("end_at"),
        "first_seen",
        "listings",
    )


def normalize_weight(raw: Column, grams_above: float = GRAMS_THRESHOLD) -> Column:
    return F.when(raw > grams_above, raw / 1000.0).otherwise(raw)


def weight_by_day(weight_docs: DataFrame) -> DataFrame:
    """Body weight in kg per athlete and day (repeated documents are copies)."""
    per_day = weight_docs.groupBy("athlete_id", F.col("calendarDate").alias("date")).agg(
        F.first("totalAverage.weight", ignorenulls=True).alias("weight_raw")
    )
    return per_day.select(
        "athlete_id", "date", "weight_raw", normalize_weight(F.col("weight_raw")).alias("weight_kg")
    )


def stress_samples(stress_docs: DataFrame) -> DataFrame:
    """One row per stress point with a timestamp and a level."""
    pts = stress_docs.select(
        "athlete_id", F.col("calendarDate").alias("date"), F.explode("stressValuesArray").alias("p")
    ).where(F.size("p") >= 2)
    pts = pts.select(
        "athlete_id", "date", F.get("p", 0).alias("ts_ms"), F.get("p", 1).alias("level")
    ).where(F.col("ts_ms").isNotNull() & F.col("level").isNotNull())
    return pts.select("athlete_id", "date", "ts_ms", F.timestamp_millis("ts_ms").alias("ts"), "level")


def synced_ids(ledger: DataFrame) -> DataFrame:
    """Distinct ids already sent, with the first time each was sent."""
    return ledger.groupBy("athlete_id", "event_id").agg(F.min("synced_at").alias("first_synced_at"))


# --------------------------------------------------------------------------
# Range and candidate selection
# --------------------------------------------------------------------------


def sync_range(now: dt.datetime | None, start: str | None = None, end: str | None = None):
    """Time range of a sync run as UTC instants.

    With both dates: ``start`` 00:00:00 to ``end`` 23:59:59 UTC. Otherwise,
    even if one date is given, the seven days up to ``now``.
    """
    utc = dt.timezone.utc
    if start and end:
        lo = dt.datetime.strptime(start, "%Y-%m-%d").replace(tzinfo=utc)
        hi = dt.datetime.strptime(end, "%Y-%m-%d").replace(hour=23, minute=59, second=59, tzinfo=utc)
        return lo, hi
    if now is None:
        raise ValueError("a sync run without both dates needs 'now'")
    now = now if now.tzinfo else now.replace(tzinfo=utc)
    return now - dt.timedelta(days=LOOKBACK_DAYS), now


def _instant(value: dt.datetime) -> Column:
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def has_keyword_sql(title: str, keywords=KEYWORDS) -> str:
    """Case-sensitive substring test for any keyword; null or empty titles fail."""
    tests = " OR ".join(f"contains({title}, {_sql_text(k)})" for k in keywords)
    return f"coalesce({tests}, false)"


def has_keyword(title: str = "summary", keywords=KEYWORDS) -> Column:
    return F.expr(has_keyword_sql(title, keywords))


def is_timed() -> Column:
    """Both start and end carry a date-time (all-day entries do not)."""
    return (F.length("start_raw") > 0) & (F.length("end_raw") > 0)


def listed_by(events: DataFrame, now: dt.datetime | None) -> DataFrame:
    """Only listings that had run by ``now``."""
    return events if now is None else events.where(F.col("fetched_at") <= _instant(now))


def in_range(events: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Parse event times and keep events overlapping ``[lo, hi]``."""
    e = events.selectExpr(
        "*", f"{instant_sql('start_raw')} AS start_at", f"{instant_sql('end_raw')} AS end_at"
    )
    return e.where((F.col("end_at") > _instant(lo)) & (F.col("start_at") < _instant(hi)))


_VERSION_FIELDS = ("summary", "start_raw", "end_raw", "start_at", "end_at", "fetched_at", "page_id")


def pick_version(events: DataFrame, earliest: bool) -> DataFrame:
    """The earliest or latest listed version of every event, ties by start and title."""
    fields = ", ".join(f"'{c}', {c}" for c in _VERSION_FIELDS)
    order = (
        "named_struct('f', fetched_at, 'p', page_id, 's', start_at, 't', summary, "
        f"'e', end_at, 'i', item_pos, {fields})"
    )
    agg = f"{'min' if earliest else 'max'}({order}) AS v"
    picked = events.groupBy("athlete_id", "event_id").agg(F.expr(agg))
    return picked.selectExpr("athlete_id", "event_id", *[f"v.{c} AS {c}" for c in _VERSION_FIELDS])


def exclude_synced(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Remove events whose id was already sent (matched on id only)."""
    keys = ledger.select("athlete_id", "event_id")
    return events.join(keys, ["athlete_id", "event_id"], "left_anti")


def unsynced_sessions(
    events: DataFrame,
    ledger: DataFrame,
    lo: dt.datetime,
    hi: dt.datetime,
    now: dt.datetime | None = None,
    keywords=KEYWORDS,
) -> DataFrame:
    """Qualifying, timed, in-range events not yet sent, one version each.

    The version is the one from the earliest qualifying listing (fetched_at,
    then page id), then the earliest start and the smallest title.
    """
    # An entry without an id could not be recorded as sent. Joins on the key add
    # this condition themselves; stated here, all uses share one scan and shuffle.
    e = listed_by(events, now).where("athlete_id IS NOT NULL AND event_id IS NOT NULL")
    e = e.where(has_keyword("summary", keywords) & is_timed())
    e = in_range(e, lo, hi)
    return exclude_synced(pick_version(e, earliest=True), ledger)


def window_events(events: DataFrame, lo: dt.datetime, hi: dt.datetime, now: dt.datetime | None) -> DataFrame:
    """Timed events of a run's range, latest listed version each."""
    e = listed_by(events, now)
    e = in_range(e.where(is_timed()), lo, hi)
    return pick_version(e, earliest=False)


# --------------------------------------------------------------------------
# Session parts
# --------------------------------------------------------------------------


def session_times(sessions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local start, whole elapsed seconds, minutes, kind and both lookup dates."""
    local = wall_clock_sql("start_at", tz)
    seconds = "CAST((unix_micros(end_at) - unix_micros(start_at)) div 1000000 AS BIGINT)"
    kind = f"CASE WHEN {has_keyword_sql('summary', GAME_MARKERS)} THEN '{GAME_KIND}' ELSE '{TRAINING_KIND}' END"
    return sessions.selectExpr(
        "*",
        f"{kind} AS kind",
        f"{local} AS start_local",
        f"{seconds} AS duration_s",
        f"{seconds} / 60.0D AS minutes",
        f"to_date({local}) AS weight_date",
        "to_date(substring(end_raw, 1, 10)) AS stress_date",
    )


def attach_weight(sessions: DataFrame, weights: DataFrame, fallback_kg: float = FALLBACK_WEIGHT_KG) -> DataFrame:
    """Weight of the start's local day; no value gives ``fallback_kg``.

    An earlier day's weight is not carried forward.
    """
    w = weights.select("athlete_id", F.col("date").alias("weight_date"), F.col("weight_kg").alias("_kg"))
    joined = sessions.join(w, ["athlete_id", "weight_date"], "left")
    return joined.withColumn("weight_kg", F.coalesce(F.col("_kg"), F.lit(fallback_kg))).drop("_kg")


def weights_until(weight_docs: DataFrame, hi: dt.datetime) -> DataFrame:
    """Weight documents that sessions starting before ``hi`` can need.

    The local day of a start is at most one day after its UTC day.
    """
    return weight_docs.where(F.col("calendarDate") <= F.lit(hi.date() + dt.timedelta(days=1)))


def stress_from(stress_docs: DataFrame, lo: dt.datetime) -> DataFrame:
    """Stress documents that sessions ending after ``lo`` can need.

    The date an end is written with is at most one day before its UTC day.
    """
    return stress_docs.where(F.col("calendarDate") >= F.lit(lo.date() - dt.timedelta(days=1)))


def _window_points(points: str, window_ms: int) -> str:
    """Points ``[ts, level]`` with a positive level from the session end to
    ``window_ms`` later, both bounds inclusive (SQL over ``end_at``)."""
    end_ms = "unix_millis(end_at)"
    return (
        f"filter({points}, p -> size(p) >= 2 AND get(p, 1) IS NOT NULL AND get(p, 1) > 0 "
        f"AND get(p, 0) >= {end_ms} AND get(p, 0) <= {end_ms} + {int(window_ms)})"
    )


def _summarize(points: str) -> list[Column]:
    """Count and unweighted mean level of an array column of window points."""
    n = f"CAST(coalesce(size({points}), 0) AS BIGINT)"
    total = f"aggregate({points}, CAST(0 AS BIGINT), (acc, p) -> acc + get(p, 1))"
    return [
        F.expr(f"{n} AS sample_count"),
        F.expr(f"CASE WHEN {n} > 0 THEN CAST({total} AS DOUBLE) / {n} END AS mean_stress"),
    ]


def with_post_session_stress(
    sessions: DataFrame,
    stress_docs: DataFrame,
    window_ms: int = STRESS_WINDOW_MS,
    same_day_only: bool = True,
) -> DataFrame:
    """Add the count and mean of stress readings from the session end to
    ``window_ms`` later.

    Only the document dated by the end string is searched unless
    ``same_day_only`` is False, in which case the next day's document is
    searched too and a reading present in both counts once. The sessions meet
    their documents in an inner join, so that Spark may broadcast the sessions
    or filter the documents by them; only the count and mean of each match are
    joined back.
    """
    key = ["athlete_id", "event_id"]
    docs = stress_docs.selectExpr("athlete_id", "calendarDate AS doc_date", "stressValuesArray AS readings")
    days = sessions.selectExpr(*key, "end_at", "stress_date", f"explode(array({'0' if same_day_only else '0, 1'})) AS days_later")
    days = days.withColumn("doc_date", F.date_add("stress_date", F.col("days_later")))
    points = days.join(docs, ["athlete_id", "doc_date"]).select(
        *key, "days_later", F.expr(f"{_window_points('readings', window_ms)} AS points")
    )
    if not same_day_only:
        # At most two documents per session, so the gathered list is bounded.
        points = points.groupBy(*key).agg(F.collect_list(F.struct("days_later", "points")).alias("docs"))
        first, second = (f"coalesce(get(filter(docs, d -> d.days_later = {k}), 0).points, array())" for k in (0, 1))
        points = points.select(*key, F.expr(f"concat({first}, filter({second}, p -> NOT array_contains({first}, p))) AS points"))
    found = points.select(*key, *_summarize("points"))
    return sessions.join(found, key, "left").select(
        *(sessions[c] for c in sessions.columns), F.expr("coalesce(sample_count, 0L) AS sample_count"), "mean_stress"
    )


def post_session_stress(
    sessions: DataFrame,
    stress_docs: DataFrame,
    window_ms: int = STRESS_WINDOW_MS,
    same_day_only: bool = True,
) -> DataFrame:
    """Count and mean of post-session stress readings, one row per session."""
    return with_post_session_stress(sessions, stress_docs, window_ms, same_day_only).select(
        "athlete_id", "event_id", "sample_count", "mean_stress"
    )


def intensity(
    sample_count: str, mean_stress: str, min_samples: int = MIN_STRESS_SAMPLES, bands=STRESS_BANDS
) -> tuple[Column, Column]:
    """Multiplier and band name from the post-session stress summary columns.

    Under ``min_samples`` readings the multiplier is neutral; otherwise the
    first band whose bound the mean exceeds (strictly) applies.
    """
    mult, band = intensity_sql(sample_count, mean_stress, min_samples, bands)
    return F.expr(mult), F.expr(band)


def intensity_sql(count: str, mean: str, min_samples: int = MIN_STRESS_SAMPLES, bands=STRESS_BANDS) -> tuple[str, str]:
    """:func:`intensity` as SQL expressions (multiplier, band)."""
    mult = [f"WHEN {count} < {int(min_samples)} THEN {float(FEW_SAMPLES[0])!r}D"]
    band = [f"WHEN {count} < {int(min_samples)} THEN '{FEW_SAMPLES[1]}'"]
    for bound, m, name in bands:
        mult.append(f"WHEN {mean} > {bound} THEN {float(m)!r}D")
        band.append(f"WHEN {mean} > {bound} THEN '{name}'")
    return (
        f"CASE {' '.join(mult)} ELSE {float(LOW_BAND[0])!r}D END",
        f"CASE {' '.join(band)} ELSE '{LOW_BAND[1]}' END",
    )


def base_calories_sql(kind: str, minutes: str, kg: str, phases=GAME_PHASES, training_met: float = TRAINING_MET) -> str:
    """:func:`base_calories` as a SQL expression, summing phases in order."""
    game = " + ".join(f"({minutes} * {share!r}D / 60.0D) * {met!r}D * {kg}" for share, met in phases)
    training = f"({minutes} / 60.0D) * {float(training_met)!r}D * {kg}"
    return f"CASE WHEN {kind} = '{GAME_KIND}' THEN {game} ELSE {training} END"


def base_calories(kind: str, minutes: str, kg: str, phases=GAME_PHASES, training_met: float = TRAINING_MET) -> Column:
    """MET estimate: games sum their phases in order, practice is one phase."""
    return F.expr(base_calories_sql(kind, minutes, kg, phases, training_met))


def payload_sql(tz: str = DEFAULT_TZ, type_key: str = ACTIVITY_TYPE_KEY) -> str:
    """The manual-activity document sent for a session, as a SQL nested struct."""
    fmt = _sql_text(PAYLOAD_TIME_FORMAT)
    return (
        f"named_struct('activityTypeDTO', named_struct('typeKey', {_sql_text(type_key)}), "
        "'accessControlRuleDTO', named_struct("
        f"'typeId', {int(ACCESS_TYPE_ID)}, 'typeKey', {_sql_text(ACCESS_TYPE_KEY)}), "
        f"'timeZoneUnitDTO', named_struct('unitKey', {_sql_text(tz)}), "
        "'activityName', summary, "
        "'metadataDTO', named_struct('autoCalcCalories', false), "
        f"'summaryDTO', named_struct('startTimeLocal', date_format(start_local, {fmt}), "
        "'distance', 0.0D, 'duration', CAST(duration_s AS DOUBLE), 'calories', CAST(final_calories AS DOUBLE)))"
    )


def payload(tz: str = DEFAULT_TZ, type_key: str = ACTIVITY_TYPE_KEY) -> Column:
    """The manual-activity document sent for a session, as a nested struct."""
    return F.expr(payload_sql(tz, type_key))


SESSION_COLUMNS = [
    "athlete_id", "event_id", "summary", "kind", "start_local", "duration_s", "weight_kg",
    "sample_count", "mean_stress", "multiplier", "base_calories", "final_calories",
]


def with_calories(sessions: DataFrame, weights: DataFrame, stress_docs: DataFrame, same_day_only: bool = True) -> DataFrame:
    """Sessions with the weight, stress, multiplier and calories of their own times."""
    s = with_post_session_stress(attach_weight(sessions, weights), stress_docs, same_day_only=same_day_only)
    mult, band = intensity_sql("sample_count", "mean_stress")
    s = s.selectExpr(
        "*", f"{mult} AS multiplier", f"{band} AS band",
        f"{base_calories_sql('kind', 'minutes', 'weight_kg')} AS base_calories",
    )
    return s.selectExpr("*", "CAST(base_calories * multiplier AS BIGINT) AS final_calories")


def sync_sessions(
    events: DataFrame,
    weight_docs: DataFrame,
    stress_docs: DataFrame,
    ledger: DataFrame,
    lo: dt.datetime,
    hi: dt.datetime,
    now: dt.datetime | None = None,
    tz: str = DEFAULT_TZ,
    same_day_only: bool = True,
) -> DataFrame:
    """New sessions with weight, stress, multiplier, calories and payload.

    The weight and stress inputs are bounded by the range first; the bounds
    drop nothing that a session needs and reach the Parquet scan.
    """
    s = session_times(unsynced_sessions(events, ledger, lo, hi, now), tz)
    s = with_calories(s, weight_by_day(weights_until(weight_docs, hi)), stress_from(stress_docs, lo), same_day_only)
    return s.selectExpr("*", f"{payload_sql(tz)} AS payload")


def flat_payload(sessions: DataFrame) -> DataFrame:
    """The payload's fields as flat columns."""
    p = F.col("payload")
    return sessions.select(
        "athlete_id", "event_id",
        p["activityTypeDTO"]["typeKey"].alias("type_key"),
        p["accessControlRuleDTO"]["typeId"].alias("access_type_id"),
        p["accessControlRuleDTO"]["typeKey"].alias("access_type_key"),
        p["timeZoneUnitDTO"]["unitKey"].alias("time_zone"),
        p["activityName"].alias("activity_name"),
        p["metadataDTO"]["autoCalcCalories"].alias("auto_calc_calories"),
        p["summaryDTO"]["startTimeLocal"].alias("start_time_local"),
        p["summaryDTO"]["distance"].alias("distance"),
        p["summaryDTO"]["duration"].alias("duration"),
        p["summaryDTO"]["calories"].alias("calories"),
    )


def calorie_check(sessions: DataFrame, activities: DataFrame, type_key: str = ACTIVITY_TYPE_KEY) -> DataFrame:
    """Estimated calories of each session beside the recorded ones of that day.

    Recorded activities of the same athlete with the session's type key that
    start on the session's local date are summed per athlete-day first, so
    the join adds at most one row per session.
    """
    recorded = (
        activities.where(F.col("type_key") == type_key)
        .groupBy("athlete_id", "date")
        .agg(F.count(F.lit(1)).alias("recorded_activities"), F.sum("calories").alias("recorded_calories"))
    )
    s = sessions.select(
        "athlete_id", "event_id", F.to_date("start_local").alias("date"), "final_calories"
    )
    joined = s.join(recorded, ["athlete_id", "date"], "left")
    return joined.select(
        "athlete_id", "event_id", "date", "final_calories",
        F.coalesce(F.col("recorded_activities"), F.lit(0)).cast("bigint").alias("recorded_activities"),
        "recorded_calories",
        F.expr(
            "try_divide(CAST(final_calories AS DOUBLE), CASE WHEN recorded_calories > 0 THEN recorded_calories END)"
        ).alias("ratio"),
    )


def payload_json(outbox: DataFrame) -> DataFrame:
    """The outbox payloads as the JSON documents the fitness service accepts."""
    return outbox.select("athlete_id", "event_id", F.to_json("payload").alias("document"))


def session_load_by_week(sessions: DataFrame) -> DataFrame:
    """Sessions, minutes and final calories per athlete and Monday-starting week
    of the session's local start date."""
    s = sessions.selectExpr(
        "athlete_id", "to_date(start_local) AS day", "minutes", "final_calories"
    ).selectExpr("athlete_id", "date_sub(day, weekday(day)) AS week_start", "minutes", "final_calories")
    return s.groupBy("athlete_id", "week_start").agg(
        F.expr("count(1) AS sessions"),
        F.expr("sum(minutes) AS minutes"),
        F.expr("sum(final_calories) AS final_calories"),
    )


def weight_trend(weights: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of body weight per athlete and document day.

    The window is a calendar range (``days`` days ending on the row's day)
    over one athlete's daily documents, at most one row per day, so its
    partitions are bounded by the calendar. Days without a weight are kept
    and counted as the sync's fallback days.
    """
    w = (
        "OVER (PARTITION BY athlete_id ORDER BY day_number "
        f"RANGE BETWEEN {int(days) - 1} PRECEDING AND CURRENT ROW)"
    )
    d = weights.selectExpr("athlete_id", "date", "weight_kg", "unix_date(date) AS day_number")
    return d.selectExpr(
        "athlete_id", "date", "weight_kg",
        f"avg(weight_kg) {w} AS trend_kg",
        f"CAST(count(weight_kg) {w} AS BIGINT) AS weighed_days",
    )
