"""What the session sync leaves behind: yearly totals with the new sessions,
sent sessions whose calendar entry has changed since, and their corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators import session_checks, sync
from stridelake.operators.review import day_stats

EVENT = ["athlete_id", "event_id"]


def review_after_sync(activities: DataFrame, sessions: DataFrame, year: int) -> DataFrame:
    """Totals, rest days and active streak of ``year`` with ``sessions`` counted as activities."""
    recorded = activities.where(F.col("year") == year).selectExpr(
        "athlete_id", "date", "duration_s AS seconds", "calories_raw AS calories",
        f"type_key <=> '{sync.ACTIVITY_TYPE_KEY}' AS basketball", "0L AS new_sessions",
    )
    added = sessions.where(F.year("start_local") == year).selectExpr(
        "athlete_id", "to_date(start_local) AS date", "CAST(duration_s AS DOUBLE) AS seconds",
        "CAST(final_calories AS DOUBLE) AS calories", "true AS basketball", "1L AS new_sessions",
    )
    days = recorded.unionByName(added).groupBy("athlete_id", F.lit(int(year)).alias("year"), "date").agg(
        F.expr("coalesce(sum(seconds), 0.0D) AS seconds"),
        F.expr("coalesce(sum(CASE WHEN basketball THEN seconds END), 0.0D) AS basketball_seconds"),
        F.expr("coalesce(sum(calories), 0.0D) AS calories"),
        F.expr("count(1) AS activities"),
        F.expr("sum(new_sessions) AS new_sessions"),
    )
    totals = {
        "hours": ("sum(seconds)", "sum(hours) / 3600.0D"),
        "basketball_hours": ("sum(basketball_seconds)", "sum(basketball_hours) / 3600.0D"),
        **{c: (f"sum({c})", f"sum({c})") for c in ("activities", "calories", "new_sessions")},
    }
    return day_stats(days, totals).select(
        "athlete_id", "hours", "activities", "calories", "basketball_hours", "new_sessions", "rest_days", "active_streak"
    )


def _sent_and_current(events: DataFrame, ledger: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Every sent session of the range with its ``sent`` and its ``current`` version.

    The sent version is the earliest qualifying listing, the current one the
    latest listing of any kind; where that page lists the entry twice, the
    earliest start and then the smallest title count. An entry that is no
    longer timed has no current start or end.
    """
    known = ledger.select(*EVENT).distinct()
    qualifying = sync.in_range(events.where(sync.has_keyword() & sync.is_timed()), lo, hi)
    version = "named_struct('summary', {0}summary, 'start_at', {0}start_at, 'end_at', {0}end_at, 'end_raw', {0}end_raw)"
    sent = sync.pick_version(qualifying, earliest=True).join(known, EVENT, "left_semi").selectExpr(*EVENT, f"{version.format('')} AS sent")

    timed = "length(start_raw) > 0 AND length(end_raw) > 0"
    listed = events.selectExpr(
        *EVENT, "fetched_at", "page_id", "summary", "end_raw",
        f"CASE WHEN {timed} THEN {sync.instant_sql('start_raw')} END AS start_at",
        f"CASE WHEN {timed} THEN {sync.instant_sql('end_raw')} END AS end_at",
    )
    # Latest page first; within it untimed entries come last.
    order = (
        "named_struct('f', -unix_micros(fetched_at), 'p', -page_id, 'u', start_at IS NULL, "
        "'start_at', start_at, 'summary', summary, 'end_at', end_at, 'end_raw', end_raw)"
    )
    current = listed.groupBy(*EVENT).agg(F.expr(f"min({order}) AS v")).selectExpr(*EVENT, f"{version.format('v.')} AS current")
    return sent.join(current, EVENT)


def _seconds(version: str) -> str:
    """Whole seconds from start to end of a version (SQL)."""
    return f"CAST((unix_micros({version}.end_at) - unix_micros({version}.start_at)) div 1000000 AS BIGINT)"


_CHANGED = (
    "NOT (sent.summary <=> current.summary AND sent.start_at <=> current.start_at "
    f"AND {_seconds('sent')} <=> {_seconds('current')})"
)


def sent_session_changes(events: DataFrame, ledger: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Every sent session of the range as it was sent and as it is listed now.

    ``changed`` compares title, start and whole seconds of duration, with null
    unlike any value. An entry that is no longer timed has no current start or
    duration.
    """
    return _sent_and_current(events, ledger, lo, hi).selectExpr(
        *EVENT, "sent.summary AS sent_summary", "current.summary AS current_summary",
        "sent.start_at AS sent_start", "current.start_at AS current_start",
        f"{_seconds('sent')} AS sent_duration_s", f"{_seconds('current')} AS current_duration_s", f"{_CHANGED} AS changed",
    )


def session_corrections(
    pages: DataFrame, weight_docs: DataFrame, stress_docs: DataFrame, ledger: DataFrame, lo: dt.datetime, hi: dt.datetime
) -> DataFrame:
    """What to do about every sent session of the range: ``keep``, ``replace`` or ``delete``.

    A session is deleted if its calendar entry was cancelled, is no longer
    timed or no longer has a session's title, and replaced if title, start or
    duration changed. ``sent_calories`` are those of the sent version. The
    other values are those of the version that counts from now on, with weight
    and stress looked up at its own times; a deleted session has none.
    """
    cancelled = session_checks.session_cancellations(pages, ledger, lo, hi).where("cancelled").select(*EVENT, "cancelled")
    both = _sent_and_current(sync.calendar_events(pages), ledger, lo, hi).join(cancelled, EVENT, "left")
    holds = f"{sync.has_keyword_sql('current.summary')} AND current.start_at IS NOT NULL AND current.end_at IS NOT NULL"
    action = f"CASE WHEN cancelled OR NOT ({holds}) THEN 'delete' WHEN {_CHANGED} THEN 'replace' ELSE 'keep' END"
    both = both.selectExpr(*EVENT, "sent", "current", f"{action} AS action")

    # Both versions of a session are priced together, told apart within their key.
    sent, current = (f"named_struct('version', '{version}', 'v', {version})" for version in ("sent", "current"))
    versions = both.selectExpr(*EVENT, "action", f"inline(if(action = 'replace', array({sent}, {current}), array({sent})))")
    versions = versions.selectExpr("athlete_id", "struct(event_id, version, action) AS event_id", "v.*")
    priced = sync.with_calories(sync.session_times(versions), sync.weight_by_day(weight_docs), stress_docs)
    counts = "event_id.action != 'delete' AND event_id.version = if(event_id.action = 'replace', 'current', 'sent')"
    result = priced.groupBy("athlete_id", "event_id.event_id", "event_id.action").agg(
        *(F.expr(f"max({c}) FILTER (WHERE {counts}) AS {c}") for c in ("summary", "start_local", "duration_s")),
        F.expr("max(final_calories) FILTER (WHERE event_id.version = 'sent') AS sent_calories"),
        F.expr(f"max(final_calories) FILTER (WHERE {counts}) AS final_calories"),
    )
    return result.select(*EVENT, "action", "summary", "start_local", "duration_s", "sent_calories", "final_calories")
