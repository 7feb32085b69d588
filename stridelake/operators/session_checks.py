"""Sessions set against what else is known: later calendar listings, recorded
activities, and weights of earlier days.

Sessions meet listings and recordings on the days that both touch, so each
session is only compared with what lies near it in time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.timeparts import MICROS_PER_HOUR
from stridelake.operators import sync

EVENT = ["athlete_id", "event_id"]
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
LISTING = ["athlete_id", "fetched_at", "time_min", "time_max"]

# Follows the paging tokens of a listing from the page without one. ``pages``
# counts the pages passed; a token that no page or several pages answer ends it.
_WALK = """aggregate(
  tokens, named_struct('pages', 0, 'token', cast(null AS string), 'open', true),
  (at, _) -> if(at.open AND size(filter(tokens, t -> t.page_token <=> at.token)) = 1,
    named_struct('pages', at.pages + 1,
                 'token', filter(tokens, t -> t.page_token <=> at.token)[0].next_page_token,
                 'open', filter(tokens, t -> t.page_token <=> at.token)[0].next_page_token IS NOT NULL),
    named_struct('pages', at.pages, 'token', at.token, 'open', false)))"""


def complete_listings(pages: DataFrame) -> DataFrame:
    """Calendar listings of which every page is present.

    The pages of one listing share athlete, run time and requested range. They
    are complete if the tokens lead from the first page through all others to
    one without a next page.
    """
    listings = pages.groupBy(*LISTING).agg(F.expr("collect_list(named_struct('page_token', page_token, 'next_page_token', next_page_token)) AS tokens"))
    walked = listings.selectExpr(*LISTING, "size(tokens) AS pages", f"{_WALK} AS walk")
    return walked.where("walk.pages = pages AND walk.token IS NULL").select(*LISTING)


def _days(begin: str, end: str) -> str:
    """The days since 1970 that a span in microseconds touches, one row each (SQL)."""
    return f"explode(sequence(floor(({begin}) / {MICROS_PER_DAY}), floor(({end}) / {MICROS_PER_DAY}))) AS day"


def session_cancellations(pages: DataFrame, ledger: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Sessions of the range with the last listing that shows them and the last that should.

    Every event that once qualified as a session has one row, with its latest
    listed title and times. ``last_checked_at`` is the latest complete listing
    whose range holds that time; if it ran after the event was last listed, the
    event has been ``cancelled``. An event that is listed anew with other
    times or another title is not. ``sent`` tells whether the sync has sent it.
    """
    events = sync.calendar_events(pages)
    sessions = sync.in_range(events.where(sync.has_keyword() & sync.is_timed()), lo, hi).select(*EVENT).distinct()
    listed = events.selectExpr(*EVENT, "summary", "fetched_at", "page_id", f"{sync.instant_sql('start_raw')} AS start_at", f"{sync.instant_sql('end_raw')} AS end_at")
    newest = (
        "min(named_struct('f', -unix_micros(fetched_at), 'p', -page_id, 'u', start_at IS NULL, 'start_at', start_at, "
        "'n', summary IS NULL, 'summary', summary, 'end_at', end_at, 'fetched_at', fetched_at)) AS v"
    )
    current = listed.join(sessions, EVENT, "left_semi").groupBy(*EVENT).agg(F.expr(newest)).selectExpr(
        *EVENT, "v.summary AS summary", "v.start_at AS start_at", "v.end_at AS end_at", "v.fetched_at AS last_listed_at"
    )
    ranges = complete_listings(pages).selectExpr(
        "athlete_id AS owner", "fetched_at", f"unix_micros({sync.instant_sql('time_min')}) AS range_begin", f"unix_micros({sync.instant_sql('time_max')}) AS range_end"
    ).where("range_begin <= range_end").selectExpr("*", _days("range_begin", "range_end"))
    timed = current.selectExpr(*EVENT, "unix_micros(start_at) AS begin", "unix_micros(end_at) AS end")
    covers = F.expr(f"athlete_id = owner AND day = floor(begin / {MICROS_PER_DAY}) AND range_begin <= begin AND end <= range_end")
    checked = timed.join(ranges, covers).groupBy(*EVENT).agg(F.max("fetched_at").alias("last_checked_at"))
    sent = ledger.select(*EVENT).distinct().withColumn("sent", F.lit(True))
    return current.join(checked, EVENT, "left").join(sent, EVENT, "left").selectExpr(
        *EVENT, "summary", "start_at", "end_at", "last_listed_at", "last_checked_at",
        "coalesce(last_checked_at > last_listed_at, false) AS cancelled", "coalesce(sent, false) AS sent",
    )


# Takes pairs in order and keeps each whose session and recording are both free.
_ASSIGN = """aggregate(
  array_sort(collect_list(pair)), cast(array() AS array<struct<{fields}>>),
  (taken, p) -> if(exists(taken, t -> t.event_id = p.event_id OR t.activity_id = p.activity_id), taken, concat(taken, array(p))))"""
_PAIR = {
    "rest": "long", "begin": "long", "event_id": "string", "activity_id": "long", "type_key": "string", "shared": "long", "recorded_calories": "double",
}


def session_recordings(sessions: DataFrame, raw: DataFrame) -> DataFrame:
    """Every session with the recorded activity that shares most time with it.

    ``sessions`` are those of the sync, ``raw`` the exported activities, whose
    repeated rows count once. Each session and each recording gets at most one
    partner: pairs are formed by shared time, longest first, then by the
    session's start, event id and activity id. Sessions without a partner stay.

    Only pairs that overlap, directly or through others, compete, so each such
    group is assigned by itself.
    """
    spans = sessions.selectExpr(*EVENT, "unix_micros(start_at) AS begin", "unix_micros(end_at) AS end").where("begin < end")
    spans = spans.selectExpr("*", _days("begin", "end - 1"))
    start = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', to_timestamp_ntz(startTimeGMT, 'yyyy-MM-dd HH:mm:ss'))"
    recorded = raw.selectExpr(
        "athlete_id", "activity_id", "activityType.typeKey AS type_key", "calories AS recorded_calories",
        f"{start} AS from_at", "cast(round(nanvl(duration, 0D) * 1000000) AS long) AS micros",
    ).where("micros > 0").selectExpr("*", "from_at + micros AS to_at")
    recorded = recorded.selectExpr("*", _days("from_at", "to_at - 1"))
    met = spans.join(recorded, ["athlete_id", "day"]).where(
        f"begin < to_at AND from_at < end AND day = floor(greatest(begin, from_at) / {MICROS_PER_DAY})"
    ).dropDuplicates(["athlete_id", "event_id", "activity_id"])
    pairs = met.selectExpr("*", "least(end, to_at) - greatest(begin, from_at) AS shared", "least(begin, from_at) AS first_at", "greatest(end, to_at) AS last_at")

    ordered = "OVER (PARTITION BY athlete_id ORDER BY first_at, last_at, event_id, activity_id"
    pairs = pairs.selectExpr("*", "-shared AS rest", f"max(last_at) {ordered} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached")
    pairs = pairs.selectExpr("*", f"count_if(coalesce(reached <= first_at, true)) {ordered}) AS cluster")
    pair = ", ".join(f"'{name}', {name}" for name in _PAIR)
    fields = ", ".join(f"{name}: {kind}" for name, kind in _PAIR.items())
    chosen = pairs.selectExpr("athlete_id", "cluster", f"named_struct({pair}) AS pair").groupBy("athlete_id", "cluster").agg(F.expr(f"{_ASSIGN.format(fields=fields)} AS taken"))
    chosen = chosen.selectExpr("athlete_id", "inline(taken)").selectExpr(*EVENT, "activity_id", "type_key", "shared / 1000000D AS shared_s", "recorded_calories")
    return sessions.select(*EVENT, "final_calories").join(chosen, EVENT, "left")


def session_last_weight(sessions: DataFrame, weights: DataFrame) -> DataFrame:
    """Every session with the last weight known by its date and the calories it gives.

    ``weights`` has one row per athlete and day; days without a weight are
    passed over and later weights never used. The sync's own ``weight_kg`` and
    ``final_calories`` are returned unchanged beside them. An athlete's
    weights and sessions are sorted by date once; each session takes the last
    weight before it.
    """
    known = weights.where("weight_kg IS NOT NULL").selectExpr("athlete_id", "date", "named_struct('kg', weight_kg, 'day', date) AS weighed")
    fields = ["event_id", "weight_kg", "final_calories", "kind", "minutes", "multiplier"]
    session = sessions.selectExpr("athlete_id", "to_date(start_local) AS date", f"struct({', '.join(fields)}) AS session")
    # Within a day the weight comes before the sessions.
    latest = "last(weighed, true) OVER (PARTITION BY athlete_id ORDER BY date, session IS NOT NULL ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    joined = session.unionByName(known, allowMissingColumns=True).selectExpr("athlete_id", "date", "session", f"{latest} AS latest").where("session IS NOT NULL")
    found = joined.selectExpr("athlete_id", "date", "session.*", "latest.kg AS last_weight_kg", "latest.day AS weighed_on")
    calories = f"cast({sync.base_calories_sql('kind', 'minutes', 'last_weight_kg')} * multiplier AS long)"
    return found.selectExpr(
        *EVENT, "weight_kg", "final_calories", "last_weight_kg", "weighed_on", "datediff(date, weighed_on) AS age_days", f"{calories} AS last_weight_calories"
    )
