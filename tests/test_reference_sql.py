"""Every job with reference SQL must equal it on the sf0.01 and odd tables."""

import pytest

from stridelake.plans import compare, compare_sql, ingest, ingest_sql, population, population_sql
from stridelake.plans import review, review_sql, streams, streams_sql, sync, sync_sql
from tests.compare import assert_same

PAIRS = []
for plan, sql in [
    (review, review_sql), (compare, compare_sql), (population, population_sql),
    (sync, sync_sql), (streams, streams_sql), (ingest, ingest_sql),
]:
    for name in dir(sql):
        if name.isupper() and not name.startswith("_") and not name.endswith("_CTE") and hasattr(plan, name.lower()):
            PAIRS.append((name.lower(), getattr(plan, name.lower()), getattr(sql, name)))
PAIRS.append(("session_sync_stream", streams.session_sync_stream, sync_sql.SESSION_SYNC))


def test_every_pair_found():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


ODD = [p for p in PAIRS if p[0] in {
    "annual_review", "season_highlights", "sport_distribution", "calorie_trend", "weekday_hour_heatmap",
    "monthly_sport_hours", "year_comparison", "top_sport_comparison", "sport_mix_shift", "calorie_box_stats",
    "activity_quality_report", "calendar_event_versions", "weight_by_day", "stress_samples", "session_sync",
    "post_session_stress_two_day", "ledger_update", "streaming_annual_totals",
    "athlete_percentiles", "record_progression", "double_logged_time", "review_after_sync", "sent_session_changes",
    "year_export_import", "session_cancellations", "session_last_weight", "stress_episodes", "live_streaks", "training_volume_totals", "athlete_day_log",
}]


@pytest.mark.parametrize("name,job,sql", ODD, ids=[p[0] for p in ODD])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)
