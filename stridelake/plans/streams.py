"""Streaming jobs over the raw tables of a data folder.

Each job streams the table's file(s) from ``data_dir`` until all available
input is processed (``availableNow``), keeps its state below the shared
folder, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.plans.sync import year_range
from stridelake.session import run_dir
from stridelake.sources.tables import read_stress_docs, read_sync_ledger, read_weight_docs, stream_table
from stridelake.streaming import activity_totals, live_streaks as streak_stream, session_sync


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir`` as a stream, whether it is one file or a folder of them.

    The path is written as a pattern, which the file source expands to either.
    """
    return stream_table(spark, f"{data_dir}/{name}.parque[t]", name)


def session_sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync 2025 continuously over the calendar listings; every session once."""
    store = run_dir(spark, "session_sync_stream")
    lo, hi = year_range()
    pages = _stream(spark, data_dir, "calendar_pages")
    q = session_sync.start_sync_stream(
        pages, read_weight_docs(spark, data_dir), read_stress_docs(spark, data_dir),
        read_sync_ledger(spark, data_dir), store, lo, hi,
    )
    q.awaitTermination()
    return session_sync.emitted(spark, store)


def _totals(spark: SparkSession, data_dir: str, daily: bool) -> DataFrame:
    out = run_dir(spark, "daily_calories_stream" if daily else "annual_totals_stream")
    raw = _stream(spark, data_dir, "activity_records")
    q = activity_totals.start_totals_stream(raw, out, daily=daily)
    q.awaitTermination()
    return activity_totals.current_totals(spark, out, daily=daily)


def streaming_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete-year totals maintained from the activity stream."""
    return _totals(spark, data_dir, daily=False)


def streaming_daily_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete and date calories maintained from the activity stream."""
    return _totals(spark, data_dir, daily=True)


def live_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and latest streak of every athlete, maintained from the activity stream."""
    out = run_dir(spark, "live_streaks")
    streak_stream.start_streak_stream(_stream(spark, data_dir, "activity_records"), out).awaitTermination()
    return streak_stream.current_streaks(spark, out)
