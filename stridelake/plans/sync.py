"""Session sync jobs: preview, batch sync with outbox and ledger, and its parts.

State lives in a sync store folder with two tables, both partitioned by
``batch_id``:

* ``outbox`` -- one record per emitted session, with the nested activity
  document in ``payload`` and the computed columns beside it;
* ``ledger`` -- the ``(athlete_id, event_id)`` keys emitted by each batch.

The ids already sent are the seed ledger united with every ledger partition
except the batch being run. A batch overwrites only its own two partitions,
so a replayed or retried batch recomputes the same sessions and leaves no
duplicate or lost id behind. The outbox is written first and the ledger is
derived from the written outbox, so the two always agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import after_sync, day_log, session_checks, stress
from stridelake.operators import sync as ops
from stridelake.plans.common import activities
from stridelake.session import Scratch, run_dir
from stridelake.sources.tables import (
    empty_ledger,
    read_activity_records,
    read_calendar_pages,
    read_if_stored,
    read_stress_docs,
    read_sync_ledger,
    read_weight_docs,
)

# The sync range used by the whole-year jobs: all of 2025. They take every
# listing, however late; previews stand for a run at the end of that year.
YEAR_START = "2025-01-01"
YEAR_END = "2025-12-31"
YEAR_NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def year_range(now=YEAR_NOW, start=YEAR_START, end=YEAR_END):
    """The sync range of the whole-year jobs (all of 2025) as UTC instants."""
    return ops.sync_range(now, start, end)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.calendar_events(read_calendar_pages(spark, data_dir))


# --------------------------------------------------------------------------
# Inputs and parts
# --------------------------------------------------------------------------


def calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar pages flattened to one row per listed event occurrence."""
    return _events(spark, data_dir)


def calendar_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest listed version of every calendar event."""
    return ops.event_versions(_events(spark, data_dir))


def weight_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body weight in kilograms per athlete and day."""
    return ops.weight_by_day(read_weight_docs(spark, data_dir))


def stress_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stress documents unnested into readings."""
    return ops.stress_samples(read_stress_docs(spark, data_dir))


def synced_id_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids already sent, per athlete."""
    return ops.synced_ids(read_sync_ledger(spark, data_dir))


def sync_window_events(
    spark: SparkSession, data_dir: str, now: dt.datetime = YEAR_NOW, start: str | None = YEAR_START, end: str | None = YEAR_END
) -> DataFrame:
    """Timed events of a run's range, latest version listed by ``now``."""
    lo, hi = ops.sync_range(now, start, end)
    return ops.window_events(_events(spark, data_dir), lo, hi, now).select(
        "athlete_id", "event_id", "summary", "start_at", "end_at"
    )


def unsynced_basketball_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basketball sessions of 2025 not sent yet."""
    lo, hi = year_range()
    return ops.unsynced_sessions(_events(spark, data_dir), read_sync_ledger(spark, data_dir), lo, hi).select(
        "athlete_id", "event_id", "summary", "start_at", "end_at"
    )


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = year_range()
    return ops.session_times(
        ops.unsynced_sessions(_events(spark, data_dir), read_sync_ledger(spark, data_dir), lo, hi)
    )


def _stress_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stress_from(read_stress_docs(spark, data_dir), year_range()[0])


def session_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local start, duration, kind and lookup dates of each new session."""
    return _sessions(spark, data_dir).select(
        "athlete_id", "event_id", "kind", "start_local", "duration_s", "minutes", "weight_date", "stress_date"
    )


def post_session_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress readings in the two hours after each session (same-day document)."""
    return ops.post_session_stress(_sessions(spark, data_dir), _stress_docs(spark, data_dir))


def post_session_stress_two_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-session stress when the window may cross into the next day."""
    s = ops.post_session_stress(_sessions(spark, data_dir), _stress_docs(spark, data_dir), same_day_only=False)
    mult, _ = ops.intensity("sample_count", "mean_stress")
    return s.withColumn("multiplier", mult)


def stress_intensity_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intensity band and multiplier per session."""
    s = ops.post_session_stress(_sessions(spark, data_dir), _stress_docs(spark, data_dir))
    mult, band = ops.intensity("sample_count", "mean_stress")
    return s.select("athlete_id", "event_id", band.alias("band"), mult.alias("multiplier"))


def multiplier_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each intensity band applies, per athlete."""
    bands = stress_intensity_multiplier(spark, data_dir)
    return bands.groupBy("athlete_id", "band").agg(F.count(F.lit(1)).alias("sessions"))


def session_base_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base calorie estimate from duration, kind and that day's weight."""
    weights = ops.weights_until(read_weight_docs(spark, data_dir), year_range()[1])
    s = ops.attach_weight(_sessions(spark, data_dir), ops.weight_by_day(weights))
    return s.select(
        "athlete_id", "event_id", "kind", "minutes", "weight_kg",
        ops.base_calories("kind", "minutes", "weight_kg").alias("base_calories"),
    )


def _all_sessions(spark: SparkSession, data_dir: str, ledger: DataFrame, now=None, start=YEAR_START, end=YEAR_END) -> DataFrame:
    lo, hi = ops.sync_range(now, start, end)
    return ops.sync_sessions(
        _events(spark, data_dir), read_weight_docs(spark, data_dir), read_stress_docs(spark, data_dir),
        ledger, lo, hi, now,
    )


def activity_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outgoing activity document of each new session, as flat columns."""
    return ops.flat_payload(_all_sessions(spark, data_dir, read_sync_ledger(spark, data_dir)))


def sync_calorie_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated calories of each new 2025 session beside that day's recorded basketball activities."""
    sessions = _all_sessions(spark, data_dir, read_sync_ledger(spark, data_dir))
    return ops.calorie_check(sessions, activities(spark, data_dir, years=[2025]))


def review_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's 2025 totals with the new basketball sessions added."""
    sessions = _all_sessions(spark, data_dir, read_sync_ledger(spark, data_dir))
    return after_sync.review_after_sync(activities(spark, data_dir, years=[2025]), sessions, 2025)


def sent_session_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent 2025 sessions beside their current calendar entry."""
    lo, hi = year_range()
    return after_sync.sent_session_changes(_events(spark, data_dir), read_sync_ledger(spark, data_dir), lo, hi)


def write_corrections(spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Check every sent 2025 session and store the corrections that are due.

    ``store_dir/corrections`` gets one record per session to replace or
    delete, one folder per batch. A record equal to the session's last one in
    another batch is not written again, and a batch that runs again replaces
    its own folder. The ledger stays as it is, so deleted sessions are not sent
    anew. Without ``store_dir`` a fresh folder is used. Returns the verdict on
    all sent sessions.
    """
    checked = Scratch(spark, "session_corrections").save(after_sync.session_corrections(
        read_calendar_pages(spark, data_dir), read_weight_docs(spark, data_dir), read_stress_docs(spark, data_dir),
        read_sync_ledger(spark, data_dir), *year_range(),
    ), "checked")
    due = checked.where("action != 'keep'")
    path = f"{(store_dir or run_dir(spark, 'session_corrections')).rstrip('/')}/corrections"
    stored = read_if_stored(spark, path)
    if stored is not None:
        record = F.struct(*(c for c in due.columns if c not in after_sync.EVENT))
        last = stored.where(F.col("batch_id") != batch_id).groupBy(*after_sync.EVENT).agg(F.max_by(record, "batch_id").alias("last"))
        due = due.join(last, after_sync.EVENT, "left").where(~record.eqNullSafe(F.col("last"))).drop("last")
    due.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")
    return checked


def session_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep, replace or delete every sent 2025 session; corrections go to a fresh store."""
    return write_corrections(spark, data_dir)


def athlete_day_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, energy, weight, stress and sessions of every athlete and day of 2025."""
    sessions = ops.unsynced_sessions(_events(spark, data_dir), empty_ledger(spark), *year_range())
    return day_log.athlete_day_log(
        activities(spark, data_dir, years=[2025]), weight_by_day(spark, data_dir), stress_samples(spark, data_dir), ops.session_times(sessions), 2025
    )


def session_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 sessions that a later complete listing of their time no longer shows."""
    return session_checks.session_cancellations(read_calendar_pages(spark, data_dir), read_sync_ledger(spark, data_dir), *year_range())


def session_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """New 2025 sessions beside the activity already recorded at the same time."""
    sessions = _all_sessions(spark, data_dir, read_sync_ledger(spark, data_dir))
    return session_checks.session_recordings(sessions, read_activity_records(spark, data_dir))


def session_last_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """New 2025 sessions with the last weight known before them and the calories it gives."""
    sessions = _all_sessions(spark, data_dir, read_sync_ledger(spark, data_dir))
    return session_checks.session_last_weight(sessions, weight_by_day(spark, data_dir))


def stress_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of high stress per athlete, across midnight and gaps in the readings."""
    return stress.stress_episodes(read_stress_docs(spark, data_dir))


def session_load_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly basketball load from the new 2025 sessions: count, minutes, calories."""
    sessions = _all_sessions(spark, data_dir, read_sync_ledger(spark, data_dir))
    return ops.session_load_by_week(sessions)


def weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day mean of the body weight per athlete and document day."""
    return ops.weight_trend(ops.weight_by_day(read_weight_docs(spark, data_dir)))


def sync_dry_run(
    spark: SparkSession, data_dir: str, now: dt.datetime = YEAR_NOW, start: str | None = YEAR_START, end: str | None = YEAR_END
) -> DataFrame:
    """Every new session and its calories; nothing is written."""
    return _all_sessions(spark, data_dir, read_sync_ledger(spark, data_dir), now, start, end).select(*ops.SESSION_COLUMNS)


# --------------------------------------------------------------------------
# Stateful batch sync
# --------------------------------------------------------------------------


class SyncStore:
    """Outbox and ledger tables of one sync store folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.outbox = f"{self.path}/outbox"
        self.ledger = f"{self.path}/ledger"

    def _read(self, path: str) -> DataFrame | None:
        return read_if_stored(self.spark, path)

    def sent_keys(self, seed_ledger: DataFrame, except_batch: int | None = None) -> DataFrame:
        """Seed ledger ids united with every stored batch except ``except_batch``."""
        keys = seed_ledger.select("athlete_id", "event_id")
        stored = self._read(self.ledger)
        if stored is not None:
            if except_batch is not None:
                stored = stored.where(F.col("batch_id") != except_batch)
            keys = keys.unionByName(stored.select("athlete_id", "event_id"))
        return keys

    def outbox_rows(self) -> DataFrame | None:
        return self._read(self.outbox)

    def ledger_rows(self) -> DataFrame | None:
        return self._read(self.ledger)


def sync_batch(
    store: SyncStore,
    events: DataFrame,
    weight_docs: DataFrame,
    stress_docs: DataFrame,
    seed_ledger: DataFrame,
    batch_id: int,
    lo: dt.datetime,
    hi: dt.datetime,
    now: dt.datetime | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Run one sync batch against ``store`` and return the sessions it emitted.

    A dry run computes the same rows and writes nothing.
    """
    known = store.sent_keys(seed_ledger, except_batch=batch_id)
    sessions = ops.sync_sessions(events, weight_docs, stress_docs, known, lo, hi, now)
    if dry_run:
        return sessions.select(*ops.SESSION_COLUMNS)
    synced_at = now or dt.datetime.now(dt.timezone.utc)
    out = sessions.select(*ops.SESSION_COLUMNS, "payload")
    out.write.mode("overwrite").parquet(f"{store.outbox}/batch_id={int(batch_id)}")
    written = store.spark.read.parquet(f"{store.outbox}/batch_id={int(batch_id)}")
    written.select(
        "athlete_id", "event_id", F.lit(synced_at).cast("timestamp").alias("synced_at")
    ).write.mode("overwrite").parquet(f"{store.ledger}/batch_id={int(batch_id)}")
    return written.select(*ops.SESSION_COLUMNS)


def run_session_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    batch_id: int = 0,
    now: dt.datetime | None = None,
    start: str | None = YEAR_START,
    end: str | None = YEAR_END,
    dry_run: bool = False,
) -> DataFrame:
    """Sync the calendar listings of ``data_dir`` into the store at ``store_dir``.

    Only listings fetched by ``now`` count; without it, all do.
    """
    lo, hi = ops.sync_range(now, start, end)
    return sync_batch(
        SyncStore(spark, store_dir),
        ops.calendar_events(read_calendar_pages(spark, data_dir)),
        read_weight_docs(spark, data_dir),
        read_stress_docs(spark, data_dir),
        read_sync_ledger(spark, data_dir),
        batch_id, lo, hi, now, dry_run,
    )


def session_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all of 2025 into a fresh store and return the emitted sessions."""
    return run_session_sync(spark, data_dir, run_dir(spark, "session_sync"))


def ledger_state(store: SyncStore, seed_ledger: DataFrame) -> DataFrame:
    """The ledger after all stored batches; ``newly`` marks ids the store added."""
    seed = seed_ledger.select("athlete_id", "event_id").distinct().withColumn("newly", F.lit(False))
    stored = store.ledger_rows()
    if stored is None:
        return seed
    keys = ["athlete_id", "event_id"]
    added = stored.select(*keys).distinct().join(seed.select(*keys), keys, "left_anti")
    return seed.unionByName(added.withColumn("newly", F.lit(True)))


def ledger_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after syncing 2025 into a fresh store."""
    path = run_dir(spark, "ledger_update")
    run_session_sync(spark, data_dir, path).count()
    return ledger_state(SyncStore(spark, path), read_sync_ledger(spark, data_dir))


def export_ledger(store: SyncStore, seed_ledger: DataFrame, path: str) -> None:
    """Write the compacted ledger (distinct keys, first send time) to ``path``."""
    keys = seed_ledger.select("athlete_id", "event_id", "synced_at")
    stored = store.ledger_rows()
    if stored is not None:
        keys = keys.unionByName(stored.select("athlete_id", "event_id", "synced_at"))
    ops.synced_ids(keys).withColumnRenamed("first_synced_at", "synced_at").write.mode("overwrite").parquet(path)
