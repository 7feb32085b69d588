"""The session sync run continuously over calendar listings as they arrive.

Each micro-batch of listing pages runs one sync batch against the sync store
(see :mod:`stridelake.plans.sync`) with the micro-batch id as batch id. The
store's ledger is the stream's state: it never expires, because a backfill
may list an old event again. Restarting from the checkpoint resumes after the
last committed batch; a batch that failed is rerun whole and overwrites its
own outbox and ledger partitions, so no session is sent twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators import sync as ops
from stridelake.plans.sync import SyncStore, sync_batch


def start_sync_stream(
    pages_stream: DataFrame,
    weight_docs: DataFrame,
    stress_docs: DataFrame,
    seed_ledger: DataFrame,
    store_dir: str,
    lo: dt.datetime,
    hi: dt.datetime,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start syncing ``pages_stream`` into the store at ``store_dir``."""
    spark = pages_stream.sparkSession
    store = SyncStore(spark, store_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        events = ops.calendar_events(batch)
        sync_batch(store, events, weight_docs, stress_docs, seed_ledger, batch_id, lo, hi)

    writer = pages_stream.writeStream.option("checkpointLocation", f"{store_dir}/checkpoint").foreachBatch(run)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def emitted(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every session the stream emitted so far."""
    rows = SyncStore(spark, store_dir).outbox_rows()
    if rows is None:
        raise FileNotFoundError(f"no outbox under {store_dir}")
    return rows.select(*ops.SESSION_COLUMNS)
