"""Streaks of training days kept up to date while activities arrive.

Every micro-batch turns its rows into bitmaps of active days, merges them with
the stored ones of the same athletes, and stores both their bitmaps and their
streaks under ``batch_id=<n>``. A late upload sets a bit like any other row, so
it can lengthen a run or join two. A batch only reads what earlier batches
wrote and overwrites its own partitions: a retried or replayed batch gives the
same tables again. Every ``FULL_EVERY``-th batch stores all athletes, so that
later ones need not look further back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.timeparts import parse_local_start
from stridelake.operators.streaks import day_bitmaps, merge_bitmaps, streaks
from stridelake.sources.tables import read_if_stored

FULL_EVERY = 16
BITMAPS = "athlete_id long, block long, days long, batch_id int"
STREAKS = (
    "athlete_id long, active_days long, longest_days int, longest_start date, latest_days int, latest_start date, "
    "longest_rest_days int, batch_id int"
)


def _stored(spark: SparkSession, path: str, schema: str, last: int) -> DataFrame | None:
    """Every athlete's rows of the latest batch up to ``last`` that wrote any."""
    rows = read_if_stored(spark, path, schema)
    if rows is None or last < 0:
        return None
    rows = rows.where(F.col("batch_id").between(last // FULL_EVERY * FULL_EVERY, last))
    newest = rows.groupBy("athlete_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["athlete_id", "batch_id"], "left_semi").drop("batch_id")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add the training days of one micro-batch of raw activity rows."""
    spark = batch.sparkSession
    bitmaps = day_bitmaps(batch.select("athlete_id", F.to_date(parse_local_start(F.col("startTimeLocal"))).alias("date")))
    before = _stored(spark, f"{out_dir}/days", BITMAPS, batch_id - 1)
    if before is not None:
        if batch_id % FULL_EVERY:
            before = before.join(bitmaps.select("athlete_id").distinct(), "athlete_id", "left_semi")
        bitmaps = merge_bitmaps(bitmaps, before)
    path = f"{out_dir}/days/batch_id={batch_id}"
    bitmaps.write.mode("overwrite").parquet(path)
    streaks(spark.read.schema(bitmaps.schema).parquet(path)).write.mode("overwrite").parquet(f"{out_dir}/streaks/batch_id={batch_id}")


def start_streak_stream(raw_stream: DataFrame, out_dir: str, **trigger) -> StreamingQuery:
    """Keep the streak table below ``out_dir`` up to date; progress is checkpointed there.

    ``trigger`` is passed on to the stream; without it, all available input is
    processed and the stream ends.
    """
    writer = raw_stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
    return writer.foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, out_dir)).trigger(**trigger or {"availableNow": True}).start()


def current_streaks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streaks of every athlete after the last batch."""
    path = f"{out_dir}/streaks"
    last = spark.read.schema(STREAKS).parquet(path).agg(F.max("batch_id")).first()[0]
    return _stored(spark, path, STREAKS, -1 if last is None else last)
