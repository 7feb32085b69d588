"""Training totals maintained continuously from arriving activity exports.

Each micro-batch of raw rows is processed as a small batch job:

1. copies inside the batch are removed by a hash aggregation, which
   combines them map-side, so even a very large group of copies costs one
   row per task before the shuffle;
2. copies of earlier batches are removed by an anti join with the activity
   ids already stored. Copies are identical, ``fetched_at`` included, so
   only stored rows of the fetch days present in the batch can match; the
   store is written sorted by fetch day, so Parquet row-group statistics
   let the scan skip the other days;
3. the new rows are stored under ``activities/batch_id=<n>``, and the
   totals they change under ``totals/batch_id=<n>``, with their new values.

Nothing expires and nothing is dropped for lateness: an activity uploaded
months late, or an old export that arrives last, still counts in its year.
A batch overwrites only its own two partitions and ignores its own earlier
output when it looks for stored ids, so a retried or replayed batch writes
the same rows again. Every ``FULL_EVERY``-th batch writes all totals, so the
current ones are each key's last row since then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.activities import canonical_activities, sum0
from stridelake.session import Scratch
from stridelake.sources.tables import read_if_stored

ANNUAL = ["athlete_id", "year"]
DAILY = ["athlete_id", "date"]
MICROS_PER_DAY = 86_400_000_000
FULL_EVERY = 16

# Rows kept in the activity store of the stream.
STORE_SCHEMA = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("distance_m", T.DoubleType()),
    T.StructField("calories_raw", T.DoubleType()),
    T.StructField("fetched_day", T.LongType()),
])


def _fetched_day() -> F.Column:
    """Whole days since 1970 of ``fetched_at`` in UTC (independent of the session zone)."""
    return F.expr(f"unix_micros(fetched_at) div {MICROS_PER_DAY}")


def _key_and_sums(daily: bool) -> tuple[list[str], dict[str, str]]:
    """Key of the totals table, and the stored columns that its sums add up."""
    if daily:
        return DAILY, {"calories": "calories_raw"}
    return ANNUAL, {"seconds": "duration_s", "metres": "distance_m", "calories": "calories_raw"}


def _totals_schema(daily: bool) -> str:
    key, sums = _key_and_sums(daily)
    return ", ".join([f"athlete_id long, {key[1]} {'date' if daily else 'int'}", *(f"{c} double" for c in sums), "activities long, batch_id int"])


def _totals_after(spark: SparkSession, out_dir: str, batch_id: int, daily: bool) -> DataFrame | None:
    """Every key's totals after a batch; None before the first."""
    key, sums = _key_and_sums(daily)
    stored = read_if_stored(spark, f"{out_dir}/totals", _totals_schema(daily))
    if stored is None:
        return None
    recent = stored.where(F.col("batch_id").between(batch_id // FULL_EVERY * FULL_EVERY, batch_id))
    last = recent.groupBy(*key).agg(F.max_by(F.struct(*sums, "activities"), "batch_id").alias("last"))
    return last.select(*key, "last.*")


def _write_totals(added: DataFrame, batch_id: int, out_dir: str, daily: bool) -> None:
    """Add a batch's new activities to the totals of their keys."""
    key, sums = _key_and_sums(daily)
    totals = added.groupBy(*key).agg(*(sum0(c).alias(name) for name, c in sums.items()), F.count("*").alias("activities"))
    before = _totals_after(added.sparkSession, out_dir, batch_id - 1, daily)
    if before is not None:
        if batch_id % FULL_EVERY:
            before = before.join(totals.select(*key), key, "left_semi")
        totals = totals.unionByName(before).groupBy(*key).agg(*(F.sum(c).alias(c) for c in (*sums, "activities")))
    totals.write.mode("overwrite").parquet(f"{out_dir}/totals/batch_id={batch_id}")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, daily: bool = False) -> None:
    """Add one micro-batch of raw activity rows to the store and the totals."""
    spark = batch.sparkSession
    scratch = Scratch(spark, "activity_batch")
    rows = scratch.save(canonical_activities(batch).withColumn("fetched_day", _fetched_day()), "rows")
    days = [r[0] for r in rows.select("fetched_day").distinct().collect()]
    store = f"{out_dir}/activities"
    stored_schema = T.StructType(STORE_SCHEMA.fields + [T.StructField("batch_id", T.IntegerType())])
    stored = read_if_stored(spark, store, stored_schema)
    if stored is not None and days:
        earlier = stored.where(F.col("fetched_day").isin(days) & (F.col("batch_id") != int(batch_id)))
        rows = rows.join(earlier.select("activity_id", "fetched_day"), ["activity_id", "fetched_day"], "left_anti")
    new_path = f"{store}/batch_id={int(batch_id)}"
    rows.select(*STORE_SCHEMA.fieldNames()).sortWithinPartitions("fetched_day", "activity_id").write.mode(
        "overwrite"
    ).parquet(new_path)
    added = spark.read.schema(STORE_SCHEMA).parquet(new_path)
    _write_totals(added, int(batch_id), out_dir, daily)
    scratch.drop()


def start_totals_stream(
    raw_stream: DataFrame,
    out_dir: str,
    daily: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the totals stream; progress is checkpointed under ``out_dir``."""
    writer = raw_stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id, out_dir, daily)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str, daily: bool = False) -> DataFrame:
    """The totals after the last batch."""
    batches = spark.read.schema(_totals_schema(daily)).parquet(f"{out_dir}/totals")
    totals = _totals_after(spark, out_dir, batches.agg(F.max("batch_id")).first()[0] or 0, daily)
    if daily:
        return totals.select(*DAILY, "calories", "activities")
    return totals.selectExpr(*ANNUAL, "seconds / 3600.0D AS hours", "activities", "metres / 1000.0D AS km", "calories")
