"""Loading raw activity exports into the canonical, year-partitioned store.

``ingest_activities`` rewrites the canonical table for the years present in
its input. ``load_missing_years`` is the incremental load: it stores an
athlete-year the first time it is requested and never refreshes it;
``refresh_stale_years`` does that for the years that miss later activities.

The incremental store keeps each load in its own ``load_id=<n>`` folder
(partitioned by year inside) and records the athlete-years it stored in a
cache log with the same ``load_id``. The next load number is one above the
highest recorded, so a load that failed before recording itself is rerun
under the same number and overwrites its own partial output; a rerun after
success finds nothing missing and writes nothing.

A refresh is a load as well. An athlete-year consists of the rows of the last
load that recorded it, so earlier loads are never rewritten, and the store can
be read as it was after any of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.activities import KEY, canonical_activities, sum0
from stridelake.operators.exports import exported_activities, parse_exports
from stridelake.session import Scratch, run_dir
from stridelake.sources.tables import read_activity_records, read_if_stored, read_table, write_partitioned, write_years

CANONICAL_COLUMNS = [
    "athlete_id", "activity_id", "year", "month", "date", "day_of_year", "start_time", "sport",
    "duration_hours", "distance_km", "calories", "elevation_gain", "speed_kmh",
]

# What is read back of the incremental store and of its log.
STORED_SCHEMA = "athlete_id long, activity_id long, duration_hours double, load_id int, year int"
LOG_SCHEMA = "athlete_id long, year int, cached_at timestamp, load_id int"

DEFAULT_YEARS = (2021, 2022, 2023, 2024, 2025)


def ingest_activities(raw: DataFrame, out_path: str) -> None:
    """Write the canonical table partitioned by year, replacing those years.

    Start times are parsed with ANSI semantics, so an unparseable start time
    fails the job instead of producing a null year. The stored table also
    keeps the raw measures (with their nulls) and the type key, so every
    report can run on it directly, without de-duplicating raw exports again.
    """
    write_partitioned(canonical_activities(raw), out_path, ["year"])


def read_canonical(spark: SparkSession, path: str) -> DataFrame:
    """The published columns of a canonical store."""
    return spark.read.parquet(path).select(*CANONICAL_COLUMNS)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """A canonical store with every column the operators use."""
    return spark.read.parquet(path)


def activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``data_dir``'s activity exports into a fresh store and read it back."""
    path = f"{run_dir(spark, 'activity_ingest')}/activities"
    ingest_activities(read_activity_records(spark, data_dir), path)
    return read_canonical(spark, path)


def load_missing_years(
    raw: DataFrame,
    store_path: str,
    cache_log_path: str,
    years=DEFAULT_YEARS,
    now: dt.datetime | None = None,
) -> int | None:
    """Append the requested athlete-years that are not stored yet.

    Returns the load id written, or None when nothing was missing.
    """
    spark = raw.sparkSession
    years = [int(y) for y in years]
    log = read_if_stored(spark, cache_log_path)

    def missing(acts: DataFrame) -> DataFrame:
        if log is None:
            return acts
        return acts.join(log.select("athlete_id", "year"), ["athlete_id", "year"], "left_anti")

    if missing(canonical_activities(raw, dedupe=False, years=years)).isEmpty():
        return None
    load_id = 0 if log is None else (log.agg(F.max("load_id")).first()[0] or 0) + 1
    rows = missing(canonical_activities(raw, years=years)).select(*CANONICAL_COLUMNS)
    rows.write.mode("overwrite").partitionBy("year").parquet(f"{store_path}/load_id={load_id}")
    cached_at = now or dt.datetime.now(dt.timezone.utc)
    stored = spark.read.parquet(f"{store_path}/load_id={load_id}").select("athlete_id", "year").distinct()
    stored.select("athlete_id", "year", F.lit(cached_at).cast("timestamp").alias("cached_at")).write.mode(
        "overwrite"
    ).parquet(f"{cache_log_path}/load_id={load_id}")
    return load_id


def refresh_stale_years(raw: DataFrame, store_path: str, cache_log_path: str) -> int | None:
    """Replace the stored athlete-years that miss activities fetched later.

    A replaced year gets all its activities, and the greatest ``fetched_at``
    among them as its new ``cached_at``. Returns the load id written, or None
    when every stored year is complete.
    """
    spark = raw.sparkSession
    log = spark.read.schema(LOG_SCHEMA).parquet(cache_log_path)
    newest = canonical_activities(raw, dedupe=False).groupBy(*KEY).agg(F.max("fetched_at").alias("newest"))
    stale = newest.join(_last_entries(log), KEY).where("newest > cached_at").selectExpr(*KEY, "newest AS cached_at")
    scratch = Scratch(spark, "stale_years")
    stale = scratch.save(stale, "stale")
    load_id = None
    if not stale.isEmpty():
        load_id = log.agg(F.max("load_id")).first()[0] + 1
        rows = canonical_activities(raw).join(stale, KEY, "left_semi").select(*CANONICAL_COLUMNS)
        rows.write.mode("overwrite").partitionBy("year").parquet(f"{store_path}/load_id={load_id}")
        stale.write.mode("overwrite").parquet(f"{cache_log_path}/load_id={load_id}")
    scratch.drop()
    return load_id


def _last_entries(log: DataFrame) -> DataFrame:
    """When each athlete-year was last stored."""
    return log.groupBy(*KEY).agg(F.max_by("cached_at", "load_id").alias("cached_at"))


def stored_activities(spark: SparkSession, store_path: str, cache_log_path: str, after_load: int | None = None) -> DataFrame:
    """Every stored activity: athlete, year, activity id and hours.

    ``after_load`` gives the store as it was after that load. Rows of a load
    that has not recorded itself, and those replaced since, are left out.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(cache_log_path)
    last = log.agg(F.max("load_id")).first()[0] if after_load is None else after_load
    rows = spark.read.schema(STORED_SCHEMA).parquet(store_path).where(F.col("load_id") <= F.lit(last))
    later = log.where(F.col("load_id") <= F.lit(last)).selectExpr("athlete_id AS a", "year AS y", "load_id AS later")
    replaced = F.expr("athlete_id = a AND year = y AND later > load_id")
    return rows.join(later, replaced, "left_anti").select(*KEY, "activity_id", "duration_hours")


def stored_year_changes(spark: SparkSession, store_path: str, cache_log_path: str, since_load: int) -> DataFrame:
    """Activities and hours of every stored athlete-year after ``since_load`` and now.

    Returns one row per recorded athlete-year, with the time it was last
    stored; a year without activities has zeros.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(cache_log_path)
    result = _last_entries(log)
    for name, load in (("before", since_load), ("after", None)):
        totals = stored_activities(spark, store_path, cache_log_path, load).groupBy(*KEY).agg(
            F.count("*").alias(f"activities_{name}"), sum0("duration_hours").alias(f"hours_{name}")
        )
        result = result.join(totals, KEY, "left")
    counts = ["activities_before", "activities_after", "hours_before", "hours_after"]
    return result.fillna(0, counts).select(*KEY, *counts, "cached_at")


def import_year_exports(exports: DataFrame, out_path: str) -> None:
    """Store the activities of yearly export files, and list the unreadable files.

    Below ``out_path``, ``activities`` holds the activities by year and
    ``unreadable`` the athlete, year and export time of every file that is not
    one complete JSON list. A rerun replaces both for every year of its files:
    a repaired file is no longer listed, and one that has become unreadable
    leaves no activities behind.
    """
    years = [row.year for row in exports.select("year").distinct().collect()]
    parsed = parse_exports(exports)
    write_years(exported_activities(parsed), f"{out_path}/activities", years)
    unreadable = parsed.where("listed IS NULL").select("athlete_id", "year", "exported_at")
    write_years(unreadable, f"{out_path}/unreadable", years)


def year_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import ``data_dir``'s yearly export files into a fresh store and read it back."""
    path = run_dir(spark, "year_export_import")
    import_year_exports(read_table(spark, data_dir, "year_exports"), path)
    schema = exported_activities(parse_exports(read_table(spark, data_dir, "year_exports"))).schema
    return spark.read.schema(schema).parquet(f"{path}/activities").select(*schema.fieldNames())
