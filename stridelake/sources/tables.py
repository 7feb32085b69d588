"""Readers for the raw tables and writers for derived ones.

Every reader applies the declared schema from :mod:`stridelake.sources.schemas`
so that column pruning and filter pushdown reach the Parquet scan and no type
is ever inferred.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from stridelake.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_activity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_records")


def read_cached_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cached_years")


def read_calendar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calendar_pages")


def read_weight_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weight_docs")


def read_stress_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stress_docs")


def read_sync_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sync_ledger")


def read_activity_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read yearly JSON exports laid out as ``athlete_id=<id>/<year>.json``.

    Each file holds one JSON array of activities. The owner comes from the
    folder name through partition discovery, so one scan covers every athlete.
    """
    schema = T.StructType(
        schemas.ACTIVITY_EXPORT.fields + [T.StructField("athlete_id", T.LongType())]
    )
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
        .select([f.name for f in schemas.ACTIVITY_RECORDS.fields])
    )


def read_ledger_json(spark: SparkSession, path: str, athlete_id: int) -> DataFrame:
    """Import a ledger kept as one JSON list of event ids for one athlete."""
    ids = (
        spark.read.text(path, wholetext=True)
        .select(F.explode(F.from_json("value", "array<string>")).alias("event_id"))
    )
    return ids.select(
        F.lit(athlete_id).cast("bigint").alias("athlete_id"),
        "event_id",
        F.lit(None).cast("timestamp").alias("synced_at"),
    )


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A typed empty ledger, used when no ledger exists yet."""
    return spark.createDataFrame([], schemas.SYNC_LEDGER)


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or None where nothing was written yet.

    Only a missing path counts as that; a damaged table raises its error.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet ledger at ``path``; a ledger not written yet is empty."""
    stored = read_if_stored(spark, path, schemas.SYNC_LEDGER)
    return empty_ledger(spark) if stored is None else stored.select(*schemas.SYNC_LEDGER.fieldNames())


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains.

    Dynamic partition overwrite keeps other partitions of ``path`` intact, so a
    rerun for some years replaces exactly those years.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_years(df: DataFrame, path: str, years: Iterable[int]) -> None:
    """Write ``df`` by year and replace all of ``years``, those without rows too.

    A year of which nothing is left gets an empty partition, so that rows of an
    earlier run do not stay behind. Other years of ``path`` are kept.
    """
    written = Observation()
    write_partitioned(df.observe(written, F.collect_set("year").alias("years")), path, ["year"])
    for year in sorted({int(year) for year in years} - set(written.get["years"])):
        df.drop("year").limit(0).write.mode("overwrite").parquet(f"{path}/year={year}")


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream of table ``name``.

    ``path`` is a folder, or a pattern for files and folders of part files.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
