"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.activities import canonical_activities
from stridelake.sources.tables import read_activity_records


def activities(spark: SparkSession, data_dir: str, dedupe: bool = True, years=None) -> DataFrame:
    """The canonical activity table of ``data_dir``'s raw exports.

    ``years`` restricts it to activities starting in those years; the filter
    is applied to the raw rows, before the de-duplication shuffle.
    """
    return canonical_activities(read_activity_records(spark, data_dir), dedupe=dedupe, years=years)
