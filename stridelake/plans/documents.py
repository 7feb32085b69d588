"""Report documents: Markdown text per athlete-year or athlete.

``write_documents`` stores the documents with the ids they belong to;
rendering and writing both run on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import reports
from stridelake.operators.compare import DEFAULT_YEARS, check_years
from stridelake.plans.common import activities
from stridelake.sources.tables import write_partitioned

Y1, Y2 = DEFAULT_YEARS


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One year-in-review Markdown document per athlete and year."""
    return reports.review_documents(activities(spark, data_dir))


def comparison_documents(spark: SparkSession, data_dir: str, y1: int = Y1, y2: int = Y2) -> DataFrame:
    """One two-year comparison Markdown document per athlete."""
    y1, y2 = check_years(y1, y2)
    return reports.comparison_documents(activities(spark, data_dir, years=(y1, y2)), y1, y2)


def write_documents(docs: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write the documents with their ids, one folder per partition value, replacing those.

    Rows are spread by athlete, so several tasks write one year's documents.
    """
    write_partitioned(docs.repartition("athlete_id"), path, partition_by)
