"""Report writers replace only the partitions they computed."""

import os

import pyarrow.parquet as pq

from stridelake.operators.presentation import ordered
from stridelake.plans import compare, review
from tests.builders import activity_rows


def test_review_rerun_replaces_only_its_years(spark, sf0001, scratch):
    out = os.path.join(scratch, "review")
    paths = review.write_review(spark, sf0001, out)
    summary = spark.read.parquet(paths["summary"])
    before = {r["year"]: r["n"] for r in summary.groupBy("year").count().withColumnRenamed("count", "n").collect()}
    review.write_review(spark, sf0001, out, years=[2024])
    after = {r["year"]: r["n"] for r in spark.read.parquet(paths["summary"]).groupBy("year").count().withColumnRenamed("count", "n").collect()}
    assert before == after
    heat = spark.read.parquet(paths["heatmap"]).where("year = 2024")
    assert heat.count() % 168 == 0


def test_review_of_a_year_that_lost_its_activities(spark, scratch):
    out, data = os.path.join(scratch, "review"), os.path.join(scratch, "data")
    rows = [(year, "running", f"{year}-05-01 10:00:00", 60.0, 1.0, 1.0, 1.0, 1.0) for year in (2023, 2024)]
    for kept in (rows, rows[:1]):
        activity_rows(spark, kept).write.mode("overwrite").parquet(f"{data}/activity_records.parquet")
        paths = review.write_review(spark, data, out, years=[2023, 2024])
    for name, path in paths.items():
        assert spark.read.parquet(path).where("year = 2024").count() == 0, name
    assert spark.read.parquet(paths["summary"]).count() == 1


def test_comparison_written_per_year_pair(spark, sf0001, scratch):
    out = os.path.join(scratch, "cmp")
    paths = compare.write_comparison(spark, sf0001, out, 2024, 2025)
    core = spark.read.parquet(paths["core"])
    assert {r["years"] for r in core.select("years").distinct().collect()} == {"2024_2025"}


def test_ordered_sorts_within_partitions(spark, sf0001):
    df = review.weekday_hour_heatmap(spark, sf0001).coalesce(1)
    rows = ordered(df).collect()
    keys = [(r["athlete_id"], r["year"], r["weekday"], r["hour"]) for r in rows]
    assert keys == sorted(keys)
    plan = ordered(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_written_files_keep_the_display_order(spark, sf0001, scratch):
    paths = review.write_review(spark, sf0001, os.path.join(scratch, "order"), years=[2024])
    files = [os.path.join(folder, name) for folder, _, names in os.walk(paths["heatmap"]) for name in names if name.endswith(".parquet")]
    assert files
    for file in files:
        table = pq.ParquetFile(file).read(columns=["athlete_id", "weekday", "hour"])
        keys = [tuple(row.values()) for row in table.to_pylist()]
        assert keys == sorted(keys)
