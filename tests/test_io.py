"""Round trips of the readers and writers in fresh folders."""

import json
import os

import pytest
from pyspark.sql import functions as F

from stridelake.plans import documents, ingest
from stridelake.sources.tables import (
    read_activity_exports,
    read_activity_records,
    read_ledger,
    read_ledger_json,
    read_sync_ledger,
    write_partitioned,
)


def test_json_exports_round_trip(spark, sf0001, scratch):
    raw = read_activity_records(spark, sf0001)
    rows = raw.where(F.year(F.to_timestamp("startTimeLocal")) == 2024).collect()
    by_athlete = {}
    for r in rows:
        d = r.asDict(recursive=True)
        d["fetched_at"] = d["fetched_at"].isoformat()
        by_athlete.setdefault(d.pop("athlete_id"), []).append(d)
    for athlete, acts in by_athlete.items():
        folder = os.path.join(scratch, f"athlete_id={athlete}")
        os.makedirs(folder)
        with open(os.path.join(folder, "2024.json"), "w") as f:
            json.dump(acts + [dict(acts[0], extra_field=1)], f)
    back = read_activity_exports(spark, scratch)
    assert back.columns == raw.columns
    assert back.dropDuplicates(["activity_id"]).count() == len({r["activity_id"] for r in rows})
    assert back.count() == len(rows) + len(by_athlete)


def test_ledger_json_import(spark, scratch):
    path = os.path.join(scratch, "ledger.json")
    with open(path, "w") as f:
        json.dump(["a", "b", "a"], f)
    ids = sorted(r["event_id"] for r in read_ledger_json(spark, path, 7).collect())
    assert ids == ["a", "a", "b"]


def test_dynamic_overwrite_keeps_other_years(spark, sf0001, scratch):
    path = os.path.join(scratch, "canonical")
    raw = read_activity_records(spark, sf0001)
    ingest.ingest_activities(raw, path)
    total = ingest.read_canonical(spark, path).count()
    only_2024 = raw.where(F.col("startTimeLocal").startswith("2024"))
    ingest.ingest_activities(only_2024, path)
    again = ingest.read_canonical(spark, path)
    assert again.count() == total
    write_partitioned(again.where("year = 2025").limit(3), path, ["year"])
    assert ingest.read_canonical(spark, path).where("year = 2025").count() == 3
    assert ingest.read_canonical(spark, path).where("year = 2024").count() > 0


def test_unparseable_start_fails(spark, scratch):
    from tests.builders import activity_rows

    bad = activity_rows(spark, [(1, "running", "not a time", 60.0, None, None, None, None)])
    with pytest.raises(Exception):
        ingest.ingest_activities(bad, os.path.join(scratch, "bad"))


def test_documents_written_per_year(spark, sf0001, scratch):
    docs = documents.review_documents(spark, sf0001)
    documents.write_documents(docs, os.path.join(scratch, "docs"), ["year"])
    back = spark.read.parquet(os.path.join(scratch, "docs"))
    assert back.select("athlete_id", "year").distinct().count() == docs.count() == back.count()


def test_damaged_ledger_is_not_taken_for_an_empty_one(spark, scratch):
    path = os.path.join(scratch, "damaged")
    os.mkdir(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as file:
        file.write("not a table, made up for this test")
    with pytest.raises(Exception):
        read_ledger(spark, path).count()


def test_absent_ledger_is_empty(spark, sf0001, scratch):
    assert read_ledger(spark, os.path.join(scratch, "none")).count() == 0
    path = os.path.join(scratch, "ledger")
    read_sync_ledger(spark, sf0001).write.parquet(path)
    assert read_ledger(spark, path).count() == read_sync_ledger(spark, sf0001).count()
