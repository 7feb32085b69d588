"""Rendered documents against hand-written expected text (fixture athlete)."""

import json

import pytest

from stridelake.operators import reports, sync as sync_ops
from stridelake.operators.activities import canonical_activities
from tests.builders import HAND_WORKED, activity_rows


@pytest.fixture(scope="module")
def acts(spark):
    return canonical_activities(activity_rows(spark, HAND_WORKED)).cache()


def test_review_document(acts):
    doc = reports.review_documents(acts).where("year = 2023").first()["markdown"].split("\n")
    assert doc[0] == "# Training in 2023"
    assert doc[2].endswith("was active on 3 of 365 days, at most 2 in a row.")
    assert "| Hours | 5.0 | 0.1 |" in doc
    assert "| Active kcal | 1600 | 31 |" in doc
    assert doc[-4:] == [
        "| Longest | 2.0 h | Cycling | 2023-01-02 |",
        "| Farthest | 50.0 km | Cycling | 2023-01-02 |",
        "| Most calories | 1000 kcal |  | 2023-01-02 |",
        "| Fastest 50 km ride | 25.2 km/h |  | 2023-01-02 |",
    ]


def test_review_document_drops_absent_records(acts):
    doc = reports.review_documents(acts).where("year = 2024").first()["markdown"]
    assert "of 366 days" in doc
    assert "Fastest" not in doc
    assert "| Farthest | 50.0 km | Cycling | 2024-03-01 |" in doc


def test_comparison_document(acts):
    lines = reports.comparison_documents(acts, 2023, 2024).first()["markdown"].split("\n")
    assert "| Hours | 5.0 | 6.0 | +20.0% |" in lines
    assert "| Longest rest streak | 291 | 304 | +4.5% |" in lines
    sports = lines[lines.index("| --- | --- | --- | --- | ---: |") + 1 :]
    assert [line.split(" | ")[0][2:] for line in sports] == ["Cycling", "Other", "Basketball", "Running", "Commuting (Bike)"]
    assert sports[2] == "| Basketball | 0.0 → 1.5 | 0 → 1 | 0 → 0 | +∞% |"


def test_payload_document(spark):
    from tests.builders import SYNC_RANGE, sync_inputs

    LO, HI = SYNC_RANGE

    pages, weights, docs, led = sync_inputs(spark)
    s = sync_ops.sync_sessions(sync_ops.calendar_events(pages), weights, docs, led, LO, HI)
    doc = json.loads(sync_ops.payload_json(s.where("event_id = 'b'")).first()["document"])
    assert doc == {
        "activityTypeDTO": {"typeKey": "basketball"},
        "accessControlRuleDTO": {"typeId": 2, "typeKey": "private"},
        "timeZoneUnitDTO": {"unitKey": "Europe/Berlin"},
        "activityName": "Falken (Heim)",
        "metadataDTO": {"autoCalcCalories": False},
        "summaryDTO": {"startTimeLocal": "2025-03-04T19:00:00.000", "distance": 0.0, "duration": 7200.0, "calories": 1003.0},
    }
