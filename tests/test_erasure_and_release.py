"""Erasing patients and releasing quarantined rows.  All ids and names are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from curata.jobs import publish
from curata.plans import erasure, reprocessing
from curata.sources import feeds

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
KEY = b"k" * 32
PATIENTS = [("P1", "1980-01-01"), (" p1", "1981-01-01"), ("P2", "1990-01-01"), ("P3", "02/03/1990"), ("p1", None), ("P4", "1970-01-01"), ("P4", "1970-01-01")]
VISITS = [
    ("V1", "P1", "DR1", "2024-01-01"), ("V2", "p1 ", "DR2", "2024-01-02"), ("V3", "P2", "DR1", "2024-01-03"), ("V4", "P1", None, "2024-01-04"),
    ("V4", "P2", "DR1", "2024-01-05"), ("V5", "P3", "DR1", "03/04/2024"), ("V6", "P4", "DR3", "1960-01-01"), (None, "P1", "DR1", "2024-01-06"),
]
LABS = [("V1", "cbc", 1), ("V2", "cbc", 2), ("V3", "cbc", 3), ("V4", "cbc", 4), ("V5", "cbc", 5), ("V5", "tsh", 6), ("V5", "tsh", 6), ("V1", None, 7), (None, "cbc", 8)]


@pytest.fixture()
def extracts(spark, scratch_dir):
    def store(name: str, rows: list[dict]) -> None:
        schema = feeds.RAW_SCHEMAS[name]
        full = [{f.name: r.get(f.name, AT if "_at" in f.name else None) for f in schema} for r in rows]
        spark.createDataFrame([tuple(r.values()) for r in full], schema).write.parquet(f"{scratch_dir}/{name}.parquet")

    store("patient_records", [{"patient_id": i, "first_name": "ann", "last_name": "lee", "date_of_birth": d, "source_file": "p"} for i, d in PATIENTS])
    store("visit_records", [{"visit_id": v, "patient_id": p, "provider_id": d, "visit_date": t, "icd_code": "J06", "source_file": "v"} for v, p, d, t in VISITS])
    store("lab_results", [{"visit_id": v, "test_name": t, "test_value": "1", "accession_no": a, "source_file": "l"} for v, t, a in LABS])
    store("icd_codes", [{"diagnosis_code": "J06"}])
    store("patient_amendments", [{"patient_id": i, "change_type": c} for i, c in [("P1 ", " delete"), (" ", "DELETE"), ("N/A", "DELETE"), ("P2", "UPDATE")]])
    return scratch_dir


def test_rows_that_stay_are_written_once_and_kept_if_they_cannot_be_moved(spark, extracts, monkeypatch):
    out, written = f"{extracts}/out", []

    def stuck(_, source: str, target: str) -> None:
        written.append((source, target))
        raise OSError("made-up failure of the storage")

    monkeypatch.setattr(erasure, "move_files", stuck)
    with pytest.raises(OSError, match="made-up failure") as error:
        publish.patient_erasure(spark, extracts, out, KEY)
    ((source, target),) = written
    assert target == f"{out}/curated/dim_patient"
    assert any(source in note for note in error.value.__notes__)
    assert (spark.read.parquet(source).count(), spark.read.parquet(target).count()) == (1, 0)


def test_released_rows_take_their_dependents_along(spark, extracts):
    out = f"{extracts}/out"
    found = {(r.entity, r.rule_before, r.rule_after): r["rows"] for r in publish.quarantine_reprocess(spark, extracts, out, KEY).collect()}
    assert found == {
        ("patients", None, None): 3, ("patients", "NULL_VIOLATION", None): 1, ("patients", "NULL_VIOLATION", "NULL_VIOLATION"): 1, ("patients", "DUPLICATE_RECORD", None): 1,
        ("visits", None, None): 4, ("visits", "NULL_VIOLATION", None): 1, ("visits", "NULL_VIOLATION", "NULL_VIOLATION"): 2,
        # Its patient was quarantined before, so nothing spoke against the visit's date.
        ("visits", None, "VISIT_BEFORE_DOB"): 1,
        ("labs", None, None): 4, ("labs", "ORPHAN_VISIT_ID", None): 1, ("labs", "DUPLICATE_RECORD", None): 1, ("labs", "NULL_VIOLATION", "NULL_VIOLATION"): 2,
    }
    visits = spark.read.parquet(f"{out}/curated/fact_visit")
    assert "_content" not in visits.columns
    assert reprocessing.NUMBER not in visits.columns
    assert visits.filter("visit_id = 'V5' and patient_id_hash is not null").count() == 1


def test_distinct_rows_are_stored_with_how_often_they_were_sent(spark, scratch_dir):
    # Made-up rows; the last two differ only in which column is null, so their hashes agree.
    sent = [("a", "1"), ("a", "1"), (None, None), (None, None), (None, None), ("b", "2"), ("c", None), (None, "c")]
    rows = reprocessing.store_distinct(spark.createDataFrame(sent, "x string, y string"), scratch_dir)
    assert {(r.x, r.y): r[reprocessing.SENT] for r in rows.collect()} == Counter(sent)
    assert rows.select(reprocessing.NUMBER).distinct().count() == rows.count() == 5
    assert Counter(tuple(r) for r in reprocessing.as_sent(rows).select("x", "y").collect()) == Counter(sent)
