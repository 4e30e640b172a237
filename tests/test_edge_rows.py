"""Small hand-built extracts exercising each ordering and null-handling rule.

All names, ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curata.plans.curation import Curation, CurationOptions

PATIENTS = [
    ("P1", "  aNN ", "o'neil", "1980-05-01", "F"),
    ("P2", "bo", "li", "1990-01-01", "M"),
    ("P2", "bob", "li", "1990-01-01", "M"),
    ("P3", "cy", "ng", "not a date", "M"),
    ("P3", "cy", "ng", "1975-03-03", "M"),
    ("P4", "di", "wu", "2099-01-01", "F"),
    (None, "ed", "ox", "1960-01-01", "M"),
    ("P5", None, "yu", "1970-01-01", "F"),
]
VISITS = [
    ("V1", "P1", "DR1", "2024-01-10", " j06.9 "),
    ("V2", "P1", "DR1", "1979-12-31", "J06.9"),
    ("V3", "P3", "DR2", "1975-03-03", "Z99"),
    ("V4", "P2", "DR2", "2024-02-01", "I10"),
    ("V5", "P1", None, "2024-02-02", "I10"),
    ("V6", "P1", "DR1", "2024-03-01", "I10"),
    ("V6", "P1", "DR1", "2024-03-01", "I10"),
    ("V7", "P1", "DR1", "2024-02-30", "I10"),
    ("V8", "P9", "DR1", "2024-04-01", None),
]
LABS = [
    ("V1", "cbc", "5.1", 1),
    ("V1", "CBC", "5.2", 2),
    ("V1", "cbc ", "5.3", 3),
    ("V3", "flu", "Positive", 4),
    ("V2", "a1c", "6.0", 5),
    ("V99", "a1c", "6.1", 6),
    ("V4", "a1c", None, 7),
    ("V4", None, "7", 8),
]
ICD = [(" j06.9", "Upper respiratory infection"), ("I10", "Hypertension"), ("i10", "Hypertension, repeated")]

TS = dt.datetime(2025, 1, 1)


@pytest.fixture()
def run(spark):
    def make(options=None):
        p = spark.createDataFrame(
            [r + ("p.csv", TS) for r in PATIENTS],
            "patient_id string, first_name string, last_name string, date_of_birth string, gender string, source_file string, extracted_at timestamp",
        )
        v = spark.createDataFrame(
            [(a, b, c, d, "SITE", "cough", e, "Completed", "10.5", "USD", None, "v.csv", TS) for a, b, c, d, e in VISITS],
            "visit_id string, patient_id string, provider_id string, visit_date string, location string, reason_for_visit string, "
            "icd_code string, visit_status string, billable_amount string, currency string, follow_up_date string, source_file string, extracted_at timestamp",
        )
        lab = spark.createDataFrame(
            [r + ("l.csv", TS) for r in LABS],
            "visit_id string, test_name string, test_value string, accession_no bigint, source_file string, extracted_at timestamp",
        )
        icd = spark.createDataFrame(ICD, "diagnosis_code string, description string")
        return Curation(p, v, lab, icd, options)

    return make


def test_patient_outcomes(run):
    c = run()
    got = Counter((r.patient_id, r.quarantine_rule) for r in c.validated_patients().collect())
    assert got == Counter(
        [
            ("P1", None),
            ("P2", "DUPLICATE_RECORD"),
            ("P2", "DUPLICATE_RECORD"),
            ("P3", "NULL_VIOLATION"),
            ("P3", None),
            ("P4", "DOB_IN_FUTURE"),
            (None, "NULL_VIOLATION"),
            ("P5", "NULL_VIOLATION"),
        ]
    )
    rows = {r.patient_id: r for r in c.validated_patients().filter(F.col("quarantine_rule").isNull()).collect()}
    assert rows["P1"].first_name == "Ann" and rows["P1"].last_name == "O'Neil"
    assert set(rows) == {"P1", "P3"}


def test_visit_outcomes(run):
    c = run()
    got = {}
    for r in c.validated_visits().collect():
        got.setdefault(r.visit_id, []).append((r.quarantine_rule, r.severity, r.kept))
    assert got["V1"] == [(None, None, True)]
    assert got["V2"] == [("VISIT_BEFORE_DOB", "ERROR", False)]
    assert got["V3"] == [("INVALID_ICD_CODE", "WARN", True)]
    assert got["V4"] == [(None, None, True)]
    assert got["V5"] == [("NULL_VIOLATION", "ERROR", False)]
    assert got["V6"] == [("DUPLICATE_RECORD", "ERROR", False)] * 2
    assert got["V7"] == [("NULL_VIOLATION", "ERROR", False)]
    assert got["V8"] == [("INVALID_ICD_CODE", "WARN", True)]
    dob = {r.visit_id: r.date_of_birth for r in c.validated_visits().collect()}
    assert dob["V2"] == dt.datetime(1980, 5, 1) and dob["V1"] is None


def test_lab_outcomes(run):
    c = run()
    got = sorted(((r.visit_id, r.test_name, r.quarantine_rule) for r in c.validated_labs().collect()), key=str)
    assert ("V1", "CBC", "DUPLICATE_RECORD") in got
    assert ("V1", "CBC ", None) in got
    assert ("V3", "FLU", None) in got
    assert ("V2", "A1C", "ORPHAN_VISIT_ID") in got
    assert ("V99", "A1C", "ORPHAN_VISIT_ID") in got
    assert sum(1 for g in got if g[2] == "NULL_VIOLATION") == 2


def test_model_and_metrics(run):
    c = run()
    fact = {r.visit_id: r for r in c.fact_visit().collect()}
    assert set(fact) == {"V1", "V3", "V4", "V8"}
    assert fact["V1"].icd_code == "J06.9" and fact["V1"].icd_valid_flag
    assert fact["V4"].patient_id_hash is None and fact["V8"].patient_id_hash is None
    assert fact["V1"].patient_id_hash == "fbeae7c18667b6987518f3ae61ed8b19038e5961e8e7368597428eff76e4842a"
    assert "patient_id" not in c.fact_visit().columns
    pm = [(r.provider_id, r.total_visits) for r in c.provider_metrics().collect()]
    assert pm == [("DR1", 2), ("DR2", 2)]
    dm = sorted((r.icd_code or "", r.diagnosis_count) for r in c.diagnosis_metrics().collect())
    assert dm == [("", 1), ("I10", 1), ("J06.9", 1), ("Z99", 1)]
    assert c.dim_icd.count() == 3
    labs = {(r.visit_id, r.test_name): r.patient_id_hash for r in c.fact_lab().collect()}
    assert labs[("V1", "CBC ")] == fact["V1"].patient_id_hash


def test_laws(run):
    c = run()
    for tagged in (c.validated_patients(), c.validated_labs()):
        n = tagged.count()
        assert n == tagged.filter("quarantine_rule IS NULL").count() + tagged.filter("severity = 'ERROR'").count()
    v = c.validated_visits()
    assert v.count() == v.filter("kept").count() + v.filter("severity = 'ERROR'").count()
    summary = {(r.entity, r.rule): r.failed_rows for r in c.validation_summary().collect()}
    assert len(summary) == 10
    assert summary[("patients", "DUPLICATE_RECORD")] == 2
    assert summary[("visits", "INVALID_ICD_CODE")] == 2


def test_null_as_text(run):
    c = run(CurationOptions(null_as_text=True))
    kept = {r.patient_id: r for r in c.validated_patients().filter("quarantine_rule IS NULL").collect()}
    assert kept["P5"].first_name == "Nan"
    masked = {r.first_name for r in c.dim_patient().collect()}
    assert "N*****" in masked
    labs = [r for r in c.validated_labs().collect() if r.visit_id == "V4" and r.test_value == "7"]
    assert labs[0].test_name == "NAN"
