"""Causes of rejected rows, and patients as they were at a visit.  All ids and names are made up."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from curata.jobs import core, history, reports
from curata.plans.history import at_visits
from curata.plans.root_causes import root_causes
from curata.sources import feeds
from pyspark.sql import functions as F


def table(spark, name: str, rows: list[dict]):
    schema = feeds.RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_each_cause(spark):
    person = {"patient_id": "P1", "first_name": "ann", "last_name": "lee", "date_of_birth": "1980-01-01", "source_file": "p"}
    visit = {"visit_id": "V1", "patient_id": "P1", "provider_id": "DR1", "visit_date": "2024-01-01", "source_file": "v"}
    lab = {"visit_id": "V1", "test_name": "cbc", "test_value": "5", "source_file": "l"}
    patients = [
        person,
        {**person, "patient_id": "P2", "date_of_birth": "31 of May"},
        {**person, "patient_id": "P3", "first_name": "N/A", "date_of_birth": None},
        {**person, "patient_id": "P4", "date_of_birth": "2090-01-01"},
        *[{**person, "patient_id": "P5"}] * 2,
        {**person, "patient_id": "P6", "gender": "F"},
        {**person, "patient_id": "P6", "source_file": "p2"},
    ]
    visits = [
        visit,
        {**visit, "visit_id": "V2", "visit_date": "1970-01-01"},
        {**visit, "visit_id": "V3"},
        {**visit, "visit_id": "V3", "location": "x"},
        {**visit, "visit_id": "V3", "provider_id": None},
    ]
    labs = [lab, *[{**lab, "visit_id": v, "accession_no": i} for i, v in enumerate(["V2", "V3", "V9"])], {**lab, "test_value": None}]
    found = root_causes(table(spark, "patient_records", patients), table(spark, "visit_records", visits), table(spark, "lab_results", labs), table(spark, "icd_codes", []))
    assert {(r.source_file, r.entity, r.rule, r.cause, r.rows) for r in found.collect()} == {
        ("p", "patients", "NULL_VIOLATION", "date_of_birth:unreadable", 1),
        ("p", "patients", "NULL_VIOLATION", "first_name:missing", 1),
        ("p", "patients", "DOB_IN_FUTURE", "date", 1),
        ("p", "patients", "DUPLICATE_RECORD", "copies", 2),
        ("p", "patients", "DUPLICATE_RECORD", "conflict", 1),
        ("p2", "patients", "DUPLICATE_RECORD", "conflict", 1),
        ("v", "visits", "VISIT_BEFORE_DOB", "date", 1),
        ("v", "visits", "DUPLICATE_RECORD", "conflict", 2),
        ("v", "visits", "NULL_VIOLATION", "provider_id:missing", 1),
        ("l", "labs", "ORPHAN_VISIT_ID", "VISIT_BEFORE_DOB", 1),
        ("l", "labs", "ORPHAN_VISIT_ID", "DUPLICATE_RECORD", 1),
        ("l", "labs", "ORPHAN_VISIT_ID", "undelivered", 1),
        ("l", "labs", "NULL_VIOLATION", "test_value:missing", 1),
    }


def test_causes_add_up_to_the_failures(spark):
    for scale in ("sf0.001", "odd"):
        failures = core.validation_summary(spark, data_dir(scale)).filter("severity = 'ERROR' and failed_rows > 0")
        causes = reports.quarantine_root_causes(spark, data_dir(scale)).groupBy("entity", "rule").agg(F.sum("rows"))
        assert {tuple(r) for r in causes.collect()} == {(r.entity, r.rule, r.failed_rows) for r in failures.collect()}


def test_the_version_valid_at_a_visit(spark):
    day = lambda d: dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc)
    far = dt.datetime(2262, 4, 11, tzinfo=dt.timezone.utc)
    version = lambda patient, gender, start, end: (patient, "A", "B", None, gender, day(start), day(end) if end else far, end is None)
    schema = "patient_id_hash string, first_name string, last_name string, date_of_birth date, gender string, effective_from timestamp, effective_to timestamp, is_current boolean"
    hist = spark.createDataFrame([version("a", "F", 5, 10), version("a", "M", 10, None), version("b", None, 3, 8)], schema)
    visits = [("a", 1), ("a", 5), ("a", 9), ("a", 10), ("a", 30), ("b", 1), ("b", 7), ("b", 8), ("c", 4), (None, 4)]
    rows = [(f"V{i}", dt.datetime(2025, 1, d), p) for i, (p, d) in enumerate(visits)]
    found = at_visits(spark.createDataFrame(rows, "visit_id string, visit_date timestamp_ntz, patient_id_hash string"), hist)
    got = {r.visit_id: (r.first_name, r.gender, r.starts) for r in found.withColumn("starts", F.dayofmonth("effective_from")).collect()}
    nothing = (None, None, None)
    expected = [("A", "F", 5)] * 3 + [("A", "M", 10)] * 2 + [("A", None, 3)] * 2 + [nothing] * 3
    assert [got[f"V{i}"] for i in range(len(visits))] == expected


def test_versions_at_visits_match_a_plain_join(spark, scratch_dir):
    folder = data_dir("sf0.001")
    found = history.visit_patient_versions(spark, folder, scratch_dir).toPandas()
    hist = history.scd2_patient_history(spark, folder, scratch_dir).toPandas()
    by_patient = {k: v.sort_values("effective_from") for k, v in hist.groupby("patient_id_hash")}
    assert len(found) == core.fact_visit(spark, folder).count() and found.visit_id.is_unique
    for r in found.itertuples():
        own = by_patient.get(r.patient_id_hash)
        if own is None:
            assert r.effective_from is None or r.effective_from != r.effective_from
            continue
        before = own[own.effective_from <= r.visit_date]
        valid = before.iloc[-1] if len(before) else own.iloc[0]
        if valid.is_current or r.visit_date < valid.effective_to:
            assert (r.effective_from, r.first_name, r.gender) == (valid.effective_from, valid.first_name, valid.gender)
        else:
            assert r.effective_from != r.effective_from


def test_causes_carry_few_bytes_a_row(spark):
    from curata.plans.root_causes import _with_delivered

    rows = spark.createDataFrame([("V1", "N/A"), (None, "CBC")], "visit_id string, test_name string")
    added = _with_delivered(rows, ["visit_id", "test_name"]).drop("visit_id", "test_name").collect()
    assert [(r._given, len(r._delivered), len(r)) for r in added] == [(1, 16, 2), (2, 16, 2)]
