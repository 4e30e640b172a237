"""Audit-log parsing and runs; patient history; resumable visit loading.

Log lines, users and patients below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from conftest import data_dir

from curata.jobs import history as history_jobs
from curata.plans import history
from curata.sources import audit_log, feeds

LINES = [
    (1, "a.log", "2024-01-01T10:00:00.000001 | ann | INGEST | ALL | Data loaded successfully"),
    (2, "a.log", "2024-01-01T10:00:01 | ann | VALIDATION | visits | NULL_VIOLATION | 3 | ERROR"),
    (3, "a.log", "2024-01-01T10:00:0"),
    (4, "a.log", ""),
    (5, "a.log", "2024-01-01T10:04:59 | ann | EXPORT | QUARANTINE_OUTPUT | q.xlsx"),
    (6, "a.log", "2024-01-01T10:20:00 | ann | INGEST | ALL | again"),
    (7, "a.log", "2024-01-01T10:20:01 | bob | INGEST | ALL | other user"),
    (8, "a.log", "2023-05-01T09:00:00 | bob | VALIDATION | labs | ORPHAN_VISIT_ID | x | ERROR"),
    (9, "b.log", "2024-02-30T10:00:00 | cy | INGEST | ALL | bad date"),
]


def test_parse_lines(spark):
    df = spark.createDataFrame(LINES, "line_no long, log_file string, line string")
    rows = {r.line_no: r for r in audit_log.parse_lines(df).collect()}
    assert rows[1].event_time == dt.datetime(2024, 1, 1, 10, 0, 0, 1) and rows[1].well_formed
    assert rows[2].details == "NULL_VIOLATION | 3 | ERROR"
    assert not rows[3].well_formed and rows[3].user_name is None
    assert not rows[4].well_formed
    assert not rows[9].well_formed


def test_runs(spark):
    df = audit_log.parse_lines(spark.createDataFrame(LINES, "line_no long, log_file string, line string"))
    runs = audit_log.run_summary(audit_log.with_runs(df)).orderBy("run_no").collect()
    assert [(r.user_name, r.events, r.completed) for r in runs] == [
        ("ann", 3, True),  # lines 1, 2, 5 (malformed 3 and 4 skipped)
        ("ann", 1, False),  # a gap of more than five minutes
        ("bob", 1, False),  # another user
        ("bob", 1, False),  # the clock went backwards
    ]
    assert runs[0].duration_ms == 298_999.999


def _patients(spark, rows):
    schema = "patient_id string, first_name string, last_name string, date_of_birth timestamp_ntz, gender string, extracted_at timestamp"
    return spark.createDataFrame(rows, schema)


def _amend(spark, rows):
    return spark.createDataFrame(rows, feeds.RAW_SCHEMAS["patient_amendments"])


def test_scd2_versions(spark):
    def t(d):
        return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)

    base = _patients(
        spark,
        [
            ("P1", "Ann", "Li", dt.datetime(1980, 1, 1), "F", t(1)),
            ("P2", "Bo", "Wu", dt.datetime(1970, 1, 1), "M", t(1)),
            ("P3", "Cy", "Ng", dt.datetime(1960, 1, 1), None, t(1)),
        ],
    )
    amends = _amend(
        spark,
        [
            ("P1", "anne", None, None, None, "UPDATE", t(5), t(6)),
            ("P1", None, None, "1981-01-01", None, " correction ", t(3), t(20)),  # arrives late
            ("P1", None, None, "not a date", None, "UPDATE", t(7), t(7)),  # changes nothing
            ("P2", None, None, None, None, "DELETE", t(4), t(4)),
            ("P2", "bob", None, None, None, "UPDATE", t(9), t(9)),  # after the delete
            ("P3", None, None, None, "X", "update", t(2), t(2)),
            ("P3", None, None, None, "X", "update", t(2), t(2)),  # exact repeat
            ("P9", "zed", None, None, None, "UPDATE", t(2), t(2)),  # unknown patient
        ],
    )
    hist = history.versions(base, history.amendments(amends)).collect()
    p1 = sorted((r for r in hist if r.patient_id == "P1"), key=lambda r: r.effective_from)
    assert [(r.first_name, r.date_of_birth.year, r.effective_from.day, r.is_current) for r in p1] == [
        ("Ann", 1980, 1, False),
        ("Ann", 1981, 3, False),
        ("Anne", 1981, 5, True),
    ]
    assert p1[0].effective_to == p1[1].effective_from
    p2 = [r for r in hist if r.patient_id == "P2"]
    assert len(p2) == 1 and not p2[0].is_current and p2[0].effective_to.day == 4
    p3 = sorted((r for r in hist if r.patient_id == "P3"), key=lambda r: r.effective_from)
    assert [(r.gender, r.is_current) for r in p3] == [(None, False), ("X", True)]
    assert not [r for r in hist if r.patient_id == "P9"]


def test_patient_current_state_has_unique_keys(spark):
    cur = history_jobs.patient_current_state(spark, data_dir("sf0.001"))
    assert cur.count() == cur.select("patient_id_hash").distinct().count()


def test_upsert_takes_latest_extraction(spark):
    rows = spark.createDataFrame(
        [
            ("V1", "DR1", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)),
            ("V1", "DR2", dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)),
            ("V1", "DR3", dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)),
            (None, "DR9", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)),
        ],
        "visit_id string, provider_id string, extracted_at timestamp",
    )
    out = history_jobs.merge_visits(rows).collect()
    assert [(r.visit_id, r.provider_id) for r in out] == [("V1", "DR3")]
