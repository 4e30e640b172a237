"""Reports over hand-built rows.  All names, ids and values are made up."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from curata.jobs import analytics, core, reports


def at(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")


def test_amendment_lag(spark, scratch_dir):
    rows = [("P1", "2024-01-01", "2024-03-02"), ("P1", "2024-01-01", "2024-03-02"), ("P2", "2024-03-10", "2024-03-05"), ("P3", "2024-03-01", "2024-03-31"), ("P4", "2024-04-01", "2024-04-01")]
    schema = "patient_id string, first_name string, last_name string, date_of_birth string, gender string, change_type string, changed_at timestamp, received_at timestamp"
    frame = spark.createDataFrame([(p, None, None, None, None, "UPDATE", at(a), at(b)) for p, a, b in rows], schema)
    frame.write.parquet(f"{scratch_dir}/patient_amendments.parquet")
    march, april = reports.amendment_lag_report(spark, scratch_dir).orderBy("month").collect()
    assert tuple(march)[1:5] == (3, 30, 61, 61) and march.month == dt.date(2024, 3, 1)
    assert tuple(april)[1:5] == (1, 0, 0, 0)


def test_lab_value_drift(spark, scratch_dir):
    values = [("cbc", "5.1", 1), ("cbc", "5.1", 1), ("CBC", "<0.01", 2), ("CBC ", " 7 ", 3), (None, "1,200", 4), ("CBC", "N/A", 5), ("CBC", None, 6)]
    schema = "visit_id string, test_name string, test_value string, accession_no long, source_file string, extracted_at timestamp"
    spark.createDataFrame([("V", n, v, a, "f", at("2024-05-06")) for n, v, a in values], schema).write.parquet(f"{scratch_dir}/lab_results.parquet")
    found = {r.test_name: (r.results, r.non_numeric, r.non_numeric_share) for r in reports.lab_value_drift(spark, scratch_dir).collect()}
    assert found == {"CBC": (2, 1, 0.5), "CBC ": (1, 0, 0.0), None: (1, 1, 1.0)}


def test_comorbidity_pairs_match_a_plain_count(spark):
    d = data_dir("sf0.001")
    visits = core.fact_visit(spark, d).filter("patient_id_hash is not null and icd_valid_flag").select("patient_id_hash", "icd_code").distinct().collect()
    of: dict[str, set] = {}
    for patient, code in visits:
        of.setdefault(code, set()).add(patient)
    total = len({v[0] for v in visits})
    expected = {(a, b): (len(of[a] & of[b]), len(of[a]), len(of[b])) for a in of for b in of if a < b and of[a] & of[b]}
    found = analytics.comorbidity_pairs(spark, d).collect()
    assert {(r.code_a, r.code_b): (r.patients, r.patients_a, r.patients_b) for r in found} == expected
    assert all(abs(r.lift - r.patients * total / (r.patients_a * r.patients_b)) < 1e-9 for r in found)


def test_run_diff_accounts_for_every_visit(spark):
    d = data_dir("sf0.001")
    diff = reports.curated_run_diff(spark, d)
    kinds = {r["change"]: r["count"] for r in diff.groupBy("change").count().collect()}
    assert kinds["added"] > 0 and diff.count() == diff.select("visit_id").distinct().count()
    assert diff.filter((F.col("change") == "changed") != (F.size("changed_columns") > 0)).isEmpty()
    everything = reports.curated_run_diff(spark, d, "2100-01-01 00:00:00")
    assert everything.isEmpty()
    nothing = reports.curated_run_diff(spark, d, "1900-01-01 00:00:00")
    assert nothing.filter("change = 'added'").count() == nothing.count() == core.fact_visit(spark, d).count()
