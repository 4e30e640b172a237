"""What a run must survive or refuse, and what it must not leave behind.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from curata.functions.privacy import decrypt_row, encrypt_row, secret
from curata.functions.text import case_folded
from curata.jobs import reports
from curata.operators.components import connected_components
from curata.plans.curation import Curation
from curata.streaming.buckets import BucketStore

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def clean_run(spark) -> Curation:
    """One valid row per entity."""
    return Curation(
        spark.createDataFrame(
            [("PATIENT-77", "Quillon", "Zebra", "1980-05-01", "F", "p.csv", TS)],
            "patient_id string, first_name string, last_name string, date_of_birth string, gender string, source_file string, extracted_at timestamp",
        ),
        spark.createDataFrame(
            [("V1", "PATIENT-77", "DR1", "2024-01-10", "SITE", "cough", "I10", "Completed", "10.5", "USD", None, "v.csv", TS)],
            "visit_id string, patient_id string, provider_id string, visit_date string, location string, reason_for_visit string, icd_code string,"
            " visit_status string, billable_amount string, currency string, follow_up_date string, source_file string, extracted_at timestamp",
        ),
        spark.createDataFrame(
            [("V1", "CBC", "5.1", 1, "l.csv", TS)],
            "visit_id string, test_name string, test_value string, accession_no long, source_file string, extracted_at timestamp",
        ),
        spark.createDataFrame([("I10", "Hypertension")], "diagnosis_code string, description string"),
    )


def test_a_long_chain_is_one_cluster(spark):
    links = [(i, str(k)) for i in range(200) for k in (i, i + 1)] + [(900, None), (901, "x")]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "id long, key string")).collect()))
    assert found == {**dict.fromkeys(range(200), 0), 900: 900, 901: 901}


def test_sharp_s_folds_to_double_s(spark):
    text = spark.createDataFrame([("Weiß",), ("WEISS",), ("weiss",)], "t string")
    assert text.select(case_folded("t")).distinct().count() == 1


def test_every_reference_check_is_reported(spark):
    report = reports.referential_integrity_report(spark, data_dir("sf0.001")).collect()
    assert sorted(r.check_name for r in report) == sorted(reports.REFERENCE_CHECKS)
    assert all(r.violations is not None for r in report)


def test_a_stream_batch_without_rows_lands(spark, scratch_dir):
    store = BucketStore(spark, scratch_dir)
    rows = spark.createDataFrame([("a", 1)], "k string, n int")
    assert store.land("t", rows.limit(0), ["k"], 0) == []
    (bucket,) = store.land("t", rows, ["k"], 1)
    assert [tuple(r) for r in store.rows("t", rows, [bucket]).collect()] == [("a", 1, bucket)]


def test_no_plan_spells_out_the_key(spark, scratch_dir):
    key = os.urandom(32)
    rows = spark.range(3).select(encrypt_row(["id"], secret(spark, key)).alias("payload"))
    back = rows.select(decrypt_row("payload", secret(spark, key)).alias("json"))
    assert sorted(r.json for r in back.collect()) == ['{"id":0}', '{"id":1}', '{"id":2}']
    plans = back._jdf.queryExecution().toString()
    assert "aes_encrypt" in plans.lower() or "AesEncrypt" in plans
    assert key.hex() not in plans.lower()


def test_unhashed_keys_are_named_for_what_they_hold(spark):
    run = clean_run(spark)
    run.options = replace(run.options, hash_ids=False)
    for table in (run.dim_patient(), run.fact_visit(), run.fact_lab()):
        assert "patient_id_hash" not in table.columns
        assert [r.patient_id for r in table.collect()] == ["PATIENT-77"]
