"""Nested patient records against the flat facts, and inferred column types."""

from __future__ import annotations

from collections import defaultdict

from conftest import data_dir

from curata.jobs import analytics, core
from curata.sources.inference import infer_types, typed_fields


def test_every_visit_and_lab_is_in_one_record(spark):
    d = data_dir("sf0.001")
    labs = defaultdict(list)
    for r in core.fact_lab(spark, d).collect():
        labs[r.visit_id].append((r.test_name, r.test_value))
    visits = defaultdict(list)
    for r in core.fact_visit(spark, d).filter("patient_id_hash is not null").collect():
        visits[r.patient_id_hash].append((r.visit_date, r.visit_id, r.provider_id, r.icd_code, r.visit_status, sorted(labs[r.visit_id])))
    expected = {r.patient_id_hash: (r.date_of_birth, r.gender, sorted(visits[r.patient_id_hash])) for r in core.dim_patient(spark, d).collect()}
    found = {}
    for r in analytics.patient_record_bundles(spark, d).collect():
        own = [(v.visit_date, v.visit_id, v.provider_id, v.icd_code, v.visit_status, [tuple(x) for x in v.labs]) for v in r.visits]
        found[r.patient_id_hash] = (r.date_of_birth, r.gender, own)
    assert found == expected


def test_types_fit_the_values(spark):
    """Made-up columns; in ``nearly`` one of eleven values is no number."""
    rows = []
    for i in range(11):
        fields = {"n": f" {i} ", "x": str(i / 4), "on": "TRUE" if i % 2 else "false", "day": "2024-01-02", "gone": "N/A", "nearly": "?" if i == 5 else str(i), "": "z"}
        rows.append(("w", i, "visits", {**fields, "huge": "9" * 30, "mixed": str(i) if i % 2 else "a"}, False))
    table = spark.createDataFrame(rows, "workbook string, row_idx long, entity string, fields map<string,string>, corrupt boolean")
    found = {r.column_name: tuple(r)[2:] for r in infer_types(table).collect()}
    assert found == {
        "n": ("BIGINT", 11, 11, 11, 0, 0), "x": ("DOUBLE", 11, 0, 11, 0, 0), "on": ("BOOLEAN", 11, 0, 0, 0, 11), "day": ("TIMESTAMP_NTZ", 11, 0, 0, 11, 0),
        "gone": ("STRING", 0, 0, 0, 0, 0), "nearly": ("BIGINT", 11, 10, 10, 0, 0), "huge": ("DOUBLE", 11, 0, 11, 0, 0), "mixed": ("STRING", 11, 5, 5, 0, 0),
    }
    assert {r.column_name: tuple(r)[2:] for r in infer_types(table.orderBy("row_idx").repartition(5)).collect()} == found
    assert {r.data_type for r in infer_types(table, 0).filter("column_name = 'nearly'").collect()} == {"STRING"}
    typed = typed_fields(table, {name: kind for name, (kind, *_) in found.items()}).orderBy("row_idx").collect()
    assert (typed[5].fields.n, typed[5].fields.nearly, typed[5].fields.x, typed[5].fields.on, typed[5].fields.gone) == (5, None, 1.25, True, None)
