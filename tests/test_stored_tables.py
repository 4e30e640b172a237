"""Stored tables that merge later deliveries.  All ids and names are made up."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from curata.jobs import history
from curata.sinks import blocks
from curata.sources import feeds


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def deliver(spark, folder: str, name: str, rows: list[dict]) -> str:
    schema = feeds.RAW_SCHEMAS[name]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_later_delivery_replaces_older_rows_in_its_buckets_only(spark, scratch_dir):
    visit = lambda i, status, day: {"visit_id": i, "provider_id": "DR1", "visit_status": status, "source_file": "v", "extracted_at": at(day)}
    first = deliver(spark, f"{scratch_dir}/1", "visit_records", [visit(f"V{i}", "Scheduled", 2) for i in range(40)] + [visit(None, "x", 2)])
    later = deliver(spark, f"{scratch_dir}/2", "visit_records", [visit("V1", "Completed", 3), visit("V2", "Cancelled", 1), visit("V99", "Completed", 3)])
    table = f"{scratch_dir}/table"
    files = lambda: {f for f in spark.read.parquet(f"{table}/output/visits").inputFiles()}
    assert history.visit_upsert(spark, first, table).count() == 40
    before = files()
    for _ in range(2):
        found = {r.visit_id: r.visit_status for r in history.visit_upsert(spark, later, table).collect()}
        assert found == {f"V{i}": "Scheduled" for i in range(40)} | {"V1": "Completed", "V99": "Completed"}
    # Three ids are in three buckets at most.
    assert len({os.path.dirname(f) for f in before - files()}) <= 3


def test_late_amendments_close_versions_in_place(spark, scratch_dir):
    patients = [{"patient_id": p, "first_name": "ann", "last_name": "lee", "date_of_birth": "1980-01-01", "gender": "F", "source_file": "p", "extracted_at": at(1)} for p in ("P1", "P2", "P3")]
    change = lambda p, day, **new: {"patient_id": p, "change_type": "UPDATE", "changed_at": at(day), "received_at": at(20), **new}
    first, later, table = f"{scratch_dir}/1", f"{scratch_dir}/2", f"{scratch_dir}/table"
    for folder in (first, later):
        deliver(spark, folder, "patient_records", patients)
        for name in ("visit_records", "lab_results", "icd_codes"):
            deliver(spark, folder, name, [])
    # P3 is changed and changed back at one instant, so nothing ever changed.
    deliver(spark, first, "patient_amendments", [change("P1", 10, gender="X"), change("P3", 5, gender="M"), {**change("P3", 5, gender="F"), "received_at": at(21)}])
    deliver(spark, later, "patient_amendments", [change("P1", 5, gender="M"), {**change("P2", 6), "change_type": "delete"}])
    spans = lambda df: sorted((r.gender, r.effective_from.day, r.effective_to.day if r.effective_to.year < 2200 else 99) for r in df.collect())
    assert spans(history.scd2_patient_history(spark, first, table)) == [("F", 1, 10), ("F", 1, 99), ("F", 1, 99), ("X", 10, 99)]
    assert spans(history.scd2_patient_history(spark, later, table)) == [("F", 1, 5), ("F", 1, 6), ("F", 1, 99), ("M", 5, 10), ("X", 10, 99)]
    assert history.patient_current_state(spark, later, table).count() == 2


def test_blocks_store_only_recurring_values_with_a_dictionary():
    # Made-up rows: a number that never recurs, and a name that always does.
    rows = pa.RecordBatch.from_pydict({"number": list(range(1000)), "name": ["ann"] * 1000, "parts": [[1]] * 1000})
    (block,) = blocks.pack(iter([rows]))
    stored = pq.ParquetFile(pa.BufferReader(block.column("payload")[0].as_buffer())).metadata.row_group(0)
    assert [stored.column(i).has_dictionary_page for i in range(2)] == [False, True]
    assert pa.Table.from_batches(blocks.unpack(iter([block]))).to_pylist() == rows.to_pylist()
