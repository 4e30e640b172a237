"""Incremental curation, master patients and research releases.  All ids and names are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from curata.jobs import analytics, history, publish
from curata.plans.curation import Curation
from curata.plans.incremental import TABLES, IncrementalCuration, count_changes
from curata.sources import feeds

EARLY, LATE = (dt.datetime(year, 6, 1, tzinfo=dt.timezone.utc) for year in (2024, 2025))


@pytest.fixture()
def deliver(spark, scratch_dir):
    def store(**tables: list[dict]) -> str:
        for name in ("patient_records", "visit_records", "lab_results", "icd_codes"):
            schema = feeds.RAW_SCHEMAS[name]
            rows = [tuple({"extracted_at": EARLY, **r}.get(f.name) for f in schema) for r in tables.get(name, [])]
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir

    return store


def patient(i, first="ann", born="1980-01-01", **more):
    return {"patient_id": i, "first_name": first, "last_name": "lee", "date_of_birth": born, "gender": "F", **more}


def visit(i, whose, day="2024-05-01", **more):
    return {"visit_id": i, "patient_id": whose, "provider_id": "DR1", "visit_date": day, "icd_code": "J06", **more}


def lab(i, test="CBC", **more):
    return {"visit_id": i, "test_name": test, "test_value": "1", **more}


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_late_rows_change_old_verdicts(spark, deliver):
    late = {"extracted_at": LATE}
    folder = deliver(
        patient_records=[patient("P1"), patient("P3"), patient(None), patient("P2", **late), patient("P3", **late), patient(None, **late)],
        # V1 is sent again, V2 gets its patient, V3 loses it, V4 comes after its result.
        visit_records=[visit("V1", "P1"), visit("V2", "P2"), visit("V3", "P3"), visit("V1", "P1", **late), visit("V4", "P1", **late), visit("V5", "P1")],
        lab_results=[lab("V1"), lab("V4"), lab("V5"), lab("V2"), lab("V5", "TSH", **late)],
        icd_codes=[{"diagnosis_code": "J06"}],
    )
    found = {r[0]: tuple(r)[1:] for r in publish.incremental_curation(spark, folder, f"{folder}/out").collect()}
    assert found == {
        "dim_patient": (2, 1, 1, 2), "dim_provider": (1, 0, 0, 1), "dim_icd": (1, 0, 0, 1),
        "fact_visit": (4, 3, 3, 4), "fact_lab": (3, 2, 3, 4),
        "provider_metrics": (1, 0, 0, 1), "diagnosis_metrics": (1, 0, 0, 1),
        "patients_quarantine": (1, 0, 3, 4), "visits_quarantine": (0, 0, 2, 2), "labs_quarantine": (1, 1, 1, 1),
    }


def test_changes_count_copies_and_tell_nulls_apart(spark):
    rows = lambda *found: spark.createDataFrame(found, "x string, y double")
    old, new = rows(("a", 1.0), ("a", 1.0), ("b", None), (None, None)), rows(("a", 1.0), ("b", 0.0), (None, None), (None, None), (None, 2.0))
    assert count_changes(old, new) == (old.exceptAll(new).count(), new.exceptAll(old).count()) == (2, 3)
    assert count_changes(old.limit(0), new.limit(0)) == (0, 0)


def test_updates_in_any_number_give_the_tables_of_one_run(spark, scratch_dir):
    folder = data_dir("sf0.001")
    *raw, codes = [feeds.read_raw(spark, folder, n) for n in ("patient_records", "visit_records", "lab_results", "icd_codes")]
    store = IncrementalCuration(spark, f"{scratch_dir}/store")
    part = F.pmod(F.xxhash64("source_file", "extracted_at"), F.lit(3))
    for i in range(3):
        store.update([df.filter(part == i) for df in raw], [df.filter(part < i) for df in raw], codes)
    run = Curation(*raw, codes)
    whole = run.curated() | run.quarantines()
    assert set(whole) == set(TABLES)
    assert [n for n in TABLES if not same(store.table(n), whole[n])] == []
    store.compact()
    assert [n for n in TABLES if not same(store.table(n), whole[n])] == []
    with pytest.raises(ValueError, match="codes have changed"):
        store.update([df.limit(0) for df in raw], raw, codes.limit(3))


def test_masters_take_the_latest_traits_and_all_visits(spark, deliver):
    folder = deliver(
        patient_records=[
            patient("P1"), patient("p1 ", "anne", None, extracted_at=LATE, gender=" "), patient("P7"), patient("P7"), patient("P9", "bo"),
            patient("P8", "cy", gender="M"), patient("P8", "di", gender="X"),
        ],
        visit_records=[visit("V1", "P1"), visit("V2", " p1"), visit("V3", "P7"), visit("V4", "p9"), visit("V5", None), visit("V6", "P404")],
    )
    found = {r.master_id: tuple(r)[1:] for r in history.master_patients(spark, folder).collect()}
    born = dt.date(1980, 1, 1)
    assert found == {
        # P7 was sent twice and so rejected; P1 and P7 share names and birth date.
        "P1": (["P1", "P7", "p1 "], "Anne", "Lee", born, "F", 3, 2),
        "P9": (["P9"], "Bo", "Lee", born, "F", 1, 1),
        "P8": (["P8"], "Di", "Lee", born, "X", 0, 0),
    }


def expected_release(run: Curation, k: int, key: bytes) -> Counter:
    """The rule, patient by patient."""
    visits = [r for r in run.fact_visit().collect() if r.patient_id_hash]
    labs = run.fact_lab().collect()
    start = {}
    for v in visits:
        start[v.patient_id_hash] = min(v.visit_date, start.get(v.patient_id_hash, v.visit_date))
    left = {p.patient_id_hash: (p.date_of_birth.year, p.gender) for p in run.dim_patient().collect() if p.patient_id_hash in start}
    shown = {}
    for level, traits in ((1, lambda y, g: (y, g)), (2, lambda y, g: (y // 10 * 10, g)), (3, lambda y, g: (y // 10 * 10, None))):
        sizes = Counter(traits(*t) for t in left.values())
        released = {p: (level, *traits(*t)) for p, t in left.items() if sizes[traits(*t)] >= k}
        shown |= released
        left = {p: t for p, t in left.items() if p not in released}
    of_visit = {}
    for r in labs:
        of_visit.setdefault(r.visit_id, []).append((r.test_name, r.test_value))
    return Counter(
        (hmac.new(key, v.patient_id_hash.encode(), hashlib.sha256).hexdigest(), *shown[v.patient_id_hash],
         (v.visit_date.date() - start[v.patient_id_hash].date()).days, v.icd_code, v.visit_status, tuple(sorted(of_visit.get(v.visit_id, []))))
        for v in visits if v.patient_id_hash in shown
    )


@pytest.mark.parametrize("k,key", [(5, b"release-1"), (3, b"long" * 30)])
def test_release_shows_what_enough_patients_share(spark, k, key):
    folder = data_dir("sf0.001")
    rows = analytics.research_release(spark, folder, k, key).collect()
    assert Counter((*tuple(r)[:-1], tuple(sorted(r.labs.items()))) for r in rows) == expected_release(Curation.from_feeds(spark, folder), k, key)
    assert len({r.level for r in rows}) > 1
