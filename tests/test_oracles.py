"""Each job with a reference SQL statement returns the same rows as DuckDB
running that statement over the same tables."""

from __future__ import annotations

import importlib

import pytest
from compare import compare
from conftest import data_dir

MODULES = ("core", "reports", "analytics", "audit", "workbooks")


def _cases():
    for mod in MODULES:
        sql_mod = importlib.import_module(f"curata.jobs.{mod}_sql")
        for name in sorted(dir(sql_mod)):
            if name.endswith("_SQL"):
                yield pytest.param(mod, name, id=name[:-4].lower())


@pytest.mark.parametrize("mod,const", list(_cases()))
def test_job_matches_reference_sql(spark, mod, const):
    jobs = importlib.import_module(f"curata.jobs.{mod}")
    sql = getattr(importlib.import_module(f"curata.jobs.{mod}_sql"), const)
    job = getattr(jobs, const[:-4].lower())
    d = data_dir("sf0.01")
    ok, msg = compare(job(spark, d), sql, d)
    assert ok, msg


@pytest.mark.parametrize("job", ["validate_patients", "validate_visits", "validate_labs", "fact_visit"])
def test_odd_tables_match_reference_sql(spark, job):
    """The odd tables carry nulls, repeated rows and repeated keys."""
    jobs = importlib.import_module("curata.jobs.core")
    sql = getattr(importlib.import_module("curata.jobs.core_sql"), job.upper() + "_SQL")
    d = data_dir("odd")
    ok, msg = compare(getattr(jobs, job)(spark, d), sql, d)
    assert ok, msg
