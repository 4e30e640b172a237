"""Sinks round trips and properties of the curated outputs."""

from __future__ import annotations

import math
import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from curata.jobs import analytics, core
from curata.plans.curation import Curation


def test_metric_laws(spark):
    d = data_dir("sf0.001")
    n = core.fact_visit(spark, d).count()
    assert core.provider_metrics(spark, d).agg(F.sum("total_visits")).first()[0] == n
    assert core.diagnosis_metrics(spark, d).agg(F.sum("diagnosis_count")).first()[0] == n
    monthly = analytics.provider_monthly_visits(spark, d).groupBy("provider_id").agg(F.sum("visits").alias("v"))
    pm = core.provider_metrics(spark, d)
    assert monthly.join(pm, "provider_id").filter("v != total_visits").count() == 0


def test_approx_distinct_within_five_percent(spark):
    d = data_dir("sf0.01")
    est = analytics.approx_patients_per_provider(spark, d)
    exact = core.fact_visit(spark, d).groupBy("provider_id").agg(F.count_distinct("patient_id_hash").alias("exact"))
    for r in est.join(exact, "provider_id").collect():
        assert abs(r.patients_estimate - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    est = {r.test_name: r for r in analytics.approx_lab_quantiles(spark, d).collect()}
    num = F.regexp_replace("test_value", r"^\s+|\s+$", "")
    values = core.fact_lab(spark, d).select("test_name", F.when(num.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), num.cast("double")).alias("x"))
    by_test = {}
    for r in values.filter("x IS NOT NULL").collect():
        by_test.setdefault(r.test_name, []).append(r.x)
    assert set(by_test) == set(est)
    for name, xs in by_test.items():
        xs.sort()
        n = len(xs)
        assert est[name].n == n
        for q, got in ((0.5, est[name].median_estimate), (0.9, est[name].p90_estimate)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_review_sample_sizes_and_seed(spark):
    d = data_dir("sf0.01")
    a = analytics.quarantine_review_sample(spark, d)
    sizes = {(r.entity, r.quarantine_rule): r["count"] for r in a.groupBy("entity", "quarantine_rule").count().collect()}
    run = Curation.from_feeds(spark, d)
    totals = {}
    for entity, tagged in (("patients", run.tagged_patients), ("visits", run.tagged_visits), ("labs", run.tagged_labs)):
        for r in tagged.filter("quarantine_rule IS NOT NULL").groupBy("quarantine_rule").count().collect():
            totals[(entity, r.quarantine_rule)] = r["count"]
    assert sizes == {k: min(50, v) for k, v in totals.items()}
    b = analytics.quarantine_review_sample(spark, d)
    assert a.exceptAll(b).count() == 0
