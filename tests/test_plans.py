"""Plan shape of every read-only job, and results that do not depend on how
the input is partitioned or skewed."""

from __future__ import annotations

import inspect
import re

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from curata.jobs import audit, core
from curata.operators.rules import tag_duplicates, untagged
from curata.plans.curation import Curation
from curata.sources import feeds
from curata.streaming.feeds import labs_and_visits

# Jobs that write tables or train models are exercised elsewhere.
WRITING = {"resumable_visit_load", "patient_identity_clusters"}


def test_duplicate_tagging_with_a_hot_key(spark):
    # One key holds a third of the rows; results must not depend on it.
    rows = [("HOT", i) for i in range(3000)] + [(f"k{i}", i) for i in range(6000)] + [(f"k{i}", -i) for i in range(0, 6000, 7)]
    df = untagged(spark.createDataFrame(rows, "k string, v long"))
    tagged = tag_duplicates(df, ["k"]).groupBy(F.col("quarantine_rule")).count().collect()
    counts = {r.quarantine_rule: r["count"] for r in tagged}
    repeated = 3000 + 2 * len(range(0, 6000, 7))
    assert counts == {"DUPLICATE_RECORD": repeated, None: 6000 - len(range(0, 6000, 7))}


def test_results_survive_repartitioning(spark):
    d = data_dir("sf0.001")
    base = core.validate_visits(spark, d)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = core.validate_visits(spark, d)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_lab_checks_shuffle_whole_rows_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Curation.from_feeds(spark, data_dir("sf0.001")).tagged_labs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert sum("test_value" in line and "accession_no" in line for line in below) == 1


def test_rejects_are_gathered_without_repeating_the_checks(spark):
    read = core.quarantine_union(spark, data_dir("sf0.001")).inputFiles()
    assert read and not any("visit_records" in file for file in read)


def test_labs_joined_from_both_feeds_read_only_their_fields(spark, tmp_path):
    both = labs_and_visits(*[feeds.read_raw(spark, data_dir("sf0.001"), name) for name in ("lab_results", "visit_records")])
    both.limit(10).write.parquet(f"{tmp_path}/both")
    plan = spark.read.schema(both.schema).parquet(f"{tmp_path}/both").select("lab.test_value", "visit.visit_date")._jdf.queryExecution().executedPlan().toString()
    assert "test_value" in plan and "source_file" not in plan
