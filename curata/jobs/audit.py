"""Jobs over raw audit-log lines: events, runs and the check-count history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.sources import audit_log, feeds


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_raw(spark, data_dir, "audit_lines")


def audit_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each audit line as a timestamped event, malformed lines flagged."""
    return audit_log.parse_lines(_lines(spark, data_dir))


def audit_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per curation run found in the logs."""
    runs = audit_log.with_runs(audit_log.parse_lines(_lines(spark, data_dir)))
    return audit_log.run_summary(runs).drop("run_no")


def audit_validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged check count with the start of the run that logged it."""
    runs = audit_log.with_runs(audit_log.parse_lines(_lines(spark, data_dir)))
    starts = runs.groupBy("log_file", "run_no").agg(F.min("event_time").alias("run_start"))
    parts = F.split("details", audit_log.SEPARATOR_REGEX)
    v = runs.filter(F.col("action") == "VALIDATION").withColumn("_p", parts)
    v = v.filter((F.size("_p") == 3) & F.get("_p", 1).rlike(r"^[0-9]+$"))
    v = v.withColumn("failed_rows", F.get("_p", 1).try_cast("long")).filter(F.col("failed_rows").isNotNull())
    out = v.join(starts, ["log_file", "run_no"], "inner")
    return out.select(
        "line_no",
        "log_file",
        "run_start",
        "entity",
        F.get("_p", 0).alias("rule"),
        F.get("_p", 2).alias("severity"),
        "failed_rows",
    )
