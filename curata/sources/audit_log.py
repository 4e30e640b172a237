"""Raw curation audit-log lines -> events and runs.

A line reads ``timestamp | user | action | entity | details``; the details may
themselves contain the separator (validation events carry
``RULE | count | SEVERITY``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.dates import ntz_micros
from curata.operators.sequence import with_previous, with_running_sum

SEPARATOR_REGEX = r" \| "
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Largest gap between consecutive events of one run.
RUN_GAP_MICROS = 5 * 60 * 1_000_000


def parse_lines(lines: DataFrame) -> DataFrame:
    """One event per line; malformed lines keep only their position."""
    parts = F.split(F.coalesce(F.col("line"), F.lit("")), SEPARATOR_REGEX, 5)
    ts_text = F.get(parts, 0)
    ts = F.when(ts_text.rlike(ISO_TIMESTAMP), ts_text.try_cast("timestamp_ntz"))
    ok = (F.size(parts) == 5) & ts.isNotNull()

    def piece(i: int):
        return F.when(ok, F.get(parts, i))

    return lines.select(
        "line_no",
        "log_file",
        F.when(ok, ts).alias("event_time"),
        piece(1).alias("user_name"),
        piece(2).alias("action"),
        piece(3).alias("entity"),
        piece(4).alias("details"),
        ok.alias("well_formed"),
    )


def with_runs(events: DataFrame) -> DataFrame:
    """Number each well-formed event's run within its log file.

    A run is a maximal stretch of consecutive events of one user, each at
    most five minutes after the previous one (a clock going backwards starts
    a new run); malformed lines are skipped.
    """
    ev = events.filter("well_formed").withColumn("_t", ntz_micros("event_time"))
    ev = with_previous(ev, ["log_file"], "line_no", ["user_name", "_t"])
    new_run = (
        F.col("prev_user_name").isNull()
        | (F.col("prev_user_name") != F.col("user_name"))
        | ((F.col("_t") - F.col("prev__t")) > RUN_GAP_MICROS)
        | (F.col("_t") < F.col("prev__t"))
    )
    ev = ev.withColumn("_new", new_run.cast("long"))
    ev = with_running_sum(ev, ["log_file"], "line_no", "_new", "run_no")
    return ev.drop("_t", "prev_user_name", "prev__t", "_new")


def run_summary(runs: DataFrame) -> DataFrame:
    """One row per run: bounds, user, size, duration and completion."""
    agg = runs.groupBy("log_file", "run_no").agg(
        F.min("event_time").alias("run_start"),
        F.max("event_time").alias("run_end"),
        F.first("user_name").alias("user_name"),
        F.count(F.lit(1)).alias("events"),
        F.bool_or((F.col("action") == "EXPORT") & (F.col("entity") == "QUARANTINE_OUTPUT")).alias("completed"),
    )
    duration = (ntz_micros("run_end") - ntz_micros("run_start")) / F.lit(1000.0)
    return agg.select("log_file", "run_no", "run_start", "run_end", "user_name", "events", duration.alias("duration_ms"), "completed")
