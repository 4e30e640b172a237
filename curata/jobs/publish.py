"""Jobs that publish: the whole run, curated tables, quarantines, encryption, audit.

When called with only a session and a data folder, each job writes under a
fresh folder below the session's shared work root and, where a key is
needed, uses a random 256-bit key that lives only in memory for the call.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators.rules import RULE, SEVERITY
from curata.plans.curation import Curation, CurationOptions
from curata.plans.erasure import Erasure, deletion_requests
from curata.plans.incremental import IncrementalCuration
from curata.plans.reprocessing import reprocess
from curata.plans.runner import CURATED, QUARANTINE, counts_frame, curate, stage
from curata.session import new_run_dir, staging_dir
from curata.sinks import tables
from curata.sinks.audit import AuditTrail
from curata.sources import feeds


def emr_curation_from_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: bytes | None = None,
    options: CurationOptions | None = None,
) -> DataFrame:
    """Run the whole curation over the feed tables; rows per output table."""
    output_dir = output_dir or new_run_dir(spark, "emr_curation")
    run = Curation.from_feeds(spark, data_dir, options)
    result = curate(spark, run, output_dir, key or os.urandom(32))
    return counts_frame(spark, result.counts)


def curated_publish(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the seven curated tables, replacing earlier ones; counts as read back."""
    output_dir = output_dir or new_run_dir(spark, "curated_publish")
    run = Curation.from_feeds(spark, data_dir)
    with staging_dir(spark, "staging") as staging:
        stage(spark, run, staging)
        paths = tables.publish(run.curated(), f"{output_dir}/{CURATED}")
    AuditTrail(spark, f"{output_dir}/audit").append([("EXPORT", "EMR_OUTPUT", f"{output_dir}/{CURATED}")])
    return counts_frame(spark, tables.read_back_counts(spark, paths))


def quarantine_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the three quarantines partitioned by rule; rows per entity, rule
    and severity as read back."""
    output_dir = output_dir or new_run_dir(spark, "quarantine_export")
    run = Curation.from_feeds(spark, data_dir)
    root = f"{output_dir}/{QUARANTINE}"
    with staging_dir(spark, "staging") as staging:
        stage(spark, run, staging)
        paths = tables.publish_partitioned(spark, run.quarantines(), root)
    AuditTrail(spark, f"{output_dir}/audit").append([("EXPORT", "QUARANTINE_OUTPUT", root)])
    parts = None
    for name, path in paths.items():
        entity = name.removesuffix("_quarantine")
        df = tables.read_partitioned(spark, path).groupBy(RULE, SEVERITY).agg(F.count(F.lit(1)).alias("rows"))
        df = df.select(F.lit(entity).alias("entity"), RULE, SEVERITY, "rows")
        parts = df if parts is None else parts.unionByName(df)
    return parts


def encrypted_export(spark: SparkSession, data_dir: str, output_dir: str | None = None, key: bytes | None = None) -> DataFrame:
    """Encrypt the curated tables with the caller's key and prove the round trip.

    Reading back with a different key must recover no rows; the job fails if
    it does.
    """
    output_dir = output_dir or new_run_dir(spark, "encrypted_export")
    key = key or os.urandom(32)
    run = Curation.from_feeds(spark, data_dir)
    with staging_dir(spark, "staging") as staging:
        stage(spark, run, staging)
        path = tables.encrypt_tables(spark, run.curated(), output_dir, key)
    wrong = bytes(b ^ 0xFF for b in key)
    leaked = sum(df.count() for df in tables.read_encrypted(spark, path, wrong).values())
    if leaked:
        raise RuntimeError("ciphertext decrypted with a wrong key")
    recovered = [(name, df.count()) for name, df in tables.read_encrypted(spark, path, key).items()]
    return spark.createDataFrame(recovered, "table_name STRING, decrypted_rows BIGINT")


def audit_trail(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The ordered audit events one whole run appends."""
    output_dir = output_dir or new_run_dir(spark, "audit_trail")
    run = Curation.from_feeds(spark, data_dir)
    result = curate(spark, run, output_dir, os.urandom(32))
    audit = AuditTrail(spark, result.audit_path, run_id=result.run_id)
    return audit.events()


def patient_erasure(spark: SparkSession, data_dir: str, output_dir: str | None = None, key: bytes | None = None) -> DataFrame:
    """Publish a run, then erase every patient with a deletion request from it; rows
    per table before and after."""
    output_dir, key = output_dir or new_run_dir(spark, "patient_erasure"), key or os.urandom(32)
    run = Curation.from_feeds(spark, data_dir)
    curate(spark, run, output_dir, key)
    requests = deletion_requests(feeds.read_raw(spark, data_dir, "patient_amendments"))
    done = Erasure(spark, output_dir, requests, run.raw_patients, run.raw_visits, key).run()
    return spark.createDataFrame(done, "table_name STRING, rows_before BIGINT, rows_after BIGINT")


def quarantine_reprocess(spark: SparkSession, data_dir: str, output_dir: str | None = None, key: bytes | None = None) -> DataFrame:
    """Repair resent rows and known date formats, check everything again and publish
    what passes now; distinct rows per entity, rule before and rule after."""
    raw = [feeds.read_raw(spark, data_dir, n) for n in ("patient_records", "visit_records", "lab_results", "icd_codes")]
    return reprocess(spark, raw, output_dir or new_run_dir(spark, "quarantine_reprocess"), key or os.urandom(32))


def incremental_curation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    options: CurationOptions | None = None,
) -> DataFrame:
    """Curate the rows extracted before ``cut_off``, then bring the stored tables up to
    date with all others; rows before, removed, added and after per table."""
    *raw, codes = [feeds.read_raw(spark, data_dir, n) for n in ("patient_records", "visit_records", "lab_results", "icd_codes")]
    early = F.coalesce(F.col("extracted_at") < F.lit(cut_off), F.lit(False))
    known = [df.filter(early) for df in raw]
    store = IncrementalCuration(spark, output_dir or new_run_dir(spark, "incremental_curation"), options)
    store.update(known, [], codes)
    return store.changes(store.update([df.filter(~early) for df in raw], known, codes))
