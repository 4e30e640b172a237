"""Streaming versions of the curation jobs.

Each function starts a Structured Streaming query over a folder of feed files
(``readStream`` with the feed's declared schema), runs it until the files
present have been processed (``availableNow``), and returns the output table
as a batch DataFrame.  Progress lives in a checkpoint folder beside the
output: a query stopped at any point and started again with the same
``root`` resumes after the last committed micro-batch, and every micro-batch
writes idempotently, so no row is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.plans import history
from curata.plans.curation import Curation
from curata.session import path_exists
from curata.sinks.audit import AuditTrail
from curata.sources import feeds
from curata.streaming.buckets import BUCKET, BucketStore, bucket_of


def _stream(spark: SparkSession, folder: str, table: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(feeds.RAW_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], feeds.RAW_SCHEMAS[table])


# ------------------------------------------------------------ visit checks


def validate_visit_stream(
    spark: SparkSession, visits_dir: str, patients: DataFrame, icd: DataFrame, root: str,
    files_per_batch: int = 1, buckets: int = 16,
) -> DataFrame:
    """Validate visit rows as they arrive; the output always equals the batch
    validation of all rows landed so far.

    ``patients`` and ``icd`` are the static raw patient and code tables.
    Kept patients are computed once and staged; each micro-batch re-validates
    the visit-id buckets it touched, so a visit kept earlier turns into a
    duplicate as soon as its copy arrives.
    """
    store = BucketStore(spark, root, buckets)
    base = Curation(patients, _empty(spark, "visit_records"), _empty(spark, "lab_results"), icd)
    staged = f"{root}/static/tagged_patients"
    base.tagged_patients.write.mode("overwrite").parquet(staged)
    codes = f"{root}/static/reference_codes"
    base.reference_codes.write.mode("overwrite").parquet(codes)
    template = _empty(spark, "visit_records")

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = store.land("visits", batch, ["visit_id"], batch_id)
        if not touched:
            return
        rows = store.rows("visits", template, touched)
        run = Curation(patients, rows, _empty(spark, "lab_results"), icd)
        run.__dict__["tagged_patients"] = spark.read.parquet(staged)
        run.__dict__["reference_codes"] = spark.read.parquet(codes)
        # The landing bucket (of the raw id) rides along, so each output row
        # goes back to the partition its input came from.
        out = run.tagged_visits.select(*run.validated_visits().columns, BUCKET)
        store.write_output("validated_visits", out, touched)

    q = (
        _stream(spark, visits_dir, "visit_records", files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return store.output("validated_visits")


# ------------------------------------------------------- provider day counts


def provider_daily_count_stream(spark: SparkSession, visits_dir: str, root: str, files_per_batch: int = 1, buckets: int = 16) -> DataFrame:
    """Running distinct-visit counts per provider and visit day.

    Deduplication and counting are Spark's own stateful operators, whose
    state is checkpointed; no watermark is set, because a late row must still
    count.  Each micro-batch's updated counts replace their keys in the
    output table.
    """
    store = BucketStore(spark, root, buckets)
    typed = feeds.type_visits(_stream(spark, visits_dir, "visit_records", files_per_batch))
    keyed = typed.select("provider_id", F.to_date("visit_date").alias("visit_day"), "visit_id").filter(
        F.col("provider_id").isNotNull() & F.col("visit_day").isNotNull() & F.col("visit_id").isNotNull()
    )
    counts = keyed.dropDuplicates(["provider_id", "visit_day", "visit_id"]).groupBy("provider_id", "visit_day").agg(
        F.count(F.lit(1)).alias("visits")
    )
    def process(updates: DataFrame, batch_id: int) -> None:
        touched = store.land("updates", updates, ["provider_id", "visit_day"], batch_id)
        if not touched:
            return
        # A key's count from its newest batch is its running total.
        landed = spark.read.parquet(f"{store.root}/landed/updates").filter(F.col(BUCKET).isin(touched))
        latest = landed.groupBy("provider_id", "visit_day", BUCKET).agg(F.max_by("visits", "batch").alias("visits"))
        store.write_output("counts", latest, touched)

    q = (
        counts.writeStream.outputMode("update").foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return store.output("counts").select("provider_id", "visit_day", "visits")


# ------------------------------------------------------------ lab-visit join


def labs_and_visits(labs: DataFrame, visits: DataFrame) -> DataFrame:
    """Both feeds as one table.  Rows stay columns, so that a later batch reads only the
    fields it joins."""
    return labs.select("visit_id", F.struct(*labs.columns).alias("lab")).unionByName(
        visits.select("visit_id", F.struct(*visits.columns).alias("visit")), allowMissingColumns=True
    )


def lab_visit_join_stream(
    spark: SparkSession, labs_dir: str, visits_dir: str, root: str, files_per_batch: int = 1, buckets: int = 16
) -> DataFrame:
    """Each lab row with its visit's current (latest extracted) row, as both
    feeds arrive in any interleaving.

    Both streams are unioned into one query, landed by visit-id bucket, and
    the touched buckets' join is recomputed, so a lab whose visit arrives
    later is re-emitted with it and a newer visit row replaces an older one.
    """
    from curata.jobs.history import merge_visits

    store = BucketStore(spark, root, buckets)
    labs = _stream(spark, labs_dir, "lab_results", files_per_batch)
    visits = _stream(spark, visits_dir, "visit_records", files_per_batch)
    both = labs_and_visits(labs, visits)
    template = spark.createDataFrame([], both.schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = store.land("events", batch, ["visit_id"], batch_id)
        if not touched:
            return
        rows = store.rows("events", template, touched)
        lab_rows = feeds.null_all_tokens(rows.filter(F.col("lab").isNotNull()).select("lab.*", BUCKET))
        visit_rows = rows.filter(F.col("visit").isNotNull()).select("visit.*")
        current = merge_visits(feeds.type_visits(visit_rows)).select(
            F.col("visit_id").alias("_v"), "provider_id", "visit_date", "patient_id"
        )
        joined = lab_rows.join(current, lab_rows["visit_id"] == F.col("_v"), "left")
        out = joined.select(
            "accession_no", "visit_id", "test_name", "test_value", "provider_id", "visit_date", "patient_id", BUCKET
        )
        store.write_output("labs_with_visits", out, touched)

    q = (
        both.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return store.output("labs_with_visits")


# ------------------------------------------------------------ patient upserts


def patient_upsert_stream(
    spark: SparkSession, amendments_dir: str, patients: DataFrame, root: str, files_per_batch: int = 1, buckets: int = 16
) -> DataFrame:
    """Apply patient amendments as they arrive to the current patient table.

    Amendments are applied in change order, not arrival order: each batch
    recomputes the touched patients' history from the static base and every
    amendment landed for them, so a late, earlier change never overwrites a
    later one.
    """
    store = BucketStore(spark, root, buckets)
    base = Curation(patients, _empty(spark, "visit_records"), _empty(spark, "lab_results"), _empty(spark, "icd_codes"))
    staged = f"{root}/static/kept_patients"
    base.kept_patients.withColumn(BUCKET, bucket_of("patient_id", buckets=buckets)).write.mode("overwrite").partitionBy(BUCKET).parquet(staged)
    template = _empty(spark, "patient_amendments")
    kept = spark.read.parquet(staged)
    if not store.has_output("current"):
        # Every kept patient starts current with its base version.
        start = history.versions(kept, history.amendments(template)).filter("is_current")
        seed = history.deidentify(start.withColumn(BUCKET, bucket_of("patient_id", buckets=buckets)), keep=[BUCKET])
        store.write_output("current", seed, list(range(buckets)))

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = store.land("amendments", batch, ["patient_id"], batch_id)
        if not touched:
            return
        rows = store.rows("amendments", template, touched).drop(BUCKET)
        kept = spark.read.parquet(staged).filter(F.col(BUCKET).isin(touched))
        hist = history.versions(kept, history.amendments(rows)).filter("is_current")
        hist = hist.withColumn(BUCKET, bucket_of("patient_id", buckets=buckets))
        cur = history.deidentify(hist, keep=[BUCKET])
        store.write_output("current", cur, touched)

    q = (
        _stream(spark, amendments_dir, "patient_amendments", files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return store.output("current").select(
        "patient_id_hash", "first_name", "last_name", "date_of_birth", "gender", F.col("effective_from").alias("last_changed_at")
    )


# ---------------------------------------------------------- workbook ingest


def workbook_ingest_stream(spark: SparkSession, cells_dir: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Ingest workbooks as their files land, each workbook name once.

    Every file holds whole workbooks.  A micro-batch ingests the workbooks
    it brings that the ledger has not seen, writes their records and ledger
    rows under its own batch folder (so a replay rewrites rather than
    duplicates), and appends DETECT and INGEST audit events per workbook.
    """
    from curata.jobs.workbooks import Workbooks

    ledger = f"{root}/ledger"
    records = f"{root}/records"

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = spark.createDataFrame([], "workbook STRING")
        if path_exists(spark, ledger):
            seen = spark.read.schema("workbook STRING, batch BIGINT").parquet(ledger).filter(F.col("batch") != batch_id).select("workbook").distinct()
        cells = batch.join(seen, "workbook", "left_anti")
        w = Workbooks(cells)
        w.check_headers()
        w.records().write.mode("overwrite").parquet(f"{records}/batch={batch_id}")
        names = cells.select("workbook").distinct()
        names.write.mode("overwrite").parquet(f"{ledger}/batch={batch_id}")
        ingest = spark.read.parquet(f"{ledger}/batch={batch_id}").select(
            "workbook", F.lit("~").alias("sheet"), F.lit("INGEST").alias("action"), F.col("workbook").alias("entity"),
            F.lit("Data loaded successfully").alias("details"),
        )
        events = w.detect_events().unionByName(ingest)
        # Each batch's events live in the batch's own folder, rewritten when
        # the batch is replayed, so a replay never doubles them.
        audit = AuditTrail(spark, f"{root}/audit/batch={batch_id}", run_id=f"batch-{batch_id}")
        audit.append_frame(events, ["workbook", "sheet"], mode="overwrite")

    q = (
        _stream(spark, cells_dir, "sheet_cells", files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    if not path_exists(spark, records):
        return spark.createDataFrame([], wb_record_schema())
    return spark.read.schema(wb_record_schema()).parquet(records).drop("batch")


def wb_record_schema() -> T.StructType:
    from curata.jobs.workbooks import RECORD_SCHEMA

    return RECORD_SCHEMA
