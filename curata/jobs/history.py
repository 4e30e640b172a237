"""Jobs that merge records over time: visit upserts and patient history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.text import case_folded, strip_ws
from curata.operators.components import connected_components
from curata.operators.upsert import ResumableLoad, latest_per_key
from curata.plans import history
from curata.plans.curation import Curation
from curata.plans.masters import merged_patients
from curata.session import new_run_dir
from curata.sources import feeds
from curata.streaming.buckets import BUCKET, BucketStore, bucket_of


def visit_order(df: DataFrame) -> list:
    """Newest row first: latest extraction, then the greatest provider and
    other text columns in table order (nulls lowest), then the typed ones."""
    text = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in ("provider_id",)]
    other = [f.name for f in df.schema if not isinstance(f.dataType, T.StringType) and f.name != "extracted_at"]
    return [F.col("extracted_at"), F.col("provider_id"), *[F.col(c) for c in text], *[F.col(c) for c in other]]


def merge_visits(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "visit_id", visit_order(rows))


def visit_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None, buckets: int = 16) -> DataFrame:
    """Merge the visit feed into the stored table of ``table_dir``, which holds one
    current row per visit id; a later delivery rewrites only the buckets it touches."""
    store = BucketStore(spark, table_dir or new_run_dir(spark, "visits"), buckets)
    rows = feeds.typed_visits(spark, data_dir).filter(F.col("visit_id").isNotNull())
    store.merge("visits", rows, ["visit_id"], merge_visits)
    return store.output("visits") if store.has_output("visits") else rows


def feed_files_in_order(rows: DataFrame) -> list[str]:
    """Distinct feed files ordered by their earliest extraction, then name."""
    files = rows.groupBy("source_file").agg(F.min("extracted_at").alias("first")).orderBy("first", "source_file")
    return [r["source_file"] for r in files.collect()]


def resumable_visit_load(
    spark: SparkSession, data_dir: str, target: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Load visit feed files in order into the merged visit table.

    With ``stop_after`` the first attempt stops after that many files, as a
    crash would; a second attempt then resumes from the ledger.  The result
    is the same whatever the stop.
    """
    target = target or new_run_dir(spark, "visit_table")
    rows = feeds.typed_visits(spark, data_dir)
    files = feed_files_in_order(rows)
    first = ResumableLoad(spark, target, merge_visits)
    first.load(rows, files, stop_after=stop_after if stop_after is not None else len(files) // 2)
    resumed = ResumableLoad(spark, target, merge_visits)
    resumed.load(rows, files)
    return spark.read.parquet(resumed.compact())


def stored_history(spark: SparkSession, data_dir: str, table_dir: str | None = None, buckets: int = 16) -> DataFrame:
    """Merge the amendments into the stored patient dimension of ``table_dir``.

    Beside the versions, the table's folder keeps the amendments seen so far, since a
    late one can come before others.  Only patients in the buckets of new amendments get
    their versions anew: superseded ones are closed in place."""
    store = BucketStore(spark, table_dir or new_run_dir(spark, "patient_history"), buckets)
    raw = feeds.read_raw(spark, data_dir, "patient_amendments")
    first = not store.has_output("versions")
    touched = store.merge("amendments", raw, ["patient_id"], lambda df: df.distinct())
    touched = list(range(buckets)) if first else touched
    if touched:
        of_patient = bucket_of("patient_id", buckets=buckets)
        kept = Curation.from_feeds(spark, data_dir).kept_patients.filter(of_patient.isin(touched))
        known = store.stored("amendments", touched).drop(BUCKET) if store.has_output("amendments") else raw
        versions = history.versions(kept, history.amendments(known)).withColumn(BUCKET, of_patient)
        store.write_output("versions", history.deidentify(versions, keep=[BUCKET]), touched)
    return store.output("versions")


def scd2_patient_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Type-2 versions of the de-identified patient dimension."""
    return stored_history(spark, data_dir, table_dir)


def patient_current_state(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current de-identified state of each surviving, undeleted patient."""
    hist = stored_history(spark, data_dir, table_dir).filter("is_current")
    return hist.select(
        "patient_id_hash", "first_name", "last_name", "date_of_birth", "gender", F.col("effective_from").alias("last_changed_at")
    )


def visit_patient_versions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each published visit with its patient's names, birth date and gender as they were then."""
    return history.at_visits(Curation.from_feeds(spark, data_dir).fact_visit(), stored_history(spark, data_dir, table_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids that likely denote one person, grouped transitively.

    Ids link when they match after trimming and case-folding, or when rows
    of each share non-null cleaned names and birth date (names compared
    case-folded).
    """
    p = Curation.from_feeds(spark, data_dir).clean_patients.filter(F.col("patient_id").isNotNull())
    by_id = p.select(F.col("patient_id").alias("id"), F.concat(F.lit("i:"), case_folded(strip_ws("patient_id"))).alias("key"))
    demo_ok = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull()
    demo_key = F.concat_ws("\u001f", F.lit("d"), case_folded(F.col("first_name")), case_folded(F.col("last_name")), F.col("date_of_birth").cast("string"))
    by_demo = p.select(F.col("patient_id").alias("id"), F.when(demo_ok, demo_key).alias("key"))
    comp = connected_components(by_id.unionByName(by_demo))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select("id", "component", "cluster_size").toDF("patient_id", "cluster_id", "cluster_size")


def master_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged patient per identity cluster, with the visits of all its ids and how
    many of them curation left without a patient."""
    return merged_patients(Curation.from_feeds(spark, data_dir), patient_identity_clusters(spark, data_dir))
