"""Data-quality reports over the feeds and the curated model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.dates import ltz_micros, ntz_micros
from curata.functions.text import MISSING_TOKENS, has_edge_ws, normalize_code, normalize_test_name, null_tokens, parse_decimal
from curata.operators.rules import NULL_VIOLATION, RULE, any_null
from curata.plans.curation import VISIT_REQUIRED, Curation
from curata.plans.root_causes import root_causes
from curata.sources import feeds

DAY_MICROS = 86_400_000_000


def _run(spark: SparkSession, data_dir: str) -> Curation:
    return Curation.from_feeds(spark, data_dir)


def lab_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lab row per accession number (rows sharing one are identical copies).

    A hash aggregate keeps the first row per accession; its map-side partial
    step collapses resends before the shuffle.
    """
    raw = feeds.read_raw(spark, data_dir, "lab_results")
    cols = ["visit_id", "test_name", "test_value", "source_file", "extracted_at"]
    return raw.groupBy("accession_no").agg(*[F.first(c).alias(c) for c in cols])


def late_arrival_report(spark: SparkSession, data_dir: str, threshold_days: int = 180) -> DataFrame:
    """Per visit feed file: rows, dated rows, rows extracted long after the visit."""
    typed = feeds.typed_visits(spark, data_dir)
    lag = F.floor((ltz_micros("extracted_at") - ntz_micros("visit_date")) / F.lit(DAY_MICROS))
    df = typed.withColumn("_lag", lag)
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("visit_date").alias("dated_rows"),
        F.count_if(F.col("_lag") > threshold_days).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit feed file: missing required values, unparseable dates,
    repeated ids, codes unknown to the reference and missing codes."""
    run = _run(spark, data_dir)
    raw = feeds.read_raw(spark, data_dir, "visit_records")
    # Typing nulls tokens in every text column, the copied date text included.
    typed = feeds.type_visits(raw.withColumn("_date_text", F.col("visit_date")))
    df = typed.withColumn("_code", normalize_code("icd_code"))
    df = df.join(run.reference_codes, F.col("_code") == F.col("_ref_key"), "left")
    per_file = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null(df, VISIT_REQUIRED)).alias("null_required"),
        F.count_if(F.col("_date_text").isNotNull() & F.col("visit_date").isNull()).alias("bad_dates"),
        F.count_if(F.col("_code").isNotNull() & F.col("_ref_key").isNull()).alias("unknown_codes"),
        F.count_if(F.col("icd_code").isNull()).alias("null_codes"),
    )
    ids = typed.filter(F.col("visit_id").isNotNull()).groupBy("source_file", "visit_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = ids.groupBy("source_file").agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_ids"))
    out = per_file.join(repeated, "source_file", "left")
    return out.select(
        "source_file", "rows", "null_required", "bad_dates",
        F.coalesce("repeated_ids", F.lit(0)).cast("long").alias("repeated_ids"),
        "unknown_codes", "null_codes",
    )


def patient_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids found more than once, and whether their copies disagree."""
    p = _run(spark, data_dir).clean_patients.filter(F.col("patient_id").isNotNull())
    version = F.struct("first_name", "last_name", "date_of_birth", "gender")
    agg = p.groupBy("patient_id").agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions"))
    return agg.filter(F.col("copies") >= 2).withColumn("conflicting", F.col("versions") > 1)


def icd_reference_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes repeated in the reference once normalised, and whether their
    descriptions disagree."""
    icd = _run(spark, data_dir).dim_icd.filter(F.col("icd_code").isNotNull() & (F.col("icd_code") != ""))
    agg = icd.groupBy("icd_code").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("icd_description").alias("descriptions"))
    return agg.filter(F.col("rows") >= 2).withColumn("conflicting", F.col("descriptions") > 1)


REFERENCE_CHECKS = (
    "visit_without_patient", "visit_unknown_code", "visit_unknown_provider",
    "lab_without_visit", "lab_without_patient", "icd_repeated_code",
)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the star schema's declared references, checks with none omitted."""
    run = _run(spark, data_dir)
    fv, fl, dp, di = run.fact_visit(), run.fact_lab(), run.dim_provider(), run.dim_icd
    checks = [
        fv.select(F.lit("visit_without_patient").alias("check_name")).where(F.col("patient_id_hash").isNull()),
        fv.select(F.lit("visit_unknown_code").alias("check_name")).where(~F.col("icd_valid_flag")),
        fv.join(dp, "provider_id", "left_anti").select(F.lit("visit_unknown_provider").alias("check_name")),
        fl.join(fv.select("visit_id"), "visit_id", "left_anti").select(F.lit("lab_without_visit").alias("check_name")),
        fl.select(F.lit("lab_without_patient").alias("check_name")).where(F.col("patient_id_hash").isNull()),
    ]
    codes = di.filter(F.col("icd_code").isNotNull())
    repeated = codes.groupBy("icd_code").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    checks.append(repeated.select(F.lit("icd_repeated_code").alias("check_name"), F.col("n")))
    out = None
    for c in checks:
        c = c if "n" in c.columns else c.withColumn("n", F.lit(1))
        out = c if out is None else out.unionByName(c)
    found = out.groupBy("check_name").agg(F.sum("n").cast("long").alias("violations"))
    names = spark.createDataFrame([(name,) for name in REFERENCE_CHECKS], "check_name STRING")
    return names.join(found, "check_name", "left").select("check_name", F.coalesce("violations", F.lit(0)).alias("violations"))


PROFILED_TABLES = ("patient_records", "visit_records", "lab_results", "icd_codes", "patient_amendments")


def null_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed table and text column: nulls, missing-value tokens, padded
    values and distinct values.

    Columns are unpivoted into (column, value) pairs so that one aggregate
    covers every column without a separate distinct pass per column.
    """
    parts = None
    for name in PROFILED_TABLES:
        df = feeds.read_raw(spark, data_dir, name)
        cols = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("p"))
        long = long.select(F.lit(name).alias("table_name"), "p.column_name", "p.v")
        parts = long if parts is None else parts.unionByName(long)
    token = F.col("v").isin(*MISSING_TOKENS)
    return parts.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("null_rows"),
        F.count_if(token).alias("token_rows"),
        F.count_if(~token & has_edge_ws("v")).alias("padded_rows"),
        F.count_distinct("v").alias("distinct_values"),
    )


def billing_outliers(spark: SparkSession, data_dir: str, min_rows: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Kept visits billed more than ``sigmas`` deviations above their code's mean."""
    fv = _run(spark, data_dir).fact_visit().filter(F.col("icd_code").isNotNull() & F.col("billable_amount").isNotNull())
    stats = fv.groupBy("icd_code").agg(
        F.count(F.lit(1)).alias("_n"), F.mean("billable_amount").alias("_mean"), F.stddev_samp("billable_amount").alias("_sd")
    ).filter((F.col("_n") >= min_rows) & (F.col("_sd") > 0))
    joined = fv.join(stats, "icd_code", "inner")
    flagged = joined.filter(F.col("billable_amount") > F.col("_mean") + F.lit(sigmas) * F.col("_sd"))
    return flagged.select("visit_id", "icd_code", "billable_amount", ((F.col("billable_amount") - F.col("_mean")) / F.col("_sd")).alias("z_score"))


def small_cell_groups(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Birth-year and gender groups of the patient dimension with fewer than k patients."""
    dp = _run(spark, data_dir).dim_patient()
    agg = dp.groupBy(F.year("date_of_birth").alias("birth_year"), "gender").agg(F.count(F.lit(1)).alias("patients"))
    return agg.filter(F.col("patients") < k)


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per entity, rule and feed month (month of extraction), with
    the month's row count and failure share, to see quality drift per source."""
    run = _run(spark, data_dir)
    parts = None
    for entity, tagged in (("patients", run.tagged_patients), ("visits", run.tagged_visits), ("labs", run.tagged_labs)):
        part = tagged.select(F.lit(entity).alias("entity"), F.trunc(F.to_date("extracted_at"), "month").alias("feed_month"), "quarantine_rule", "severity")
        parts = part if parts is None else parts.unionByName(part)
    monthly = parts.groupBy("entity", "feed_month").agg(F.count(F.lit(1)).alias("month_rows"))
    failed = parts.filter(F.col("quarantine_rule").isNotNull()).groupBy("entity", "feed_month", "quarantine_rule", "severity").agg(
        F.count(F.lit(1)).alias("failed_rows")
    )
    out = failed.join(monthly, ["entity", "feed_month"], "inner")
    return out.select(
        "entity", "feed_month", "quarantine_rule", "severity", "failed_rows", "month_rows",
        (F.col("failed_rows") / F.col("month_rows")).alias("failed_share"),
    )


def provider_code_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: kept visits, visits whose code is missing or unknown to
    the reference, and their share, to target coding feedback."""
    fv = _run(spark, data_dir).fact_visit()
    agg = fv.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(~F.col("icd_valid_flag")).alias("invalid_code_visits"),
    )
    return agg.withColumn("invalid_share", F.col("invalid_code_visits") / F.col("visits"))


def utc_month(moment: str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's zone."""
    return F.trunc(F.date_from_unix_date(F.floor(ltz_micros(moment) / F.lit(DAY_MICROS)).cast("int")), "month")


def amendment_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of arrival: how late patient amendments come after the change
    they carry, and how far back history has to be rebuilt for them."""
    rows = feeds.read_raw(spark, data_dir, "patient_amendments").distinct().filter(F.col("received_at").isNotNull())
    lag = F.floor((ltz_micros("received_at") - ltz_micros("changed_at")) / F.lit(DAY_MICROS)).cast("int")
    rows = rows.withColumn("lag", lag).withColumn("month", utc_month("received_at"))
    # The shuffle carries one count per lag and month, not the amendments.
    at = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY lag)")
    return rows.groupBy("month").agg(
        F.count("*").alias("amendments"),
        at(0.5).cast("int").alias("median_lag_days"),
        at(0.95).cast("int").alias("p95_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.min("changed_at").alias("earliest_change"),
    )


def lab_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test and month: the share of results that are not plain numbers, which
    jumps when a lab changes its units or format."""
    rows = lab_resend_dedup(spark, data_dir).filter(null_tokens("test_value").isNotNull())
    rows = rows.select(
        normalize_test_name(null_tokens("test_name")).alias("test_name"),
        utc_month("extracted_at").alias("month"),
        parse_decimal("test_value").isNull().alias("odd"),
    )
    found = rows.groupBy("test_name", "month").agg(F.count("*").alias("results"), F.count_if("odd").alias("non_numeric"))
    return found.withColumn("non_numeric_share", F.col("non_numeric") / F.col("results"))


def curated_run_diff(spark: SparkSession, data_dir: str, cut_off: str = "2025-01-01 00:00:00") -> DataFrame:
    """Visits whose curated row differs between a run over what had been extracted
    before ``cut_off`` (UTC) and a run over everything."""
    later = _run(spark, data_dir)
    arrived = ltz_micros("extracted_at") < F.unix_micros(F.to_timestamp(F.lit(f"{cut_off}+00:00")))
    earlier = Curation(later.raw_patients.filter(arrived), later.raw_visits.filter(arrived), later.raw_labs, later.raw_icd, later.options)
    old, new = earlier.fact_visit(), later.fact_visit()
    columns = [c for c in new.columns if c != "visit_id"]
    pack = lambda df, name: df.select("visit_id", F.struct(*columns).alias(name))
    both = pack(old, "old").join(pack(new, "new"), "visit_id", "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    # The earlier row had its required values, so a copy that lacks some isn't the one that was removed.
    failed = later.tagged_visits.filter(~F.col("kept") & (F.col(RULE) != NULL_VIOLATION)).groupBy("visit_id").agg(F.min(RULE).alias("failed"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = both.select("visit_id", change.alias("change"), differing.alias("differing")).join(failed, "visit_id", "left")
    return both.select(
        "visit_id",
        "change",
        F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.when(F.col("change") == "removed", F.col("failed")).alias("rule"),
    )


def quarantine_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why rows were rejected, per feed file, so that its sender knows what to repair."""
    return root_causes(*[feeds.read_raw(spark, data_dir, t) for t in ("patient_records", "visit_records", "lab_results", "icd_codes")])
