"""Jobs over the feed tables: typing, the ten checks, and the curated model.

Every function takes a Spark session and the folder holding the feed tables
and returns a lazy DataFrame; but for the rejects that ``quarantine_union``
stores, nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.dates import ISO_DATE, ISO_DATETIME, US_DATE, parse_format_index, parse_timestamp
from curata.functions.privacy import hash_id, mask_name
from curata.functions.text import clean_name, normalize_code, normalize_test_name, null_tokens
from curata.operators.rules import (
    DUPLICATE_RECORD,
    ERROR,
    NULL_VIOLATION,
    RULE,
    SEVERITY,
    WARN,
    any_null,
    tag_predicate,
    union_by_name,
    with_copies,
)
from curata.plans.curation import (
    INVALID_ICD_CODE,
    LAB_REQUIRED,
    VISIT_BEFORE_DOB,
    VISIT_COLUMNS,
    VISIT_REQUIRED,
    Curation,
    CurationOptions,
)
from curata.session import new_run_dir
from curata.sinks import tables
from curata.sources import feeds


def _run(spark: SparkSession, data_dir: str, options: CurationOptions | None = None) -> Curation:
    return Curation.from_feeds(spark, data_dir, options)


# ------------------------------------------------------------------ typing


def typed_patient_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient feed rows with tokens nulled and birth dates parsed."""
    return feeds.typed_patients(spark, data_dir)


def typed_visit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit feed rows with tokens nulled, dates and amounts parsed."""
    return feeds.typed_visits(spark, data_dir)


def clean_names(spark: SparkSession, data_dir: str, null_as_text: bool = False) -> DataFrame:
    """Patient names stripped of Unicode whitespace and title-cased."""
    raw = feeds.read_raw(spark, data_dir, "patient_records")
    return raw.select(
        null_tokens("patient_id").alias("patient_id"),
        clean_name("first_name", null_as_text).alias("first_name"),
        clean_name("last_name", null_as_text).alias("last_name"),
    )


PARSE_DATE_FORMATS = (ISO_DATE, ISO_DATETIME, US_DATE)


def parse_dates(spark: SparkSession, data_dir: str, formats: tuple[str, ...] = PARSE_DATE_FORMATS) -> DataFrame:
    """Each distinct visit-date text with its parse under ordered formats.

    Parsing happens after the aggregate, once per distinct text rather than
    once per row.
    """
    raw = feeds.read_raw(spark, data_dir, "visit_records")
    texts = (
        raw.select(null_tokens("visit_date").alias("date_text"))
        .filter(F.col("date_text").isNotNull())
        .groupBy("date_text")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return texts.select(
        "date_text",
        parse_timestamp("date_text", formats).alias("parsed"),
        parse_format_index("date_text", formats).alias("format_index"),
        "rows",
    )


def normalize_test_names(spark: SparkSession, data_dir: str, null_as_text: bool = False) -> DataFrame:
    """Distinct raw lab test names and their upper-cased, untrimmed form."""
    raw = feeds.read_raw(spark, data_dir, "lab_results")
    counted = (
        raw.select(null_tokens("test_name").alias("test_name_raw"))
        .filter(F.col("test_name_raw").isNotNull())
        .groupBy("test_name_raw")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select("test_name_raw", normalize_test_name("test_name_raw", null_as_text).alias("test_name"), "rows")


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw diagnosis codes of both sides with their normalised form."""
    visits = feeds.read_raw(spark, data_dir, "visit_records").select(
        F.lit("visits").alias("source"), null_tokens("icd_code").alias("code_raw")
    )
    ref = feeds.read_raw(spark, data_dir, "icd_codes").select(
        F.lit("reference").alias("source"), null_tokens("diagnosis_code").alias("code_raw")
    )
    counted = visits.unionByName(ref).groupBy("source", "code_raw").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("source", "code_raw", normalize_code("code_raw").alias("code"), "rows")


def mask_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patient names masked to their first character."""
    cleaned = clean_names(spark, data_dir)
    return cleaned.select("patient_id", mask_name("first_name").alias("first_name"), mask_name("last_name").alias("last_name"))


def hash_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct patient id with its SHA-256 pseudonym."""
    ids = feeds.read_raw(spark, data_dir, "patient_records").select(null_tokens("patient_id").alias("patient_id"))
    return ids.filter(F.col("patient_id").isNotNull()).distinct().select("patient_id", hash_id("patient_id").alias("patient_id_hash"))


# ------------------------------------------------------------------ checks


def validate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient row with its first failing check (null when kept)."""
    return _run(spark, data_dir).validated_patients()


def validate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit row tagged kept, failed or warned."""
    return _run(spark, data_dir).validated_visits()


def validate_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lab row with its first failing check (null when kept)."""
    return _run(spark, data_dir).validated_labs()


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows missing a required value, tagged NULL_VIOLATION."""
    typed = feeds.typed_visits(spark, data_dir)
    failing = typed.filter(any_null(typed, VISIT_REQUIRED))
    return failing.select(*VISIT_REQUIRED, F.lit(NULL_VIOLATION).alias(RULE), F.lit(ERROR).alias(SEVERITY))


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows passing the null check whose (visit_id, test_name) repeats,
    every copy, with the number of copies."""
    labs = Curation.from_feeds(spark, data_dir).clean_labs
    passing = labs.filter(~any_null(labs, LAB_REQUIRED))
    keys = ["visit_id", "test_name"]
    joined = with_copies(passing, keys, copies="copies")
    return joined.filter(F.col("copies").isNotNull()).select("visit_id", "test_name", "test_value", "accession_no", "copies")


def future_dob_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients failing only the future-birth check."""
    tagged = _run(spark, data_dir).tagged_patients
    return tagged.filter(F.col(RULE) == "DOB_IN_FUTURE").select("patient_id", "date_of_birth")


def visit_before_birth_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits dated before their kept patient's birth."""
    tagged = _run(spark, data_dir).tagged_visits
    return tagged.filter(F.col(RULE) == VISIT_BEFORE_DOB).select("visit_id", "patient_id", "visit_date", "date_of_birth")


def icd_code_warning(spark: SparkSession, data_dir: str, null_as_text: bool = False) -> DataFrame:
    """Kept visits whose code is missing from the reference, as warnings."""
    tagged = _run(spark, data_dir, CurationOptions(null_as_text=null_as_text)).tagged_visits
    return tagged.filter(F.col(RULE) == INVALID_ICD_CODE).select("visit_id", "icd_code", RULE, SEVERITY)


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits split on a negative billed amount (a null amount passes)."""
    typed = feeds.typed_visits(spark, data_dir)
    tagged = tag_predicate(typed, F.col("billable_amount") < 0, "NEGATIVE_AMOUNT", ERROR)
    return tagged.select("visit_id", "billable_amount", "rejected", RULE, SEVERITY)


def dob_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed visit with its kept patient's birth date (left lookup)."""
    run = _run(spark, data_dir)
    lookup = run.patient_lookup.select("_p_key", "_p_dob")
    typed = run.typed_visits
    joined = typed.join(lookup, typed["patient_id"] == F.col("_p_key"), "left")
    return joined.select("visit_id", "patient_id", "visit_date", F.col("_p_dob").alias("date_of_birth"))


def orphan_lab_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows whose visit id matches no kept visit."""
    tagged = _run(spark, data_dir).tagged_labs
    return tagged.filter(F.col(RULE) == "ORPHAN_VISIT_ID").select("visit_id", "test_name", "accession_no")


def icd_valid_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact visit with its normalised code and validity flag."""
    return _run(spark, data_dir).fact_visit().select("visit_id", "icd_code", "icd_valid_flag")


def pseudonym_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept visit with its patient's pseudonym in place of the raw id."""
    return _run(spark, data_dir).fact_visit().select("visit_id", "patient_id_hash")


def pseudonym_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept lab with the pseudonym of its visit."""
    return _run(spark, data_dir).fact_lab().select("visit_id", "test_name", "patient_id_hash")


def quarantine_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visit rejects of every check in one table, matched by column name.

    Each rule's rejects are their own frame; the union aligns them by name,
    so ``date_of_birth`` exists only where the before-birth check made it.
    The rejects are stored first, by rule: otherwise each frame would run all checks again.
    """
    rejects = {"visits_quarantine": _run(spark, data_dir).visits_quarantine()}
    stored = tables.publish_partitioned(spark, rejects, new_run_dir(spark, "quarantine_union"))
    tagged = tables.read_partitioned(spark, stored["visits_quarantine"])
    parts = []
    for rule in (NULL_VIOLATION, DUPLICATE_RECORD, VISIT_BEFORE_DOB, INVALID_ICD_CODE):
        cols = list(VISIT_COLUMNS) + (["date_of_birth"] if rule == VISIT_BEFORE_DOB else []) + [RULE, SEVERITY]
        parts.append(tagged.filter(F.col(RULE) == rule).select(*cols))
    out = union_by_name(parts)
    return out.select(*VISIT_COLUMNS, "date_of_birth", RULE, SEVERITY)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of each of the ten checks, zeros included."""
    return _run(spark, data_dir).validation_summary()


# ------------------------------------------------------------------- model


def scd2_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept patients' pseudonyms with single-version history stamps."""
    return _run(spark, data_dir).dim_patient().select("patient_id_hash", "effective_from", "effective_to", "is_current")


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-identified patient dimension."""
    return _run(spark, data_dir).dim_patient()


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers with at least one kept visit."""
    return _run(spark, data_dir).dim_provider()


def dim_icd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code reference with normalised codes, repeats kept."""
    return _run(spark, data_dir).dim_icd.select("icd_code", "icd_description")


def fact_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept visits with code-validity flag and pseudonym."""
    return _run(spark, data_dir).fact_visit()


def fact_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lab results with their visit's pseudonym."""
    return _run(spark, data_dir).fact_lab()


def provider_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept visits per provider."""
    return _run(spark, data_dir).provider_metrics()


def diagnosis_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept visits per normalised code."""
    return _run(spark, data_dir).diagnosis_metrics()


