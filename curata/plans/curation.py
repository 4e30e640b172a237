"""The EMR curation flow: typed feeds -> ten ordered checks -> de-identified star schema.

:class:`Curation` holds the lazily built DataFrames of one run.  Every output
is derived from three tagged tables (patients, visits, labs), one per entity,
in which each row carries the first rule it failed.  Kept rows, quarantines,
failure counts and the curated model are filters, projections and aggregates
of those tables, so Catalyst sees one plan per output and prunes the columns
each needs.

The checks, in order, each over rows no earlier ``ERROR`` check failed:

====  ========  ==================  ========  ==========================================
  #   entity    rule                severity  fails when
====  ========  ==================  ========  ==========================================
  1   patients  NULL_VIOLATION      ERROR     patient_id, names or birth date null
  2   patients  DUPLICATE_RECORD    ERROR     patient_id repeated (every copy fails)
  3   patients  DOB_IN_FUTURE       ERROR     birth after ``as_of``
  4   visits    NULL_VIOLATION      ERROR     visit_id, patient_id, provider_id or date null
  5   visits    DUPLICATE_RECORD    ERROR     visit_id repeated
  6   visits    VISIT_BEFORE_DOB    ERROR     visit before its kept patient's birth
  7   labs      NULL_VIOLATION      ERROR     visit_id, test_name or test_value null
  8   labs      DUPLICATE_RECORD    ERROR     (visit_id, test_name) repeated
  9   labs      ORPHAN_VISIT_ID     ERROR     no kept visit has the visit_id
 10   visits    INVALID_ICD_CODE    WARN      kept visit's code null or not in the reference
====  ========  ==================  ========  ==========================================

Warned visits stay in the fact table *and* are copied to the visit
quarantine.  A visit whose patient is unknown or quarantined is kept with a
null pseudonym.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.dates import FEED_DATE_FORMATS
from curata.functions.privacy import hash_id, mask_name
from curata.functions.text import clean_name, normalize_code, normalize_test_name
from curata.operators.rules import (
    DUPLICATE_RECORD,
    ERROR,
    NULL_VIOLATION,
    RULE,
    SEVERITY,
    WARN,
    alive,
    duplicate_keys,
    tag_duplicates,
    tag_not_null,
    tag_when,
    untagged,
)
from curata.sources import feeds

DOB_IN_FUTURE = "DOB_IN_FUTURE"
VISIT_BEFORE_DOB = "VISIT_BEFORE_DOB"
ORPHAN_VISIT_ID = "ORPHAN_VISIT_ID"
INVALID_ICD_CODE = "INVALID_ICD_CODE"

PATIENT_REQUIRED = ("patient_id", "first_name", "last_name", "date_of_birth")
VISIT_REQUIRED = ("visit_id", "patient_id", "provider_id", "visit_date")
LAB_REQUIRED = ("visit_id", "test_name", "test_value")

# (entity, rule, severity) of the ten checks in execution-report order.
CHECKS: tuple[tuple[str, str, str], ...] = (
    ("patients", NULL_VIOLATION, ERROR),
    ("patients", DUPLICATE_RECORD, ERROR),
    ("patients", DOB_IN_FUTURE, ERROR),
    ("visits", NULL_VIOLATION, ERROR),
    ("visits", DUPLICATE_RECORD, ERROR),
    ("visits", VISIT_BEFORE_DOB, ERROR),
    ("labs", NULL_VIOLATION, ERROR),
    ("labs", DUPLICATE_RECORD, ERROR),
    ("labs", ORPHAN_VISIT_ID, ERROR),
    ("visits", INVALID_ICD_CODE, WARN),
)

# Open end of a single-version history row: the largest date a
# nanosecond-precision timestamp can hold.
OPEN_END_DATE = dt.date(2262, 4, 11)

PATIENT_COLUMNS = ("patient_id", "first_name", "last_name", "date_of_birth", "gender", "source_file", "extracted_at")
VISIT_COLUMNS = (
    "visit_id", "patient_id", "provider_id", "visit_date", "location", "reason_for_visit", "icd_code",
    "visit_status", "billable_amount", "currency", "follow_up_date", "source_file", "extracted_at",
)
LAB_COLUMNS = ("visit_id", "test_name", "test_value", "accession_no", "source_file", "extracted_at")

DEFAULT_AS_OF = dt.datetime(2026, 1, 5)


@dataclass(frozen=True)
class CurationOptions:
    """Run options.

    ``as_of`` is the run's single reference time (future-birth check and
    history stamps).  ``null_as_text`` reproduces a stringify-before-check
    pipeline: missing names, test names and codes become the text ``nan``
    (then cleaned) instead of staying null.
    """

    as_of: dt.datetime = DEFAULT_AS_OF
    null_as_text: bool = False
    mask_names: bool = True
    hash_ids: bool = True
    date_formats: tuple[str, ...] = field(default=FEED_DATE_FORMATS)


def visits_per_provider(fact_visit: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return fact_visit.groupBy(*per, "provider_id").agg(F.count("visit_id").alias("total_visits")).orderBy(*per, "provider_id")


def visits_per_code(fact_visit: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    counted = fact_visit.groupBy(*per, "icd_code").agg(F.count(F.lit(1)).alias("diagnosis_count"))
    return counted.orderBy(*per, F.col("icd_code").asc_nulls_first())


class Curation:
    """Lazily built outputs of one curation run over four raw entity frames.

    ``patients``, ``visits`` and ``labs`` hold raw text as delivered (extra
    columns allowed); ``icd`` has columns ``diagnosis_code`` and optionally
    ``description``.

    ``per`` names columns of all four frames that keep separate deliveries apart:
    keys, parents and codes only count within rows that agree in them, so one plan
    curates thousands of deliveries.  ``aside`` names extra columns that pass through
    the checks but aren't published.
    """

    def __init__(
        self,
        patients: DataFrame,
        visits: DataFrame,
        labs: DataFrame,
        icd: DataFrame,
        options: CurationOptions | None = None,
        per: Sequence[str] = (),
        aside: Sequence[str] = (),
    ):
        self.per, self.aside = tuple(per), tuple(aside)
        self.options = options or CurationOptions()
        self.raw_patients = patients
        self.raw_visits = visits
        self.raw_labs = labs
        self.raw_icd = icd

    @classmethod
    def from_feeds(cls, spark: SparkSession, data_dir: str, options: CurationOptions | None = None) -> "Curation":
        def read(name: str) -> DataFrame:
            return feeds.read_raw(spark, data_dir, name)

        return cls(read("patient_records"), read("visit_records"), read("lab_results"), read("icd_codes"), options)

    def _side(self, df: DataFrame, key: str, name: str, *columns: Column) -> DataFrame:
        """The right side of a lookup by ``key`` within a delivery."""
        return df.select(*[F.col(c).alias(f"{name}_{c}") for c in self.per], F.col(key).alias(f"{name}_key"), *columns)

    def _look_up(self, df: DataFrame, side: DataFrame, key: str, name: str) -> DataFrame:
        """Left join to what :meth:`_side` gave; ``<name>_key`` is null where nothing was found."""
        same = df[key] == F.col(f"{name}_key")
        for c in self.per:
            same &= df[c] == F.col(f"{name}_{c}")
        return df.join(side, same, "left").drop(*[f"{name}_{c}" for c in self.per])

    # ------------------------------------------------------------------ typing
    @cached_property
    def typed_patients(self) -> DataFrame:
        return feeds.type_patients(self.raw_patients, self.options.date_formats)

    @cached_property
    def typed_visits(self) -> DataFrame:
        return feeds.type_visits(self.raw_visits, self.options.date_formats)

    @cached_property
    def clean_patients(self) -> DataFrame:
        o = self.options
        return self.typed_patients.withColumns(
            {
                "first_name": clean_name("first_name", o.null_as_text),
                "last_name": clean_name("last_name", o.null_as_text),
            }
        )

    @cached_property
    def clean_labs(self) -> DataFrame:
        df = feeds.null_all_tokens(self.raw_labs)
        return df.withColumn("test_name", normalize_test_name("test_name", self.options.null_as_text))

    # ------------------------------------------------------------- reference
    @cached_property
    def dim_icd(self) -> DataFrame:
        """Reference rows with codes normalised; repeats kept."""
        df = feeds.null_all_tokens(self.raw_icd)
        cols = [normalize_code("diagnosis_code", self.options.null_as_text).alias("icd_code")]
        if "description" in df.columns:
            cols.append(F.col("description").alias("icd_description"))
        else:
            cols.append(F.lit(None).cast("string").alias("icd_description"))
        extras = [c for c in df.columns if c not in ("diagnosis_code", "description")]
        return df.select(*cols, *extras)

    @cached_property
    def reference_codes(self) -> DataFrame:
        """Distinct non-null normalised codes, one row each, so a lookup join
        never multiplies visits."""
        return self._side(self.dim_icd.filter(F.col("icd_code").isNotNull()), "icd_code", "_ref").distinct()

    # --------------------------------------------------------------- checks
    @cached_property
    def tagged_patients(self) -> DataFrame:
        """Every patient row with its first failing rule (null when kept)."""
        df = untagged(self.clean_patients)
        df = tag_not_null(df, PATIENT_REQUIRED)
        df = tag_duplicates(df, [*self.per, "patient_id"])
        as_of = F.lit(self.options.as_of).cast("timestamp_ntz")
        return tag_when(df, F.col("date_of_birth") > as_of, DOB_IN_FUTURE)

    @cached_property
    def kept_patients(self) -> DataFrame:
        return self.tagged_patients.filter(alive())

    @cached_property
    def patient_lookup(self) -> DataFrame:
        """Kept patients' id and birth date; ids are unique."""
        return self._side(self.kept_patients, "patient_id", "_p", F.col("date_of_birth").alias("_p_dob"))

    def _pseudonym(self, column: str) -> Column:
        """Made after a join, not carried through it: a hash is long and hardly compresses."""
        return hash_id(column) if self.options.hash_ids else F.col(column)

    @cached_property
    def tagged_visits(self) -> DataFrame:
        """Every visit row with its ERROR rule or warning, plus the columns the
        fact table needs (``_code``, ``icd_valid_flag``, ``patient_id_hash``)."""
        o = self.options
        df = untagged(self.typed_visits)
        df = tag_not_null(df, VISIT_REQUIRED)
        df = tag_duplicates(df, [*self.per, "visit_id"])
        # One left lookup brings the birth date and tells who is known; kept patient
        # ids are unique, so no visit fans out.
        df = self._look_up(df, self.patient_lookup, "patient_id", "_p")
        df = tag_when(df, F.col("visit_date") < F.col("_p_dob"), VISIT_BEFORE_DOB)
        kept = alive()
        df = df.withColumn("_code", normalize_code("icd_code", o.null_as_text))
        df = self._look_up(df, self.reference_codes, "_code", "_ref")
        valid = F.col("_ref_key").isNotNull()
        inputs = [
            F.when(kept, F.col("_code")).otherwise(F.col("icd_code")).alias("icd_code") if c == "icd_code" else F.col(c)
            for c in self.typed_visits.columns
        ]
        return df.select(
            *inputs,
            F.when(F.col(RULE) == VISIT_BEFORE_DOB, F.col("_p_dob")).alias("date_of_birth"),
            kept.alias("kept"),
            F.when(kept & ~valid, F.lit(INVALID_ICD_CODE)).otherwise(F.col(RULE)).alias(RULE),
            F.when(kept & ~valid, F.lit(WARN)).otherwise(F.col(SEVERITY)).alias(SEVERITY),
            (kept & valid).alias("icd_valid_flag"),
            F.when(kept & F.col("_p_key").isNotNull(), self._pseudonym("patient_id")).alias("patient_id_hash"),
        )

    @cached_property
    def kept_visits(self) -> DataFrame:
        return self.tagged_visits.filter(F.col("kept"))

    @cached_property
    def tagged_labs(self) -> DataFrame:
        """Every lab row with its first failing rule, plus, if it passed, the patient of its
        kept visit as ``_patient`` and ``patient_id_hash`` (checks 7-9).  All that the checks ask about other rows is
        gathered per visit first, so one join, and one shuffle of the labs, serves them."""
        df = untagged(self.clean_labs)
        df = tag_not_null(df, LAB_REQUIRED)
        df = self._look_up(df, self._about_visits(df.filter(alive())), "visit_id", "_v")
        df = tag_when(df, F.array_contains("_v_repeated", F.col("test_name")), DUPLICATE_RECORD)
        df = tag_when(df, F.col("_v_kept").isNull(), ORPHAN_VISIT_ID)
        df = df.withColumn("_patient", F.when(alive(), F.col("_v_patient"))).drop("_v_key", "_v_kept", "_v_patient", "_v_repeated")
        return df.withColumn("patient_id_hash", self._pseudonym("_patient"))

    def _about_visits(self, labs: DataFrame) -> DataFrame:
        """Per visit id: whether a visit was kept, its patient if known, and the tests that
        ``labs`` hold more than once."""
        patient = F.when(F.col("patient_id_hash").isNotNull(), F.col("patient_id"))
        visits = self._side(self.kept_visits, "visit_id", "_v", F.lit(True).alias("_v_kept"), patient.alias("_v_patient"))
        repeated = duplicate_keys(labs, [*self.per, "visit_id", "test_name"])
        repeated = self._side(repeated, "visit_id", "_v", F.col("test_name"))
        keys = [*[f"_v_{c}" for c in self.per], "_v_key"]
        return visits.join(repeated.groupBy(*keys).agg(F.collect_list("test_name").alias("_v_repeated")), keys, "full")

    @cached_property
    def kept_labs(self) -> DataFrame:
        return self.tagged_labs.filter(alive())

    # -------------------------------------------------------------- storage
    def without_pseudonyms(self, entity: str) -> DataFrame:
        """A tagged table as it is best stored for a while: ids take a fraction of the room
        of their hashes, which :meth:`use_stored` makes again."""
        df = getattr(self, f"tagged_{entity}")
        if entity == "visits":
            df = df.withColumn("_known", F.col("patient_id_hash").isNotNull())
        return df.drop("patient_id_hash")

    def use_stored(self, entity: str, stored: DataFrame) -> None:
        """Reads a tagged table from what :meth:`without_pseudonyms` gave from now on."""
        if entity == "visits":
            stored = stored.withColumn("patient_id_hash", F.when(F.col("_known"), self._pseudonym("patient_id"))).drop("_known")
        elif entity == "labs":
            stored = stored.withColumn("patient_id_hash", self._pseudonym("_patient"))
        self.__dict__[f"tagged_{entity}"] = stored
        for derived in ("kept_patients", "patient_lookup", "kept_visits", "kept_labs"):
            self.__dict__.pop(derived, None)

    # ---------------------------------------------------------- quarantines
    def validated_patients(self) -> DataFrame:
        return self.tagged_patients.select(*self.per, *PATIENT_COLUMNS, RULE, SEVERITY)

    def validated_visits(self) -> DataFrame:
        return self.tagged_visits.select(*self.per, *VISIT_COLUMNS, "date_of_birth", "kept", RULE, SEVERITY)

    def validated_labs(self) -> DataFrame:
        return self.tagged_labs.select(*self.per, *LAB_COLUMNS, RULE, SEVERITY)

    def patients_quarantine(self) -> DataFrame:
        return self.tagged_patients.filter(F.col(RULE).isNotNull()).select(*self.per, *PATIENT_COLUMNS, RULE, SEVERITY)

    def visits_quarantine(self) -> DataFrame:
        return self.tagged_visits.filter(F.col(RULE).isNotNull()).select(*self.per, *VISIT_COLUMNS, "date_of_birth", RULE, SEVERITY)

    def labs_quarantine(self) -> DataFrame:
        return self.tagged_labs.filter(F.col(RULE).isNotNull()).select(*self.per, *LAB_COLUMNS, RULE, SEVERITY)

    def quarantines(self) -> dict[str, DataFrame]:
        return {
            "patients_quarantine": self.patients_quarantine(),
            "visits_quarantine": self.visits_quarantine(),
            "labs_quarantine": self.labs_quarantine(),
        }

    # ---------------------------------------------------------------- model
    def scd2_stamp(self, df: DataFrame) -> DataFrame:
        """Single-version history columns: effective today, open-ended, current."""
        return df.withColumns(
            {
                "effective_from": F.lit(self.options.as_of.date()),
                "effective_to": F.lit(OPEN_END_DATE),
                "is_current": F.lit(True),
            }
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Names the patient key for what it holds: a hash, or the id itself."""
        return df if self.options.hash_ids else df.withColumnRenamed("patient_id_hash", "patient_id")

    def dim_patient(self) -> DataFrame:
        o = self.options
        name = mask_name if o.mask_names else (lambda c: F.col(c))
        key = hash_id("patient_id") if o.hash_ids else F.col("patient_id")
        df = self.kept_patients.select(
            *self.per,
            key.alias("patient_id_hash"),
            name("first_name").alias("first_name"),
            name("last_name").alias("last_name"),
            F.to_date("date_of_birth").alias("date_of_birth"),
            F.col("gender"),
        )
        return self.scd2_stamp(self._keyed(df))

    def dim_provider(self) -> DataFrame:
        return self.kept_visits.select(*self.per, "provider_id").distinct()

    def fact_visit(self) -> DataFrame:
        cols = [c for c in self.kept_visits.columns if c not in ("patient_id", "date_of_birth", "kept", RULE, SEVERITY, "icd_valid_flag", "patient_id_hash", *self.aside)]
        return self._keyed(self.kept_visits.select(*cols, "icd_valid_flag", "patient_id_hash"))

    def fact_lab(self) -> DataFrame:
        cols = [c for c in self.kept_labs.columns if c not in (RULE, SEVERITY, "_patient", "patient_id_hash", *self.aside)]
        return self._keyed(self.kept_labs.select(*cols, "patient_id_hash"))

    def provider_metrics(self) -> DataFrame:
        return visits_per_provider(self.fact_visit(), self.per)

    def diagnosis_metrics(self) -> DataFrame:
        return visits_per_code(self.fact_visit(), self.per)

    def curated(self) -> dict[str, DataFrame]:
        return {
            "dim_patient": self.dim_patient(),
            "dim_provider": self.dim_provider(),
            "dim_icd": self.dim_icd,
            "fact_visit": self.fact_visit(),
            "fact_lab": self.fact_lab(),
            "provider_metrics": self.provider_metrics(),
            "diagnosis_metrics": self.diagnosis_metrics(),
        }

    # -------------------------------------------------------------- summary
    def validation_summary(self) -> DataFrame:
        """Failures per check, zeros included: one aggregate per entity, then
        aligned with the fixed list of ten checks."""
        spark = self.raw_patients.sparkSession
        counts = None
        for entity, tagged in (("patients", self.tagged_patients), ("visits", self.tagged_visits), ("labs", self.tagged_labs)):
            part = tagged.filter(F.col(RULE).isNotNull()).groupBy(RULE, SEVERITY).agg(F.count(F.lit(1)).alias("n"))
            part = part.select(F.lit(entity).alias("entity"), F.col(RULE).alias("rule"), F.col(SEVERITY).alias("severity"), "n")
            counts = part if counts is None else counts.unionByName(part)
        checks = spark.createDataFrame(
            [(i + 1, e, r, s) for i, (e, r, s) in enumerate(CHECKS)],
            "check_order INT, entity STRING, rule STRING, severity STRING",
        )
        return (
            checks.join(counts, ["entity", "rule", "severity"], "left")
            .select("check_order", "entity", "rule", "severity", F.coalesce("n", F.lit(0)).cast("long").alias("failed_rows"))
            .orderBy("check_order")
        )
