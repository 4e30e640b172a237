"""Patient history: type-2 versions from amendments, and the current state.

Amendments are applied without a per-patient loop: each patient's base row
and applicable amendments are ordered in one window, every attribute's value
after each event is the last non-null value so far, and a new version starts
wherever that state changes.  A DELETE closes the open version and ends the
patient's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.dates import FEED_DATE_FORMATS, ntz_micros, parse_timestamp
from curata.functions.privacy import hash_id, mask_name
from curata.functions.text import clean_name, strip_ws
from curata.operators.sequence import with_neighbor, with_running_many
from curata.sources.feeds import null_all_tokens

ATTRS = ("first_name", "last_name", "date_of_birth", "gender")
OPEN_END = dt.datetime(2262, 4, 11, tzinfo=dt.timezone.utc)
APPLYING = ("UPDATE", "CORRECTION")
PATIENT = ["patient_id"]
DAY_MICROS = 86_400_000_000


def amendments(raw: DataFrame) -> DataFrame:
    """Amendments with tokens nulled, change type normalised, repeats once."""
    df = null_all_tokens(raw).dropDuplicates()
    return df.select(
        "patient_id",
        clean_name("first_name").alias("first_name"),
        clean_name("last_name").alias("last_name"),
        parse_timestamp("date_of_birth", FEED_DATE_FORMATS).alias("date_of_birth"),
        "gender",
        F.upper(strip_ws("change_type")).alias("change_type"),
        "changed_at",
        "received_at",
        F.to_json(F.struct(*raw.columns)).alias("_row"),
    )


def versions(kept_patients: DataFrame, amended: DataFrame) -> DataFrame:
    """Type-2 versions of every kept patient (raw ids, cleaned values).

    ``kept_patients`` has one row per id with cleaned names, parsed birth
    date, gender and ``extracted_at``; ``amended`` comes from :func:`amendments`.
    """
    base = kept_patients.select(
        "patient_id", *ATTRS, F.lit("BASE").alias("change_type"),
        F.col("extracted_at").alias("_at"), F.lit(None).cast("timestamp").alias("received_at"), F.lit("").alias("_row"),
        F.lit(0).alias("_kind"),
    )
    start = kept_patients.select(F.col("patient_id").alias("_pid"), F.col("extracted_at").alias("_start"))
    amend = amended.join(start, amended["patient_id"] == F.col("_pid"), "inner").filter(F.col("changed_at") > F.col("_start"))
    amend = amend.filter(F.col("change_type").isin(*APPLYING, "DELETE")).select(
        "patient_id", *ATTRS, "change_type", F.col("changed_at").alias("_at"), "received_at", "_row", F.lit(1).alias("_kind")
    )
    events = base.unionByName(amend)
    # Each patient's events in change order, worked through in 30-day buckets
    # so that even a patient with a huge number of amendments spreads over
    # many tasks.
    order = ["_at", "_kind", "_recv", "_row"]
    events = events.withColumn("_recv", F.coalesce(F.unix_micros("received_at"), F.lit(-(2**62))))
    bucket = F.floor(F.unix_micros("_at") / F.lit(30 * DAY_MICROS))
    is_delete = F.col("change_type") == "DELETE"
    events = events.withColumn("_del", is_delete.cast("int"))
    # Attribute state after each event: the last non-null value so far (a
    # DELETE carries no values, so it leaves the state as it was).
    for a in ATTRS:
        events = events.withColumn(f"_v_{a}", F.when(~is_delete, F.col(a)))
    running = [("_del", "_dels", "sum"), *[(f"_v_{a}", f"_s_{a}", "last") for a in ATTRS]]
    events = with_running_many(events, PATIENT, order, running, bucket)
    # Nothing after a DELETE applies: the patient's history has ended.
    events = events.filter((F.col("_dels") - F.col("_del")) == 0)
    events = events.withColumn("_state", F.struct(*[F.col(f"_s_{a}") for a in ATTRS]))
    # Of several changes at one instant only the last state ever held.
    events = with_neighbor(events, PATIENT, order, ["_at"], bucket, prefix="then_", following=True)
    events = events.filter(F.col("then__at").isNull() | (F.col("then__at") > F.col("_at")))
    events = with_neighbor(events, PATIENT, order, ["_state"], bucket)
    opens = (F.col("change_type") == "BASE") | (~is_delete & ~F.col("_state").eqNullSafe(F.col("prev__state")))
    marks = events.filter(opens | is_delete).select("patient_id", *order, "_state", is_delete.alias("_delete"))
    marks = with_neighbor(marks, PATIENT, order, ["_at"], bucket, prefix="next_", following=True)
    return marks.filter(~F.col("_delete")).select(
        "patient_id",
        *[F.col(f"_state._s_{a}").alias(a) for a in ATTRS],
        F.col("_at").alias("effective_from"),
        F.coalesce(F.col("next__at"), F.lit(OPEN_END)).alias("effective_to"),
        F.col("next__at").isNull().alias("is_current"),
    )


def deidentify(hist: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """History rows as the patient dimension shows them (plus ``keep``)."""
    return hist.select(
        hash_id("patient_id").alias("patient_id_hash"),
        mask_name("first_name").alias("first_name"),
        mask_name("last_name").alias("last_name"),
        F.to_date("date_of_birth").alias("date_of_birth"),
        "gender",
        "effective_from",
        "effective_to",
        "is_current",
        *keep,
    )


def at_visits(fact_visit: DataFrame, hist: DataFrame) -> DataFrame:
    """Each visit with the version of its patient that was valid at the time.

    ``hist`` holds versions as :func:`deidentify` gives them.  A visit before the first
    version takes that one.  A visit without a patient, or after the patient was
    deleted, has nulls.  Versions and visits of a patient are put in one order, where the
    last version before a visit is its own, so they never multiply.
    """
    shown = [*ATTRS, "effective_from"]
    patient = ["patient_id_hash"]
    ends = F.when(~F.col("is_current"), F.unix_micros("effective_to")).alias("ends")
    versions = hist.select(*patient, F.unix_micros("effective_from").alias("_at"), F.struct(*shown, ends).alias("_version"))
    # The first version also holds for all time before it.
    first = versions.groupBy(*patient).agg(F.min_by("_version", "_at").alias("_version")).withColumn("_at", F.lit(-(2**62)))
    visits = fact_visit.select("visit_id", "visit_date", *patient)
    dated = visits.filter(F.col("patient_id_hash").isNotNull()).withColumns({"_at": ntz_micros("visit_date"), "_kind": F.lit(1)})
    events = dated.unionByName(versions.unionByName(first).withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    bucket = F.floor(F.col("_at") / F.lit(30 * DAY_MICROS))
    events = with_running_many(events, patient, ["_at", "_kind", "visit_id"], [("_version", "_valid", "last")], bucket)
    holds = F.coalesce(F.col("_at") < F.col("_valid.ends"), F.lit(True))
    found = events.filter(F.col("_kind") == 1).select(*visits.columns, *[F.when(holds, F.col(f"_valid.{c}")).alias(c) for c in shown])
    return found.unionByName(visits.filter(F.col("patient_id_hash").isNull()), allowMissingColumns=True)
