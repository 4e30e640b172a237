"""Master patients: one record for all ids that denote the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.text import case_folded, strip_ws
from curata.plans.curation import Curation

TRAITS = ("first_name", "last_name", "date_of_birth", "gender")


def _latest(trait: str) -> Column:
    """The value extracted last among those that say something; of several, the greatest."""
    says = F.col(trait).isNotNull() & (strip_ws(F.col(trait).cast("string")) != "")
    return F.max(F.when(says, F.struct("extracted_at", trait)))[trait].alias(trait)


def merged_patients(run: Curation, clusters: DataFrame) -> DataFrame:
    """``clusters`` has patient_id and cluster_id.  Each trait is chosen on its own, so a
    record sent again changes nothing.  Visits belong to a master if their patient id
    equals one of its ids regardless of case and surrounding white space; ``regained``
    counts those that were published without a pseudonym.
    """
    clusters = clusters.select("patient_id", F.col("cluster_id").alias("master_id"))
    rows = run.clean_patients.select("patient_id", "extracted_at", *TRAITS).withColumn("date_of_birth", F.to_date("date_of_birth"))
    people = rows.join(clusters, "patient_id").groupBy("master_id").agg(
        F.array_sort(F.collect_set("patient_id")).alias("member_ids"), *[_latest(t) for t in TRAITS]
    )
    # Ids of equal spelling are always in one cluster, so a spelling has one master.
    spelled = lambda df: df.withColumn("spelling", case_folded(strip_ws("patient_id"))).drop("patient_id")
    counted = run.kept_visits.groupBy("patient_id").agg(F.count("*").alias("visits"), F.count_if(F.col("patient_id_hash").isNull()).alias("regained"))
    visits = spelled(counted).join(spelled(clusters).distinct(), "spelling").groupBy("master_id").agg(F.sum("visits").alias("visits"), F.sum("regained").alias("regained"))
    return people.join(visits, "master_id", "left").fillna(0, ["visits", "regained"])
