"""Whole patient records: visits in time order with their lab results inside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.plans.curation import Curation

LAB = "array<struct<test_name:string,test_value:string>>"
VISIT = f"array<struct<visit_id:string,visit_date:timestamp_ntz,provider_id:string,icd_code:string,visit_status:string,labs:{LAB}>>"


def patient_records(run: Curation) -> DataFrame:
    """One row per patient of the dimension: pseudonym, birth date, gender and visits.

    Results are gathered per visit before visits are gathered per patient, so each step
    moves every row once.  Lists are empty, not null, where there is nothing to hold, and
    a visit without a pseudonym belongs to no record.
    """
    of_visit = run.fact_lab().groupBy(F.col("visit_id").alias("of")).agg(F.array_sort(F.collect_list(F.struct("test_name", "test_value"))).alias("labs"))
    visits = run.fact_visit().filter(F.col("patient_id_hash").isNotNull())
    visits = visits.join(of_visit, F.col("visit_id") == F.col("of"), "left").withColumn("labs", F.coalesce("labs", F.array().cast(LAB)))
    ordered = F.array_sort(F.collect_list(F.struct("visit_date", "visit_id", "provider_id", "icd_code", "visit_status", "labs")))
    fields = ("visit_id", "visit_date", "provider_id", "icd_code", "visit_status", "labs")
    listed = F.transform(ordered, lambda v: F.struct(*[v[f].alias(f) for f in fields]))
    of_patient = visits.groupBy(F.col("patient_id_hash").alias("whose")).agg(listed.alias("visits"))
    people = run.dim_patient().select("patient_id_hash", "date_of_birth", "gender")
    joined = people.join(of_patient, F.col("patient_id_hash") == F.col("whose"), "left").drop("whose")
    return joined.withColumn("visits", F.coalesce("visits", F.array().cast(VISIT)))
