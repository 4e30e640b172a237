"""Releasing visits for research without exposing rare patients.

A patient's traits are shown as precisely as at least k patients share them:

=====  ===================================
level  shown
=====  ===================================
1      year of birth and gender
2      decade of birth and gender
3      decade of birth
=====  ===================================

Each level counts only patients that no earlier one released, so those who share a
level and its traits are at least k.  Patients too rare for level 3 are withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.functions.privacy import hmac_sha256
from curata.plans.curation import Curation

LABS = "map<string,string>"


def _levels(people: DataFrame, k: int) -> DataFrame:
    """The level of each year and gender, null if withheld.  Patients are counted once per
    year and gender; the wider groups are sums of these few rows."""
    cells = people.groupBy("year", "gender").agg(F.count("*").alias("n")).withColumn("decade", F.floor(F.col("year") / 10).cast("int") * 10)
    cells = cells.withColumn("level", F.when(F.col("n") >= k, 1))
    for level, shared in ((2, ("decade", "gender")), (3, ("decade",))):
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*shared))
        cells = cells.withColumn("_left", left).withColumn("level", F.coalesce("level", F.when(F.col("_left") >= k, level))).drop("_left")
    return cells.select(F.col("year").alias("_year"), F.col("gender").alias("_gender"), "decade", "level")


def coarsened_release(run: Curation, k: int, key: bytes) -> DataFrame:
    """One row per published visit of a released patient.  Dates are given as days since
    the patient's first visit, and ids as a keyed hash of the pseudonym."""
    spark = run.raw_patients.sparkSession
    visits = run.fact_visit().filter(F.col("patient_id_hash").isNotNull()).select("visit_id", "patient_id_hash", "visit_date", "icd_code", "visit_status")
    starts = visits.groupBy(F.col("patient_id_hash").alias("whose")).agg(F.min("visit_date").alias("start"))
    people = run.dim_patient().select("patient_id_hash", F.year("date_of_birth").alias("year"), "gender")
    people = people.join(starts, F.col("patient_id_hash") == F.col("whose")).drop("patient_id_hash")
    levels = _levels(people, k).filter(F.col("level").isNotNull())
    people = people.join(levels, F.col("year").eqNullSafe(F.col("_year")) & F.col("gender").eqNullSafe(F.col("_gender")))

    results = F.map_from_entries(F.collect_list(F.struct("test_name", "test_value")))
    labs = run.fact_lab().groupBy(F.col("visit_id").alias("of")).agg(results.alias("labs"))
    shown = visits.join(people, F.col("patient_id_hash") == F.col("whose")).join(labs, F.col("visit_id") == F.col("of"), "left")
    level = F.col("level")
    return shown.select(
        hmac_sha256(spark, "patient_id_hash", key).alias("release_id"),
        "level",
        F.when(level == 1, F.col("year")).otherwise(F.col("decade")).alias("birth_year"),
        F.when(level < 3, F.col("gender")).alias("gender"),
        F.datediff(F.to_date("visit_date"), F.to_date("start")).cast("bigint").alias("day"),
        "icd_code",
        "visit_status",
        F.coalesce("labs", F.create_map().cast(LABS)).alias("labs"),
    )
