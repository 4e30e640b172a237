"""Jobs that train and apply models on the curated visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curata.plans import learning
from curata.plans.curation import Curation


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheduled visit's estimated chance of being cancelled or missed."""
    fv = Curation.from_feeds(spark, data_dir).fact_visit()
    return learning.cancellation_risk(fv).predictions


def diagnosis_code_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested diagnosis code for each visit whose code is missing or unknown."""
    fv = Curation.from_feeds(spark, data_dir).fact_visit()
    return learning.code_suggestions(fv).predictions
