"""Readers for the raw feed tables and their typed forms.

Each feed is read with a declared schema, so no inference job runs and
Parquet column pruning and filter pushdown reach the scan.  Typing is a pure
projection: missing-value tokens become null, dates and amounts parse, and
anything unparseable becomes null rather than failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.dates import FEED_DATE_FORMATS, parse_timestamp
from curata.functions.text import null_tokens, parse_decimal

S, TS, NTZ, BIG = T.StringType(), T.TimestampType(), T.TimestampNTZType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "patient_records": _schema(
        ("patient_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", S), ("gender", S),
        ("source_file", S), ("extracted_at", TS),
    ),
    "visit_records": _schema(
        ("visit_id", S), ("patient_id", S), ("provider_id", S), ("visit_date", S), ("location", S),
        ("reason_for_visit", S), ("icd_code", S), ("visit_status", S), ("billable_amount", S),
        ("currency", S), ("follow_up_date", S), ("source_file", S), ("extracted_at", TS),
    ),
    "lab_results": _schema(
        ("visit_id", S), ("test_name", S), ("test_value", S), ("accession_no", BIG),
        ("source_file", S), ("extracted_at", TS),
    ),
    "icd_codes": _schema(("diagnosis_code", S), ("description", S)),
    "patient_amendments": _schema(
        ("patient_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", S), ("gender", S),
        ("change_type", S), ("changed_at", TS), ("received_at", TS),
    ),
    "sheet_cells": _schema(("workbook", S), ("sheet", S), ("row_idx", BIG), ("cells", T.ArrayType(S))),
    "audit_lines": _schema(("line_no", BIG), ("log_file", S), ("line", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def null_all_tokens(df: DataFrame) -> DataFrame:
    """Null every missing-value token in the string columns of ``df``."""
    return df.select(
        *[null_tokens(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema]
    )


def type_patients(raw: DataFrame, date_formats=FEED_DATE_FORMATS) -> DataFrame:
    """Typed patient rows: tokens nulled, birth date parsed to TIMESTAMP_NTZ."""
    df = null_all_tokens(raw)
    return df.withColumn("date_of_birth", parse_timestamp("date_of_birth", date_formats))


def type_visits(raw: DataFrame, date_formats=FEED_DATE_FORMATS) -> DataFrame:
    """Typed visit rows: tokens nulled, dates parsed, amount as DOUBLE."""
    df = null_all_tokens(raw)
    return df.withColumns(
        {
            "visit_date": parse_timestamp("visit_date", date_formats),
            "billable_amount": parse_decimal("billable_amount"),
            "follow_up_date": parse_timestamp("follow_up_date", date_formats),
        }
    )


def typed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_patients(read_raw(spark, data_dir, "patient_records"))


def typed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_visits(read_raw(spark, data_dir, "visit_records"))


def token_nulled(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return null_all_tokens(read_raw(spark, data_dir, name))
