"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from curata.functions.dates import ISO_DATE, ISO_DATETIME, US_DATE, age_years, parse_format_index, parse_timestamp
from curata.functions.privacy import hash_id, mask_name
from curata.functions.text import MISSING_TOKENS, clean_name, normalize_code, normalize_test_name, null_tokens, parse_decimal
from curata.sources import feeds

# Made-up names covering the casing and spacing rules.
NAMES = [
    "  aNN ", "o'neil", "SMITH-JONES", " van der berg", "ßen", "\tVENELINØ ", "émile d'ARC", "", "x", "mc3donald",
    "ÅSA-LÖF", "o''brien", "jean-luc picard", "  \t", "ǆemal", "ΣΟΦΙΑ", "anne marie",
]


def test_clean_name_matches_python_title(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "n string")
    got = [r[0] for r in df.select(clean_name("n")).collect()]
    want = [None if n in MISSING_TOKENS else n.strip().title() for n in NAMES]
    mismatches = [(n, g, w) for n, g, w in zip(NAMES, got, want) if g != w]
    # Known divergence: title-case digraphs (upper- vs title-case mapping).
    assert [m[0] for m in mismatches] in ([], ["ǆemal"]), mismatches


def test_clean_name_matches_python_on_feed_names(spark):
    raw = feeds.read_raw(spark, data_dir("sf0.01"), "patient_records")
    names = raw.select(F.explode(F.array("first_name", "last_name")).alias("n")).filter(~F.col("n").isin(*MISSING_TOKENS)).distinct()
    rows = names.select("n", clean_name("n").alias("c")).collect()
    bad = [(r.n, r.c) for r in rows if r.c != r.n.strip().title()]
    assert not bad, bad[:5]
    again = names.select(clean_name("n").alias("c")).select(clean_name("c").alias("cc"), "c").collect()
    assert all(r.c == r.cc for r in again), "cleaning is idempotent"


def test_null_tokens_exact(spark):
    vals = list(MISSING_TOKENS) + [" NA", "na", "Nan", "null ", "value"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(null_tokens("v")).collect()]
    assert got[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert got[len(MISSING_TOKENS):] == [" NA", "na", "Nan", "null ", "value"]


@pytest.mark.parametrize(
    "text,want,index",
    [
        ("2024-01-05", dt.datetime(2024, 1, 5), 1),
        (" 2024-01-05 ", dt.datetime(2024, 1, 5), 1),
        ("2024-01-05 13:45:10", dt.datetime(2024, 1, 5, 13, 45, 10), 2),
        ("01/02/2024", dt.datetime(2024, 1, 2), 3),
        ("2023-02-30", None, None),
        ("2024-02-29", dt.datetime(2024, 2, 29), 1),
        ("2024-01-05 24:00:00", None, None),
        ("2024-1-5", None, None),
        ("00/00/0000", None, None),
        ("not a date", None, None),
        ("2099-01-01", dt.datetime(2099, 1, 1), 1),
        (None, None, None),
    ],
)
def test_parse_timestamp(spark, text, want, index):
    formats = (ISO_DATE, ISO_DATETIME, US_DATE)
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_timestamp("t", formats).alias("p"), parse_format_index("t", formats).alias("i")).first()
    assert row.p == want and row.i == index


def test_parse_decimal(spark):
    vals = ["12", "-3.5", "+4.25", " 7 ", "5.", ".5", "$12", "1,200", "1e3", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [12.0, -3.5, 4.25, 7.0, None, None, None, None, None, None, None]


def test_codes_and_test_names(spark):
    df = spark.createDataFrame([(" j06.9\t", "cbc "), ("J069", "ß"), ("  ", None)], "c string, t string")
    rows = df.select(normalize_code("c").alias("c"), normalize_test_name("t").alias("t"), normalize_test_name("t", True).alias("tn")).collect()
    assert [r.c for r in rows] == ["J06.9", "J069", ""]
    assert [r.t for r in rows] == ["CBC ", "SS", None]
    assert rows[2].tn == "NAN"


def test_mask_and_hash(spark):
    df = spark.createDataFrame([("O'Neil", "P1"), ("", "p1"), (None, "Ölaf")], "n string, id string")
    rows = df.select(mask_name("n").alias("m"), hash_id("id").alias("h"), "id").collect()
    assert [r.m for r in rows] == ["O*****", None, None]
    for r in rows:
        assert r.h == hashlib.sha256(r.id.encode()).hexdigest()
    assert rows[0].h == "fbeae7c18667b6987518f3ae61ed8b19038e5961e8e7368597428eff76e4842a"


def test_age_years(spark):
    cases = [
        ("2000-02-29", "2001-02-28", 0),
        ("2000-02-29", "2001-03-01", 1),
        ("2000-02-29", "2004-02-29", 4),
        ("1980-06-15", "2020-06-14", 39),
        ("1980-06-15", "2020-06-15", 40),
    ]
    df = spark.createDataFrame(cases, "b string, d string, want int")
    rows = df.select(age_years(F.to_date("b"), F.to_date("d")).alias("a"), "want").collect()
    assert all(r.a == r.want for r in rows)
