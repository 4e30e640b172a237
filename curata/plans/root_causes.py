"""What went wrong at the source of each quarantined row.

Rejected rows are counted per feed file and key before anything is looked up, so
a file or key that many of them share costs few rows on the way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.text import null_tokens
from curata.operators.rules import DUPLICATE_RECORD, NULL_VIOLATION, RULE, union_by_name
from curata.plans.curation import CHECKS, LAB_REQUIRED, ORPHAN_VISIT_ID, PATIENT_REQUIRED, VISIT_REQUIRED, Curation, CurationOptions

_GIVEN, _ROW = "_given", "_delivered"
_COUNTED = ["source_file", "entity", "rule", "cause"]


def _with_delivered(raw: DataFrame, required: Sequence[str]) -> DataFrame:
    """Adds what checking may change, in few bytes since it passes through all joins: one
    bit per required column that was delivered, and 128 bits of a digest of the row."""
    cells = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in raw.schema]
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*cells)), 256)), 1, 16)
    value = lambda c: null_tokens(c) if isinstance(raw.schema[c].dataType, T.StringType) else F.col(c)
    given = reduce(add, [F.when(value(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(required)])
    return raw.withColumns({_GIVEN: given, _ROW: digest})


def _null_cause(required: Sequence[str]) -> Column:
    """The first required column that is null, and whether anything was delivered in it."""
    was = lambda i: F.col(_GIVEN).bitwiseAND(1 << i) != 0
    kinds = [F.when(F.col(c).isNull(), F.concat(F.lit(c), F.when(was(i), ":unreadable").otherwise(":missing"))) for i, c in enumerate(required)]
    return F.coalesce(*kinds)


def _copies(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeated keys: whether all their rows were delivered alike."""
    rows = tagged.filter(F.col(RULE) == DUPLICATE_RECORD)
    per_file = rows.groupBy(*keys, "source_file").agg(F.count("*").alias("rows"), F.min(_ROW).alias("least"), F.max(_ROW).alias("most"))
    key = Window.partitionBy(*keys)
    alike = F.min("least").over(key) == F.max("most").over(key)
    return per_file.select("source_file", F.lit(DUPLICATE_RECORD).alias("rule"), F.when(alike, "copies").otherwise("conflict").alias("cause"), "rows")


def _orphans(labs: DataFrame, visits: DataFrame) -> DataFrame:
    """Lab rows without a kept visit: the check that their visit failed, if it was delivered."""
    order = F.create_map(*[F.lit(x) for i, (entity, rule, _) in enumerate(CHECKS) if entity == "visits" for x in (rule, i)])
    failed = visits.filter(~F.col("kept") & F.col("visit_id").isNotNull()).groupBy("visit_id").agg(F.max_by(RULE, order[F.col(RULE)]).alias("cause"))
    rows = labs.filter(F.col(RULE) == ORPHAN_VISIT_ID).groupBy("visit_id", "source_file").agg(F.count("*").alias("rows"))
    return rows.join(failed, "visit_id", "left").select(
        "source_file", F.lit(ORPHAN_VISIT_ID).alias("rule"), F.coalesce("cause", F.lit("undelivered")).alias("cause"), "rows"
    )


def root_causes(patients: DataFrame, visits: DataFrame, labs: DataFrame, icd: DataFrame, options: CurationOptions | None = None) -> DataFrame:
    """Rejected rows per source_file, entity, rule and cause.

    The cause of a null is its column and whether the value was missing or unreadable;
    of a repeated key, ``copies`` or ``conflict``; of a lab result without a visit,
    ``undelivered`` or the check that its visit failed; of a date out of order, ``date``.
    """
    required = {"patients": PATIENT_REQUIRED, "visits": VISIT_REQUIRED, "labs": LAB_REQUIRED}
    keys = {"patients": ["patient_id"], "visits": ["visit_id"], "labs": ["visit_id", "test_name"]}
    raw = {"patients": patients, "visits": visits, "labs": labs}
    run = Curation(*[_with_delivered(raw[e], required[e]) for e in raw], icd, options)
    tagged = {"patients": run.tagged_patients, "visits": run.tagged_visits.withColumn(RULE, F.when(~F.col("kept"), F.col(RULE))), "labs": run.tagged_labs}
    parts = []
    for entity, rows in tagged.items():
        cause = F.when(F.col(RULE) == NULL_VIOLATION, _null_cause(required[entity])).otherwise("date")
        single = rows.filter(F.col(RULE).isNotNull() & ~F.col(RULE).isin(DUPLICATE_RECORD, ORPHAN_VISIT_ID))
        counted = single.groupBy("source_file", F.col(RULE).alias("rule"), cause.alias("cause")).agg(F.count("*").alias("rows"))
        found = [counted, _copies(rows, keys[entity])] + ([_orphans(rows, tagged["visits"])] if entity == "labs" else [])
        parts.append(union_by_name(found).withColumn("entity", F.lit(entity)))
    return union_by_name(parts).groupBy(*_COUNTED).agg(F.sum("rows").alias("rows"))
