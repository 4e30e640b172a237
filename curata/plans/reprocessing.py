"""Releasing quarantined rows once their feeds can be repaired.

Two repairs are known to be safe: rows delivered more than once, equal in every column,
count once, and dates may also be written in further formats.  All checks run again over
the repaired feeds, since a released patient or visit changes the verdict on whatever
refers to it, and the published tables and quarantines are replaced.

So the distinct rows of every feed are stored first, each with a number and how often it was
sent.  The number passes through the checks beside its row, and both verdicts on a row are
compared by it.  Copies share their number and so their verdict, which is why a row sent
once more changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.dates import FEED_DATE_FORMATS, US_DATE
from curata.operators.rules import RULE
from curata.plans.curation import Curation, CurationOptions
from curata.plans.runner import curate
from curata.session import new_run_dir, staging_dir
from curata.sinks.tables import COMPRESSION

NUMBER, SENT = "_number", "_sent"
ENTITIES = ("patients", "visits", "labs")
REPAIRED_FORMATS = (*FEED_DATE_FORMATS, US_DATE)


def store_distinct(df: DataFrame, folder: str) -> DataFrame:
    """The distinct rows of ``df`` (null equals null), stored with a number each and how
    often they occur.

    Few rows are copies, so only rows whose hash occurs again are grouped by all columns;
    two different rows with one hash are told apart there.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("n")).filter("n > 1").select("_hash")
    repeated.write.parquet(f"{folder}/repeated", compression=COMPRESSION)
    repeated = df.sparkSession.read.parquet(f"{folder}/repeated")
    single = hashed.join(repeated, "_hash", "left_anti").select(*df.columns, F.lit(1).cast("bigint").alias(SENT))
    copied = hashed.join(repeated, "_hash", "left_semi").groupBy(*df.columns).agg(F.count("*").alias(SENT))
    numbered = single.unionByName(copied).withColumn(NUMBER, F.monotonically_increasing_id())
    numbered.write.parquet(f"{folder}/rows", compression=COMPRESSION)
    return df.sparkSession.read.parquet(f"{folder}/rows")


def as_sent(distinct: DataFrame) -> DataFrame:
    """Every row as often as it was sent."""
    return distinct.withColumn(SENT, F.explode(F.sequence(F.lit(1).cast("bigint"), SENT))).drop(SENT)


def reprocess(
    spark: SparkSession,
    raw: Sequence[DataFrame],
    output_dir: str,
    key: bytes,
    options: CurationOptions | None = None,
    date_formats: Sequence[str] = REPAIRED_FORMATS,
) -> DataFrame:
    """Curates the raw feeds (patients, visits, labs, codes) into ``output_dir``, then
    once more after the repairs.  Returns the distinct source rows per entity, rule
    before and rule after; a null rule means kept without a warning."""
    options = options or CurationOptions()
    folder = new_run_dir(spark, "reprocessing")

    def judged(when: str):
        def store(run: Curation) -> None:
            for entity in ENTITIES:
                failed = getattr(run, f"tagged_{entity}").filter(F.col(RULE).isNotNull())
                failed = failed.select(F.lit(entity).alias("entity"), NUMBER, F.col(RULE).alias(when))
                failed.write.mode("append").parquet(f"{folder}/{when}", compression=COMPRESSION)

        return store

    *feeds, codes = raw
    with staging_dir(spark, "distinct") as distinct:
        repaired = [store_distinct(df, f"{distinct}/{entity}") for entity, df in zip(ENTITIES, feeds, strict=True)]
        totals = [(entity, None, None, df.count()) for entity, df in zip(ENTITIES, repaired, strict=True)]
        curate(spark, Curation(*map(as_sent, repaired), codes, options, aside=[NUMBER]), output_dir, key, staged=judged("rule_before"))
        options = replace(options, date_formats=tuple(date_formats))
        repaired = [df.drop(SENT) for df in repaired]
        curate(spark, Curation(*repaired, codes, options, aside=[NUMBER]), output_dir, key, staged=judged("rule_after"))

    # Only failed rows were noted; all others were kept both times.
    verdicts = "entity STRING, rule_before STRING, rule_after STRING, rows BIGINT"
    before, after = (spark.read.schema(f"entity STRING, {NUMBER} BIGINT, {w} STRING").parquet(f"{folder}/{w}") for w in ("rule_before", "rule_after"))
    failed = before.distinct().join(after, ["entity", NUMBER], "full").groupBy("entity", "rule_before", "rule_after").agg(F.count("*").alias("rows"))
    kept = failed.groupBy("entity").agg((-F.sum("rows")).alias("rows")).withColumns({w: F.lit(None).cast("string") for w in ("rule_before", "rule_after")})
    counted = failed.unionByName(kept).unionByName(spark.createDataFrame(totals, verdicts))
    return counted.groupBy("entity", "rule_before", "rule_after").agg(F.sum("rows").alias("rows")).filter("rows > 0")
