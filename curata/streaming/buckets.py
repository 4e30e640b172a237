"""Landing and recomputing keyed stream output by hash bucket.

A stream whose later rows can change earlier answers (a visit id that turns
out to repeat, a lab whose visit arrives later, an amendment arriving out of
order) is handled in two steps per micro-batch:

1. *land* the batch's rows under ``landed/<name>/batch=<id>/bucket=<b>``,
   where ``b`` hashes the entity key; the write overwrites its own batch
   folder, so a replayed batch lands exactly once;
2. *recompute* the output for the buckets the batch touched, from every
   landed row of those buckets, and overwrite just those output partitions
   (dynamic partition overwrite).

All rows of a key share a bucket, so each recomputation sees every row that
can affect its keys, and the output after the last batch equals the batch
job over all rows, whatever the batch boundaries.  Work per batch grows with
the touched buckets, not with the whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.session import path_exists, staging_dir

BUCKET = "bucket"
BATCH = "batch"
MARKER = "_marker"


def bucket_of(*keys: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class BucketStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def land(self, name: str, rows: DataFrame, key: Sequence[Column | str], batch_id: int) -> list[int]:
        """Land ``rows`` for ``batch_id``; returns the buckets it touched."""
        tagged = rows.withColumn(BUCKET, bucket_of(*key, buckets=self.buckets))
        path = f"{self.root}/landed/{name}/{BATCH}={batch_id}"
        tagged.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        # A batch without rows leaves no files to infer a schema from.
        landed = self.spark.read.schema(tagged.schema).parquet(path)
        return [r[BUCKET] for r in landed.select(BUCKET).distinct().collect()]

    def rows(self, name: str, schema_of: DataFrame, buckets: Sequence[int]) -> DataFrame:
        """Every landed row of ``name`` in ``buckets`` (with its bucket)."""
        path = f"{self.root}/landed/{name}"
        schema = T.StructType([*schema_of.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(path)
        return df.filter(F.col(BUCKET).isin(list(buckets))).select(*schema_of.columns, BUCKET)

    def write_output(self, name: str, df: DataFrame, touched: Sequence[int]) -> None:
        """Replace the output partitions of the ``touched`` buckets with ``df``
        (which holds a ``bucket`` column).

        One marker row per touched bucket makes every touched partition part
        of the write, so a bucket whose recomputed output is empty is emptied
        rather than left stale.
        """
        if not touched:
            return
        marks = self.spark.createDataFrame([(b,) for b in touched], f"{BUCKET} INT")
        marks = marks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema if f.name != BUCKET], BUCKET)
        out = df.withColumn(MARKER, F.lit(False)).unionByName(marks.withColumn(MARKER, F.lit(True)))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(f"{self.root}/output/{name}")
        )

    def merge(self, name: str, rows: DataFrame, key: Sequence[Column | str], merged: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Merge ``rows`` into the output table ``name``, reading and rewriting only the
        buckets of their keys; returns those.

        ``merged`` reduces stored and new rows of some buckets to the rows to store.
        It must depend on the rows alone, so that loading rows again changes nothing."""
        with staging_dir(self.spark, f"merge-{name}", keep_on_error=True) as staging:
            new = rows.withColumn(BUCKET, bucket_of(*key, buckets=self.buckets))
            new.write.partitionBy(BUCKET).parquet(f"{staging}/new")
            new = self.spark.read.schema(new.schema).parquet(f"{staging}/new")
            touched = [r[BUCKET] for r in new.select(BUCKET).distinct().collect()]
            if touched:
                if self.has_output(name):
                    new = self.stored(name, touched).unionByName(new)
                result = merged(new)
                result.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{staging}/merged")
                self.write_output(name, self.spark.read.schema(result.schema).parquet(f"{staging}/merged"), touched)
        return touched

    def stored(self, name: str, buckets: Sequence[int]) -> DataFrame:
        """The output rows of some buckets, with their bucket."""
        df = self.spark.read.parquet(f"{self.root}/output/{name}")
        return df.filter(F.col(BUCKET).isin(list(buckets)) & ~F.col(MARKER)).drop(MARKER)

    def has_output(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.root}/output/{name}")

    def output(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.root}/output/{name}")
        return df.filter(~F.col(MARKER)).drop(BUCKET, MARKER)
