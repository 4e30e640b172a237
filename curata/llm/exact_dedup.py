"""Exact deduplication through an extendible-hash index.

Texts count as equal when they are identical after every run of ASCII white
space is replaced by one space.

1. Texts are grouped by hash *and* by their own bytes, so equality is decided
   by comparing bytes.  Copies collapse inside each map task, so a text that a
   third of all rows share costs one row per task in the shuffle.
2. The distinct texts become index entries (hash, digest, smallest id, number
   of copies).  Entries whose hashes collide are chained: they keep the same
   hash and are told apart by their digest.
3. A directory maps hash prefixes to buckets.  While a bucket holds more than
   ``bucket_entries`` entries, the directory doubles (one more prefix bit) and
   only overfull buckets split.  Chained entries share every bit, so a bucket
   of one hash is never split.
4. Owner tasks write the index to the session's shared folder, each bucket whole
   and in order of its hashes; the directory is stored beside it.
5. A document's hash leads through the directory to its bucket, and there along
   the chain to the entry of its text.

Defined cases: a null text counts as empty.  A null id never becomes the
keeper while the group has another id, and a group of null ids only has a null
``keep_id``.  Rows that repeat the keeper's id are kept with it, since only the
id tells rows apart.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.session import new_run_dir, staging_dir

#: Runs of ASCII white space other than a single space.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def _addressed(docs: DataFrame, hash_bits: int) -> DataFrame:
    rows = docs.select(F.col("doc_id"), normalised(F.col("text")).alias("body"))
    return rows.withColumn("hash", F.shiftright(F.xxhash64("body"), 64 - hash_bits))


def _prefix(depth: int, hash_bits: int) -> Column:
    """The ``depth`` leading bits of the hash as a signed number, so that
    buckets are ranges of the hash."""
    return F.shiftright("hash", hash_bits - depth) if depth else F.lit(0).cast("bigint")


def _split_buckets(entries: DataFrame, bucket_entries: int, hash_bits: int) -> DataFrame:
    """Adds ``depth`` and ``bucket`` (the leading ``depth`` bits) to entries."""
    total = entries.count()
    depth = min(hash_bits, max(0, total // bucket_entries).bit_length())
    placed = entries.withColumn("depth", F.lit(depth)).withColumn("bucket", _prefix(depth, hash_bits))
    while depth < hash_bits:
        full = placed.filter(F.col("depth") == depth).groupBy("bucket").agg(F.count("*").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        full = full.filter((F.col("n") > bucket_entries) & (F.col("low") < F.col("high"))).select("bucket", F.lit(depth).alias("depth"))
        if full.isEmpty():
            break
        depth += 1
        splits = full.withColumn("split", F.lit(True))
        placed = placed.join(splits, ["bucket", "depth"], "left").select(
            *entries.columns,
            F.when(F.col("split"), depth).otherwise(F.col("depth")).alias("depth"),
            F.when(F.col("split"), _prefix(depth, hash_bits)).otherwise(F.col("bucket")).alias("bucket"),
        )
    return placed


def build_index(docs: DataFrame, bucket_entries: int = 1 << 12, hash_bits: int = 64) -> DataFrame:
    """One entry per distinct text, stored by bucket in the shared folder:
    hash, digest (SHA-256), keep_id, group_size, depth, bucket."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "exact-index")
    texts = _addressed(docs, hash_bits).groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    with staging_dir(spark, "exact-entries") as staging:
        texts.select("hash", F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "group_size").write.parquet(staging)
        placed = _split_buckets(spark.read.parquet(staging), bucket_entries, hash_bits)
        # Its bits moved back to the front give a bucket's first hash: a range of those holds whole buckets.
        owner = F.expr(f"shiftleft(bucket, {hash_bits} - depth)")
        placed.repartitionByRange(owner).sortWithinPartitions("hash", "digest").write.parquet(folder)
    return spark.read.parquet(folder)


def build_directory(index: DataFrame) -> tuple[DataFrame, int]:
    """The stored directory of an index (slot, depth, bucket) and its own depth.

    Slots are all prefixes of as many bits as the deepest bucket has; a bucket of
    fewer bits fills several slots in a row."""
    buckets = index.select("depth", "bucket").distinct()
    depth = buckets.agg(F.max("depth")).first()[0] or 0
    slots = F.expr(f"sequence(shiftleft(bucket, {depth} - depth), shiftleft(bucket + 1, {depth} - depth) - 1)")
    folder = new_run_dir(index.sparkSession, "exact-directory")
    buckets.select(F.explode(slots).alias("slot"), "depth", "bucket").write.parquet(folder)
    return index.sparkSession.read.parquet(folder), depth


def look_up(docs: DataFrame, index: DataFrame, directory: DataFrame, depth: int, hash_bits: int = 64) -> DataFrame:
    """Each document's id with the index entry of its text."""
    rows = _addressed(docs, hash_bits).select("doc_id", "hash", F.unhex(F.sha2("body", 256)).alias("digest"))
    addressed = rows.withColumn("slot", _prefix(depth, hash_bits)).join(directory, "slot").drop("slot")
    return addressed.join(index, ["depth", "bucket", "hash", "digest"])


def exact_duplicates(docs: DataFrame, bucket_entries: int = 1 << 12, hash_bits: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``bucket_entries`` is the number of entries at which a bucket splits;
    ``hash_bits`` shortens the hash, which only tests of chaining need.
    """
    index = build_index(docs, bucket_entries, hash_bits)
    directory, depth = build_directory(index)
    return look_up(docs, index, directory, depth, hash_bits).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
