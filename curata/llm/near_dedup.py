"""Near-duplicate groups from bottom-k sketches.

A document's set is its distinct five-word shingles, hashed by one function to
63 bits.  Documents are linked when intersection / union of their sets is at
least ``threshold``; groups are the connected components.

1. Identical sets collapse to one node, so thousands of copies cost one.
2. Every node keeps the ``RETAINED`` smallest hashes of its set.  Inverted
   lists are keyed by runs of ``RUN`` neighbouring retained values: nodes whose
   sketches overlap enough share such a run, while nodes that merely share a
   passage rarely do.  Sets of 0.85 similarity that fit a sketch always share a
   run (by the pigeonhole principle); larger ones miss each other with a
   probability of about 1 in 100,000 at the threshold itself and less above.
3. Candidate pairs pass an estimate of their similarity from the smallest
   values of both sketches together, then an exact comparison of full sets.
4. Pairs are taken in three steps, so that a large group costs few of them:
   each node with the first node of its lists, then the first node of each list
   with members outside its group, then the pairs of a list that are still in
   different groups.
5. In a family of texts that resemble each other too little for links, the last
   step would compare all of them.  So the shingles of such texts are counted.
   Two texts that share a rare one are compared.  Others have only common
   shingles together, so texts with too few of those for any link leave the
   lists, and the rest of each list is compared in pairs.  No link is lost.

Defined cases: a text without words has an empty set and no links.  Fewer than
five words are one shingle.  Texts that share an id, or have none, are compared like
any other; a group without any id is null.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.shingles import shingle_set, word_hashes
from curata.operators.components import component_roots
from curata.session import new_run_dir

RETAINED = 96
RUN = 5
#: Sets below this size have too few values for long runs and use short ones.
#: Both kinds are posted up to the largest set that can be similar to those.
SHORT_RUN, SMALL, SMALL_PARTNER = 3, 15, 18
#: Five standard errors of an estimate from RETAINED values.
MARGIN = 0.18
#: A shingle is rare if at most so many texts of unsettled lists have it.  This
#: decides how a pair is found, not whether.
RARE = 16


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, retained = [], [], []
        for words in word_hashes(batch.column("text")):
            values = np.unique(shingle_set(words) >> np.uint64(1))
            sizes.append(len(values))
            digests.append(hashlib.blake2b(values, digest_size=16).digest())
            retained.append(values[:RETAINED].astype(np.int64))
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(retained, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "retained"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(shingle_set(words) >> np.uint64(1)).astype(np.int64) for words in word_hashes(batch.column("text"))]
        yield pa.record_batch([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _runs(length: int) -> Column:
    """Hashes of all runs of retained values; a shorter sketch is one run."""
    values = F.col("retained")
    run = lambda v, i: F.xxhash64(v, *[F.get(values, i + j) for j in range(1, length)])
    return F.slice(F.transform(values, run), 1, F.greatest(F.size(values) - (length - 1), F.lit(1)))


def _lists(nodes: DataFrame) -> DataFrame:
    """Members of the inverted lists that have several: run, id, first (the
    smallest id of the list)."""
    n = F.col("n_shingles")
    runs = F.concat(
        F.when(n >= SMALL, _runs(RUN)).otherwise(F.array().cast("array<bigint>")),
        F.when(n < SMALL_PARTNER, _runs(SHORT_RUN)).otherwise(F.array().cast("array<bigint>")),
    )
    posted = nodes.select("id", F.explode(F.array_distinct(runs)).alias("run"))
    shared = posted.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return posted.join(shared.select("run", "first"), "run")


def _unsettled(members: DataFrame) -> DataFrame:
    """The members of lists whose members are in several groups."""
    split = members.groupBy("run").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    return members.join(split.select("run"), "run")


def _across_groups(members: DataFrame, key: str, percent: int) -> DataFrame:
    """Pairs of ids that share a key but no group and may be linked.

    ``common`` is the most shingles that a text can share with another of the key.
    A link needs common * (100 + percent) >= percent * (sum of both sizes).  That is
    settled for whole groups by size before their members meet.
    """
    side = lambda df, name: df.select(key, *[F.col(c).alias(f"{c}_{name}") for c in df.columns if c != key])
    enough = F.least("common_a", "common_b") * (100 + percent) >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    cells = members.groupBy(key, "group", "n_shingles").agg(F.max("common").alias("common"))
    facing = side(cells, "a").join(side(cells, "b"), key).filter((F.col("group_a") < F.col("group_b")) & enough).drop("common_a", "common_b")
    for name in "ab":
        facing = facing.join(side(members, name), [key, f"group_{name}", f"n_shingles_{name}"])
    return facing.filter(enough).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def _resembling(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sketches together suggest the threshold may be met."""
    side = lambda name: nodes.select(F.col("id").alias(name), F.col("retained").alias(f"of_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    joined = joined.filter(F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b"))
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, RETAINED)
    common = F.size(F.array_intersect(F.array_intersect("of_a", "of_b"), union))
    return joined.filter(common >= (threshold - MARGIN) * F.size(union)).select("a", "b")


def _confirmer(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(word_hashes(batch.column("text_a")), word_hashes(batch.column("text_b")), strict=True):
                a, b = shingle_set(a) >> np.uint64(1), shingle_set(b) >> np.uint64(1)
                both = len(np.intersect1d(a, b))
                keep.append(100 * both >= percent * (len(np.union1d(a, b))))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _groups(docs: DataFrame, percent: int) -> DataFrame:
    """As :func:`near_duplicates`, for rows in which an id stands for one text."""
    if percent < 85:
        raise ValueError("inverted lists of runs find similarities from 85 percent on")
    spark, threshold = docs.sparkSession, percent / 100
    folder = new_run_dir(spark, "near-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(_sketches, "doc_id bigint, n_shingles bigint, digest binary, retained array<bigint>"), "sketches")
    filled = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    first = filled.groupBy("digest").agg(F.min("doc_id").alias("id"))
    nodes = filled.join(first, "digest").filter(F.col("doc_id") == F.col("id")).select("id", "n_shingles", "retained")
    lists = stored(_lists(nodes), "lists")
    listed = lists.select("id").distinct()
    nodes = stored(nodes.join(listed, "id", "left_semi").dropDuplicates(["id"]), "nodes")
    bodies = stored(texts.join(nodes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")

    links = None

    def link(pairs: DataFrame, step: str) -> DataFrame:
        """Confirms pairs, adds them to the links found so far and returns
        each listed id's group."""
        nonlocal links
        likely = stored(_resembling(pairs.distinct(), nodes, threshold), f"likely-{step}")
        body = lambda side: bodies.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
        found = stored(likely.join(body("a"), "a").join(body("b"), "b").mapInArrow(_confirmer(percent), "a bigint, b bigint"), f"links-{step}")
        links = found if links is None else links.union(found)
        return component_roots(links)

    def grouped(roots: DataFrame) -> DataFrame:
        return lists.join(roots, "id", "left").select("run", "id", "first", F.coalesce("component", "id").alias("group"))

    nearest = lists.groupBy("id").agg(F.min("first").alias("b")).filter("id > b")
    roots = link(nearest.select(F.col("id").alias("a"), "b"), "first")

    members = grouped(roots)
    leaders = members.filter(F.col("id") == F.col("first")).select("run", F.col("group").alias("led"))
    roots = link(members.join(leaders, "run").filter("group != led").select(F.col("id").alias("a"), F.col("first").alias("b")), "leaders")

    members = stored(_unsettled(grouped(roots).select("run", "id", "group")), "members")
    unsettled = members.select("id", "group").distinct()
    sets = bodies.withColumnRenamed("doc_id", "id").join(unsettled.select("id"), "id", "left_semi").mapInArrow(_shingle_sets, "id bigint, shingles array<bigint>")
    shingles = stored(sets.select("id", F.explode("shingles").alias("shingle")), "shingles")
    rare = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).filter(F.col("texts") <= RARE)
    rare = stored(shingles.join(rare, "shingle"), "rare")
    sizes = nodes.join(unsettled, "id").select("id", "group", "n_shingles")
    shared = rare.filter("texts > 1").join(sizes, "id").select("shingle", "id", "group", "n_shingles", F.col("n_shingles").alias("common"))

    # Texts without a rare shingle in common share at most their common ones.
    counts = sizes.join(rare.groupBy("id").agg(F.count("*").alias("rare")), "id", "left")
    counts = counts.select("id", "n_shingles", (F.col("n_shingles") - F.coalesce("rare", F.lit(0))).alias("common"))
    sized = members.join(counts, "id")
    least = sized.groupBy("run").agg(F.min("n_shingles").alias("least"))
    able = sized.join(least, "run").filter(F.col("common") * (100 + percent) >= percent * (F.col("n_shingles") + F.col("least"))).drop("least")
    able = stored(_unsettled(able), "able")
    roots = link(_across_groups(shared, "shingle", percent).union(_across_groups(able, "run", percent)), "rest")

    groups = first.join(roots, "id", "left").select("digest", F.coalesce("component", "id").alias("group"))
    rows = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(groups, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


#: From here on, ids are made for rows that have none of their own.
MADE = 1 << 62


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """own_id and row (all columns) of every document.  Only rows with the same id
    and text share an own_id.  It is the id; without one, or if another text has the
    id already, it is a number from 2**62 on, made of id and text."""
    path = f"{new_run_dir(docs.sparkSession, 'near-dedup')}/shared-ids"
    rows = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("text_key"), F.struct(*docs.columns).alias("row"))
    texts = rows.filter("id is not null").groupBy("id").agg(F.min("text_key").alias("owner"), F.max("text_key").alias("last"))
    texts.filter("owner < last").select("id", "owner").write.parquet(path)
    rows = rows.join(docs.sparkSession.read.parquet(path), "id", "left")
    made = F.shiftrightunsigned(F.xxhash64("id", "text_key"), 2).bitwiseOR(F.lit(MADE))
    owns = F.col("id").isNotNull() & F.coalesce(F.col("owner") == F.col("text_key"), F.lit(True))
    return rows.select(F.when(owns, F.col("id")).otherwise(made).alias("own_id"), "row")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id of the
    group) and kept (whether that is this document).

    ``percent`` is the least similarity of a link; below 85 the inverted lists
    would need shorter runs to find every pair.
    """
    rows = _with_own_ids(docs.select("doc_id", "text"))
    path = f"{new_run_dir(docs.sparkSession, 'near-dedup')}/made-ids"
    made = rows.filter(F.col("own_id") >= MADE).select("own_id", F.col("row.doc_id").cast("bigint").alias("real_id")).distinct()
    made.write.parquet(path)
    made = docs.sparkSession.read.parquet(path)
    found = _groups(rows.select(F.col("own_id").alias("doc_id"), "row.text"), percent)
    # A made id names a group only if all its ids are made.
    unnamed = found.filter(F.col("component_id") >= MADE).join(made, F.col("doc_id") == F.col("own_id"))
    unnamed = unnamed.groupBy(F.col("component_id").alias("unnamed")).agg(F.min("real_id").alias("least_id"))
    found = found.join(made, F.col("doc_id") == F.col("own_id"), "left").join(unnamed, F.col("component_id") == F.col("unnamed"), "left")
    real = lambda known, real_id, own: F.when(F.col(known).isNull(), F.col(own)).otherwise(F.col(real_id))
    found = found.select(real("own_id", "real_id", "doc_id").alias("doc_id"), "n_shingles", real("unnamed", "least_id", "component_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The documents, all columns, that represent their group.  Here those without
    an id are compared like any other, and of rows with the same id and text one stays."""
    rows = _with_own_ids(docs)
    path = f"{new_run_dir(docs.sparkSession, 'near-dedup')}/exceptions"
    found = _groups(rows.select(F.col("own_id").alias("doc_id"), "row.text"), percent)
    found = found.groupBy(F.col("doc_id").alias("own_id")).agg(F.every("kept").alias("kept"), F.count("*").alias("n"))
    found.filter("not kept or n > 1").select("own_id", "kept").write.parquet(path)
    exceptions = docs.sparkSession.read.parquet(path)
    # Only repeated rows are shuffled whole.
    repeated = rows.join(exceptions.filter("kept"), "own_id", "left_semi").dropDuplicates(["own_id"])
    return rows.join(exceptions, "own_id", "left_anti").union(repeated).select("row.*")
