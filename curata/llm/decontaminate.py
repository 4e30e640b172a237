"""Benchmark decontamination by winnowing.

Words are runs of ASCII letters and digits and of non-ASCII characters, after
A-Z are lower-cased.  A benchmark item is contaminating wherever ``WINDOW``
consecutive words of it occur in a document; an item with fewer words (but not
none) counts as one window.

1. Every window of a document keeps the smallest of its k-gram hashes.  Equal
   windows keep equal hashes, so every shared span of at least ``WINDOW`` words
   shares a fingerprint.  The distinct fingerprints are joined to those of the
   benchmark.
2. In documents with a common fingerprint, each window that kept one is
   extended to its full length and compared word by word with the benchmark's
   distinct windows.

Items shorter than a window are anchored on their word of smallest hash.
Benchmark windows are made distinct before any join, so a passage that many
documents and many items share is matched once per document.

Defined cases: a null or empty text has no words and is not contaminated.
Repeated rows are judged each for itself, also when they share an id.  An item
whose id is null can contaminate words but isn't counted.  Empty tables give
no hits or no rows.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.rows import keyed, without
from curata.session import new_run_dir

WINDOW = 13
GRAM = 5

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _NOT_WORD), "")


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _smaller(values: Column, step: int) -> Column:
    """Each value, or the one ``step`` places later if that is smaller."""
    return _bind(values, lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + step))))


def window_fingerprints(tokens: Column) -> Column:
    """For each full window of words, in order, its smallest k-gram hash."""
    grams = _bind(
        F.transform(tokens, lambda w: F.xxhash64(w)),
        lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, GRAM)])),
    )
    # WINDOW - GRAM + 1 = 9 grams start in a window: minima of 2, 4, 8 and then 9.
    minima = _smaller(_smaller(_smaller(_smaller(grams, 1), 2), 4), 1)
    return _bind(minima, lambda m: F.slice(m, 1, F.greatest(F.size(m) - (WINDOW - 1), F.lit(0))))


def _windows(items: DataFrame) -> DataFrame:
    """The distinct windows of each item: item_id, span (words), length."""
    full = items.filter(F.size("tokens") >= WINDOW).select(
        "item_id", "tokens", F.explode(F.sequence(F.lit(1), F.size("tokens") - (WINDOW - 1))).alias("at")
    )
    full = full.select("item_id", F.slice("tokens", F.col("at"), F.lit(WINDOW)).alias("span"))
    short = items.filter(F.size("tokens").between(1, WINDOW - 1)).select("item_id", F.col("tokens").alias("span"))
    return full.union(short).distinct().withColumn("length", F.size("span"))


def _covered(spans: Column) -> Column:
    """Number of words inside the union of (start, length) spans."""
    zero = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n"))

    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct(
            F.greatest(state["reach"], end).alias("reach"),
            (state["n"] + F.greatest(end - F.greatest(span["start"], state["reach"]), F.lit(0))).alias("n"),
        )

    return F.aggregate(F.array_sort(spans), zero, add, lambda state: state["n"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside an occurring
    window), n_items, items_sha256 (of the sorted, comma-joined item ids) and
    contaminated (at least one word in twenty is hit)."""
    return _verdicts(docs, benchmark).drop("text_key")


def _verdicts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of :func:`contamination` with the text_key of each."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "winnow")
    benchmark.select("item_id", words(F.col("text")).alias("tokens")).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    _windows(items).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most WINDOW values
    short = [n for n in lengths if n < WINDOW]

    # The key tells rows with the same id but other texts apart.
    texts = keyed(docs)
    tokens = texts.select("doc_id", "text_key", words(F.col("text")).alias("tokens"))
    marks = _bind(F.col("tokens"), lambda t: F.array_distinct(window_fingerprints(t)))
    if short:
        marks = F.concat(marks, F.transform(F.array_distinct("tokens"), lambda w: F.xxhash64(w)))
    tokens.select("doc_id", "text_key", F.size("tokens").cast("bigint").alias("n_words"), marks.alias("marks")).write.parquet(f"{folder}/marks")
    marked = spark.read.parquet(f"{folder}/marks")

    wanted = items.select(F.explode(window_fingerprints(F.col("tokens"))).alias("mark"))
    if short:
        anchor = F.array_min(F.transform("span", lambda w: F.xxhash64(w)))
        wanted = wanted.union(windows.filter(F.col("length") < WINDOW).select(anchor))
    shared = marked.select("doc_id", "text_key", F.explode("marks").alias("mark")).join(wanted.distinct(), "mark")
    shared = shared.groupBy("doc_id", "text_key").agg(F.collect_set("mark").alias("hits"))

    suspects = texts.distinct().join(shared.withColumnRenamed("doc_id", "of"), (F.col("of").eqNullSafe(F.col("doc_id"))) & (texts["text_key"] == shared["text_key"]))
    suspects = suspects.select("doc_id", texts["text_key"], words(F.col("text")).alias("tokens"), "hits")
    extended = [_extend(suspects, n) for n in lengths]
    if not extended:
        return _report(marked, None)
    spans = extended[0]
    for more in extended[1:]:
        spans = spans.union(more)
    by_span = windows.groupBy("span").agg(F.collect_set("item_id").alias("items"))
    found = spans.join(by_span, "span").select("doc_id", "text_key", F.struct("start", F.size("span").alias("length")).alias("at"), "items")
    stats = found.groupBy("doc_id", "text_key").agg(
        _covered(F.collect_set("at")).cast("bigint").alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    return _report(marked, stats)


def _extend(suspects: DataFrame, length: int) -> DataFrame:
    """Windows of ``length`` words that kept a common fingerprint: doc_id,
    text_key, start, span."""
    if length == WINDOW:
        marks = window_fingerprints
        starts = lambda t, hits: F.filter(F.transform(marks(t), lambda m, i: F.when(F.array_contains(hits, m), i)), lambda i: i.isNotNull())
    else:
        starts = lambda t, hits: F.when(F.size(t) >= length, F.sequence(F.lit(0), F.size(t) - length)).otherwise(F.array().cast("array<int>"))
    at = suspects.select("doc_id", "text_key", "tokens", F.explode(_bind(F.col("tokens"), lambda t: starts(t, F.col("hits")))).alias("start"))
    return at.select("doc_id", "text_key", "start", F.slice("tokens", F.col("start") + 1, F.lit(length)).alias("span"))


def _report(marked: DataFrame, stats: DataFrame | None) -> DataFrame:
    rows = marked.select("doc_id", "text_key", "n_words")
    if stats is None:
        rows = rows.withColumn("n_hit", F.lit(0).cast("bigint")).withColumn("items", F.array().cast("array<string>"))
    else:
        stats = stats.withColumnsRenamed({"doc_id": "of", "text_key": "of_key"})
        rows = rows.join(stats, F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("of_key") == F.col("text_key")), "left")
    hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    ids = F.array_sort(F.transform(F.coalesce("items", F.array()), lambda i: i.cast("string")))
    return rows.select(
        "doc_id",
        "text_key",
        "n_words",
        hit.alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that are not contaminated."""
    return without(docs, _verdicts(docs, benchmark).filter("contaminated"))
