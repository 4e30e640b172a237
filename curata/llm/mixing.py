"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is as large as the corpus and made of blocks of equally many words.
Each source's target is its share by weight, but at most ``MOST_REPEATS`` times
its own size; what is cut off is shared among the other sources.

1. Blocks go to sources one by one, each to the highest quotient target / (2n+1)
   of a source that has n blocks so far.  The blocks are dealt to shards in that
   order, which gives every source a whole number of blocks in every shard.
2. A source's documents form one long stream in seeded order, repeated as often
   as needed, and its blocks are taken from the start of that stream.  So a
   document is used up to ``MOST_REPEATS`` times, and at most one document per
   source in part only.

Positions in a stream come from sums within ranges of the seeded order plus
sums over whole ranges, so a source with most documents is spread over tasks.
Only one row per source reaches the driver.

Defined cases: a null text has no words; documents without words are never
taken.  Null is a source of its own and comes last.  Rows that share an id are
placed one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.rows import keyed, same_row
from curata.session import new_run_dir

MOST_REPEATS = 3
#: Documents in a range of the seeded order.
RANGE_ROWS = 4_000

_WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: Sequence[int], weights: Sequence[float]) -> list[float]:
    """Words per source: shares of the total by weight, none above its limit."""
    limits = [MOST_REPEATS * s for s in sizes]
    out, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        rate = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * rate > limits[i]}
        for i in full or open_:
            out[i] = float(limits[i]) if full else weights[i] * rate
            left -= out[i]
        open_ -= full or open_
    return out


def apportion(shares: Sequence[float], seats: int) -> list[int]:
    """``seats`` by highest quotients share / (2n+1); ties go to the first."""
    if not sum(shares):
        return [0] * len(shares)
    # A threshold that no more than ``seats`` quotients exceed gives all but a few.
    low, high = 0.0, 2.0 * max(shares)
    given = lambda t: [int((s / t + 1) // 2) for s in shares]
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if sum(given(middle)) > seats else (low, middle)
    out = given(high)
    queue = [(-s / (2 * n + 1), i) for i, (s, n) in enumerate(zip(shares, out, strict=True)) if s]
    heapq.heapify(queue)
    for _ in range(seats - sum(out)):
        _, i = queue[0]
        out[i] += 1
        heapq.heapreplace(queue, (-shares[i] / (2 * out[i] + 1), i))
    return out


def mix(
    docs: DataFrame,
    weight: Callable[[int], float] = lambda place: place % 3 + 1,
    block_words: int = 128,
    shards: int = 16,
    seed: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """One row per document: doc_id, size (words), source_size, target, taken
    (words the mix takes, repeats counted) and pieces (shard and words of each
    part taken).  ``weight`` gives the weight of a source by its place in
    alphabetical order.  ``keys`` are further columns that tell rows apart; they
    follow the others and spread rows without an id over the seeded order."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")
    docs.select("doc_id", *keys, "source", size.alias("size")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")

    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    wanted = targets(sizes, [weight(i) for i in range(len(sizes))])
    blocks = round(sum(sizes) / block_words)
    dealt = [apportion(wanted, blocks * (j + 1) // shards) for j in range(shards)]
    plan = [
        (i, r["source"], r["size"], wanted[i], [min(d[i] * block_words, MOST_REPEATS * r["size"]) for d in dealt])
        for i, r in enumerate(totals)
    ]
    sources = spark.createDataFrame(plan, "place int, name string, source_size bigint, target double, ends array<bigint>")

    bits = (sum(r["rows"] for r in totals) // RANGE_ROWS).bit_length()
    # Nulls don't change a hash, so keys only count where the id is null.
    key = F.xxhash64(F.lit(seed), "doc_id", *[F.when(F.col("doc_id").isNull(), F.col(k)) for k in keys])
    placed = sized.join(sources.select("place", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "place", "doc_id", *keys, "size", key.alias("key"), (F.shiftright(key, 64 - bits) if bits else F.lit(0)).alias("range")
    )
    ranges = placed.groupBy("place", "range").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("place").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("place", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("place", "range").orderBy("key", "doc_id", "size", *keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("begin", F.sum("size").over(within) - F.col("size"))
    rows = placed.join(ranges, ["place", "range"]).join(sources.drop("name"), "place").withColumn("begin", F.col("begin") + F.col("before"))

    def of_turn(turn: int) -> Column:
        """What each shard takes of the documents' ``turn``-th repetition."""
        begin = F.col("begin") + turn * F.col("source_size")

        def piece(end: Column, shard: Column) -> Column:
            opened = F.when(shard > 0, F.get("ends", shard - 1)).otherwise(0)
            words = F.least(begin + F.col("size"), end) - F.greatest(begin, opened)
            return F.struct(shard.alias("shard"), words.alias("words"))

        return F.transform("ends", piece)

    pieces = F.filter(F.concat(*map(of_turn, range(MOST_REPEATS))), lambda p: p["words"] > 0)
    rows = rows.withColumn("pieces", pieces)
    taken = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, p: n + p["words"])
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "pieces", *keys)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, all columns, each as often as it is taken (the
    one document per source that is taken in part counts as whole from half)."""
    plan = mix(keyed(docs, "source"), keys=["text_key"], **options).filter("taken > 0")
    times = F.max(F.round(F.col("taken") / F.col("size")).cast("int"))
    plan = plan.groupBy(F.col("doc_id").alias("taken_id"), F.col("text_key").alias("taken_text")).agg(F.array_repeat(F.lit(0), times).alias("taken_times"))
    # Columns of documents keep their names and values, whatever they are called.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text").join(plan, same_row("taken_id", "taken_text"))
    return rows.select("row", F.explode("taken_times")).select("row.*")
