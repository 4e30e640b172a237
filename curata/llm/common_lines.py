"""Quality rules, with lines that repeat across the documents of a host.

Menus, licences and notices fill pages of a host with the same lines.  Lines are
compared by a hash after lower-casing, writing every digit as 0 and evening out
white space.  A line found in more than ``most_documents`` documents of a host is
common there and is removed; a document left with less than ``least_left`` of its
words is rejected.  Before that, documents must pass rules on their own text: enough
words, and not too many of them in phrases of three words that repeat.

1. One pass over the texts stores each document's figures and the hashes of its
   lines.  Words and phrases are told apart by arrays within a row.
2. Distinct documents per host and line are counted with partial sums, so a line or
   host that most documents share is one row per task.  The common lines are stored.
3. Each document's lines look them up.  Spark broadcasts the stored table if its size
   allows, and shuffles both sides otherwise.

Everything runs on built-in functions.

Defined cases: a null text has no words and fails the rules.  Null is a host of its
own.  Lines without words aren't counted.  Rows that share an id, or have none, are
judged one by one, and exact copies are documents like any other, so many copies make
their lines common; remove them before if one shall stay.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.rows import same_row
from curata.session import new_run_dir

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; shares are from 0 to 1."""

    least_words: int = 50
    most_repeated: float = 0.5
    most_documents: int = 10
    least_left: float = 0.5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def words_of(text: Column) -> Column:
    """The words of a text: what ASCII white space separates."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _words_in_repeats(phrases: Column) -> Column:
    """Words within phrases of three words found at least twice, from the hash of the
    phrase that starts at each word."""
    placed = F.array_sort(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(p: Column) -> Column:
        twice = F.filter(p, lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"]))
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    # Each phrase adds the words up to where the next one starts.
    added = lambda at: F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(3)), F.lit(3)))
    return F.aggregate(_let(_let(placed, positions), added), F.lit(0), lambda n, more: n + more)


def repeated_words(words: Column) -> Column:
    phrases = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    found = lambda p: F.when(F.size(F.array_distinct(p)) < F.size(p), _words_in_repeats(p)).otherwise(0)
    return _let(_let(words, phrases), found)


def line_keys(text: Column) -> Column:
    """Per line of a text its hash and its number of words, after evening out case,
    digits and white space."""
    even = F.regexp_replace(F.translate(F.lower(text), "123456789", "000000000"), r"[\x20\x09\x0B-\x0D]+", " ")

    def key(line: Column) -> Column:
        line = F.trim(line)
        words = F.when(line == "", 0).otherwise(F.length(line) - F.length(_without(line, " ")) + 1)
        return F.struct(F.xxhash64(line).alias("hash"), words.alias("words"))

    return F.transform(F.split(even, "\n"), key)


def _figures(docs: DataFrame, host: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, _SPACE) != "")
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.col(host).alias("host"),
        _let(words_of(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("of_words"),
        F.length(_without(text, _SPACE)).alias("word_chars"),
        (F.length(text) - F.length(_without(text, _SYMBOLS))).alias("n_symbols"),
        _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines"),
        F.filter(line_keys(text), lambda line: line["words"] > 0).alias("lines"),
    )


class CommonLines:
    """The lines of some documents and which are common on their host, stored in the
    session's shared folder.  ``host`` names the column that groups documents."""

    def __init__(self, docs: DataFrame, host: str = "source", rules: Rules = Rules()):
        spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "common-lines")
        self.docs, self.rules = docs, rules
        _figures(docs, host).write.parquet(f"{folder}/figures")
        self.figures = spark.read.parquet(f"{folder}/figures")
        listed = self.figures.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: line["hash"]))).alias("hash"))
        counted = listed.groupBy("host", "hash").agg(F.count("*").alias("documents")).filter(F.col("documents") > rules.most_documents)
        counted.write.parquet(f"{folder}/common")
        self.common = spark.read.parquet(f"{folder}/common")

    def _removed(self) -> DataFrame:
        """Every common line of every document: row, hash, words."""
        lines = self.figures.select("row", F.col("host").alias("of"), F.explode("lines").alias("line")).select("row", "of", "line.*")
        return lines.join(self.common, (F.col("of").eqNullSafe(F.col("host"))) & (lines["hash"] == self.common["hash"])).select("row", lines["hash"], "words")

    def verdicts(self) -> DataFrame:
        """One row per document: doc_id, text_key, n_words, word_chars, n_symbols,
        n_dup_lines (lines that repeat an earlier one), n_repeat_words, base_failed
        (by the rules on its own text), n_common_words (in common lines) and kept."""
        r = self.rules
        removed = self._removed().groupBy("row").agg(F.sum("words").alias("removed"))
        rows = self.figures.join(removed, "row", "left").select("*", "of_words.*", F.coalesce("removed", F.lit(0)).alias("n_common_words"))
        failed = (F.col("n_words") < r.least_words) | (F.col("n_repeat_words") > r.most_repeated * F.col("n_words"))
        enough = F.col("n_words") - F.col("n_common_words") >= r.least_left * F.col("n_words")
        counts = [F.col(c).cast("bigint").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_common_words")]
        return rows.select("doc_id", "text_key", *counts, failed.alias("base_failed"), (~failed & enough).alias("kept"))

    def cleaned(self) -> DataFrame:
        """The kept documents, all columns, without their common lines."""
        hashes = self._removed().groupBy("row").agg(F.collect_set("hash").alias("gone"))
        kept = self.verdicts().filter("kept").select("doc_id", "text_key").distinct()
        gone = self.figures.join(hashes, "row").select("doc_id", "text_key", "host", "gone").dropDuplicates(["doc_id", "text_key"])
        plan = kept.alias("k").join(gone.alias("g"), F.expr("k.doc_id <=> g.doc_id and k.text_key = g.text_key"), "left")
        plan = plan.select(F.col("k.doc_id").alias("kept_id"), F.col("k.text_key").alias("kept_text"), F.coalesce("gone", F.array().cast("array<bigint>")).alias("kept_gone"))
        own = _let(line_keys(F.col("text")), lambda keys: F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col("kept_gone"), F.get(keys, i)["hash"])))
        left = F.array_join(own, "\n")
        return self.docs.join(plan, same_row("kept_id", "kept_text")).select(*[left.alias(c) if c == "text" else self.docs[c] for c in self.docs.columns])
