"""Token ids of a corpus in compact, independently decodable blocks.

Documents are sorted by id, tokenized, and their ids are Huffman-coded with one
code for the corpus.  A written folder holds

* ``blocks``: Parquet files in order of document id.  A row is one block of
  whole documents: part, place (ids before it in its part), doc_ids, sizes (ids
  per document), bits (the coded ids), checkpoints (where every
  ``huffman.STRIDE``-th id begins).  Spark commits the files, so tasks may fail
  and run again;
* ``code``: the code length of every id that occurs;
* ``parts``: the number of ids before each part.

Words are encoded by the tokenizers library, each once per Python worker while it
is remembered.  This needs a tokenizer that drops white space and never lets it
influence its neighbours.

Defined cases: a null text counts as empty and holds only the end id.  Documents
with the same id follow each other in order of their texts; null ids come
first.  An empty table gives no blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm import huffman
from curata.session import new_run_dir

#: Ids per block (a longer document is a block of its own) and words remembered.
BLOCK_IDS = 1 << 18
REMEMBERED = 500_000

_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]*$"

_PLAIN = "part int, place bigint, doc_ids array<bigint>, sizes array<bigint>, ids binary"
_CODED = "part int, place bigint, doc_ids array<bigint>, sizes array<bigint>, bits binary, checkpoints array<bigint>"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    Words of Latin letters are looked up in lower case and without the stops
    behind them, which this tokenizer encodes by themselves.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(f) for f in found], np.int64)

    def _learn(self, words: list[str], joined: bool) -> None:
        """Remembers words; ``joined`` ones consist of letters, so that many can be
        encoded as one text and told apart by their last tokens."""
        if joined:
            ids, _ = self._encode([" ".join(words[i : i + 500]) for i in range(0, len(words), 500)])
            sizes = np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0)
        else:
            ids, sizes = self._encode(words)
        first = len(self.ends) - 1
        self.place.update(zip(words, range(first, first + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        if len(self.ends) != len(self.place) + 1:
            raise ValueError("the tokenizer doesn't mark the ends of words")

    def _places(self, words: pa.Array, joined: bool) -> np.ndarray:
        coded = pc.dictionary_encode(words)
        distinct = coded.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.place]:
            self._learn(new, joined)
        return np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words one after another, and where each word ends."""
        if len(self.place) > REMEMBERED:
            self._forget()
        plain = pc.match_substring_regex(words, _PLAIN_WORD)
        letters = words.filter(plain)
        stem, rest = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        plain = plain.to_numpy(zero_copy_only=False)
        stem[plain] = self._places(pc.utf8_rtrim(pc.utf8_lower(letters), ".,"), True)
        rest[~plain] = self._places(pa.array([""]), False)[0]
        rest[plain] = self._places(pc.replace_substring_regex(letters, "^[^.,]+", ""), False)
        stem[~plain] = self._places(words.filter(pa.array(~plain)), False)
        return _gather(self.ids, self.ends, np.column_stack([stem, rest]).ravel(), 2)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by ``end_id``, and their
        number per text."""
        parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pc.dictionary_encode(parts.flatten())
        ids, ends = self._word_ids(coded.dictionary)
        # The end id is one more word, put behind each text's own.
        ids, ends = np.append(ids, np.uint32(end_id)), np.append(ends, ends[-1] + 1)
        stops = np.cumsum(pc.list_value_length(parts).to_numpy().astype(np.int64))
        ids, ends = _gather(ids, ends, np.insert(coded.indices.to_numpy().astype(np.int64), stops, len(ends) - 2), 1)
        return ids, np.diff(ends[stops + np.arange(len(stops)) + 1], prepend=0)


def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, which serves many tasks in turn.  It is
    kept on the library's module, since this one travels anew with every task."""
    import tokenizers

    held = getattr(tokenizers, "word_encoder", None)
    if held is None or held[0] != tokenizer_json:
        held = tokenizers.word_encoder = (tokenizer_json, WordEncoder(tokenizer_json))
    return held[1]


def _gather(ids: np.ndarray, ends: np.ndarray, entries: np.ndarray, group: int) -> tuple[np.ndarray, np.ndarray]:
    """Copies the ids of ``entries`` (entry i is ``ids[ends[i]:ends[i + 1]]``) one
    after another; also where each ``group`` of entries ends, from 0 on."""
    sizes = ends[entries + 1] - ends[entries]
    stops = np.cumsum(sizes)
    out = ids[np.repeat(ends[entries] - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]
    return out, np.concatenate([[0], stops[group - 1 :: group]])


def _id_type(tokenizer_json: str, end_id: int) -> str:
    """The smallest number type that holds every id."""
    from tokenizers import Tokenizer

    return "<u2" if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 1 << 16 else "<u4"


def _tokenizing(tokenizer_json: str, end_id: int, kind: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = shared_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), 2000):
                some = batch.slice(at, 2000)
                ids, sizes = encoder.encode(some.column("text"), end_id)
                ends, first = np.cumsum(sizes), 0
                while first < len(some):
                    before = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_IDS, "right")))
                    own = ids[before : ends[last - 1]]
                    row = [part, place, some.column("doc_id")[first:last].to_pylist(), sizes[first:last], own.astype(kind).tobytes()]
                    yield pa.record_batch([pa.array([v], t) for v, t in zip(row, _types("binary"), strict=True)], ["part", "place", "doc_ids", "sizes", "ids"])
                    place, first = place + len(own), last

    return tokenize


def _types(*more: str) -> list[pa.DataType]:
    longs = pa.list_(pa.int64())
    return [pa.int32(), pa.int64(), longs, longs, *[pa.binary() if m == "binary" else longs for m in more]]


def _counting(kind: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for block in batch.column("ids"):
                seen = np.bincount(np.frombuffer(block.as_buffer(), kind))
                if len(seen) > len(total):
                    seen, total = total, seen
                total[: len(seen)] += seen
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return count


def _encoding(lengths: np.ndarray, kind: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = huffman.canonical_codes(lengths)
        for batch in batches:
            coded = [huffman.encode(np.frombuffer(b.as_buffer(), kind), codes, lengths) for b in batch.column("ids")]
            bits, checkpoints = pa.array([c[0] for c in coded], pa.binary()), pa.array([c[1] for c in coded], pa.list_(pa.int64()))
            kept = batch.select(["part", "place", "doc_ids", "sizes"])
            yield kept.append_column("bits", bits).append_column("checkpoints", checkpoints)

    return encode


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> None:
    """Tokenizes ``docs`` (doc_id, text) and writes them to ``folder``."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    kind = _id_type(tokenizer_json, end_id)
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    plain = f"{new_run_dir(spark, 'token-ids')}/plain"
    ordered.mapInArrow(_tokenizing(tokenizer_json, end_id, kind), _PLAIN).write.parquet(plain)
    blocks = spark.read.schema(_PLAIN).parquet(plain)
    # A vocabulary has a fixed number of ids, so their counts fit the driver.
    counts = blocks.select("ids").mapInArrow(_counting(kind), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    totals[counts["id"]] = counts["n"]
    lengths = huffman.code_lengths(totals)
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id bigint, length int").coalesce(1).write.parquet(f"{folder}/code")
    blocks.mapInArrow(_encoding(lengths, kind), _CODED).write.parquet(f"{folder}/blocks")
    # One row per range of documents; ranges are as few as shuffle partitions.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts.select("part", before.alias("before")).write.parquet(f"{folder}/parts")


def _decoding(lengths: np.ndarray, measure):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for row in range(len(batch)):
                part, place, doc_ids, sizes, bits, checkpoints = (batch.column(i)[row] for i in range(6))
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = huffman.decode(bits.as_py(), int(ends[-1]), checkpoints.values.to_numpy(), table).astype("<u4")
                values = [measure(x) for x in np.split(ids, ends[:-1])]
                yield pa.record_batch(
                    [pa.array(np.full(len(sizes), part.as_py(), np.int32)), doc_ids.values, pa.array(place.as_py() + ends - sizes), pa.array(sizes), pa.array(values)],
                    ["part", "doc_id", "place", "n_tokens", "value"],
                )

    return decode


def _read(spark: SparkSession, folder: str, measure, kind: str) -> DataFrame:
    code = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["id"]] = code["length"]
    blocks = spark.read.schema(_CODED).parquet(f"{folder}/blocks")
    rows = blocks.mapInArrow(_decoding(lengths, measure), f"part int, doc_id bigint, place bigint, n_tokens bigint, value {kind}")
    return rows.join(spark.read.parquet(f"{folder}/parts"), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "value")


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids before it), n_tokens, ids."""
    return _read(spark, folder, lambda ids: ids.astype(np.int64), "array<bigint>").withColumnRenamed("value", "ids")


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start, n_tokens, ids_crc32 (of its ids as
    little-endian 32-bit numbers)."""
    return _read(spark, folder, lambda ids: zlib.crc32(ids), "bigint").withColumnRenamed("value", "ids_crc32")
