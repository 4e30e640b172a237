"""Token counts of byte-level BPE without producing token ids per document.

Text is cut into pre-tokens that a tokenizer of this family encodes
independently (see ``units``).

1. Documents are stored in blocks of some megabytes of text: how often each
   document has which of the block's distinct pre-tokens.
2. The distinct pre-tokens of every block are dealt to owners by their hash.  An
   owner encodes each once, keeps only the number of its tokens, and answers every
   block with the numbers of the pre-tokens it asked for, in one row.
3. Each block joins the answers to its frequencies, and frequencies times numbers
   are summed per document.

Defined cases: a null text counts as empty: no bytes, no tokens.  Repeated rows
and null ids are counted row by row.  Special strings inside a text become the
special tokens they name, as is the tokenizer's default.  An empty table gives
an empty result.
"""

from __future__ import annotations

import itertools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.blocks import cut_blocks, packed, unpacked
from curata.llm.units import cut
from curata.session import new_run_dir

#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20

_ROW = "block bigint, owner int, doc_id array<bigint>, n_bytes array<bigint>, units binary, starts binary, places binary, times binary"
_SCHEMA = pa.schema(
    [("block", pa.int64()), ("owner", pa.int32()), ("doc_id", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in ("units", "starts", "places", "times")]
)


def _rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
    """A batch of ``n`` rows in which the other columns are null."""
    return pa.record_batch([columns.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in _SCHEMA], schema=_SCHEMA)


def _written(units: list[str]) -> bytes:
    """A list of pre-tokens, compressed: they are most of what is shuffled."""
    text = json.dumps(units, ensure_ascii=False).encode()
    return len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)


def _read(value: bytes) -> list[str]:
    return json.loads(pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True))


def _frequencies(owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in cut_blocks(batches, BLOCK_BYTES):
            texts = pc.fill_null(batch.column("text"), "")
            units, place, text = cut(texts)
            owner = np.array([zlib.crc32(u.encode()) % owners for u in units.to_pylist()], np.int64)
            order = np.argsort(owner, kind="stable")
            asked, starts = np.unique(owner[order], return_index=True)
            names = units.take(pa.array(order)).to_pylist()
            lists = pa.array([_written(names[a:b]) for a, b in itertools.pairwise([*starts.tolist(), len(names)])], pa.binary())
            yield _rows(len(asked), block=pa.array(np.full(len(asked), block)), owner=pa.array(asked), units=lists)
            # Pre-tokens are numbered in the order in which their owners answer.
            number = np.argsort(order)
            width = max(len(units), 1)
            pairs, times = np.unique(text * width + number[place], return_counts=True)
            starts = np.searchsorted(pairs, np.arange(len(batch) + 1) * width)
            ids, sizes = [pa.array([column.to_pylist()], pa.list_(pa.int64())) for column in (batch.column("doc_id"), pc.binary_length(texts))]
            binary = {"starts": starts, "places": pairs % width, "times": times}
            yield _rows(1, block=pa.array([block]), doc_id=ids, n_bytes=sizes, **{k: pa.array([packed(v)]) for k, v in binary.items()})

    return run


def _answers(tokenizer_json: str):
    """Rows come sorted by owner; what an owner has encoded is kept until its last row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known, owner = {}, None
        for batch in batches:
            counts = []
            for own, units in zip(batch.column("owner").to_pylist(), map(_read, batch.column("units").to_pylist()), strict=True):
                if own != owner:
                    known, owner = {}, own
                new = [u for u in units if u not in known]
                known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                counts.append(packed(np.array([known[u] for u in units])))
            yield pa.record_batch([batch.column("block"), batch.column("owner"), pa.array(counts, pa.binary())], ["block", "owner", "counts"])

    return run


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, cell in enumerate(batch.select(["answers", "starts", "places", "times"]).to_pylist()):
            answers = sorted(cell["answers"] or [], key=lambda a: a["owner"])
            tokens = np.concatenate([np.zeros(0, np.int64), *[unpacked(a["counts"]) for a in answers]])
            sums = np.concatenate([[0], np.cumsum(tokens[unpacked(cell["places"])] * unpacked(cell["times"]))])
            totals = pa.array(np.diff(sums[unpacked(cell["starts"])]))
            yield pa.record_batch([batch.column("doc_id")[row].values, batch.column("n_bytes")[row].values, totals], ["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512, owners: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens).  ``tokenizer_file`` is a tokenizers file of a
    byte-level BPE that splits on spaces; it is read where this is called.
    ``owners`` is how many parts the distinct pre-tokens are encoded in."""
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'token-counts')}/blocks"
    with open(tokenizer_file, encoding="utf-8") as f:
        answers = _answers(f.read())
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_frequencies(owners), _ROW).write.parquet(path)
    rows = spark.read.parquet(path)
    asked = rows.filter(F.col("owner").isNotNull()).select("block", "owner", "units").repartition("owner").sortWithinPartitions("owner")
    answered = asked.mapInArrow(answers, "block bigint, owner int, counts binary").groupBy("block").agg(F.collect_list(F.struct("owner", "counts")).alias("answers"))
    blocks = rows.filter(F.col("owner").isNull()).drop("owner", "units").join(answered, "block", "left")
    totals = blocks.mapInArrow(_totals, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return totals.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
