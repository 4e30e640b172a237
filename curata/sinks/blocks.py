"""Rows packed into compressed blocks, for tables whose stored bytes no longer compress."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

# The functions travel with their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of rows in memory from which a block is closed.
BLOCK_BYTES = 4 << 20
#: Distinct values per row up to which a dictionary makes a column shorter.
REPEATING = 0.2


def repeating(rows: pa.Table) -> list[str]:
    """The columns to store with a dictionary; it only adds to times, numbers and hashes that hardly recur."""
    flat = [f.name for f in rows.schema if not pa.types.is_nested(f.type)]
    return [c for c in flat if pc.count_distinct(rows[c]).as_py() <= REPEATING * rows.num_rows]


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as blocks, each with its number of rows."""

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows, out = pa.Table.from_batches(held), pa.BufferOutputStream()
        pq.write_table(rows, out, compression="zstd", use_dictionary=repeating(rows))
        return pa.RecordBatch.from_pydict({"payload": pa.array([out.getvalue().to_pybytes()], pa.binary()), "rows": pa.array([rows.num_rows], pa.int64())})

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield block(held)
            held, size = [], 0
    if held:
        yield block(held)


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of blocks."""
    for batch in batches:
        for payload in batch.column(0):
            yield from pq.read_table(pa.BufferReader(payload.as_buffer())).to_batches()
