"""Blocks of documents that share one list of keys.

What depends on the whole corpus, such as how many documents hold a word, is
wanted for every document but differs only by key.  So documents are stored in
blocks of some megabytes of text with the distinct keys of each block.  Only
these keys meet the table of values, and each block gets its values back as one
list: the rows on the way grow with blocks and their keys, not with documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most documents in a block; their numbers fit in 16 bits.
MOST_ROWS = 1 << 16


def cut_blocks(batches: Iterator[pa.RecordBatch], text_bytes: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Batches with a column ``text`` cut into numbered blocks of about
    ``text_bytes``; one text is never cut."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
        at = 0
        while at < len(batch):
            rows = int(np.searchsorted(np.cumsum(sizes[at : at + MOST_ROWS]), text_bytes, "right"))
            yield number, batch.slice(at, max(rows, 1))
            at, number = at + max(rows, 1), number + 1


def with_values(blocks: DataFrame, keys: str, values: DataFrame) -> DataFrame:
    """Adds ``found`` to stored blocks: (at, value) for the elements of the list
    ``keys``, in any order, from a table of key and value."""
    listed = blocks.select("block", F.posexplode(keys).alias("at", "key"))
    found = listed.join(values, "key").groupBy("block").agg(F.collect_list(F.struct("at", "value")).alias("found"))
    return blocks.drop(keys).join(found, "block", "left")


def found_values(found: pa.Scalar, size: int) -> np.ndarray:
    """One block's values in the order of its keys."""
    out = np.zeros(size, np.int64)
    if found.is_valid:
        out[found.values.field("at").to_numpy()] = found.values.field("value").to_numpy()
    return out


def one_row(**cells: int | bytes | pa.Array) -> pa.RecordBatch:
    """A batch of one row: whole numbers, bytes, and arrays as lists."""
    kinds = {int: pa.int64(), bytes: pa.binary()}
    columns = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) if isinstance(c, pa.Array) else pa.array([c], kinds[type(c)]) for c in cells.values()]
    return pa.record_batch(columns, list(cells))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2^32 as compressed bytes, for a binary column."""
    planes = numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(value: bytes) -> np.ndarray:
    size = int.from_bytes(value[:8], "little")
    planes = np.frombuffer(pa.decompress(value[8:], 4 * size, "zstd"), np.uint8)
    return planes.reshape(4, size).T.copy().view(np.uint32).ravel().astype(np.int64)
