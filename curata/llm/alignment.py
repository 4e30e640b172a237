"""Aligning the tokens of two tokenizers.

Both tokenizers cut the same bytes.  Which token holds which byte is a sparse
0/1 matrix per tokenizer, kept as compressed rows.

* Tokens of A times bytes, multiplied by bytes times tokens of B, links all pairs
  of tokens that overlap.  The product is taken row by row (Gustavson): the rows
  of the right matrix that a left row names are merged.
* Where tokens of both end at the same byte, the text falls into groups.  Groups
  times tokens gives shared-group links in the same way.  A text on which the two
  never agree is one group, whose pairs grow with its square; so of that product
  only the sizes of its rows are taken, as such a product's first pass does.

How many documents of the corpus hold a pair of ids linked says which B id goes
with an A id.  These counts are taken once per block of documents, summed, and
handed back to the blocks (see ``blocks``).

Defined cases: a text that is null or empty, or whose joined tokens don't spell a
space and the text (a tokenizer that alters or drops characters), has no tokens:
all its figures are 0 and ``groups_sha256`` is ''.  Repeated rows and null ids are
aligned and counted row by row.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.blocks import cut_blocks, found_values, one_row, packed, unpacked, with_values
from curata.llm.units import encode, ranges
from curata.session import new_run_dir

#: Bytes of text in a block, and in a part of it that is aligned at once.
BLOCK_BYTES, PART_BYTES = 8 << 20, 1 << 17

#: An id pair as one number: the A id times this, plus the B id.
PAIR = 1 << 31

_FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")
_BLOCK = (
    f"block bigint, doc_id array<bigint>, {', '.join(f'{f} array<bigint>' for f in _FIGURES)}, groups_sha256 array<string>, "
    "pairs array<bigint>, docs_with array<bigint>, n_pairs bigint, starts binary, places binary, times binary"
)


#: How byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Rows:
    """A sparse 0/1 matrix: row ``i`` has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_spans(cls, ends: np.ndarray) -> Rows:
        """Row ``i`` covers the columns from the end of the row before to its own."""
        return cls(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))

    @classmethod
    def of_owners(cls, ends: np.ndarray) -> Rows:
        """The transpose: row ``i`` names the one span that covers it."""
        sizes = np.diff(ends, prepend=0)
        return cls(np.arange(int(sizes.sum()) + 1), np.repeat(np.arange(len(ends)), sizes))


def product_sizes(left: Rows, right: Rows) -> np.ndarray:
    """Entries that each row of the product has before equal ones merge."""
    named = np.diff(right.starts)[left.columns]
    sums = np.concatenate([[0], np.cumsum(named)])
    return np.diff(sums[left.starts])


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every entry of the product that isn't zero, in order."""
    row = np.repeat(np.arange(len(left.starts) - 1), product_sizes(left, right))
    column = right.columns[ranges(right.starts[left.columns], np.diff(right.starts)[left.columns])]
    key = row * (int(right.columns.max(initial=0)) + 1) + column
    if (key[1:] < key[:-1]).any():
        order = np.argsort(key, kind="stable")
        row, column, key = row[order], column[order], key[order]
    new = np.diff(key, prepend=-1) != 0
    return row[new], column[new]


def _byte_level() -> dict[str, int]:
    """Byte-level BPE writes bytes as characters: printable ones of Latin-1 as
    themselves, the others in order from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Aligner:
    """Both tokenizers with the bytes of their ids."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        model, table = json.loads(byte_level_json)["model"], _byte_level()
        names, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merged = [names[a + b] for a, b in merges]
        if merged != sorted(merged):
            raise ValueError("ids of merged tokens must follow the order of the merges")
        known = set(merged)
        ranks = {bytes(map(table.__getitem__, name)): i for name, i in names.items() if len(name) == 1 or i in known}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in ranks.items():
            a_bytes[i] = name
        pieces = [(i, self.b.id_to_piece(i)) for i in range(len(self.b))]
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.vocabulary = [pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())]
        # An id's text with each separator that can follow it: within a side, at the
        # end of side A, at the end of a group, at the end of the text.
        self.written = pa.array([f"{i}{sign}" for size in map(len, self.vocabulary) for sign in (",", "|", ";", "") for i in range(size)])

    def tokens(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per tokenizer: ids of all texts in a row, and how many each text has."""
        spaced = pc.binary_join_element_wise(" ", texts, "")
        of_b = self.b.encode(texts.to_pylist(), num_threads=1)
        sizes = np.array([len(i) for i in of_b], np.int64)
        return [encode(lambda units: list(map(self.a.encode_ordinary, units)), spaced), (np.fromiter(itertools.chain.from_iterable(of_b), np.int32, int(sizes.sum())), sizes)]

    def spelled(self, side: int, ids: np.ndarray, sizes: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Which texts the tokens spell, with a space before."""
        length = pc.binary_length(self.vocabulary[side]).to_numpy()[ids]
        sums = np.concatenate([[0], np.cumsum(length)])
        ends = np.cumsum(sizes)
        wanted = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
        right = sums[ends] - sums[ends - sizes] == wanted
        own = _joined(self.vocabulary[side].take(pa.array(ids[np.repeat(right, sizes)])))
        text = _joined(pc.binary_join_element_wise(" ", texts.filter(pa.array(right)), ""))
        wrong = np.flatnonzero(own != text)
        right[np.flatnonzero(right)[np.searchsorted(np.cumsum(wanted[right]), wrong, "right")]] = False
        return right


def _joined(values: pa.Array) -> np.ndarray:
    """All bytes of an array's values in a row."""
    if not len(values):
        return np.zeros(0, np.uint8)
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def _align(aligner: Aligner, texts: pa.Array, tokens: list[tuple[np.ndarray, np.ndarray]]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
    """Figures and digest per text, then the text and id pair of every link."""
    n = len(texts)
    good = np.logical_and.reduce([aligner.spelled(side, *t, texts) for side, t in enumerate(tokens)])
    good &= pc.binary_length(texts).to_numpy() > 0
    ids = [i[np.repeat(good, sizes)] for i, sizes in tokens]
    sizes = [np.where(good, s, 0) for _, s in tokens]
    owner = [np.repeat(np.arange(n), s) for s in sizes]
    ends = [np.cumsum(pc.binary_length(v).to_numpy()[i].astype(np.int64)) for v, i in zip(aligner.vocabulary, ids, strict=True)]

    row, column = product(Rows.of_spans(ends[0]), Rows.of_owners(ends[1]))
    shared = np.intersect1d(*ends, assume_unique=True)
    # How many tokens of either side end within each group.
    until = [np.searchsorted(e, shared, "right") for e in ends]
    a_in_groups, groups_of_b = Rows.of_owners(until[0]), Rows.of_spans(until[1])
    group_links = product_sizes(a_in_groups, groups_of_b)

    group_owner = owner[0][until[0] - 1]
    count = lambda of, weight=None: np.bincount(of, weight, n).astype(np.int64)
    figures = dict(zip(_FIGURES, (*sizes, count(group_owner), count(owner[0][row]), count(owner[0], group_links)), strict=True))
    return figures, _digests(aligner, ids, until, group_owner, n), owner[0][row], ids[0][row].astype(np.int64) * PAIR + ids[1][column]


def _digests(aligner: Aligner, ids: list[np.ndarray], until: list[np.ndarray], group_owner: np.ndarray, n: int) -> list[str]:
    """SHA-256 of each text's groups, written a1,a2|b1;a3|b2,b3."""
    if not len(group_owner):
        return [""] * n
    sizes = [np.diff(u, prepend=0) for u in until]
    last = np.append(group_owner[1:] != group_owner[:-1], True)
    parts, base = [], 0
    for side in (0, 1):
        size, sign = len(aligner.vocabulary[side]), np.zeros(len(ids[side]), np.int64)
        sign[until[side] - 1] = 1 if side == 0 else np.where(last, 3, 2)
        parts.append(base + sign * size + ids[side])
        base += 4 * size
    # Groups in order, side A before side B in each.
    begins = np.column_stack([until[0] - sizes[0], len(ids[0]) + until[1] - sizes[1]]).ravel()
    order = ranges(begins, np.column_stack(sizes).ravel())
    written = aligner.written.take(pa.array(np.concatenate(parts)[order]))
    offsets = np.frombuffer(written.buffers()[1], np.int32)
    text, tokens = memoryview(written.buffers()[2]), np.cumsum(sizes[0] + sizes[1])
    closing = np.flatnonzero(last)
    stops = offsets[tokens[closing]]
    out = [""] * n
    for at, begin, stop in zip(group_owner[closing].tolist(), [0, *stops[:-1].tolist()], stops.tolist(), strict=True):
        out[at] = hashlib.sha256(text[begin:stop]).hexdigest()
    return out


def _align_parts(aligner: Aligner, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Figures and digest per text, then text, id pair and number of its links, by
    text.  Small parts at a time keep the matrices in the processor's cache."""
    tokens = aligner.tokens(texts)
    ends = [np.concatenate([[0], np.cumsum(sizes)]) for _, sizes in tokens]
    until = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(until // PART_BYTES, prepend=0))
    figures, digests, links = [], [], []
    for at, stop in itertools.pairwise(np.unique([0, *cuts, len(texts)]).tolist()):
        own = [(ids[e[at] : e[stop]], sizes[at:stop]) for (ids, sizes), e in zip(tokens, ends, strict=True)]
        part, digest, owner, pair = _align(aligner, texts.slice(at, stop - at), own)
        order = np.lexsort((pair, owner))
        owner, pair = owner[order] + at, pair[order]
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0))
        links.append((owner[new], pair[new], np.diff(new, append=len(pair))))
        figures.append(part)
        digests += digest
    return {f: np.concatenate([p[f] for p in figures]) for f in _FIGURES}, digests, *map(np.concatenate, zip(*links, strict=True))


def _blocks(byte_level_json: str, piece_model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_json, piece_model)
        for block, batch in cut_blocks(batches, BLOCK_BYTES):
            figures, digests, owner, pair, times = _align_parts(aligner, pc.fill_null(batch.column("text"), ""))
            pairs, place = np.unique(pair, return_inverse=True)
            yield one_row(
                block=block, doc_id=batch.column("doc_id"), **{k: pa.array(v) for k, v in figures.items()}, groups_sha256=pa.array(digests, pa.string()),
                pairs=pa.array(pairs), docs_with=pa.array(np.bincount(place, minlength=len(pairs))), n_pairs=len(pairs),
                starts=packed(np.searchsorted(owner, np.arange(len(batch) + 1))), places=packed(place), times=packed(times),
            )

    return run


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            cell = {name: batch.column(name)[row] for name in batch.schema.names}
            value = found_values(cell["found"], cell["n_pairs"].as_py())[unpacked(cell["places"].as_py())]
            times, starts = unpacked(cell["times"].as_py()), unpacked(cell["starts"].as_py())
            total = lambda each: pa.array(np.diff(np.concatenate([[0], np.cumsum(each)])[starts]))
            columns = [cell[c].values for c in ("doc_id", *_FIGURES, "groups_sha256")]
            yield pa.record_batch([*columns, total(times * (value & 1)), total(times * (value >> 1))], ["doc_id", *_FIGURES, "groups_sha256", "n_best", "count_sum"])


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Per linked pair of ids: a_id, b_id, docs (that hold it linked) and best
    (whether no other pair of the A id is in more documents)."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "docs_with")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.docs_with").alias("docs"))
    pairs = pairs.select(F.shiftright("pair", 31).cast("int").alias("a_id"), F.col("pair").bitwiseAND(PAIR - 1).cast("int").alias("b_id"), "docs")
    most = pairs.groupBy("a_id").agg(F.max("docs").alias("most"))
    return pairs.join(most, "a_id").select("a_id", "b_id", "docs", (F.col("docs") == F.col("most")).alias("best"))


def align(docs: DataFrame, byte_level_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """Aligns a byte-level BPE (A, a tokenizers file) with a sentencepiece model
    (B) on all texts.

    Returns one row per document (doc_id, n_a, n_b, n_groups, n_links,
    n_group_links, groups_sha256, n_best, count_sum) and the table of id pairs of
    :func:`pair_counts`, both from tables in the session's shared folder."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "token-alignment")
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        make = _blocks(a.read(), b.read())
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(make, _BLOCK).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    pair_counts(blocks).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    pair = F.shiftleft(F.col("a_id").cast("bigint"), 31) + F.col("b_id")
    values = pairs.select(pair.alias("key"), (F.col("docs") * 2 + F.col("best").cast("bigint")).alias("value"))
    figures = ", ".join(f"{f} bigint" for f in _FIGURES)
    done = with_values(blocks.drop("docs_with"), "pairs", values).mapInArrow(_sum_up, f"doc_id bigint, {figures}, groups_sha256 string, n_best bigint, count_sum bigint")
    return done, pairs
