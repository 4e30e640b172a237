"""Cutting text into units that a byte-level BPE tokenizer encodes independently.

The split rule of this tokenizer family always starts a new piece at a space that
something other than white space follows.  So text cut at those spaces gives,
unit by unit, the tokens of the whole text, and a unit that occurs often is
encoded once.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: All white space of Unicode, and control characters that some engines count.
_WHITE = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PLAIN_CUT = f" [{_WHITE}]| $"
_CUT = re.compile(f" (?=[^{_WHITE}])")


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``starts``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct units of some texts, then for every unit in reading order its
    place among them and the text it belongs to."""
    parts = pc.split_pattern(texts, " ")
    odd = np.flatnonzero(pc.match_substring_regex(texts, _PLAIN_CUT).to_numpy(zero_copy_only=False))
    if len(odd):
        lists = parts.to_pylist()
        for i in odd:
            lists[i] = _CUT.split(texts[int(i)].as_py())
        parts = pa.array(lists, pa.list_(pa.string()))
    sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.dictionary_encode(parts.flatten())
    known = len(coded.dictionary)
    codes = coded.indices.to_numpy().astype(np.int64)
    # A piece that opens its text had no space, so it is another unit than the same piece elsewhere.
    codes[np.cumsum(sizes)[sizes > 0] - sizes[sizes > 0]] += known
    used = np.flatnonzero(np.bincount(codes, minlength=2 * known))
    place = np.zeros(2 * known, np.int64)
    place[used] = np.arange(len(used))
    spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
    units = pc.take(pa.chunked_array([spaced, coded.dictionary]), pa.array(used)).combine_chunks()
    return units, place[codes], np.repeat(np.arange(len(texts)), sizes)


def encode(encode_units: Callable[[list[str]], list[list[int]]], texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and how many each text has."""
    units, place, owner = cut(texts)
    coded = encode_units(units.to_pylist())
    sizes = np.array([len(c) for c in coded], np.int64)
    flat = np.fromiter(itertools.chain.from_iterable(coded), np.int32, int(sizes.sum()))
    return flat[ranges((np.cumsum(sizes) - sizes)[place], sizes[place])], np.bincount(owner, sizes[place], len(texts)).astype(np.int64)
