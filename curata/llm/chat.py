"""Chat formatting that provably reads back.

A turn is rendered as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break.  The rendered turn is parsed again by a
deterministic parser; if that doesn't give the same role and text, what conflicts
with the grammar is escaped and the turn is checked again.  Since each turn parses
by itself and ends where its marker says, so does any sequence of turns.

Escapes: a backslash goes between ``<`` and ``|`` (one more if there are some
already), and a role's line breaks and percent signs become ``%0A`` and ``%25``.

Turns are rendered in parallel and stored one row per turn; a conversation is
read turn by turn, so one of any length needs no more memory than a turn.

Defined cases: a null role or text is empty.  Turns with the same number follow
each other in order of their rendered text; a null number comes first.  Rows without a
conversation id form one conversation.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_MARKER = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def parse(rendered: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered text; anything else is an error."""
    turns, at = [], 0
    while at < len(rendered):
        found = _TURN.match(rendered, at)
        if not found or any(marker in part for marker in (START, END) for part in found.groups()):
            raise ValueError(f"no turn at character {at}")
        role, text = (_ESCAPED.sub(r"<\1|", part) for part in found.groups())
        turns.append((role.replace("%0A", "\n").replace("%25", "%"), text))
        at = found.end()
    return turns


def _reads_back(rendered: str, role: str, text: str) -> bool:
    try:
        return parse(rendered) == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn, escaped only as far as its content conflicts with the grammar."""
    shield = lambda part: _MARKER.sub(r"<\1\\|", part)
    safe_role = shield(role).replace("%", "%25").replace("\n", "%0A")
    for own_role, own_text in ((role, text), (role, shield(text)), (safe_role, text), (safe_role, shield(text))):
        rendered = f"{START}{own_role}\n{own_text}{END}\n"
        if _reads_back(rendered, role, text):
            return rendered
    raise ValueError("a turn doesn't read back")


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rendered = [render(r or "", t or "") for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]
        yield pa.record_batch([batch.column("conv_id"), batch.column("turn"), pa.array(rendered, pa.string())], ["conv_id", "turn", "rendered"])


def format_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn and rendered text of every row of ``conversations`` (conv_id,
    turn, role, text)."""
    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), "role", "text")
    return rows.mapInArrow(_render, "conv_id bigint, turn bigint, rendered string")


class _Digest:
    def __init__(self):
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n = self.learned_chars = self.chars = 0

    def add(self, rendered: str) -> None:
        for role, text in parse(rendered):
            self.n += 1
            self.turns.update(f"{role}\n{text}\n".encode())
            if role == LEARNED_ROLE:
                self.learned.update(text.encode())
                self.learned_chars += len(text)
        self.chars += len(rendered)

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.n, self.turns.hexdigest(), self.learned_chars, self.learned.hexdigest(), self.chars


_DIGEST = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*[f.split() for f in _DIGEST.split(", ")], strict=True)
    kinds = [pa.int64() if k == "bigint" else pa.string() for k in kinds]
    pack = lambda rows: pa.record_batch([pa.array(v, k) for v, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
    current, own = None, None
    for batch in batches:
        done = []
        for conv_id, rendered in zip(batch.column("conv_id").to_pylist(), batch.column("rendered").to_pylist(), strict=True):
            if own is None or conv_id != current:
                if own is not None:
                    done.append(own.row(current))
                current, own = conv_id, _Digest()
            own.add(rendered)
        if done:
            yield pack(done)
    if own is not None:
        yield pack([own.row(current)])


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation of :func:`format_turns`'s output, parsed again:
    n_turns, a digest of all roles and texts, number of characters and digest of
    the texts a model learns from (the assistant's), and rendered characters."""
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
    return ordered.select("conv_id", "rendered").mapInArrow(_digest, _DIGEST)
