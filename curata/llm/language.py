"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text recognises every string
that occurs in it.  A document is cut greedily into the longest phrases that the
automaton knows.  The fewer phrases a language needs, the closer it is: phrases
times log2 of the size of its text, divided by the document's length, estimates
bits per character, and the least wins.

The automata are trained on a bounded sample, see :func:`train`: an excerpt from
anywhere in each of some documents, drawn by a hash of the id.  Whole
documents are parsed, many stretches of ``STRETCH`` characters in step; phrases
that cross from one stretch into the next are then joined up.

Defined cases: a text that is null or has no letter is ``und`` with score 0, as
is every text if there is nothing to learn from.  Ties go to the language that
sorts first.  Letters are compared in lower case; everything between letters
counts as one space.  Repeated rows get equal results; an empty table none.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 4_096


def _only_letters(text: str) -> str:
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """The automaton of all substrings of ``text`` (a list of symbols): for every
    state, the state that each possible next symbol leads to.  State 0 is the empty
    string."""
    step, link, length = [{}], [-1], [0]
    last = 0
    for c in text.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at >= 0:
            target = step[at][c]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                # Strings that now end in two contexts get a state of their own.
                twin = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = twin
                while at >= 0 and step[at].get(c) == target:
                    step[at][c] = twin
                    at = link[at]
        last = new
    return step


def lay_out(step: list[dict[int, int]], symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An automaton as one sparse table.  The edge of ``state`` for ``symbol``, if it
    has one, is at place ``base[state] + symbol``: there ``owner`` holds the state and
    ``target`` where the edge leads.  Rows overlap, but no two edges share a place."""
    sizes, window = np.array([len(e) for e in step]), np.arange(256)[:, None]
    base, free = np.zeros(len(step), np.int64), np.ones(2 * (symbols + sizes.sum() + 256), bool)
    begin, before = 0, 0
    for state in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
        # Shorter rows may fit into the gaps that longer ones left.
        begin = begin if sizes[state] == before else 0
        before = sizes[state]
        edges = np.fromiter(step[state], np.int64, before)
        while True:
            if begin + 256 + symbols > len(free):
                free = np.concatenate([free, np.ones(len(free), bool)])
            fits = free[begin + window + edges].all(axis=1)
            if fits.any():
                break
            begin += 256
        begin += int(fits.argmax())
        base[state] = begin
        free[begin + edges] = False
    single = np.flatnonzero(sizes == 1)
    free = np.concatenate([free, np.ones(symbols + len(single), bool)])
    places = symbols + np.flatnonzero(free[symbols:])[: len(single)]
    base[single] = places - np.array([next(iter(step[s])) for s in single], np.int64)
    end = int(base.max()) + symbols
    owner, target = np.full(end, -1, np.int32), np.zeros(end, np.int32)
    states = np.repeat(np.arange(len(step)), sizes)
    at = base[states] + np.fromiter((c for e in step for c in e), np.int64, len(states))
    owner[at], target[at] = states, np.fromiter((t for e in step for t in e.values()), np.int64, len(states))
    return base, owner, target


class CrossParser:
    """The automata of all languages in one sparse table, and how to read text."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted(set("".join(samples.values())) - {" "})
        # 0: a letter no sample has; 1: what stands between words.
        self.symbol = np.ones(sys.maxunicode + 1, np.uint16)
        self.symbol[[i for i in range(sys.maxunicode + 1) if chr(i).isalpha()]] = 0
        self.symbol[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        width = len(letters) + 2
        automata = [suffix_automaton(self.symbol[_codes(samples[name])]) for name in self.languages]
        self.bits = [np.log2(max(len(samples[name]), 2)) for name in self.languages]
        # Nothing goes on from the last state: whatever follows opens a phrase.
        self.closed = sum(len(a) for a in automata)
        self.opening = np.full((len(automata), width), self.closed, np.int32)
        bases, owners, targets, state, place = [], [], [], 0, 0
        for i, automaton in enumerate(automata):
            base, owner, target = lay_out(automaton, width)
            self.opening[i, list(automaton[0])] = np.array(list(automaton[0].values()), np.int32) + state
            bases.append(base + place)
            owners.append(np.where(owner >= 0, owner + state, -1))
            targets.append(target + state)
            state, place = state + len(automaton), place + len(owner)
        self.base = np.concatenate([*bases, [0]]).astype(np.int32)
        self.owner = np.concatenate([*owners, np.full(width, -1)]).astype(np.int32)
        self.target = np.concatenate([*targets, np.zeros(width)]).astype(np.int32)

    def read(self, text: str) -> np.ndarray:
        """Symbols of a text, with one separator for all that is between letters."""
        found = self.symbol[_codes(text.lower())]
        gap = found == 1
        return found[~(gap & np.concatenate([[True], gap[:-1]]))]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        lengths = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), -(-lengths // STRETCH))
        data = np.concatenate([*texts, np.zeros(1, np.uint16)]).astype(np.int32)
        begins = np.concatenate([np.arange(0, n, STRETCH) for n in lengths])
        sizes = np.minimum(STRETCH, lengths[owner] - begins)
        begins = begins + (np.cumsum(lengths) - lengths)[owner]
        order = np.argsort(-sizes, kind="stable")
        at = begins[order].astype(np.int64)
        count = np.zeros((len(self.languages), len(order)), np.int64)
        state = np.full(count.shape, self.closed, np.int32)
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        for i, n in enumerate(active):
            symbol = data[at[:n] + i]
            place = self.base[state[:, :n]] + symbol
            goes_on = self.owner[place] == state[:, :n]
            count[:, :n] += ~goes_on
            state[:, :n] = np.where(goes_on, self.target[place], self.opening[:, symbol])
        in_order = np.argsort(order)
        count, state = count[:, in_order], state[:, in_order]
        self._join_up(data, begins, sizes, np.flatnonzero(owner[1:] == owner[:-1]) + 1, count, state)
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        np.add.at(total, owner, count.T)
        return total

    def _join_up(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, later: np.ndarray, count: np.ndarray, state: np.ndarray) -> None:
        """Corrects ``count`` and the final ``state`` of stretches that go on with a text.

        Each was read as if a phrase began with it.  It is read again from there and from
        where the stretch before ended, until both readings agree, mostly after a few letters."""
        base, owner, target = memoryview(self.base), memoryview(self.owner), memoryview(self.target)
        for language, opening in enumerate(self.opening.tolist() if len(later) else []):
            for k in later.tolist():
                alone, joined, more = self.closed, int(state[language, k - 1]), 0
                for begin in range(int(begins[k]), int(begins[k] + sizes[k]), 64):
                    for c in data[begin : min(begin + 64, begins[k] + sizes[k])].tolist():
                        if alone == joined:
                            break
                        place = base[alone] + c
                        if owner[place] == alone:
                            alone = target[place]
                        else:
                            alone, more = opening[c], more - 1
                        place = base[joined] + c
                        if owner[place] == joined:
                            joined = target[place]
                        else:
                            joined, more = opening[c], more + 1
                    if alone == joined:
                        break
                count[language, k] += more
                if alone != joined:
                    state[language, k] = joined

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        read = [self.read(t or "") for t in texts]
        known = np.array([len(r) > 0 for r in read], bool) & bool(self.languages)
        names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        if known.any():
            own = [r for r, k in zip(read, known, strict=True) if k]
            entropy = self.phrases(own) * np.array(self.bits) / np.array([len(r) for r in own])[:, None]
            best = entropy.argmin(axis=1)
            names[known] = np.array(self.languages, object)[best]
            scores[known] = 1 / np.exp2(entropy.min(axis=1)[:, None] - entropy).sum(axis=1)
        return names.tolist(), scores


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def train(labelled: DataFrame, characters: int = 40_000, documents: int = 200, excerpt: int = 2_000) -> CrossParser:
    """``labelled`` has doc_id, text and lang.  Per language, at most ``characters``
    are learned, from at most ``documents`` documents and ``excerpt`` characters of
    each.  An excerpt starts anywhere in its text, so that openings which many
    documents share aren't all that is learned."""
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    begin = 1 + F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.length("text") - excerpt + 1, F.lit(1))).cast("int")
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "part")
    # Spark keeps only the first rows of a window with such a limit before it shuffles.
    rows = usable.select("lang", "doc_id", F.substring("text", begin, F.lit(excerpt)).alias("part")).withColumn("n", F.row_number().over(drawn))
    samples: dict[str, str] = {}
    for row in sorted(rows.filter(F.col("n") <= documents).collect(), key=lambda r: (r["lang"], r["n"])):
        own = samples.get(row["lang"], "")
        samples[row["lang"]] = f"{own} {_only_letters(row['part'])}"[:characters]
    return CrossParser({k: v for k, v in samples.items() if v.strip()})


def identify(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                names, scores = parser.predict(some.column("text").to_pylist())
                yield pa.record_batch([some.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")
