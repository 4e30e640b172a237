"""Quality classifier: a regularised quadratic discriminant.

Each text is reduced to a few statistics (shares of character classes, word
repetition, lengths), transformed so that they spread evenly.  For either class
of labelled documents the model has a mean and a covariance, which is shrunk
towards the covariance of both classes and towards its own diagonal.  A score is
the probability that follows from the difference of the two log densities; the
Mahalanobis distances in them use Cholesky factors computed once.

Means and covariances are sums over all labelled training documents, taken in
the tasks.  Only these sums, as many as statistics squared, reach the driver.

Defined cases: a null text counts as empty and is scored like any other.
Documents whose label is null or missing don't train.  With labels of one class
only, every score is that class's share; without labels it is 0.5.  Several
labels of one document each count.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.rows import keyed, without
from curata.llm.shingles import word_hashes
from curata.session import new_run_dir

#: Shares of the pooled covariance and of the diagonal in a class's covariance.
POOLED, DIAGONAL = 0.1, 0.02

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:'\"-()?", b"!#$%&*+/<=>@[\\]^_`{|}~"]
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _i, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _i


def _statistics(text: bytes, words: np.ndarray) -> list[float]:
    size, n = max(len(text), 1), max(len(words), 1)
    shares = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=len(_CLASSES) + 1)[: len(_CLASSES)] / size
    _, times = np.unique(words, return_counts=True)
    pairs = np.unique(words[1:] * np.uint64(3) + words[:-1])
    repeated = np.count_nonzero(words[1:] == words[:-1]) / n
    return [
        *np.sqrt(shares),
        np.log1p(len(words)),
        np.log(size / n),
        np.sqrt(repeated),
        np.sqrt(times.max(initial=0) / n),
        np.log((len(times) + 1) / n),
        np.sqrt(1 - len(pairs) / max(len(words) - 1, 1)) if len(words) > 1 else 0.0,
    ]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        rows = [_statistics(t.as_buffer().to_pybytes() if t.is_valid else b"", w) for t, w in zip(texts, word_hashes(texts), strict=True)]
        yield batch.drop_columns(["text"]).append_column("stats", pa.array(rows, pa.list_(pa.float64())))


def document_statistics(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """doc_id, ``keys`` (further whole numbers that tell rows apart) and stats of
    every document, stored in the shared folder."""
    path = f"{new_run_dir(docs.sparkSession, 'quality')}/stats"
    ids = [F.col(c).cast("bigint").alias(c) for c in ("doc_id", *keys)]
    schema = ", ".join(f"{c} bigint" for c in ("doc_id", *keys))
    docs.select(*ids, "text").mapInArrow(_measure, f"{schema}, stats array<double>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class: the sums of (1, x) times its transpose, flattened."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        label = batch.column("label").to_numpy()
        x = np.array(batch.column("stats").to_pylist(), float).reshape(len(batch), -1)
        x = np.column_stack([np.ones(len(x)), x])
        for c in np.unique(label):
            own = x[label == c]
            sums[int(c)] = sums.get(int(c), 0) + own.T @ own
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.ravel() for s in sums.values()], pa.list_(pa.float64()))], ["label", "sums"])


@dataclass
class QualityModel:
    """Prior log odds of class 1, and per class the mean, the inverse Cholesky
    factor of its covariance and the log determinant."""

    odds: float
    classes: list[tuple[np.ndarray, np.ndarray, float]]

    def score(self, x: np.ndarray) -> np.ndarray:
        logit = np.full(len(x), self.odds)
        for sign, (mean, factor, log_det) in zip((-1, 1), self.classes, strict=False):
            logit -= sign * 0.5 * (np.square((x - mean) @ factor.T).sum(axis=1) + log_det)
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def fit(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """``labels`` has doc_id and label (0 or 1) of the training documents."""
    known = labels.select(F.col("doc_id").alias("of"), F.col("label").cast("int").alias("label")).filter("label in (0, 1)")
    sums = stats.join(known, F.col("of") == F.col("doc_id")).select("label", "stats").mapInArrow(_moments, "label int, sums array<double>")
    rows = sums.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("sum")).collect()
    found = {c: np.array([r["sum"] for r in sorted((r for r in rows if r["label"] == c), key=lambda r: r["pos"])]) for c in {r["label"] for r in rows}}
    if len(found) < 2:
        return QualityModel({(): 0.0, (0,): -500.0, (1,): 500.0}[tuple(found)], [])
    grams = [found[c].reshape(int(len(found[c]) ** 0.5), -1) for c in (0, 1)]
    counts, means = [g[0, 0] for g in grams], [g[0, 1:] / g[0, 0] for g in grams]
    scatter = [g[1:, 1:] - n * np.outer(m, m) for g, n, m in zip(grams, counts, means, strict=True)]
    pooled = sum(scatter) / sum(counts)
    classes = []
    for own, n, mean in zip(scatter, counts, means, strict=True):
        cov = (1 - POOLED) * own / n + POOLED * pooled
        cov = (1 - DIAGONAL) * cov + DIAGONAL * np.diag(np.diag(cov)) + 1e-6 * np.eye(len(cov))
        factor = np.linalg.cholesky(cov)
        classes.append((mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())))
    return QualityModel(float(np.log(counts[1] / counts[0])), classes)


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """The ids of ``stats`` and score (0 to 1; higher: label 1 is likelier)."""
    ids = ", ".join(f"{c} bigint" for c in stats.columns if c != "stats")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("stats").to_pylist(), float).reshape(len(batch), -1)
            yield batch.drop_columns(["stats"]).append_column("score", pa.array(model.score(x)))

    return stats.mapInArrow(run, f"{ids}, score double")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of an id falls into one of several equal folds."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, keys: Sequence[str] = ()) -> DataFrame:
    """Scores all documents by a model of four fifths of the labelled ones:
    doc_id, ``keys``, held_out (whether its label can't have trained), score,
    predicted."""
    stats = document_statistics(docs, keys)
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = fit(stats, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score(stats, model).select("doc_id", *keys, held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, all columns, that the classifier accepts."""
    return without(docs, quality_scores(keyed(docs), labels, threshold, ["text_key"]).filter("predicted = 0"))
