"""Quality classifier: a support vector machine on naive Bayes features.

A text's features are its distinct three-byte strings, hashed to fixed buckets. Each is scaled
by the log ratio of its frequency in good and in bad texts, and a linear hinge-loss model is
fitted to them by dual coordinate descent on a bounded sample of labelled texts. Margins are
turned into probabilities by a logistic curve fitted to held-back texts of that sample.

Null and empty texts have no features and get the score of an average margin of zero features.
If the labelled texts are all of one kind or missing, every text gets the same score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.llm.samples import spread
from probelens.llm.texts import Slice, per_text, slices

# Labelled texts that the model is fitted to, and feature buckets.
TRAINING_TEXTS, BUCKETS = 10_000, 1 << 16
THRESHOLD = 0.3


def features(part: Slice) -> list[np.ndarray]:
    """The distinct feature buckets of each text, in order."""
    data = part.data.astype(np.uint32)
    codes = (data[:-2] * 2654435761 + data[1:-1] * 40503 * 65536 + data[2:] * 2246822519) >> np.uint32(16)
    found, seen = [], np.zeros(BUCKETS, bool)
    for a, b in zip(part.offsets.tolist(), part.offsets[1:].tolist(), strict=False):
        own = codes[a : max(a, b - 2)]
        seen[own] = True
        present = np.flatnonzero(seen)
        seen[present] = False
        found.append(present.astype(np.uint16))
    return found


class QualityModel:
    """Bucket weights, and slope and offset of the curve from margins to probabilities."""

    def __init__(self, rows: list[np.ndarray], good: np.ndarray) -> None:
        self.weights, self.slope = np.zeros(BUCKETS), 0.0
        self.offset = float(np.log((good.sum() + 1) / ((~good).sum() + 1)))
        if good.all() or not good.any():
            return
        train = np.arange(len(rows)) % 5 != 0
        if len(set(good[train])) < 2 or len(set(good[~train])) < 2:
            train[:] = True
        self._fit([row for row, own in zip(rows, train, strict=True) if own], good[train])
        rest = ~train if not train.all() else train
        self._calibrate(np.array([self.margin(row) for row, own in zip(rows, rest, strict=True) if own]), good[rest])

    def _fit(self, rows: list[np.ndarray], good: np.ndarray, rounds: int = 12, cost: float = 1.0) -> None:
        """Dual coordinate descent for the hinge loss, one text at a time."""
        counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == kind]), minlength=BUCKETS) + 1.0 for kind in (True, False)]
        ratio = np.log(counts[0] / good.sum()) - np.log(counts[1] / (~good).sum())
        weights, duals = np.zeros(BUCKETS), np.zeros(len(rows))
        values = [ratio[row] / max(1, len(row)) ** 0.5 for row in rows]
        norms = [float(v @ v) for v in values]
        signs, random = np.where(good, 1.0, -1.0), np.random.default_rng(5)
        for _ in range(rounds):
            for i in random.permutation(len(rows)).tolist():
                if norms[i]:
                    gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
                    new = min(max(duals[i] - gradient / norms[i], 0.0), cost)
                    if new != duals[i]:
                        weights[rows[i]] += (new - duals[i]) * signs[i] * values[i]
                        duals[i] = new
        self.weights = weights * ratio

    def _calibrate(self, margins: np.ndarray, good: np.ndarray) -> None:
        """Newton steps of a one-variable logistic regression with a weak pull to a slope of one."""
        beta, x = np.array([1.0, self.offset]), np.stack([margins, np.ones_like(margins)], 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            pull = np.array([0.1, 0.1])
            slope = x.T @ (good - p) - pull * (beta - [1.0, 0.0])
            beta = beta + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope), -2, 2)
        self.slope, self.offset = map(float, beta)

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row].sum()) / max(1, len(row)) ** 0.5

    def score(self, row: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(row) + self.offset, -30, 30))))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
    most: int = TRAINING_TEXTS,
) -> QualityModel:
    """A model fitted to at most ``most`` texts, spread over the rows of ``labels`` (1: good, 0: bad)."""
    known = labels.where(labels[key].isNotNull() & labels[label].isin(0, 1))
    chosen = spread(known.select(F.col(key).alias("chosen"), (F.col(label) == 1).alias("good")), most)
    texts = docs.select(docs[key].alias("own"), docs[text].alias("text"))
    texts = texts.join(F.broadcast(chosen), F.col("own") == F.col("chosen"))
    texts = texts.select(F.struct("own", "good").alias("own"), "text")
    rows = per_text(texts, "own", "text", "features binary", lambda part: [[x.tobytes() for x in features(part)]])
    found = rows.select("own.own", "own.good", "features").toArrow().sort_by("own")
    rows = [np.frombuffer(x, np.uint16) for x in found["features"].to_pylist()]
    return QualityModel(rows, np.array(found["good"].to_pylist(), bool))


def score_quality(docs: DataFrame, model: QualityModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the probability from 0 to 1 that the text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return per_text(docs, key, text, "score double", lambda part: [[shared.value.score(x) for x in features(part)]])


def keep_good(docs: DataFrame, model: QualityModel, *, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with the columns they came with."""
    shared, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(column)):
                good = [shared.value.score(x) >= threshold for x in features(part)]
                yield batch.slice(part.first, part.n).filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
