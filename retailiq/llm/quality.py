"""Document quality scores learned from preferences between documents (Bradley-Terry).

A document's worth is a weighted sum of features of its whole text. The chance that
one document is preferred to another is the logistic function of the difference of
their worths, so the weights are fitted by logistic loss on feature differences.
The threshold is a quantile of the worths; scores are scaled so that it lies at ACCEPT.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.llm.sampling import hash_sample
from retailiq.llm.shingles import separated_blocks, word_hashes
from retailiq.llm.storage import bound_batches

ACCEPT = 0.7
SAMPLE_ROWS = 20_000
PAIRS = 200_000
FEATURES = 14

_kind = np.full(256, 6, dtype=np.int64)  # 6: part of a character outside ASCII
_kind[:128] = 5  # other marks
_kind[ord("a") : ord("z") + 1] = 0
_kind[ord("A") : ord("Z") + 1] = 1
_kind[ord("0") : ord("9") + 1] = 2
_kind[[0x20, *range(0x09, 0x0E)]] = 3
_kind[[ord(c) for c in ".,;:?'\"()-"]] = 4


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES numbers per text, whatever texts lie beside it; an empty or null text has zeros."""
    out = []
    for _, data, at in separated_blocks(texts):
        rows, length = len(at) - 1, np.diff(at) - 1
        row = np.repeat(np.arange(rows), length + 1)
        counts = np.bincount(row * 7 + _kind[data], minlength=rows * 7).reshape(rows, 7)
        counts[:, 3] -= 1  # the space after the text
        starts, ends, words = word_hashes(data)
        of = row[starts] if len(starts) else starts
        n = np.bincount(of, minlength=rows)
        per = np.maximum(n, 1)
        ends_in_mark = np.bincount(of, weights=_kind[data[ends - 1]] == 5, minlength=rows) / per
        repeated = np.zeros((2, rows))
        for k, gap in enumerate((1, 2)):
            same = (words[gap:] == words[:-gap]) & (of[gap:] == of[:-gap])
            repeated[k] = np.bincount(of[gap:], weights=same, minlength=rows) / per
        short = np.bincount(of, weights=ends - starts <= 3, minlength=rows) / per
        capital = np.bincount(of, weights=_kind[data[starts]] == 1, minlength=rows) / per
        shares = counts / np.maximum(length, 1)[:, None]
        out.append(np.column_stack([shares, ends_in_mark, *repeated, short, capital, np.log1p(n) / 10, np.minimum(length / per, 50) / 10]))
    return np.concatenate(out) if out else np.zeros((0, FEATURES))


@dataclass
class PairwiseRanker:
    """Weights of the features, and how worths become scores."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float

    def worth(self, features: np.ndarray) -> np.ndarray:
        # Summed row by row: a matrix product may round differently with the number of rows.
        return (np.clip((features - self.centre) / self.spread, -8, 8) * self.weights).sum(axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; ACCEPT at the threshold."""
        above = self.worth(features) - self.threshold
        score = 1 / (1 + np.exp(-np.clip(self.slope * above + np.log(ACCEPT / (1 - ACCEPT)), -500, 500)))
        return np.where(above >= 0, np.maximum(score, ACCEPT), score)


def fit_ranker(features: np.ndarray, good: np.ndarray, seed: int = 7) -> PairwiseRanker:
    """Fit to pairs of a good and another document. With only one kind of document every score is ACCEPT."""
    flat = PairwiseRanker(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0, 0.0)
    if good.all() or not good.any():
        return flat
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.clip((features - centre) / spread, -8, 8)
    rng = np.random.default_rng(seed)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    difference = x[rng.choice(better, PAIRS)] - x[rng.choice(worse, PAIRS)]
    weights = np.zeros(FEATURES)
    for _ in range(25):  # Newton's method on the logistic loss with a small ridge
        p = 1 / (1 + np.exp(-np.clip(difference @ weights, -500, 500)))
        slope = difference.T @ (p - 1) / PAIRS + 1e-3 * weights
        curve = (difference * (p * (1 - p))[:, None]).T @ difference / PAIRS + 1e-3 * np.eye(FEATURES)
        weights -= np.linalg.solve(curve, slope)
    worth = x @ weights
    # The quantile from which most documents are told apart rightly; between two worths, their middle.
    order = np.argsort(worth, kind="stable")
    right = np.concatenate([[0], np.cumsum(~good[order])]) + np.concatenate([np.cumsum(good[order][::-1])[::-1], [0]])
    best = np.flatnonzero(right == right.max())
    cut = int(best[len(best) // 2])
    ranked = worth[order]
    threshold = float((ranked[max(cut - 1, 0)] + ranked[min(cut, len(ranked) - 1)]) / 2)
    offset, slope = np.log(ACCEPT / (1 - ACCEPT)), 1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * (worth - threshold) + offset, -500, 500)))
        step = ((p - good) @ (worth - threshold) + 1e-3 * slope) / (((p * (1 - p)) @ (worth - threshold) ** 2) + 1e-3)
        slope = float(np.clip(slope - step, slope / 2, slope * 2))
    return PairwiseRanker(centre, spread, weights, threshold, slope)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_features(batch.column(1))
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * FEATURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], ["good", "features"])


def learn_quality(docs: DataFrame, labels: DataFrame) -> PairwiseRanker:
    """Fit to the labelled documents: `labels` has (doc_id, quality), 1 for good ones.

    Uses all of them, or about SAMPLE_ROWS chosen by a hash of the id if there are more.
    """
    bound_batches(docs.sparkSession)
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = F.broadcast(hash_sample(known, "doc_id", SAMPLE_ROWS))
    rows = docs.select("doc_id", "text").join(known, "doc_id").select((F.col("quality") == 1).alias("good"), "text")
    found = rows.mapInArrow(_features, "good boolean, features array<double>").toArrow()
    features = found.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
    return fit_ranker(features, found.column("good").to_numpy().astype(bool))


def _score(model: PairwiseRanker) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(model.score(text_features(batch.column(batch.num_columns - 1))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], score], [*batch.schema.names[:-1], "score"])

    return run


def score_quality(docs: DataFrame, model: PairwiseRanker) -> DataFrame:
    """(doc_id, score) for each row of `docs`, null and empty texts included; ids may be null or repeat."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")


def _keep(model: PairwiseRanker, text_at: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_features(batch.column(text_at))) >= ACCEPT))

    return run


def keep_good(docs: DataFrame, model: PairwiseRanker) -> DataFrame:
    """The rows of `docs`, all columns, whose score is ACCEPT or more."""
    bound_batches(docs.sparkSession)
    return docs.mapInArrow(_keep(model, docs.columns.index("text")), docs.schema)
