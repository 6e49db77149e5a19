"""Language identification by averaged embeddings of hashed subwords and a linear softmax.

Subwords are runs of 2 to 4 bytes of the lower-cased text. A text's vector is the
mean of their embeddings, trained by stochastic gradient descent. As both the mean
and the output layer are linear, a trained model folds into one small table of
class scores per subword, and a text's scores are the mean of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.llm.sampling import hash_sample
from retailiq.llm.shingles import text_blocks
from retailiq.llm.storage import bound_batches

BUCKETS = 1 << 13
SIZES = (2, 3, 4)
WIDTH = 16
EPOCHS = 6
SAMPLE_ROWS = 4_000
PRECISION = 0.99
UNKNOWN = "und"

_lower = np.arange(256, dtype=np.uint32)
_lower[ord("A") : ord("Z") + 1] += 32
_letter = np.zeros(256, dtype=bool)
_letter[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True


def _subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """The bucket of the subword that starts at each byte, for each size."""
    low = _lower[data]
    value = low.copy()
    for size in range(2, max(SIZES) + 1):
        value = value[:-1] * np.uint32(0x01000193) + low[size - 1 :]
        if size in SIZES:
            yield ((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)).astype(np.int64)


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of each bucket in a text: at most BUCKETS numbers, however long it is."""
    for batch in batches:
        for first, data, at in text_blocks(batch.column(1)):
            found = list(_subwords(data))
            buckets, shares = [], []
            for a, b in zip(at[:-1], at[1:]):
                counts = np.bincount(np.concatenate([*(v[a : max(a, b - size + 1)] for v, size in zip(found, SIZES))]), minlength=BUCKETS)
                own = np.flatnonzero(counts)
                buckets.append(own.astype(np.int32))
                shares.append((counts[own] / max(1, counts.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(buckets)), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["lang", "buckets", "shares"])


@dataclass
class LanguageModel:
    """Class scores per subword bucket; `least` is the probability from which a prediction is accepted."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        n = len(self.languages)
        out = []
        for _, data, at in text_blocks(texts):
            total, count = np.zeros((len(at) - 1, n)), np.zeros(len(at) - 1)
            for buckets, size in zip(_subwords(data), SIZES):
                last = np.maximum(at[:-1], at[1:] - size + 1)
                for k in range(n):  # sums over each text without what crosses into the next one
                    sums = np.concatenate([[0.0], np.cumsum(self.table[k][buckets], dtype=np.float64)])
                    total[:, k] += sums[np.minimum(last, len(buckets))] - sums[np.minimum(at[:-1], len(buckets))]
                count += last - at[:-1]
            z = total / np.maximum(count, 1)[:, None] + self.bias
            z = np.exp(z - z.max(axis=1, keepdims=True))
            out.append(z / z.sum(axis=1, keepdims=True))
        return np.concatenate(out) if out else np.zeros((0, n))


def fit_language(rows: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 11) -> LanguageModel:
    """Train on (language, buckets, shares); every fifth row calibrates probabilities and the rejection limit.

    Without any row the model knows no language, and every text is UNKNOWN.
    """
    languages = sorted({r[0] for r in rows})
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((len(languages), BUCKETS)), np.zeros(len(languages)), 0.0)
    rng = np.random.default_rng(seed)
    target = np.array([languages.index(r[0]) for r in rows])
    held = np.arange(len(rows)) % 5 == 4
    classes = [own for k in range(len(languages)) if len(own := np.flatnonzero((target == k) & ~held))]
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    output, bias = np.zeros((WIDTH, len(languages))), np.zeros(len(languages))
    steps = EPOCHS * max(1000, len(rows))
    for step in range(steps):
        own = classes[step % len(classes)]
        k = own[rng.integers(len(own))]
        _, buckets, shares = rows[k]
        rate = 1 - step / steps
        vector = shares @ embedding[buckets]
        z = vector @ output + bias
        p = np.exp(z - z.max())
        error = p / p.sum()
        error[target[k]] -= 1
        back = output @ error
        output -= 2 * rate * np.outer(vector, error)
        bias -= 0.1 * rate * error
        embedding[buckets] -= 20 * rate * shares[:, None] * back
    table = embedding @ output
    z = np.array([r[2] @ table[r[1]] + bias for r, h in zip(rows, held) if h]).reshape(-1, len(languages))
    truth = target[held]

    def chances(heat: float) -> np.ndarray:
        e = np.exp(heat * (z - z.max(axis=1, keepdims=True)))
        return e / e.sum(axis=1, keepdims=True)

    loss = {heat: -np.log(chances(heat)[np.arange(len(z)), truth] + 1e-9).mean() for heat in 2.0 ** np.arange(-12, 4, 0.5)} if len(z) else {1.0: 0}
    heat = min(loss, key=loss.get)
    best, right = chances(heat).max(axis=1), z.argmax(axis=1) == truth
    order = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1))
    # Multiples of a power of two add up without rounding, so a text's score doesn't depend on the texts beside it.
    exact = np.round(np.ascontiguousarray((heat * table).T) * 2**20) / 2**20
    return LanguageModel(languages, exact, heat * bias, float(best[order[good[-1]]]) if len(good) else 1.0)


def learn_language(docs: DataFrame) -> LanguageModel:
    """Fit to the texts of `docs` with a language: all, or about SAMPLE_ROWS chosen by a hash of the id."""
    bound_batches(docs.sparkSession)
    known = hash_sample(docs.where("lang is not null and text is not null").select("doc_id", "lang", "text"), "doc_id", SAMPLE_ROWS)
    found = known.select("lang", "text").mapInArrow(_histograms, "lang string, buckets array<int>, shares array<float>").toArrow()
    columns = [found.column(k).combine_chunks() for k in ("lang", "buckets", "shares")]
    lists = [np.split(c.flatten().to_numpy(), (c.offsets.to_numpy() - c.offsets[0].as_py())[1:-1]) for c in columns[1:]]
    return fit_language([row for row in zip(columns[0].to_pylist(), *lists) if len(row[1])])


def _has_letter(texts: pa.Array) -> np.ndarray:
    plain = [np.add.reduceat(np.append(_letter[data], False).astype(np.int64), at[:-1]) * (np.diff(at) > 0) for _, data, at in text_blocks(texts)]
    found = np.concatenate([np.zeros(0, np.int64), *plain]) > 0
    for k in np.flatnonzero(~found):
        found[k] = any(c.isalpha() for c in texts[int(k)].as_py() or "")
    return found


def _predict(model: LanguageModel) -> Callable:
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                if not model.languages:
                    n = batch.num_rows
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([UNKNOWN] * n), pa.array(np.zeros(n)), pa.array(np.zeros(n, bool))], ["doc_id", "lang_pred", "score", "accepted"])
                    continue
                p, letters = model.probabilities(batch.column(1)), _has_letter(batch.column(1))
                best = np.where(letters, p.argmax(axis=1), len(names) - 1)
                score = np.where(letters, p.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(letters & (score >= model.least))], ["doc_id", "lang_pred", "score", "accepted"])

    return run


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for each row of `docs`.

    A null text or one without any letter is UNKNOWN with score 0. `accepted` is
    false where the model isn't sure enough to reach PRECISION on held-out texts.
    """
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_predict(model), "doc_id long, lang_pred string, score double, accepted boolean")
