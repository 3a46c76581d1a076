"""Quality scores from word vectors and a small neural network.

Words get vectors by random indexing: each word has a fixed sparse random index
vector, and the vector of a frequent word also gathers the index vectors of its
neighbours. A text is described by the mean of its words' vectors and by the mean
product of neighbouring ones, which shows repetition. A network with one hidden layer
turns that into a probability, whose temperature is set on texts it was not fitted to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written

PIECE = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


@dataclass(frozen=True)
class Settings:
    sample: int = 20_000        # labelled texts that the network is fitted to, at most
    words: int = 20_000         # frequent words with a vector of their own
    counted: int = 500_000      # different words that a task counts before it hands them on
    hashed: int = 8_192         # index vectors that all other words share
    dims: int = 32
    nonzero: int = 4            # entries of an index vector that are not 0
    reach: int = 2              # neighbours on each side that shape a word's vector
    hidden: int = 32
    epochs: int = 60
    rate: float = 0.004
    seed: int = 5


@dataclass(frozen=True)
class WordVectors:
    words: dict[str, int]
    table: np.ndarray           # (words + hashed, dims)


@dataclass(frozen=True)
class Network:
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1)
        return 1 / (1 + np.exp(-np.clip((hidden @ self.w2 + self.b2) / self.temperature, -30, 30)))


def _index_vectors(n: int, settings: Settings) -> np.ndarray:
    draw = np.random.default_rng(settings.seed)
    out = np.zeros((n, settings.dims), dtype=np.float32)
    for i in range(settings.nonzero):
        out[np.arange(n), draw.integers(0, settings.dims, n)] = 1 - 2 * (i % 2)
    return out


def _ids(text: str | None, words: dict[str, int], hashed: int) -> list[int]:
    """Table rows of a text's pieces; a word without its own row takes a hashed one."""
    n = len(words)
    return [i if (i := words.get(p, -1)) >= 0 else n + crc32(p.encode("utf-8", "replace")) % hashed
            for p in PIECE.findall(text or "")]


def fit_vectors(docs: DataFrame, settings: Settings) -> WordVectors:
    """Random indexing over the texts of ``docs``; sums are made across partitions."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(PIECE.findall(text or ""))
                if len(seen) > settings.counted:
                    yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    top = (docs.select("text").mapInPandas(count, "word string, n long").groupBy("word")
           .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(settings.words).collect())
    words = {r["word"]: i for i, r in enumerate(top)}
    index = _index_vectors(len(words) + settings.hashed, settings)

    gap = np.full(settings.reach, len(index))             # between texts, so that they don't touch
    padded = np.concatenate([index, np.zeros((1, settings.dims), dtype=np.float32)])
    columns = [f"d{i}" for i in range(settings.dims)]

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(words), settings.dims))

        def add(ids: np.ndarray) -> None:
            own = np.flatnonzero(ids < len(words))         # never within ``reach`` of an end
            own = own[np.argsort(ids[own], kind="stable")]
            kinds, starts = np.unique(ids[own], return_index=True)
            if len(own):
                around = sum(padded[ids[own + far]] for far in range(-settings.reach, settings.reach + 1) if far)
                total[kinds] += np.add.reduceat(around, starts, axis=0)

        for batch in batches:
            held, size = [gap], 0
            for text in batch["text"]:
                ids = np.array(_ids(text, words, settings.hashed), dtype=np.int64)
                held += [ids, gap]
                size += len(ids)
                if size > 200_000:
                    add(np.concatenate(held))
                    held, size = [gap], 0
            add(np.concatenate(held))
        seen = np.flatnonzero(np.abs(total).sum(axis=1))
        if len(seen):
            yield pd.DataFrame(total[seen], columns=columns).assign(word=seen)[["word", *columns]]

    gathered = (docs.select("text")
                .mapInPandas(neighbours, "word long, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    around = np.zeros((len(index), settings.dims), dtype=np.float32)
    around[gathered["word"]] = gathered[columns]
    length = np.linalg.norm(around, axis=1, keepdims=True)
    return WordVectors(words, index + 2 * around / np.maximum(length, 1e-6))


def pooled(texts, vectors: WordVectors, hashed: int) -> np.ndarray:
    """One row of features for each text; zeros for a text without words."""
    dims = vectors.table.shape[1]
    out = np.zeros((len(texts), 2 * dims + 1), dtype=np.float64)
    for row, text in enumerate(texts):
        ids = np.array(_ids(text, vectors.words, hashed), dtype=np.int64)
        if not len(ids):
            continue
        total, products = np.zeros(dims), np.zeros(dims)
        for i in range(0, len(ids), 50_000):      # neighbours across the cut are kept
            own = vectors.table[ids[i:i + 50_001]]
            total += own[:50_000].sum(axis=0)
            products += np.einsum("ij,ij->j", own[:-1], own[1:])
        out[row, :dims] = total / len(ids)
        out[row, dims:-1] = products / len(ids)
        out[row, -1] = np.log1p(len(ids))
    return out


def fit_network(x: np.ndarray, y: np.ndarray, settings: Settings) -> Network:
    """Adam on four fifths of the rows; the temperature is chosen on the others."""
    draw = np.random.default_rng(settings.seed)
    order = draw.permutation(len(x))
    apart, fit = order[:len(x) // 5], order[len(x) // 5:]
    mean, scale = x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-3
    z = (x - mean) / scale
    params = [draw.normal(0, z.shape[1] ** -0.5, (z.shape[1], settings.hidden)),
              np.zeros(settings.hidden), draw.normal(0, 0.1, settings.hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(settings.epochs):
        rows = draw.permutation(fit)
        for i in range(0, len(rows), 128):
            own = rows[i:i + 128]
            hidden = np.tanh(z[own] @ params[0] + params[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ params[2] + params[3], -30, 30)))
                     - y[own]) / len(own)
            back = error[:, None] * params[2] * (1 - hidden ** 2)
            slopes = [z[own].T @ back + 1e-4 * params[0], back.sum(axis=0),
                      hidden.T @ error + 1e-4 * params[2], error.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= settings.rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    network = Network(mean, scale, params[0], params[1], params[2], float(params[3][0]), 1.0)

    def loss(temperature: float) -> float:
        p = np.clip(Network(*(getattr(network, f) for f in ("mean", "scale", "w1", "b1", "w2", "b2")),
                            temperature).probability(x[apart]), 1e-9, 1 - 1e-9)
        return float(-np.mean(np.where(y[apart] == 1, np.log(p), np.log(1 - p))))

    best = min(np.geomspace(0.5, 8, 25), key=loss) if len(apart) else 1.0
    return Network(network.mean, network.scale, network.w1, network.b1, network.w2, network.b2,
                   float(best))


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()):
    """Fit word vectors to all texts, and the network to a bounded sample of the labelled ones.

    ``labels`` has doc_id and quality (0 or 1; other rows are left out). Returns None
    when no labelled text exists."""
    chosen = (labels.where("quality in (0, 1) and doc_id is not null")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample))
    sample = written(docs.select("doc_id", "text")
                     .join(F.broadcast(chosen), "doc_id"), "quality-sample")   # ``sample`` rows at most
    if sample.isEmpty():
        return None
    vectors = fit_vectors(docs, settings)
    dims = 2 * settings.dims + 1

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "x": list(pooled(batch["text"], vectors, settings.hashed))})

    rows = (sample.mapInPandas(describe, "doc_id long, quality int, x array<double>")
            .toPandas().sort_values("doc_id"))
    x = np.stack(rows["x"].to_numpy()).reshape(len(rows), dims)
    return vectors, fit_network(x, rows["quality"].to_numpy(dtype=float), settings)


def score(docs: DataFrame, model, settings: Settings = Settings()) -> DataFrame:
    """Probability that each text of ``docs`` (doc_id, text) is of good quality.

    Returns doc_id and score. A null or empty text is scored as a text without words.
    Without a model (no labels to learn from) every score is 0.5."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = (model[1].probability(pooled(batch["text"], model[0], settings.hashed))
                 if model else np.full(len(batch), 0.5))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": p})

    # Ids travel as text: pandas would turn them into floating point beside a null.
    return (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, score double")
            .withColumn("doc_id", F.col("doc_id").cast("long")))
