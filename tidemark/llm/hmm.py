"""Language-model scoring with a hidden Markov model.

Every distinct word of the training texts belongs to one class: each of the most
frequent words forms its own, the others share classes by their ending. The hidden
states emit classes; a class emits its words by their smoothed corpus counts:

    p(text) = p(class sequence | states) * product of p(word | class)

This keeps the model at a fixed size (it is sent to every task) while the counts of
all words, which grow with the corpus, stay in a distributed table and reach the
texts through a join. The model is a proper distribution over token sequences in
which all unseen words of a class count as one further word.

Training is Baum-Welch: tasks run forward-backward over windows of all training
texts, and expected counts are summed across partitions. A bounded sample of texts
warms the model up before that. Scoring runs the scaled forward recursion over each
whole text, from its first token to its end token.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import few_at_a_time, written

END = b""                 # no word is empty, so this marks the end of a text
FLUSH_WORDS = 400_000     # distinct words a task holds before it passes counts on


@dataclass(frozen=True)
class Settings:
    states: int = 8
    own_classes: int = 20_000     # most frequent words with a class of their own
    ending_classes: int = 512     # classes that the other words share
    rounds: int = 2               # Baum-Welch rounds over all training texts
    warm_up_texts: int = 1_000    # bounded sample that the rounds start from
    warm_up_rounds: int = 12
    window: int = 128             # tokens per training window
    seed: int = 11


@dataclass(frozen=True)
class Model:
    start: np.ndarray        # (states,)
    move: np.ndarray         # (states, states)
    emit: np.ndarray         # (classes, states): p(class | state)


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end token; null counts as empty."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    words.append(END)
    return words


def _count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()

    def flush() -> pd.DataFrame:
        out = pd.DataFrame({"token": list(counts.keys()), "n": list(counts.values())})
        counts.clear()
        return out

    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens_of(text))
            if len(counts) >= FLUSH_WORDS:
                yield flush()
    if counts:
        yield flush()


def token_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every token of column ``text``: (token binary, c)."""
    return (texts.select("text").mapInPandas(_count_tokens, "token binary, n long")
            .groupBy("token").agg(F.sum("n").alias("c")))


def _ending_class(token: bytes, own: int, shared: int) -> int:
    return own + crc32(token[-3:]) % shared


def _encoder(own: list[bytes], shared: int):
    """Turns texts into class sequences, and lists the words outside the own classes."""
    known = {token: i for i, token in enumerate(own)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_at_a_time(batches):
            classes, rare, times = [], [], []
            for text in batch["text"]:
                tokens = tokens_of(text)
                ids = [known.get(t, -1) for t in tokens]
                if -1 in ids:
                    others = [t for t, i in zip(tokens, ids) if i < 0]
                    ids = np.array(ids, dtype=np.int32)
                    ids[ids < 0] = [_ending_class(t, len(own), shared) for t in others]
                    others = Counter(others)
                else:
                    ids, others = np.array(ids, dtype=np.int32), {}
                classes.append(ids)
                rare.append(list(others.keys()))
                times.append(list(others.values()))
            yield batch.drop(columns="text").assign(classes=classes, rare=rare, times=times)

    return encode


def _by_length(sequences: list[np.ndarray]):
    """Flat tokens, the start of each sequence, and for each step how many still run.

    Sequences are ordered from long to short, so those that run are always the first."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    flat = np.concatenate([sequences[i] for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    return order, flat, starts, running


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each class sequence, by the scaled forward recursion."""
    if not sequences:
        return np.zeros(0)
    order, flat, starts, running = _by_length(sequences)
    total = np.zeros(len(sequences))
    alpha = np.broadcast_to(model.start, (len(sequences), len(model.start)))
    for t, n in enumerate(running):
        alpha = (alpha[:n] if t == 0 else alpha[:n] @ model.move) * model.emit[flat[starts[:n] + t]]
        scale = alpha.sum(axis=1)
        total[:n] += np.log(scale)
        alpha = alpha / scale[:, None]
    out = np.empty_like(total)
    out[order] = total
    return out


def expected_counts(model: Model, sequences: list[np.ndarray]):
    """Expected starts, moves and emissions of the sequences under the model."""
    _, flat, starts, running = _by_length(sequences)
    k, classes = len(model.start), len(model.emit)
    alphas, emits, scales = [], [], []
    alpha = np.broadcast_to(model.start, (len(sequences), k))
    for t, n in enumerate(running):
        emit = model.emit[flat[starts[:n] + t]]
        alpha = (alpha[:n] if t == 0 else alpha[:n] @ model.move) * emit
        scale = alpha.sum(axis=1, keepdims=True)
        alpha = alpha / scale
        alphas.append(alpha)
        emits.append(emit)
        scales.append(scale)
    gamma = np.empty((len(flat), k))
    moves = np.zeros((k, k))
    beta = np.ones((running[-1], k))
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        gamma[starts[:n] + t] = alphas[t] * beta
        if t:
            ahead = emits[t] * beta / scales[t]
            moves += alphas[t - 1][:n].T @ ahead
            beta = np.ones((running[t - 1], k))
            beta[:n] = ahead @ model.move.T
    emissions = np.stack([np.bincount(flat, gamma[:, s], classes) for s in range(k)], axis=1)
    return gamma[starts].sum(axis=0), moves * model.move, emissions


def _windows(classes, width: int) -> list[np.ndarray]:
    ids = np.asarray(classes, dtype=np.int64)
    return [ids[i:i + width] for i in range(0, len(ids), width)]


def _sum_counts(model: Model, window: int):
    """Expected counts of a partition: a row for each class that occurs, one for each
    state's moves (class -1 - state) and one for the starts (class -1 - states)."""
    k = len(model.start)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, move, emit = np.zeros(k), np.zeros((k, k)), np.zeros(model.emit.shape)
        waiting: list[np.ndarray] = []

        def take() -> None:
            s, m, e = expected_counts(model, waiting)
            start[:] += s
            move[:] += m
            emit[:] += e
            waiting.clear()

        for batch in batches:
            for classes in batch["classes"]:
                waiting.extend(_windows(classes, window))
                if len(waiting) >= 2048:
                    take()
        if waiting:
            take()
        seen = np.flatnonzero(emit.sum(axis=1))
        rows = np.concatenate([emit[seen], move, start[None]])
        keys = np.concatenate([seen, -1 - np.arange(k + 1)])
        yield pd.DataFrame(rows, columns=[f"s{i}" for i in range(k)]).assign(key=keys)

    return run


def _updated(start, move, emit, usual: np.ndarray) -> Model:
    """New parameters from expected counts; ``usual`` (the classes' overall shares)
    serves as a small prior, so that every state can emit every class."""
    emit = emit + 2.0 * usual[:, None]
    move = move + 0.1
    start = start + 0.1
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True),
                 emit / emit.sum(axis=0))


def _first_model(usual: np.ndarray, settings: Settings) -> Model:
    """States that tend to stay, with emissions drawn around the overall shares."""
    k, draw = settings.states, np.random.default_rng(settings.seed)
    emit = usual[:, None] * draw.gamma(1.0, size=(len(usual), k)) + 0.05 * usual[:, None]
    move = np.full((k, k), 0.1 / max(k - 1, 1))
    np.fill_diagonal(move, 0.9)
    return Model(np.full(k, 1 / k), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def train(encoded: DataFrame, usual: np.ndarray, settings: Settings) -> Model:
    """Baum-Welch over the training rows of ``encoded`` (columns row, classes)."""
    model = _first_model(usual, settings)
    # About so many texts, drawn by a hash, and of each the same number of windows, from all places.
    steps = 1 << 30
    share = min(1.0, settings.warm_up_texts / max(encoded.count(), 1))
    sample = encoded.where(F.pmod(F.xxhash64("row"), F.lit(steps)) < int(share * steps)).select("classes")
    pieces = []
    for r in sample.toLocalIterator():
        windows = list(_windows(r["classes"], settings.window))
        pieces += [windows[i] for i in np.unique(np.linspace(0, len(windows) - 1, 20).astype(int))] if windows else []
    for _ in range(settings.warm_up_rounds if pieces else 0):
        model = _updated(*expected_counts(model, pieces), usual)
    k = settings.states
    for _ in range(settings.rounds if pieces else 0):
        summed = (encoded.select("classes")
                  .mapInPandas(_sum_counts(model, settings.window),
                               ", ".join(f"s{i} double" for i in range(k)) + ", key long")
                  .groupBy("key").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(k)])
                  .toPandas().set_index("key"))
        emit = np.zeros((len(usual), k))
        kept = summed[summed.index >= 0]
        emit[kept.index] = kept.to_numpy()
        model = _updated(summed.loc[-1 - k].to_numpy(),
                         summed.loc[[-1 - s for s in range(k)]].to_numpy(), emit, usual)
    return model


def _scorer(model: Model, own_logs: np.ndarray, shared_logs: np.ndarray, own: int):
    """Per text: tokens, tokens with an own class, and what is known without the join."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_at_a_time(batches):
            sequences = [np.asarray(c, dtype=np.int64) for c in batch["classes"]]
            if not sequences:
                continue
            path = log_likelihoods(model, sequences) / math.log(10)
            ends = np.cumsum([len(s) for s in sequences])
            flat = np.concatenate(sequences)
            is_own = flat < own
            parts = np.stack([is_own, np.where(is_own, own_logs[np.minimum(flat, own - 1)], 0.0),
                              np.where(is_own, 0.0, shared_logs[np.maximum(flat - own, 0)])])
            sums = np.add.reduceat(parts, np.concatenate([[0], ends[:-1]]), axis=1)
            yield batch.drop(columns="classes").assign(
                n_tokens=[len(s) for s in sequences], own_known=sums[0].astype("int64"),
                own_log=sums[1], path_log=path - sums[2])

    return run


def score_texts(docs: DataFrame, held_out: Column, settings: Settings = Settings()) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of those not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed token frequencies) and
    score (log10 probability under the hidden Markov model). A null or empty text is
    its end token alone. Repeated rows and ids are scored row by row. With no training
    text at all, every token is unseen and both scores stay finite.
    """
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    counts = written(token_counts(rows.where(~F.col("held_out"))), "token-counts")
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    n_all, n_distinct = int(size[0]), int(size[1])
    top = counts.orderBy(F.desc("c"), "token").limit(settings.own_classes).collect()
    own = [bytes(r["token"]) for r in top] or [END]
    own_counts = np.array([r["c"] for r in top] or [0], dtype=float)

    # Words and occurrences in each shared class, over the whole table of counts.
    known, shared = set(own), settings.ending_classes

    def by_ending(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, kinds = np.zeros(shared), np.zeros(shared)
        for batch in batches:
            for token, c in zip(batch["token"], batch["c"]):
                if token not in known:
                    g = _ending_class(token, 0, shared)
                    n[g] += c
                    kinds[g] += 1
        yield pd.DataFrame({"g": np.arange(shared), "n": n, "kinds": kinds})

    shared_sizes = np.zeros((2, shared))
    for r in (counts.mapInPandas(by_ending, "g int, n double, kinds double")
              .groupBy("g").agg(F.sum("n"), F.sum("kinds")).collect()):
        shared_sizes[:, r[0]] = r[1], r[2]
    shared_totals = shared_sizes.sum(axis=0) + 1
    usual = np.concatenate([own_counts + 1, shared_totals])
    usual /= usual.sum()

    encoded = written(
        # Ids travel as text: pandas would turn them into floating point beside a null.
        rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "held_out", "text")
        .mapInPandas(_encoder(own, shared), "row long, doc_id string, held_out boolean, "
                     "classes array<int>, rare array<binary>, times array<int>"), "encoded-texts")
    model = train(encoded.where(~F.col("held_out")), usual, settings)

    # The words outside the own classes meet their counts in a join.
    rare = (encoded.select("row", F.arrays_zip("rare", "times").alias("word"))
            .select("row", F.explode("word").alias("word"))
            .select("row", F.col("word.rare").alias("token"), F.col("word.times").alias("times"))
            .join(counts, "token")
            .groupBy("row").agg(F.sum("times").alias("rare_known"),
                                F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("rare_log")))
    texts = encoded.select("row", "doc_id", "held_out", "classes").mapInPandas(
        _scorer(model, np.log10(own_counts + 1), np.log10(shared_totals), len(own)),
        "row long, doc_id string, held_out boolean, n_tokens long, own_known long, "
        "own_log double, path_log double")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return texts.join(rare, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "held_out", "n_tokens",
        (F.when(F.lit(n_all > 0), F.col("own_known")).otherwise(0)
         + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("own_log") + rare_log
         - F.col("n_tokens") * math.log10(n_all + n_distinct + 1)).alias("base_score"),
        (F.col("path_log") + rare_log).alias("score"))
