"""Whitening and vector codes against plain numpy, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import vector_codes, whitening

# The last three columns clash with names that the operators use inside or in their results.
SCHEMA = "vec_id long, embedding array<float>, label int, code string, entry string, deviation string"


def rows(n: int = 300, length: int = 8) -> list[tuple]:
    draw = np.random.default_rng(5)
    spread = np.diag(np.linspace(3, 0.2, length)) @ np.linalg.qr(draw.standard_normal((length, length)))[0]
    vectors = (draw.standard_normal((n, length)) @ spread + 7).astype(np.float32).tolist()
    out = [(i, v, i % 3 if i % 5 else None, "a", "b", "c") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * (length - 1) + [None], [math.nan] * length, [math.inf] + [0.0] * (length - 1), [1.0, 2.0]]
    out += [(n + i, v, 1, None, None, None) for i, v in enumerate(odd)]
    # A third of all rows is the same vector, one row occurs twice, and one has no id.
    return out + [(2 * n + i, vectors[3], 2, "a", None, None) for i in range(n // 2)] + [out[1], (None, vectors[2], None, *"xyz")]


def kept(steps: int, length: int = 8) -> list[tuple]:
    found = [(r[0], r[1], r[2]) for r in rows() if r[1] and len(r[1]) == length
             and all(c is not None and math.isfinite(c) for c in r[1])]
    return [(i, np.floor(np.array(v, dtype=np.float64) * steps).astype(np.int64), label) for i, v, label in found]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(6).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [2, 2, 2, 1, 1, 0], [1, 1 - 1e-9, 1 - 2e-9, 1e-6, 1e-12, 0], [3, 0, 0, 0, 0, 0]])
def test_leading_components(values):
    q = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))[0]
    matrix = q @ np.diag(values).astype(float) @ q.T * 1e5
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 4)
    expected = [v * 1e5 for v in values[:4] if v > 1e-13]
    assert found == pytest.approx(expected, rel=1e-8, abs=1e-9)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(found)), abs=1e-12)
    assert matrix @ vectors == pytest.approx(vectors * found, abs=1e-8)


def test_components_of_special_matrices():
    assert whitening.leading_components(np.zeros((3, 3)), 4)[0].size == 0
    for matrix in (np.eye(5), np.array([[2.0]]), np.array([[2.0, 1], [1, 2]]), np.ones((4, 4))):
        found, vectors = whitening.leading_components(matrix, 4)
        assert matrix @ vectors == pytest.approx(vectors * found)


def test_whitening(vectors, empty):
    found, model = whitening.whiten(vectors, steps=256)
    every = kept(256)
    x = np.unique(np.stack([v for _, v, _ in every]), axis=0).astype(float)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.count == len(x) and model.sums.tolist() == x.sum(axis=0).tolist()
    assert model.variances == pytest.approx(values[::-1][:4])
    assert model.total_variance == pytest.approx(values.sum()) and model.identity_error < 1e-9
    result = found.collect()
    assert sorted((str(r.vec_id), r.deviation) for r in result) == sorted(
        (str(i), int(((len(x) * v - x.sum(axis=0).astype(int)) ** 2).sum())) for i, v, _ in every)
    by_id = {i: v for i, v, _ in every}
    for r in result:
        place = (by_id[r.vec_id] - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.abs(r.whitened) == pytest.approx(np.abs(place), abs=1e-8)
    found, model = whitening.whiten(empty)
    assert model is None and found.count() == 0 and found.columns == ["vec_id", "whitened", "deviation"]
    same, model = whitening.whiten(vectors.where("vec_id >= 600"))
    assert len(model.variances) == 0 and {tuple(r.whitened) for r in same.collect()} == {()}


def test_deviation_beyond_a_long_is_null(spark):
    large = spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 1.0]), (3, [0.0, 0.5])], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.deviation is None for r in whitening.whiten(large)[0].collect()} == {1: True, 2: True, 3: False}


def lloyd(every: list[tuple], parts: int, entries: int, rounds: int) -> tuple[np.ndarray, dict]:
    """Codebooks and codes by the definition, one part and one entry at a time."""
    ordered = sorted(every, key=lambda r: (r[0] is None, r[0] or 0, r[1].tolist()))
    books, width = [], len(every[0][1]) // parts
    for p in range(parts):
        own = [r[1][p * width:(p + 1) * width] for r in every]
        book = [r[1][p * width:(p + 1) * width] for r in ordered[:entries]]
        nearest = lambda v: min(range(len(book)), key=lambda e: (int(((v - book[e]) ** 2).sum()), e))
        for _ in range(rounds):
            members: dict[int, list] = {}
            for v in own:
                members.setdefault(nearest(v), []).append(v)
            for e, vs in members.items():
                book[e] = np.sum(vs, axis=0) // len(vs)
        books.append((np.array(book), [nearest(v) for v in own]))
    codes = ["".join(f"{books[p][1][i]:02x}" for p in range(parts)) for i in range(len(every))]
    errors = [sum(int(((r[1][p * width:(p + 1) * width] - books[p][0][books[p][1][i]]) ** 2).sum())
                  for p in range(parts)) for i, r in enumerate(every)]
    return np.stack([b for b, _ in books]), sorted(zip([str(r[0]) for r in every], codes, errors))


@pytest.mark.parametrize("entries", [20, 256])
def test_vector_codes(vectors, entries):
    found, codebooks = vector_codes.compress(vectors, entries=entries)
    expected, codes = lloyd(kept(1024), 4, entries, 4)
    assert codebooks.tolist() == expected.tolist()
    assert sorted((str(r.vec_id), r.code, r.error) for r in found.collect()) == codes


def test_vector_codes_of_few_rows(vectors, empty):
    found, codebooks = vector_codes.compress(empty)
    assert found.count() == 0 and found.columns == ["vec_id", "label", "code", "error"] and codebooks.size == 0
    found, codebooks = vector_codes.compress(vectors.where("vec_id in (7, 9)"))
    assert {(r.vec_id, r.code, r.error) for r in found.collect()} == {(7, "00000000", 0), (9, "01010101", 0)}
    with pytest.raises(ValueError):
        vector_codes.compress(vectors, parts=3)


def test_large_components_have_exact_distances():
    parts, entries = np.array([[3_000_000_001, 0]]), np.array([[3_000_000_003, 0], [3_000_000_000, 0], [3_000_000_002, 0]])
    assert [x.tolist() for x in vector_codes.nearest(parts, entries)] == [[1], [1]]


def test_only_changed_members_move(vectors, monkeypatch):
    """Members that keep their entry are written in place, never dealt out again."""
    plans, written = [], vector_codes.written
    monkeypatch.setattr(vector_codes, "written", lambda df, purpose, by=None: (
        plans.append((purpose, df._jdf.queryExecution().optimizedPlan().toString())), written(df, purpose, by))[1])
    vector_codes.compress(vectors, entries=20)
    placed = [plan for purpose, plan in plans if purpose == "code-members"]
    arrivals = [plan for purpose, plan in plans if purpose == "code-arrivals"]
    assert len(placed) == 3 and not any("Repartition" in plan for plan in placed)
    assert len(arrivals) == 4 and all("Repartition" in plan and "moved" in plan for plan in arrivals)
    assert vectors.where(F.col("vec_id").isNull()).count() == 1
