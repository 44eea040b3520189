"""Operators on embeddings against plain loops over all pairs, on small made-up vectors
with repeated, null, zero, short and non-finite ones among them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.llm import hard_negatives as mining
from tidemark.llm import vector_links as links
from tidemark.llm.hard_negatives import hard_negatives
from tidemark.llm.vector_links import least_collisions, linked_vectors
from tidemark.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
NONE = [None, [], [0.0] * 12, [None] * 12, [math.nan] + [0.5] * 11, [math.inf] + [0.5] * 11, [1.0, 2.0]]


def made_up(count: int, seed: int = 1) -> list[tuple]:
    """Vectors of twelve dimensions: some near others, some repeated, some that can't count."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((count, 12))
    for k in range(0, count, 3):
        x[k] = x[k // 2] + 0.1 * rng.standard_normal(12) * rng.random()
    x[count // 2:count // 2 + 9] = x[1]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    rows = [(k, v.tolist(), int(rng.integers(3)), "x") for k, v in enumerate(x)]
    return rows + [(count + k, v, 1, "x") for k, v in enumerate(NONE)]


def sound(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == 12 and all(v is not None and math.isfinite(v) for v in r[1])]


@pytest.mark.parametrize("size", [64, 1024])
def test_linked_vectors_are_those_of_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(links, "ROWS", size)
    rows = made_up(300)
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    good = [r for r in sound(rows) if any(r[1])]
    x = np.array([r[1] for r in good], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.9
    ids = np.array([r[0] for r in good])
    label = ids.copy()
    for _ in ids:
        label = np.array([label[c].min() for c in close])
    assert len(got) == len(rows)
    found = sum(got[i].n_links for i in ids.tolist())
    assert 0.99 * (close.sum() - len(ids)) <= found <= close.sum() - len(ids)
    assert np.mean([got[i].component_id == c for i, c in zip(ids.tolist(), label.tolist())]) > 0.99
    alone = {r[0] for r in rows} - set(ids.tolist())
    assert len(alone) == len(NONE) and all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in alone)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_pairs_at_the_limit_are_found():
    """Pairs with a cosine of just 0.9 share enough windows as often as was asked for."""
    rng = np.random.default_rng(3)
    a, b = rng.standard_normal((2, 20000, 24))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    half = links.REACH * math.sqrt(0.2)
    lines = rng.standard_normal((24, links.LINES))
    assert ((np.abs(a @ lines - b @ lines) <= half).sum(axis=1) >= least_collisions()).mean() > links.RECALL - 0.002
    k = 500
    near = set(zip(*(x.tolist() for x in links.colliding(b[:k], links._sorted_block(a[:k].tobytes(), k), half))))
    apart = np.abs((b[:k] @ links._lines(24))[:, None] - (a[:k] @ links._lines(24))[None]) <= half
    assert near == set(zip(*(x.tolist() for x in np.nonzero(apart.sum(axis=2) >= least_collisions()))))


def test_whitened_values_match_a_plain_covariance(spark):
    rows = made_up(200, seed=5)
    got = whiten(spark.createDataFrame(rows + rows[:5], SCHEMA)).collect()
    good = sound(rows) + sound(rows[:5])
    x = {r[0]: np.floor(256 * np.array(r[1])).astype(np.int64) for r in good}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert len(got) == 4 * len(good)
    for r in got:
        z = (x[r.vec_id] - total / n) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        assert r.n == n and int(r.deviation) == sum(int(v) ** 2 for v in n * x[r.vec_id] - total)
        assert abs(abs(r.whitened) - abs(z)) < 1e-9 and abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], 0, "x"), (None, [0.5, 0.25], None, "x")], SCHEMA)
    got = whiten(one).collect()
    assert len(got) == 4 and {r.whitened for r in got} == {None} and {r.n for r in got} == {1}
    nothing = one.where("vec_id = 5")
    assert whiten(nothing).count() == linked_vectors(nothing).count() == hard_negatives(nothing, nothing).count() == 0


def test_scores_by_tables_are_inner_products():
    rng = np.random.default_rng(7)
    for largest in (1, 2, 300, 1 << 21):
        x, y = rng.integers(-largest, largest, (40, 13)), rng.integers(-largest, largest, (6, 13))
        assert (mining.scores(mining.bit_planes(x), mining.subset_sums(y)) == x @ y.T).all()


@pytest.mark.parametrize("size", [16, 4096])
def test_hard_negatives_match_a_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(mining, "CANDIDATE_ROWS", size)
    monkeypatch.setattr(mining, "ANCHOR_ROWS", max(3, size // 32))
    rows = made_up(250, seed=9)
    rows[7] = (7, rows[7][1], None, "x")
    vectors = spark.createDataFrame(rows + rows[20:30], SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect())
    good = {r[0]: (np.floor(256 * np.array(r[1])).astype(np.int64), r[2]) for r in sound(rows) if r[2] is not None}
    want = []
    for a in (k for k in good if k % 10 == 0):
        order = sorted((-int(good[k][0] @ good[a][0]), k) for k in good if k != a)
        for p, positive in [x for x in order if good[x[1]][1] == good[a][1]][:5]:
            near = [x for x in order if good[x[1]][1] != good[a][1] and 80 * -p <= 100 * -x[0] <= 100 * -p][:5]
            want += [(a, positive, k + 1, other, -p, -s) for k, (s, other) in enumerate(near)]
    assert want and got == sorted(want)
