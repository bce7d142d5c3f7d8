"""Vector operators against all pairs, with odd vectors, copies and ties."""

import numpy as np
import pytest

from shiprisk.llm import near_vectors, top_products

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + 0.2 * rng.normal(size=16)).astype(np.float32).tolist(), i % 3) for i in range(600)]
    rows += [(600 + i, rows[7][1], 1) for i in range(40)]
    return rows + [(700, None, 1), (750, [0.0] * 16, 1), (702, [float("nan")] * 16, 1), (703, [None] * 16, 1), (704, rows[7][1], None)]


def _plain(rows):
    return [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()]


def test_links_match_all_pairs(spark, vectors):
    own = [r for r in _plain(vectors) if any(r[1]) and r[2] is not None]
    ids, x, label = np.array([r[0] for r in own]), np.array([r[1] for r in own], dtype=float), np.array([r[2] for r in own])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    low = ids.copy()
    for _ in range(len(ids)):
        low, before = np.array([min(low[i], low[near[i]].min(initial=low[i])) for i in range(len(ids))]), low
        if (low == before).all():
            break
    want = {r[0]: (0, r[0]) for r in vectors} | {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(1), low)}
    got = near_vectors.link_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(vectors)
    assert near.sum() > 2000


def test_top_products_match_all_products(spark, vectors):
    own = _plain(vectors)
    ids, x = np.array([r[0] for r in own]), np.floor(256 * np.array([r[1] for r in own], dtype=float))
    want = {}
    for q in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want[int(ids[q])] = [(int(ids[i]), int(scores[i])) for i in order]
    got = {}
    for r in top_products.top_products(spark.createDataFrame(vectors, SCHEMA), 50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == want


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors.link_vectors(empty).count() == top_products.top_products(empty, 50).count() == 0
