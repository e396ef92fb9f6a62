"""Neighbours and hard negatives equal brute-force ones on made-up vectors with copies, ties and broken rows."""

import numpy as np
import pytest

from conftest import data
from scoreloom.llm import nearest_neighbours as nn
from scoreloom.llm import vectors
from scoreloom.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_up_rows(n=700, width=20, seed=5):
    """Clusters of near and exact copies among random directions of different lengths."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)) * rng.uniform(0.2, 3, (n, 1))
    x[100:300] = x[100] + rng.normal(size=(200, width)) * 0.01
    x[300:420] = x[300]
    x[420:430] = 0
    rows = [(i, v, int(k), "") for i, (v, k) in enumerate(zip(x.astype(np.float32).tolist(), rng.integers(0, 4, n)))]
    rows[7] = (7, [float("nan")] * width, 1, "")
    rows[8] = (8, None, 1, "")
    rows[9] = (9, [None] + [1.0] * (width - 1), 1, "")
    rows[11] = (11, rows[11][1], None, "")
    rows[12] = (12, [1.0, 2.0], 2, "")  # shorter: the rest counts as zero
    return rows + [rows[0], rows[0], (None, [1.0] * width, 1, "")]


def matrix(rows, width=20):
    """Ids, labels and vectors of the usable rows, one per id."""
    sound = {r[0]: r for r in rows if r[0] is not None and r[1] is not None and all(v is not None and np.isfinite(v) for v in r[1])}
    return np.array(list(sound)), [r[2] for r in sound.values()], np.array([r[1] + [0.0] * (width - len(r[1])) for r in sound.values()])


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture
def small_parts(monkeypatch):
    """Several blocks, and trees of several levels, on few rows."""
    monkeypatch.setattr(nn, "LEAF", 16)
    monkeypatch.setattr(vectors.search_in_blocks, "__defaults__", (250, 40))


def test_neighbours_equal_brute_force(rows, small_parts):
    got = {}
    for r in nn.nearest_neighbours(rows, rows.where("vec_id % 10 = 0"), k=6).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    ids, _, x = matrix(made_up_rows())
    usable = (x != 0).any(1)
    ids, x = ids[usable], x[usable]
    assert set(got) == {i for i in ids.tolist() if i % 10 == 0}
    for q, found in got.items():
        scores = [(-sum(a * b for a, b in zip(v, x[ids == q][0].tolist())), i) for i, v in zip(ids.tolist(), x.tolist()) if i != q]
        best = sorted(scores)[:6]
        assert [f[1] for f in found] == [i for _, i in best]
        assert [f[2] for f in found] == pytest.approx([-s for s, _ in best])


def test_tree_skips_rows_and_relaxing_skips_more():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    points = np.repeat(centres, 200, 0) + rng.normal(size=(8000, 16)) * 0.05
    points /= np.sqrt((points**2).sum(1, keepdims=True))
    seen = []
    for relax in (1.0, 3.0):
        found = nn.VantageTree(points)
        scanned, best = [], np.full(100, -np.inf)

        def scan(who, members):
            scanned.append(len(who) * len(members))
            best[who] = np.maximum(best[who], (points[who] @ points[members].T).max(1))

        found.visit(points[:100], lambda who: best[who], scan, relax)
        seen.append(sum(scanned))
        if relax == 1:
            assert best == pytest.approx((points[:100] @ points.T).max(1))
    assert seen[1] <= seen[0] < 100 * 8000


@pytest.mark.parametrize("waiting", [30, 100_000])
def test_tree_search_scores_each_pair_once(monkeypatch, waiting):
    """Also with many ties, and when found pairs are reduced again and again."""
    ids, _, x = matrix(made_up_rows())
    seen, visit = np.zeros((50, len(x)), int), nn.VantageTree.visit

    def counted(tree, queries, worst, scan, relax):
        def scan_and_count(who, members):
            seen[np.ix_(who, members)] += 1
            scan(who, members)

        visit(tree, queries, worst, scan_and_count, relax)

    monkeypatch.setattr(nn.VantageTree, "visit", counted)
    monkeypatch.setattr(nn, "LEAF", 16)
    monkeypatch.setattr(nn, "WAITING", waiting)
    asked = np.arange(270, 320)  # near copies and exact ones
    i, j, score = nn.tree_search(x, x[asked], ids, ids[asked], 6, 1.0)
    assert seen.max() == 1
    exact = vectors.pair_scores(x[asked], x, *np.indices(seen.shape).reshape(2, -1)).reshape(seen.shape)
    exact[np.arange(50), asked] = -np.inf
    best = [np.lexsort((ids, -row))[:6] for row in exact]
    assert sorted(zip(i, j, score)) == sorted((q, r, exact[q, r]) for q, found in enumerate(best) for r in found)


def test_few_or_no_rows(spark, rows):
    none = rows.where("false")
    assert nn.nearest_neighbours(none, none).count() == 0
    assert nn.nearest_neighbours(none, rows).count() == 0
    assert mine_hard_negatives(none, none).count() == 0
    two = rows.where("vec_id in (1, 2)")
    assert sorted(map(tuple, nn.nearest_neighbours(two, two).select("query_id", "rank", "vec_id").collect())) == [(1, 1, 2), (2, 1, 1)]


@pytest.mark.parametrize("divisor", [3, 35])
def test_hard_negatives_equal_brute_force(rows, small_parts, divisor):
    got = sorted(map(tuple, mine_hard_negatives(rows, rows.where(f"vec_id % {divisor} = 0"), positives=3, negatives=4).collect()))
    ids, labels, x = matrix([r for r in made_up_rows() if r[2] is not None])
    whole, labels, want = np.floor(x * 256).astype(int), np.array(labels), []
    for a in np.flatnonzero(ids % divisor == 0):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:3]:
            window = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:4]
            want += [(ids[a], ids[p], k, ids[i], score[p], score[i]) for k, i in enumerate(window, 1)]
    assert len(want) > 50 and got == sorted(tuple(int(v) for v in w) for w in want)


def test_neighbours_job_columns(spark):
    got = nn.nearest_neighbours_job(spark, data("odd"))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert got.groupBy("query_id").count().where("count <> 20").count() == 0
