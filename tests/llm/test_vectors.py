"""Clusters and hard negatives against plain re-computations over whole-number vectors with odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxflow.llm import hard_negatives as H
from taxflow.llm.centroids import cluster_vectors, loosening

SCHEMA = "vec_id long, label int, embedding array<float>, score string, cluster string, distance int"


def made_up_rows(count=400, width=16, seed=3):
    """Made-up vectors around three centres, with equal ones, missing parts and columns named like results."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(3, width))
    rows = [(i, int(draw.integers(3)), [float(np.float32(x)) for x in centres[i % 3] * 0.2 + draw.normal(size=width) * 0.1]) for i in range(count)]
    rows[20:30] = [(i, i % 2, rows[10][2]) for i in range(20, 30)]
    rows += [(count, None, rows[0][2]), (count + 1, 1, None), (count + 2, 1, [None] * width), (None, 1, rows[1][2]),
             (count + 3, 1, [float("nan")] * width), (count + 4, 1, [float("inf")] * width), (count + 5, 2, [0.0] * width)]
    return [(*r, "own", "own", 1) for r in rows]


def whole(vector, width):
    usable = vector is not None and len(vector) == width and all(x is not None and np.isfinite(x) for x in vector)
    return np.floor(np.array(vector) * 256).astype(int) if usable else None


def test_clusters_match_plain_rounds(spark):
    rows = made_up_rows()
    kept = [(r[0], whole(r[2], 16)) for r in rows if whole(r[2], 16) is not None]
    hashed = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), n) for n, (i, _) in enumerate(kept) if i is not None)
    vectors = np.array([v for _, v in kept])
    centres = vectors[[n for _, n in hashed[:9]]]
    for step in range(5):
        nearest = ((vectors[:, None] - centres) ** 2).sum(2).argmin(1)
        if step < 4:
            centres = np.array([vectors[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centres[c] for c in range(9)])
    distances = ((vectors - centres[nearest]) ** 2).sum(1)
    expected = sorted((i if i is not None else -1, c, d, distances[nearest == c].sum(), distances.sum(),
                       hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for (i, _), c, d in zip(kept, nearest, distances))
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=9, rounds=4, width=16).collect()
    assert sorted((r[0] if r[0] is not None else -1, *r[1:]) for r in found) == expected


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = spark.createDataFrame(made_up_rows()[:3], SCHEMA)
    assert {r.distance for r in cluster_vectors(rows, width=16).collect()} == {0}
    assert cluster_vectors(rows.where("false"), width=16).count() == 0


def test_loosening_bounds_every_vector_of_a_sphere():
    draw = np.random.default_rng(1)
    for _ in range(200):
        centres = draw.normal(size=(4, 3))
        moved = centres + draw.normal(size=(4, 3)) * draw.choice([0, 0.1, 2], size=(4, 1))
        radii = draw.uniform(0, 2, size=4)
        loosened = loosening(centres, radii, moved)
        drift = np.linalg.norm(moved - centres, axis=1)
        for i in range(4):
            inside = draw.normal(size=(300, 3))
            inside = centres[i] + inside / np.linalg.norm(inside, axis=1)[:, None] * radii[i] * draw.uniform(0, 1, (300, 1)) ** 0.3
            closer = np.linalg.norm(inside[:, None] - centres, axis=2) - np.linalg.norm(inside[:, None] - moved, axis=2)
            others = np.arange(4) != i
            assert closer[:, others].max() <= loosened[i] + 1e-9 and loosened[i] <= drift[others].max() + 1e-6


def expected_negatives(rows, width, is_anchor):
    usable = [(i, label, whole(v, width)) for i, label, v, *_ in rows if i is not None and label is not None and whole(v, width) is not None]
    expected = []
    for anchor, label, vector in filter(lambda r: is_anchor(r[0]), usable):
        scored = sorted((-int(vector @ v), i, other) for i, other, v in usable if i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(-s, i) for s, i, other in scored if other != label and 80 * -best <= 100 * -s <= 100 * -best]
            expected += [(anchor, positive, n, i, -best, s) for n, (s, i) in enumerate(window[:5], 1)]
    return sorted(expected)


@pytest.mark.parametrize("block", [H.BLOCK_ANCHORS, 7])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK_ANCHORS", block)
    rows = made_up_rows()
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    expected = expected_negatives(rows, 16, lambda i: i % 10 == 0)
    assert len(expected) > 200 and sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.5, 0.9])
def test_thresholds_lose_no_pair(share):
    draw = np.random.default_rng(5)
    anchors, rows = (np.floor(draw.normal(size=(n, 32)) * np.linspace(90, 1, 32)) for n in (12, 500))
    rows[:5] = 0
    scores = anchors @ rows.T
    least = np.quantile(scores, share + 0.09, axis=1)
    found = H.pairs_above(anchors, H.remaining_norms(anchors), least, rows, H.remaining_norms(rows))
    assert {(i, j, s) for i, j, s in zip(*found)} == {(i, j, scores[i, j]) for i, j in zip(*np.nonzero(scores >= least[:, None]))}
