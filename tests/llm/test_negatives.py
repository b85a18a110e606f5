"""Hard negatives against a brute-force search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurekiln.llm import meeting, negatives

ROWS = "id long, label int, vector array<double>, score int"


def brute_force(ids, labels, vectors):
    found = set()
    for a in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        same = [x for x in order if labels[x] == labels[a] and ids[x] != ids[a]][:5]
        for p in same:
            inside = [x for x in order if labels[x] != labels[a] and 50 * score[p] <= 100 * score[x] <= 95 * score[p]]
            found |= {(ids[a], ids[p], n + 1, ids[x], score[p], score[x]) for n, x in enumerate(inside[:3])}
    return found


@pytest.mark.parametrize("leaf, chunk", [(2000, 20_000), (10, 7)])
def test_equal_to_brute_force(spark, monkeypatch, leaf, chunk):
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf)
    monkeypatch.setattr(negatives, "CHUNK_ROWS", chunk)
    monkeypatch.setattr(negatives, "SAMPLE", 100)
    draw = np.random.default_rng(4)
    centres = draw.integers(-40, 40, (6, 8))
    vectors = centres[draw.integers(0, 6, 500)] + draw.integers(-12, 12, (500, 8))
    vectors[100:180] = vectors[100]  # many copies of one vector, so many ties
    labels, ids = draw.integers(0, 4, 500), np.arange(500)
    rows = [(int(i), int(c), v.astype(float).tolist(), 0) for i, c, v in zip(ids, labels, vectors)]
    left_out = [(1000, None, [1.0] * 8, 0), (1020, 1, None, 0), (1040, 1, [float("nan")] + [1.0] * 7, 0),
                (1060, 1, [None] + [1.0] * 7, 0), (1080, 1, [1.0], 0), (None, 1, [1.0] * 8, 0)]
    table = spark.createDataFrame([*rows, *left_out], ROWS)
    found = negatives.hard_negatives(table, table.where("id % 20 = 0")).collect()
    assert {tuple(r) for r in found} == brute_force(ids, labels, vectors) and len({tuple(r) for r in found}) == len(found)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, 1, [3.0, 4.0], 0), (1, 1, [3.0, 4.0], 0), (2, 2, [2.0, 3.0], 0)], ROWS)
    found = negatives.hard_negatives(table, table.where("id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 25, 18)]
    assert negatives.hard_negatives(table, table.limit(0)).count() == 0
    assert negatives.hard_negatives(table.limit(0), table).count() == 0
    assert negatives.hard_negatives(table.where("id = 0"), table.where("id = 0")).count() == 0


def test_ranges_leave_out_only_leaves_without_hits():
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(8, 3))[draw.integers(0, 8, 2000)] * 50 + draw.normal(size=(2000, 3))
    tree = negatives.Tree.over(vectors[:200], 2, float(np.linalg.norm(vectors, axis=1).max()))
    leaf, tree.near, tree.far = tree.descend(vectors)
    score = vectors[:50] @ vectors.T
    low = np.sort(score, axis=1)[:, -20]
    query, visited = tree.leaves(vectors[:50], low, np.full(50, np.inf))
    hits = {(i, leaf[j]) for i, j in zip(*np.nonzero(score >= low[:, None]))}
    assert hits <= set(zip(query, visited))
    assert len(query) < 0.5 * 50 * len(set(leaf))


def test_steps_keep_what_is_no_number(spark):
    row = spark.createDataFrame([([0.5, -0.001, None, float("inf")],), (None,)], "v array<float>")
    steps = [r.s for r in row.select(negatives.in_steps(F.col("v")).alias("s")).collect()]
    assert steps == [[128.0, -1.0, None, float("inf")], None]


def test_best_marks_ties_from_the_left():
    score = np.array([[1.0, 3.0, 3.0, 3.0], [-np.inf, 2.0, -np.inf, -np.inf]])
    assert meeting.best(score, 2).tolist() == [[False, True, True, False], [False, True, False, False]]
