"""The line-labelling quality classifier: exact marginals, line cutting and held-out accuracy."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurekiln.llm import quality


def test_marginals_equal_the_sum_over_all_labellings():
    draw = np.random.default_rng(2)
    sizes = [1, 5, 2, 7]
    odds, follow = draw.normal(size=sum(sizes)) * 3, draw.normal(size=(2, 2))
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    line, pair = quality.marginals(odds, follow, first)
    for at, size in zip(first, sizes):
        good, both, total = np.zeros(size), np.zeros((2, 2, size)), 0.0
        for labels in product((0, 1), repeat=size):
            weight = np.exp(odds[at:at + size] @ labels + sum(follow[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
            for n in range(1, size):
                both[labels[n - 1], labels[n], n] += weight
        assert line[1, at:at + size] == pytest.approx(good / total)
        assert pair[:, :, at:at + size] == pytest.approx(both / total)


def test_very_long_chains_stay_finite():
    line, _ = quality.marginals(np.tile([900.0, -900.0], 50_000), np.array([[5.0, -40.0], [-40.0, 5.0]]), np.array([0]))
    assert np.isfinite(line).all()


def test_lines_and_their_features():
    texts = pa.array(["one two three\n\n  \nLOUD WORDS", "", "same same same same\n", None, "\n\n"])
    (_, data, offsets), = quality.text_runs(texts)
    lines = quality.lines_of(data, offsets)
    assert lines.first.tolist() == [0, 2, 3, 4, 5] and lines.length.tolist() == [13, 10, 1, 19, 1, 1]
    value = dict(zip(quality.FEATURES, lines.values.T))
    assert value["capitals among letters"].tolist() == [0, 1, 0, 0, 0, 0]
    assert value["short words"] == pytest.approx([2 / 3, 0, 0, 0, 0, 0])
    assert value["repeated words"].tolist() == [0, 0, 0, 0.75, 0, 0]
    assert value["line"].tolist() == [1, 1, 0, 1, 0, 0]


def test_held_out_rows(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = quality.run_quality(spark, root).where("held_out").join(
        spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    for label in (0, 1):
        own = [r for r in rows if r.quality == label]
        assert sum(r.predicted == label for r in own) > 0.95 * len(own)


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Some words.\n" * 3000), (3, "Some words."), (None, "x" * 99_999)],
                                 "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame([(3, 1), (2, None)], "doc_id long, quality int")
    for labels, score in ((none, 0.5), (one, 1.0)):
        model = quality.fit_from(docs, labels)
        assert {r.s for r in docs.select(quality.quality_of(F.col("text"), model).alias("s")).collect()} == {score}
    both = spark.createDataFrame([(3, 1), (2, 0)], "doc_id long, quality int")
    scores = docs.select(quality.quality_of(F.col("text"), quality.fit_from(docs, both)).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores) and scores[0] == scores[1]
