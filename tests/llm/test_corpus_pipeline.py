"""The corpus pipeline on sample documents with planted copies, leaks and odd rows (made up for the test)."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_each_stage_takes_effect(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    items = spark.read.parquet(f"{source}/benchmark.parquet")
    words = " ".join(r.text for r in docs.where("lang = 'en' AND text IS NOT NULL").limit(20).collect()).split()
    draw = np.random.default_rng(8)
    clean = [" ".join(draw.choice(words, 80)) for _ in range(5)]
    item = max((r.text for r in items.where("text IS NOT NULL").collect()), key=len)
    passage = [" ".join(draw.choice(words, 20)) for _ in range(4)]
    planted = {
        9_000_001: [clean[0]], 9_000_002: [clean[0]],  # a copy: one of both stays
        9_000_003: [clean[1], clean[2]],  # an id with two texts: both stay
        9_000_004: [clean[3] + " " + item],  # holds a benchmark item
        9_000_005: [None], 9_000_006: ["12 + 34 = 46"],  # no language
        9_000_007: ["\n".join([clean[4], *passage])],
        9_000_008: ["\n".join([*passage, " ".join(reversed(clean[4].split()))])],  # repeats a passage
    }
    rows = spark.createDataFrame([(key, text) for key, texts in planted.items() for text in texts],
                                 "doc_id long, text string")
    docs.unionByName(rows, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    found = corpus_pipeline.run(spark, str(tmp_path)).where("doc_id > 9000000").collect()
    assert sorted(r.doc_id for r in found) == [9_000_001, 9_000_003, 9_000_003, 9_000_007, 9_000_008]
    sizes = {r.doc_id: len(r.ids) for r in found}
    assert sizes[9_000_008] < 0.75 * sizes[9_000_007]
