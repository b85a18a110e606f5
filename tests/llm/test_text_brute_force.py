"""Token counts, licence notices and word chances against plain loops that follow their definitions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from featurekiln.llm import licences, likelihood, tokencounts


@pytest.mark.parametrize("rule", ["start", "end"])
def test_tokens_of_each_line(spark, rule):
    texts = ["one\n\n  two three\nfour", "\n\n\n", "né\n漢字\n🎉 x\n", "a\r\n\tb\n   \n c", "no break"]
    coder, _ = tokencounts.encoding(os.path.join(os.environ["TOKENIZER_DIR"], tokencounts.VOCABULARY))
    want = {}
    for key, text in enumerate(texts):
        character = [i for i, c in enumerate(text) for _ in c.encode()]
        counts, at = [0] * (text.count("\n") + 1), 0
        for token in coder.encode_ordinary(text):
            size = len(coder.decode_single_token_bytes(token))
            deciding = character[at if rule == "start" else at + size - 1]
            counts[text[:deciding].count("\n")] += 1
            at += size
        want |= {(key, line): n for line, n in enumerate(counts)}
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.section): r.n_tokens for r in tokencounts.section_tokens(docs, rule=rule).collect()} == want


def test_licence_lines(spark, monkeypatch):
    draw = np.random.default_rng(4)
    other = "we walked to the old harbour and watched boats carry free fish license papers home".split()
    notices = [notice.split() for family in licences.NOTICES.values() for notice in family]
    lines = []
    for _ in range(8):
        for notice in notices:  # with words left out before, after or inside, among others
            kept = [w for w in notice if draw.random() > draw.choice([0, 0.1, 0.3])]
            lines.append(" ".join([*draw.choice(other, draw.integers(0, 5)), *kept, *draw.choice(other, draw.integers(0, 5))]))
        lines += [" ".join(draw.choice(other, 12)) for _ in range(20)]
    texts = ["\n".join(lines[i:i + 7]) for i in range(0, len(lines), 7)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    model, least = licences.train(docs)
    monkeypatch.setattr(licences, "train", lambda docs: (model, least))

    weights, bias = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    hashing, want = HashingTF(numFeatures=licences.FEATURES), set()
    for key, text in enumerate(texts):
        for number, line in enumerate(text.split("\n")):
            words = re.sub(r"[^a-z0-9.]+|\.(?![0-9])", " ", line.lower()).split()
            if len(words) < 2:
                continue
            pairs = {*zip(words, words[1:])}
            places = {hashing.indexOf(gram) for gram in [*words, *map(" ".join, pairs)]}
            scores = weights[:, sorted(places)].sum(axis=1) + bias
            family = [*licences.NOTICES][int(scores[:-1].argmax())]
            held = max(len(pairs & own) / len(own) for notice in licences.NOTICES[family]
                       for own in [{*zip(notice.split(), notice.split()[1:])}])
            if scores[:-1].max() - scores[-1] > least and held >= licences.OVERLAP:
                want.add((key, number, family))
    assert len(want) > 100
    assert {(r.doc_id, r.line, r.family) for r in licences.find_licences(docs).collect()} == want


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores.astype(float) - scores.max())
    return grown / grown.sum()


def test_word_chances(spark):
    draw = np.random.default_rng(6)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnr"]
    texts = [" ".join(draw.choice(words, draw.integers(1, 60))) for _ in range(50)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    vocabulary, network = likelihood.train(docs)
    found = {r.doc_id: r.f.log_probability for r in docs.select(
        "doc_id", likelihood.log_likelihood(F.col("text"), vocabulary, network).alias("f")).collect()}
    beyond = likelihood.WORDS + likelihood.ENDINGS
    for key, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        kinds = vocabulary.kinds(data, np.array([0, len(data)]))[0].tolist()
        assert len(kinds) == len(text.split()) and max(kinds) < likelihood.WORDS
        total = 0.0
        for i, kind in enumerate(kinds):
            around = [kinds[j] if 0 <= j < len(kinds) else beyond for j in (i - 2, i - 1, i + 1, i + 2)]
            hidden = np.tanh(sum(network.context[place][near] for place, near in enumerate(around)))
            groups = softmax(hidden @ network.group + network.group_bias)
            chances = np.concatenate([share * softmax(hidden @ network.member[g] + network.member_bias[g])
                                      for g, share in enumerate(groups)])
            assert chances.sum() == pytest.approx(1)
            total += np.log(chances[kind])
        assert found[key] == pytest.approx(total, rel=1e-4, abs=1e-4)
