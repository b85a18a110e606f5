"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from featurekiln.llm.spelling import spelling_variants, words_of


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(uses: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(uses).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    found = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return found


def test_equal_to_brute_force(spark):
    draw = np.random.default_rng(8)
    uses = []
    for _ in range(300):
        word = "".join(draw.choice(list("abé"), draw.integers(6, 10)))
        uses += [word] * int(10 ** draw.uniform(0, 2.6))
    # A chain of forms, repeated letters, words that are too short or used once, and a very long one.
    uses += ["mississippi"] * 500 + ["mississipi"] * 40 + ["misisipi"] * 2 + ["missisipi"] * 4 + ["short"] * 9
    uses += ["lonesome"] + ["x" * 5000] * 30 + ["x" * 5001] * 2
    table = spark.createDataFrame([(w, 1) for w in [*uses, None, None]], "word string, n int")
    found = [tuple(r) for r in spelling_variants(table).collect()]
    want = brute_force(uses)
    assert set(found) == want and len(found) == len(want)
    assert ("missisipi", "mississipi", "mississippi", 4, 2, 40) in want


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    alone = spark.createDataFrame([("solitary",), ("solitary",)], "word string")
    assert [tuple(r) for r in spelling_variants(alone).collect()] == [("solitary", None, "solitary", 2, 0, None)]


def test_words_are_whole_runs_of_latin_letters(spark):
    texts = spark.createDataFrame([("ÀBCdefgh short naïveté_ПРИВЕТЫ éÉéÉéÉé9letters",), ("",), (None,)], "t string")
    assert [r.w for r in texts.select(words_of(F.col("t")).alias("w")).collect()] == [
        ["Àbcdefgh", "naïveté", "éÉéÉéÉé", "letters"], [], None]
