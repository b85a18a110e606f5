"""Text operators against brute force, the tokenizers library, round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from featurekiln.llm import contamination, language, licences, likelihood, lines, neighbours, simhash, tokencounts, toxicity
from featurekiln.llm.components import connected_components
from featurekiln.llm.wordpiece import VOCABULARY, WordEncoder, encode_documents

DOCS = "doc_id long, text string, lang string, score double"
ODD = [(1, None, None, 1.0), (2, "", "en", None), (3, "word " * 5000, "en", 2.0), (4, "Ünï—cödé\n\n漢字 🎉", None, 0.0),
       (None, "no id here at all", "en", 0.0), (5, "same text twice here", "en", 0.0), (5, "same text twice here", "en", 0.0)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = ["It's I'LL we'VE a<|endoftext|>B", "ΣΑΣ İ ß été　x\x1cz\x85q", "aaaaaaaaaaaaa 12 ½ 漢字 🎉!!! ...", "",
             "hello</w> world", "ab" * 500, "newest newer news new"]
    own, library = WordEncoder(path), tokenizers.Tokenizer.from_file(path)
    ids = own.encode(pa.array(texts))
    for text, got, decoded in zip(texts, ids.to_pylist(), own.decode(ids).to_pylist()):
        want = library.encode(text, add_special_tokens=False).ids
        assert got == want
        assert decoded == library.decode(want, skip_special_tokens=False)


def test_encoding_of_odd_rows(odd, empty):
    rows = encode_documents(odd).collect()
    assert len(rows) == len(ODD)
    assert {r.doc_id: len(r.ids) for r in rows if r.doc_id in (1, 2, 3)} == {1: 0, 2: 0, 3: 5000}
    assert encode_documents(empty).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\na\nb\nc\ny", 3: "b\nc\nd\ne", 4: "q\nq\nq\nq\nq", 5: "\n\n\n\n", 6: "a\nb", 7: None}
    seen, want = set(), {}
    for key, text in texts.items():
        own = text.split("\n") if text is not None else []
        covered = set()
        for i in range(len(own) - 2):
            window = tuple(own[i:i + 3])
            if any(x.strip() for x in window):
                covered |= {i, i + 1, i + 2} if window in seen else set()
                seen.add(window)
        want[key] = None if text is None else "\n".join(x for i, x in enumerate(own) if i not in covered)
    docs = spark.createDataFrame([(k, t, "kept") for k, t in texts.items()], "doc_id long, text string, lines string")
    rows = lines.remove_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == want
    assert {r["lines"] for r in rows} == {"kept"}


def test_repeated_lines_of_odd_rows(odd, empty):
    assert sorted(map(str, lines.remove_repeated_lines(odd).collect())) == sorted(map(str, odd.collect()))
    assert lines.remove_repeated_lines(empty).count() == 0


def test_fingerprint_follows_its_definition():
    words = "one two Three four five one two three four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"one two  Three\tfour five one two three four") % (1 << 64) == want
    assert simhash.fingerprint(b" \n ") == 0


@pytest.mark.parametrize("group", [1000, 40])
def test_fingerprint_groups_equal_brute_force(spark, group):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = np.unique([int(c) ^ sum(1 << int(b) for b in draw.integers(0, 64, draw.integers(0, 6)))
                        for c in centres for _ in range(25)]).astype(np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    root = np.arange(len(values))
    for _ in values:
        root = np.array([root[row].min() for row in near])
    table = spark.createDataFrame([(int(v), i) for i, v in enumerate(values.view(np.int64))], "fp long, node long")
    found = connected_components(simhash.fingerprint_links(table, 4, group=group))
    got = {r.node: r.root for r in found.collect()}
    assert [got.get(i, i) for i in range(len(values))] == root.tolist()


def test_near_duplicates_of_odd_rows(odd, empty):
    component = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd).collect()}
    assert component[1] == component[2] == 1
    kept = simhash.one_of_each_group(odd)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} == {None, 1, 3, 4, 5}
    assert simhash.near_duplicates(empty).count() == 0


def test_leaks_are_found_in_any_order(spark, odd, empty):
    passage = [f"term{i}" for i in range(24)]
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "too short"), (9, None)], "item_id long, text string")
    moved = " ".join(passage[12:]) + " and then, " + " ".join(passage[:12]).upper()
    docs = spark.createDataFrame([(1, moved), (2, "lead in " + " ".join(passage[:8])), (3, None)], "doc_id long, text string")
    assert [tuple(r) for r in contamination.find_leaks(docs, items).collect()] == [(1, 7, 1.0, 2)]
    assert {r.doc_id for r in contamination.without_leaks(docs, items).collect()} == {2, 3}
    assert contamination.without_leaks(odd, items).count() == len(ODD)
    assert contamination.without_leaks(odd, items.limit(0)).count() == len(ODD)
    assert contamination.without_leaks(empty, items).count() == 0


def tiled(text: list[str], item: list[str], shortest: int) -> int:
    """Words of ``item`` covered by marking the longest free common run again and again."""
    used, covered = [False] * len(text), [False] * len(item)
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                       and not used[i + n] and not covered[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return sum(covered)
        used[i:i + n] = covered[j:j + n] = [True] * n


@pytest.mark.parametrize("pairs", [1 << 19, 3])
def test_tiling_equals_brute_force(monkeypatch, pairs):
    monkeypatch.setattr(contamination, "PAIRS", pairs)
    draw = np.random.default_rng(9)
    items = [draw.choice(list("abc"), draw.integers(5, 25)).tolist() for _ in range(12)]
    texts = [draw.choice(list("abc"), 40).tolist() for _ in range(12)]
    index = contamination.BenchmarkIndex([*range(12)], pa.array([" ".join(x) for x in items]), 5, 0.01)
    for text, leaks in zip(texts, index.leaks(pa.array([" ".join(x) for x in texts]))):
        found = {leak["item_id"]: round(leak["coverage"] * len(items[leak["item_id"]])) for leak in leaks}
        assert found == {k: n for k, item in enumerate(items) if (n := tiled(text, item, 5))}


def test_leaks_in_repetitive_and_unspaced_texts(spark):
    chinese = "这个测试句子没有任何空格但是仍然应该被找到"
    items = spark.createDataFrame([(1, "so " * 600), (2, chinese), (3, "other words stand in this one here")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "so " * 20_000), (2, "前面的话。" + chinese + "。后面"), (3, "nothing")], "doc_id long, text string")
    want = {(1, 1), (2, 2)}
    for block in (1 << 24, 40):
        assert {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, items, block_chars=block).collect()} == want
        assert [r.doc_id for r in contamination.without_leaks(docs, items, block_chars=block).collect()] == [3]


def test_groups_are_made_of_rows(spark):
    words = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcd"]
    rows = [(1, words[0], "x"), (2, words[0], "x"), (2, words[1], "x"), (3, words[2], "x"), (3, words[2], "x"),
            (None, words[2], "x"), (None, words[3], "x"), (None, words[3], "x")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, fp string"))
    assert sorted(map(str, kept.collect())) == sorted(
        str(r) for r in spark.createDataFrame([rows[0], rows[2], rows[3], rows[6]], kept.schema).collect())


def test_nearest_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(600, 16))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)],
                                  "id long, vector array<double>")
    found = neighbours.nearest(table, table.where("id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        score = (unit @ unit[q]).round(12)
        score[q] = -2
        hits += len({*np.lexsort((np.arange(600), -score))[:5].tolist()} & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 5 * 12
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 100] == [101, 102, 103, 104, 105]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_section_counts_add_up(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokencounts.VOCABULARY)
    coder, _ = tokencounts.encoding(path)
    for rule in ("start", "end"):
        rows = tokencounts.section_tokens(odd, rule=rule).collect()
        for key, text in ((1, ""), (3, ODD[2][1]), (4, ODD[3][1])):
            own = [r for r in rows if r.doc_id == key]
            assert sum(r.n_tokens for r in own) == len(coder.encode_ordinary(text))
            assert own[-1].end_char == len(text)
    assert tokencounts.section_tokens(empty).count() == 0


def test_toxicity_on_held_out_rows(spark, odd, empty):
    draw = np.random.default_rng(1)
    common = [f"w{a}{b}" for a in "aeiou" for b in "klmnrst"]
    texts = [" ".join(draw.choice(common, 60)) + (" grumblefuss" if i % 4 == 0 else "") for i in range(400)]
    toxic = np.array([i % 4 == 0 for i in range(400)]).astype(int)
    model = toxicity.fit(pa.array(texts[:300]), toxic[:300], np.ones(300))
    assert ((model.scores(pa.array(texts[300:])) >= 0.5) == toxic[300:]).mean() > 0.97
    scores = odd.select(toxicity.toxicity_of(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert toxicity.fit_from(empty, spark.createDataFrame([], "doc_id long, toxic int")).scores(pa.array(["a"]))[0] < 0.01


def test_toxicity_inside_words_and_in_short_texts():
    draw = np.random.default_rng(2)
    common = [f"{a}{b}{c}en" for a in "bdfgklmnrst" for b in "aeiou" for c in "lmnr"]
    toxic = (np.arange(900) % 4 == 0).astype(int)
    texts = [" ".join([*draw.choice(common, draw.integers(3, 200)), *(["megagrumblefussing"] if t else [])]) for t in toxic]
    model = toxicity.fit(pa.array(texts[:600]), toxic[:600], np.ones(600))
    assert ((model.scores(pa.array(texts[600:])) >= 0.5) == toxic[600:]).mean() > 0.95


def test_log_count_ratios_equal_their_definition():
    texts, toxic = ["abcdef abcdef", "uvwxyz abcdef", "uvwxyz"], np.array([1, 0, 0])
    ratios = toxicity.log_count_ratios(toxicity.shares(pa.array(texts)), toxic)
    counts = np.full((2, len(ratios)), toxicity.SMOOTHING)
    for k, n in enumerate(toxicity.GRAMS):
        for text, label in zip(texts, toxic):
            for i in range(len(text) - n + 1):
                code = toxicity.ngram_codes(np.frombuffer(text[i:i + n].encode(), np.uint8), n, toxicity.BITS)[0]
                counts[label, (k << toxicity.BITS) + code] += 1000 / (len(text) - n + 1)
    share = counts / counts.sum(axis=1, keepdims=True)
    assert ratios == pytest.approx(np.log(share[1] / share[0]))


@pytest.mark.parametrize("lang, least", [("en", 0.85), ("de", 0.5), ("fr", 0.6), ("es", 0.5)])
def test_toxicity_of_held_out_documents(toxic_rows, lang, least):
    own = [r for r in toxic_rows if r.lang == lang]
    assert sum(r.predicted for r in own if r.toxic) >= least * sum(r.toxic for r in own)
    assert sum(r.predicted for r in own if not r.toxic) <= 0.02 * len(own)


@pytest.fixture(scope="module")
def toxic_rows(spark, data_root):
    root = f"{data_root}/sf0.1"
    found = toxicity.run_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    return found.join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()


def test_languages_on_held_out_rows(spark, sf, odd, empty):
    rows = language.run_language_id(spark, sf).where("held_out").join(
        spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert {r.doc_id for r in language.with_known_language(odd).collect()} == {None, 3, 4, 5}
    assert language.with_known_language(empty).count() == 0


def test_likelihood_prefers_ordered_text(spark, odd, empty):
    phrase = "the quick fox jumps over a lazy dog while old birds sing under green trees "
    docs = spark.createDataFrame([(i, phrase * 20) for i in range(40)], "doc_id long, text string")
    model = likelihood.train(docs)
    mixed = " ".join(np.random.default_rng(0).permutation((phrase * 20).split()))
    pair = spark.createDataFrame([(0, phrase * 20), (1, mixed)], "doc_id long, text string")
    good, bad = (r.f.log_probability for r in pair.select(
        "doc_id", likelihood.log_likelihood(F.col("text"), *model).alias("f")).orderBy("doc_id").collect())
    assert good > bad
    nothing = odd.where("doc_id < 3").select(likelihood.log_likelihood(F.col("text"), *model).alias("f")).collect()
    assert [(r.f.words, r.f.log_probability) for r in nothing] == [(0, 0.0), (0, 0.0)]
    likelihood.train(empty)


@pytest.mark.parametrize("common", [1 << 15, 200])
def test_likelihood_of_each_word_follows_its_count(spark, odd, empty, monkeypatch, common):
    monkeypatch.setattr(likelihood, "COMMON", common)
    frequent = " ".join(f"f{i}x" for i in range(likelihood.WORDS))
    texts = [frequent] * 30 + ["f1x f2x usualing f3x f4x"] * 20 + ["f1x f2x strangeing f3x f4x"]
    # Words as frequent as each other fill the places up to those whose counts are joined.
    texts += [" ".join(f"filler{i}q" for i in range(20))] * 25
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.log_probability for r in likelihood.text_likelihoods(docs).collect()}
    assert found[30] - found[50] == pytest.approx(np.log(20), abs=1e-4)
    assert likelihood.text_likelihoods(odd.select("doc_id", "text")).count() == len(ODD)
    assert likelihood.text_likelihoods(empty).count() == 0


def test_likelihood_learns_from_every_word(spark):
    docs = spark.createDataFrame([(i, "north east south west " * 1000) for i in range(60)], "doc_id long, text string")
    found = likelihood.text_likelihoods(docs.coalesce(1)).first()
    assert found.log_probability / found.words > -0.5


def test_licence_notices(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(-1, "Some words.\nReleased under the MIT License."), (-2, None), (-3, ""),
                                   (-4, "We talked about a license for fishing.")], "doc_id long, text string")
    found = licences.find_licences(docs.unionByName(extra))
    assert [(r.line, r.family) for r in found.where("doc_id < 0").collect()] == [(1, "mit")]


def test_licence_titles_and_identifiers(spark, sf):
    lines = {"apache": ["Apache License, Version 2.0", "Apache-2.0"], "mit": ["MIT License", "MIT"],
             "bsd": ["BSD 3-Clause License", "BSD-3-Clause"], "gpl": ["GNU GENERAL PUBLIC LICENSE", "GPL-3.0-or-later"],
             "mpl": ["Mozilla Public License Version 2.0", "MPL-2.0"],
             "creative-commons": ["Creative Commons Attribution 4.0 International", "CC-BY-SA-4.0"],
             "public-domain": ["CC0 1.0 Universal", "CC0-1.0"], "proprietary": ["Proprietary License", "LicenseRef-Proprietary"]}
    texts = [(f, t) for f, (title, tag) in lines.items() for t in (title, f"# SPDX-License-Identifier: {tag}")]
    texts.append((None, "SPDX-License-Identifier: Zlib"))
    extra = spark.createDataFrame([(-1 - i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: r.family for r in licences.find_licences(docs.unionByName(extra)).where("doc_id < 0").collect()}
    assert {t: found.get(-1 - i) for i, (_, t) in enumerate(texts)} == {t: f for f, t in texts}
