"""Language identification in two steps: the language family first, then the language within it.

Texts are described by the relative frequencies of their hashed 3-byte sequences.  A linear support
vector machine per family picks the family; within it, one machine for each pair of languages votes,
so closely related languages are told apart by features learned on just those two.

Languages that :data:`FAMILIES` does not name form a family of their own.  A text that is null or holds
no letter is ``und`` with score 0; so is every text if nothing was learned.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.samples import class_sample, fold_of
from featurekiln.llm.textbuf import ngram_codes, row_sums, text_runs

UNKNOWN = "und"
GRAM = 3
BITS = 13
PER_LANGUAGE = 600

FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
}
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}


def frequencies(texts: pa.Array) -> np.ndarray:
    """Relative n-gram frequencies, one row for each text."""
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    for first, data, offsets in text_runs(texts):
        codes = ngram_codes(data, GRAM, BITS)
        for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            own = codes[start:max(start, end - GRAM + 1)]
            out[first + i] = np.bincount(own, minlength=1 << BITS) / max(1, len(own))
    return out


def linear_svm(x: np.ndarray, side: np.ndarray, steps: int = 80, decay: float = 1e-3) -> np.ndarray:
    """Weights (the last one is the bias) of a squared-hinge linear SVM; ``side`` is +1 or -1.

    Both sides weigh the same, however many rows they have.
    """
    side = side.astype(np.float32)
    share = np.where(side > 0, 0.5 / (side > 0).sum(), 0.5 / (side < 0).sum()).astype(np.float32)
    w, ahead = np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1, np.float32)
    rate = np.float32(0.5 / (float(share @ (np.einsum("ij,ij->i", x, x) + 1)) + decay))
    for step in range(steps):
        slack = np.maximum(0, 1 - side * (x @ ahead[:-1] + ahead[-1])) * side * share
        last, w = w, ahead + 2 * rate * (np.append(slack @ x, slack.sum()) - np.float32(decay) * ahead)
        ahead = w + np.float32(step / (step + 3)) * (w - last)
    return w


@dataclass(frozen=True)
class LanguageModel:
    families: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of each lower-cased text that holds a letter."""
        names = np.full(len(texts), UNKNOWN, dtype=object)
        scores = np.zeros(len(texts))
        for first, data, offsets in text_runs(texts):
            part = slice(first, first + len(offsets) - 1)
            names[part], scores[part] = self._run(ngram_codes(data, GRAM, BITS), offsets)
        return names, scores

    def _run(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grams = np.maximum(1, np.diff(offsets) - GRAM + 1)

        def margin(w: np.ndarray) -> np.ndarray:
            return row_sums(w[codes], offsets, GRAM) / grams + w[-1]

        def sure(m: np.ndarray) -> np.ndarray:
            return 1 / (1 + np.exp(-4 * np.clip(m, -50, 50)))

        n = len(offsets) - 1
        names, scores = np.full(n, UNKNOWN, dtype=object), np.zeros(n)
        if not self.families:
            return names, scores
        if len(self.families) == 1:
            family, base = np.zeros(n, int), np.ones(n)
        else:
            margins = np.stack([margin(w) for w in self.family_weights])
            family, base = margins.argmax(axis=0), sure(margins.max(axis=0))
        for i, languages in enumerate(self.families):
            own = family == i
            if not own.any():
                continue
            votes, total = np.zeros((len(languages), n)), np.zeros((len(languages), n))
            for a, b in combinations(range(len(languages)), 2):
                m = margin(self.pair_weights[languages[a], languages[b]])
                for k, by in ((a, m), (b, -m)):
                    votes[k] += by > 0
                    total[k] += np.minimum(1, sure(by)) / (len(languages) - 1)
            best = (votes + total).argmax(axis=0)
            names[own] = np.array(languages, dtype=object)[best[own]]
            scores[own] = (base * (total.max(axis=0) if len(languages) > 1 else 1))[own]
        return names, scores


def fit(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Fit on lower-cased texts and their languages."""
    known = sorted(set(languages))
    groups: dict[str, list[str]] = {}
    for name in known:
        groups.setdefault(_FAMILY_OF.get(name, name), []).append(name)
    families = tuple(tuple(names) for names in groups.values())
    x, label = frequencies(texts), np.array(languages, dtype=object)
    # Rare sequences vary less in absolute terms; scaling by the root of the mean gives them a say.
    scale = 1 / np.sqrt(x.mean(axis=0) + np.float32(1e-5)) if len(x) else np.ones(1 << BITS, np.float32)
    x *= scale

    def machine(rows: np.ndarray, side: np.ndarray) -> np.ndarray:
        w = linear_svm(x[rows], side[rows])
        return np.append(w[:-1] * scale, w[-1]).astype(np.float32)

    every = np.ones(len(label), bool)
    family_weights = np.array([machine(every, np.where(np.isin(label, names), 1, -1)) for names in families]
                              if len(families) > 1 else [])
    pairs = {(a, b): machine((label == a) | (label == b), np.where(label == a, 1, -1))
             for names in families for a, b in combinations(names, 2)}
    return LanguageModel(families, family_weights, pairs)


def fit_from(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language in ``doc_id``, ``text`` and ``lang``."""
    sample, _ = class_sample(docs.where("text IS NOT NULL"), "lang", "doc_id", per_language)
    rows = sample.select("doc_id", F.lower("text").alias("text"), "lang").toArrow().sort_by("doc_id")
    return fit(rows["text"].combine_chunks(), rows["lang"].to_pylist())


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct column of ``lang`` and ``score`` for ``text``."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        without = ~lettered.fill_null(False).to_numpy(zero_copy_only=False)
        names[without], scores[without] = UNKNOWN, 0.0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict.asNondeterministic()(F.lower(text), text.rlike(r"\p{L}"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without rows whose language can't be told; the model learns from their own ``lang``.

    Where no row names a language, only texts without a letter go.
    """
    model = fit_from(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language_of(F.col("text"), model).alias("found"))
    return found.where(F.col("found.lang") != UNKNOWN).select("row.*")


def run_language_id(spark: SparkSession, root: str, folds: int = 4, held: int = 2) -> DataFrame:
    """Predict the language of every document; fold ``held`` of ``folds`` is held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    fold = fold_of(F.col("doc_id"), folds)
    model = fit_from(docs.where(fold != held))
    found = docs.select("doc_id", (fold == held).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score"))
