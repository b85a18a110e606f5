"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Every run of 5 and of 6 bytes of the whole text, in lower case and with a space at either end, is a feature; its value
is its share of the text's runs, so texts of any length compare.  Each feature is scaled by its naive Bayes log-count
ratio: how much more of the toxic training texts it makes up than of the clean ones.  A logistic regression over
the scaled shares thus listens to telling runs first and corrects for those that always come together.

The classifier is fitted on a bounded sample of labelled texts (``per_class`` of each class, weighted
back to the true class sizes) and then scores every whole text in Arrow batches.

Null and empty texts score as a text without features.  If the labels name one class only, every text
gets that class's score (1.0 or 0.0); without any labelled text every score is 0.0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.samples import class_sample, fold_of
from featurekiln.llm.textbuf import ngram_codes, row_sums, text_runs

GRAMS = (5, 6)
BITS = 18
PER_CLASS = 1500
# Added to the count of every n-gram, in texts of a thousand: one seen in a single text says little.
SMOOTHING = 0.2


def shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, feature and value of every n-gram that occurs in a text, in parts of bounded size."""
    for first, data, offsets in text_runs(texts):
        for k, n in enumerate(GRAMS):
            codes = ngram_codes(data, n, BITS).astype(np.int64)
            rows = np.searchsorted(offsets, np.arange(len(codes)), side="right") - 1
            whole = np.arange(len(codes)) + n <= offsets[rows + 1]
            pairs, count = np.unique(rows[whole] << BITS | codes[whole], return_counts=True)
            rows = pairs >> BITS
            yield ((rows + first).astype(np.int32), ((pairs & ((1 << BITS) - 1)) + (k << BITS)).astype(np.int32),
                   (count / (np.diff(offsets)[rows] - n + 1)).astype(np.float32))


def log_count_ratios(parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """The naive Bayes log-count ratio of every feature in the :func:`shares` of texts with 0/1 labels."""
    total = np.full((2, len(GRAMS) << BITS), SMOOTHING)
    for rows, codes, value in parts:
        for c in (0, 1):
            own = toxic[rows] == c
            total[c] += np.bincount(codes[own], weights=1000 * value[own], minlength=total.shape[1])
    return np.log(total[1] / total[1].sum()) - np.log(total[0] / total[0].sum())


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text (as :func:`prepared`) is toxic."""
        margins = np.full(len(texts), self.bias)
        for first, data, offsets in text_runs(texts):
            for n, weights in zip(GRAMS, self.weights.reshape(len(GRAMS), -1)):
                total = row_sums(weights[ngram_codes(data, n, BITS)], offsets, n)
                margins[first:first + len(total)] += total / np.maximum(np.diff(offsets) - n + 1, 1)
        return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def fit(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, steps: int = 100, decay: float = 1e-3) -> ToxicityModel:
    """Fit the model on prepared texts, their 0/1 labels and row weights."""
    size = len(GRAMS) << BITS
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(size, np.float32), 500.0 if len(toxic) and toxic[0] else -500.0)
    parts = [*shares(texts)]
    scale = 100 * log_count_ratios(parts, toxic)
    for _, codes, value in parts:
        value *= scale[codes]
    share = weight / weight.sum()
    w, bias = np.zeros(size), 0.0
    mean, square = np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        margin, slope = np.full(len(toxic), bias), decay * w
        for rows, codes, value in parts:
            first = rows[0] if len(rows) else 0
            sums = np.bincount(rows - first, weights=value * w[codes])
            margin[first:first + len(sums)] += sums
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * share
        for rows, codes, value in parts:
            slope += np.bincount(codes, weights=value * error[rows], minlength=size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        bias -= 0.5 * error.sum()
    return ToxicityModel((w * scale).astype(np.float32), float(bias))


def prepared(text: Column) -> Column:
    """``text`` in lower case between two spaces, so its first and last words begin and end like others."""
    return F.concat(F.lit(" "), F.lower(text), F.lit(" "))


def fit_from(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on about ``per_class`` labelled documents of each class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.  The sample is drawn
    from the labels alone, so its size is known before it is broadcast against the documents.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    sample, sizes = class_sample(marked, "toxic", "doc_id", per_class)
    rows = (docs.select("doc_id", prepared(F.col("text")).alias("text"))
            .join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id"))
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    drawn = np.maximum(np.bincount(toxic, minlength=2), 1)
    weight = np.array([sizes.get(c, 0) / drawn[c] for c in (0, 1)])[toxic]
    return fit(rows["text"].combine_chunks(), toxic, weight)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The probability of ``text`` being toxic, as a double column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(prepared(text))


def run_toxicity(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Score every document; fold 0 of ``folds`` is held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_from(docs, labels.where(fold_of(F.col("doc_id"), folds) != 0))
    scored = docs.select("doc_id", (fold_of(F.col("doc_id"), folds) == 0).alias("held_out"),
                         toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
