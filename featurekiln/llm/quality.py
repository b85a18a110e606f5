"""Document quality from its lines: a linear-chain conditional random field marks every line good or bad.

A line is described by the kinds of characters and words it holds and by how much of it the text had before
(:data:`FEATURES`), together with the same values of the lines before and after it.  The chain adds
how readily good and bad lines follow each other.  Forward and backward passes give every line its probability
of being good in the light of the whole text; their mean, weighted by length, is the text's quality.

Both passes are running products of 2 x 2 matrices.  They are taken for all lines of many texts at once, with
steps that double, so a text of very many lines costs no more a line than others.

The weights are fitted on a bounded sample of labelled texts (``per_class`` of each class, weighted back to the
true class sizes); every line of a text is taken to be what its text is.

Blank lines don't count.  A text without others, an empty one and a null one are scored as one line without
features.  If the labels name one class only, every text gets that class's score (1.0 or 0.0); without any
labelled text every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.samples import class_sample, fold_of
from featurekiln.llm.textbuf import text_runs, word_hashes

PER_CLASS = 2000
FEATURES = ("capitals among letters", "letters", "digits", "plain punctuation", "other signs", "letters a word",
            "short words", "words, as a logarithm", "word triples seen before", "repeated words", "line")

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_PLAIN = np.isin(_BYTES, list(b".,;:?'\"()-"))
_SPACE = _BYTES <= 32
_STEP = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Lines:
    """The lines of several texts: their features, lengths in bytes, and the first line of each text."""

    values: np.ndarray
    length: np.ndarray
    first: np.ndarray


def _seen_before(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether the three words from each position on occur earlier in the same text."""
    size = max(0, len(words) - 2)
    text = np.searchsorted(rows, np.arange(size), side="right").astype(np.uint64)
    triple = ((words[:size] * _STEP + words[1:size + 1]) * _STEP + words[2:size + 2]) * _STEP + text
    order = np.argsort(triple, kind="stable")
    again = np.zeros(len(words), bool)
    again[order[1:]] = triple[order[1:]] == triple[order[:-1]]
    return again


def lines_of(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """The lines of the texts that ``offsets`` cut from ``data``."""
    breaks = np.flatnonzero(data == 10)
    # A text begins a line, whether or not the one before it ended with a line break.
    starts = np.concatenate([offsets[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    last = np.append(text[1:] != text[:-1], True)
    ends = np.where(last, offsets[text + 1], np.append(starts[1:], 0) - 1)

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask)))
        return (total[ends] - total[starts]).astype(float)

    filled = count(~_SPACE[data]) > 0
    has = np.bincount(text[filled], minlength=len(offsets) - 1) > 0
    keep = filled | (~has[text] & np.append(True, text[1:] != text[:-1]))
    starts, ends, text = starts[keep], ends[keep], text[keep]

    length = np.maximum(ends - starts, 1).astype(float)
    letters = _LETTER[data]
    n_letters = count(letters)
    hashes, word_ends, rows = word_hashes(data, offsets)
    before = np.searchsorted(word_ends, starts, side="right")
    upto = np.searchsorted(word_ends, ends, side="right")
    words = np.maximum(upto - before, 0).astype(float)

    def share_of_words(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask)))
        return (total[upto] - total[before]) / np.maximum(words, 1)

    # A word is short if a sign or space stands at most four bytes before its end.
    open_ = np.flatnonzero(~letters)
    gap = word_ends - np.concatenate(([-1], open_))[np.searchsorted(open_, word_ends - 1, side="left")]
    other = ~(letters | _DIGIT[data] | _PLAIN[data] | _SPACE[data])
    values = np.column_stack([
        count(_CAPITAL[data]) / np.maximum(n_letters, 1), n_letters / length, count(_DIGIT[data]) / length,
        count(_PLAIN[data]) / length, count(other) / length, n_letters / np.maximum(words, 1) / 10,
        share_of_words(gap <= 4), np.log1p(words) / 5, share_of_words(_seen_before(hashes, rows)),
        share_of_words(np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]), np.ones(len(text))])
    values[~has[text]] = 0
    return Lines(values, length, np.searchsorted(text, np.arange(len(offsets) - 1)))


def with_neighbours(lines: Lines) -> np.ndarray:
    """Each line's features, then those of the line before and after it (zeros where there is none)."""
    before, after = np.zeros_like(lines.values), np.zeros_like(lines.values)
    before[1:], after[:-1] = lines.values[:-1], lines.values[1:]
    before[lines.first] = 0
    after[np.append(lines.first[1:], len(after)) - 1] = 0
    return np.concatenate([lines.values, before, after], axis=1)


def _running(steps: np.ndarray, longest: int, forward: bool) -> np.ndarray:
    """Products of the 2 x 2 matrices ``steps[:, :, n]`` up to each position (or from it on), each up to a factor."""
    product, reach = steps, 1
    while reach < longest:
        (a, b), (c, d) = product[:, :, :-reach]
        (e, f), (g, h) = product[:, :, reach:]
        both = np.array([[a * e + b * g, a * f + b * h], [c * e + d * g, c * f + d * h]])
        both /= both.max(axis=(0, 1))
        product = np.concatenate([product[:, :, :reach], both] if forward else [both, product[:, :, -reach:]], axis=2)
        reach *= 2
    return product


def marginals(odds: np.ndarray, follow: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being (bad, good), and of each pair of labels with the line before it.

    ``odds`` are the lines' own log odds of being good, ``follow`` the log weights of a label (column) after
    another (row).  Labels come first in the results, lines last.  Pairs across texts are zero.
    """
    n = len(odds)
    own = np.exp(np.stack([np.minimum(-odds, 0), np.minimum(odds, 0)]))
    step = np.exp(follow - follow.max())[:, :, None] * own
    longest = int(np.diff(np.append(first, n)).max())
    # A first line follows either label alike: equal rows forget everything before.
    ahead = step.copy()
    ahead[:, :, first] = own[:, first]
    alpha = _running(ahead, longest, True).sum(axis=0)
    back = np.concatenate([step[:, :, 1:], np.ones((2, 2, 1))], axis=2)
    back[:, :, first[1:] - 1] = 1
    beta = _running(back, longest, False).sum(axis=1)
    line = alpha * beta
    pair = np.zeros((2, 2, n))
    pair[:, :, 1:] = alpha[:, None, :-1] * step[:, :, 1:] * beta[:, 1:]
    pair[:, :, first] = 0
    return line / line.sum(axis=0), pair / np.maximum(pair.sum(axis=(0, 1)), 1e-300)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    follow: np.ndarray
    constant: float | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Share of each text that is good, from 0 to 1."""
        out = np.full(len(texts), 0.5 if self.constant is None else self.constant)
        for at, data, offsets in text_runs(texts) if self.constant is None else ():
            lines = lines_of(data, offsets)
            good = marginals(with_neighbours(lines) @ self.weights, self.follow, lines.first)[0][1]
            out[at:at + len(lines.first)] = (np.add.reduceat(good * lines.length, lines.first)
                                             / np.add.reduceat(lines.length, lines.first))
        return np.clip(out, 0, 1)


def fit(texts: pa.Array, good: np.ndarray, weight: np.ndarray, steps: int = 200) -> QualityModel:
    """Fit on texts, their 0/1 labels and weights, by the likelihood of all line labels given the lines."""
    if len(set(good.tolist())) < 2:
        return QualityModel(np.zeros(0), np.zeros((2, 2)), float(good[0]) if len(good) else 0.5)
    runs = [lines_of(data, offsets) for _, data, offsets in text_runs(texts)]
    x = np.concatenate([with_neighbours(r) for r in runs])
    first = np.concatenate([r.first + n for r, n in zip(runs, np.cumsum([0] + [len(r.length) for r in runs]))])
    size = np.diff(np.append(first, len(x)))
    label = np.repeat(good, size)
    share = np.repeat(weight / weight.sum() / size, size)
    spread = x.std(axis=0) + 1e-3
    x = x / spread
    seen = np.zeros((2, 2))
    inner = np.ones(len(x), bool)
    inner[first] = False
    for c in (0, 1):
        seen[c, c] = share[inner & (label == c)].sum()

    params = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        line, pair = marginals(x @ params[:-4], params[-4:].reshape(2, 2), first)
        slope = np.append((line[1] - label) * share @ x, (pair @ share - seen).ravel())
        slope += 1e-5 * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(params[:-4] / spread, params[-4:].reshape(2, 2))


def fit_from(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Fit on about ``per_class`` labelled documents of each class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``.  The sample is drawn from the
    labels alone, so its size is known before it is broadcast against the documents.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    sample, sizes = class_sample(marked, "quality", "doc_id", per_class)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "quality")
            .toArrow().sort_by("doc_id"))
    good = rows["quality"].to_numpy().astype(np.int64)
    drawn = np.maximum(np.bincount(good, minlength=2), 1)
    weight = np.array([sizes.get(c, 0) / drawn[c] for c in (0, 1)])[good]
    return fit(rows["text"].combine_chunks(), good, weight)


def quality_of(text: Column, model: QualityModel) -> Column:
    """The quality of ``text``, from 0 to 1, as a double column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def run_quality(spark: SparkSession, root: str, folds: int = 3, held: int = 1) -> DataFrame:
    """Score every document; fold ``held`` of ``folds`` is held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_from(docs, labels.where(fold_of(F.col("doc_id"), folds) != held))
    scored = docs.select("doc_id", (fold_of(F.col("doc_id"), folds) == held).alias("held_out"),
                         quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
