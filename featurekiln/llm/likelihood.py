"""Masked pseudo-likelihood of texts under a small bidirectional window network.

Every word of a text is predicted from the two words before and the two after it; the log-probabilities of
all words, summed, score the text.  Text like the rest of the corpus scores high for its length; shuffled
or foreign text scores low.

**Words.** The ``WORDS`` most frequent words of the whole corpus are tokens of their own.  Any other word is
one of ``ENDINGS`` classes by its last two bytes, so the network also learns which endings fit where.  The
chance of such a word is that of its class times the word's share of the class in the whole corpus.  Counts of
the ``COMMON`` most frequent words go to every task; those of all others are joined in Spark.

**Network.** Words and classes form ``GROUPS`` groups.  The network first predicts the group, then the member of
the group, so a prediction weighs up the groups and one group's members, not everything.

**Training.** The network starts from the corpus's own word frequencies.  Each partition of the corpus trains
a copy on every word of all its texts, and the copies are averaged, weighted by the words they
have seen, as rows of (parameter, value) that Spark sums.  Only the model itself, whose size is fixed,
reaches the driver.

A null text, or one without words, has log-probability 0 and no average.  An empty corpus gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.store import stored
from featurekiln.llm.textbuf import text_runs, word_hashes

WORDS = 448
ENDINGS = 64
GROUPS = 16
COMMON = 1 << 15
WIDTH = 32
BATCH = 4096
_KINDS = WORDS + ENDINGS
_MEMBERS = _KINDS // GROUPS
_SIDES = (-2, -1, 1, 2)


def _to_chances(scores: np.ndarray) -> np.ndarray:
    """The softmax of each row, in place."""
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


@dataclass
class WindowNetwork:
    """``tanh`` of summed context vectors, one table for each place in the window, then a softmax in two levels."""

    context: np.ndarray  # (places, kinds + 1, width); the last kind stands beyond the text's ends
    group: np.ndarray  # (width, groups)
    group_bias: np.ndarray  # (groups,)
    member: np.ndarray  # (groups, width, members)
    member_bias: np.ndarray  # (groups, members)

    @classmethod
    def fresh(cls, frequency: np.ndarray) -> WindowNetwork:
        """Small random weights (always the same) over the log frequencies of the kinds."""
        draw = np.random.default_rng(11)
        counts = (frequency + 1).reshape(GROUPS, _MEMBERS)
        whole = counts.sum(axis=1)
        parts = (draw.normal(0, 0.3, (len(_SIDES), _KINDS + 1, WIDTH)), draw.normal(0, 0.05, (WIDTH, GROUPS)),
                 np.log(whole / whole.sum()), draw.normal(0, 0.05, (GROUPS, WIDTH, _MEMBERS)),
                 np.log(counts / whole[:, None]))
        return cls(*(p.astype(np.float32) for p in parts))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.context, self.group, self.group_bias, self.member, self.member_bias

    def forward(self, around: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[slice]]:
        """Hidden values, chances of the groups and of the members of the word's own group, for each row.

        ``word`` must be sorted; the last result has the rows of each group.
        """
        hidden = self.context[0][around[:, 0]]
        for place in range(1, len(_SIDES)):
            hidden += self.context[place][around[:, place]]
        np.tanh(hidden, out=hidden)
        groups = _to_chances(hidden @ self.group + self.group_bias)
        cuts = np.searchsorted(word, np.arange(GROUPS + 1) * _MEMBERS).tolist()
        rows = [slice(*c) for c in zip(cuts, cuts[1:])]
        members = self.member_bias[word // _MEMBERS]
        for group, own in enumerate(rows):
            members[own] += hidden[own] @ self.member[group]
        return hidden, groups, _to_chances(members), rows

    def log_chances(self, around: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The log-probability of each word (sorted) in its surroundings."""
        _, groups, members, _ = self.forward(around, word)
        row = np.arange(len(word))
        group, member = np.divmod(word, _MEMBERS)
        return np.log(np.maximum(groups[row, group].astype(float) * members[row, member], 1e-30))

    def learn(self, around: np.ndarray, word: np.ndarray, memory: list[np.ndarray], rate: float = 0.05) -> None:
        """One AdaGrad step on the mean cross-entropy of a batch, whose words are sorted."""
        hidden, groups, members, rows = self.forward(around, word)
        for error, right in zip((groups, members), np.divmod(word, _MEMBERS)):
            error[np.arange(len(word)), right] -= 1
            error /= len(word)
        back = groups @ self.group.T
        member, member_bias = np.empty_like(self.member), np.empty_like(self.member_bias)
        for group, own in enumerate(rows):
            back[own] += members[own] @ self.member[group].T
            member[group] = hidden[own].T @ members[own]
            member_bias[group] = members[own].sum(axis=0)
        back *= 1 - hidden**2
        context = np.empty_like(self.context)
        cells = np.arange(WIDTH)
        for place in range(len(_SIDES)):
            at = (around[:, place, None] * WIDTH + cells).ravel()
            context[place] = np.bincount(at, weights=back.ravel(), minlength=context[place].size).reshape(-1, WIDTH)
        slopes = (context, hidden.T @ groups, groups.sum(axis=0), member, member_bias)
        for part, by, seen in zip(self.parts(), slopes, memory):
            seen += by**2
            part -= rate * by / np.sqrt(seen + 1e-8)


def _endings(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class, from 0, of each word that ends at ``ends``."""
    return (data[ends - 1].astype(np.int64) * 31 + data[np.maximum(ends - 2, 0)]) % ENDINGS


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words' hashes, sorted; a word's kind is its place here or the class of its ending."""

    hashes: np.ndarray
    common: np.ndarray  # hashes, sorted, of words with a known count
    counts: np.ndarray  # how often each of these occurs
    totals: np.ndarray  # how often words of each class occur

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        """The vocabulary of a corpus with these :func:`word_counts`."""
        top = counts.orderBy(F.desc("count"), "word").limit(COMMON).toArrow()
        words, times = top["word"].to_numpy().view(np.uint64), top["count"].to_numpy()
        totals = np.zeros(ENDINGS)
        for row in counts.groupBy("ending").agg(F.sum("count").alias("count")).collect():
            totals[row["ending"]] = row["count"]
        totals -= np.bincount(top["ending"].to_numpy()[:WORDS], weights=times[:WORDS], minlength=ENDINGS)
        order = np.argsort(words)
        return cls(np.sort(words[:WORDS]), words[order], times[order], totals)

    def frequency(self) -> np.ndarray:
        """How often each kind occurs."""
        own = self.counts[np.searchsorted(self.common, self.hashes)]
        return np.concatenate([own, np.ones(WORDS - len(own)), self.totals])

    def kinds(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The kind of each word, the first word of each row, and the words' hashes."""
        words, ends, rows = word_hashes(data, offsets)
        ending = _endings(data, ends) + WORDS
        if not len(self.hashes):
            return ending, rows, words
        place = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[place] == words, place, ending), rows, words

    def shares(self, kinds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log of each word's share of its kind, and which words' counts aren't known here and taken as 1."""
        logs, rare = np.zeros(len(words)), np.zeros(len(words), bool)
        at = np.flatnonzero(kinds >= WORDS)
        count = np.ones(len(at))
        rare[at] = True
        if len(self.common):
            place = np.minimum(np.searchsorted(self.common, words[at]), len(self.common) - 1)
            found = self.common[place] == words[at]
            count[found] = self.counts[place[found]]
            rare[at[found]] = False
        logs[at] = np.log(count / np.maximum(self.totals[kinds[at] - WORDS], count))
        return logs, rare


def surroundings(kinds: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The context words of the words ``at``; beyond a row's ends stands the extra kind."""
    row = np.searchsorted(rows, at, side="right") - 1
    around = np.full((len(at), len(_SIDES)), _KINDS, np.int64)
    for place, side in enumerate(_SIDES):
        there = at + side
        inside = (there >= rows[row]) & (there < rows[row + 1])
        around[inside, place] = kinds[there[inside]]
    return around


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash), ``ending`` (its class) and ``count`` of every word of ``docs(text)``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_runs(batch["text"]):
                words, ends, _ = word_hashes(data, offsets)
                own, first, count = np.unique(words, return_index=True, return_counts=True)
                yield pa.record_batch({"word": own.view(np.int64), "count": count.astype(np.int64),
                                       "ending": _endings(data, ends[first]).astype(np.int32)})

    found = docs.select(F.lower("text").alias("text")).mapInArrow(counted, "word long, count long, ending int")
    return found.groupBy("word").agg(F.sum("count").alias("count"), F.min("ending").alias("ending"))


def train(docs: DataFrame, counts: DataFrame | None = None) -> tuple[Vocabulary, WindowNetwork]:
    """Learn vocabulary and network from all of ``docs(text)``, whose :func:`word_counts` may be given."""
    texts = docs.select(F.lower("text").alias("text")).where("text IS NOT NULL")
    vocabulary = Vocabulary.of(stored(word_counts(docs), "word-counts") if counts is None else counts)
    frequency = vocabulary.frequency()

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork.fresh(frequency)
        memory, seen = [np.zeros_like(p) for p in network.parts()], 0
        for batch in batches:
            for _, data, offsets in text_runs(batch["text"]):
                kinds, rows, _ = vocabulary.kinds(data, offsets)
                # Neighbouring words resemble each other, so each step takes words from all over the run.
                at = np.random.default_rng(len(kinds)).permutation(len(kinds))
                for start in range(0, len(at), BATCH):
                    some = at[start:start + BATCH]
                    some = some[np.argsort(kinds[some])]
                    network.learn(surroundings(kinds, rows, some), kinds[some], memory)
                seen += len(at)
        if seen:
            values = np.concatenate([p.ravel() for p in network.parts()]).astype(np.float64)
            yield pa.record_batch({"parameter": np.arange(len(values), dtype=np.int32), "value": values * seen,
                                   "weight": np.full(len(values), float(seen))})

    copies = texts.mapInArrow(fitted, "parameter int, value double, weight double")
    mean = (copies.groupBy("parameter").agg((F.sum("value") / F.sum("weight")).alias("value"))
            .toArrow().sort_by("parameter")["value"].to_numpy().astype(np.float32))
    network = WindowNetwork.fresh(frequency)
    if len(mean):
        cuts = np.cumsum([p.size for p in network.parts()])[:-1]
        network = WindowNetwork(*(v.reshape(p.shape) for v, p in zip(np.split(mean, cuts), network.parts())))
    return vocabulary, network


def log_likelihood(text: Column, vocabulary: Vocabulary, network: WindowNetwork) -> Column:
    """A struct of ``words``, ``log_probability``, the sum over all words of ``text``, and ``rare``.

    ``rare`` has the hashes of the words beyond the ``COMMON`` ones.  Each is taken to occur once in the corpus;
    the log of its true count is still to be added.
    """

    def scored(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        kinds, rows, words = vocabulary.kinds(data, offsets)
        logs, rare = vocabulary.shares(kinds, words)
        for start in range(0, len(kinds), BATCH):
            at = start + np.argsort(kinds[start:start + BATCH])
            logs[at] += network.log_chances(surroundings(kinds, rows, at), kinds[at])
        total, before = np.concatenate(([0.0], np.cumsum(logs))), np.concatenate(([0], np.cumsum(rare)))
        return np.diff(rows), total[rows[1:]] - total[rows[:-1]], np.diff(before[rows]), words[rare].view(np.int64)

    @F.arrow_udf("words long, log_probability double, rare array<long>")
    def score(texts: pa.Array) -> pa.Array:
        found = [scored(data, offsets) for _, data, offsets in text_runs(texts)]
        words, logs, sizes, rare = ((np.concatenate(x) for x in zip(*found)) if found else
                                    (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(rare))
        return pa.StructArray.from_arrays([pa.array(words), pa.array(logs), lists], ["words", "log_probability", "rare"])

    return score(F.lower(text))


def text_likelihoods(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` and ``log_probability`` of every row of ``docs(doc_id, text)``, which also train the model."""
    counts = stored(word_counts(docs), "word-counts")
    found = docs.select("doc_id", log_likelihood(F.col("text"), *train(docs, counts)).alias("found"))
    # Written out, so that the row numbers stay the same wherever they are read.
    rows = stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"), "likelihoods")
    repeated = counts.where("count > 1").select("word", F.ln("count").alias("more"))
    more = (rows.select("row", F.explode("rare").alias("word")).join(repeated, "word")
            .groupBy("row").agg(F.sum("more").alias("more")))
    return rows.join(more, "row", "left").select(
        "doc_id", "words", (F.col("log_probability") + F.coalesce("more", F.lit(0.0))).alias("log_probability"))


def run_text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, in all and for each word, under a network trained on all of them."""
    found = text_likelihoods(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("per_word", F.expr("log_probability / nullif(words, 0)"))
