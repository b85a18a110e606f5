"""Spelling variants: words one letter apart, grouped under the form that is written most.

**Pair dictionary.** All words stand in a trie, and their reverses in another.  A word's node after ``i`` letters in
the first and its node for the letters from ``j`` on in the second make a pair of integers ``(prefix, suffix)``.
With ``j = i`` the pair is the word split at ``i``, with ``j = i + 1`` it skips the letter between.  Two words with
one pair that skips a letter differ in that letter alone.  A word that skips a letter and one that is split
at the same pair differ by that letter being there or not.  So all neighbours meet in a pair, and every meeting
is a neighbour; no word is compared with another.

A node's number is made from its parent's number and the letter that leads to it.  Every task thus numbers the
same node alike without a dictionary that all would have to share.  Both numbers of a pair have 64 bits.

At most one word for each letter of the alphabet, and one split word, share a pair.  Each pair tells its words only how
many neighbours they have there and which is the most frequent, never all combinations.

Null words are left out.  Ties between equally frequent forms go to the first in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.llm.store import stored

LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 7
LEAST_USES = 2
TIMES = 10

_NONE = np.iinfo(np.int64).max
_SPLIT, _SKIPS, _SKIPS_REPEAT = 0, 1, 2


def words_of(text: Column, least: int = LEAST_LETTERS) -> Column:
    """The runs of at least ``least`` Latin letters in ``text``, A to Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda word: F.translate(word, UPPER, LOWER))


def _child(parent: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """The number of the trie node that ``letter`` leads to from ``parent``."""
    x = (parent ^ (letter + np.uint64(0x632BE59BD9B4E019))) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def node_pairs(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix node, suffix node and kind of each pair of words of one length (one word a row)."""
    words, size = letters.shape
    letters = letters.astype(np.uint64)
    prefix = np.full((words, size + 1), 1, np.uint64)
    suffix = np.full((words, size + 1), 2, np.uint64)
    for i in range(size):
        prefix[:, i + 1] = _child(prefix[:, i], letters[:, i])
        suffix[:, size - i - 1] = _child(suffix[:, size - i], letters[:, size - i - 1])
    # Leaving out any of several equal letters in a row gives the same word, so only the first of them counts.
    repeats = np.zeros((words, size), bool)
    repeats[:, 1:] = letters[:, 1:] == letters[:, :-1]
    return (np.concatenate([prefix, prefix[:, :-1]], axis=1), np.concatenate([suffix, suffix[:, 1:]], axis=1),
            np.concatenate([np.full(prefix.shape, _SPLIT), np.where(repeats, _SKIPS_REPEAT, _SKIPS)], axis=1))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each word in ``id``, ``word``."""
    for batch in batches:
        ids, words = batch["id"].to_numpy(), batch["word"].to_pylist()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            step = max(1, (1 << 18) // (size + 1))
            for part in (own[i:i + step] for i in range(0, len(own), step)):
                letters = np.frombuffer("".join([words[i] for i in part]).encode("utf-32-le"), np.uint32)
                prefix, suffix, kind = node_pairs(letters.reshape(len(part), size))
                yield pa.record_batch({
                    "prefix": prefix.ravel().view(np.int64), "suffix": suffix.ravel().view(np.int64),
                    "kind": kind.ravel().astype(np.int8), "id": np.repeat(ids[part], kind.shape[1])})


def neighbours_in(start: np.ndarray, kind: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many neighbours each word has in its pair, and the least id among them.

    ``start`` is where each pair's rows begin.
    """
    size = np.diff(np.append(start, len(ids)))
    skips, split = kind != _SPLIT, kind == _SPLIT

    def least(among: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(np.where(among, ids, _NONE), start), size)

    def count(among: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(among.astype(np.int64), start), size)

    first = least(skips)
    other = np.where(ids == first, least(skips & (ids != first)), first)
    once = kind == _SKIPS
    near = np.where(split, count(once), count(skips) - 1 + np.where(once, count(split), 0))
    best = np.where(split, least(once), np.where(once, np.minimum(other, least(split)), other))
    return near, best


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id``, ``near`` and ``best`` of the words that meet in a pair; rows come sorted by pair."""
    rest: list[np.ndarray] | None = None

    def met(rows: list[np.ndarray], new: np.ndarray) -> pa.RecordBatch:
        near, best = neighbours_in(np.flatnonzero(new), rows[2], rows[3])
        some = near > 0
        return pa.record_batch({"id": rows[3][some], "near": near[some], "best": best[some]})

    for batch in batches:
        rows = [batch[c].to_numpy() for c in ("prefix", "suffix", "kind", "id")]
        rows = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows)]
        if not len(rows[0]):
            continue
        new = np.concatenate(([True], (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)))
        last = int(np.flatnonzero(new)[-1])
        if last:
            yield met([x[:last] for x in rows], new[:last])
        rest = [x[last:] for x in rows]
    if rest is not None:
        yield met(rest, np.arange(len(rest[0])) == 0)


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``: where the forms in ``forms(id, form)`` lead in the end.

    Every step looks twice as far.  A form is ``TIMES`` as frequent as its word, so chains are short.
    """
    roots = stored(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").limit(1).count():
            return roots
        roots = stored(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES,
                      times: int = TIMES) -> DataFrame:
    """Neighbours and usual form of every distinct word in ``words(word)``, which has a row for each use.

    Words of fewer letters or uses than asked for are left out.  Returns ``word``; ``form``, its most frequent
    neighbour if that is at least ``times`` as frequent, else null; ``root``, where forms lead from the word in
    the end (the word itself without a form); ``n`` uses; ``n_near`` neighbours; ``form_n``, uses of the form.
    """
    counts = stored(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= least_uses), "words")
    # Ids follow frequency, so the least id is the most frequent word.
    ranked = stored(counts.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "ranks")
    near = (ranked.select("id", "word").mapInArrow(_pairs, "prefix long, suffix long, kind byte, id long")
            .repartition("prefix", "suffix").sortWithinPartitions("prefix", "suffix")
            .mapInArrow(_neighbours, "id long, near long, best long")
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))
    form = ranked.select(F.col("id").alias("best"), F.col("word").alias("form_word"), F.col("n").alias("uses"))
    judged = stored(ranked.join(near, "id", "left").join(form, "best", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("uses") >= times * F.col("n"), F.col(c)).alias(name)
          for c, name in (("best", "form_id"), ("form_word", "form"), ("uses", "form_n"))]), "neighbours")
    roots = _roots(judged.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("form")))
    named = roots.join(ranked.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return judged.join(named.select("id", "root_word"), "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
