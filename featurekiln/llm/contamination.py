"""Benchmark passages in training text, found by greedy string tiling.

Texts and benchmark items are taken as lower-case words.  Karp-Rabin hashes of every ``TILE`` consecutive
words seed the matches between a text and the items; seeds that follow each other make one longer match.
Tiling then marks the longest match whose words are still free on both sides, again and again, until no
free match of ``TILE`` words is left.  An item counts as leaked if tiles cover at least ``COVERAGE`` of its
words, in whatever order they stand in the text.

The index of benchmark items is sent to the tasks.  A benchmark of more than ``BLOCK_CHARS`` characters is taken
block by block, each in a job of its own, so neither the driver nor a task ever holds more than one block.  The
texts themselves are never shuffled.  Seeds are paired in runs of bounded size, also where a text or an item says
the same thing over and over.

Null and empty texts hold no leak.  Items that are null or shorter than ``TILE`` words are no evidence and
never match.  Items with equal text are each reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.store import stored
from featurekiln.llm.textbuf import text_runs, word_hashes

TILE = 5
COVERAGE = 0.5
BLOCK_CHARS = 1 << 24
PAIRS = 1 << 19
LEAKS = "array<struct<item_id:long,coverage:double,tiles:int>>"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xBF58476D1CE4E5B9)


def rolling(words: np.ndarray, tile: int) -> np.ndarray:
    """Karp-Rabin hashes of every ``tile`` consecutive words."""
    size = max(0, len(words) - tile + 1)
    total = np.zeros(size, np.uint64)
    for i in range(tile):
        total = total * _STEP + words[i:i + size]
    return (total ^ (total >> np.uint64(29))) * _BASE


def tile(matches: list[tuple[int, int, int]], shortest: int, size: int) -> tuple[int, int]:
    """Words covered and tiles used by greedy tiling of ``(text position, item position, length)`` matches.

    ``size`` is the length of the item.
    """
    heap = [(-length, i, j) for i, j, length in matches]
    heapify(heap)
    text_used, item_used, tiles = set(), set(), 0
    while heap and len(item_used) <= size - shortest:
        length, i, j = heappop(heap)
        free = [i + n not in text_used and j + n not in item_used for n in range(-length)]
        if all(free):
            text_used.update(range(i, i - length))
            item_used.update(range(j, j - length))
            tiles += 1
            continue
        start = 0
        for n, ok in enumerate([*free, False]):
            if not ok:
                if n - start >= shortest:
                    heappush(heap, (start - n, i + start, j + start))
                start = n + 1
    return len(item_used), tiles


class BenchmarkIndex:
    """The seeds of a block of benchmark items, sorted by hash."""

    def __init__(self, ids: list[int], texts: pa.Array, shortest: int = TILE, coverage: float = COVERAGE):
        self.ids, self.shortest, self.coverage = ids, shortest, coverage
        self.lengths = np.zeros(len(ids), np.int64)
        hashes, items, places = [], [], []
        for first, data, offsets in text_runs(texts):
            words, _, rows = word_hashes(data, offsets)
            self.lengths[first:first + len(offsets) - 1] = np.diff(rows)
            seeds, item, place = self._seeds(words, rows)
            hashes.append(seeds)
            items.append(item + first)
            places.append(place)
        hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.items = np.concatenate([np.empty(0, np.int64), *items])[order]
        self.places = np.concatenate([np.empty(0, np.int64), *places])[order]
        self.hint = np.zeros(1 << 22, bool)
        self.hint[self.hashes >> np.uint64(42)] = True

    def _seeds(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, row and place in the row of every seed that lies within one row."""
        seeds = rolling(words, self.shortest)
        row = np.searchsorted(rows, np.arange(len(seeds)), side="right") - 1
        whole = np.arange(len(seeds)) + self.shortest <= rows[row + 1]
        return seeds[whole], row[whole], np.flatnonzero(whole) - rows[row[whole]]

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """The leaked items of each lower-cased text."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, data, offsets in text_runs(texts):
            words, _, rows = word_hashes(data, offsets)
            seeds = rolling(words, self.shortest)
            at = np.flatnonzero(self.hint[seeds >> np.uint64(42)])
            at = at[at + self.shortest <= rows[np.searchsorted(rows, at, side="right")]]
            at = at[self._telling(seeds, at)]
            low = np.searchsorted(self.hashes, seeds[at], side="left")
            count = np.searchsorted(self.hashes, seeds[at], side="right") - low
            at, low, count = at[count > 0], low[count > 0], count[count > 0]
            for (text, item), matches in self._matches(rows, at, low, count).items():
                covered, tiles = tile(matches, self.shortest, int(self.lengths[item]))
                if covered >= self.coverage * self.lengths[item]:
                    found[first + text].append({"item_id": self.ids[item], "tiles": tiles,
                                                "coverage": covered / float(self.lengths[item])})
        return [sorted(x, key=lambda leak: leak["item_id"]) for x in found]

    def _telling(self, seeds: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaves out the middle of long repetitions of one word.

        All tiles of an item together are no longer than the item, so they find the same room near the ends.
        """
        room = 2 * int(self.lengths.max(initial=0))
        new = np.append(True, (np.diff(at) != 1) | (seeds[at[1:]] != seeds[at[:-1]]))[:len(at)]
        begin = np.flatnonzero(new)
        size = np.diff(np.append(begin, len(at)))
        nth = np.arange(len(at)) - np.repeat(begin, size)
        return (nth < room) | (np.repeat(size, size) - nth <= room)

    def _matches(self, rows: np.ndarray, at: np.ndarray, low: np.ndarray, count: np.ndarray) -> dict:
        """Matches of each text and item: seeds on one diagonal, joined as long as they go.

        The seed at ``at`` equals the ``count`` index entries from ``low`` on.
        """
        parts = [np.empty((5, 0), np.int64)]
        run = np.cumsum(count) // PAIRS
        for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(run)) + 1):
            times = count[own]
            entry = np.repeat(low[own] - np.cumsum(times) + times, times) + np.arange(times.sum())
            begin = np.repeat(at[own], times)
            row = np.searchsorted(rows, begin, side="right") - 1
            parts.append(_joined(np.stack([row, self.items[entry], begin - self.places[entry], begin, np.ones_like(begin)])))
        matches = defaultdict(list)
        for row, item, shift, begin, seeds in _joined(np.concatenate(parts, axis=1)).T.tolist():
            matches[row, item].append((begin, begin - shift, seeds + self.shortest - 1))
        return matches


def _joined(pieces: np.ndarray) -> np.ndarray:
    """Joins pieces ``(text, item, diagonal, begin, seeds)`` that follow each other on a diagonal."""
    pieces = pieces[:, np.lexsort(pieces[3::-1])]
    row, item, shift, begin, seeds = pieces
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(pieces[:3], axis=1) != 0).any(axis=0) | (begin[1:] != begin[:-1] + seeds[:-1])
    first = np.flatnonzero(new)
    total = np.add.reduceat(seeds, first) if len(first) else seeds
    return np.concatenate([pieces[:4, first], total[None]])


def _finder(index: BenchmarkIndex) -> Callable[[Column], Column]:
    kind = pa.list_(pa.struct({"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.int32()}))

    @F.arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(index.leaks(texts), kind)

    find = find.asNondeterministic()
    return lambda text: find(F.lower(text))


def _blocks(benchmark: DataFrame, shortest: int, coverage: float, block_chars: int) -> Iterator[Callable[[Column], Column]]:
    """For each block of ``benchmark(item_id, text)``, what makes the leaks of a text column (:data:`LEAKS`)."""
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select(
        F.col("item_id").cast("long"), F.lower("text").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().sort_by("item_id")
        yield _finder(BenchmarkIndex(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), shortest, coverage))


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = TILE, coverage: float = COVERAGE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``tiles`` of every item of ``benchmark`` that a text leaks."""
    found = None
    for leaks_of in _blocks(benchmark, shortest, coverage, block_chars):
        part = stored(docs.select("doc_id", F.explode(leaks_of(F.col("text"))).alias("leak")).select("doc_id", "leak.*"), "leaks")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.select("doc_id", F.explode(F.array().cast(LEAKS)).alias("leak")).select("doc_id", "leak.*")
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = TILE, coverage: float = COVERAGE,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without rows whose text leaks an item of ``benchmark``."""
    left, more = docs, False
    for leaks_of in _blocks(benchmark, shortest, coverage, block_chars):
        left = stored(left, "unleaked") if more else left
        found = left.select(F.struct("*").alias("row"), leaks_of(F.col("text")).alias("leaks"))
        left, more = found.where(F.size("leaks") == 0).select("row.*"), True
    return left


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document that leaks a benchmark item, with the item and how much of it is covered."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
