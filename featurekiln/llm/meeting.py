"""Queries streamed past vectors, chunk by chunk: the exact part of a nearest-neighbour search.

Vectors are dealt to chunks that a task can hold, and each is sent once.  Queries go to every chunk they have
to see.  A task keeps one chunk at a time and lets its queries pass in blocks, so its memory depends neither on
the number of queries nor on that of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 20_000
_CELLS = 1 << 22

Match = Callable[[pa.Table, pa.Table], pa.Table]


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _pass(batches: Iterator[pa.RecordBatch], match: Match) -> Iterator[pa.RecordBatch]:
    key, pieces, held = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        place = np.stack([batch[c].to_numpy() for c in ("part", "chunk", "asks")])
        edges = np.flatnonzero((np.diff(place) != 0).any(axis=0)) + 1
        for a, z in pairwise([0, *edges.tolist(), batch.num_rows]):
            if tuple(place[:2, a]) != key:
                key, pieces, held = tuple(place[:2, a]), [], None
            rows = pa.Table.from_batches([batch.slice(a, z - a)])
            if not place[2, a]:
                pieces.append(rows)
            elif pieces:
                held = pa.concat_tables(pieces) if held is None else held
                step = max(1, _CELLS // len(held))
                for start in range(0, len(rows), step):
                    yield from match(held, rows.slice(start, step)).to_batches()


def meet(held: DataFrame, asked: DataFrame, match: Match, schema: str) -> DataFrame:
    """What ``match(held rows, asked rows)`` returns for every chunk and its queries.

    Both tables name the chunk by ``part`` (long) and ``chunk`` (int).  The held rows of a chunk must fit a task.
    """
    both = (held.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
            .repartition("part", "chunk").sortWithinPartitions("part", "chunk", "asks"))
    return both.mapInArrow(lambda batches: _pass(batches, match), schema)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest finite scores of each row; ties go to earlier columns."""
    if scores.shape[1] <= k:
        return np.isfinite(scores)
    least = np.partition(scores, -k, axis=1)[:, -k:].min(axis=1, keepdims=True)
    above, ties = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return (above | (ties & (np.cumsum(ties, axis=1) <= room))) & np.isfinite(scores)
