"""Approximate nearest neighbours by multiprobe p-stable hashing.

Unit vectors are projected on Gaussian (2-stable) directions and cut into steps of ``width``; the steps of
``directions`` projections name a bucket, and ``tables`` independent tables are kept.  A query visits
buckets of each table in the order of their estimated chance of holding a neighbour at cosine ``nearness``,
until these chances add up to ``reach``.  The vectors met in any table are ranked by their exact cosine.

The number of buckets depends on the projections, not on the number of vectors, so the list of occupied
buckets is small enough for the driver.  Each vector is sent once for each table.  A bucket of more than
``meeting.CHUNK_ROWS`` vectors, such as that of one very common vector, is cut into chunks, and its queries pass
all of them; a task hands on only its best few candidates for each query.

Vectors that are null, zero, of another length than most, or hold null or non-finite components take no
part.  Ties go to the smaller id.  A query without candidates returns no row.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekiln.llm.meeting import CHUNK_ROWS, matrix, meet


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    """The normal distribution function, to about 1e-4."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * x + 0.07056 * x**3, -60, 60)))


@dataclass
class Hashing:
    """The projections of all tables."""

    size: int
    tables: int = 2
    directions: int = 6
    width: float = 2.4
    nearness: float = 0.42
    reach: float = 0.88
    seed: int = 7
    lines: np.ndarray = field(init=False)
    shifts: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        draw = np.random.default_rng(self.seed)
        self.lines = draw.normal(size=(self.tables, self.size, self.directions))
        self.shifts = draw.uniform(0, self.width, size=(self.tables, self.directions))

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table, packed into one number (8 bits a step)."""
        steps = np.floor((np.einsum("vd,tdk->tvk", unit, self.lines) + self.shifts[:, None]) / self.width)
        steps = np.clip(steps + 128, 0, 255).astype(np.int64)
        packed = np.arange(self.tables)[:, None] << 8 * self.directions
        for k in range(self.directions):
            packed = packed + (steps[:, :, k] << 8 * k)
        return packed.T

    def probes(self, unit: np.ndarray, occupied: np.ndarray) -> list[np.ndarray]:
        """Positions in ``occupied`` that each query visits, the likeliest first."""
        out: list[list[np.ndarray]] = [[] for _ in unit]
        spread = sqrt(1 - self.nearness**2)
        for t in range(self.tables):
            own = np.flatnonzero(occupied >> 8 * self.directions == t)
            chance = np.ones((len(unit), len(own)))
            for k in range(self.directions):
                low = ((occupied[own] >> 8 * k & 255) - 128) * self.width - self.shifts[t, k]
                centre = self.nearness * (unit @ self.lines[t, :, k])[:, None]
                chance *= (_normal_cdf((low + self.width - centre) / spread) - _normal_cdf((low - centre) / spread))
            order = np.argsort(-chance, axis=1, kind="stable")
            before = np.cumsum(np.take_along_axis(chance, order, 1), axis=1) / np.maximum(
                chance.sum(axis=1, keepdims=True), 1e-300)
            for i, visits in enumerate((before < self.reach).sum(axis=1) + 1):
                out[i].append(own[order[i, :visits]])
        return [np.concatenate(x) for x in out]


def _places(part: np.ndarray, chunk: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Lists of ``sizes`` places, taken from the given parts and chunks in turn."""
    both = pa.StructArray.from_arrays([pa.array(part, pa.int64()), pa.array(chunk, pa.int32())], ["part", "chunk"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), both)


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and cosine of the ``k`` nearest vectors of each query, without the query itself."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Of equal vectors only the first k + 1 ids can be among the nearest.
    _, same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
    by_class = np.argsort(same, kind="stable")
    first = np.concatenate(([0], np.cumsum(np.bincount(same))[:-1]))
    nth = np.empty(len(ids), np.int64)
    nth[by_class] = np.arange(len(ids)) - first[same[by_class]]
    ids, vectors = ids[nth <= k], vectors[nth <= k]
    q_norm, v_norm = (np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (queries, vectors))
    rough = (queries / q_norm[:, None]) @ (vectors / v_norm[:, None]).T
    rough[query_ids[:, None] == ids[None, :]] = -2
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -1.5)
    i, j = np.nonzero(rough >= np.maximum(least - 1e-9, -1.5)[:, None])
    score = np.einsum("ij,ij->i", queries[i], vectors[j]) / (q_norm[i] * v_norm[j])
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    keep = np.arange(len(i)) - np.searchsorted(i, i) < k
    return query_ids[i[keep]], ids[j[keep]], score[keep]


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of the vectors that have a direction and the usual length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, **hashing) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    Both tables have the columns ``id`` (long) and ``vector``; a query is never its own neighbour.
    """
    vectors, queries = usable(vectors), usable(queries)
    one = vectors.select(F.size("vector")).first()
    hashes = Hashing(one[0] if one else 1, **hashing)

    def unit(column: pa.Array) -> np.ndarray:
        x = matrix(pa.chunked_array([column]))
        x /= np.abs(x).max(axis=1, keepdims=True)
        return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]

    @F.arrow_udf("array<long>")
    def buckets(column: pa.Array) -> pa.Array:
        return pa.array(list(hashes.buckets(unit(column))), pa.list_(pa.int64()))

    counts = sorted((r[0], r[1]) for r in vectors.select(F.explode(buckets("vector")).alias("bucket"))
                    .groupBy("bucket").count().collect())
    occupied = np.array([c[0] for c in counts], np.int64)
    chunks = np.array([-(-c[1] // CHUNK_ROWS) for c in counts], np.int64)

    @F.arrow_udf("array<struct<part:long,chunk:int>>")
    def places(column: pa.Array, draw: pa.Array) -> pa.Array:
        own = hashes.buckets(unit(column))
        chunk = draw.to_numpy()[:, None] % chunks[np.searchsorted(occupied, own)]
        return _places(own.ravel(), chunk.ravel(), np.full(len(own), own.shape[1]))

    @F.arrow_udf("array<struct<part:long,chunk:int>>")
    def visits(column: pa.Array) -> pa.Array:
        probed = hashes.probes(unit(column), occupied)
        seen = np.concatenate(probed)
        times = chunks[seen]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return _places(np.repeat(occupied[seen], times), nth, np.array([chunks[p].sum() for p in probed]))

    there = vectors.select("id", "vector", F.explode(places("vector", F.xxhash64("id"))).alias("at"))
    asked = queries.select("id", "vector", F.explode(visits("vector")).alias("at"))

    def met(held: pa.Table, asking: pa.Table) -> pa.Table:
        found = best_of(asking["id"].to_numpy(), matrix(asking["vector"]), held["id"].to_numpy(),
                        matrix(held["vector"]), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = meet(there.select("id", "vector", "at.*"), asked.select("id", "vector", "at.*"), met,
                 "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The five nearest vectors of each vector whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % every == 0))
