"""Hard negatives: rows of another label that are close to an anchor, but less close than a positive.

Closeness is the inner product.  An anchor's positives are the rows of its own label with the highest products.
A hard negative of a positive has another label and a product between ``low`` and ``high`` percent of the
positive's, so it is hard to tell apart and yet unlikely to be a positive with a wrong label.

**Tree.** One more component lifts all vectors to the same length.  Their distance to an anchor then follows from
the product alone, and a window of products is an annulus of distances.  Every node of the tree has ``DEGREE`` split
points, and a vector goes down to the nearest of them (its side of the hyperplanes between them).  Each split
point stores how near and how far the vectors below every one of its siblings are.  By the triangle inequality
a subtree is left out once one of these ranges shows that none of its vectors lies in an anchor's annulus.  All
vectors of the leaves that remain are compared exactly, so nothing is lost.

The split points come from a sample of ``SAMPLE`` vectors, and the tree has at most ``DEGREE ** DEPTH`` leaves;
ranges and leaves cover every vector.  The sample also gives each anchor a first bound for its positives.  A leaf
of more than ``meeting.CHUNK_ROWS`` vectors, such as that of one very common vector, is cut into chunks.

Rows take no part if the id, the label, the vector or a component is null, a component isn't finite, or the vector
has another length than most.  Ties go to the smaller id.  An anchor without positives returns no row, nor does
a positive without negatives; a positive with a negative product has none.  Rows that repeat an id count as one
row each, but never for an anchor of the same id.  Products are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.llm.meeting import CHUNK_ROWS, best, matrix, meet
from featurekiln.llm.store import stored

SAMPLE = 4096
DEGREE = 8
DEPTH = 4
LEAF_ROWS = 2000


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """``vectors`` with one more component that makes all of them ``length`` long."""
    rest = np.sqrt(np.maximum(length**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``."""
    square = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


@dataclass
class Tree:
    """Split points and ranges; the children of node ``n`` are ``n * DEGREE + 1`` to ``n * DEGREE + DEGREE``."""

    depth: int
    length: float
    splits: list[np.ndarray] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None

    @classmethod
    def over(cls, sample: np.ndarray, depth: int, length: float) -> Tree:
        """A tree with split points from ``sample`` and no ranges yet."""
        tree, points = cls(depth, length), lifted(sample, length)
        below = {0: np.arange(len(points))}
        for node in range(tree.first_leaf):
            # A node that no sampled vector reaches splits like its parent.
            own = below.get(node, np.empty(0, int))
            own = own if len(own) else below[(node - 1) // DEGREE]
            below[node] = own
            tree.splits.append(points[cls._apart(points, own)])
            nearest = distances(points[own], tree.splits[node]).argmin(axis=1)
            below |= {node * DEGREE + 1 + j: own[nearest == j] for j in range(DEGREE)}
        return tree

    @staticmethod
    def _apart(points: np.ndarray, own: np.ndarray) -> np.ndarray:
        """``DEGREE`` of the first few points, each as far as can be from those before it."""
        few = own[:3 * DEGREE]
        chosen = [few[0]]
        gap = distances(points[few], points[few[:1]])[:, 0]
        while len(chosen) < DEGREE:
            chosen.append(few[gap.argmax()])
            gap = np.minimum(gap, distances(points[few], points[chosen[-1:]])[:, 0])
        return np.array(chosen)

    @property
    def first_leaf(self) -> int:
        return (DEGREE**self.depth - 1) // (DEGREE - 1)

    def descend(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaf of each vector, and the nearest and farthest of them below every child of every node.

        The ranges are of shape (node, split point, child).
        """
        points = lifted(vectors, self.length)
        node = np.zeros(len(points), int)
        near = np.full((self.first_leaf, DEGREE, DEGREE), np.inf)
        far = np.full_like(near, -np.inf)
        for _ in range(self.depth):
            for n in np.unique(node):
                own = np.flatnonzero(node == n)
                apart = distances(points[own], self.splits[n])
                child = apart.argmin(axis=1)
                for j in np.unique(child):
                    near[n, :, j] = apart[child == j].min(axis=0)
                    far[n, :, j] = apart[child == j].max(axis=0)
                node[own] = n * DEGREE + 1 + child
        return node, near, far

    def leaves(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a leaf that may hold vectors whose product is within ``low`` and ``high``."""
        points = np.column_stack([queries, np.zeros(len(queries))])
        total = np.einsum("ij,ij->i", queries, queries) + self.length**2
        inner, outer = (np.sqrt(np.maximum(total - 2 * s, 0)) for s in (high, low))
        slack = 1e-6 * np.sqrt(total) + 1e-6
        inner, outer = inner - slack, outer + slack
        found = [(np.flatnonzero(low <= high), 0)]
        for _ in range(self.depth):
            found, above = [], found
            for own, n in above:
                to = distances(points[own], self.splits[n])[:, :, None]
                least = np.maximum(to - self.far[n], self.near[n] - to).max(axis=1)
                most = (to + self.far[n]).min(axis=1)
                open_ = (least <= outer[own, None]) & (most >= inner[own, None]) & np.isfinite(self.far[n, 0])
                found += [(own[open_[:, j]], n * DEGREE + 1 + j) for j in range(DEGREE) if open_[:, j].any()]
        return (np.concatenate([np.empty(0, int), *[own for own, _ in found]]),
                np.concatenate([np.empty(0, int), *[np.full(len(own), n) for own, n in found]]))


def in_steps(vector: Column, steps: int = 256) -> Column:
    """Components in whole steps of ``1 / steps``, so products are whole numbers and the same on every machine."""
    whole = F.transform(vector.cast("array<double>"), lambda x: x * steps)
    return F.transform(whole, lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x)
                       .otherwise(F.floor(x).cast("double")))


def usable(rows: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows without nulls or components that aren't finite."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("id IS NOT NULL AND label IS NOT NULL").where(finite).select(
        F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))


def _grown(rows: DataFrame) -> tuple[Tree, pa.Table]:
    """A tree with split points but no ranges, and the sample that they come from."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = rows.agg(F.count("*"), F.max(square)).first()
    sample = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE).toArrow()
    depth = 1
    while depth < DEPTH and DEGREE**depth * LEAF_ROWS < count:
        depth += 1
    vectors = matrix(sample["vector"]) if len(sample) else np.zeros((1, 1))
    return Tree.over(vectors, depth, float(np.sqrt(longest or 0))), sample


def _planted(rows: DataFrame, tree: Tree) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with their leaf as ``part`` and a ``chunk``, and the number of chunks of each leaf.

    Fills in the ranges of ``tree``.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.descend(matrix(pa.chunked_array([batch["vector"]])))[0]
                yield batch.append_column("part", pa.array(leaf, pa.int64()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.full((tree.first_leaf, DEGREE, DEGREE), np.inf)
        far, leaves = np.full_like(near, -np.inf), np.zeros(tree.first_leaf * DEGREE + 1, np.int64)
        for batch in batches:
            if batch.num_rows:
                leaf, low, high = tree.descend(matrix(pa.chunked_array([batch["vector"]])))
                near, far = np.minimum(near, low), np.maximum(far, high)
                leaves += np.bincount(leaf, minlength=len(leaves))
        at = np.flatnonzero(np.isfinite(near.ravel()))
        held = np.flatnonzero(leaves)
        yield pa.record_batch({
            "kind": np.repeat([0, 1], [len(at), len(held)]), "at": np.concatenate([at, held]),
            "near": np.concatenate([near.ravel()[at], np.zeros(len(held))]),
            "far": np.concatenate([far.ravel()[at], np.zeros(len(held))]),
            "n": np.concatenate([np.zeros(len(at), np.int64), leaves[held]])})

    placed = stored(rows.mapInArrow(place, "id long, label long, vector array<double>, part long"), "leaves")
    found = (placed.select("vector").mapInArrow(measure, "kind long, at long, near double, far double, n long")
             .groupBy("kind", "at").agg(F.min("near"), F.max("far"), F.sum("n")).toPandas().to_numpy(float))
    tree.near = np.full((tree.first_leaf, DEGREE, DEGREE), np.inf)
    tree.far = np.full_like(tree.near, -np.inf)
    ranges, leaves = found[found[:, 0] == 0], found[found[:, 0] == 1]
    tree.near.ravel()[ranges[:, 1].astype(int)] = ranges[:, 2]
    tree.far.ravel()[ranges[:, 1].astype(int)] = ranges[:, 3]
    chunks = np.zeros(tree.first_leaf * DEGREE + 1, np.int64)
    chunks[leaves[:, 1].astype(int)] = -(-leaves[:, 4].astype(np.int64) // CHUNK_ROWS)
    count = F.element_at(F.lit(np.maximum(chunks, 1).tolist()), (F.col("part") + 1).cast("int"))
    return placed.withColumn("chunk", F.pmod(F.xxhash64("id", "vector"), count).cast("int")), chunks


def _visits(queries: pa.Table, tree: Tree, chunks: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.Table:
    """Each query once for every chunk that it has to see."""
    query, leaf = tree.leaves(matrix(queries["vector"]), low, high)
    times = chunks[leaf]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return (queries.take(np.repeat(query, times)).append_column("part", pa.array(np.repeat(leaf, times), pa.int64()))
            .append_column("chunk", pa.array(nth, pa.int32())))


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score`` for each combination of ``keys``, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the ``positives`` nearest positives of every anchor.

    Both tables have ``id``, ``label`` and ``vector``.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows, anchors = usable(rows), usable(anchors)
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual else 0
    rows, anchors = (x.where((F.size("vector") == size) & (F.size("vector") > 0)) for x in (rows, anchors))
    tree, sample = _grown(rows)
    placed, chunks = _planted(rows, tree)
    query = "id long, label long, vector array<double>"
    sample_ids, sample_labels = (sample[c].to_numpy() for c in ("id", "label"))
    sample_vectors = matrix(sample["vector"]) if len(sample) else np.zeros((0, 1))

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors with the leaves that may hold a positive better than those of the sample."""
        for batch in batches:
            if batch.num_rows:
                asked = pa.Table.from_batches([batch])
                score = matrix(asked["vector"]) @ sample_vectors.T
                other = ((asked["label"].to_numpy()[:, None] != sample_labels)
                         | (asked["id"].to_numpy()[:, None] == sample_ids))
                score[other] = -np.inf
                known = (np.partition(score, -positives, axis=1)[:, -positives] if len(sample_ids) >= positives
                         else np.full(len(asked), -np.inf))
                yield from _visits(asked, tree, chunks, known, np.full(len(asked), np.inf)).to_batches()

    def same_label(held: pa.Table, asked: pa.Table) -> pa.Table:
        held = held.sort_by("id")
        ids, asking = held["id"].to_numpy(), asked["id"].to_numpy()
        score = matrix(asked["vector"]) @ matrix(held["vector"]).T
        score[(asked["label"].to_numpy()[:, None] != held["label"].to_numpy()) | (asking[:, None] == ids)] = -np.inf
        i, j = np.nonzero(best(score, positives))
        return pa.table({"query_id": asking[i], "vec_id": ids[j], "score": score[i, j].astype(np.int64)})

    found = meet(placed, anchors.mapInArrow(seek, f"{query}, part long, chunk int"), same_label,
                 "query_id long, vec_id long, score long")
    nearest = stored(_first(found, ["query_id"], positives).withColumnRenamed("rank", "nth"), "positives")

    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors with the leaves that may hold a hard negative."""
        for batch in batches:
            if batch.num_rows:
                asked = pa.Table.from_batches([batch])
                scores = matrix(asked["scores"])
                scores[~(scores >= 0)] = np.nan
                some = ~np.isnan(scores).all(axis=1)
                least = np.where(some, np.nanmin(np.where(some[:, None], scores, 0), axis=1) * low / 100, 1)
                most = np.where(some, np.nanmax(np.where(some[:, None], scores, 0), axis=1) * high / 100, 0)
                yield from _visits(asked, tree, chunks, least, most).to_batches()

    def other_label(held: pa.Table, asked: pa.Table) -> pa.Table:
        held = held.sort_by("id")
        ids, asking, scores = held["id"].to_numpy(), asked["id"].to_numpy(), matrix(asked["scores"])
        score = matrix(asked["vector"]) @ matrix(held["vector"]).T
        score[asked["label"].to_numpy()[:, None] == held["label"].to_numpy()] = -np.inf
        parts = []
        for nth in range(scores.shape[1]):
            positive = scores[:, nth, None]
            inside = (100 * score >= low * positive) & (100 * score <= high * positive)
            i, j = np.nonzero(best(np.where(inside, score, -np.inf), negatives))
            parts.append(pa.table({"query_id": asking[i], "nth": np.full(len(i), nth + 1, np.int32), "vec_id": ids[j],
                                   "score": score[i, j].astype(np.int64)}))
        return pa.concat_tables(parts)

    # The products of an anchor's positives, best first, with NaN for those it lacks.
    product = [F.coalesce(F.max(F.when(F.col("nth") == n + 1, F.col("score").cast("double"))), F.lit(float("nan")))
               for n in range(positives)]
    windows = nearest.groupBy(F.col("query_id").alias("id")).agg(F.array(*product).alias("scores"))
    asked = anchors.join(windows, "id").mapInArrow(window, f"{query}, scores array<double>, part long, chunk int")
    hard = _first(meet(placed.withColumn("scores", F.lit(None).cast("array<double>")), asked, other_label,
                       "query_id long, nth int, vec_id long, score long"), ["query_id", "nth"], negatives)
    return (hard.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(nearest.withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"}), ["query_id", "nth"])
            .select(F.col("query_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
