"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits belong together.

**Fingerprints.** ASCII letters are lower-cased, words are separated by ASCII white space, and each run of
``shingle`` words, joined by single spaces, is hashed with XXH64 (seed 42).  A fingerprint bit is set if it
is set in more than half of a text's hashes.  A text of fewer words is one shingle; a text without words,
or a null text, has fingerprint 0.

**Links.** Equal fingerprints are merged first, so copies cost nothing further.  The 64 bits are cut into
``max_bits + 2`` blocks: two fingerprints within ``max_bits`` bits agree in at least two whole blocks, so
each pair of blocks makes one set of groups in which every such pair of fingerprints meets.  Within the
groups a binary trie is joined with itself: pairs of nodes go down together, add up the bits in which they
differ, and are dropped once these exceed the budget.  A group of more than ``GROUP`` fingerprints is cut
into chunks, and every two chunks meet in a task of their own.

**Groups.** Only links that join something new leave a task; connected components of the links give every
document the smallest ``doc_id`` it can reach.  Rows without an id get a fingerprint and, through it, the
component of other rows with that fingerprint, else a null component.  Rows that repeat an id share the
least component of their texts' fingerprints only if these are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.components import connected_components
from featurekiln.llm.store import stored

SHINGLE = 4
MAX_BITS = 4
GROUP = 1000
COMMON = 1000
_HASHES = 1 << 15
_COMPARED = 1 << 21


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of one text, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASHES):
        part = zip(starts[at:at + _HASHES], ends[at:at + _HASHES])
        hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in part]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of ``text`` as a long column."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts.cast(pa.binary())], pa.int64())

    return of(text)


def close_pairs(group: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a group whose values differ in at most ``max_bits`` bits.

    Rows are sorted by group and value, so each trie node is a run of rows.  A pair of nodes with few
    rows is compared row by row instead of going down to the last bit.
    """
    edge = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    a, z = edge[:-1], edge[1:]
    nodes = np.stack([a, z, a, z, np.zeros_like(a)])
    left, right = [], []
    for bit in range(63, -2, -1):
        a, b, c, d, differ = nodes
        small = np.full(len(a), True) if bit < 0 else (b - a) * (d - c) <= 16
        i, j = _rows_of(nodes[:, small])
        near = (i < j) & (np.bitwise_count(value[i] ^ value[j]) <= max_bits)
        left.append(i[near])
        right.append(j[near])
        a, b, c, d, differ = nodes = nodes[:, ~small]
        if not len(a):
            break
        ones = np.concatenate(([0], np.cumsum((value >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        ab, cd = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        same = a == c
        nodes = np.concatenate([
            np.stack([a, ab, c, cd, differ]), np.stack([ab, b, cd, d, differ]),
            np.stack([a, ab, cd, d, differ + 1]), np.stack([ab, b, c, cd, differ + 1])[:, ~same]], axis=1)
        nodes = nodes[:, (nodes[1] > nodes[0]) & (nodes[3] > nodes[2]) & (nodes[4] <= max_bits)]
    return np.concatenate(left), np.concatenate(right)


def _rows_of(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of rows of the given pairs of nodes."""
    a, b, c, d, _ = nodes
    count = (b - a) * (d - c)
    which = np.repeat(np.arange(len(a)), count)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    return a[which] + nth // (d - c)[which], c[which] + nth % (d - c)[which]


def _joining(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The lowest row that each of ``n`` rows is linked to, directly or not."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the nodes of each group; a group's rows follow each other, also across batches."""
    rest = None

    def linked(group, value, node):
        new = np.concatenate(([0], np.cumsum(group[1:] != group[:-1])))
        size = np.bincount(new)
        # Runs of whole groups in which a bounded number of pairs can be close.
        run = (np.cumsum(size.astype(np.int64)**2) // _COMPARED)[new]
        for part in np.split(np.arange(len(new)), np.flatnonzero(np.diff(run)) + 1):
            order = part[np.lexsort((value[part], new[part]))]
            i, j = close_pairs(new[order], value[order], max_bits)
            root = _joining(i, j, len(order))
            moved = root != np.arange(len(root))
            yield pa.record_batch({"a": node[order[moved]], "b": node[order[root[moved]]]})

    for batch in batches:
        group, value, node = (batch[k].to_numpy() for k in ("grp", "value", "node"))
        value = value.view(np.uint64)
        if rest is not None:
            group, value, node = (np.concatenate(x) for x in zip(rest, (group, value, node)))
        last = int(np.flatnonzero(group != group[-1])[-1]) + 1 if (group != group[-1]).any() else 0
        if last:
            yield from linked(group[:last], value[:last], node[:last])
        rest = group[last:], value[last:], node[last:]
    if rest is not None and len(rest[0]):
        yield from linked(*rest)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every two of ``max_bits + 2`` blocks, as signed 64-bit numbers."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, group: int = GROUP) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``distinct`` has one row ``(fp, node)`` for each fingerprint.
    """
    keys = F.explode(F.array([F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m)))
                              for i, m in enumerate(block_masks(max_bits))]))
    entries = distinct.select("fp", "node", keys.alias("grp"))
    large = (entries.groupBy("grp").count().where(F.col("count") > group)
             .select("grp", F.ceil(F.col("count") / group).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    meets = F.when(F.col("chunks").isNull(), F.array(F.col("grp"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.xxhash64("grp", F.least(own, other), F.greatest(own, other))))
    pairs = entries.join(large, "grp", "left").select(F.explode(meets).alias("grp"), F.col("fp").alias("value"), "node")
    return (pairs.repartition("grp").sortWithinPartitions("grp")
            .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs(doc_id, text)``."""
    prints = stored(docs.select(F.col("doc_id").cast("long"), simhash(F.col("text"), shingle).alias("fp")),
                    "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "distinct")
    roots = connected_components(fingerprint_links(distinct.where("node IS NOT NULL"), max_bits))
    component = (distinct.join(roots, "node", "left")
                 .select("fp", F.coalesce("root", "node").alias("component_id"), "n"))
    # At most COMMON fingerprints can each hold more than that share of all rows.  They are sent to every task, so the
    # many rows of one of them never meet in one.
    common = F.col("n") * COMMON > prints.count()
    often, seldom = (stored(component.where(c).drop("n"), "components") for c in (common, ~common))
    return (prints.join(F.broadcast(often), "fp")
            .unionByName(prints.join(F.broadcast(often.select("fp")), "fp", "left_anti").join(seldom, "fp"))
            .select("doc_id", "fp", "component_id"))


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: of the smallest ``doc_id``, then by a hash of the text.

    Groups are made of rows, not of ids, so a repeated id neither takes another text with it nor keeps a copy.  A
    row without an id stays only if no row of its group has one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("at"), simhash(F.col("text"), shingle).alias("fp"),
                              F.struct("*").alias("row")), "fingerprinted")
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.xxhash64("row.text"), F.col("at").alias("at"))
    distinct = stored(rows.groupBy("fp").agg(F.min(order).alias("first")), "distinct")
    roots = connected_components(fingerprint_links(distinct.select("fp", F.col("fp").alias("node")), max_bits))
    first = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
             .groupBy(F.coalesce("root", "fp")).agg(F.min("first").alias("first")).select("first.at"))
    return rows.join(first, "at", "left_semi").select("row.*")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
