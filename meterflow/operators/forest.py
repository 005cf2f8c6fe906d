"""Random forests of regression trees, grown level by level over any number of rows.

Every feature is cut once into at most 32 ranges. For each level, Spark's tasks
sum the labels per tree, node, feature and range over their rows; these sums are
added up by tree, and each node takes the split that explains most. A pass
moves only sums, whose size depends on the trees and not on the rows.

A row's share in each tree follows from its values, and the summed labels are
whole multiples of ``UNIT``. So the same rows give the same forest, however
they are ordered or spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil, exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 32  # ranges of a feature's values
CUT_ROWS = 10_000  # about the number of rows that the ranges are cut by
UNIT = 2.0**-16  # step of the summed labels
BLOCK = 1 << 15  # rows that a task sums at a time
TASK_ROWS = 4_000_000  # about the most rows that one task sums
SHARE = 0.8  # mean number of times that a tree draws a row


@dataclass(frozen=True)
class Forest:
    """Trees whose node n has the children 2n and 2n + 1, from the root 1.

    A row goes on to the second child if its range of the node's feature lies
    behind the node's cut. ``means`` holds the mean label of the lowest nodes.
    """

    features: list[str]
    cuts: list[np.ndarray]
    feature: np.ndarray
    cut: np.ndarray
    means: np.ndarray

    def predict(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """``key`` of every row and, as ``name``, the mean of what the trees say."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ranges, total = _ranges(batch, self.features, self.cuts), np.zeros(batch.num_rows)
                at = np.arange(batch.num_rows) * len(self.features)
                for feature, cut, means in zip(self.feature, self.cut, self.means):
                    total += means[_nodes(ranges, at, feature, cut, depth) - (1 << depth)]
                yield pa.record_batch([batch.column(key), pa.array(total / len(self.means))], [key, name])

        depth = self.means.shape[1].bit_length() - 1
        kept = rows.select(key, *[F.col(c).cast("double").alias(c) for c in self.features])
        return kept.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, {name} double")


def _ranges(batch: pa.RecordBatch, features: list[str], cuts: list[np.ndarray]) -> np.ndarray:
    """The range of every feature of every row, row after row."""
    values = [batch.column(c).to_numpy(zero_copy_only=False) for c in features]
    return np.stack([np.searchsorted(c, v).astype(np.uint8) for c, v in zip(cuts, values)], 1).ravel()


def _nodes(ranges: np.ndarray, at: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """The node at ``depth`` of each row, whose ranges begin at ``at``."""
    nodes = np.ones(len(at), np.int64)
    for _ in range(depth):
        behind = ranges[at + feature[nodes]] > cut[nodes]
        nodes += nodes
        nodes += behind
    return nodes


def _cuts(values: np.ndarray) -> np.ndarray:
    """At most RANGES - 1 values between those given, with about as many of them in each range."""
    values = np.sort(values[~np.isnan(values)])
    distinct = np.unique(values)
    if len(distinct) > RANGES:
        ends = np.unique(values[np.arange(1, RANGES) * len(values) // RANGES])
        at = np.maximum(np.searchsorted(distinct, ends), 1)
        return np.unique((distinct[at - 1] + distinct[at]) / 2)
    return (distinct[:-1] + distinct[1:]) / 2


def _draws() -> np.ndarray:
    """How often a tree draws a row, by 16 random bits: Poisson numbers with the mean SHARE."""
    upto = np.cumsum([exp(-SHARE) * SHARE**k / factorial(k) for k in range(10)])
    return np.searchsorted(upto, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _blocks(rows: DataFrame, features: list[str], cuts: list[np.ndarray]) -> DataFrame:
    """The rows as blocks of ranges, labels in UNITs and random bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.rint(batch.column("_label").to_numpy() / UNIT)
            parts = [_ranges(batch, features, cuts), labels, batch.column("_bits").to_numpy()]
            yield pa.record_batch([pa.array([p.tobytes()], pa.binary()) for p in parts], ["ranges", "labels", "bits"])

    return rows.mapInArrow(run, "ranges binary, labels binary, bits binary")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges, labels and bits of about BLOCK rows at a time."""
    held, size = [], 0
    for block in chain((row for batch in batches for row in zip(*batch.columns)), [None]):
        if block is not None:
            held.append([np.frombuffer(value.as_buffer(), kind) for value, kind in zip(block, ("u1", "f8", "u8"))])
            size += len(held[-1][1])
        if held and (block is None or size >= BLOCK):
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0


def _best(sums: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, cut and the children's mean labels for each node, from [rows or labels, tried feature, node, range].

    Where nothing splits a node, its first child takes all rows.
    """
    first = sums.cumsum(3)
    whole = first[..., -1:]
    second = whole - first
    with np.errstate(invalid="ignore", divide="ignore"):
        gain = np.where((first[0] > 0) & (second[0] > 0), first[1] ** 2 / first[0] + second[1] ** 2 / second[0], -1.0)
        gain = gain.transpose(1, 0, 2).reshape(len(tried), -1)
        best, node = gain.argmax(1), np.arange(len(tried))
        slot, cut = best // RANGES, best % RANGES
        split = gain[node, best] >= 0
        means = np.stack([s[1, slot, node, cut] / s[0, slot, node, cut] for s in (first, second)], 1)
        mean = whole[1, 0, :, 0] / whole[0, 0, :, 0]
    return tried[node, slot], np.where(split, cut, RANGES), np.where(split[:, None], means, mean[:, None])


def fit_forest(rows: DataFrame, features: list[str], label: str, key: str, trees: int, depth: int, seed: int) -> Forest:
    """Grow ``trees`` trees of ``depth`` levels; each node tries a third of the features, chosen at random.

    Rows without a label teach nothing and are left out.
    """
    numbers = [F.col(c).cast("double").alias(c) for c in features]
    bits = F.xxhash64(key, label, *features, F.lit(seed)).alias("_bits")
    known = rows.where(F.col(label).isNotNull()).select(*numbers, F.col(label).cast("double").alias("_label"), bits)
    count = known.count()
    # The rows with the smallest bits; many copies of one row may come together, hence the limit.
    most = min((CUT_ROWS << 64) // max(count, 1), (1 << 64) - 1) - (1 << 63)
    sample = known.where(F.col("_bits") <= most).limit(2 * CUT_ROWS).toPandas()
    cuts = [_cuts(sample[c].to_numpy(np.float64)) for c in features]
    random, width, draws = np.random.default_rng(seed), len(features), _draws()
    tried = random.permuted(np.tile(np.arange(width), (trees, 1 << depth, 1)), axis=2)[..., : ceil(width / 3)]
    factors = random.integers(1 << 63, size=trees, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    feature, cut = np.zeros((trees, 1 << depth), np.int64), np.full((trees, 1 << depth), RANGES, np.uint8)

    def summed(level: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, size = 1 << level, RANGES << level
        sums = np.zeros((trees, 2, tried.shape[2], size))
        for ranges, labels, bits in _joined(batches):
            for tree in range(trees):
                drawn = draws[(bits * factors[tree]) >> np.uint64(48)]
                own = np.flatnonzero(drawn > 0)
                at, times = own * width, drawn[own].astype(np.float64)
                nodes, weighted = _nodes(ranges, at, feature[tree], cut[tree], level), times * labels[own]
                places = (nodes - start) * RANGES
                for slot in range(tried.shape[2]):
                    to = places + ranges[at + tried[tree, :, slot][nodes]]
                    sums[tree, 0, slot] += np.bincount(to, times, size)
                    sums[tree, 1, slot] += np.bincount(to, weighted, size)
        for tree in range(trees):
            yield pa.record_batch([pa.array([tree], pa.int32()), pa.array([sums[tree].tobytes()])], ["tree", "sums"])

    def split(level: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for tree, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[tree] = totals.get(tree, 0) + np.frombuffer(sums.as_buffer())
        for tree, sums in totals.items():
            found = _best(sums.reshape(2, -1, 1 << level, RANGES), tried[tree, 1 << level : 2 << level])
            values = [pa.array([tree], pa.int32()), *[pa.array([v.ravel()]) for v in found]]
            yield pa.record_batch(values, ["tree", "feature", "cut", "means"])

    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = _blocks(known, features, cuts).repartition(cores * (count // (cores * TASK_ROWS) + 1)).persist()
    means = np.full((trees, 1 << depth), np.nan)
    for level in range(depth):
        sums = blocks.mapInArrow(lambda batches, level=level: summed(level, batches), "tree int, sums binary")
        best = sums.repartition("tree").mapInArrow(
            lambda batches, level=level: split(level, batches), "tree int, feature array<long>, cut array<long>, means array<double>"
        )
        for row in best.collect():
            nodes = slice(1 << level, 2 << level)
            feature[row.tree, nodes], cut[row.tree, nodes] = row.feature, row.cut
            means[row.tree, : 2 << level] = row.means
    blocks.unpersist()
    # A tree that drew no row has nothing to say.
    taught = ~np.isnan(means[:, 0])
    return Forest(features, cuts, feature[taught], cut[taught], means[taught] * UNIT)
