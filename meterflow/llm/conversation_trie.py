"""Conversations merged into a prefix trie, with totals over every node's subtree.

A node stands for a distinct sequence of first turns. A conversation passes the
nodes of all its prefixes; sums of hashes over its first turns tell them apart.

Subtree totals come from centroid decomposition of the forest of parent edges.
Removing a component's centroid, the deepest node with more than half of the
component's weight at or below it, leaves components of at most half the weight.
What lies at or below the centroid is added up once and counts for every node on
the path from the centroid to the component's top. The components that remain
are treated in the same way, so neither a very long conversation nor a first
turn that very many share makes a task large. Large components are split in
rounds over the whole table, all of them at once; those of at most ``BLOCK``
turns are finished by the task that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .groups import whole_groups
from .stored import stored, tidied

BLOCK = 10_000
SUM = "decimal(38,0)"
VALUES = ["leaves", "saved"]


def numbered(turns: DataFrame, *ties: str) -> DataFrame:
    """``turns`` with ``place``, from 1, in their conversation: by turn, a missing one first, then by ``ties``.

    One task reads a conversation's turns in order and holds none of them.
    """
    return turns.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", *ties)))


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix, the empty one included.

    ``key`` names the prefix and ``parent_key`` the one a turn shorter, ``chars``
    is the length of its last text, and ``turns_left`` counts those after it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = numbered(
        turns.select(
            "conv_id", "turn", F.length(text).alias("chars"),
            F.xxhash64(role, text).alias("one"), F.xxhash64(text, role).alias("two"),
        ),
        "one", "two",
    ).select(
        "conv_id", F.col("place").alias("depth"), F.col("chars").cast("long").alias("chars"),
        F.xxhash64("place", "one").cast(SUM).alias("one"), F.xxhash64("two", "place").cast(SUM).alias("two"),
    )
    zero = F.lit(0)
    starts = conversations.select(
        "conv_id", zero.alias("depth"), zero.cast("long").alias("chars"), zero.cast(SUM).alias("one"), zero.cast(SUM).alias("two")
    )
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    lengths = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns"))
    return (
        # Rebalanced, the starts aren't taken for aligned with the turns, whose partitions may be fewer.
        said.unionByName(starts.hint("rebalance"))
        .withColumns({f"{c}s": F.sum(c).over(so_far).cast(SUM) for c in ("one", "two")})
        .join(lengths, "conv_id", "left")
        .select(
            "conv_id", "depth", "chars",
            F.struct("depth", "ones", "twos").alias("key"),
            F.struct(
                (F.col("depth") - 1).alias("depth"),
                (F.col("ones") - F.col("one")).cast(SUM).alias("ones"), (F.col("twos") - F.col("two")).cast(SUM).alias("twos"),
            ).alias("parent_key"),
            (F.coalesce("turns", zero) - F.col("depth")).alias("turns_left"),
        )
    )


def forest_totals(parents: list[int], values: list[list[int]]) -> list[list[int]]:
    """For each list of ``values`` its sums over every node's subtree.

    ``parents`` holds positions, -1 for tops; parents come before children.
    """
    totals = [[0] * len(parents) for _ in values]
    members: dict[int, list[int]] = {}
    top, size = list(range(len(parents))), [0] * len(parents)
    for v, parent in enumerate(parents):
        if parent >= 0:
            top[v] = top[parent]
        members.setdefault(top[v], []).append(v)
    left = list(members.values())
    while left:
        component = left.pop()
        for v in component:
            size[v] = 1
        for v in reversed(component[1:]):
            size[parents[v]] += size[v]
        centroid = next(v for v in reversed(component) if 2 * size[v] > len(component))
        # Where each node goes: to the component of a child of the centroid, or to what stays above it.
        below, parts = {centroid: centroid}, {}
        for v in component:
            if v != centroid and parents[v] in below:
                below[v] = v if parents[v] == centroid else below[parents[v]]
            if v != centroid:
                parts.setdefault(below.get(v, -1), []).append(v)
        left.extend(parts.values())
        sums = [sum(map(of.__getitem__, below)) for of in values]
        v = centroid
        while True:
            for total, s in zip(totals, sums):
                total[v] += s
            if v == component[0]:
                break
            v = parents[v]
    return totals


def _finished(state: DataFrame) -> DataFrame:
    """``node`` and its totals for components that fit one task."""
    names = ["node", *VALUES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in whole_groups(batches):
            top, node, parent = (batch.column(i).to_numpy() for i in range(3))
            order = np.argsort(node)
            at = order[np.searchsorted(node, parent, sorter=order).clip(max=len(node) - 1)]
            parents = np.where((node[at] == parent) & (top[at] == top), at, -1).tolist()
            found = forest_totals(parents, [batch.column(i).to_pylist() for i in (3, 4)])
            totals = [np.array(f, np.int64) + batch.column(i).to_numpy() for f, i in zip(found, (5, 6))]
            yield pa.record_batch([batch.column(1), *map(pa.array, totals)], names)

    rows = state.select("top", "node", F.coalesce("parent", F.lit(-1)).alias("parent"), *VALUES, *[f"{c}_so_far" for c in VALUES], "depth")
    return rows.repartition("top").sortWithinPartitions("top", "depth").mapInArrow(run, "node long, leaves long, saved long")


def subtree_totals(nodes: DataFrame, passed: DataFrame) -> DataFrame:
    """``node`` with the sums of ``leaves`` and ``saved`` over its subtree.

    ``nodes`` has node, parent, depth, a conversation that passes it, its weight
    (turns at or below it, counted per conversation) and the values to add up.
    ``passed`` says which node a conversation passes at a depth, and the next one.
    """
    columns = ["node", "parent", "depth", "conv_id", "weight", *VALUES, *[f"{c}_so_far" for c in VALUES]]
    # All conversations share the empty prefix, so the forest starts as one component.
    root = nodes.where("depth = 0").select("node").first()
    so_far = {f"{c}_so_far": F.lit(0).cast("long") for c in VALUES}
    state = stored(nodes.withColumns({"top": F.lit(root and root.node).cast("long"), **so_far}))
    finished = []
    while True:
        # Stored, the weights leave the join free to split a large component over several tasks.
        weights = stored(state.groupBy("top").agg(F.max("weight").alias("all")))
        state = state.join(weights, "top")
        finished.append(_finished(state.where(F.col("all") <= BLOCK)))
        large = state.where(F.col("all") > BLOCK)
        if large.isEmpty():
            return reduce(DataFrame.union, finished)
        centroid = F.min_by(F.struct("node", "depth", "conv_id", "weight"), "weight").alias("centroid")
        centroids = stored(large.where("2 * weight > all").groupBy("top").agg(centroid))
        # The deeper of a node and the centroid lies below the other if its conversation passes that one.
        deep = F.col("depth") >= F.col("centroid.depth")
        met = passed.select(F.col("conv_id").alias("by"), F.col("depth").alias("at"), F.col("node").alias("met"), "next")
        asked = large.join(centroids, "top").withColumns({
            "by": F.when(deep, F.col("conv_id")).otherwise(F.col("centroid.conv_id")),
            "at": F.least("depth", "centroid.depth"),
        })
        related = F.col("met") == F.when(deep, F.col("centroid.node")).otherwise(F.col("node"))
        marked = stored(asked.join(met, ["by", "at"]).select(
            "top", *columns, "centroid", "next",
            (related & deep).alias("below"), (related & (F.col("depth") <= F.col("centroid.depth"))).alias("above"),
        ))
        sums = stored(marked.where("below").groupBy("top").agg(*[F.sum(c).alias(f"{c}_sum") for c in VALUES]))
        is_centroid = F.col("node") == F.col("centroid.node")
        moved = stored(marked.join(sums, "top").withColumns({
            "top": F.when(is_centroid, None).when(F.col("below"), F.col("next")).otherwise(F.col("top")),
            "weight": F.col("weight") - F.when(F.col("above"), F.col("centroid.weight")).otherwise(0),
            **{f"{c}_so_far": F.col(f"{c}_so_far") + F.when(F.col("above"), F.col(f"{c}_sum")).otherwise(0) for c in VALUES},
        }).select("top", *columns))
        finished.append(moved.where("top is null").select("node", *[F.col(f"{c}_so_far").alias(c) for c in VALUES]))
        state = moved.where("top is not null")


def _ends(passed: DataFrame) -> DataFrame:
    """``node`` and a SHA-256 digest of the ids of the conversations that end there, ascending and joined by commas.

    The ids are hashed as they stream by; none are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, sha256()
        row = lambda: pa.record_batch({"node": pa.array([last], pa.int64()), "ends_sha256": pa.array([digest.hexdigest()])})
        for batch in batches:
            nodes, ids = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            cuts = [0, *(np.flatnonzero(np.diff(nodes)) + 1).tolist(), len(ids)] if len(ids) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if last == nodes[a]:
                    digest.update(b",")
                else:
                    if last is not None:
                        yield row()
                    last, digest = int(nodes[a]), sha256()
                digest.update(",".join(map(str, ids[a:b])).encode())
        if last is not None:
            yield row()

    ends = passed.where("turns_left = 0").select("node", "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node long, ends_sha256 string")


@tidied
def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (conv_id, turn, role, text), the empty one included.

    ``conv_id`` is the least conversation that starts with it and ``depth`` its
    number of turns, which together name the node; ``parent_conv_id`` with the
    depth before names its parent. ``n_convs`` conversations start with it and
    ``n_children`` different turns follow it. Over its subtree, itself
    included, ``n_leaves`` counts nodes that nothing follows, and
    ``saved_chars`` the characters of last texts that more than one
    conversation repeats. ``ends_sha256`` digests the ids of those that end there.

    ``conversations`` (conv_id) adds ids that have no turns. A NULL role or text
    counts as empty, a NULL turn comes first, and equal turns have a fixed
    order. Turns without a conv_id belong to none. Without any conversation
    there is no node.
    """
    turns = turns.where("conv_id is not null")
    known = turns.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.select("conv_id").where("conv_id is not null"))
    prefixes = stored(_prefixes(turns, known.distinct()))
    keyed = stored(
        prefixes.groupBy("key", "parent_key")
        .agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
            F.sum(F.col("turns_left") + 1).alias("weight"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    names = keyed.select("key", "node")
    following = Window.partitionBy("conv_id").orderBy("depth")
    passed = stored(
        prefixes.join(names, "key").select("conv_id", "depth", "node", "turns_left", F.lead("node").over(following).alias("next"))
    )
    parents = keyed.select(F.col("key").alias("parent_key"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(keyed.join(parents, "parent_key", "left").select(
        "node", "parent", "conv_id", F.col("key.depth").alias("depth"), "parent_conv_id", "n_convs", "weight",
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    ))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    totals = subtree_totals(nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")).drop("n_children", "n_convs", "parent_conv_id"), passed)
    return (
        nodes.drop("saved").join(totals, "node").join(_ends(passed), "node", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
