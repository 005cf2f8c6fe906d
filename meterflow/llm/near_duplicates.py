"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every text becomes its set of word shingles and a MinHash signature. Texts with
the same set form one class, which one member represents. A tree of the forest
orders the signatures from its own starting value on; texts that share a prefix
in some tree are neighbours there. Where many share a prefix, the tree goes
deeper in that region only, until the region fits in memory; what even the full
signature can't divide is split around a common member.

In each region the most similar neighbours (by signature) are linked into a
spanning forest, so a region gives fewer pairs than it has texts. Each pair is
then confirmed on the full shingle sets.

This joins most texts of a group, but not all: a deeper prefix can separate a
pair, and a forest can hold a refuted pair in place of a true one. So texts that
share a tree's first prefix and are still in different components meet again,
crowded regions in pairs of blocks, and are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .groups import whole_groups
from .shingles import shingle_sets
from .stored import stored, tidied

TREES, FIRST_DEPTH, DEEPER = 16, 5, 4
JOINING_TREES = 4  # trees that link most texts of a group before all trees look for what is left
VALUES = TREES * FIRST_DEPTH + 16  # 16-bit values of a signature
REGION = 1000  # most texts compared in one group
SLACK = 0.15  # how far an estimate may lie below the wanted similarity

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, VALUES, dtype=np.uint32)


def signature(shingles: np.ndarray) -> bytes:
    """The low 16 bits of the least of each of ``VALUES`` hashes of a shingle set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (low[at : at + 4096, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return least.astype(np.uint16).tobytes()


def _signatures(documents: DataFrame, words: int) -> DataFrame:
    """Per document its shingle count, a digest of its shingle set and its signature (both NULL without shingles)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                digests.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                signatures.append(signature(s) if len(s) else None)
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "signature": pa.array(signatures, pa.binary()),
            })

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _regions(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``region``: which texts to compare with one another."""
    trees = texts.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(JOINING_TREES - 1))))
    depth, found = FIRST_DEPTH, []
    while True:
        prefix = F.concat("signature", "signature").substr(F.col("tree") * (2 * FIRST_DEPTH) + 1, F.lit(2 * depth))
        keyed = trees.select("doc_id", "tree", F.xxhash64("tree", prefix).alias("region"))
        sizes = keyed.groupBy("region").agg(F.count(F.lit(1)).alias("texts"), F.min("doc_id").alias("hub"))
        # Stored, the sizes leave the join free to split a crowded region over several tasks.
        placed = stored(keyed.join(stored(sizes.where("texts > 1")), "region"))
        found.append(placed.where(F.col("texts") <= REGION).select("doc_id", "region"))
        crowded = placed.where(F.col("texts") > REGION)
        if crowded.isEmpty():
            return reduce(DataFrame.union, found)
        if depth == VALUES:
            part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("texts") / (REGION // 2)))
            split = crowded.select("doc_id", "hub", F.xxhash64("region", part).alias("region"))
            hubs = split.select(F.col("hub").alias("doc_id"), "region")
            return reduce(DataFrame.union, [*found, split.select("doc_id", "region").union(hubs).distinct()])
        trees = crowded.select("doc_id", "tree").join(texts, "doc_id")
        depth = min(depth + DEEPER, VALUES)


def spanning_pairs(ids: np.ndarray, signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs that link a region's texts, most similar first, leaving out estimates below ``least``."""
    order = np.argsort(ids)
    ids, signatures = ids[order], signatures[order]
    best, partner, left = np.full(len(ids), -1.0), np.zeros(len(ids), int), np.ones(len(ids), bool)
    at, pairs = 0, []
    for _ in range(len(ids) - 1):
        left[at] = False
        alike = (signatures == signatures[at]).mean(1)
        closer = alike > best
        best[closer], partner[closer] = alike[closer], at
        at = int(np.where(left, best, -2.0).argmax())
        if best[at] >= least:
            pairs.append((int(ids[partner[at]]), int(ids[at])))
    return pairs


def _candidates(members: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) to confirm, from rows (region, doc_id, signature) that lie together by region."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches):
            ids = batch.column(1).to_numpy()
            signatures = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, VALUES)
            pairs: set[tuple[int, int]] = set()
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                pairs.update(spanning_pairs(ids[start:end], signatures[start:end], least))
            a, b = zip(*pairs) if pairs else ((), ())
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.mapInArrow(run, "a long, b long").distinct()


def _cells(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, component, ...) by ``tree``, ``cell`` and ``block``, so that texts of different components meet.

    Two texts that share a tree's first prefix have a cell in common. A crowded
    region is cut into blocks and has a cell for every two of them, except
    for two blocks of its largest component.
    """
    whole = F.concat("signature", "signature")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda tree: F.xxhash64(tree, F.substring(whole, tree * (2 * FIRST_DEPTH) + 1, F.lit(2 * FIRST_DEPTH))),
    )
    placed = texts.select("doc_id", "component", F.posexplode(prefixes).alias("tree", "region"))
    parts = placed.groupBy("region", "component").agg(F.count(F.lit(1)).alias("texts"))
    # Stored, the sizes leave the join free to split a crowded region over several tasks.
    sizes = stored(
        parts.groupBy("region")
        .agg(F.sum("texts").alias("texts"), F.max(F.struct("texts", "component")).alias("main"))
        .where("texts > main.texts")
    )
    small = F.col("texts") <= REGION
    blocks = lambda n: F.ceil(n / (REGION // 2)).cast("int")
    others = F.when(small, 1).otherwise(blocks(F.col("texts") - F.col("main.texts")))
    mains = F.when(small, 0).otherwise(blocks(F.col("main.texts")))
    in_main = ~small & (F.col("component") == F.col("main.component"))
    spread = F.xxhash64("doc_id")
    return (
        placed.join(sizes, "region")
        .withColumns({"others": others, "mains": mains, "in_main": in_main})
        .withColumn("block", F.when(F.col("in_main"), F.col("others") + F.pmod(spread, F.greatest("mains", F.lit(1))))
                    .otherwise(F.pmod(spread, "others")).cast("int"))
        .withColumn("with", F.explode(F.sequence(
            F.lit(0), F.when(F.col("in_main"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
        )))
        .select(F.xxhash64("region", F.least("block", "with"), F.greatest("block", "with")).alias("cell"), "block", "doc_id", "tree")
    )


def _others(i: int, block: np.ndarray, component: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which texts of a cell text ``i`` can be linked with and isn't joined to; blocks meet themselves in their own cell."""
    apart = component != component[i]
    if (block != block[0]).any():
        apart &= block != block[i]
    return apart & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))


def _hopeful(members: DataFrame, percent: int) -> DataFrame:
    """Rows (cell, block, doc_id, component) whose signature is near that of a text of another component there.

    Two texts count only in the first tree that brings them together.
    ``members`` (cell, block, doc_id, component, n_shingles, signature, tree) lie together by cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches):
            block, component, sizes = (batch.column(i).to_numpy() for i in (1, 3, 4))
            signatures = np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint16).reshape(-1, VALUES)
            near = np.zeros(batch.num_rows, bool)
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                tree = batch.column(6)[a].as_py()
                earlier = signatures[a:b, : tree * FIRST_DEPTH].reshape(b - a, tree, FIRST_DEPTH)
                for i in range(b - a):
                    if not near[a + i]:
                        may = np.flatnonzero(_others(i, block[a:b], component[a:b], sizes[a:b], percent)) + a
                        may = may[(signatures[may] == signatures[a + i]).mean(1) >= percent / 100 - SLACK]
                        may = may[~(earlier[may - a] == earlier[i]).all(2).any(1)]
                        near[may] = True
                        near[a + i] = len(may) > 0
            yield batch.select(range(4)).filter(pa.array(near))

    return members.mapInArrow(run, "cell long, block int, doc_id long, component long")


def joining_links(
    block: np.ndarray, component: np.ndarray, sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Confirmed links between a cell's texts that join all components which any link joins."""
    component, sizes = component.copy(), np.array([len(s) for s in sets])
    starts = np.append(0, sizes.cumsum())
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    marked, links = np.zeros(len(values), bool), []
    for i in range(len(sets)):
        others = np.flatnonzero(_others(i, block, component, sizes, percent))
        others = others[others > i]
        if not len(others):
            continue
        own = places[starts[i] : starts[i + 1]]
        marked[own] = True
        for j in others.tolist():
            if component[j] != component[i]:
                shared = np.count_nonzero(marked[places[starts[j] : starts[j + 1]]])
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((i, j))
                    component[component == component[j]] = component[i]
        marked[own] = False
    return links


def _joining(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) from rows (cell, block, doc_id, component, shingles) that lie together by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches):
            block, ids, component = (batch.column(i).to_numpy() for i in (1, 2, 3))
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                sets = [s.values.to_numpy() for s in batch.column(4)[a:b]]
                links = np.array(joining_links(block[a:b], component[a:b], sets, percent), np.int64).reshape(-1, 2) + a
                yield pa.record_batch({"a": pa.array(ids[links[:, 0]]), "b": pa.array(ids[links[:, 1]])})

    return members.mapInArrow(run, "a long, b long")


def _full_sets(documents: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
            offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = np.concatenate([*sets, np.zeros(0, np.int64)])
            yield pa.record_batch({"doc_id": batch.column(0), "shingles": pa.ListArray.from_arrays(offsets, values)})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


@tidied
def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id among a document's near duplicates and itself.

    Two documents are linked when the shingles they share are at least
    ``percent`` hundredths of those either has; a component is everything
    reachable by links. Documents without words link with nothing. Rows that
    repeat a doc_id are one document.
    """
    sets = stored(_signatures(documents, words))
    classes = stored(
        sets.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    )
    texts = classes.select("doc_id", "signature")
    members = _regions(texts).join(texts, "doc_id").select("region", "doc_id", "signature")
    pairs = stored(_candidates(members.repartition("region").sortWithinPartitions("region"), percent / 100 - SLACK))
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    full = stored(_full_sets(documents.join(paired, "doc_id", "left_semi"), words))
    shared = F.size(F.array_intersect("one", "other"))
    links = stored(
        pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a")
        .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")), "b")
        .where(100 * shared >= percent * (F.size("one") + F.size("other") - shared))
        .select("a", "b")
    )
    joined = classes.join(components(links), classes.doc_id == F.col("node"), "left")
    joined = stored(joined.select("doc_id", F.coalesce("component", "doc_id").alias("component"), "n_shingles", "signature"))
    members = _cells(joined).join(joined, "doc_id").select("cell", "block", "doc_id", "component", "n_shingles", "signature", "tree")
    hopeful = stored(_hopeful(members.repartition("cell").sortWithinPartitions("cell"), percent))
    again = hopeful.select("doc_id").distinct()
    full = stored(_full_sets(documents.join(again, "doc_id", "left_semi"), words)).dropDuplicates(["doc_id"])
    members = hopeful.join(full, "doc_id").select("cell", "block", "doc_id", "component", "shingles")
    links = links.union(_joining(members.repartition("cell").sortWithinPartitions("cell"), percent))
    groups = classes.join(components(links), classes.doc_id == F.col("node"), "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component")
    )
    return sets.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
