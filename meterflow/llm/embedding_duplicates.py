"""Near-duplicate embeddings by quantised random projections.

Each table projects the normalised vectors on Gaussian directions and cuts the
projections into steps; vectors that agree in all steps of a table share a
bucket there. How many directions a table has, and how many tables there are,
follow from the number of vectors and the wanted recall by the collision
probability of the projections. All pairs of a bucket are checked by exact
cosine; large buckets are compared in blocks, so no task holds a whole one.

Equal vectors are compared once and counted as often as they occur. A pair that
meets in several tables counts in the first of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .groups import whole_groups
from .stored import stored
from .vectors import matrix, usable

STEP = 2.0
BLOCK = 500


def collision(distance: float, step: float = STEP) -> float:
    """Chance that a Gaussian projection puts two points this far apart into the same step."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def tables_for(n: int, cosine: float, recall: float) -> tuple[int, int]:
    """Directions per table and tables, so that unrelated vectors rarely meet and pairs at ``cosine`` do."""
    directions = math.ceil(math.log(10 * max(n, 2)) / -math.log(collision(math.sqrt(2))))
    near = collision(math.sqrt(2 - 2 * cosine)) ** directions
    return directions, math.ceil(math.log(1 - recall) / math.log(1 - near))


def _bucketed(classes: DataFrame, length: int, directions: int, tables: int) -> DataFrame:
    """``classes`` with ``buckets``, one number per table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(5)
        axes = random.standard_normal((length, tables * directions))
        starts = random.uniform(0, STEP, tables * directions)
        factors = random.integers(1, 1 << 62, (tables, directions)) * 2 + 1
        for batch in batches:
            rows = matrix(batch.column(1), length)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            steps = np.floor((rows @ axes + starts) / STEP).astype(np.int64).reshape(-1, tables, directions)
            buckets = (steps * factors).sum(2)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * tables
            yield pa.record_batch(
                [*batch.columns, pa.ListArray.from_arrays(offsets, buckets.ravel())], [*batch.schema.names, "buckets"]
            )

    return classes.mapInArrow(run, "vec_id long, embedding array<float>, copies long, buckets array<long>")


def _links(cells: DataFrame, length: int, cosine: float) -> DataFrame:
    """Per vector and cell: copies of linked vectors not met in an earlier table, and the least id it is joined to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches):
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            table, across, block, ids, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, 6))
            rows = matrix(batch.column(6), length)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            buckets = batch.column(7).flatten().to_numpy().reshape(len(ids), -1)
            one, other = [], []
            for gap in range(1, int(np.diff(starts).max())):
                i = np.flatnonzero((group[gap:] == group[:-gap]) & (~across[gap:] | (block[gap:] != block[:-gap])))
                i = i[np.einsum("ij,ij->i", rows[i], rows[i + gap]) >= cosine]
                one.append(i)
                other.append(i + gap)
            if not one or not sum(map(len, one)):
                continue
            i, j = np.concatenate(one), np.concatenate(other)
            first = (buckets[i] == buckets[j]).argmax(1) == table[i]
            links = np.bincount(i[first], copies[j[first]], len(ids)) + np.bincount(j[first], copies[i[first]], len(ids))
            least = ids.copy()
            while True:
                before = least.copy()
                np.minimum.at(least, i, least[j])
                np.minimum.at(least, j, least[i])
                if (before == least).all():
                    break
            met = np.unique(np.concatenate([i, j]))
            yield pa.record_batch({
                "vec_id": pa.array(ids[met]),
                "links": pa.array(links[met].astype(np.int64)),
                "least": pa.array(least[met]),
            })

    return cells.mapInArrow(run, "vec_id long, links long, least long")


def _linked(good: DataFrame, n: int, length: int, cosine: float, recall: float) -> DataFrame:
    """``embedding``, ``n_links`` and ``component_id`` of each different one of ``n`` vectors of one length."""
    directions, tables = tables_for(n, cosine, recall)
    classes = good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    classes = stored(_bucketed(classes.select("vec_id", "embedding", "copies"), length, directions, tables))

    placed = classes.select("vec_id", F.posexplode("buckets").alias("table", "bucket"))
    # Stored, the sizes leave the join free to split a large bucket over several tasks.
    sizes = stored(placed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("vectors")).where("vectors > 1"))
    blocks = F.ceil(F.col("vectors") / BLOCK).cast("int")
    cells = (
        placed.join(sizes, ["table", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.xxhash64("table", "bucket", F.least("block", "with"), F.greatest("block", "with")).alias("cell"),
            "table", (F.col("block") != F.col("with")).alias("across"), "block", "vec_id",
        )
        .join(classes, "vec_id")
        .select("cell", "table", "across", "block", "vec_id", "copies", "embedding", "buckets")
    )
    links = stored(_links(cells.repartition("cell").sortWithinPartitions("cell"), length, cosine))
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    joined = components(links.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    return (
        classes.join(counted, "vec_id", "left")
        .join(joined, F.col("vec_id") == F.col("node"), "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.95, recall: float = 0.99) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every vector.

    Vectors are linked at a cosine of at least ``cosine``; ``recall`` is the
    share of pairs just at that cosine to be found (closer pairs are found more
    often). A component is everything reachable by links, named by its least
    id. Vectors are compared with those of their own length; ones that
    can't be compared link with nothing. Every row counts as a vector of its
    own, also where rows repeat an id or have none.
    """
    none = embeddings.sparkSession.createDataFrame([], "embedding array<float>, n_links long, component_id long")
    linked = reduce(DataFrame.union, [_linked(*part, cosine, recall) for part in usable(embeddings)] or [none])
    return embeddings.select("vec_id", "embedding").join(linked, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
