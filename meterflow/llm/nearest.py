"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors are divided among lists around centres fitted on a bounded sample, and
every vector is indexed. A query visits its nearest lists; how many is measured
on the sample, so that the visited lists hold the wanted share of true
neighbours. Inside a list the vectors are rotated at random, which makes any
few columns a fair sample of the whole distance: they are read in column
blocks, and a candidate is abandoned as soon as its partial distance shows, by
a hypothesis test, that it can't be among the nearest. Distances of the
survivors are computed exactly on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored
from .vectors import matrix, usable

SAMPLE = 20_000  # vectors that fit the centres and measure the lists to visit
FIRST = 1_000  # sampled vectors that give each query its first neighbours, and so a distance to beat
COLUMNS = 16  # columns read between two tests
DOUBT = 2.1  # standard errors a partial distance may exceed its expectation before a candidate is abandoned
PART = 5_000  # candidates of a list scanned by one task at a time
QUERIES = 500  # queries scanned against them


def distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances between all queries and rows, up to rounding."""
    return np.maximum((queries**2).sum(1)[:, None] + (rows**2).sum(1) - 2 * queries @ rows.T, 0)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of the sample; a centre that loses all its vectors stays where it was."""
    centres = sample[np.random.default_rng(3).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        nearest = distances(sample, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def lists_to_visit(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """Nearest lists that hold ``recall`` of the true ``k`` neighbours of sampled queries within the sample."""
    queries = sample[:: max(1, len(sample) // 200)]
    near = np.argsort(distances(queries, sample), axis=1)[:, 1 : k + 1]
    home = distances(sample, centres).argmin(1)
    order = distances(queries, centres).argsort(1).argsort(1)
    ranks = np.take_along_axis(order, home[near], 1)
    return int(np.quantile(ranks, recall, method="higher")) + 1 if ranks.size else len(centres)


def scan(query: np.ndarray, rotated: np.ndarray, bound: float) -> np.ndarray:
    """Positions of candidates whose distance isn't shown to exceed ``bound`` (squared)."""
    alive, partial = np.arange(len(rotated)), np.zeros(len(rotated))
    length = rotated.shape[1]
    for start in range(0, length, COLUMNS):
        end = min(start + COLUMNS, length)
        partial += ((rotated[alive, start:end] - query[start:end]) ** 2).sum(1)
        allowed = bound * (1 + 1e-9) * (min(1.0, end / length * (1 + DOUBT / math.sqrt(end)) ** 2) if end < length else 1)
        keep = partial <= allowed
        alive, partial = alive[keep], partial[keep]
    return alive


def _nearest(good: DataFrame, n: int, length: int, is_query: Column, k: int, recall: float) -> DataFrame:
    """The neighbours of queries among ``n`` vectors of one length."""
    spark = good.sparkSession
    drawn = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    sample = np.stack(drawn.embedding.to_numpy()).astype(np.float64)
    first_ids, first = drawn.vec_id.to_numpy()[:FIRST], sample[:FIRST]
    centres = fit_centres(sample, min(math.isqrt(n) + 1, len(sample)))
    visits = lists_to_visit(sample, centres, k, recall)
    rotation = np.linalg.qr(np.random.default_rng(4).standard_normal((length, length)))[0]

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = distances(matrix(batch.column(1), length), centres).argmin(1)
            yield pa.record_batch([*batch.columns, pa.array(home, pa.int32())], ["vec_id", "embedding", "list"])

    rows = stored(good.mapInArrow(indexed, "vec_id long, embedding array<float>, list int"))
    sizes = {r.list: r["count"] for r in rows.groupBy("list").count().collect()}
    counts = np.array([sizes.get(i, 0) for i in range(len(centres))])

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = matrix(batch.column(1), length)
            for at in range(0, len(queries), 256):
                part = queries[at : at + 256]
                order = distances(part, centres).argsort(1)
                # Enough lists to hold k others, even where lists are small.
                needed = (counts[order].cumsum(1) <= k).sum(1) + 1
                to_first = np.sqrt(distances(part, first))
                # The query itself may be among them, so the bound takes one more than k.
                bound = np.sort(to_first, 1)[:, k] if len(first) > k else np.full(len(part), np.inf)
                chosen = [o[: max(visits, m)] for o, m in zip(order, needed)]
                source = np.repeat(np.arange(at, at + len(part)), [len(c) for c in chosen])
                yield pa.record_batch({
                    "query_id": batch.column(0).take(pa.array(source)),
                    "embedding": batch.column(1).take(pa.array(source)),
                    "bound": pa.array(bound[source - at] * (1 + 1e-6) + 1e-6),
                    "list": pa.array(np.concatenate(chosen), pa.int32()),
                })

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_id, vector in zip(batch.column(0).to_pylist(), matrix(batch.column(1), length)):
                score = np.sqrt(((first - vector) ** 2).sum(1))
                best = np.lexsort((first_ids, score))[: k + 1]
                best = best[first_ids[best] != query_id]
                yield pa.record_batch({
                    "query_id": pa.array(np.full(len(best), query_id)),
                    "vec_id": pa.array(first_ids[best]),
                    "score": pa.array(score[best]),
                })

    asked = rows.where(is_query).select("vec_id", "embedding")
    queries = asked.mapInArrow(
        visited, "query_id long, embedding array<float>, bound double, list int"
    )
    per_list = queries.groupBy("list").agg(F.count(F.lit(1)).alias("queries"))
    parts = spark.createDataFrame(list(sizes.items()), "list int, vectors long").join(per_list, "list").select(
        "list", F.ceil(F.col("vectors") / PART).alias("parts"), F.ceil(F.col("queries") / QUERIES).alias("blocks")
    )
    # One row per centre, so at most ``SAMPLE``; a large list is never gathered in one task to learn its parts.
    parts = F.broadcast(stored(parts))
    left = (
        queries.join(parts, "list")
        .withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .drop("parts", "blocks")
    )
    right = (
        rows.join(parts, "list")
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .drop("parts", "blocks")
    )

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id")
            ids, original = held.vec_id.to_numpy(), np.stack(held.embedding.to_numpy()).astype(np.float64)
            turned = original @ rotation
            for query_id, vector, bound in zip(asked.query_id, asked.embedding, asked.bound):
                vector = np.asarray(vector, np.float64)
                alive = scan(vector @ rotation, turned, bound * bound)
                alive = alive[ids[alive] != query_id]
                score = np.sqrt(((original[alive] - vector) ** 2).sum(1))
                best = np.argsort(score, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[alive[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["list", "part", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    found = found.union(asked.mapInArrow(started, found.schema)).dropDuplicates(["query_id", "vec_id"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest other vectors of each query: query_id, rank (from 1), vec_id and score (Euclidean distance).

    Ties go to the smaller id. A query has fewer rows only if there are fewer
    other vectors of its length. ``recall`` is the share of true neighbours whose lists are
    visited, measured on the sample.
    """
    none = embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, [_nearest(*part, is_query, k, recall) for part in usable(embeddings)] or [none])
