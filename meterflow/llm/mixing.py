"""Mixing overlapping sources to target weights by min-cost flow.

A document may belong to several sources. Documents with the same set of
sources form one membership pattern, so the allocation problem has one node per
pattern and one per source, however many documents there are. Word capacity
flows from patterns to source quotas; a pattern's second pass costs more than
its first and the third more than the second, so the cheapest flow repeats as
little text as the quotas allow. Which documents of a pattern are repeated (or
taken at all) follows a seeded order of their ids.

Only totals per pattern reach the driver. The cut in a pattern's seeded order
comes from a histogram over the order (bounded per pattern) and then from the
documents of the one histogram bin that holds the cut.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

WORD = r"[^\x20\x09-\x0D]+"
ORDER_BINS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: dict[str | None, int],
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    total: int | None = None,
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order (NULL last) take ``weights`` in turn and share
    ``share`` times ``total`` words (by default the sum of ``sizes``). A target
    stops at ``max_repeats`` times its source's size; what it leaves is shared
    by weight among the others until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left = share * (sum(sizes.values()) if total is None else total)
    targets: dict[str | None, float] = {}
    while order:
        per_weight = left / sum(weight[s] for s in order)
        full = [s for s in order if per_weight * weight[s] > max_repeats * sizes[s]]
        if not full:
            return targets | {s: per_weight * weight[s] for s in order}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        order = [s for s in order if s not in targets]
    return targets


def min_cost_flow(
    capacity: dict[str, int], members: dict[str, list[str | None]], quotas: dict[str | None, int], max_repeats: int
) -> dict[str, int]:
    """Words to take from each pattern so that the quotas are met with the least repetition.

    Successive shortest paths: every augmentation uses the cheapest remaining
    path from unused pattern capacity to an unfilled quota, rerouting earlier
    flow where that frees cheaper capacity. The k-th pass over a pattern costs
    k - 1 per word.
    """
    arcs: list[list] = []  # [to, capacity left, cost]; an arc's reverse is its neighbour in pairs
    out: dict[tuple, list[int]] = {}

    def add(a: tuple, b: tuple, cap: int, cost: int) -> None:
        for node, arc in ((a, [b, cap, cost]), (b, [a, 0, -cost])):
            out.setdefault(node, []).append(len(arcs))
            arcs.append(arc)

    start, end = ("start",), ("end",)
    out[start], out[end] = [], []
    for p, words in capacity.items():
        for k in range(max_repeats):
            add(start, ("pattern", p), words, k)
        for s in members[p]:
            add(("pattern", p), ("source", s), max_repeats * words, 0)
    for s, words in quotas.items():
        add(("source", s), end, words, 0)
    while True:
        cost, came, queue = {start: 0}, {}, [start]
        for node in queue:
            for i in out[node]:
                to, cap, step = arcs[i]
                if cap > 0 and cost[node] + step < cost.get(to, 1 << 60):
                    cost[to], came[to] = cost[node] + step, i
                    queue.append(to)
        if end not in came:
            break
        path, node = [], end
        while node != start:
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        words = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= words
            arcs[i ^ 1][1] += words
    taken = dict.fromkeys(capacity, 0)
    for i in out[start]:
        taken[arcs[i][0][1]] += arcs[i ^ 1][1]
    return taken


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """``pattern`` (the sorted distinct sources as JSON) and ``turn``, the place in the seeded order."""
    return docs.withColumns({
        "pattern": F.to_json(F.array_sort(F.array_distinct("sources"))),
        "turn": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1),
    })


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 20,
) -> tuple[DataFrame, dict[str | None, int], dict[str | None, float]]:
    """What to take of every pattern, with each source's size and target.

    ``docs`` has doc_id, size (words) and sources (array of names, NULL allowed
    as a name). The plan has one row per pattern: ``passes`` whole passes, one
    more for documents before ``cut`` in the seeded order, and ``rest`` words of
    the document at the cut (shared evenly if several rows carry that id).
    """
    spark = docs.sparkSession
    docs = _keyed(docs.select("doc_id", "size", "sources"), seed)
    totals = {r.pattern: int(r.words) for r in docs.groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
    members = {p: json.loads(p) for p in totals}
    sizes: dict[str | None, int] = {}
    for p, words in totals.items():
        for s in members[p]:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, weights, share, max_repeats, sum(totals.values()))
    taken = min_cost_flow(totals, members, {s: round(t) for s, t in targets.items()}, max_repeats)
    parts = [(p, taken[p] // max(words, 1), taken[p] % max(words, 1)) for p, words in totals.items()]
    plan = spark.createDataFrame(parts, "pattern string, passes long, rest long")

    bins = (
        docs.groupBy("pattern", F.shiftright("turn", 63 - ORDER_BINS.bit_length() + 1).alias("bin"))
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(Window.partitionBy("pattern").orderBy("bin")))
        .join(plan, "pattern")
        .where("upto > rest and upto - words <= rest")
        .select("pattern", "bin", (F.col("upto") - F.col("words")).alias("before"), "rest")
    )
    cuts = (
        docs.withColumn("bin", F.shiftright("turn", 63 - ORDER_BINS.bit_length() + 1))
        .join(bins, ["pattern", "bin"])
        .groupBy("pattern", "turn", "before", "rest")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        .withColumn("upto", F.col("before") + F.sum("words").over(Window.partitionBy("pattern").orderBy("turn")))
        .where("upto > rest and upto - words <= rest")
        .select("pattern", F.col("turn").alias("cut"), F.expr("(rest - upto + words) div rows").alias("rest"))
        .collect()
    )
    at = {r.pattern: (r.cut, r.rest) for r in cuts}
    rows = [(p, passes, *at.get(p, (-1, 0))) for p, passes, _ in parts]
    return spark.createDataFrame(rows, "pattern string, passes long, cut long, rest long"), sizes, targets


def take(docs: DataFrame, plan: DataFrame, seed: int = 20) -> DataFrame:
    """``docs`` with ``taken``: the words the mix takes from each document, repeats counted.

    The plan is broadcast: it came from the driver, one row per pattern.
    """
    extra = F.when(F.col("turn") < F.col("cut"), F.col("size")).when(
        F.col("turn") == F.col("cut"), F.least("rest", "size")
    )
    return (
        _keyed(docs, seed)
        .join(F.broadcast(plan), "pattern")
        .withColumn("taken", F.col("passes") * F.col("size") + F.coalesce(extra, F.lit(0)))
        .drop("pattern", "turn", "passes", "cut", "rest")
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """The share each document has in a mix of all sources.

    Returns doc_id, size (words), source_size, target (words wanted from the
    document's source) and taken. Documents without text have size 0 and give
    nothing; a NULL source counts as a source of its own; an empty table gives
    an empty result.
    """
    sized = stored(documents.select("doc_id", word_count(F.col("text")).alias("size"), F.array("source").alias("sources")))
    plan, sizes, targets = mixing_plan(sized)
    wanted = documents.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double"
    )
    taken = take(sized, plan)
    return taken.join(F.broadcast(wanted), taken.sources[0].eqNullSafe(wanted.source)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def repeat_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the mix takes it (a part counts as one), columns unchanged.

    Documents without words have no share to take and stay once.
    """
    columns = documents.columns
    whole = documents.select(F.struct(*columns).alias("row"), "doc_id", word_count(F.col("text")).alias("size"), F.array("source").alias("sources"))
    plan, _, _ = mixing_plan(stored(whole.drop("row")))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size"))).cast("int")
    return take(whole, plan).select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
