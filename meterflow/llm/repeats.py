"""Removing long byte strings that occur more than once, by merging Burrows-Wheeler transforms.

A window is any ``WINDOW`` successive bytes of a text. Equal windows hold the
same least-hashed ``ANCHOR``-byte string at the same place, so each text is cut
into pieces, the runs of windows with one anchor, and only pieces with equal
anchors can hold equal windows. Most repeated pieces are copies as a whole and
settled by their digests.

Pieces that share an anchor but differ are compared by suffix order. Shards of
them get a Burrows-Wheeler transform each. The transforms are merged by
refining their interleaving: a round moves every suffix to the place its
preceding symbol gives it, after which the order is right for one more symbol.
The boundaries this leaves are the common prefixes, and intervals without a
boundary within the window's length are its repeats; no suffix is sorted again.
Symbols are blocks of ``SYMBOL`` bytes, taken at every byte, so a few rounds
cover a window.

Anchors with very many different pieces are first divided: into shorter runs of
windows, grouped by the bytes that all windows of a run share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import whole_groups
from .row_ids import numbered
from .shingles import BASE, INVERSE, mix, powers, text_slices
from .stored import stored, tidied

WINDOW = 200
ANCHOR = 80
SYMBOL = 50
BATCH = 1 << 19  # bytes of pieces whose transforms one merge takes
SHARD = BATCH // 4
DIVIDED = 32  # windows of a run when a crowded anchor is first divided; then a quarter each time
CROWD = 3000  # different pieces of an anchor that are compared without dividing them
BYTES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)  # a different number per byte value


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers(INVERSE, len(data) + 1)[: len(sums) - length])


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` successive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[: n - width + 1], behind[width - 1 : n])


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, number of windows, anchor, its place in the piece, and digest of the pieces of several texts."""
    anchors = _hashes(data, ANCHOR)
    # The position in the low bits makes the leftmost of equal hashes the least. They hold any position
    # in an Arrow string column, so texts of every length choose alike.
    low = np.uint64((1 << 31) - 1)
    places = np.arange(len(anchors), dtype=np.uint64)
    anchor = (least_in_windows((anchors & ~low) | places, WINDOW - ANCHOR + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + WINDOW <= offsets[text + 1]
    first = inside.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    windows = np.flatnonzero(last) - starts + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(BASE, len(data)), out=sums[1:])
    content = (sums[starts + windows + WINDOW - 1] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts]
    digests = mix(content + windows.astype(np.uint64))
    return text[starts], starts - offsets[text[starts]], windows, anchors[anchor[starts]], anchor[starts] - starts, digests


def _pieces(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                if len(data) < WINDOW:
                    continue
                text, start, windows, anchor, place, digest = cut_pieces(data, offsets)
                yield pa.record_batch({
                    "doc_id": batch.column(0).take(pa.array(text + row)),
                    "start": pa.array(start.astype(np.int32)),
                    "windows": pa.array(windows.astype(np.int32)),
                    "anchor": pa.array(anchor.view(np.int64)),
                    "place": pa.array(place.astype(np.int16)),
                    "digest": pa.array(digest.view(np.int64)),
                })

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start int, windows int, anchor long, place short, digest long"
    )


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of small non-negative keys (equal ones as they stand) and each key's dense rank."""
    bits = max(1, len(keys).bit_length())
    packed = np.sort((keys << bits) | np.arange(len(keys)))
    order = packed & ((1 << bits) - 1)
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.diff(packed >> bits, prepend=packed[0] >> bits) != 0)
    return order, rank


def repeated_windows(texts: list[bytes], shard: int = SHARD) -> list[np.ndarray]:
    """For each text whether each of its windows occurs at least twice among all texts."""
    sizes = np.array([len(t) for t in texts])
    ends = sizes.cumsum()
    n, text = int(ends[-1]), np.repeat(np.arange(len(texts)), sizes)
    begin = np.repeat(ends - sizes, sizes)
    at = np.arange(n) - begin
    # Texts are read as rings, so that every symbol has one before it.
    data = np.frombuffer(b"".join([t + t[: SYMBOL - 1] for t in texts]), np.uint8)
    hashes = _hashes(data, SYMBOL)[np.arange(n) + (SYMBOL - 1) * text]
    symbol = np.unique(hashes, return_inverse=True)[1].astype(np.int64)
    after = begin + (at + SYMBOL) % sizes[text]
    before = begin + (at - SYMBOL) % sizes[text]

    # One transform per shard: suffixes sorted by a window's symbols, each with the symbol before it.
    cuts = np.unique(np.concatenate([[0], ends[np.searchsorted(ends, np.arange(shard, n, shard))], [n]]))
    suffixes = np.empty(n, np.int64)
    for a, b in zip(cuts[:-1], cuts[1:]):
        rank, step = symbol[a:b], after[a:b] - a
        length = 1
        while length < WINDOW // SYMBOL:
            order, rank = _ranked(_ranked(rank)[1] * (b - a) + _ranked(rank[step])[1])
            step, length = step[step], 2 * length
        suffixes[a:b] = order + a
    transform = symbol[before[suffixes]]

    owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    merged, interval = np.arange(n), np.zeros(n, np.int64)
    for _ in range(WINDOW // SYMBOL):
        order, _ = _ranked(transform[merged])
        placed, interval, owner = transform[merged][order], interval[order], owner[order]
        interval = np.cumsum((np.diff(placed, prepend=-1) != 0) | (np.diff(interval, prepend=-1) != 0))
        merged = np.empty(n, np.int64)
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            merged[owner == k] = np.arange(a, b)
    found = suffixes[merged]
    whole = at[found] + WINDOW <= sizes[text[found]]
    often = np.bincount(interval[whole], minlength=n + 1) > 1
    repeated = np.zeros(n, bool)
    repeated[found[whole]] = often[interval[whole]]
    return [r[: len(r) - WINDOW + 1] for r in np.split(repeated, ends[:-1])]


def _compare(pieces: DataFrame) -> DataFrame:
    """Runs of repeated windows (``first`` to ``last``) of pieces (group, anchor, digest, first, content)."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch, starts in whole_groups(batches):
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                held.append(batch.slice(a, b - a))
                size += (b - a) * 2 * WINDOW
                if size >= BATCH:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in joined(batches):
            rows, firsts, lasts = [], [], []
            for row, repeated in enumerate(repeated_windows(table.column(4).to_pylist())):
                edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
                rows.append(np.full(len(edges) // 2, row))
                firsts.append(edges[::2])
                lasts.append(edges[1::2] - 1)
            rows = np.concatenate(rows)
            offset = table.column(3).to_numpy()[rows]
            yield pa.record_batch({
                "anchor": pa.array(table.column(1).to_numpy()[rows]),
                "digest": pa.array(table.column(2).to_numpy()[rows]),
                "first": pa.array((np.concatenate(firsts) + offset).astype(np.int32)),
                "last": pa.array((np.concatenate(lasts) + offset).astype(np.int32)),
            })

    return pieces.repartition("group").sortWithinPartitions("group").mapInArrow(
        run, "anchor long, digest long, first int, last int"
    )


def _divided(crowded: DataFrame, width: int, found: list[DataFrame]) -> DataFrame:
    """Pieces cut into runs of at most ``width`` windows, grouped by what all windows of a run share.

    Equal windows begin equally far before their anchor, so runs are cut at
    multiples of ``width`` of that distance. Groups with one content need no
    comparison: their windows are repeated if the group has several rows (added
    to ``found``) and unique otherwise.
    """
    windows = F.length("content") - WINDOW + 1
    near = F.greatest(F.col("place") - windows + 1, F.col("run") * width)
    far = F.least("place", F.col("run") * width + width - 1)
    runs = stored(
        crowded.withColumn(
            "run", F.explode(F.sequence(F.floor((F.col("place") - windows + 1) / width), F.floor(F.col("place") / width)))
        )
        .withColumns({"run": F.col("run").cast("int")})
        .withColumns({"near": near, "far": far})
        .select(
            "anchor", "digest",
            (F.col("first") + F.col("place") - F.col("far")).alias("first"),
            (F.col("far") - F.col("near") + 1).alias("size"),
            F.col("far").alias("place"),
            F.substring("content", F.col("place") - F.col("far") + 1, F.col("far") - F.col("near") + WINDOW).alias("content"),
            F.xxhash64("run", F.substring("content", F.col("place") - F.col("run") * width + 1, F.lit(WINDOW - width + 1))).alias("group"),
        )
    )
    code = F.xxhash64("place", "content")
    groups = stored(runs.groupBy("group").agg(
        F.count(F.lit(1)).alias("rows"), (F.min(code) == F.max(code)).alias("alike")
    ).where("rows > 1"))
    runs = runs.join(groups, "group")
    found.append(runs.where("alike").select("anchor", "digest", "first", (F.col("first") + F.col("size") - 1).alias("last")))
    return stored(runs.where("not alike").select("group", "anchor", "digest", "first", "content", "place", "rows"))


@tidied
def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, the byte ranges (start, end) that repeated windows cover, sorted and disjoint."""
    pieces = stored(_pieces(documents))
    # Stored, the counts leave the join free to split a common anchor over several tasks.
    often = stored(pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1"))
    pieces = stored(pieces.join(often.select("anchor"), "anchor"))
    kinds = stored(
        pieces.groupBy("anchor", "digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "windows", "place")).alias("one"))
    )
    found = [kinds.where("copies > 1").select("anchor", "digest", F.lit(0).alias("first"), (F.col("one.windows") - 1).alias("last"))]
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shown = kinds.join(mixed, "anchor").select("anchor", "digest", "rows", "one.*")
    compared = stored(
        documents.select("doc_id", F.col("text").cast("binary").alias("bytes")).join(shown, "doc_id").select(
            F.col("anchor").alias("group"), "anchor", "digest", F.lit(0).alias("first"),
            F.substring("bytes", F.col("start") + 1, F.col("windows") + WINDOW - 1).alias("content"),
            F.col("place").cast("int").alias("place"), "rows",
        )
    )
    width = DIVIDED
    while True:
        columns = ["group", "anchor", "digest", "first", "content"]
        found.append(_compare(compared.where(F.col("rows") <= CROWD).select(columns)))
        crowded = compared.where(F.col("rows") > CROWD)
        if crowded.isEmpty():
            break
        compared = _divided(crowded, width, found)
        width = max(1, width // 4)
    runs = stored(reduce(DataFrame.union, found))
    return (
        pieces.join(runs, ["anchor", "digest"])
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct(
            (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + WINDOW).alias("end")
        ))).alias("spans"))
    )


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones joined."""
    if not len(starts):
        return []
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:], len(starts)) - 1].tolist()))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left of every text.

    Bytes go if any window over them also starts elsewhere, in the same text or
    another; all occurrences go. NULL texts are empty. Rows that repeat an id
    or have none are texts of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, kept = [], [], [], []
            for text, spans in _with_spans(batch, 1):
                sizes.append(len(text or b""))
                removed.append(sum(b - a for a, b in spans))
                counts.append(len(spans))
                kept.append(_without(text or b"", spans))
            longs = [pa.array(x, pa.int64()) for x in (sizes, removed, counts)]
            yield pa.record_batch([batch.column(0), *longs, pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows, own = numbered(documents.select("doc_id", "text"))
    found = rows.join(repeated_spans(rows), "doc_id", "left")
    return found.select(F.col(own).alias("doc_id"), F.col("text").cast("binary").alias("text"), "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated windows taken out of ``text``, other columns as they are.

    Characters that lie only in part in a repeat stay. NULL texts stay NULL.
    """
    schema = documents.schema
    place = schema.fieldNames().index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in _with_spans(batch, place):
                if text is not None and spans:
                    text = text.encode()
                    # Bytes 128 to 191 continue a character.
                    inner = []
                    for a, b in spans:
                        while a < b and text[a] & 192 == 128:
                            a += 1
                        while a < b < len(text) and text[b] & 192 == 128:
                            b -= 1
                        inner.append((a, b))
                    text = _without(text, inner).decode()
                kept.append(text)
            yield batch.select(range(len(schema))).set_column(place, "text", pa.array(kept, pa.string()))

    spans = repeated_spans(documents).withColumnRenamed("doc_id", "spans_of")
    joined = documents.join(spans, documents.doc_id == F.col("spans_of"), "left").drop("spans_of")
    return joined.mapInArrow(run, schema)


def _with_spans(batch: pa.RecordBatch, text: int) -> Iterator[tuple[bytes | str | None, list[tuple[int, int]]]]:
    """Each row's text and merged repeats, which the last column lists."""
    for value, spans in zip(batch.column(text).to_pylist(), batch.column(batch.num_columns - 1)):
        found = spans.values
        yield value, [] if found is None else merged_spans(found.field(0).to_numpy(), found.field(1).to_numpy())


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *[x for span in spans for x in span], len(text)]
    return b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])
