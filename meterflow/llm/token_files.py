"""Token ids as raw binary files, with an index that finds a document's ids by its key in constant time.

The files hold nothing but ids, little-endian unsigned 16 or 32-bit integers,
document after document in ascending order of their keys, each followed by the
end id. A file lies in a folder ``first=N``, where N is the number of ids in
all files before it, so any id can be read by its overall position.

The index is a minimal perfect hash: n keys have the numbers 0 to n - 1 and no
key is stored. Keys are dealt into buckets by hash. A bucket has several levels
of bits; a key that is alone at its place of a level sets that bit, the others
go on to the next level, and the count of bits before a key's own is its
number. There the index keeps where the document begins, how long it is, and a
fingerprint, which tells keys that were never stored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .groups import whole_groups
from .shingles import BASE, mix
from .stored import stored, tidied

FILE_IDS = 1 << 21  # ids after which a new file begins, at the next document
PART_BYTES = 16 << 20  # text that one task encodes
MOST_PARTS = 20_000
BUCKET = 20_000  # keys of an index bucket
TOGETHER = 64  # new words encoded as one text
MARK = "\0"
PUNCTUATION = ".,;:!?#$%&*)"
REMEMBERED, LONGEST_REMEMBERED = 900_000, 40  # words whose ids a worker keeps, and their length

PLACED = "part int, inside long, ids binary, keys array<long>, starts array<long>, sizes array<long>, total long"
INDEX = "bucket long, widths array<int>, bits binary, fingerprints array<long>, file array<long>, start array<long>, size array<long>"


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the 49,000-word one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def id_type(tokenizer: str) -> np.dtype:
    """The smallest of the two file formats' integers that holds all ids."""
    parsed = json.loads(tokenizer)
    largest = max(chain(parsed["model"]["vocab"].values(), (t["id"] for t in parsed["added_tokens"])))
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


class WordIds:
    """Ids of texts, encoded word by word for tokenizers that drop white space and never join words.

    Nor may they join letters with the punctuation behind them.

    New words are encoded many at a time, with a zero character between them:
    no other character has its byte, so its id marks where each word ends.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer, self.kind = Tokenizer.from_str(tokenizer), id_type(tokenizer)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def _new(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        marked = [w for w in words if MARK in w]
        for word, found in zip(marked, self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)):
            yield word, np.array(found.ids, self.kind).tobytes()
        plain = [w for w in words if MARK not in w]
        runs = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        joined = [f" {MARK} ".join(run) for run in runs]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, self.kind)
            raw, size = ids.tobytes(), self.kind.itemsize
            ends = (np.flatnonzero(ids == self.mark) * size).tolist()
            yield from zip(run, [raw[a:b] for a, b in zip([0, *[e + size for e in ends]], [*ends, len(raw)])])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as raw integers."""
        if len(self.known) > REMEMBERED:
            # Frequent words are met first, so the earliest half stays.
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        # Each word is looked up once; only the gaps that new words leave are filled afterwards.
        found = [list(map(self.known.get, w)) for w in words]
        gaps = []
        for ids, w in zip(found, words):
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                gaps.append((ids, at, w[at]))
        # Words with punctuation behind them are put together from both parts. Some letters beyond
        # Latin-1 turn into a letter and a mark, which would join the punctuation.
        cut = {word: word.rstrip(PUNCTUATION) for *_, word in gaps}
        cut = {word: (stem, word[len(stem) :]) for word, stem in cut.items() if stem != word and stem[-1:].isalpha() and stem[-1] <= "ÿ"}
        missing = {word for *_, word in gaps if word not in cut}.union(*cut.values())
        new = dict(self._new([word for word in missing if word not in self.known]))
        for word, parts in cut.items():
            new[word] = b"".join([new[part] if part in new else self.known[part] for part in parts])
        for ids, at, word in gaps:
            ids[at] = new[word]
        self.known.update((word, ids) for word, ids in new.items() if len(word) <= LONGEST_REMEMBERED)
        return list(map(b"".join, found))


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """The encoder that a Python worker keeps over all its tasks."""
    return WordIds(tokenizer)


def _placed(documents: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """One row per file to write: its ids but the last end id, and where the documents begin in it.

    ``inside`` counts the ids of earlier files of the same part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, part, inside = _word_ids(tokenizer), TaskContext.get().partitionId(), 0
        mark = np.array([end], words.kind).tobytes()
        ids, keys, starts, sizes, at = [], [], [], [], 0

        def file() -> pa.RecordBatch:
            row = [part, inside, mark.join(ids), keys, starts, sizes, at]
            types = [pa.int32(), pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 3, pa.int64()]
            names = ["part", "inside", "ids", "keys", "starts", "sizes", "total"]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256)
                for key, text in zip(rows.column(0).to_pylist(), words.encode(rows.column(1).to_pylist())):
                    if at >= FILE_IDS:
                        yield file()
                        inside += at
                        ids, keys, starts, sizes, at = [], [], [], [], 0
                    size = len(text) // words.kind.itemsize + 1
                    ids.append(text)
                    keys.append(key)
                    starts.append(at)
                    sizes.append(size)
                    at += size
        if ids:
            yield file()

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(size // PART_BYTES + 1, MOST_PARTS)
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    # A row is a whole file, so the writer must look at its memory after every row.
    checks = {f"parquet.{unit}.size.row.check.min": 1 for unit in ("page", "block")}
    return stored(ordered.mapInArrow(run, PLACED), **checks)


def _places(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    return (mix(hashes + np.uint64(BASE * (level + 1) % (1 << 64))) % np.uint64(width)).astype(np.int64)


def number_keys(hashes: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Widths of the levels, all their bits, and the number that these give to each of the distinct hashes."""
    widths, bits, places, left = [], [], np.zeros(len(hashes), np.int64), np.arange(len(hashes))
    while len(left):
        width = 2 * len(left)
        at = _places(hashes[left], len(widths), width)
        alone = np.bincount(at, minlength=width) == 1
        settled = alone[at]
        places[left[settled]] = sum(widths) + at[settled]
        left = left[~settled]
        widths.append(width)
        bits.append(alone)
    bits = np.concatenate([*bits, np.zeros(0, bool)])
    return widths, bits, bits.cumsum()[places] - 1


def find_keys(hashes: np.ndarray, widths: list[int], bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """The number of each hash, -1 for those without a bit or with another fingerprint."""
    before, numbers, start = np.concatenate([[0], bits.cumsum()]), np.full(len(hashes), -1), 0
    for level, width in enumerate(widths):
        left = np.flatnonzero(numbers < 0)
        at = start + _places(hashes[left], level, width)
        numbers[left[bits[at]]] = before[at[bits[at]]]
        start += width
    numbers[numbers >= 0] = np.where(
        fingerprints[numbers[numbers >= 0]] == _fingerprints(hashes[numbers >= 0]), numbers[numbers >= 0], -1
    )
    return numbers


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def _indexed(entries: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket from rows (key, file, start, size) with distinct keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches):
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                rows = batch.slice(a, b - a)
                hashes = rows.column(1).to_numpy().view(np.uint64)
                widths, bits, numbers = number_keys(hashes)
                order = np.argsort(numbers)
                row = [rows.column(0)[0].as_py(), widths, np.packbits(bits).tobytes(), _fingerprints(hashes)[order]]
                row += [rows.column(i).to_numpy()[order] for i in (2, 3, 4)]
                types = [pa.int64(), pa.list_(pa.int32()), pa.binary(), *[pa.list_(pa.int64())] * 4]
                names = ["bucket", "widths", "bits", "fingerprints", "file", "start", "size"]
                yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names)

    keyed = entries.select(_bucket("key", buckets).alias("bucket"), F.xxhash64("key").alias("hash"), "file", "start", "size")
    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, INDEX)


@tidied
def write_token_files(documents: DataFrame, tokenizer: str, path: str, end: int = 1) -> DataFrame:
    """Encode every whole text into files below ``path`` and return their index.

    No special tokens are added but the ``end`` id after each document. A NULL
    or empty text has only that. Rows that repeat a key are all written, and
    the index leads to the first of them; documents without a key are written
    first and can't be found by one.
    """
    placed = _placed(documents, tokenizer, end)
    # There are at most MOST_PARTS parts.
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    parts = placed.groupBy("part").agg(F.sum("total").alias("total")).select("part", before.alias("ahead"))
    files = placed.join(F.broadcast(parts), "part").withColumn("first", F.col("ahead") + F.col("inside"))
    # The text writer puts bytes as they are; what it ends a row with is the last document's end id.
    mark = np.array([end], id_type(tokenizer)).tobytes().decode("ascii")
    rows = files.select(F.format_string("%018d", "first").alias("first"), F.col("ids").cast("string").alias("ids"))
    rows.write.partitionBy("first").option("lineSep", mark).option("compression", "none").text(path)
    entries = files.select("first", F.inline(F.arrays_zip("keys", "starts", "sizes"))).where("keys is not null")
    entries = entries.groupBy("keys").agg(
        F.min(F.struct((F.col("first") + F.col("starts")).alias("start"), "first", "sizes")).alias("at")
    )
    entries = stored(entries.select(F.col("keys").alias("key"), F.col("at.first").alias("file"), "at.start", F.col("at.sizes").alias("size")))
    return _indexed(entries, entries.count() // BUCKET + 1)


def find_documents(keys: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id``, ``file``, ``start`` and ``size`` of those of ``keys`` (doc_id) that the index holds."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return schema.empty_table()
        row = {name: right.column(name)[0] for name in right.column_names}
        widths = row["widths"].as_py()
        bits = np.unpackbits(np.frombuffer(row["bits"].as_py(), np.uint8), count=sum(widths)).astype(bool)
        arrays = {name: row[name].values.to_numpy() for name in ("fingerprints", "file", "start", "size")}
        numbers = find_keys(left.column("hash").to_numpy().view(np.uint64), widths, bits, arrays["fingerprints"])
        there = numbers >= 0
        places = {name: pa.array(arrays[name][numbers[there]]) for name in ("file", "start", "size")}
        return pa.table({"doc_id": left.column("doc_id").filter(pa.array(there)), **places}, schema)

    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "file", "start", "size")])
    buckets = index.count()
    asked = keys.select("doc_id").distinct().select("doc_id", F.xxhash64("doc_id").alias("hash"), _bucket("doc_id", buckets).alias("bucket"))
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(run, "doc_id long, file long, start long, size long")


def read_documents(found: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (raw 32-bit integers) of documents that ``find_documents`` found.

    ``start`` is the number of ids of all documents before; every end id counts.
    """
    kind = id_type(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return schema.empty_table()
        stored_ids = np.frombuffer(right.column("content")[0].as_buffer(), kind)
        first = left.column("file")[0].as_py()
        starts, sizes = left.column("start").to_pylist(), left.column("size").to_pylist()
        ids = [stored_ids[a - first : a - first + n].astype("<u4").tobytes() for a, n in zip(starts, sizes)]
        return pa.table([left.column("doc_id"), left.column("start"), left.column("size"), pa.array(ids, pa.binary())], schema=schema)

    files = found.sparkSession.read.format("binaryFile").load(path).select(F.col("first").cast("long").alias("file"), "content")
    return found.groupBy("file").cogroup(files.groupBy("file")).applyInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
