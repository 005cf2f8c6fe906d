"""Counting a SentencePiece model's tokens without encoding most of the text.

Merging never crosses the start of a word, so a text has as many tokens as its
words have. Most words are themselves vocabulary entries; before any text is
read, every entry is merged from its characters to prove which ones come out as
one token. Those words are counted directly and only the rest are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import REMEMBERED, PieceModel, piece_model


def whole_tokens(model: PieceModel) -> list[str]:
    """Vocabulary words (without their leading space) that the model encodes as a single token."""
    return [w for w, ids in zip(model.words, model.merge(model.words)) if len(ids) == 1]


class WordTokens:
    """Tokens per word: 1 for the proven words, and what merging gave for others met lately."""

    def __init__(self, model: PieceModel, proven: list[str]) -> None:
        self.model, self.proven = model, dict.fromkeys(proven, 1)
        self.known = dict(self.proven)

    def count(self, texts: list[str | None]) -> list[int]:
        words = [self.model.stretches(self.model.normalise(t)[0]) if t else [] for t in texts]
        new = {w for found in words for w in found if w not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.proven)
            new = {w for found in words for w in found if w not in self.known}
        self.known.update(zip(new, map(len, self.model.merge(new))))
        return [sum(map(self.known.__getitem__, found)) for found in words]


_WORKER: dict[int, WordTokens] = {}


def count_tokens(documents: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text.

    No begin, end or special tokens are added. A NULL text counts as empty.
    """
    proven = whole_tokens(piece_model(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(model)
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = WordTokens(piece_model(model), proven)
        tokens = _WORKER[key]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts = pa.array(tokens.count(part.column(2).to_pylist()), pa.int64())
                yield pa.record_batch({"doc_id": part.column(0), "n_bytes": part.column(1), "n_tokens": counts})

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return (
        documents.select("doc_id", size, "text")
        .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
