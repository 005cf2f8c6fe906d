"""SentencePiece encoding and decoding that keeps every piece's place in the original text.

Reads a byte-pair SentencePiece model. A text is normalised through the model's
compiled character map, always taking the longest entry that matches, while the
source offset of each output byte is recorded. Pieces are found within
stretches that start at a space: no piece of the supported models holds a space
after another character, so nothing can merge across such a place. The
sentencepiece library merges each stretch once; workers remember the result,
and the byte lengths of the pieces project every piece to the bytes of the text
it came from.

Inside this module a space stands for the vocabulary's space mark (U+2581).
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE_MARK = "▁"
STRETCH = re.compile(r" +[^ ]*")
# Stretches remembered per worker before the memory starts anew.
REMEMBERED = 400_000
# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the 32,000-piece model in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield number, message[at : at + size]
            at += size


class CharacterMap:
    """Replacements of a compiled character map: a double-array trie over UTF-8 and the texts it points to."""

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size :]

    @staticmethod
    def _step(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        found, node = None, self._step(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._step(unit)
            if unit & 256:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1] : self.texts.index(0, found[1])]


class PieceModel:
    """A byte-pair SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        pieces, trainer, normalizer = [], {}, {}
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode().replace(SPACE_MARK, " "), piece[2], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        if (
            trainer.get(3, 1) != 2
            or not trainer.get(35, 0)
            or not normalizer.get(3, 1)
            or any(kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) or re.search("[^ ] ", text) for text, _, kind in pieces)
        ):
            raise ValueError("only byte-pair models with byte fallback, a leading space and no inner spaces are supported")
        self.words = [text[1:] for text, _, kind in pieces if kind == NORMAL and re.match(" [^ ]", text)]
        self.spelled = [
            text.encode() if kind == NORMAL else bytes([int(text[1:-1], 16)]) if kind == BYTE else b""
            for text, _, kind in pieces
        ]
        self.widths = np.array([len(s) for s in self.spelled])
        self.characters = CharacterMap(normalizer.get(2, b""))
        self.trims = bool(normalizer.get(4, 1))
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}

    def merge(self, words: Iterable[str]) -> list[list[int]]:
        """Piece ids of stretches, given without their first space."""
        lone_space = [self.merger.piece_to_id(SPACE_MARK)]
        words = list(words)
        return [ids if word else lone_space for word, ids in zip(words, self.merger.encode(words, num_threads=1))]

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text to merge, with a leading space, and the source offset after each of its bytes.

        The offsets are None where every byte but the leading space stands for itself.
        """
        if not self.characters.units and SPACE_MARK not in text and not self.trims:
            return " " + text, None
        source, out, ends, at = text.encode(), [], [], 0
        while at < len(source):
            hit = self.characters.longest(source, at) if self.characters.units else None
            if hit is None:
                first = source[at]
                size = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                hit = size, source[at : at + size]
            new = hit[1].replace(SPACE_MARK.encode(), b" ")
            at += hit[0]
            if self.trims and new.startswith(b" ") and (not out or out[-1].endswith(b" ")):
                new = new.lstrip(b" ")
            if new:
                out.append(new)
                ends.extend([at] * len(new))
        joined = b"".join(out)
        if self.trims:
            joined = joined.rstrip(b" ")
        if not joined:
            return "", np.zeros(0, np.int64)
        return " " + joined.decode(), np.array([0, *ends[: len(joined)]], np.int64)

    def stretches(self, normal: str) -> list[str]:
        """The stretches of a normalised text, without their first space."""
        if "  " in normal or normal[-1:] in ("", " "):
            return [s[1:] for s in STRETCH.findall(normal)]
        return normal[1:].split(" ")

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its piece ids, and the byte at which each piece ends (the next one starts there)."""
        normal = [self.normalise(t) if t else ("", None) for t in texts]
        words = [self.stretches(n) for n, _ in normal]
        new = {w for found in words for w in found if w not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = {w for found in words for w in found}
        self.known.update(zip(new, [np.array(ids, np.int32).tobytes() for ids in self.merge(new)]))
        encoded = []
        for found, (_, offsets) in zip(words, normal):
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, found)), np.int32)
            ends = self.widths[ids].cumsum()
            encoded.append((ids, (ends - 1 if offsets is None else offsets[ends - 1]).astype(np.int32)))
        return encoded

    def decode(self, ids: list[int]) -> str:
        """The text that ids spell, without the leading space that encoding adds."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in ids]).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The parsed model, kept by each Python worker together with the stretches it has met."""
    return PieceModel(model)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.int32)]))


def encode_documents(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``doc_id``, piece ``ids``, the byte ``ends`` of the pieces in the text, and the ``decoded`` text.

    No begin or end ids are added. Piece i comes from the bytes between
    ``ends[i - 1]`` (0 for the first) and ``ends[i]``. A NULL or empty text has
    no pieces and decodes to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = pieces.encode(part.column(1).to_pylist())
                yield pa.record_batch({
                    "doc_id": part.column(0),
                    "ids": _lists([f[0] for f in found]),
                    "ends": _lists([f[1] for f in found]),
                    "decoded": pa.array([pieces.decode(f[0].tolist()) for f in found], pa.string()),
                })

    return documents.select("doc_id", text).mapInArrow(run, "doc_id long, ids array<int>, ends array<int>, decoded string")
