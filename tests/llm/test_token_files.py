"""Token files against whole texts encoded by the tokenizers library, and the key index on its own."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from meterflow.llm import token_files
from meterflow.llm.token_files import find_documents, find_keys, number_keys, read_documents, read_tokenizer, write_token_files
from meterflow.session import run_dir

ODD_TEXTS = [
    None, "", " ", "\n\n", "Word", "WORD  word\tword\r\nword", "á ́b ΑΣ Σ", "it's 1234 <|endoftext|> x<|startoftext|>y",
    "zero\0inside \0 \0\0", "x" * 5000, "tail ", " no break\x1c\x85", "\U0001f600‍\U0001f680 ok", 'say "!" " ""',
]


def stored_and_read(spark, rows, path):
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string, first long").repartition(5)
    index = write_token_files(docs, read_tokenizer(), path)
    found = read_documents(find_documents(docs, index), path, read_tokenizer()).collect()
    return docs, index, {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found}


def test_documents_come_back_in_key_order(spark, sf0001, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 3000)
    monkeypatch.setattr(token_files, "PART_BYTES", 1 << 16)
    monkeypatch.setattr(token_files, "BUCKET", 40)
    texts = ODD_TEXTS + pq.read_table(f"{sf0001}/documents.parquet", columns=["text"]).column(0).to_pylist()
    keys = np.random.default_rng(3).permutation(len(texts)) * 7 - 300
    path = run_dir(spark, "token-files-test")
    _, index, found = stored_and_read(spark, [(int(k), t, "x", None) for k, t in zip(keys, texts)], path)
    assert index.count() > 3
    library, start = Tokenizer.from_str(read_tokenizer()), 0
    expected, whole = {}, []
    for k, t in sorted(zip(keys.tolist(), texts)):
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        expected[k] = (start, ids)
        whole += ids
        start += len(ids)
    assert found == expected
    files = spark.read.format("binaryFile").load(path).orderBy("first").collect()
    assert len(files) > 5
    assert np.frombuffer(b"".join(bytes(f.content) for f in files), "<u2").tolist() == whole


def test_words_are_learned_apart_from_punctuation_behind_them(monkeypatch):
    words, learned, new = token_files.WordIds(read_tokenizer()), [], token_files.WordIds._new
    monkeypatch.setattr(token_files.WordIds, "_new", lambda self, w: learned.extend(w) or new(self, w))
    texts = ["Stem stem. stem, stem.", "stem... (stem) stem;", "\u0130. \u0958, caf\u00e9! it's, 12. <|endoftext|>. a\0b. .,; x.y. \u03a3."]
    library = Tokenizer.from_str(read_tokenizer())
    for text in texts:
        (found,) = words.encode([text])
        assert np.frombuffer(found, words.kind).tolist() == library.encode(text, add_special_tokens=False).ids
    assert [w for w in learned if w.startswith("stem")] == ["stem"]


def test_repeated_missing_and_unknown_keys(spark):
    rows = [(5, "same", None, 1), (5, "same", None, 1), (None, "no key", None, 1), (9, "last", None, 1)]
    path = run_dir(spark, "token-files-test")
    _, index, found = stored_and_read(spark, rows, path)
    library = Tokenizer.from_str(read_tokenizer())
    same, lost, last = (library.encode(t, add_special_tokens=False).ids + [1] for t in ("same", "no key", "last"))
    assert found == {5: (len(lost), same), 9: (len(lost) + 2 * len(same), last)}
    assert find_documents(spark.range(10, 5000).withColumnRenamed("id", "doc_id"), index).count() == 0


def test_no_documents(spark):
    path = run_dir(spark, "token-files-test")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_token_files(docs, read_tokenizer(), path).count() == 0


def test_keys_are_numbered_without_gaps():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    widths, bits, numbers = number_keys(hashes)
    assert sorted(numbers.tolist()) == list(range(len(hashes)))
    fingerprints = np.empty(len(hashes), np.int64)
    fingerprints[numbers] = (hashes >> np.uint64(32)).astype(np.int64)
    assert (find_keys(hashes, widths, bits, fingerprints) == numbers).all()
    assert (find_keys(hashes + np.uint64(1 << 40), widths, bits, fingerprints) == -1).all()
