"""Text operators against brute-force versions, the tokenizer library and hand-worked cases."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm import mixing, near_duplicates as near_module, pieces, repeats
from meterflow.llm.licences import SENTENCES, scan_licences
from meterflow.llm.near_duplicates import near_duplicates
from meterflow.llm.token_counts import count_tokens

DOCUMENT = "doc_id long, text string, lang string, source string, size long, ids string, component_id long"


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i] if sources else "a", 7, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def words():
    draw = random.Random(1)
    return ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(400)]


# ---- mixing -------------------------------------------------------------------


def test_targets_stop_at_twice_the_source_and_share_the_rest():
    # 150 % of 400 words by 3:1:2 is 300, 100, 200; "a" stops at 100, its 200 go to the others by 1:2.
    targets = mixing.source_targets({"b": 100, None: 250, "a": 50})
    assert targets == pytest.approx({"a": 100, "b": 500 / 3, None: 1000 / 3})


def test_flow_prefers_unrepeated_text():
    # "both" can serve either source; only x has text of its own, so y takes the shared text first.
    taken = mixing.min_cost_flow({"x": 10, "both": 10}, {"x": ["x"], "both": ["x", "y"]}, {"x": 10, "y": 10}, 2)
    assert taken == {"x": 10, "both": 10}


def test_mix_meets_targets_to_the_word(spark):
    draw = random.Random(2)
    texts = ["w " * draw.randint(0, 40) for _ in range(300)] + [None, ""]
    sources = [draw.choice(["a", "a", "a", "b", "", None]) for _ in texts]
    rows = mixing.mix_documents(documents(spark, texts, sources)).collect()
    assert len(rows) == len(texts)
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 2 * r["size"]
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = mixing.mix_documents(documents(spark, texts, sources)).collect()
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(again, key=lambda r: r.doc_id)


# ---- pieces and tokens ------------------------------------------------------------


TEXTS = ["", " ", "  two  spaces ", "a\nb\t\r\n", "▁ mark", "<s> </s> <0x0A>", "é 😀 \x00 中文" * 3, "x" * 70_000, "a b " * 5000]


def test_encoding_and_counts_match_the_library(spark, words):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*TEXTS, " ".join(words), None]
    encoded = {r.doc_id: r for r in pieces.encode_documents(documents(spark, texts), model).collect()}
    counts = {r.doc_id: r for r in count_tokens(documents(spark, texts), model, limit=5000).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert encoded[i].ids == ids and encoded[i].decoded == library.decode(ids)
        size = len((text or "").encode())
        assert (encoded[i].ends or [0])[-1] == size if ids else not encoded[i].ends
        assert (counts[i].n_bytes, counts[i].n_tokens, counts[i].over_limit) == (size, len(ids), len(ids) > 5000)


def test_piece_ends_cut_the_text_into_its_pieces():
    model = pieces.piece_model(pieces.read_model())
    text = "Ein naïver Satz\nmit 😀"
    ids, ends = model.encode([text])[0]
    cuts = [text.encode()[a:b] for a, b in zip([0, *ends], ends)]
    assert b"".join(cuts) == text.encode()
    assert all(c == model.spelled[i] for c, i in list(zip(cuts, ids))[1:])


def test_character_map_takes_the_longest_entry():
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    fields = dict(pieces._fields(dict(pieces._fields(normalizer.serialized_model_proto()))[3]))
    characters = pieces.CharacterMap(fields[2])
    assert characters.longest("\uff76\uff9ex".encode(), 0) == (6, "\u30ac".encode())  # half-width ka and voice mark
    assert characters.longest("ﬁ".encode(), 0) == (3, b"fi")
    assert characters.longest(b"q", 0) is None


# ---- repeated text ---------------------------------------------------------------


def removed(texts):
    """Brute force: which bytes lie in a window that starts more than once."""
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        yield gone


@pytest.mark.parametrize("crowd", [3000, 2])
def test_repeats_match_brute_force(spark, words, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    draw = random.Random(3)
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared = prose(60)
    texts = [prose(80) + shared[draw.randint(0, 60) :] + prose(30) for _ in range(12)]
    texts += [texts[0], shared, "ab" * 300, "é" * 150, "", None, "short", shared[:199], prose(40) + shared + shared]
    alone = prose(80)
    texts += [alone, *[change(alone.encode()).decode() for change in (bytes.upper, bytes.title)]]
    rows = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    data = [(t or "").encode() for t in texts]
    for i, gone in enumerate(removed(data)):
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(data[i]), gone.sum(), spans)
        assert bytes(rows[i].kept) == bytes(b for b, g in zip(data[i], gone) if not g)
    left = {r.doc_id: r for r in repeats.without_repeats(documents(spark, texts)).collect()}
    assert left[17].text is None and left[18].text == "short" and left[18].ids == "x" and len(left) == len(texts)


def test_repeats_of_texts_with_missing_and_repeated_ids(spark, words):
    draw = random.Random(11)
    alone, other, shared = (" ".join(draw.choices(words, k=90)) for _ in range(3))
    rows = [(None, shared), (5, alone), (5, shared), (None, other), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.remove_repeats(docs).select("doc_id", "n_removed", F.col("kept").cast("string")).collect()
    gone = len(shared.encode())
    expected = [(None, gone, ""), (5, 0, alone), (5, gone, ""), (None, 0, other), (6, 0, "")]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_merged_transforms_find_repeats_across_shards():
    draw = random.Random(4)
    text = lambda n: bytes(draw.choices(b"ab", k=n))
    shared = text(230)
    texts = [text(50) + shared + text(20), text(300), shared + text(9), text(260)]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    found = repeats.repeated_windows(texts, shard=300)
    assert [f.tolist() for f in found] == [[seen[t[i : i + 200]] > 1 for i in range(len(t) - 199)] for t in texts]
    assert sum(map(sum, found)) >= 62


# ---- near duplicates -------------------------------------------------------------


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, words, size):
    draw = random.Random(5)
    texts = []
    for _ in range(25):
        base = draw.choices(words, k=draw.randint(60, 200))
        for edits in (0, 0, 1, 2, 6):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "one", "ONE", "one two", "x" * 50_000]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(documents(spark, texts), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }


def linked_groups(sets):
    """Brute force: the least number reachable over pairs that share four fifths."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_of_a_crowded_region(spark, monkeypatch):
    # Every text is near the first one only, or a variant near all others; regions hold 20 texts.
    monkeypatch.setattr(near_module, "REGION", 20)
    base = [f"w{i}" for i in range(200)]
    draw, sets = random.Random(8), [set(base)]
    for i in range(240):
        edits = 20 if i % 6 == 0 else 10
        sets.append({*draw.sample(base, 200 - edits), *[f"v{i}x{k}" for k in range(edits)]})
    rows = near_duplicates(documents(spark, [" ".join(sorted(s)) for s in sets]), 1).collect()
    assert [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)] == linked_groups(sets)


def test_refuted_pairs_do_not_hide_links(spark):
    # Two texts just above the wanted similarity, and others just below it to both.
    draw, sets = random.Random(9), []
    for group in range(60):
        base = [f"g{group}w{i}" for i in range(200)]
        for i in range(6):
            edits = draw.randint(9, 13)
            sets.append({*draw.sample(base, 200 - edits), *[f"g{group}v{i}x{k}" for k in range(edits)]})
    rows = near_duplicates(documents(spark, [" ".join(sorted(s)) for s in sets]), 1).collect()
    found = [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)]
    assert sum(a != b for a, b in zip(found, linked_groups(sets))) == 0


# ---- toxicity ----------------------------------------------------------------------


# ---- licences ----------------------------------------------------------------------


def test_licences_need_their_sentences_in_order(spark):
    grant, notice = SENTENCES["mit-grant"], SENTENCES["mit-notice"]
    wrapped = "Copyright me\n\n" + grant.replace(", ", ",\n") + ":\n\n" + notice.replace(" and ", "\nand ") + "."
    texts = [wrapped, f"{notice}. {grant}.", "Some text\nReleased under the MIT License.\nmore", "no licence", None, ""]
    rows = {r.doc_id: (r.licences, r.sentences) for r in scan_licences(documents(spark, texts)).collect()}
    assert rows == {
        0: (["MIT"], ["mit-grant", "mit-notice"]),
        1: ([], ["mit-notice", "mit-grant"]),
        2: (["MIT"], ["says-mit"]),
    }


def test_licences_of_a_long_notices_file(spark):
    names = ["bsd-grant", "bsd-source", "bsd-binary"]
    notices = ". ".join(SENTENCES[name] for _ in range(5000) for name in names) + "."
    backwards = ". ".join(SENTENCES[name] for _ in range(2000) for name in reversed(names[:2])) + "."
    rows = {r.doc_id: r for r in scan_licences(documents(spark, [notices, backwards])).collect()}
    assert rows[0].licences == ["BSD-2-Clause"] and len(rows[0].sentences) == 15_000
    assert rows[1].licences == []


def test_licence_headers_and_notices_as_published(spark):
    bsd = [SENTENCES[n] for n in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    cases = {
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.": "GPL-2.0-or-later",
        ".\n".join(bsd).replace("the copyright holder nor", "Some University nor") + ".": "BSD-3-Clause",
        "Licensed under the MIT License": "MIT",
        "This project is licensed under the MIT License - see the LICENSE.md file for details.": "MIT",
        "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n\n Copyright": "LGPL-2.1",
        "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n\n Copyright": "AGPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL": "MPL-2.0",
        "Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM": "EPL-2.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "# SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-only */\nint x;": "GPL-2.0",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
        "Licensed under the GPL version 3 or later.": "GPL-3.0-or-later",
        "Distributed under the terms of the GNU General Public License v2 or (at your option) any later version.": "GPL-2.0-or-later",
    }
    rows = {r.doc_id: r.licences for r in scan_licences(documents(spark, list(cases))).collect()}
    assert rows == {i: [licence] for i, licence in enumerate(cases.values())}


def test_notices_under_several_licences(spark):
    texts = [
        "SPDX-License-Identifier: (MIT OR Apache-2.0)",
        "Licensed under either of the Apache License, Version 2.0 or the MIT license at your option.",
        "This crate is distributed under the terms of the MIT License and the BSD-3-Clause.",
        "Licensed under GPL version 2 or later or the MPL 2.0",
        "Released under MIT or something of our own",
    ]
    rows = {r.doc_id: r.licences for r in scan_licences(documents(spark, texts)).collect()}
    both = ["Apache-2.0", "MIT"]
    assert rows == {0: both, 1: both, 2: ["BSD-3-Clause", "MIT"], 3: ["GPL-2.0-or-later", "MPL-2.0"], 4: ["MIT"]}


# ---- all of them ---------------------------------------------------------------------


def test_repeated_and_missing_ids_lose_no_text(spark, words):
    draw = random.Random(10)
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared, texts = prose(60), [prose(150) for _ in range(5)]
    docs = documents(spark, [texts[0], texts[0], texts[1], texts[2], texts[3] + shared, texts[4] + shared, texts[1]])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 2, 7).when(F.col("doc_id") == 6, 8).cast("long"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_text):
        docs = stage(spark, docs, "")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert len(rows) == 5 and {(7, texts[0]), (8, texts[1]), (None, texts[2])} <= set(rows)
    assert all(any(i is None and t.startswith(x[:-1]) and len(t) < len(x) + 3 for i, t in rows) for x in texts[3:])


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, odd).toArrow(), docs.schema)
        assert docs.columns == columns and docs.count() > 700, name
    encoded = corpus_pipeline.encode(spark, docs, odd)
    assert encoded.count() == docs.count()
