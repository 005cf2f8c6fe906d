"""The jobs over a data folder, each against a plain-Python version on small tables made up here."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tokenizers

from meterflow.llm import jobs, mixing


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefgé", k=draw.randint(2, 7))) for _ in range(300)]
    prose = [" ".join(draw.choices(vocabulary, k=draw.randint(5, 60))) for _ in range(110)]
    # A word stands for toxic language; every third document holds it.
    prose = [f"{t} vileword {t[:20]} vileword" if i % 3 == 0 else t for i, t in enumerate(prose)]
    shared = " ".join(draw.choices(vocabulary, k=70))
    return [*prose, prose[1], prose[1].upper(), f"x {shared} y", f"{shared} z", None, "", "  ", "one", "tab\tand more"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    sources = ["web", "books", None]
    documents = [(i, t, "en" if i % 2 else None, sources[i % 7 % 3], 5) for i, t in enumerate(texts)]
    vectors = np.random.default_rng(9).standard_normal((210, 64)).astype(np.float32)
    vectors[50:60] = vectors[40:50]
    urls = [
        "http://www.example.com/en/a", "http://Example.com/en/a?x", "http://a.example.com/en/", "http://example.com/de/",
        "http://a.net/es/1", "http://a.net/fr/#1", "http://a.net/de/", "http://net/es/", "nothing", None,
    ]
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, size int"),
        "labels": ([(i, 1, int(i % 3 == 0)) for i in range(110)], "doc_id long, quality int, toxic int"),
        "embeddings": ([(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None)], "vec_id long, embedding array<float>"),
        "pages": (list(enumerate(urls)), "page_id long, url string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_cheapest_flow_matches_enumeration():
    draw = random.Random(3)
    members = {"x": ["x"], "y": ["y"], "both": ["x", "y"]}
    arcs = [(p, s) for p, names in members.items() for s in names]
    for _ in range(40):
        capacity = {p: draw.randint(0, 3) for p in members}
        quotas = {s: draw.randint(0, 6) for s in "xy"}

        def value(taken):
            return sum(taken.values()), -sum(w // capacity[p] for p, words in taken.items() for w in range(words))

        best = (0, 0)
        for flow in itertools.product(*[range(2 * capacity[p] + 1) for p, _ in arcs]):
            given = {s: sum(f for f, (_, to) in zip(flow, arcs) if to == s) for s in quotas}
            taken = {p: sum(f for f, (of, _) in zip(flow, arcs) if of == p) for p in members}
            if all(given[s] <= quotas[s] for s in quotas) and all(taken[p] <= 2 * capacity[p] for p in members):
                best = max(best, value(taken))
        assert value(mixing.min_cost_flow(capacity, members, quotas, 2)) == best


def test_encoding_jobs_match_the_libraries(spark, folder, texts):
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = {r.doc_id: r for r in jobs.encode_pieces(spark, folder).collect()}
    counted = {r.doc_id: r for r in jobs.token_counts(spark, folder).collect()}
    assert len(encoded) == len(counted) == len(texts)
    for i, text in enumerate(texts):
        ids = pieces.encode(text or "")
        assert tuple(encoded[i]) == (i, len(ids), digest(",".join(map(str, ids))), digest(pieces.decode(ids)))
        assert tuple(counted[i]) == (i, len((text or "").encode()), len(ids), False)


def test_token_files_match_the_library(spark, folder, texts):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {r.doc_id: tuple(r) for r in jobs.token_files_of_documents(spark, folder).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert rows[i] == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_repeated_text_job_matches_brute_force(spark, folder, texts):
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in data:
        for i in range(len(t) - 199):
            seen[t[i : i + 200]] = seen.get(t[i : i + 200], 0) + 1
    rows = {r.doc_id: r for r in jobs.repeated_text(spark, folder).collect()}
    removed = 0
    for doc, t in enumerate(data):
        gone = {b for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for b in range(i, i + 200)}
        spans = sum(b - 1 not in gone for b in gone)
        kept = bytes(c for b, c in enumerate(t) if b not in gone)
        assert tuple(rows[doc]) == (doc, len(t), len(gone), spans, digest(kept))
        removed += len(gone)
    assert removed


def test_near_duplicate_job_keeps_the_first_of_a_group(spark, folder, texts):
    rows = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert [(rows[i].component_id, rows[i].kept) for i in (1, 110)] == [(1, True), (1, False)]
    for i, text in enumerate(texts):
        # ASCII white space only: a no-break space joins two words.
        words = (text or "").lower().replace("\t", " ").split(" ")
        words = [w for w in words if w]
        assert rows[i].n_shingles == (len(set(zip(words, words[1:]))) or bool(words))
        assert rows[i].kept == (rows[i].component_id == i)


def test_toxicity_job_never_learns_from_held_out_labels(spark, folder, tmp_path):
    rows = {r.doc_id: r for r in jobs.document_toxicity(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    # The same documents with every held-out label turned round.
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    turned = [(i, int(i % 3 == 0) ^ rows[i].held_out) for i in range(110)]
    spark.createDataFrame(turned, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    again = {r.doc_id: r.score for r in jobs.document_toxicity(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r.score for i, r in rows.items()}, abs=1e-6)


def test_vector_jobs_match_brute_force(spark, folder):
    held = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding}
    found: dict[int, list[int]] = {}
    for r in sorted(jobs.nearest_embeddings(spark, folder).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == [0, 100, 200]
    hits = 0
    for q, near in found.items():
        exact = sorted((float(np.sqrt(((v - held[q]) ** 2).sum())), i) for i, v in held.items() if i != q)[:10]
        hits += len({i for _, i in exact} & set(near))
    assert hits >= 27
    links = {r.vec_id: tuple(r)[1:] for r in jobs.near_duplicate_embeddings(spark, folder).collect()}
    copies = {i: (1, i % 10 + 40, i < 50) for i in range(40, 60)}
    assert links == {i: copies.get(i, (0, i, True)) for i in [*held, 300]}


def test_cluster_job_sums_its_distances(spark, folder):
    rows = jobs.embedding_clusters(spark, folder).collect()
    assert len(rows) == 210 and {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for cluster in {r.cluster for r in rows}:
        own = [r for r in rows if r.cluster == cluster]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)} and len({r.centroid_sha256 for r in own}) == 1


def test_url_job_applies_its_rules(spark, folder):
    rows = {r.page_id: (r.rule, r.verdict) for r in jobs.url_verdicts(spark, folder).collect()}
    assert [rows[i] for i in (0, 1, 2, 3, 4, 5, 7)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("example.com/en/", "block"), ("com/", "allow"),
        ("net/es/", "block"), ("net/fr/", "block"), ("net/es/", "block"),
    ]
    assert all(rows[i][0] is None and rows[i][1] in ("allow", "block") for i in (6, 8, 9))
