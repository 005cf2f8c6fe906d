"""Vector operators against brute force, and the URL filter on hand-worked URLs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm.embedding_duplicates import near_duplicate_vectors
from meterflow.llm.nearest import nearest_neighbours
from meterflow.llm.urls import filter_urls

ODD = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0]]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((60, 16))
    near = centres[draw.integers(0, 10, 300)] + 0.08 * draw.standard_normal((300, 16))
    return np.concatenate([draw.standard_normal((900, 16)), near, near[:40]]).astype(np.float32)


def table(spark, vectors):
    rows = [(i, v.tolist(), 3) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(10_000 + i, v, 3) for i, v in enumerate(ODD)], "vec_id long, embedding array<float>, copies int")


def test_vector_links_match_brute_force(spark, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    least = np.arange(len(vectors))
    for _ in range(50):
        least = np.minimum(least, np.where(linked, least, len(least)).min(1))
    rows = {r.vec_id: r for r in near_duplicate_vectors(table(spark, vectors)).collect()}
    counts = np.array([rows[i].n_links for i in range(len(vectors))])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.98 * linked.sum() > 0
    assert np.mean([rows[i].component_id == least[i] for i in range(len(vectors))]) >= 0.99
    assert all((rows[10_000 + i].n_links, rows[10_000 + i].component_id) == (0, 10_000 + i) for i in range(len(ODD)))


def test_neighbours_match_brute_force(spark, vectors):
    rows = nearest_neighbours(table(spark, vectors), F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q in range(0, len(vectors), 20):
        exact = np.sqrt(((vectors.astype(float) - vectors[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(len(exact)), exact)) if i != q][:10]
        assert len(found[q]) == 10 and found[q] == sorted(found[q])
        assert all(s == pytest.approx(exact[i], abs=1e-12) for s, i in found[q])
        hits += len({i for _, i in found[q]} & set(order))
    assert len(found) == len(range(0, len(vectors), 20)) and hits >= 0.9 * 10 * len(found)


def test_few_or_no_vectors(spark, vectors):
    few = nearest_neighbours(table(spark, vectors[:4]), F.col("vec_id") == 0).collect()
    assert sorted(r["rank"] for r in few) == [1, 2, 3]
    none = table(spark, vectors[:0])
    assert nearest_neighbours(none, F.col("vec_id") == 0).count() == 0
    assert near_duplicate_vectors(none).count() == len(ODD)


def test_vectors_of_a_rarer_length_take_part(spark, vectors):
    rows = [*vectors[:30].tolist(), *[[1.0, 2.0, float(i // 2 * 9)] for i in range(6)]]
    mixed = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    links = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(mixed).collect()}
    assert len(links) == 36 and links[30] == links[31] == (1, 30)
    found = nearest_neighbours(mixed, F.col("vec_id") == 30).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(i + 1, 31 + i) for i in range(5)]


def test_rows_with_repeated_or_missing_vector_ids_stay_single(spark, vectors):
    one, other = vectors[0].tolist(), vectors[1].tolist()
    rows = spark.createDataFrame([(1, one), (1, one), (1, other), (None, one), (2, None), (2, None)], "vec_id long, embedding array<float>")
    found = sorted((tuple(r) for r in near_duplicate_vectors(rows).collect()), key=str)
    assert found == sorted([(1, 2, 1), (1, 2, 1), (1, 0, 1), (None, 2, 1), (2, 0, 2), (2, 0, 2)], key=str)


def test_neighbours_abandoned_early_match_brute_force(spark):
    # Longer than one block of columns, so that partial distances decide.
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((30, 64))
    rows = (centres[draw.integers(0, 30, 2000)] + 0.4 * draw.standard_normal((2000, 64))).astype(np.float32)
    found = {}
    for r in nearest_neighbours(table(spark, rows), F.col("vec_id") % 40 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    exact = rows.astype(float)
    nearest = lambda q: [i for i in np.argsort(((exact - exact[q]) ** 2).sum(1), kind="stable") if i != q][:10]
    assert len(found) >= 50 and sum(len(found[q] & set(nearest(q))) for q in range(0, 2000, 40)) >= 0.9 * 10 * 50


def test_trees_judge_unseen_urls_by_their_form(spark):
    # Rules block long paths full of digits and allow short ones; other hosts follow the same law.
    draw = np.random.default_rng(5)
    urls, bad = [], []
    for i in range(1200):
        bad.append(bool(draw.integers(2)))
        name = "".join(map(str, draw.integers(0, 10, 30))) if bad[-1] else "about"
        urls.append(f"http://h{i}.{'org' if i % 4 == 0 else 'com'}/{'x' if bad[-1] else 'a'}/{name}")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = filter_urls(pages, [("com", "/x/", False), ("com", "/a/", True)], trees=5).where("rule is null").collect()
    assert len(rows) == 300 and sum((r.verdict == "block") == bad[r.page_id] for r in rows) >= 285


def test_urls_follow_the_longest_rule(spark):
    rules = [("com", "/", True), ("a.com", "/x/", False), ("www.a.com", "/x/", True), ("net", "/y/", False)]
    cases = {
        "http://A.com/x/1?q=1": ("a.com", "/x/1", "a.com/x/", "block"),
        "https://www.a.com/x/#f": ("www.a.com", "/x/", "www.a.com/x/", "allow"),
        "http://nota.com/x/": ("nota.com", "/x/", "com/", "allow"),
        "http://b.net/y/?z": ("b.net", "/y/", "net/y/", "block"),
        "http://b.com": ("b.com", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls = [*cases, *[f"http://s{i}.net/y/{i}" for i in range(20)], *[f"http://s{i}.com/{i}" for i in range(20)]]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in filter_urls(pages, rules, trees=3).collect()}
    assert len(rows) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")
    unruled = filter_urls(pages.where("page_id = 4"), rules).first()
    assert unruled.verdict == "allow" and filter_urls(pages.limit(0), rules).count() == 0


def test_domains_outside_the_sample_keep_their_rate(spark):
    rules = [(f"d{i}.net", "/y/", i % 2 == 0) for i in range(10, 50)]
    urls = [f"http://d{i}.net/{'y' if k else 'z'}/{k + 10}" for i in range(10, 50) for k in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = filter_urls(pages, rules, sample=60, trees=3).where("rule is null").collect()
    assert len(rows) == 40
    assert all(r.verdict == ("allow" if int(r.host[1:3]) % 2 == 0 else "block") for r in rows)
