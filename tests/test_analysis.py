"""Analytic queries checked against brute-force computations on small tables."""

import math
import os
import random
import re
from collections import defaultdict

import duckdb
import pytest

from reviewlake.plans import analysis as a

from .conftest import assert_same_rows

TERM = re.compile(r"[^\W]{4,}")


def terms_of(body):
    # Python's \w also covers combining marks and other letters Java's classes
    # skip; keep to letters, decimal digits and underscore as the rule says.
    if body is None:
        return []
    out, run = [], []
    for ch in body + " ":
        if ch == "_" or ch.isalpha() or ch.isdecimal():
            run.append(ch)
        else:
            if len(run) >= 4:
                out.append("".join(run).lower())
            run = []
    return out


def reviews_of(folder):
    return duckdb.sql(f"SELECT * FROM '{folder}/reviews.parquet'").fetchall()


@pytest.mark.parametrize("name", ["odd", "sf0.01", "sf0.1"])
def test_distinct_reviewers_within_bounds(spark, name):
    from .conftest import data_root
    d = os.path.join(data_root(), name)
    exact = dict(duckdb.sql(
        f"SELECT product_id, count(DISTINCT name) FROM '{d}/reviews.parquet' GROUP BY 1").fetchall())
    got = {r.product_id: r.est_reviewers for r in a.run_approx_distinct_reviewers(spark, d).collect()}
    assert set(got) == set(exact)
    errors = []
    for pid, n in exact.items():
        if n <= 100:
            assert got[pid] == n, pid
        errors.append(abs(got[pid] - n) / max(n, 1))
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_length_quantiles_rank_bounds(spark, name):
    from .conftest import data_root
    d = os.path.join(data_root(), name)
    lengths = defaultdict(list)
    for pid, n in duckdb.sql(f"SELECT product_id, length(body) FROM '{d}/reviews.parquet' "
                             "WHERE body IS NOT NULL").fetchall():
        lengths[pid].append(n)
    got = a.run_approx_review_length_quantiles(spark, d).collect()
    assert {r.product_id for r in got} == set(lengths)
    for r in got:
        vals = sorted(lengths[r.product_id])
        n = len(vals)
        assert r.n_bodies == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.product_id, q, v)
            assert min(abs(k - want) for k in ranks) <= tol, (r.product_id, q)


def test_top_terms_match_exact_counts(spark, odd):
    assert_same_rows(a.run_approx_top_terms(spark, odd), odd, a.APPROX_TOP_TERMS_SQL)


def _brute_pairs(rows, threshold):
    sets = defaultdict(set)
    for r in rows:
        if r[1] is not None:
            sets[(r[0], r[1])].update(terms_of(r[9]))
    keys = sorted(k for k, s in sets.items() if len(s) >= 20)
    out = {}
    for i, ka in enumerate(keys):
        sa = sets[ka]
        for kb in keys[i + 1:]:
            sb = sets[kb]
            inter = len(sa & sb)
            if inter == 0:
                continue
            sim = inter / len(sa | sb)
            if sim >= threshold:
                out[(ka, kb)] = sim
    return out


def test_near_duplicates_match_brute_force(spark, sf001):
    want = _brute_pairs(reviews_of(sf001), 0.9)
    got = {((r.product_id_a, r.review_id_a), (r.product_id_b, r.review_id_b)): r.similarity
           for r in a.run_near_duplicate_reviews(spark, sf001).collect()}
    assert all(s >= 0.9 for s in got.values())
    for k, s in got.items():
        assert k in want and abs(want[k] - s) < 1e-9
    assert len(got) >= 0.95 * len(want)


def test_near_duplicates_find_planted_copies(spark):
    from reviewlake.operators.similarity import near_duplicate_pairs
    from reviewlake.schemas import REVIEWS
    # Made-up review bodies: one template, a copy with one word changed, and unrelated text.
    words = [f"word{i:03d}" for i in range(40)]
    base = " ".join(words)
    near = " ".join(words[:-1] + ["different"])
    other = " ".join(f"other{i:03d}" for i in range(40))
    rows = [("B0A", "R1", "n", 5, "t", "US", "20240101", None, True, base),
            ("B0A", "R2", "n", 5, "t", "US", "20240101", None, True, base.upper()),
            ("B0B", "R3", "n", 5, "t", "US", "20240101", None, True, near),
            ("B0B", "R4", "n", 5, "t", "US", "20240101", None, True, other),
            ("B0B", None, "n", 5, "t", "US", "20240101", None, True, base)]
    got = {(r.review_id_a, r.review_id_b): r.similarity
           for r in near_duplicate_pairs(spark.createDataFrame(rows, REVIEWS)).collect()}
    assert got[("R1", "R2")] == 1.0
    assert abs(got[("R1", "R3")] - 39 / 41) < 1e-12
    assert ("R1", "R4") not in got and len(got) == 3


def test_near_duplicates_miss_no_pair_at_the_threshold(spark):
    from reviewlake.operators.similarity import near_duplicate_pairs
    # Made-up bodies of 20 to 380 words: every two of a size share exactly nine tenths of their different words.
    bodies, want = [], set()
    for i in range(800):
        part = 1 + (i % 20 if i % 10 == 0 else i % 2)
        shared = [f"w{i}_{j}" for j in range(18 * part)]
        own = [[f"{side}{i}_{j}" for j in range(part)] for side in ("left", "right")]
        bodies += [("p", f"R{i}{side}", " ".join(shared + own[side == "b"])) for side in "ab"]
        want.add((f"R{i}a", f"R{i}b"))
    found = near_duplicate_pairs(spark.createDataFrame(bodies, "product_id string, review_id string, body string"),
                                 min_terms=19).collect()
    assert {(r.review_id_a, r.review_id_b) for r in found} == want and {r.similarity for r in found} == {0.9}


def test_reviews_of_the_same_common_words_are_not_compared(spark):
    from reviewlake.operators.similarity import candidate_pairs
    pick = random.Random(3)
    sets = [(str(i).encode(), " ".join(sorted(pick.sample([f"word{j}" for j in range(60)], 30)))) for i in range(3000)]
    assert candidate_pairs(spark.createDataFrame(sets, "_sid binary, terms string"), 0.9).count() < 10


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(x, y):
        rx, ry = find(x), find(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)

    by_id, by_body = defaultdict(list), defaultdict(list)
    for r in rows:
        if r[1] is None:
            continue
        k = (r[0], r[1])
        parent.setdefault(k, k)
        by_id[r[1]].append(k)
        if r[9] is not None:
            norm = " ".join(r[9].lower().split())
            if len(norm) >= 200:
                by_body[norm].append(k)
    for group in list(by_id.values()) + list(by_body.values()):
        for k in group[1:]:
            union(group[0], k)
    comps = defaultdict(list)
    for k in parent:
        comps[find(k)].append(k)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            least = min(members)
            for k in members:
                out[k] = (least, len(members))
    return out


def test_clusters_match_union_find(spark, odd):
    want = _brute_clusters(reviews_of(odd))
    got = {(r.product_id, r.review_id): ((r.cluster_product_id, r.cluster_review_id), r.size)
           for r in a.run_duplicate_review_clusters(spark, odd).collect()}
    assert want and got == want


def test_classifier_separates_ratings(spark, odd):
    scored = a.run_sentiment_classifier(spark, odd)
    ratings = duckdb.sql(f"SELECT product_id, review_id, run_date, rating FROM "
                         f"'{odd}/prep_reviews.parquet' WHERE body IS NOT NULL").fetchall()
    rows = scored.collect()
    assert len(rows) == len(ratings)
    assert all(0.0 <= r.p_high <= 1.0 for r in rows)
    label = {}
    for pid, rid, day, rating in ratings:
        if rating in (1, 2, 4, 5):
            label[(pid, rid, day)] = rating >= 4
    pos = [r.p_high for r in rows if label.get((r.product_id, r.review_id, r.run_date)) is True]
    neg = [r.p_high for r in rows if label.get((r.product_id, r.review_id, r.run_date)) is False]
    import numpy as np
    p, n = np.array(pos), np.array(neg)
    wins = sum((x > n).sum() + 0.5 * (x == n).sum() for x in p)
    auc = wins / (len(p) * len(n))
    assert auc >= 0.85, auc


def test_classifier_does_not_depend_on_row_order(spark, odd):
    from pyspark.sql import functions as F

    from reviewlake.operators import classifier
    reviews = spark.read.parquet(f"{odd}/reviews.parquet")
    prep = spark.read.parquet(f"{odd}/prep_reviews.parquet")
    shuffled = reviews.orderBy(F.rand(5)).repartition(5)
    keys = ("product_id", "review_id", "run_date", "body")
    a = classifier.score_high_rating(classifier.train_rating_model(reviews), prep, *keys)
    b = classifier.score_high_rating(classifier.train_rating_model(shuffled), prep, *keys)
    pa = sorted((r.product_id, r.review_id, r.run_date, r.body, r.p_high) for r in a.collect())
    pb = sorted((r.product_id, r.review_id, r.run_date, r.body, r.p_high) for r in b.collect())
    assert pa == pb
