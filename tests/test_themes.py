"""Themes of made-up reviews on known topics."""

import random

from reviewlake.operators.themes import review_themes

TOPICS = [["battery", "charge", "power", "cable", "lasts"], ["size", "fits", "tight", "loose", "sleeve"],
          ["parcel", "late", "courier", "damaged", "delivery"]]
SCHEMA = "product_id string, rating int, body string"


def test_three_topics_are_three_themes(spark):
    pick = random.Random(7)
    rows = [(f"p{i % 2}", i % 3 + 1, " ".join(pick.choices(TOPICS[i % 3], k=8)) + " really") for i in range(300)]
    rows += [("p0", 5, None), ("p0", 5, "!"), (None, None, "courier late parcel delivery")]
    found = review_themes(spark.createDataFrame(rows, SCHEMA), n_themes=3, words_per_theme=5).collect()
    assert {frozenset(r.words) for r in found} == {frozenset(t) for t in TOPICS}
    known = [r for r in found if r.product_id]
    assert len(known) == 6 and all((r.n_reviews, round(r.share, 9)) == (50, round(1 / 3, 9)) for r in known)
    assert all(set(r.words) == set(TOPICS[int(r.avg_rating) - 1]) for r in known)
    assert [(r.n_reviews, r.share, r.avg_rating) for r in found if not r.product_id] == [(1, 1.0, None)]


def test_reviews_without_shared_words_have_no_theme(spark):
    for rows in ([], [("p", 1, None)], [("p", 1, "alone"), ("p", 2, "single")]):
        assert review_themes(spark.createDataFrame(rows, SCHEMA)).isEmpty()
