"""Analytic queries over the lake: sketches, near duplicates, clusters and a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import classifier, components, similarity, sketches, themes
from reviewlake.sources.tables import Tables


def run_approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_reviewers(Tables(spark, tables_dir).reviews)


def run_approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_review_length_quantiles(Tables(spark, tables_dir).reviews)


def run_approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_terms(Tables(spark, tables_dir).reviews)


# The words above one percent of their product's term occurrences, counted exactly.
APPROX_TOP_TERMS_SQL = r"""
WITH terms AS (SELECT product_id, lower(unnest(regexp_extract_all(body, '[\p{L}\p{Nd}_]{4,}')))
                      AS word FROM reviews),
counts AS (SELECT product_id, word, count(*) AS w_count FROM terms GROUP BY 1, 2),
totals AS (SELECT product_id, sum(w_count) AS total FROM counts GROUP BY 1)
SELECT c.product_id, c.word, c.w_count AS est_count
FROM counts c JOIN totals t ON c.product_id = t.product_id
WHERE c.w_count > 0.01 * t.total
"""


def run_near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.near_duplicate_pairs(Tables(spark, tables_dir).reviews)


def run_duplicate_review_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.duplicate_review_clusters(Tables(spark, tables_dir).reviews)


def run_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the lake's rated reviews, then score the prep zone's reviews."""
    t = Tables(spark, tables_dir)
    model = classifier.train_rating_model(t.reviews)
    return classifier.score_high_rating(model, t.prep_reviews,
                                        "product_id", "review_id", "run_date")


def run_review_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return themes.review_themes(Tables(spark, tables_dir).reviews)
