"""Approximate per-product statistics that stay cheap at any scale.

All three are single aggregations with map-side combining: a HyperLogLog
sketch per product, a Greenwald-Khanna quantile summary per product, and term
counts reduced before the shuffle. None collects a product's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.marts import term_counts

# Products whose sketch estimate is at most this many names are recounted
# exactly; the HLL error near this size is far below the margin.
EXACT_BELOW = 150


def approx_distinct_reviewers(reviews: DataFrame, lg_k: int = 14,
                              exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct reviewer names per product.

    A mergeable HLL sketch (relative standard error about 0.8% at lg_k=14)
    estimates every product; products whose estimate is small are recounted
    exactly from their (product, name) pairs, which are few by definition.
    """
    named = reviews.select("product_id", "name")
    sketched = named.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_k)).alias("_est"))
    small = sketched.where(F.col("_est") <= exact_below).select("product_id")
    exact = (named.where(F.col("name").isNotNull())
             .join(small, "product_id", "left_semi")
             .select("product_id", "name").distinct()
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("_exact")))
    return (sketched.join(exact, "product_id", "left")
            .select("product_id",
                    F.coalesce("_exact", F.when(F.col("_est") <= exact_below, F.lit(0))
                               .otherwise(F.col("_est"))).cast("long").alias("est_reviewers")))


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of body lengths per product (rank error <= n / accuracy)."""
    lengths = (reviews.where(F.col("body").isNotNull())
               .select("product_id", F.length("body").alias("_len")))
    q = F.percentile_approx("_len", [0.5, 0.9], accuracy)
    return (lengths.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_bodies"), q.alias("_q"))
            .select("product_id", "n_bodies",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def approx_top_terms(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Words making up more than ``share`` of a product's term occurrences, with counts.

    The counts are reduced per (product, word) before the shuffle, so even a
    product with a third of all reviews is spread over its words; the counts
    returned are exact, which is within any error bound.
    """
    counts = term_counts(reviews)
    totals = counts.groupBy("product_id").agg(F.sum("w_count").alias("_total"))
    return (counts.join(totals, "product_id")
            .where(F.col("w_count") > F.lit(share) * F.col("_total"))
            .select("product_id", "word", F.col("w_count").alias("est_count")))
