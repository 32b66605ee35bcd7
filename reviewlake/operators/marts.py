"""Staging models and the dashboard marts.

Every count is aggregated before it meets the product dimension, so the join
sees one row per group instead of one row per review. Joins to ``products`` are
plain left joins: adaptive execution broadcasts the dimension when its measured
size is under the broadcast threshold and falls back to a sort-merge join when
it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.text import TERM_PATTERN, day_timestamp, review_terms

HIGH_BAND = "Highly Rated (4-5 stars)"
LOW_BAND = "Poorly Rated (1-2 stars)"
MID_BAND = "mid"
MISSING_SHORT_NAME = "Error: Update product shorthand name!"


# --- staging -----------------------------------------------------------------

def stage_reviews(reviews: DataFrame) -> DataFrame:
    """Typed reviews: day as midnight TIMESTAMP_NTZ, rating INT, verified BOOLEAN."""
    return reviews.select(
        "product_id", "review_id", "name",
        F.col("rating").cast("int").alias("rating"),
        "title", "location",
        day_timestamp("date").alias("date"),
        "other",
        F.col("verified").cast("boolean").alias("verified"),
        "body",
    )


def stage_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "brand", "title")


def with_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the product's brand and title; rows of unknown products keep NULLs."""
    return df.join(stage_products(products), "product_id", "left")


# --- terms -------------------------------------------------------------------

def explode_terms(reviews: DataFrame, *keep: str) -> DataFrame:
    """One row per term occurrence of each review body, with the ``keep`` columns."""
    texts = reviews.select(*keep, "body")
    return texts.select(*keep, F.explode(review_terms("body")).alias("word"))


def rating_band(rating: Column) -> Column:
    return (F.when(rating > 3, F.lit(HIGH_BAND))
            .when(rating < 3, F.lit(LOW_BAND))
            .otherwise(F.lit(MID_BAND)))


def band_ratings(reviews: DataFrame) -> DataFrame:
    """Add ``high_low`` (above 3 high, below 3 poor) and drop 3-star and unrated rows."""
    return (reviews.withColumn("high_low", rating_band(F.col("rating")))
            .where(F.col("high_low") != MID_BAND))


def term_counts(reviews: DataFrame) -> DataFrame:
    """(product_id, word, w_count): occurrences of each term over a product's reviews."""
    return (explode_terms(reviews, "product_id")
            .groupBy("product_id", "word").agg(F.count(F.lit(1)).alias("w_count")))


def merge_term_counts(*counts: DataFrame) -> DataFrame:
    """Add up several (product_id, word, w_count) tables, e.g. a mart and a new batch's counts."""
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union.groupBy("product_id", "word").agg(F.sum("w_count").alias("w_count"))


def banded_term_counts(reviews: DataFrame) -> DataFrame:
    """(product_id, word, high_low, w_count) with every band, 'mid' (3 or NULL) included.

    Both frequent-terms marts derive from this one tokenisation pass.
    """
    banded = reviews.select("product_id", rating_band(F.col("rating")).alias("high_low"), "body")
    return (explode_terms(banded, "product_id", "high_low")
            .groupBy("product_id", "word", "high_low")
            .agg(F.count(F.lit(1)).alias("w_count")))


def common_terms(reviews: DataFrame, products: DataFrame,
                 banded: DataFrame | None = None) -> DataFrame:
    """Frequent-terms mart: (product_id, word, w_count, brand, title)."""
    if banded is None:
        counts = term_counts(reviews)
    else:
        counts = banded.groupBy("product_id", "word").agg(F.sum("w_count").alias("w_count"))
    return with_product(counts, products).select(
        "product_id", "word", "w_count", "brand", "title")


def common_terms_high_low(reviews: DataFrame, products: DataFrame,
                          banded: DataFrame | None = None) -> DataFrame:
    """Frequent terms per rating band, 3-star and unrated reviews left out."""
    if banded is None:
        kept = reviews.where(F.col("rating") != 3)
        banded = banded_term_counts(kept)
    counts = banded.where(F.col("high_low") != MID_BAND)
    return with_product(counts, products).select(
        "product_id", "word", "high_low", "w_count", "brand", "title")


def order_terms(terms: DataFrame) -> DataFrame:
    """Sort a terms mart by w_count descending, then product_id and word."""
    return terms.orderBy(F.desc("w_count"), F.asc("product_id"), F.asc("word"))


def top_terms_per_product(terms: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words of each product, ranked by w_count then word.

    The rank filter becomes a window group limit that Spark also applies before
    the shuffle, so a product with millions of distinct words sends only k rows
    per map partition.
    """
    w = Window.partitionBy("product_id").orderBy(F.desc("w_count"), F.asc("word"))
    return (terms.select("product_id", "word", "w_count")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("product_id", F.col("rank").cast("int").alias("rank"), "word", "w_count"))


# --- counts ------------------------------------------------------------------

def reviews_by_location(reviews: DataFrame, products: DataFrame) -> DataFrame:
    counts = reviews.groupBy("product_id", "location").agg(F.count(F.lit(1)).alias("num_reviews"))
    return with_product(counts, products).select(
        "product_id", "location", "num_reviews", "brand", "title")


def products_count(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with its review count; NULL (not 0) when it has none."""
    counts = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("count"))
    return (stage_products(products).join(counts, "product_id", "left")
            .select("product_id", "brand", "title", "count"))


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Rows per (product_id, rating), NULL rating included, with the share of the product."""
    counts = reviews.groupBy("product_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("product_id").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "product_id")
            .select("product_id", "rating", "n",
                    (F.col("n") / F.col("_total")).alias("share")))


def review_length(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per review with the body length in code points (NULL body, NULL length)."""
    rows = reviews.select(
        "product_id", day_timestamp("date").alias("date"),
        F.col("rating").cast("int").alias("rating"),
        F.length("body").alias("rev_len"))
    return with_product(rows, products).select(
        "product_id", "date", "rating", "rev_len", "brand", "title")


def label_products(df: DataFrame, short_names: DataFrame) -> DataFrame:
    """Add ``short_name`` by exact product_id, with a fixed warning when there is none."""
    names = short_names.select("product_id", F.col("short_name").alias("_short_name"))
    return (df.join(names, "product_id", "left")
            .withColumn("short_name", F.coalesce("_short_name", F.lit(MISSING_SHORT_NAME)))
            .drop("_short_name"))


def daily_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per product and valid review day: rows, mean rating and verified share."""
    valid = reviews.where(day_timestamp("date").isNotNull())
    return valid.groupBy("product_id", "date").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating").alias("avg_rating"),
        (F.sum(F.when(F.col("verified"), 1).otherwise(0)) / F.count(F.lit(1))).alias(
            "verified_share"),
    )


def monthly_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per product and calendar month of valid review days: rows, mean rating, verified share."""
    month = F.date_format(day_timestamp("date"), "yyyyMM")
    valid = reviews.select("product_id", month.alias("month"), "rating", "verified").where(
        F.col("month").isNotNull())
    return valid.groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating").alias("avg_rating"),
        (F.sum(F.when(F.col("verified"), 1).otherwise(0)) / F.count(F.lit(1))).alias(
            "verified_share"))


def distinctive_terms(counts: DataFrame, n_products: int, k: int = 10) -> DataFrame:
    """Rank words per product by w_count * ln(N / df), df = products using the word.

    The counts are read twice: once for the document frequencies, which are added up before
    they are shuffled, so a word of all products is no large group.
    """
    frequencies = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = counts.join(frequencies, "word").select(
        "product_id", "word",
        (F.col("w_count") * F.log(F.lit(float(n_products)) / F.col("df"))).alias("score"))
    w = Window.partitionBy("product_id").orderBy(F.desc("score"), F.asc("word"))
    return (scored.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("product_id", F.col("rank").cast("int").alias("rank"), "word", "score"))


def products_with_terms(reviews: DataFrame) -> int:
    """How many products have at least one term in their bodies (a match test, no tokenising)."""
    return (reviews.where(F.col("body").rlike(TERM_PATTERN))
            .agg(F.countDistinct("product_id")).first()[0])
