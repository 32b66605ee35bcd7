"""Review cards and product headers from parsed listing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import (
    parse_brand,
    parse_review_count,
    split_dateline,
    strip_apostrophes,
)

RAW_FIELDS = ["review_id", "name", "rating", "title", "location", "date", "other", "verified",
              "body"]
# Card fields without which a card gives no review, in the order they are reported.
REQUIRED_CARD_FIELDS = ["review_id", "name", "rating", "title", "body"]


def explode_review_cards(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per card: the ``keep`` columns and the card's fields (``c_*`` not renamed)."""
    return (parsed.select(*keep, F.explode("cards").alias("_c"))
            .select(*keep, "_c.*"))


def card_fault() -> Column:
    """Why a card gives no raw review: its first missing field, or its dateline; NULL for a complete card."""
    missing = None
    for f in REQUIRED_CARD_FIELDS:
        cond = F.col(f).isNull()
        missing = (F.when(cond, F.lit(f"missing_{f}")) if missing is None
                   else missing.when(cond, F.lit(f"missing_{f}")))
    return missing.when(split_dateline("dateline").isNull(), F.lit("dateline_not_two_parts"))


def raw_fields(cards: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and each card's fields as a raw review holds them, complete or not."""
    return cards.withColumn("_parts", split_dateline("dateline")).select(
        *keep, "review_id", "name", "rating", "title",
        F.col("_parts")[0].alias("location"), F.col("_parts")[1].alias("date"),
        F.coalesce("other", F.lit("")).alias("other"),
        F.coalesce("verified", F.lit("")).alias("verified"),
        "body")


def cards_to_raw(cards: DataFrame, *keep: str) -> tuple[DataFrame, DataFrame]:
    """(raw reviews, rejected cards) from exploded cards.

    A card gives a raw review of ten strings when its id, name, rating, title
    and body are present and its dateline splits on ' on ' into exactly two
    parts; ``other`` and ``verified`` default to ''. Rejected cards keep their
    fields and carry the ``reason`` (the first missing field, or 'dateline').
    """
    tagged = cards.withColumn("reason", card_fault())
    raw = raw_fields(tagged.where(F.col("reason").isNull()), *keep)
    rejected = tagged.where(F.col("reason").isNotNull())
    return raw, rejected


def product_headers(parsed: DataFrame, *keep: str) -> DataFrame:
    """Product header of each page that has a title, a byline and a count line.

    brand is the byline text between the first and second 'by' (untrimmed;
    NULL without 'by'); review_count is the 'M with reviews' number.
    """
    return (parsed.where(F.col("product_title").isNotNull() & F.col("byline").isNotNull()
                         & F.col("count_text").isNotNull())
            .select(*keep, parse_brand("byline").alias("brand"),
                    F.col("product_title").alias("title"),
                    parse_review_count("count_text").alias("review_count")))


def header_products(headers: DataFrame) -> DataFrame:
    """Header rows as product rows: apostrophes removed from brand and title."""
    return headers.select("product_id", strip_apostrophes("brand").alias("brand"),
                          strip_apostrophes("title").alias("title"))


def header_drift(headers: DataFrame, products: DataFrame) -> DataFrame:
    """Headers (apostrophes removed) whose brand or title differs from the stored product."""
    page = headers.select("page_id", "product_id", "run_date",
                          strip_apostrophes("brand").alias("page_brand"),
                          strip_apostrophes("title").alias("page_title"))
    lake = products.select("product_id", F.col("brand").alias("lake_brand"),
                           F.col("title").alias("lake_title"))
    return (page.join(lake, "product_id")
            .where(~F.col("page_brand").eqNullSafe(F.col("lake_brand"))
                   | ~F.col("page_title").eqNullSafe(F.col("lake_title")))
            .select("page_id", "product_id", "run_date", "lake_brand", "page_brand",
                    "lake_title", "page_title"))


def latest_header_per_product(headers: DataFrame) -> DataFrame:
    """One header per product: the latest fetched_at, then the greatest page_id."""
    best = headers.groupBy("product_id").agg(
        F.max(F.struct("fetched_at", "page_id", "brand", "title", "review_count")).alias("_h"))
    return best.select("product_id", "_h.page_id", "_h.fetched_at", "_h.brand", "_h.title",
                       "_h.review_count")
