"""Cleaning scraped raw reviews into the typed prep form, and the country filter.

Everything is one projection of built-in expressions, so a raw batch is cleaned
in a single narrow stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import (
    clean_location,
    empty_to_null,
    parse_rating,
    parse_review_date,
    parse_verified,
    strip_commas,
)
from reviewlake.schemas import REVIEW_COLUMNS

DEFAULT_COUNTRY = "United States"


def filter_country(raw: DataFrame, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Keep raw reviews whose location text contains ``country`` (case-sensitive).

    ``None`` keeps every row.
    """
    if country is None:
        return raw
    return raw.where(F.col("location").contains(country))


def sanitize_reviews(raw: DataFrame) -> DataFrame:
    """Typed prep rows from raw rows: one output row per input row, same order of columns.

    Commas are deleted from the free-text columns (the prep zone is comma
    separated) and empty text becomes NULL; rating, location, date and verified
    are parsed. Unparseable ratings and dates become NULL. Extra columns such as
    ``run_date`` are carried along after the ten review columns.
    """
    extra = [c for c in raw.columns if c not in REVIEW_COLUMNS]
    return raw.select(
        "product_id",
        "review_id",
        empty_to_null(strip_commas("name")).alias("name"),
        parse_rating("rating").alias("rating"),
        empty_to_null(strip_commas("title")).alias("title"),
        clean_location("location").alias("location"),
        parse_review_date("date").alias("date"),
        empty_to_null(strip_commas("other")).alias("other"),
        parse_verified("verified").alias("verified"),
        empty_to_null(strip_commas("body")).alias("body"),
        *extra,
    )


def split_unparsed(prep: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned rows into (accepted, rejected); rejected rows carry a ``reason``.

    A row is rejected when its rating or its date did not parse.
    """
    reason = (F.when(F.col("rating").isNull(), F.lit("rating_unparsed"))
              .when(F.col("date").isNull(), F.lit("date_unparsed")))
    tagged = prep.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected
