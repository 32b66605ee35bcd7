"""Audits that compare what the lake holds with what was scraped or reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import cleaning, extraction, quality
from reviewlake.operators.incremental import latest_of_status
from reviewlake.operators.merge import least_row_per_key


def review_edits_ignored(prep: DataFrame, reviews: DataFrame) -> DataFrame:
    """Prep rows of keys already in the lake that differ from the stored row.

    The stored (base) row of a key is its least row. ``changed`` lists the
    differing value columns in column order; NULL equals NULL.
    """
    values = schemas.REVIEW_VALUE_COLUMNS
    # Only keys that were re-read matter: the lake is cut down to them (a
    # semi-join on the key columns) before its rows are reduced per key.
    prep_keys = prep.select(*schemas.REVIEW_KEY).where(F.col("review_id").isNotNull()).distinct()
    reread = reviews.join(prep_keys, schemas.REVIEW_KEY, "left_semi")
    base = least_row_per_key(reread, schemas.REVIEW_KEY, values)
    base = base.select(*schemas.REVIEW_KEY, *[F.col(c).alias(f"_base_{c}") for c in values])
    joined = prep.join(base, schemas.REVIEW_KEY, "inner")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_base_{c}")), F.lit(c)) for c in values]))
    return (joined.select("product_id", "review_id", "run_date", changed.alias("changed"))
            .where(F.size("changed") > 0))


def site_count_reconciliation(watched: DataFrame, ledger: DataFrame,
                              reviews: DataFrame) -> DataFrame:
    """Site count at each watched product's last load against the distinct reviews loaded."""
    site = latest_of_status(ledger, schemas.STATUS_LOADED).select(
        "product_id", F.col("review_count").alias("site_count"))
    loaded = (reviews.where(F.col("review_id").isNotNull())
              .select("product_id", "review_id").distinct()
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("loaded")))
    return (watched.select("product_id")
            .join(site, "product_id", "left")
            .join(loaded, "product_id", "left")
            .select("product_id", "site_count",
                    F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
                    (F.col("site_count") - F.coalesce("loaded", F.lit(0)))
                    .cast("long").alias("gap")))


# How far a review came before it got lost, nearest to the lake last.
STAGES = ("page", "raw", "prep")


def explain_missing_reviews(cards: DataFrame, raw: DataFrame, prep: DataFrame, reviews: DataFrame,
                            country: str = cleaning.DEFAULT_COUNTRY) -> DataFrame:
    """Every review that was seen but isn't in the lake: how far it came, and why it stopped there.

    ``cards`` are the cards of stored pages, with product_id and run_date. ``stage`` is the
    furthest place that holds the review. ``reason`` is 'waiting' if one of its readings there would
    pass all steps still ahead, so that a later run can load it; else 'rejected'. Reviews
    without a product_id or review_id can't be told apart and are left out.
    """
    def cleaned(rows: DataFrame) -> DataFrame:
        return cleaning.sanitize_reviews(rows).withColumn(
            "passes", F.col("passes") & F.col("rating").isNotNull() & F.col("date").isNotNull() & quality.within_lake_limits())

    complete = cards.withColumn("passes", extraction.card_fault().isNull())
    on_pages = extraction.raw_fields(complete, "product_id", "run_date", "passes").withColumn(
        "passes", F.col("passes") & F.col("location").contains(country))
    sources = zip(STAGES, (cleaned(on_pages), cleaned(raw.withColumn("passes", F.lit(True))),
                           prep.withColumn("passes", quality.within_lake_limits())))
    readings = None
    for stage, rows in sources:
        rows = rows.select(*schemas.REVIEW_KEY, "run_date", F.lit(stage).alias("stage"),
                           F.coalesce("passes", F.lit(False)).alias("passes"))
        readings = rows if readings is None else readings.unionByName(rows)

    # All three stages are summed up in one aggregation, which Spark combines before the shuffle.
    def at(stage: str, column: str) -> Column:
        return F.when(F.col("stage") == stage, F.col(column))

    seen = readings.dropna(subset=schemas.REVIEW_KEY).groupBy(*schemas.REVIEW_KEY).agg(*[
        F.struct(F.lit(stage).alias("stage"),
                 F.when(F.max(at(stage, "passes")), "waiting").otherwise("rejected").alias("reason"),
                 F.count(at(stage, "stage")).alias("n_readings"),
                 F.max(at(stage, "run_date")).alias("last_seen")).alias(stage)
        for stage in STAGES])
    furthest = F.coalesce(*[F.when(F.col(stage)["n_readings"] > 0, F.col(stage)) for stage in reversed(STAGES)])
    return (seen.join(reviews.select(*schemas.REVIEW_KEY), schemas.REVIEW_KEY, "left_anti")
            .select(*schemas.REVIEW_KEY, furthest.alias("_f")).select(*schemas.REVIEW_KEY, "_f.*"))
