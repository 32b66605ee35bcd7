"""Catch up after an outage: run every stored run day in order, or recover what daily runs missed.

Each day is extracted against the site counts of the last load, and loading it sets the
counts that the next day starts from. So a review is read on the first day whose pages
show it, and a product whose first page was blocked goes on from its older count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import extraction, merge, quality
from reviewlake.plans import jobs
from reviewlake.plans.pages import page_cards


def catch_up_day(ws: jobs.Workspace, run: str) -> DataFrame:
    """Extract, prepare and load what the pages of one run day add. Returns the inserted reviews.

    Unlike the daily jobs, which load each product's newest batch, this takes the batches of ``run`` alone.
    Products get ledger entries for all three stages if their page 1 of the day gives a review count.
    """
    ingest = jobs.ingest_listing_pages(ws, run)
    accepted, rejected = jobs.clean_batches(ingest.raw)
    ws.prep.write_run(accepted.withColumn("run_date", F.lit(run)), run)
    ws.report("rejected_raw", run, rejected)
    ws.report("validation", run, quality.validate_reviews(ws.prep.read_run(run)))

    def reached(status: int) -> None:
        jobs.record_progress(ws, ingest.site_counts.select(
            "product_id", F.lit(run).alias("date"), "review_count", F.lit(status).alias("status")))

    reached(schemas.STATUS_PREP)
    inserted, refused = jobs.insert_reviews(ws, ws.prep.read_run(run), by_run_date=False)
    ws.report("rejected_prep", run, refused)
    reached(schemas.STATUS_LOADED)
    return inserted.withColumn("run_date", F.lit(run))


def catch_up_run_days(ws: jobs.Workspace) -> DataFrame:
    """Run every day that stored pages have, oldest first. Returns the inserted reviews with their run day.

    A day that runs again inserts nothing more.
    """
    days = ws.pages.select("run_date").where("run_date is not null").distinct().orderBy("run_date")
    inserted = ws.spark.createDataFrame([], schemas.PREP_REVIEW_ZONE)
    for day in days.collect():  # one row for each run day
        inserted = inserted.unionByName(catch_up_day(ws, day.run_date))
    return inserted


def recover_missed_reviews(ws: jobs.Workspace, country: str = "United States", tag: str = "recovery") -> DataFrame:
    """Insert every review of ``country`` on any stored page that the lake lacks, and return them with their run day.

    Daily runs read as many pages as the site's counts ask for, up to the first blocked one, so reviews
    behind it can be missed. This reads all pages, without counts, watchlist or ledger. A review that several pages
    show comes from the earliest run day. A second run inserts nothing.
    """
    # The parsed pages are stored, so complete and incomplete cards are each read from there.
    cards = ws.lake.without_erased(page_cards(ws.pages))
    raw, incomplete = extraction.cards_to_raw(cards, "page_id", "product_id", "run_date")
    cleaned, unparsed = jobs.clean_batches(raw.where(F.col("location").contains(country)))
    accepted, refused = quality.split_constraint_violations(cleaned)
    for name, rows in (("rejected_cards", incomplete), ("rejected_raw", unparsed), ("rejected_prep", refused)):
        ws.report(name, tag, rows)
    new = merge.new_reviews(accepted, ws.lake.read("reviews"), keep=("run_date",)).select(
        *schemas.REVIEW_COLUMNS, "run_date").checkpoint()
    ws.lake.append("reviews", new)
    return new


def run_recover_missed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recover_missed_reviews(jobs.Workspace.over_snapshot(spark, tables_dir))


def run_catch_up_run_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catch_up_run_days(jobs.Workspace.over_snapshot(spark, tables_dir))
