"""Queries over the stored listing pages: placement, cards, headers and page plans.

A run's pages are restricted (run day pushed to the Parquet scan, page number
and re-fetches filtered on metadata) before the one Python step, the HTML
parse, sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.text import url_page_no, url_product_id
from reviewlake.operators import extraction, incremental
from reviewlake.plans.ledger import watched_products
from reviewlake.session import scratch_path
from reviewlake.sources.pages import latest_fetches, parse_pages, read_stored_pages
from reviewlake.sources.tables import Tables

DEFAULT_RUN = "20240701"


def placed_pages(pages: DataFrame) -> DataFrame:
    """Pages with product_id and page_no from their URL, HTML kept."""
    return pages.select("*", url_product_id("url").alias("product_id"),
                        url_page_no("url").alias("page_no"))


def run_read_stored_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored_pages(Tables(spark, tables_dir).review_pages)


READ_STORED_PAGES_SQL = r"""
SELECT page_id,
       CASE WHEN contains(url, '/product-reviews/')
            THEN regexp_extract(url, '/product-reviews/([^/]*)', 1) END AS product_id,
       TRY_CAST(nullif(regexp_extract(url, '^.*?pageNumber=([0-9]*)', 1), '') AS INTEGER)
           AS page_no,
       run_date, fetched_at
FROM review_pages
"""


def page_cards(pages: DataFrame) -> DataFrame:
    """(page_id, product_id, page_no, run_date, card fields...) for every card."""
    parsed = parse_pages(placed_pages(pages),
                         keep=("page_id", "product_id", "page_no", "run_date"))
    return extraction.explode_review_cards(parsed, "page_id", "product_id", "page_no", "run_date")


def run_explode_review_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = page_cards(Tables(spark, tables_dir).review_pages)
    return cards.select("page_id", "card_pos", "product_id", "page_no", "review_id")


def run_extract_reviews(spark: SparkSession, tables_dir: str,
                        quarantine: str | None = None) -> DataFrame:
    """Every complete card of every stored page as a raw review (all countries).

    Incomplete cards are written, with the missing field, to ``quarantine``
    (a new folder under the shared folder unless given).
    """
    cards = page_cards(Tables(spark, tables_dir).review_pages)
    raw, rejected = extraction.cards_to_raw(cards, "page_id", "card_pos", "product_id")
    rejected.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "rejected-cards"))
    return raw.select("page_id", "card_pos", "product_id", *extraction.RAW_FIELDS)


def page_headers(pages: DataFrame) -> DataFrame:
    """Header of every page 1 that has one: (page_id, product_id, run_date, fetched_at,
    brand, title, review_count)."""
    first = placed_pages(pages).where(F.col("page_no") == 1)
    parsed = parse_pages(first, keep=("page_id", "product_id", "run_date", "fetched_at"))
    return extraction.product_headers(parsed, "page_id", "product_id", "run_date", "fetched_at")


def run_extract_product_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    headers = page_headers(Tables(spark, tables_dir).review_pages)
    return headers.select("page_id", "product_id", "run_date", "brand", "title", "review_count")


def run_pages(pages: DataFrame, run: str) -> DataFrame:
    """The pages of one run, each product page once (the latest fetch)."""
    return latest_fetches(pages.where(F.col("run_date") == run))


def parsed_run_pages(pages: DataFrame, run: str) -> DataFrame:
    """Every page of one run parsed once (latest fetches), written to the shared folder."""
    placed = placed_pages(run_pages(pages, run))
    return parse_pages(placed, keep=("page_id", "product_id", "page_no", "run_date",
                                     "fetched_at"))


def page_plan(t: Tables, run: str, parsed: DataFrame | None = None) -> DataFrame:
    """(product_id, now_count, past_count, pages) for watched products with a page-1 count.

    ``parsed`` may hold the run's already parsed pages; otherwise only the
    run's page 1s are parsed.
    """
    watched = watched_products(t)
    if parsed is None:
        headers = page_headers(run_pages(t.review_pages, run))
    else:
        headers = extraction.product_headers(parsed.where(F.col("page_no") == 1), "page_id",
                                             "product_id", "run_date", "fetched_at")
    headers = headers.where(F.col("review_count").isNotNull())
    now = headers.select("product_id", F.col("review_count").alias("now_count"))
    past = incremental.baseline_counts(watched, t.ledger).withColumnRenamed(
        "past_review_count", "past_count")
    plan = watched.join(now, "product_id").join(past, "product_id")
    return incremental.plan_pages(plan).select("product_id", "now_count", "past_count", "pages")


def run_pages_needed(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return page_plan(Tables(spark, tables_dir), run)


def run_plan_page_requests(spark: SparkSession, tables_dir: str,
                           run: str = DEFAULT_RUN) -> DataFrame:
    return incremental.plan_page_requests(page_plan(Tables(spark, tables_dir), run))


def run_pages_until_empty(spark: SparkSession, tables_dir: str,
                          run: str = DEFAULT_RUN) -> DataFrame:
    t = Tables(spark, tables_dir)
    parsed = parsed_run_pages(t.review_pages, run)
    requests = incremental.plan_page_requests(page_plan(t, run, parsed))
    counts = parsed.select("product_id", "page_no", "page_id",
                           F.size("cards").cast("int").alias("n_cards"))
    return incremental.pages_until_empty(requests, counts)


def run_product_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored page-1 headers whose brand or title differs from the products table."""
    t = Tables(spark, tables_dir)
    return extraction.header_drift(page_headers(t.review_pages), t.products)
