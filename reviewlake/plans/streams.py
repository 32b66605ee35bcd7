"""Streaming queries over a folder of snapshot tables.

Each snapshot table is read as a file stream (its files are the arriving
batches); the stream is run until it has caught up, and the result is read
from what the stream wrote. Checkpoints and outputs go under the session's
shared folder.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake import schemas
from reviewlake.plans.checks import SANITIZE_RAW_REVIEWS_SQL
from reviewlake.plans.jobs import Workspace, ingest_listing_pages
from reviewlake.session import scratch_path
from reviewlake.sources.pages import parse_pages
from reviewlake.sources.tables import SNAPSHOT_SCHEMAS, Tables
from reviewlake.streaming import lake_streams as ls


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A snapshot table (``<tables_dir>/<name>.parquet``) read as a stream of its files.

    The path is a pattern, which matches a table stored as one file or as a folder.
    """
    return ls.file_stream(spark, f"{tables_dir}/{{{name}}}.parquet", SNAPSHOT_SCHEMAS[name])


def run_stream_raw_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews the raw-zone stream inserted into the lake."""
    ws = Workspace.over_snapshot(spark, tables_dir)
    handler = ls.raw_to_lake_handler(ws.lake, f"{ws.root}/quarantine/raw_stream")
    ls.run_until_caught_up(table_stream(spark, tables_dir, "raw_reviews"), handler,
                           f"{ws.root}/checkpoints/raw_stream")
    return ws.lake.appended("reviews")


def run_stream_prep_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews the prep-zone stream inserted into the lake."""
    ws = Workspace.over_snapshot(spark, tables_dir)
    handler = ls.prep_to_lake_handler(ws.lake, f"{ws.root}/quarantine/prep_stream")
    ls.run_until_caught_up(table_stream(spark, tables_dir, "prep_reviews"), handler,
                           f"{ws.root}/checkpoints/prep_stream")
    return ws.lake.appended("reviews")


def run_first_seen_reviews_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "first-seen")
    known = Tables(spark, tables_dir).reviews.select("product_id", "review_id")
    handler = ls.first_seen_handler(spark, known, f"{root}/state", f"{root}/results")
    ls.run_until_caught_up(table_stream(spark, tables_dir, "raw_reviews"), handler,
                           f"{root}/checkpoint")
    return ls.first_seen_totals(spark, f"{root}/results")


def run_stream_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "term-stream")
    ls.run_until_caught_up(table_stream(spark, tables_dir, "reviews"),
                           ls.term_count_handler(f"{root}/deltas"), f"{root}/checkpoint")
    return ls.term_count_totals(spark, f"{root}/deltas")


def run_stream_pages_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extraction as listing pages arrive.

    Arriving pages are parsed once, and their cards are stored. Then each run day that got new
    ones is ingested, in order, from all of its stored cards.

    Returns the raw zone rows the stream landed.
    """
    ws = Workspace.over_snapshot(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_pages(batch, keep=("page_id", "url", "run_date", "fetched_at"))
        parsed.write.mode("overwrite").parquet(f"{ws.root}/parsed_pages/batch={batch_id}")
        stored = (spark.read.schema(StructType(parsed.schema.fields).add("batch", "long")).parquet(f"{ws.root}/parsed_pages")
                  .where(F.col("batch") <= batch_id))
        # One row per run day present in the micro-batch: a handful of dates.
        days = sorted(r.run_date for r in stored.where(F.col("batch") == batch_id)
                      .select("run_date").distinct().collect())
        for day in days:
            ingest_listing_pages(dataclasses.replace(ws, pages=stored.drop("batch")), day)

    ls.run_until_caught_up(table_stream(spark, tables_dir, "review_pages"), handle,
                           f"{ws.root}/checkpoints/page_stream")
    return ws.raw.written()


_REVIEW_COLS = ", ".join(schemas.REVIEW_COLUMNS)
_LEAST = ", ".join(f"{c} ASC NULLS FIRST" for c in schemas.REVIEW_VALUE_COLUMNS)


def _first_write_wins(rows_sql: str) -> str:
    return f"""
SELECT {_REVIEW_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, review_id
                                 ORDER BY run_date ASC NULLS FIRST, {_LEAST}) AS rn
    FROM ({rows_sql}) x
    WHERE NOT EXISTS (SELECT 1 FROM reviews r
                      WHERE r.product_id = x.product_id AND r.review_id = x.review_id))
WHERE rn = 1"""


def _within_limits(limits: dict[str, int]) -> str:
    return " AND ".join([f"{c} IS NOT NULL" for c in schemas.REVIEW_NOT_NULL]
                        + [f"coalesce(length({c}), 0) <= {n}" for c, n in limits.items()])


# Reviews the raw stream inserts: cleaned raw rows that parse and fit the lake
# limits, absent from reviews; the earliest run day wins, then the least row.
STREAM_RAW_TO_LAKE_SQL = _first_write_wins(
    f"SELECT * FROM ({SANITIZE_RAW_REVIEWS_SQL}) WHERE {_within_limits(ls.RAW_LIMITS)}")

# Reviews the prep stream inserts: prep rows within the lake limits, absent
# from reviews; the earliest run day wins, then the least row.
STREAM_PREP_TO_LAKE_SQL = _first_write_wins(
    f"SELECT * FROM prep_reviews WHERE {_within_limits(schemas.REVIEW_LIMITS)}")

# Rows and first-seen review ids per raw batch.
FIRST_SEEN_REVIEWS_BY_DAY_SQL = """
WITH k AS (SELECT product_id, review_id, min(run_date) AS run_date FROM raw_reviews
           WHERE review_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT product_id, run_date, count(*) AS new_reviews FROM k
      WHERE NOT EXISTS (SELECT 1 FROM reviews r
                        WHERE r.product_id = k.product_id AND r.review_id = k.review_id)
      GROUP BY 1, 2),
s AS (SELECT product_id, run_date, count(*) AS seen_rows FROM raw_reviews GROUP BY 1, 2)
SELECT s.product_id, s.run_date, s.seen_rows, coalesce(n.new_reviews, 0) AS new_reviews
FROM s LEFT JOIN n ON s.product_id = n.product_id AND s.run_date = n.run_date
"""

# Word counts per product over all reviews.
STREAM_TERM_COUNTS_SQL = r"""
SELECT product_id, word, count(*) AS w_count
FROM (SELECT product_id, lower(unnest(regexp_extract_all(body, '[\p{L}\p{Nd}_]{4,}'))) AS word
      FROM reviews)
GROUP BY 1, 2
"""
