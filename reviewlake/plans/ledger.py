"""Watchlist, ledger and batch-selection queries over a folder of lake tables.

Each ``run_*`` function takes a SparkSession and the tables folder and returns a
lazy DataFrame; each ``*_SQL`` constant states the same result in SQL over
views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas
from reviewlake.operators import audits, incremental
from reviewlake.sources.tables import Tables, clean_watchlist

WATCHED_SQL = r"""
SELECT DISTINCT regexp_replace(product_id, '\s+$', '') AS product_id
FROM watchlist
WHERE regexp_replace(product_id, '\s+$', '') <> ''
"""


def watched_products(t: Tables) -> DataFrame:
    return clean_watchlist(t.watchlist)


def run_read_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watched_products(Tables(spark, tables_dir))


READ_WATCHLIST_SQL = WATCHED_SQL


def run_baseline_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return incremental.baseline_counts(watched_products(t), t.ledger)


BASELINE_COUNTS_SQL = f"""
WITH w AS ({WATCHED_SQL}),
l AS (SELECT product_id, arg_max(review_count, date) AS review_count
      FROM ledger WHERE status = 3 GROUP BY 1)
SELECT w.product_id, CAST(coalesce(l.review_count, 0) AS INTEGER) AS past_review_count
FROM w LEFT JOIN l ON w.product_id = l.product_id
"""


def run_latest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (incremental.latest_progress(Tables(spark, tables_dir).ledger)
            .select("product_id", "status", "date", "review_count"))


LATEST_PROGRESS_SQL = """
SELECT product_id, status, max(date) AS date, arg_max(review_count, date) AS review_count
FROM ledger GROUP BY product_id, status
"""


def run_stage_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return incremental.stage_batches(watched_products(t), t.ledger)


STAGE_BATCHES_SQL = f"""
WITH w AS ({WATCHED_SQL}),
s AS (SELECT * FROM (VALUES (1), (2)) v(status)),
l AS (SELECT product_id, status, max(date) AS date, arg_max(review_count, date) AS review_count
      FROM ledger WHERE status IN (1, 2) GROUP BY 1, 2)
SELECT w.product_id, CAST(s.status AS INTEGER) AS status, l.date, l.review_count,
       l.date IS NULL AS missing
FROM w CROSS JOIN s
LEFT JOIN l ON l.product_id = w.product_id AND l.status = s.status
"""


def run_failed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.failed_batches(Tables(spark, tables_dir).ledger)


FAILED_BATCHES_SQL = """
WITH d AS (
    SELECT product_id, date,
           max(CASE WHEN status = 1 THEN review_count END) AS c1,
           max(CASE WHEN status = 2 THEN review_count END) AS c2,
           bool_or(status = 1) AS h1, bool_or(status = 2) AS h2, bool_or(status = 3) AS h3
    FROM ledger WHERE status IN (1, 2, 3) GROUP BY 1, 2)
SELECT product_id, date,
       CASE WHEN h1 AND NOT h2 THEN 'prep' ELSE 'load' END AS stage,
       CASE WHEN h1 AND NOT h2 THEN c1 ELSE c2 END AS review_count
FROM d WHERE (h1 AND NOT h2) OR (h2 AND NOT h3)
"""


def run_ledger_count_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.ledger_count_drops(Tables(spark, tables_dir).ledger)


LEDGER_COUNT_DROPS_SQL = """
WITH r AS (SELECT DISTINCT product_id, date, review_count FROM ledger
           WHERE status = 1 AND regexp_full_match(date, '[0-9]{8}')),
l AS (SELECT product_id, date, review_count,
             lag(review_count) OVER (PARTITION BY product_id ORDER BY date) AS prev_count
      FROM r)
SELECT product_id, date, prev_count, review_count FROM l WHERE review_count < prev_count
"""


def run_batch_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.batch_paths(Tables(spark, tables_dir).ledger)


BATCH_PATHS_SQL = """
SELECT product_id, date, status,
       CASE status WHEN 1 THEN 'raw' ELSE 'prep' END || '/products/' || product_id || '/' ||
       product_id || '-' || date || '-reviews.' || CASE status WHEN 1 THEN 'json' ELSE 'csv' END
       AS path
FROM ledger WHERE status IN (1, 2)
"""


def run_latest_raw_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    watched = watched_products(t)
    latest = incremental.latest_of_status(
        t.ledger.join(watched, "product_id", "left_semi"), schemas.STATUS_RAW)
    return incremental.select_batches(t.raw_reviews, latest).select(
        *[f.name for f in schemas.RAW_REVIEW_ZONE.fields])


LATEST_RAW_BATCHES_SQL = f"""
WITH w AS ({WATCHED_SQL}),
b AS (SELECT l.product_id, max(l.date) AS date FROM ledger l
      JOIN w ON l.product_id = w.product_id WHERE l.status = 1 GROUP BY 1)
SELECT r.product_id, r.review_id, r.name, r.rating, r.title, r.location, r.date, r.other,
       r.verified, r.body, r.run_date
FROM raw_reviews r JOIN b ON r.product_id = b.product_id AND r.run_date = b.date
"""


def run_site_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audits.site_count_reconciliation(watched_products(t), t.ledger, t.reviews)


SITE_COUNT_RECONCILIATION_SQL = f"""
WITH w AS ({WATCHED_SQL}),
s AS (SELECT product_id, arg_max(review_count, date) AS site_count
      FROM ledger WHERE status = 3 GROUP BY 1),
r AS (SELECT product_id, count(DISTINCT review_id) AS loaded FROM reviews
      WHERE review_id IS NOT NULL GROUP BY 1)
SELECT w.product_id, s.site_count, coalesce(r.loaded, 0) AS loaded,
       s.site_count - coalesce(r.loaded, 0) AS gap
FROM w LEFT JOIN s ON w.product_id = s.product_id LEFT JOIN r ON w.product_id = r.product_id
"""


def run_stale_watched_products(spark: SparkSession, tables_dir: str,
                               run: str = "20240701") -> DataFrame:
    t = Tables(spark, tables_dir)
    return incremental.stale_watched_products(watched_products(t), t.ledger, run)


STALE_WATCHED_PRODUCTS_SQL = f"""
WITH w AS ({WATCHED_SQL}),
l AS (SELECT product_id, max(date) AS last_raw_date FROM ledger WHERE status = 1 GROUP BY 1)
SELECT w.product_id, l.last_raw_date,
       CAST(date_diff('day',
            CASE WHEN regexp_full_match(l.last_raw_date, '[0-9]{{8}}')
                 THEN CAST(try_strptime(l.last_raw_date, '%Y%m%d') AS DATE) END,
            DATE '2024-07-01') AS INTEGER) AS days_behind
FROM w LEFT JOIN l ON w.product_id = l.product_id
WHERE l.last_raw_date IS NULL OR l.last_raw_date < '20240701'
"""
