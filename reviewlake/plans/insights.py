"""Queries on changes over time and differences between groups, over a folder of lake tables.

Each ``*_SQL`` constant states the result of the query before it in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import insights
from reviewlake.plans.dashboard import _TERMS_CTE, STAGE_DATE_SQL
from reviewlake.plans.ledger import WATCHED_SQL, watched_products
from reviewlake.sources.tables import Tables


def run_weekly_new_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return insights.weekly_new_reviews(t.reviews, t.ledger)


WEEKLY_NEW_REVIEWS_SQL = f"""
WITH loads AS (
    SELECT DISTINCT product_id, CAST({STAGE_DATE_SQL} AS DATE) AS day
    FROM ledger WHERE status = 3 AND ({STAGE_DATE_SQL}) IS NOT NULL),
days AS (SELECT product_id, review_id, CAST({STAGE_DATE_SQL} AS DATE) AS day FROM reviews),
firsts AS (
    SELECT r.product_id, r.review_id, min(l.day) AS day
    FROM days r JOIN loads l ON l.product_id = r.product_id AND l.day >= r.day
    WHERE r.review_id IS NOT NULL GROUP BY 1, 2)
SELECT l.product_id, CAST(date_trunc('week', l.day) AS DATE) AS week_start, count(f.review_id) AS new_reviews
FROM loads l LEFT JOIN firsts f ON f.product_id = l.product_id AND f.day = l.day
GROUP BY 1, 2
"""


def run_rating_band_share_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return insights.rating_band_share_by_location(t.reviews, t.products)


RATING_BAND_SHARE_BY_LOCATION_SQL = """
SELECT r.*, p.brand, p.title
FROM (SELECT product_id, location, count(rating) AS n_rated,
             count(*) FILTER (rating > 3) / nullif(count(rating), 0) AS high_share,
             count(*) FILTER (rating < 3) / nullif(count(rating), 0) AS poor_share
      FROM reviews GROUP BY 1, 2) r
LEFT JOIN products p ON p.product_id = r.product_id
"""


def run_praise_and_complaint_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return insights.praise_and_complaint_terms(Tables(spark, tables_dir).reviews, k)


PRAISE_AND_COMPLAINT_TERMS_SQL = f"""
WITH {_TERMS_CTE},
words AS (SELECT product_id, word, count(*) FILTER (rating > 3) AS h, count(*) FILTER (rating < 3) AS p
          FROM terms WHERE rating <> 3 GROUP BY 1, 2),
totals AS (SELECT product_id, sum(h) AS ht, sum(p) AS pt FROM words GROUP BY 1),
scored AS (
    SELECT product_id, word, h, p,
           CASE WHEN h * pt > p * ht THEN 'Highly Rated (4-5 stars)' ELSE 'Poorly Rated (1-2 stars)' END AS high_low,
           2 * (CASE WHEN h > 0 THEN h * ln(h / (ht * (h + p) / (ht + pt))) ELSE 0 END
                + CASE WHEN p > 0 THEN p * ln(p / (pt * (h + p) / (ht + pt))) ELSE 0 END) AS score
    FROM words JOIN totals USING (product_id) WHERE ht > 0 AND pt > 0 AND h * pt <> p * ht),
ranked AS (SELECT product_id, high_low, CAST(row_number() OVER (
               PARTITION BY product_id, high_low ORDER BY score DESC, word) AS INTEGER) AS rank,
               word, h, p, score FROM scored)
SELECT * FROM ranked WHERE rank <= 10
"""


def run_rating_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.rating_change_points(Tables(spark, tables_dir).reviews)


def run_review_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.review_version_history(Tables(spark, tables_dir).prep_reviews)


_CONTENT = ", ".join(insights.REVIEW_CONTENT)
REVIEW_VERSION_HISTORY_SQL = f"""
WITH readings AS (
    SELECT product_id, review_id, run_date, {_CONTENT}, row({_CONTENT}) AS content
    FROM prep_reviews QUALIFY row_number() OVER (
        PARTITION BY product_id, review_id, run_date
        ORDER BY {", ".join(f"{c} NULLS FIRST" for c in insights.REVIEW_CONTENT)}) = 1),
marked AS (SELECT *, row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w AS changed
           FROM readings WINDOW w AS (PARTITION BY product_id, review_id ORDER BY run_date)),
numbered AS (SELECT *, CAST(count(*) FILTER (changed) OVER (
                 PARTITION BY product_id, review_id ORDER BY run_date) AS INTEGER) AS version FROM marked),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id, review_id, version) AS n_readings FROM numbered)
SELECT product_id, review_id, version, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY product_id, review_id ORDER BY version) AS valid_to, n_readings, {_CONTENT}
FROM counted WHERE changed
"""


def run_refetch_failed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return insights.refetch_failed_pages(t.page_fetches, watched_products(t)).select(
        "run_date", "product_id", "page_no", "attempts", "last_status", "pages_behind")


REFETCH_FAILED_PAGES_SQL = f"""
WITH tries AS (
    SELECT *, nullif(regexp_extract(url, '^.*?/product-reviews/([^/]*)/', 1), '') AS product_id,
           TRY_CAST(regexp_extract(url, '^.*?pageNumber=([0-9]*)', 1) AS INTEGER) AS page_no,
           coalesce(http_status = 200, false) AND coalesce(received_bytes >= declared_bytes, true) AS good
    FROM page_fetches),
pages AS (
    SELECT run_date, product_id, page_no, count(*) AS attempts, bool_or(good) AS came,
           first(http_status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status
    FROM tries WHERE page_no IS NOT NULL AND product_id IN ({WATCHED_SQL}) GROUP BY 1, 2, 3)
SELECT run_date, product_id, page_no, attempts, last_status,
       (SELECT count(*) FROM pages q WHERE q.run_date = p.run_date AND q.product_id = p.product_id
        AND q.page_no > p.page_no AND q.came) AS pages_behind
FROM pages p WHERE NOT came
"""


def run_ratings_by_option(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.ratings_by_option(Tables(spark, tables_dir).reviews)


RATINGS_BY_OPTION_SQL = r"""
WITH rated AS (SELECT row_number() OVER () AS id, product_id, rating, other FROM reviews WHERE rating IS NOT NULL),
cut AS (SELECT id, product_id, rating, unnest(regexp_extract_all(other, '(\p{L}+):', 1)) AS option,
               unnest(string_split_regex(other, '\p{L}+:')[2:]) AS text FROM rated),
pairs AS (SELECT DISTINCT id, product_id, rating, option, regexp_replace(text, '^\s+|\s+$', '', 'g') AS value FROM cut),
named AS (SELECT * FROM pairs WHERE value <> ''),
found AS (SELECT product_id, option, value, count(*) AS n_rated, avg(rating) AS avg_rating, list(id) AS ids FROM named GROUP BY ALL)
SELECT product_id, option, value, n_rated, avg_rating,
       (SELECT avg(rating) FROM (SELECT DISTINCT id, rating FROM named n
            WHERE n.product_id IS NOT DISTINCT FROM f.product_id AND n.option = f.option AND NOT list_contains(f.ids, n.id))) AS avg_others
FROM found f
"""
