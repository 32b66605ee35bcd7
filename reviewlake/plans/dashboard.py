"""Dashboard queries over a folder of lake tables.

Each ``run_*`` function takes a SparkSession and the folder holding the tables
(``reviews.parquet``, ``products.parquet``, ...) and returns the result as a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import marts, rolling
from reviewlake.session import shared_dir
from reviewlake.sources.tables import Tables

# Terms of a body, in SQL: every maximal run of 4+ word characters, lower-cased.
_TERMS_CTE = r"""
terms AS (
    SELECT product_id, rating, lower(w) AS word
    FROM (SELECT product_id, rating,
                 unnest(regexp_extract_all(body, '[\p{L}\p{Nd}_]{4,}')) AS w
          FROM reviews)
)"""

STAGE_DATE_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{8}') "
    "THEN CAST(try_strptime(date, '%Y%m%d') AS TIMESTAMP) END")


def run_common_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.common_terms(t.reviews, t.products)


COMMON_TERMS_SQL = f"""
WITH {_TERMS_CTE},
counts AS (SELECT product_id, word, count(*) AS w_count FROM terms GROUP BY 1, 2)
SELECT c.product_id, c.word, c.w_count, p.brand, p.title
FROM counts c LEFT JOIN products p ON c.product_id = p.product_id
"""


def run_common_terms_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.common_terms_high_low(t.reviews, t.products)


COMMON_TERMS_HIGH_LOW_SQL = f"""
WITH {_TERMS_CTE},
counts AS (
    SELECT product_id, word,
           CASE WHEN rating > 3 THEN 'Highly Rated (4-5 stars)'
                ELSE 'Poorly Rated (1-2 stars)' END AS high_low,
           count(*) AS w_count
    FROM terms WHERE rating <> 3 GROUP BY 1, 2, 3)
SELECT c.product_id, c.word, c.high_low, c.w_count, p.brand, p.title
FROM counts c LEFT JOIN products p ON c.product_id = p.product_id
"""


def run_reviews_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.reviews_by_location(t.reviews, t.products)


REVIEWS_BY_LOCATION_SQL = """
WITH counts AS (SELECT product_id, location, count(*) AS num_reviews FROM reviews GROUP BY 1, 2)
SELECT c.product_id, c.location, c.num_reviews, p.brand, p.title
FROM counts c LEFT JOIN products p ON c.product_id = p.product_id
"""


def run_products_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.products_count(t.reviews, t.products)


PRODUCTS_COUNT_SQL = """
SELECT p.product_id, p.brand, p.title, c.count
FROM products p
LEFT JOIN (SELECT product_id, count(*) AS count FROM reviews GROUP BY 1) c
  ON p.product_id = c.product_id
"""


def run_ratings_over_time_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rolling.ratings_over_time_avg(t.reviews, t.products, t.short_names)


RATINGS_OVER_TIME_AVG_SQL = f"""
WITH r AS (
    SELECT {STAGE_DATE_SQL} AS date, product_id, review_id, rating, location FROM reviews),
a AS (
    SELECT date, product_id, rating, location,
           avg(rating) OVER (PARTITION BY product_id
                             ORDER BY date ASC NULLS LAST, review_id ASC NULLS LAST,
                                      rating ASC NULLS LAST
                             ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS avg_rating
    FROM r)
SELECT a.date, a.product_id, a.rating, a.location, a.avg_rating,
       coalesce(s.short_name, 'Error: Update product shorthand name!') AS short_name,
       p.brand, p.title
FROM a
LEFT JOIN short_names s ON a.product_id = s.product_id
LEFT JOIN products p ON a.product_id = p.product_id
"""


def run_review_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.review_length(t.reviews, t.products)


REVIEW_LENGTH_SQL = f"""
SELECT r.product_id, r.date, r.rating, r.rev_len, p.brand, p.title
FROM (SELECT product_id, {STAGE_DATE_SQL} AS date, rating,
             CAST(length(body) AS INTEGER) AS rev_len
      FROM reviews) r
LEFT JOIN products p ON r.product_id = p.product_id
"""


def run_order_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequent-terms mart in order, with its 1-based position."""
    from reviewlake.operators.ordering import with_position
    t = Tables(spark, tables_dir)
    terms = marts.common_terms(t.reviews, t.products)
    ordered = with_position(
        terms, [F.desc("w_count"), F.asc("product_id"), F.asc("word")], "pos")
    return ordered.select("pos", "product_id", "word", "w_count", "brand", "title")


ORDER_TERMS_SQL = f"""
WITH c AS ({COMMON_TERMS_SQL})
SELECT row_number() OVER (ORDER BY w_count DESC, product_id, word) AS pos,
       product_id, word, w_count, brand, title
FROM c
"""


def run_top_terms_per_product(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.top_terms_per_product(marts.term_counts(t.reviews), k)


TOP_TERMS_PER_PRODUCT_SQL = f"""
WITH {_TERMS_CTE},
counts AS (SELECT product_id, word, count(*) AS w_count FROM terms GROUP BY 1, 2),
ranked AS (SELECT product_id,
                  CAST(row_number() OVER (PARTITION BY product_id
                                          ORDER BY w_count DESC, word) AS INTEGER) AS rank,
                  word, w_count
           FROM counts)
SELECT * FROM ranked WHERE rank <= 20
"""


def run_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.rating_histogram(Tables(spark, tables_dir).reviews)


RATING_HISTOGRAM_SQL = """
SELECT product_id, rating, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
FROM reviews GROUP BY product_id, rating
"""


def run_label_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.label_products(t.reviews.select("product_id", "review_id"),
                                t.short_names).select("product_id", "review_id", "short_name")


LABEL_PRODUCTS_SQL = """
SELECT r.product_id, r.review_id,
       coalesce(s.short_name, 'Error: Update product shorthand name!') AS short_name
FROM reviews r LEFT JOIN short_names s ON r.product_id = s.product_id
"""


def run_stage_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.stage_reviews(Tables(spark, tables_dir).reviews)


STAGE_REVIEWS_SQL = f"""
SELECT product_id, review_id, name, rating, title, location,
       {STAGE_DATE_SQL} AS date, other, verified, body
FROM reviews
"""


def run_daily_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_rating_summary(Tables(spark, tables_dir).reviews)


DAILY_RATING_SUMMARY_SQL = f"""
SELECT product_id, date, count(*) AS n_reviews, avg(rating) AS avg_rating,
       sum(CASE WHEN verified THEN 1 ELSE 0 END) / count(*) AS verified_share
FROM reviews WHERE ({STAGE_DATE_SQL}) IS NOT NULL
GROUP BY product_id, date
"""


def run_rolling_30_day_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.rolling_days_avg(Tables(spark, tables_dir).reviews, days=30)


ROLLING_30_DAY_AVG_RATING_SQL = f"""
WITH r AS (SELECT product_id, review_id, date, rating,
                  CAST(({STAGE_DATE_SQL}) AS DATE) AS d FROM reviews),
w AS (SELECT a.product_id, a.d, count(*) AS n_in_window, avg(b.rating) AS avg_rating_30d
      FROM (SELECT DISTINCT product_id, d FROM r WHERE d IS NOT NULL) a
      JOIN r b ON a.product_id = b.product_id AND b.d IS NOT NULL
              AND b.d BETWEEN a.d - INTERVAL 30 DAY AND a.d
      GROUP BY 1, 2)
SELECT r.product_id, r.review_id, r.date, r.rating, w.avg_rating_30d, w.n_in_window
FROM r LEFT JOIN w ON r.product_id = w.product_id AND r.d = w.d
"""


def run_distinctive_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    reviews = Tables(spark, tables_dir).reviews
    shared_dir(spark)
    return marts.distinctive_terms(marts.term_counts(reviews).checkpoint(),
                                   marts.products_with_terms(reviews), k)


DISTINCTIVE_TERMS_SQL = f"""
WITH {_TERMS_CTE},
counts AS (SELECT product_id, word, count(*) AS w_count FROM terms GROUP BY 1, 2),
n AS (SELECT count(DISTINCT product_id) AS n FROM counts),
dfw AS (SELECT word, count(*) AS df FROM counts GROUP BY 1),
scored AS (SELECT c.product_id, c.word, c.w_count * ln(n.n / dfw.df) AS score
           FROM counts c JOIN dfw ON c.word = dfw.word, n),
ranked AS (SELECT product_id,
                  CAST(row_number() OVER (PARTITION BY product_id
                                          ORDER BY score DESC, word) AS INTEGER) AS rank,
                  word, score FROM scored)
SELECT * FROM ranked WHERE rank <= 10
"""


def run_monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_rating_trend(Tables(spark, tables_dir).reviews)


MONTHLY_RATING_TREND_SQL = f"""
SELECT product_id, strftime(({STAGE_DATE_SQL}), '%Y%m') AS month, count(*) AS n_reviews,
       avg(rating) AS avg_rating,
       sum(CASE WHEN verified THEN 1 ELSE 0 END) / count(*) AS verified_share
FROM reviews WHERE ({STAGE_DATE_SQL}) IS NOT NULL
GROUP BY 1, 2
"""
