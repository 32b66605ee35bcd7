"""Validation, data-test, cleaning and key-repair queries over a folder of lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas
from reviewlake.operators import audits, cleaning, marts, merge, quality, rolling
from reviewlake.plans.pages import page_cards
from reviewlake.session import scratch_path
from reviewlake.sources.tables import Tables

_RULE_SQL = "SELECT {keep}, '{rule}' AS rule FROM {table} WHERE {fails}"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def run_validate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_reviews(Tables(spark, tables_dir).prep_reviews)


VALIDATE_REVIEWS_SQL = _union([
    _RULE_SQL.format(keep="product_id, review_id, run_date", rule=rule, table="prep_reviews",
                     fails=fails) for rule, fails in [
        ("product_id_pattern", "NOT regexp_full_match(coalesce(product_id, ''), '[A-Z0-9]+')"),
        ("review_id_pattern", "NOT regexp_full_match(coalesce(review_id, ''), '[A-Z0-9]+')"),
        ("rating_range", "rating IS NULL OR rating NOT BETWEEN 1 AND 5"),
        ("location_pattern", "NOT regexp_full_match(coalesce(location, ''), '[A-Za-z ]+')"),
        ("date_pattern", "NOT regexp_full_match(coalesce(date, ''), '[0-9]{8}')"),
        ("verified_type", "verified IS NULL"),
        ("name_comma", "contains(coalesce(name, ''), ',')"),
        ("title_comma", "contains(coalesce(title, ''), ',')"),
        ("other_comma", "contains(coalesce(other, ''), ',')"),
        ("body_comma", "contains(coalesce(body, ''), ',')"),
    ]])


def run_validate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_products(Tables(spark, tables_dir).products)


VALIDATE_PRODUCTS_SQL = _union([
    _RULE_SQL.format(keep="product_id", rule=rule, table="products", fails=fails)
    for rule, fails in [
        ("product_id_pattern", "NOT regexp_full_match(coalesce(product_id, ''), '[A-Z0-9]+')"),
        ("brand_apostrophe", "contains(coalesce(brand, ''), chr(39))"),
        ("title_apostrophe", "contains(coalesce(title, ''), chr(39))"),
    ]])


def run_validate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_ledger(Tables(spark, tables_dir).ledger)


VALIDATE_LEDGER_SQL = _union([
    _RULE_SQL.format(keep="product_id, date, status", rule=rule, table="ledger", fails=fails)
    for rule, fails in [
        ("product_id_pattern", "NOT regexp_full_match(coalesce(product_id, ''), '[A-Z0-9]+')"),
        ("date_pattern", "NOT regexp_full_match(coalesce(date, ''), '[0-9]{8}')"),
        ("status_range", "status IS NULL OR status NOT IN (1, 2, 3)"),
    ]])


def run_check_table_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_table_constraints(Tables(spark, tables_dir).prep_reviews)


CHECK_TABLE_CONSTRAINTS_SQL = _union(
    [f"SELECT product_id, review_id, run_date, '{c}' AS column_name, 'not_null' AS rule "
     f"FROM prep_reviews WHERE {c} IS NULL" for c in schemas.REVIEW_NOT_NULL]
    + [f"SELECT product_id, review_id, run_date, '{c}' AS column_name, 'too_long' AS rule "
       f"FROM prep_reviews WHERE length({c}) > {n}" for c, n in schemas.REVIEW_LIMITS.items()])


def run_check_accepted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_ratings(Tables(spark, tables_dir).reviews)


CHECK_ACCEPTED_RATINGS_SQL = """
SELECT rating, count(*) AS n FROM reviews
WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5) GROUP BY rating
"""


def run_check_reviews_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_reviews_unique(Tables(spark, tables_dir).reviews)


CHECK_REVIEWS_UNIQUE_SQL = """
SELECT product_id, review_id, count(*) AS count FROM reviews
GROUP BY product_id, review_id HAVING count(*) >= 2
"""


def run_check_products_exist(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_products_exist(t.reviews, t.products)


CHECK_PRODUCTS_EXIST_SQL = """
SELECT r.product_id FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
"""

_LEAST_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in schemas.REVIEW_VALUE_COLUMNS)
_REVIEW_COLS = ", ".join(schemas.REVIEW_COLUMNS)


def run_repair_duplicate_keys(spark: SparkSession, tables_dir: str,
                              report: str | None = None) -> DataFrame:
    """One row per review key; rows dropped for a NULL review_id are written to ``report``
    (a new folder under the shared folder unless given)."""
    snapshot, dropped = merge.repair_duplicate_keys(Tables(spark, tables_dir).reviews)
    dropped.write.mode("overwrite").parquet(report or scratch_path(spark, "null-review-ids"))
    return snapshot


REPAIR_DUPLICATE_KEYS_SQL = f"""
SELECT {_REVIEW_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, review_id ORDER BY {_LEAST_ORDER}) AS rn
    FROM reviews WHERE review_id IS NOT NULL)
WHERE rn = 1
"""


def run_sanitize_raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.sanitize_reviews(Tables(spark, tables_dir).raw_reviews)


# The cleaning rules of sanitize_reviews in SQL, over a relation with raw columns.
SANITIZE_SELECT_SQL = r"""
    product_id, review_id,
    nullif(replace(name, ',', ''), '') AS name,
    CASE WHEN regexp_full_match(substr(rating, 1, 1), '[0-9]')
         THEN CAST(substr(rating, 1, 1) AS INTEGER) END AS rating,
    nullif(replace(title, ',', ''), '') AS title,
    trim(regexp_replace(
        list_last(string_split(list_last(string_split(location, 'Reviewed in ')), 'the ')),
        '[^a-zA-Z ]', '', 'g')) AS location,
    strftime(try_strptime(regexp_replace(date, '\s+', ' ', 'g'), '%B %d, %Y'), '%Y%m%d') AS date,
    nullif(replace(other, ',', ''), '') AS other,
    coalesce(verified = 'Verified Purchase', false) AS verified,
    nullif(replace(body, ',', ''), '') AS body"""

SANITIZE_RAW_REVIEWS_SQL = f"SELECT {SANITIZE_SELECT_SQL}, run_date FROM raw_reviews"


def run_filter_country(spark: SparkSession, tables_dir: str,
                       country: str | None = cleaning.DEFAULT_COUNTRY) -> DataFrame:
    return cleaning.filter_country(Tables(spark, tables_dir).raw_reviews, country)


FILTER_COUNTRY_SQL = "SELECT * FROM raw_reviews WHERE contains(location, 'United States')"


# Reviews that merging every prep row into the lake inserts (first write wins).
INSERT_IF_ABSENT_REVIEWS_SQL = f"""
SELECT {_REVIEW_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, review_id
                                 ORDER BY run_date ASC NULLS FIRST, {_LEAST_ORDER}) AS rn
    FROM prep_reviews p
    WHERE product_id IS NOT NULL AND review_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM reviews r
                      WHERE r.product_id = p.product_id AND r.review_id = p.review_id))
WHERE rn = 1
"""


def run_explain_missing_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audits.explain_missing_reviews(page_cards(t.review_pages), t.raw_reviews, t.prep_reviews, t.reviews)


def run_review_edits_ignored(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audits.review_edits_ignored(t.prep_reviews, t.reviews)


REVIEW_EDITS_IGNORED_SQL = f"""
WITH base AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, review_id
                                     ORDER BY {_LEAST_ORDER}) AS rn
        FROM reviews WHERE review_id IS NOT NULL) WHERE rn = 1),
j AS (
    SELECT p.product_id, p.review_id, p.run_date,
           list_filter([{", ".join(
               f"CASE WHEN p.{c} IS DISTINCT FROM b.{c} THEN '{c}' END"
               for c in schemas.REVIEW_VALUE_COLUMNS)}], lambda x: x IS NOT NULL) AS changed
    FROM prep_reviews p JOIN base b ON p.product_id = b.product_id AND p.review_id = b.review_id)
SELECT * FROM j WHERE len(changed) > 0
"""


def dashboard_marts(reviews: DataFrame, products: DataFrame,
                    short_names: DataFrame) -> dict[str, DataFrame]:
    """The six dashboard marts; both frequent-terms marts share one tokenisation pass."""
    banded = marts.banded_term_counts(reviews)
    return {
        "common_terms": marts.common_terms(reviews, products, banded),
        "common_terms_high_low": marts.common_terms_high_low(reviews, products, banded),
        "products_count": marts.products_count(reviews, products),
        "ratings_over_time_avg": rolling.ratings_over_time_avg(reviews, products, short_names),
        "review_length": marts.review_length(reviews, products),
        "reviews_by_location": marts.reviews_by_location(reviews, products),
    }


def run_quality_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six marts, then evaluate the thirteen data tests on the lake tables and what was written."""
    t = Tables(spark, tables_dir)
    reviews, products = t.reviews, t.products
    folder = scratch_path(spark, "marts")
    for name, mart in dashboard_marts(reviews, products, t.short_names).items():
        mart.write.parquet(f"{folder}/{name}")
    return quality.quality_report(reviews, products,
                                  {name: spark.read.parquet(f"{folder}/{name}") for name in schemas.MARTS})


RUN_QUALITY_TESTS_SQL = """
WITH r AS (
    SELECT 'source_not_null_reviews_product_id' AS test, count(*) AS failures
        FROM reviews WHERE product_id IS NULL
    UNION ALL SELECT 'source_not_null_reviews_review_id', count(*)
        FROM reviews WHERE review_id IS NULL
    UNION ALL SELECT 'source_not_null_reviews_date', count(*) FROM reviews WHERE date IS NULL
    UNION ALL SELECT 'source_not_null_products_product_id', count(*)
        FROM products WHERE product_id IS NULL
    UNION ALL SELECT 'source_accepted_values_reviews_rating', count(DISTINCT rating)
        FROM reviews WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5)
    UNION ALL SELECT 'reviews_unique', count(*) FROM (
        SELECT 1 FROM reviews GROUP BY product_id, review_id HAVING count(*) >= 2)
    UNION ALL SELECT 'products_exist', count(*) FROM reviews r
        WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
    UNION ALL SELECT 'not_null_common_terms_product_id', count(*) FROM (
        SELECT product_id FROM reviews
        WHERE product_id IS NULL AND len(regexp_extract_all(body, '[\\p{L}\\p{Nd}_]{4,}')) > 0
        GROUP BY 1)
    UNION ALL SELECT 'not_null_common_terms_high_low_product_id', count(*) FROM (
        SELECT product_id, rating > 3 FROM reviews
        WHERE product_id IS NULL AND rating <> 3
          AND len(regexp_extract_all(body, '[\\p{L}\\p{Nd}_]{4,}')) > 0 GROUP BY 1, 2)
    UNION ALL SELECT 'not_null_products_count_product_id', count(*)
        FROM products WHERE product_id IS NULL
    UNION ALL SELECT 'not_null_ratings_over_time_avg_product_id', count(*)
        FROM reviews WHERE product_id IS NULL
    UNION ALL SELECT 'not_null_review_length_product_id', count(*)
        FROM reviews WHERE product_id IS NULL
    UNION ALL SELECT 'not_null_reviews_by_location_product_id', count(*) FROM (
        SELECT location FROM reviews WHERE product_id IS NULL GROUP BY 1))
SELECT test, failures, failures = 0 AS passed FROM r
"""
