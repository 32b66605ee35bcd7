import pytest

from reviewlake.plans import dashboard as d

from .conftest import assert_same_rows

CASES = [
    (d.run_common_terms, d.COMMON_TERMS_SQL),
    (d.run_common_terms_high_low, d.COMMON_TERMS_HIGH_LOW_SQL),
    (d.run_reviews_by_location, d.REVIEWS_BY_LOCATION_SQL),
    (d.run_products_count, d.PRODUCTS_COUNT_SQL),
    (d.run_ratings_over_time_avg, d.RATINGS_OVER_TIME_AVG_SQL),
    (d.run_review_length, d.REVIEW_LENGTH_SQL),
    (d.run_order_terms, d.ORDER_TERMS_SQL),
    (d.run_top_terms_per_product, d.TOP_TERMS_PER_PRODUCT_SQL),
    (d.run_rating_histogram, d.RATING_HISTOGRAM_SQL),
    (d.run_label_products, d.LABEL_PRODUCTS_SQL),
    (d.run_stage_reviews, d.STAGE_REVIEWS_SQL),
    (d.run_daily_rating_summary, d.DAILY_RATING_SUMMARY_SQL),
    (d.run_rolling_30_day_avg_rating, d.ROLLING_30_DAY_AVG_RATING_SQL),
    (d.run_distinctive_terms, d.DISTINCTIVE_TERMS_SQL),
    (d.run_monthly_rating_trend, d.MONTHLY_RATING_TREND_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, run, sql):
    assert_same_rows(run(spark, odd), odd, sql)


@pytest.mark.parametrize("run,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_marts_match_sql_at_sf001(spark, sf01, run, sql):
    assert_same_rows(run(spark, sf01), sf01, sql)
