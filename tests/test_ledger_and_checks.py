import pytest

from reviewlake.plans import checks as c
from reviewlake.plans import ledger as l

from .conftest import assert_same_rows

CASES = [
    (l.run_read_watchlist, l.READ_WATCHLIST_SQL),
    (l.run_baseline_counts, l.BASELINE_COUNTS_SQL),
    (l.run_latest_progress, l.LATEST_PROGRESS_SQL),
    (l.run_stage_batches, l.STAGE_BATCHES_SQL),
    (l.run_failed_batches, l.FAILED_BATCHES_SQL),
    (l.run_ledger_count_drops, l.LEDGER_COUNT_DROPS_SQL),
    (l.run_batch_paths, l.BATCH_PATHS_SQL),
    (l.run_latest_raw_batches, l.LATEST_RAW_BATCHES_SQL),
    (l.run_site_count_reconciliation, l.SITE_COUNT_RECONCILIATION_SQL),
    (l.run_stale_watched_products, l.STALE_WATCHED_PRODUCTS_SQL),
    (c.run_validate_reviews, c.VALIDATE_REVIEWS_SQL),
    (c.run_validate_products, c.VALIDATE_PRODUCTS_SQL),
    (c.run_validate_ledger, c.VALIDATE_LEDGER_SQL),
    (c.run_check_table_constraints, c.CHECK_TABLE_CONSTRAINTS_SQL),
    (c.run_check_accepted_ratings, c.CHECK_ACCEPTED_RATINGS_SQL),
    (c.run_check_reviews_unique, c.CHECK_REVIEWS_UNIQUE_SQL),
    (c.run_check_products_exist, c.CHECK_PRODUCTS_EXIST_SQL),
    (c.run_repair_duplicate_keys, c.REPAIR_DUPLICATE_KEYS_SQL),
    (c.run_sanitize_raw_reviews, c.SANITIZE_RAW_REVIEWS_SQL),
    (c.run_filter_country, c.FILTER_COUNTRY_SQL),
    (c.run_review_edits_ignored, c.REVIEW_EDITS_IGNORED_SQL),
    (c.run_quality_tests, c.RUN_QUALITY_TESTS_SQL),
]
IDS = [f.__name__ for f, _ in CASES]


@pytest.mark.parametrize("run,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_tables(spark, odd, run, sql):
    assert_same_rows(run(spark, odd), odd, sql)


@pytest.mark.parametrize("run,sql", CASES, ids=IDS)
def test_matches_sql_at_sf001(spark, sf01, run, sql):
    assert_same_rows(run(spark, sf01), sf01, sql)
