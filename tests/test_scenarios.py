"""Small hand-built tables with odd rows, checked against the expected results."""

from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import incremental, marts, merge, quality


def review(pid="B0A", rid="R1", name="Ann", rating=5, title="t", location="Spain",
           date="20240101", other=None, verified=True, body="good"):
    return (pid, rid, name, rating, title, location, date, other, verified, body)


def reviews_df(spark, rows):
    return spark.createDataFrame(rows, schemas.REVIEWS)


def test_row_model_reports_every_violation_and_drops_nothing(spark):
    rows = [review(rid="r1lower") + ("20240102",),
            review(rid="R2", rating=0) + ("20240102",),
            review(rid="R3", date="2023-03-05") + ("20240102",),
            review(rid="R4\n", name="Lee, J", verified=None) + ("20240102",),
            review(rid="R5") + ("20240102",)]
    prep = spark.createDataFrame(rows, schemas.PREP_REVIEW_ZONE)
    got = sorted((r.review_id, r.rule) for r in quality.validate_reviews(prep).collect())
    assert got == [("R2", "rating_range"), ("R3", "date_pattern"),
                   ("R4\n", "name_comma"), ("R4\n", "review_id_pattern"),
                   ("R4\n", "verified_type"), ("r1lower", "review_id_pattern")]
    assert prep.count() == 5


def test_limits_reject_long_bodies_and_missing_names(spark):
    rows = [review(rid="R1", body="a" * 30000) + ("d",), review(rid="R2", body="a" * 30001) + ("d",),
            review(rid="R3", name=None) + ("d",)]
    prep = spark.createDataFrame(rows, schemas.PREP_REVIEW_ZONE)
    got = sorted((r.review_id, r.column_name, r.rule)
                 for r in quality.check_table_constraints(prep).collect())
    assert got == [("R2", "body", "too_long"), ("R3", "name", "not_null")]
    accepted, rejected = quality.split_constraint_violations(prep)
    assert [r.review_id for r in accepted.collect()] == ["R1"]
    assert sorted(r.review_id for r in rejected.collect()) == ["R2", "R3"]


def test_accepted_ratings_unique_keys_and_orphans(spark):
    rows = [review(rid="R1", rating=0), review(rid="R2", rating=6), review(rid="R3", rating=6),
            review(rid="R4", rating=None), review(rid="R5", rating=3),
            review(rid="R5", rating=3), review(pid="B0B", rid="R5"),
            review(pid="B0X", rid="R9"), review(pid="B0X", rid="R8")]
    reviews = reviews_df(spark, rows)
    products = spark.createDataFrame([("B0A", "b", "t"), ("B0B", "b", "t"), ("B0C", "b", "t")],
                                     schemas.PRODUCTS)
    assert sorted(map(tuple, quality.check_accepted_ratings(reviews).collect())) == [
        (0, 1), (6, 2)]
    assert [tuple(r) for r in quality.check_reviews_unique(reviews).collect()] == [
        ("B0A", "R5", 2)]
    assert [r.product_id for r in quality.check_products_exist(reviews, products).collect()] == [
        "B0X", "B0X"]
    counts = {r.product_id: r["count"] for r in marts.products_count(reviews, products).collect()}
    assert counts == {"B0A": 6, "B0B": 1, "B0C": None}


def test_rating_bands_skip_three_stars(spark):
    rows = [review(rid="R1", rating=5, body="good good"), review(rid="R2", rating=3, body="good"),
            review(rid="R3", rating=1, body="good"), review(rid="R4", rating=None, body="good")]
    reviews = reviews_df(spark, rows)
    products = spark.createDataFrame([], schemas.PRODUCTS)
    got = {r.high_low: r.w_count
           for r in marts.common_terms_high_low(reviews, products).collect()}
    assert got == {"Highly Rated (4-5 stars)": 2, "Poorly Rated (1-2 stars)": 1}
    total = marts.common_terms(reviews, products).first().w_count
    assert total == 5
    assert sorted(r.review_id for r in marts.band_ratings(reviews).collect()) == ["R1", "R3"]


def test_first_write_wins_and_replays_add_nothing(spark):
    lake = reviews_df(spark, [review(rid="R1", body="original")])
    incoming = spark.createDataFrame(
        [review(rid="R1", body="edited") + ("20240102",),
         review(rid="R2", body="zzz") + ("20240103",),
         review(rid="R2", body="aaa") + ("20240104",),
         review(rid=None, body="no id") + ("20240101",)], schemas.PREP_REVIEW_ZONE)
    new = merge.new_reviews(incoming, lake).collect()
    assert [(r.review_id, r.body) for r in new] == [("R2", "zzz")]
    lake = lake.unionByName(spark.createDataFrame(new, schemas.REVIEWS))
    assert merge.new_reviews(incoming, lake).count() == 0
    assert lake.where(F.col("review_id") == "R1").first().body == "original"


def test_least_row_puts_nulls_first(spark):
    rows = [review(rid="R1", other="x"), review(rid="R1", other=None), review(rid="R1", other="a")]
    snapshot, dropped = merge.repair_duplicate_keys(reviews_df(spark, rows + [review(rid=None)]))
    assert [r.other for r in snapshot.collect()] == [None]
    assert dropped.count() == 1


def test_baseline_counts_use_the_last_completed_load(spark):
    ledger = spark.createDataFrame([("B0A", "20240601", 100, 3), ("B0A", "20240602", 120, 1)],
                                   schemas.LEDGER)
    watched = spark.createDataFrame([("B0A",), ("B0NEW",)], "product_id STRING")
    got = {r.product_id: r.past_review_count
           for r in incremental.baseline_counts(watched, ledger).collect()}
    assert got == {"B0A": 100, "B0NEW": 0}
    plan = spark.createDataFrame([("B0A", 2), ("B0B", 0), ("B0C", -1)],
                                 "product_id STRING, pages INT")
    got = sorted((r.product_id, r.page_no) for r in incremental.plan_page_requests(plan).collect())
    assert got == [("B0A", 1), ("B0A", 2)]


def test_failed_batches_and_count_drops(spark):
    ledger = spark.createDataFrame([
        ("B0A", "20240601", 10, 1), ("B0A", "20240601", 10, 2), ("B0A", "20240601", 10, 3),
        ("B0A", "20240602", 12, 1),
        ("B0A", "20240603", 11, 1), ("B0A", "20240603", 11, 2),
        ("B0A", "2024-6-4", 5, 1), ("B0A", "20240605", 9, 7)], schemas.LEDGER)
    failed = sorted(map(tuple, incremental.failed_batches(ledger).collect()))
    # Malformed dates are kept as stored; status 7 is not a stage.
    assert failed == [("B0A", "2024-6-4", "prep", 5), ("B0A", "20240602", "prep", 12),
                      ("B0A", "20240603", "load", 11)]
    drops = [tuple(r) for r in incremental.ledger_count_drops(ledger).collect()]
    assert drops == [("B0A", "20240603", 12, 11)]


def test_page_requests_in_chunks(spark):
    plan = spark.createDataFrame([("B0A", 25), ("B0B", 10), ("B0C", 1), ("B0D", 0)],
                                 "product_id STRING, pages INT")
    got = sorted((r.product_id, r.page_no) for r in
                 incremental.plan_page_requests(plan, chunk=10).collect())
    want = sorted([("B0A", n) for n in range(1, 26)] + [("B0B", n) for n in range(1, 11)]
                  + [("B0C", 1)])
    assert got == want


def test_catalog_tables_read_like_a_folder(spark, odd):
    from reviewlake.sources.tables import CatalogTables, Tables

    from .conftest import rows_of
    folder = Tables(spark, odd)
    spark.read.parquet(f"{odd}/reviews.parquet").createOrReplaceTempView("reviews")
    spark.read.parquet(f"{odd}/products.parquet").createOrReplaceTempView("products")
    catalog = CatalogTables(spark)
    assert rows_of(marts.common_terms(catalog.reviews, catalog.products)) == rows_of(
        marts.common_terms(folder.reviews, folder.products))


def test_watchlist_text_file(spark, tmp_path):
    from reviewlake.sources.tables import read_watchlist
    path = tmp_path / "products.txt"
    path.write_bytes(b"B0AAA\r\nB0BBB  \n\n   \nB0AAA\t\n b0ccc\n")
    got = sorted(r.product_id for r in read_watchlist(spark, str(path)).collect())
    # Leading characters and case are kept; only trailing white space goes.
    assert got == [" b0ccc", "B0AAA", "B0BBB"]
