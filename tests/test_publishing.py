"""Published marts in other sessions, and run days caught up one after another."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from reviewlake.plans import catch_up, jobs, publishing
from reviewlake.sources.tables import SNAPSHOT_SCHEMAS, Tables

from .conftest import assert_same_rows, rows_of
from .test_pages import URL, card, page


@pytest.fixture
def database(spark, tmp_path):
    name = f"marts_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION 'file://{tmp_path}/{name}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_marts_outlast_the_session(spark, odd, database, tmp_path):
    t = Tables(spark, odd)
    first = publishing.publish_marts(spark, t.reviews, t.products, t.short_names, database)
    assert_same_rows(first, odd, publishing.PUBLISH_LASTING_MARTS_SQL)
    first = rows_of(first)
    assert rows_of(publishing.reconcile(spark.newSession(), database)) == first

    # A catalog that starts empty over the same folder finds the tables again.
    later = f"{database}_later"
    spark.sql(f"CREATE DATABASE {later} LOCATION 'file://{tmp_path}/{database}'")
    assert len(publishing.attach(spark.newSession(), later)) == 9
    assert rows_of(publishing.reconcile(spark, later)) == first

    again = publishing.publish_marts(spark, t.reviews, t.products, t.short_names, database)
    assert rows_of(again) == first
    assert publishing.superseded(spark, database).count() == 9
    spark.sql(f"DROP DATABASE {later} CASCADE")  # this deletes their folder


def test_data_tests_read_what_is_stored(spark, odd, database):
    t = Tables(spark, odd)
    reviews = t.reviews.where("product_id is not null")
    publishing.publish_marts(spark, reviews, t.products, t.short_names, database)
    test = "not_null_review_length_product_id"
    assert spark.table(f"{database}.data_tests").where(F.col("test") == test).first().passed
    mart = spark.table(f"{database}.review_length")
    mart.limit(1).withColumn("product_id", F.lit(None).cast("string")).write.insertInto(f"{database}.review_length")
    found = publishing.test_published(spark, reviews, t.products, database)
    assert [(r.failures, r.passed) for r in found.where(F.col("test") == test).collect()] == [(1, False)]


def listing_page(page_id, day, product, ids):
    """Page 1 of a product on a run day, with its reviews; a page without a header if ``ids`` is None."""
    html = "<html>robot check</html>" if ids is None else page(len(ids), [card(f"R{product}{i}") for i in ids])
    return page_id, URL.format(pid=product, n=1), day, dt.datetime(2024, 6, 1), html


def workspace(spark, tmp_path, pages, products):
    """A workspace over a small made-up shop: no reviews, products or ledger yet."""
    for name, schema in SNAPSHOT_SCHEMAS.items():
        rows = {"watchlist": [(i, p) for i, p in enumerate(products)], "review_pages": pages}.get(name, [])
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return jobs.Workspace.over_snapshot(spark, str(tmp_path))


def test_each_day_builds_on_the_loads_before_it(spark, tmp_path):
    # Made-up pages: B0A gains two reviews, none, then one; the first page of B0B is blocked on the second day.
    pages = []
    for day, product, ids in [("20240601", "B0A", [2, 1]), ("20240601", "B0B", [1]), ("20240602", "B0A", [2, 1]),
                              ("20240602", "B0B", None), ("20240603", "B0A", [3, 2, 1]), ("20240603", "B0B", [3, 2, 1])]:
        pages.append(listing_page(len(pages), day, product, ids))
    ws = workspace(spark, tmp_path, pages, ["B0A", "B0B", "B0C"])
    found = catch_up.catch_up_run_days(ws).collect()
    assert sorted((r.run_date, r.product_id, r.review_id) for r in found) == [
        ("20240601", "B0A", "RB0A1"), ("20240601", "B0A", "RB0A2"), ("20240601", "B0B", "RB0B1"),
        ("20240603", "B0A", "RB0A3"), ("20240603", "B0B", "RB0B2"), ("20240603", "B0B", "RB0B3")]
    loaded = ws.lake.read("ledger").where("status = 3").orderBy("product_id", "date").collect()
    assert [(r.product_id, r.date, r.review_count) for r in loaded] == [
        ("B0A", "20240601", 2), ("B0A", "20240602", 2), ("B0A", "20240603", 3), ("B0B", "20240601", 1), ("B0B", "20240603", 3)]
    assert ws.lake.read("products").count() == 2
    before = ws.lake.read("reviews").count(), ws.lake.read("ledger").count()
    assert catch_up.catch_up_run_days(ws).count() == 0
    assert (ws.lake.read("reviews").count(), ws.lake.read("ledger").count()) == before


def test_a_ledger_row_of_another_product_stops_no_step(spark, tmp_path):
    day = "20240601"
    pages = [listing_page(0, day, "B0A", [2, 1]), listing_page(1, day, "B0B", [1])]
    ws = workspace(spark, tmp_path, pages, ["B0A", "B0B"])
    ledger = spark.createDataFrame([("B0X", day, 5, 3), ("B0B", day, 1, 3)], ws.lake.read("ledger").schema)
    ws.lake.append("ledger", ledger)  # an unwatched product, and a watched one that is done
    steps = {r.step: r.rows for r in jobs.daily_run(ws, day).collect()}
    assert (steps["extract_raw_reviews"], steps["load_inserted_reviews"]) == (2, 2)
    assert {r.product_id for r in ws.lake.read("reviews").collect()} == {"B0A"}
    steps = {r.step: r.rows for r in jobs.daily_run(ws, day).collect()}
    assert (steps["extract_raw_reviews"], steps["load_inserted_reviews"]) == (2, 0)


def test_missed_reviews_are_recovered_once(spark, tmp_path):
    # Made-up pages: the site's count hides a review from the daily run; another page belongs to no product.
    hidden = listing_page(0, "20240601", "B0A", [2, 1])
    hidden = (*hidden[:4], hidden[4].replace("2 with reviews", "0 with reviews"))
    later = listing_page(1, "20240602", "B0A", [3, 2])
    nowhere = (2, "https://shop.example/", *listing_page(2, "20240602", "B0A", [9])[2:])
    ws = workspace(spark, tmp_path, [hidden, later, nowhere], [])
    found = catch_up.recover_missed_reviews(ws).collect()
    assert sorted((r.review_id, r.run_date) for r in found) == [
        ("RB0A1", "20240601"), ("RB0A2", "20240601"), ("RB0A3", "20240602")]
    assert ws.read_report("rejected_prep", "recovery").count() == 1
    assert catch_up.recover_missed_reviews(ws).count() == 0


def test_terms_mart_takes_only_new_reviews(spark, odd):
    ws = jobs.Workspace.over_snapshot(spark, odd)
    known = ws.lake.read("reviews").count()
    # The stored mart says something else than the reviews: it stays, so they are not tokenised again.
    spark.createDataFrame([("B0X", "marker", 7)], "product_id string, word string, w_count long").write.parquet(
        f"{ws.root}/marts/term_counts/reviews={known}")
    new = ws.lake.read("reviews").limit(1).withColumn("body", F.lit("kettle Kettle tea"))
    product = new.first().product_id
    ws.lake.append("reviews", new)
    found = {tuple(r) for r in jobs.refresh_terms(ws, new).select("product_id", "word", "w_count").collect()}
    assert found == {("B0X", "marker", 7), (product, "kettle", 2)}
    assert jobs.refresh_terms(ws).count() == 2
