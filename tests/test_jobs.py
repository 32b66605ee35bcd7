import pytest

from reviewlake.plans import checks, jobs
from reviewlake.plans.jobs import Workspace

from .conftest import assert_same_rows, rows_of

CASES = [
    (jobs.run_prepare_raw_batches, jobs.PREPARE_RAW_BATCHES_SQL),
    (jobs.run_prepare_pending_raw_batches, jobs.PREPARE_PENDING_RAW_BATCHES_SQL),
    (jobs.run_load_prep_batches, jobs.LOAD_PREP_BATCHES_SQL),
    (jobs.run_load_pending_prep_batches, jobs.LOAD_PENDING_PREP_BATCHES_SQL),
    (jobs.run_insert_if_absent_reviews, checks.INSERT_IF_ABSENT_REVIEWS_SQL),
    (jobs.run_refresh_terms_after_load, jobs.REFRESH_TERMS_AFTER_LOAD_SQL),
]
IDS = [f.__name__ for f, _ in CASES]


@pytest.mark.parametrize("run,sql", CASES, ids=IDS)
def test_job_matches_sql_on_odd_tables(spark, odd, run, sql):
    assert_same_rows(run(spark, odd), odd, sql)


@pytest.mark.parametrize("run,sql", CASES, ids=IDS)
def test_job_matches_sql_at_sf001(spark, sf01, run, sql):
    assert_same_rows(run(spark, sf01), sf01, sql)


def test_load_twice_inserts_nothing_more(spark, odd):
    ws = Workspace.over_snapshot(spark, odd)
    first = jobs.load_pending_prep_batches(ws)
    n_first = first.inserted.count()
    assert n_first > 0
    second = jobs.load_pending_prep_batches(ws)
    assert second.inserted.count() == 0
    assert second.ledger_rows.count() == 0
    merged = jobs.insert_if_absent_reviews(ws, ws.prep.read())
    assert merged.count() >= 0
    assert jobs.insert_if_absent_reviews(ws, ws.prep.read()).count() == 0


def test_daily_run_is_safe_to_rerun(spark, odd):
    ws = Workspace.over_snapshot(spark, odd)
    jobs.daily_run(ws, "20240701")
    lake_after_first = {n: rows_of(ws.lake.read(n)) for n in ("reviews", "products", "ledger")}
    jobs.daily_run(ws, "20240701")
    for n in ("reviews", "products", "ledger"):
        assert rows_of(ws.lake.read(n)) == lake_after_first[n], n


@pytest.mark.parametrize("run,sql", [
    (jobs.run_raw_zone_round_trip, jobs.RAW_ZONE_ROUND_TRIP_SQL),
    (jobs.run_prep_zone_round_trip, jobs.PREP_ZONE_ROUND_TRIP_SQL),
], ids=["raw", "prep"])
@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_zone_round_trip_keeps_rows(spark, run, sql, folder):
    import os

    from .conftest import data_root
    d = os.path.join(data_root(), folder)
    assert_same_rows(run(spark, d), d, sql)


def test_prep_zone_keeps_awkward_text(spark, tmp_path):
    from reviewlake import schemas
    from reviewlake.sources.zones import read_prep, write_prep
    # Made-up review text with a newline, quotes, a backslash, commas and edge spaces.
    body = '  line one,\n"quoted" \\ back, slash  '
    rows = [("B0TEST0001", "R1", "Ann", 5, "t", "Spain", "20240101", None, True, body, "20240102"),
            ("B0TEST0001", "R1", "Ann", 5, "t", "Spain", "20240101", None, True, body, "20240102")]
    df = spark.createDataFrame(rows, schemas.PREP_REVIEW_ZONE)
    root = str(tmp_path / "prep")
    write_prep(df, root)
    back = read_prep(spark, root).collect()
    assert len(back) == 2
    assert back[0].body == body and back[0].other is None


def test_reads_zones_in_per_product_file_layout(spark, tmp_path):
    import json

    from reviewlake.sources.zones import read_product_day_files
    # Made-up raw batch: a JSON array per product and day, as the scraper wrote it.
    raw_dir = tmp_path / "raw" / "products" / "B0TEST0001"
    raw_dir.mkdir(parents=True)
    review = {"product_id": "B0TEST0001", "review_id": "R1", "name": "Lee, J",
              "rating": "4.0 out of 5 stars", "title": "Fast, quiet",
              "location": "Reviewed in the United States", "date": "March 5, 2023",
              "other": "", "verified": "Verified Purchase", "body": "Great,\n\"tea\""}
    (raw_dir / "B0TEST0001-20230305-reviews.json").write_text(
        json.dumps([review, {**review, "review_id": "R2"}]))
    (raw_dir / "B0TEST0001-20230306-reviews.json").write_text("[]")
    (raw_dir / "notes-reviews.json").write_text(json.dumps([review]))
    rows = read_product_day_files(spark, str(tmp_path), "raw").collect()
    assert sorted((r.review_id, r.run_date) for r in rows) == [("R1", "20230305"),
                                                              ("R2", "20230305")]
    assert rows[0].body == "Great,\n\"tea\""
    prep_dir = tmp_path / "prep" / "products" / "B0TEST0001"
    prep_dir.mkdir(parents=True)
    (prep_dir / "B0TEST0001-20230307-reviews.csv").write_text(
        "product_id,review_id,name,rating,title,location,date,other,verified,body\n"
        'B0TEST0001,R1,Lee J,4,Fast quiet,United States,20230305,,True,"Great\n""tea"" "\n')
    prep = read_product_day_files(spark, str(tmp_path), "prep").collect()
    assert [(r.review_id, r.rating, r.other, r.verified, r.body, r.run_date) for r in prep] == [
        ("R1", 4, None, True, 'Great\n"tea" ', "20230307")]


def test_quarantine_summary_counts_every_report(spark, odd):
    from collections import Counter

    ws = Workspace.over_snapshot(spark, odd)
    ingest = jobs.ingest_listing_pages(ws, "20240701")
    prep = jobs.prepare_raw_batches(ws, "20240701")
    load = jobs.load_prep_batches(ws, "20240701")
    summary = {(r.report, r.reason): r.rows
               for r in jobs.quarantine_summary(ws, "20240701").collect()}
    want = Counter()
    for r in ingest.rejected_cards.collect():
        want[("rejected_cards", r.reason)] += 1
    for r in ingest.rejected_pages.collect():
        want[("rejected_pages", r.reason)] += 1
    for r in prep.violations.collect():
        want[("validation", r.rule)] += 1
    for r in prep.rejected.collect():
        want[("rejected_raw", r.reason)] += 1
    for r in load.rejected.collect():
        for rule in r.failed_rules:
            want[("rejected_prep", rule)] += 1
    n_missing = load.missing_products.count()
    if n_missing:
        want[("missing_prep_batches", "no_batch")] = n_missing
    n_missing = prep.missing_products.count()
    if n_missing:
        want[("missing_raw_batches", "no_batch")] = n_missing
    assert {k: v for k, v in summary.items() if not k[0] == "rejected_products"} == dict(want)


@pytest.mark.parametrize("materialize", [False, True])
def test_published_marts_equal_the_marts(spark, odd, materialize):
    from reviewlake.plans import dashboard

    from .conftest import rows_of
    ws = Workspace.over_snapshot(spark, odd)
    summary = {r.name: (r.kind, r.rows)
               for r in jobs.publish_dashboard_marts(ws, materialize, prefix="t_").collect()}
    assert set(summary) == {"t_stg__reviews", "t_stg__products", "t_common_terms",
                            "t_common_terms_high_low", "t_products_count",
                            "t_ratings_over_time_avg", "t_review_length", "t_reviews_by_location"}
    assert {k for k, _ in summary.values()} == {"table" if materialize else "view"}
    assert rows_of(spark.table("t_common_terms")) == rows_of(dashboard.run_common_terms(spark, odd))
    assert rows_of(spark.table("t_products_count")) == rows_of(
        dashboard.run_products_count(spark, odd))
    assert summary["t_stg__reviews"][1] == spark.read.parquet(f"{odd}/reviews.parquet").count()


def test_zone_day_rewritten_empty_replaces_the_snapshot_day(spark, odd, tmp_path):
    from reviewlake.sources.zones import Zone
    seed = spark.read.parquet(f"{odd}/raw_reviews.parquet")
    day = seed.agg({"run_date": "min"}).first()[0]
    zone = Zone(spark, str(tmp_path / "raw"), "raw", seed=seed)
    assert zone.read_run(day).count() == seed.where(seed.run_date == day).count() > 0
    zone.write_run(seed.limit(0), day)
    assert zone.read_run(day).count() == 0
    assert zone.read().count() == seed.where(seed.run_date != day).count()
    zone.write(seed.where(seed.run_date == day))
    assert zone.read().count() == seed.count()


def test_strict_prepare_stops_before_writing(spark, tmp_path):
    from reviewlake.sources.tables import SNAPSHOT_SCHEMAS
    # A made-up snapshot: one watched product whose raw batch has a bad date.
    raw = [("B0TEST0001", f"R{i}", "Ann", "5.0 out of 5 stars", "Nice", "Reviewed in Spain",
            date, "", "Verified Purchase", "ok", "20240601")
           for i, date in enumerate(["March 5, 2024", "Mar 5, 2024"])]
    tables = {"watchlist": [(1, "B0TEST0001")], "ledger": [("B0TEST0001", "20240601", 2, 1)],
              "raw_reviews": raw, "products": [], "reviews": [], "prep_reviews": [],
              "short_names": [], "review_pages": []}
    folder = str(tmp_path / "snapshot")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SNAPSHOT_SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet")
    ws = Workspace.over_snapshot(spark, folder, root=str(tmp_path / "ws"))
    with pytest.raises(jobs.RejectedRows):
        jobs.prepare_raw_batches(ws, "20240602", strict=True)
    assert ws.prep.written().count() == 0
    assert ws.lake.appended("ledger").count() == 0
    done = jobs.prepare_raw_batches(ws, "20240602")
    assert [r.review_id for r in done.prep.collect()] == ["R0"]
    assert [(r.review_id, r.reason) for r in done.rejected.collect()] == [("R1", "date_unparsed")]
