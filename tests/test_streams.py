import pytest

from reviewlake.plans import streams as s

from .conftest import assert_same_rows

CASES = [
    (s.run_stream_raw_to_lake, s.STREAM_RAW_TO_LAKE_SQL),
    (s.run_stream_prep_to_lake, s.STREAM_PREP_TO_LAKE_SQL),
    (s.run_first_seen_reviews_by_day, s.FIRST_SEEN_REVIEWS_BY_DAY_SQL),
    (s.run_stream_term_counts, s.STREAM_TERM_COUNTS_SQL),
]
IDS = [f.__name__ for f, _ in CASES]


@pytest.mark.parametrize("run,sql", CASES, ids=IDS)
def test_stream_matches_sql_on_odd_tables(spark, odd, run, sql):
    assert_same_rows(run(spark, odd), odd, sql)


@pytest.mark.parametrize("run,sql", CASES, ids=IDS)
def test_stream_matches_sql_at_sf001(spark, sf01, run, sql):
    assert_same_rows(run(spark, sf01), sf01, sql)


def test_raw_stream_resumes_after_a_stop(spark, tmp_path):
    from reviewlake import schemas
    from reviewlake.sources.tables import Lake
    from reviewlake.streaming import lake_streams as ls

    landing = tmp_path / "landing"
    lake = Lake(spark, str(tmp_path / "lake")).init()
    handler = ls.raw_to_lake_handler(lake, str(tmp_path / "quarantine"))
    checkpoint = str(tmp_path / "checkpoint")

    def raw(rid, day, body="ok"):
        # A made-up scraped review.
        return ("B0TEST0001", rid, "Ann", "5.0 out of 5 stars", "Nice", "Reviewed in Spain",
                "March 5, 2024", "", "Verified Purchase", body, day)

    def land(rows, name):
        df = spark.createDataFrame(rows, schemas.RAW_REVIEW_ZONE).coalesce(1)
        df.write.parquet(str(landing / name))

    def run():
        stream = ls.file_stream(spark, str(landing), schemas.RAW_REVIEW_ZONE,
                                recursiveFileLookup="true")
        ls.run_until_caught_up(stream, handler, checkpoint)

    land([raw("R1", "20240601"), raw("R2", "20240601"),
          raw("R3", "20240601", body="x" * 30001)], "day1")
    run()
    assert sorted(r.review_id for r in lake.read("reviews").collect()) == ["R1", "R2"]
    # The next day re-reads R2 with an edit and brings R4; the restarted stream
    # reads only the new file, and the first write of R2 stays.
    land([raw("R2", "20240602", body="edited"), raw("R4", "20240602")], "day2")
    run()
    rows = sorted((r.review_id, r.body) for r in lake.read("reviews").collect())
    assert rows == [("R1", "ok"), ("R2", "ok"), ("R4", "ok")]
    run()
    assert lake.read("reviews").count() == 3
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [(r.review_id, r.reason) for r in rejected] == [("R3", "body:too_long")]


def test_page_stream_lands_what_the_batch_extraction_lands(spark, sf01):
    from reviewlake.plans import jobs

    from .conftest import rows_of
    streamed = s.run_stream_pages_to_raw(spark, sf01)
    days = sorted(r.run_date for r in streamed.select("run_date").distinct().collect())
    assert days == ["20240625", "20240626", "20240627", "20240628", "20240629", "20240630",
                    "20240701"]
    for day in (days[0], days[-1]):
        batch = jobs.run_ingest_listing_pages(spark, sf01, run=day)
        assert rows_of(streamed.where(streamed.run_date == day)) == rows_of(batch)


def test_stored_cards_are_not_parsed_again(spark, sf001):
    from reviewlake.plans import jobs
    from reviewlake.plans.pages import placed_pages
    from reviewlake.sources.pages import parse_pages
    from reviewlake.sources.tables import Tables

    from .conftest import rows_of
    pages = Tables(spark, sf001).review_pages
    stored = parse_pages(pages, keep=("page_id", "url", "run_date", "fetched_at")).checkpoint()
    again = parse_pages(placed_pages(stored), keep=("page_id", "product_id", "page_no"))
    assert "MapInArrow" not in again._jdf.queryExecution().toString()
    assert rows_of(again) == rows_of(parse_pages(placed_pages(pages), keep=("page_id", "product_id", "page_no")))
    ws = jobs.Workspace.over_snapshot(spark, sf001)
    usual = jobs.ingest_listing_pages(ws, "20240701").raw
    ws = jobs.Workspace.over_snapshot(spark, sf001)
    ws.pages = stored
    assert rows_of(jobs.ingest_listing_pages(ws, "20240701").raw) == rows_of(usual)
