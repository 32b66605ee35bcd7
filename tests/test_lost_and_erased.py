"""Reviews that never reached the lake, and reviews that have to leave it."""

import pyarrow as pa

from reviewlake import schemas
from reviewlake.functions.html import cut_cards, parse_listing_page
from reviewlake.operators.audits import explain_missing_reviews
from reviewlake.plans import catch_up, checks, jobs
from reviewlake.plans.erasure import _cut_batches, erase_reviews, erasure_report

from .conftest import rows_of
from .test_pages import card, page
from .test_publishing import listing_page, workspace

RAW = ("Lee", "4.0 out of 5 stars", "Good", "Reviewed in the United States", "June 9, 2024", "", "", "Works")
PREP = ("Lee", 4, "Good", "United States", "20240609", None, True, "Works")


def test_missing_reviews_of_every_kind(spark):
    # Made-up readings of one product; each id says what should be found.
    full = {"name": "Lee", "rating": "4.0 out of 5 stars", "title": "Good", "body": "Works", "other": None, "verified": None,
            "dateline": "Reviewed in the United States on June 9, 2024"}
    cards = [("p", i, "20240602", *{**full, **change}.values()) for i, change in [
        ("page waits", {}), ("page waits", {"body": None}), ("no title", {"title": None}), ("no date", {"dateline": "June 9, 2024"}),
        ("abroad", {"dateline": "Reviewed in Canada on June 9, 2024"}), ("bad day", {"dateline": "the United States on June 31, 2024"}),
        ("raw waits", {}), ("in lake", {}), (None, {})]] + [(None, "no product", "20240602", *full.values())]
    cards = spark.createDataFrame(cards, "product_id string, review_id string, run_date string, " + ", ".join(f"{c} string" for c in full))
    raw = spark.createDataFrame(
        [("p", "raw waits", *RAW, "20240603"), ("p", "raw waits", *RAW, "20240604"), ("p", "no stars", RAW[0], "stars", *RAW[2:], "20240603"),
         ("p", "too long", *RAW[:7], "x" * 30_001, "20240603"), ("p", "prep waits", *RAW, "20240609")], schemas.RAW_REVIEW_ZONE)
    prep = spark.createDataFrame(
        [("p", "prep waits", *PREP, "20240605"), ("p", "no name", None, *PREP[1:], "20240605"), ("p", "PREP WAITS", *PREP, "20240605")],
        schemas.PREP_REVIEW_ZONE)
    lake = spark.createDataFrame([("p", "in lake", *PREP), ("q", "raw waits", *PREP), ("p", None, *PREP)], schemas.REVIEWS)
    found = explain_missing_reviews(cards, raw, prep, lake)
    assert found.columns == ["product_id", "review_id", "stage", "reason", "n_readings", "last_seen"]
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("page waits", "page", "waiting", 2, "20240602"), ("no title", "page", "rejected", 1, "20240602"),
        ("no date", "page", "rejected", 1, "20240602"), ("abroad", "page", "rejected", 1, "20240602"),
        ("bad day", "page", "rejected", 1, "20240602"), ("raw waits", "raw", "waiting", 2, "20240604"),
        ("no stars", "raw", "rejected", 1, "20240603"), ("too long", "raw", "rejected", 1, "20240603"),
        ("prep waits", "prep", "waiting", 1, "20240605"), ("PREP WAITS", "prep", "waiting", 1, "20240605"),
        ("no name", "prep", "rejected", 1, "20240605")}


def test_waiting_reviews_are_those_that_the_jobs_load(spark, odd):
    def keys(df):
        return {(r.product_id, r.review_id) for r in df.select("product_id", "review_id").collect()}

    def fresh():
        return jobs.Workspace.over_snapshot(spark, odd)

    waiting = {}
    for r in checks.run_explain_missing_reviews(spark, odd).where("reason = 'waiting'").collect():
        waiting.setdefault(r.stage, set()).add((r.product_id, r.review_id))
    ws = fresh()
    in_prep, in_raw = keys(ws.prep.read()), keys(ws.raw.read())
    assert waiting["prep"] == keys(jobs.insert_reviews(ws, ws.prep.read(), by_run_date=True)[0])
    ws = fresh()
    cleaned, _unparsed = jobs.clean_batches(ws.raw.read())
    assert waiting["raw"] == keys(jobs.insert_reviews(ws, cleaned, by_run_date=True)[0]) - in_prep
    assert waiting["page"] == keys(catch_up.recover_missed_reviews(fresh())) - in_prep - in_raw


def test_cards_are_cut_out_whole():
    cards = [card(f"R{i}") for i in range(4)]
    assert cut_cards(page(4, cards), {"R0", "R2"}) == page(4, ["\n", cards[1], "\n", cards[3]])
    assert cut_cards(page(4, cards), {"r0", "R"}) == page(4, cards)
    # A page cut off inside its last card, and one whose first card has no end tag.
    cut_off = page(2, cards[:2])[:-150]
    assert [c["review_id"] for c in parse_listing_page(cut_cards(cut_off, {"R0"}))[1]] == ["R1"]
    assert cut_cards(cut_off, {"R1"}) == page(2, [cards[0]]).removesuffix("</body></html>")
    unclosed = page(3, [cards[0].removesuffix("</div>\n"), cards[1], cards[2]])
    left = parse_listing_page(cut_cards(unclosed, {"R0", "R2"}))[1]
    assert [(c["review_id"], c["body"]) for c in left] == [("R1", "Great tea & coffee,\ngreat price")]
    assert cut_cards(unclosed, {"R0", "R1", "R2"}).endswith("</body></html>")


def test_erased_reviews_stay_away(spark, tmp_path):
    # Made-up pages of two days; review 1 is asked to be erased after the first day was loaded.
    pages = [listing_page(0, "20240601", "B0A", [2, 1]), listing_page(1, "20240602", "B0A", [3, 2, 1])]
    ws = workspace(spark, tmp_path / "tables", pages, ["B0A"])
    catch_up.catch_up_day(ws, "20240601")
    requests = spark.createDataFrame([("RB0A1",), (None,), ("RB0A1",)], "review_id string")
    after = erase_reviews(ws, requests, f"{tmp_path}/erased")
    assert {tuple(r) for r in erasure_report(ws, after).collect()} == {
        ("pages", "B0A", 2, 3), ("raw", "B0A", 1, 1), ("prep", "B0A", 1, 1), ("lake", "B0A", 1, 1)}
    # A page that comes later shows the review again.
    after.pages = after.pages.unionByName(spark.createDataFrame([listing_page(2, "20240603", "B0A", [4, 3, 2, 1])], after.pages.schema))
    catch_up.catch_up_run_days(after)
    catch_up.recover_missed_reviews(after)
    jobs.insert_if_absent_reviews(after, ws.prep.read())
    assert sorted(r.review_id for r in after.lake.read("reviews").collect()) == ["RB0A2", "RB0A3", "RB0A4"]
    assert after.raw.read().where("review_id = 'RB0A1'").isEmpty()
    # A later erasure keeps the earlier requests.
    again = erase_reviews(after, requests.limit(0), f"{tmp_path}/again")
    assert [r.review_id for r in again.lake.erased().collect()] == ["RB0A1"]
    assert {(r.store, r.n_erased) for r in erasure_report(again, erase_reviews(again, requests, f"{tmp_path}/third")).collect()} == {
        ("pages", 0), ("raw", 0), ("prep", 0), ("lake", 0)}


def test_recovery_reads_cards_from_the_parsed_pages(spark, tmp_path, monkeypatch):
    # Made-up pages with complete and incomplete cards; reviews 1 and 4 were erased, one card has no id.
    whole, no_title = [card(f"R{i}") for i in (1, 2)], [card(f"R{i}", title=None) for i in (3, 4)]
    html = page(5, whole + no_title + [card("").replace('id="" ', "")])
    ws = workspace(spark, tmp_path / "tables", [(*listing_page(i, "20240601", "B0A", [])[:4], html) for i in (0, 1)], ["B0A"])
    spark.createDataFrame([("R1",), ("R4",)], "review_id string").write.parquet(ws.lake.path("erased_reviews"))
    copies = []
    frame = type(ws.pages)
    copy = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, eager=True: copies.append(self.columns) or copy(self, eager))
    assert [(r.review_id, r.run_date) for r in catch_up.recover_missed_reviews(ws).collect()] == [("R2", "20240601")]
    rejected = ws.read_report("rejected_cards", "recovery").select("review_id", "reason").collect()
    assert sorted(map(tuple, rejected), key=str) == [("R3", "missing_title")] * 2 + [(None, "missing_review_id")] * 2
    assert copies and not any("dateline" in columns for columns in copies)


def test_erasing_nothing_and_everything(spark, odd, tmp_path):
    ws = jobs.Workspace.over_snapshot(spark, odd)
    same = erase_reviews(ws, spark.createDataFrame([], "review_id string"), f"{tmp_path}/same")
    assert rows_of(same.pages) == rows_of(ws.pages)
    assert rows_of(same.raw.read()) == rows_of(ws.raw.read())
    assert rows_of(same.prep.read()) == rows_of(ws.prep.read())
    assert rows_of(same.lake.read("reviews")) == rows_of(ws.lake.read("reviews"))
    raw = ws.raw.read().where("review_id is not null")
    emptied = erase_reviews(ws, raw, f"{tmp_path}/emptied").raw.read()
    assert emptied.where("review_id is not null").isEmpty()


def test_cards_are_cut_a_few_pages_at_a_time():
    # Made-up pages; every second one loses its only card.
    card = '<div id="R1" data-hook="review">text</div>'
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(600)), "html": [f"<p>{i}</p>{card}" for i in range(600)],
                                        "_ids": [["R1"] if i % 2 else None for i in range(600)]})
    parts = list(_cut_batches(iter([pages])))
    assert max(part.num_rows for part in parts) <= 256
    assert [row for part in parts for row in part.to_pylist()] == [
        {"page_id": i, "html": f"<p>{i}</p>{'' if i % 2 else card}"} for i in range(600)]
