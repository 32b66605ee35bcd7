"""Listing-page parsing and the extraction job on made-up pages."""

import datetime as dt
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F

from reviewlake.functions import html as listing_html
from reviewlake.functions.html import parse_listing_page
from reviewlake.operators import incremental
from reviewlake.plans import jobs
from reviewlake.plans.jobs import Workspace
from reviewlake.sources import pages as stored_pages
from reviewlake.sources.tables import SNAPSHOT_SCHEMAS

URL = "https://shop.example/product-reviews/{pid}/?sortBy=recent&pageNumber={n}"

# A made-up listing page in the shop's markup.
HEADER = """<html><body>
<div class="a-row product-title">Cook's Kettle, 2 L</div>
<div class="a-row product-by-line"><span>by</span><a>Acme</a></div>
<div data-hook="cr-filter-info-review-rating-count">12,345 total ratings, {count} with reviews</div>
"""


def card(rid, country="the United States \U0001F1FA\U0001F1F8", title="Fast, quiet",
         body="Great tea &amp; coffee,<br>great price", hook="review-star-rating"):
    t = f'<a data-hook="review-title"><span>{title}</span></a>' if title is not None else ""
    return f"""<div data-hook="review" id="{rid}" class="a-section review">
  <span class="a-profile-name">Lee, J</span>
  <i data-hook="{hook}"><span>4.0 out of 5 stars</span></i>
  {t}
  <span data-hook="review-date">Reviewed in {country} on March 5, 2023</span>
  <span data-hook="avp-badge">Verified&nbsp;Purchase</span>
  <span data-hook="review-body"><span>
     {body}
  </span></span>
</div>
"""


def page(count, cards, cut=None):
    html = HEADER.format(count=count) + "".join(cards) + "</body></html>"
    return html[:cut] if cut else html


def test_parse_renders_text_like_a_browser():
    header, cards = parse_listing_page(page("1,234", [card("R1A")]))
    assert header == {"product_title": "Cook's Kettle, 2 L", "byline": "byAcme",
                      "count_text": "12,345 total ratings, 1,234 with reviews"}
    assert len(cards) == 1
    c = cards[0]
    assert (c["review_id"], c["name"], c["rating"], c["title"]) == (
        "R1A", "Lee, J", "4.0 out of 5 stars", "Fast, quiet")
    assert c["dateline"] == "Reviewed in the United States \U0001F1FA\U0001F1F8 on March 5, 2023"
    assert c["other"] is None and c["verified"] == "Verified Purchase"
    assert c["body"] == "Great tea & coffee,\ngreat price"


def test_only_unusual_tags_need_the_standard_parser(monkeypatch):
    left = []
    standard = HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: left.append(self.rawdata[i:i + 7]) or standard(self, i))
    _header, cards = parse_listing_page(page(2, [card("R1"), "<!-- ad --><script>if (a<b) {}</script><p class=x>", card("R2")]))
    assert [c["review_id"] for c in cards] == ["R1", "R2"]
    assert left == ["<script", "<p clas"]


def test_repeated_tags_are_looked_up_once(monkeypatch):
    looked_up = []
    contents = listing_html._contents
    monkeypatch.setattr(listing_html, "_contents", lambda tag, attrs: looked_up.append((tag, *attrs)) or contents(tag, attrs))
    listing_html._plain_contents.cache_clear()
    # Made-up cards; the second has no end tag, so the third lies inside it, and the last two have the same id.
    cards = [card("R1"), card("R2", body="a\x1c \xa0b <br> c").removesuffix("</div>\n"), card("R3", title=None), card("R3", title="")]
    _header, found = parse_listing_page(page(4, cards))
    assert [(c["review_id"], c["title"], c["body"]) for c in found] == [
        ("R1", "Fast, quiet", "Great tea & coffee,\ngreat price"), ("R2", "Fast, quiet", "a b \n c"),
        ("R3", None, "Great tea & coffee,\ngreat price"), ("R3", "", "Great tea & coffee,\ngreat price")]
    assert len(looked_up) == len(set(looked_up))


def test_runs_of_plain_tags_read_like_single_tags():
    # Made-up, partly broken markup, put into every part of a card.
    odd = ["a &lt b < c &amp;&nbsp;d", "<br>", "<BR/>", "</br>", "<!-- <div> -->", "<![CDATA[x]]>", "<?x?>", "</>", "<3", "&#x41",
           "<script>'</span>' <b</script>", "<title><i></title>", "<textarea></div></textarea>", "<script/>x", "</script>", "<p hidden>",
           "<div data-hook='review' id>", '<DIV Data-Hook="review" ID="">', '<div id="a&amp;b" id="c" data-hook="review"/>',
           '<div id="R>1"\n data-hook = "review">', '<div data-hook="review"id="R1">', "<span class=a-profile-name>", "<i x='\"'>",
           '<div\xa0data-hook="review">', '<a-b c="d">', "</a-b>", "</div x>", "</div/>", "</ div>", "</SPAN >", "</a>", "<i", '<a b="', "\x00"]

    def one_by_one(html):
        parser = listing_html._ListingPageParser()
        parser.feed(html)
        parser.finish()
        return parser.header, parser.cards

    whole = page(1, [card("R1"), card("R2")])
    places = [m.start() for m in re.finditer("<|(?<=>)", whole)]
    for i, place in enumerate(places):
        for k, part in enumerate(odd):
            html = whole[:place] + part + odd[(i + k * k) % len(odd)] + whole[place:]
            assert parse_listing_page(html) == one_by_one(html), html


def test_parse_survives_broken_and_cut_pages():
    assert parse_listing_page("<div><span>robot check</div>") == (
        {"product_title": None, "byline": None, "count_text": None}, [])
    assert parse_listing_page(None)[1] == []
    html = page("5", [card("R1"), card("R2", hook="cmps-review-star-rating"), card("R3")])
    cut_at = html.index('id="R3"') + 40
    _, cards = parse_listing_page(html[:cut_at])
    assert [c["review_id"] for c in cards] == ["R1", "R2", "R3"]
    assert cards[1]["rating"] == "4.0 out of 5 stars"
    assert cards[2]["body"] is None


def test_pages_until_empty_stops_at_first_empty_page(spark):
    # Planned pages with 10, 10 (all foreign), 0 and 10 cards keep pages 1 and 2.
    requests = spark.createDataFrame([("B1", n) for n in (1, 2, 3, 4)],
                                     "product_id STRING, page_no INT")
    counts = spark.createDataFrame([("B1", 1, 11, 10), ("B1", 2, 12, 10), ("B1", 3, 13, 0),
                                    ("B1", 4, 14, 10)],
                                   "product_id STRING, page_no INT, page_id LONG, n_cards INT")
    got = incremental.pages_until_empty(requests, counts).orderBy("page_no").collect()
    assert [r.page_no for r in got] == [1, 2]
    missing = counts.where("page_no <> 2")
    got = incremental.pages_until_empty(requests, missing).collect()
    assert [r.page_no for r in got] == [1]


def _snapshot(spark, folder, pages):
    """Write a tiny made-up snapshot folder: one watched product with a loaded history."""
    s = SNAPSHOT_SCHEMAS
    empty_raw = []
    tables = {
        "watchlist": [(1, "B0TEST0001  \r"), (2, "   "), (3, "B0TEST0001")],
        "products": [],
        "short_names": [("B0TEST0001", "Kettle")],
        "ledger": [("B0TEST0001", "20240601", 20, 1), ("B0TEST0001", "20240601", 20, 2),
                   ("B0TEST0001", "20240601", 20, 3)],
        "reviews": [("B0TEST0001", "ROLD", "Ann", 5, "Old", "United States", "20240101", None,
                     True, "old review body")],
        "raw_reviews": empty_raw,
        "prep_reviews": [],
        "review_pages": pages,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, s[name]).write.parquet(f"{folder}/{name}.parquet")


def test_two_day_run_and_replay(spark, tmp_path):
    pid = "B0TEST0001"
    t1 = dt.datetime(2024, 7, 1, 9, 0)
    pages = [
        # Run 1: 34 reviews on the site, 20 loaded: pages 1-2 planned.
        (1, URL.format(pid=pid, n=1), "20240701", t1,
         page("34", [card(f"R{i:02d}") for i in range(9)] + [card("RES", country="Spain")])),
        (2, URL.format(pid=pid, n=2), "20240701", t1,
         page("34", [card("R10"), card("R11", title=None)])),
        # A page past the plan is never read.
        (3, URL.format(pid=pid, n=3), "20240701", t1, page("34", [card("R99")])),
        # Run 2: the same first page fetched twice; the later fetch wins.
        (4, URL.format(pid=pid, n=1), "20240702", t1, page("34", [card("RX1")])),
        (5, URL.format(pid=pid, n=1), "20240702", t1 + dt.timedelta(minutes=5),
         page("35", [card("R12"), card("R00")])),
    ]
    folder = str(tmp_path / "snapshot")
    _snapshot(spark, folder, pages)
    ws = Workspace.over_snapshot(spark, folder, root=str(tmp_path / "ws"))

    day1 = jobs.ingest_listing_pages(ws, "20240701")
    ids = sorted(r.review_id for r in day1.raw.collect())
    assert ids == [f"R{i:02d}" for i in range(9)] + ["R10"]
    assert [r.reason for r in day1.rejected_cards.collect()] == ["missing_title"]
    assert [(r.product_id, r.brand, r.title) for r in day1.new_products.collect()] == [
        (pid, "Acme", "Cooks Kettle, 2 L")]
    prep = jobs.prepare_raw_batches(ws, "20240701")
    assert prep.prep.count() == 10
    load = jobs.load_prep_batches(ws, "20240701")
    assert load.inserted.count() == 10
    body = ws.lake.read("reviews").where(F.col("review_id") == "R00").first().body
    assert body == "Great tea & coffee\ngreat price"

    # Run 2: the site count moved from 34 to 35 against 34 loaded: one page.
    day2 = jobs.ingest_listing_pages(ws, "20240702")
    assert sorted(r.review_id for r in day2.raw.collect()) == ["R00", "R12"]
    jobs.prepare_raw_batches(ws, "20240702")
    assert [r.review_id for r in jobs.load_prep_batches(ws, "20240702").inserted.collect()] == [
        "R12"]
    ledger = sorted((r.date, r.status, r.review_count) for r in ws.lake.read("ledger").collect())
    assert ledger[-3:] == [("20240702", 1, 35), ("20240702", 2, 35), ("20240702", 3, 35)]

    # Replaying the whole day changes nothing.
    before = {n: sorted(map(tuple, ws.lake.read(n).collect())) for n in ("reviews", "products",
                                                                        "ledger")}
    jobs.daily_run(ws, "20240702").collect()
    after = {n: sorted(map(tuple, ws.lake.read(n).collect())) for n in ("reviews", "products",
                                                                       "ledger")}
    assert before == after


def test_card_counts_agree_with_a_tag_scan(spark, sf01):
    import re

    import duckdb

    from reviewlake.plans import pages as p
    opening = re.compile(r"<div\b[^<>]*\bdata-hook=\"review\"[^<>]*>")
    want = {}
    for page_id, html in duckdb.sql(
            f"SELECT page_id, html FROM '{sf01}/review_pages.parquet'").fetchall():
        n = len(opening.findall(html or ""))
        if n:
            want[page_id] = n
    got = {}
    for r in p.run_explode_review_cards(spark, sf01).collect():
        got[r.page_id] = max(got.get(r.page_id, 0), r.card_pos)
    assert got == want


def test_extract_reviews_quarantines_incomplete_cards(spark, sf01, tmp_path):
    from reviewlake.plans import pages as p
    quarantine = str(tmp_path / "rejected")
    raw = p.run_extract_reviews(spark, sf01, quarantine=quarantine)
    cards = p.run_explode_review_cards(spark, sf01)
    rejected = spark.read.parquet(quarantine)
    assert raw.count() + rejected.count() == cards.count()
    assert rejected.where("reason IS NULL").count() == 0
    assert {r.reason for r in rejected.collect()} <= {
        "missing_review_id", "missing_name", "missing_rating", "missing_title", "missing_body",
        "dateline_not_two_parts"}


def test_page_headers_agree_with_the_products_table(spark, sf01):
    from reviewlake.plans import pages as p
    info = p.run_extract_product_info(spark, sf01)
    products = spark.read.parquet(f"{sf01}/products.parquet")
    matched = info.join(products.select("product_id"), "product_id", "left_semi")
    assert matched.count() > 50
    assert matched.where("review_count IS NULL OR brand IS NULL").count() == 0
    assert p.run_product_header_drift(spark, sf01).count() == 0


def test_the_parser_gets_few_pages_at_once(spark, monkeypatch):
    def count_rows(keep, schema):
        def count(batches):
            for batch in batches:
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([str(n)] * n), *(pa.nulls(n, f.type) for f in list(schema)[2:])], schema=schema)
        return count

    monkeypatch.setattr(stored_pages, "_parse_batches", count_rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = stored_pages.parse_pages(spark.range(0, 600, 1, 1).selectExpr("id AS page_id", "'' AS html")).collect()
    assert len(found) == 600 and {int(r.product_title) for r in found} == {256, 600 - 2 * 256}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
