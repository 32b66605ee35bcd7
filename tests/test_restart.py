"""Restarts, streams of many files and page oddities, on small rows made up for the tests."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.html import parse_listing_page, render_text
from reviewlake.functions.text import url_product_id
from reviewlake.operators.components import connected_components
from reviewlake.plans import jobs, streams

CARD = '<div data-hook="review" id="{0}"><span data-hook="review-body">{1}</span></div>'


def test_restart_keeps_other_products_of_the_day(spark, sf001):
    ws = jobs.Workspace.over_snapshot(spark, sf001)
    pending = jobs.incremental.pending_batches(ws.lake.read("ledger"), schemas.STATUS_RAW, schemas.STATUS_PREP)
    day = pending.agg(F.max("date")).first()[0]
    ready = ws.prep.read().limit(3).drop("run_date").withColumn("product_id", F.lit("B0PREPARED1"))
    ws.prep.write(ready.withColumn("run_date", F.lit(day)))
    jobs.prepare_pending_raw_batches(ws)
    stored = ws.prep.read_run(day)
    assert stored.where("product_id = 'B0PREPARED1'").count() == 3
    assert stored.where("product_id != 'B0PREPARED1'").count() > 0


def _split(spark, source, target, names, parts):
    """A copy of a tables folder in which some tables are folders of several files."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name.removesuffix(".parquet") in names:
            spark.read.parquet(f"{source}/{name}").repartition(parts).write.parquet(f"{target}/{name}")
        elif os.path.isfile(f"{source}/{name}"):
            shutil.copy(f"{source}/{name}", f"{target}/{name}")
    return str(target)


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path, monkeypatch):
    folder = _split(spark, sf001, tmp_path / "tables", {"prep_reviews", "review_pages"}, 3)
    whole = [run(spark, sf001) for run in (streams.run_stream_prep_to_lake, streams.run_stream_pages_to_raw)]
    # One file at a time: a run day's pages then arrive in several micro-batches.
    defaults = streams.ls.file_stream.__defaults__
    monkeypatch.setattr(streams.ls.file_stream, "__defaults__", (defaults[0], 1))
    split = [run(spark, folder) for run in (streams.run_stream_prep_to_lake, streams.run_stream_pages_to_raw)]
    for a, b in zip(whole, split):
        assert a.count() == b.count() > 0
    assert sorted(map(str, whole[1].collect())) == sorted(map(str, split[1].collect()))


def test_every_candidate_product_is_inserted(spark, sf001):
    ws = jobs.Workspace.over_snapshot(spark, sf001)
    new = spark.createDataFrame([("B0LONG00001", "x", "t" * 201), ("B0NOBRAND01", None, "t")], schemas.PRODUCTS)
    added, findings = jobs.insert_products(ws, new)
    assert added.count() == 2 and findings.count() == 2


def test_daily_run_goes_on_where_it_stopped(spark, sf001):
    ws = jobs.Workspace.over_snapshot(spark, sf001)
    jobs.daily_run(ws, "20240701").collect()

    def state():
        return [ws.raw.read().count(), ws.prep.read().count(), ws.lake.read("reviews").count(), ws.lake.read("ledger").count()]
    before = state()
    assert ws.raw.read_run("20240701").count() > 0
    jobs.daily_run(ws, "20240701").collect()
    assert state() == before


def test_pages_with_odd_markup():
    page = f"<![foo[ x ]]>{CARD.format('R1', 'one')}<script>no</script>{CARD.format('R2', '<style>p</style>two &amp; three')}"
    assert [c["body"] for c in parse_listing_page(page)[1]] == ["one", "two & three"]
    cut = CARD.format("R1", "fish &")[:-13]
    assert parse_listing_page(cut)[1][0]["body"] == "fish &"
    assert parse_listing_page(CARD.format("R1", "<br>hello<br>"))[1][0]["body"] == "hello"
    assert render_text(" a  b ") == "a b"


def test_page_url_needs_the_closing_slash(spark):
    urls = ["https://shop.example/product-reviews/B0X?pageNumber=1", "https://shop.example/product-reviews/B0Y/?x"]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(url_product_id("u").alias("p")).collect()
    assert [r.p for r in rows] == [None, "B0Y"]


def test_long_chains_are_one_component(spark):
    # The least node sits at one end, so plain label passing would need a round for each link.
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (7, 7)], "src long, dst long")
    found = {r.node: r.label for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(201)} | {900: 900, 901: 900}
