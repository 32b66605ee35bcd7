"""Erase reviews at their authors' request, from stored pages, both zones and the lake.

Parquet, JSON and CSV files can't lose single rows, so an erasure writes the four stores anew,
under a folder of its own, and returns a workspace over them. The old stores stay untouched until
the new ones are complete; whoever owns them then deletes them. Gather the requests of
some days into one erasure, since each one costs a full copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.html import cut_cards
from reviewlake.plans.jobs import Workspace
from reviewlake.plans.pages import page_cards
from reviewlake.sources.pages import PAGES_PER_BATCH
from reviewlake.sources.tables import SNAPSHOT_SCHEMAS, Lake
from reviewlake.sources.zones import Zone


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages without the cards named in ``_ids``, a few at a time, so that a worker never holds many copies of them."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_PER_BATCH):
            part = batch.slice(start, PAGES_PER_BATCH)
            html = [page if ids is None else cut_cards(page, set(ids))
                    for page, ids in zip(part.column("html").to_pylist(), part.column("_ids").to_pylist())]
            columns = {c: part.column(c) for c in part.schema.names if c != "_ids"}
            yield pa.RecordBatch.from_pydict(columns | {"html": pa.array(html, columns["html"].type)})


def erase_cards(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored pages without the cards of the requested review_ids."""
    hit = (page_cards(pages).select("page_id", "review_id").join(requests, "review_id", "left_semi")
           .groupBy(F.col("page_id").alias("_page")).agg(F.collect_set("review_id").alias("_ids")))
    return (pages.join(hit, F.col("page_id").eqNullSafe(F.col("_page")), "left")
            .select(*pages.columns, "_ids").mapInArrow(_cut_batches, pages.schema))


def erase_reviews(ws: Workspace, requests: DataFrame, root: str) -> Workspace:
    """Write all stores without the requested reviews under the new folder ``root``.

    ``requests`` holds a review_id per row; ids compare exactly, whatever the product. Rows and
    cards without an id stay. The returned workspace keeps the ids, with those of earlier
    erasures, and all of its extractions and loads leave these reviews out.
    """
    lake = Lake(ws.spark, f"{root}/lake")
    ids, earlier = requests.select("review_id").dropna(), ws.lake.erased()
    ids = ids if earlier is None else ids.unionByName(earlier)
    ids.distinct().write.parquet(lake.path("erased_reviews"))

    erase_cards(ws.pages, lake.erased()).write.parquet(f"{root}/pages")
    new = Workspace(ws.spark, root, lake, Zone(ws.spark, f"{root}/raw", "raw"), Zone(ws.spark, f"{root}/prep", "prep"),
                    ws.watchlist, ws.spark.read.schema(SNAPSHOT_SCHEMAS["review_pages"]).parquet(f"{root}/pages"),
                    ws.short_names)
    new.raw.write(lake.without_erased(ws.raw.read()))
    new.prep.write(lake.without_erased(ws.prep.read()))
    lake.append("reviews", lake.without_erased(ws.lake.read("reviews")))
    for table in ("products", "ledger"):
        lake.append(table, ws.lake.read(table))
    return new


def erasure_report(before: Workspace, after: Workspace) -> DataFrame:
    """(store, product_id, n_erased, n_left) of each product that a store held, counted in the stores themselves."""
    counts = None
    for ws, column in ((before, "n_before"), (after, "n_left")):
        for store, rows in (("pages", page_cards(ws.pages)), ("raw", ws.raw.read()), ("prep", ws.prep.read()),
                            ("lake", ws.lake.read("reviews"))):
            held = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias(column)).withColumn("store", F.lit(store))
            counts = held if counts is None else counts.unionByName(held, allowMissingColumns=True)
    return (counts.groupBy("store", "product_id")
            .agg(F.sum("n_before").alias("n_before"), F.coalesce(F.sum("n_left"), F.lit(0)).cast("long").alias("n_left"))
            .select("store", "product_id", (F.col("n_before") - F.col("n_left")).alias("n_erased"), "n_left"))
