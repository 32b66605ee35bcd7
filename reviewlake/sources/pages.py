"""Stored listing pages: URL placement and one parse pass per page.

``parse_pages`` runs the page parser on the executors through ``mapInArrow``:
Arrow batches of (page_id, html) go to Python, and the header fields plus an
array of card structs come back, so everything after the parse is ordinary
DataFrame work. Pages are filtered and pruned to the needed columns before the
parse, since Catalyst cannot push filters through a Python operator.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.html import CARD_FIELDS, HEADER_FIELDS, parse_listing_page
from reviewlake.functions.text import url_page_no, url_product_id
from reviewlake.session import arrow_batches, written

CARD_TYPE = T.StructType(
    [T.StructField("card_pos", T.IntegerType()), T.StructField("review_id", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in CARD_FIELDS])


_ARROW_CARD = pa.struct(
    [("card_pos", pa.int32()), ("review_id", pa.string())]
    + [(f, pa.string()) for f in CARD_FIELDS])
# Arrow types of the page columns that can be carried through the parse.
_ARROW_TYPES = {
    T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
    T.TimestampNTZType: pa.timestamp("us"), T.TimestampType: pa.timestamp("us", tz="UTC"),
}


def read_stored_pages(pages: DataFrame) -> DataFrame:
    """(page_id, product_id, page_no, run_date, fetched_at) of every stored page."""
    return pages.select("page_id", url_product_id("url").alias("product_id"),
                        url_page_no("url").alias("page_no"), "run_date", "fetched_at")


# Pages that a Python worker gets at once; bounds its memory when pages are large.
PAGES_PER_BATCH = 256


def _parse_batches(keep: tuple[str, ...], schema: pa.Schema):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = {f: [] for f in HEADER_FIELDS}
            cards = []
            for html in batch.column("html").to_pylist():
                header, page_cards = parse_listing_page(html)
                for f in HEADER_FIELDS:
                    headers[f].append(header[f])
                cards.append(page_cards)
            arrays = [batch.column(c) for c in keep]
            arrays += [pa.array(headers[f], pa.string()) for f in HEADER_FIELDS]
            arrays.append(pa.array(cards, pa.list_(_ARROW_CARD)))
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)
    return parse


def parse_pages(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The ``keep`` columns plus (product_title, byline, count_text, cards) of each page.

    ``pages`` needs ``html`` and the ``keep`` columns; only those are read. The fields are stored, so
    each page is parsed once. Pages that were stored with these fields instead of their HTML aren't parsed again.
    """
    keep = tuple(keep)
    if "cards" in pages.columns:
        return pages.select(*keep, *HEADER_FIELDS, "cards")
    fields = [pages.schema[c] for c in keep]
    out = T.StructType(fields + [T.StructField(f, T.StringType()) for f in HEADER_FIELDS]
                       + [T.StructField("cards", T.ArrayType(CARD_TYPE))])
    arrow_schema = pa.schema(
        [pa.field(c, _ARROW_TYPES[type(f.dataType)]) for c, f in zip(keep, fields)]
        + [(f, pa.string()) for f in HEADER_FIELDS] + [("cards", pa.list_(_ARROW_CARD))])
    parsed = pages.select(*keep, "html").mapInArrow(_parse_batches(keep, arrow_schema), out)
    with arrow_batches(pages.sparkSession, PAGES_PER_BATCH):
        return written(parsed, "parsed-pages")


def superseded_fetches(pages: DataFrame) -> DataFrame:
    """page_id of every page that a later fetch of the same product page in the same run replaces.

    Of two fetches the later fetched_at wins, then the greater page_id. Only the
    page metadata is read, and the result holds only the re-fetched pages, so
    it is small next to the pages themselves.
    """
    placed = read_stored_pages(pages).where(
        F.col("product_id").isNotNull() & F.col("page_no").isNotNull())
    keys = ["run_date", "product_id", "page_no"]
    best = (placed.groupBy(*keys)
            .agg(F.max(F.struct("fetched_at", "page_id")).alias("_b"),
                 F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(*keys, F.col("_b.page_id").alias("_winner")))
    return (placed.join(best, keys)
            .where(F.col("page_id") != F.col("_winner"))
            .select("page_id"))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Pages without the fetches that a later fetch of the same product page replaced.

    An anti-join against the (few) superseded page ids: adaptive execution
    broadcasts that side when it is measured small, so the HTML is not shuffled.
    """
    return pages.join(superseded_fetches(pages), "page_id", "left_anti")
