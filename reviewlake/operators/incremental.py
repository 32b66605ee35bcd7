"""Incremental bookkeeping on the progress ledger.

The ledger has one row per (product, run day, status): 1 raw landed, 2 prep
written, 3 loaded. These operators find the newest batch of each stage, the
site count a product was last loaded at, the batches a stopped run left behind,
and the listing pages a run has to read. "Newest" always means the greatest
date in string order, so the per-product lookups are aggregates of
``max(struct(date, ...))`` rather than sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.text import EIGHT_DIGITS, batch_path, listing_url, pages_needed


def latest_progress(ledger: DataFrame) -> DataFrame:
    """Per (product_id, status): the newest entry's date and site review count."""
    newest = ledger.groupBy("product_id", "status").agg(
        F.max(F.struct("date", "review_count")).alias("_e"))
    return newest.select("product_id", "status",
                         F.col("_e.date").alias("date"),
                         F.col("_e.review_count").alias("review_count"))


def latest_of_status(ledger: DataFrame, status: int) -> DataFrame:
    """(product_id, date, review_count) of each product's newest entry of one status."""
    return (latest_progress(ledger.where(F.col("status") == status))
            .select("product_id", "date", "review_count"))


def baseline_counts(watched: DataFrame, ledger: DataFrame) -> DataFrame:
    """Site count at each watched product's last completed load; 0 for a new product."""
    loaded = latest_of_status(ledger, schemas.STATUS_LOADED)
    return (watched.select("product_id").join(loaded, "product_id", "left")
            .select("product_id",
                    F.coalesce("review_count", F.lit(0)).cast("int").alias("past_review_count")))


def stage_batches(watched: DataFrame, ledger: DataFrame,
                  statuses: tuple[int, ...] = (schemas.STATUS_RAW, schemas.STATUS_PREP)
                  ) -> DataFrame:
    """The batch each watched product would feed to the next stage, per status.

    ``missing`` flags products without any entry of that status.
    """
    wanted = watched.select("product_id",
                            F.explode(F.array(*[F.lit(s) for s in statuses])).alias("status"))
    latest = latest_progress(ledger.where(F.col("status").isin(*statuses)))
    return (wanted.join(latest, ["product_id", "status"], "left")
            .select("product_id", F.col("status").cast("int").alias("status"), "date",
                    "review_count", F.col("date").isNull().alias("missing")))


def _stages_by_day(ledger: DataFrame) -> DataFrame:
    """Per (product_id, date): the count recorded at each of the statuses 1, 2 and 3."""
    valid = ledger.where(F.col("status").isin(1, 2, 3))
    return valid.groupBy("product_id", "date").agg(*[
        F.max(F.when(F.col("status") == s, F.col("review_count"))).alias(f"_c{s}")
        for s in (1, 2, 3)
    ] + [F.max(F.col("status") == s).alias(f"_has{s}") for s in (1, 2, 3)])


def failed_batches(ledger: DataFrame) -> DataFrame:
    """Run days whose batch passed one stage but never reached the next.

    'prep' when status 1 exists without status 2; 'load' when status 2 exists
    without status 3. The count is that of the row that exists.
    """
    d = _stages_by_day(ledger)
    stage = (F.when(F.col("_has1") & ~F.coalesce(F.col("_has2"), F.lit(False)), F.lit("prep"))
             .when(F.col("_has2") & ~F.coalesce(F.col("_has3"), F.lit(False)), F.lit("load")))
    count = F.when(stage == "prep", F.col("_c1")).otherwise(F.col("_c2"))
    return (d.select("product_id", "date", stage.alias("stage"), count.alias("review_count"))
            .where(F.col("stage").isNotNull()))


def pending_batches(ledger: DataFrame, done: int, next_status: int) -> DataFrame:
    """(product_id, date, review_count) of batches with status ``done`` and no ``next_status``."""
    reached = ledger.where(F.col("status") == next_status).select("product_id", "date")
    return (ledger.where(F.col("status") == done)
            .groupBy("product_id", "date").agg(F.min("review_count").alias("review_count"))
            .join(reached, ["product_id", "date"], "left_anti"))


def ledger_count_drops(ledger: DataFrame, status: int = schemas.STATUS_RAW) -> DataFrame:
    """Days on which a product's reported site count fell below its previous entry.

    A product's history has one row per run day, so the per-product window is
    bounded by the number of run days, however many reviews a product has.
    """
    rows = (ledger.where((F.col("status") == status) & F.col("date").rlike(EIGHT_DIGITS))
            .dropDuplicates(["product_id", "date"])
            .select("product_id", "date", "review_count"))
    w = Window.partitionBy("product_id").orderBy("date")
    return (rows.withColumn("prev_count", F.lag("review_count").over(w))
            .where(F.col("review_count") < F.col("prev_count"))
            .select("product_id", "date", "prev_count", "review_count"))


def batch_paths(ledger: DataFrame) -> DataFrame:
    """Object key of each raw (status 1) and prep (status 2) batch in the per-product layout."""
    zone = F.when(F.col("status") == 1, F.lit("raw")).when(F.col("status") == 2, F.lit("prep"))
    ext = F.when(F.col("status") == 1, F.lit("json")).otherwise(F.lit("csv"))
    return (ledger.where(F.col("status").isin(1, 2))
            .select("product_id", "date", "status",
                    batch_path(zone, "product_id", "date", ext).alias("path")))


def select_batches(zone_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of a zone whose (product_id, run_date) is one of ``batches`` (product_id, date)."""
    wanted = batches.select("product_id", F.col("date").alias("run_date"))
    return zone_rows.join(wanted, ["product_id", "run_date"], "left_semi")


def plan_pages(watched_counts: DataFrame) -> DataFrame:
    """Add ``pages``: listing pages covering the new reviews (``now_count`` - ``past_count``)."""
    return watched_counts.withColumn("pages", pages_needed("now_count", "past_count"))


def plan_page_requests(plan: DataFrame, chunk: int = 10000) -> DataFrame:
    """Expand (product_id, pages) into one request per page 1..pages; none when pages <= 0.

    Pages are generated in two steps, chunks of ``chunk`` pages and then the
    pages of each chunk, so a product with a very long backlog is expanded by
    many tasks rather than one array in one task.
    """
    chunks = (plan.where(F.col("pages") > 0)
              .select("product_id", "pages",
                      F.explode(F.sequence(F.lit(0), F.floor((F.col("pages") - 1) / chunk)
                                           .cast("int"))).alias("_chunk"))
              .repartition("product_id", "_chunk"))
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("pages"), (F.col("_chunk") + 1) * chunk)
    return (chunks.select("product_id", F.explode(F.sequence(first, last)).alias("page_no"))
            .select("product_id", F.col("page_no").cast("int").alias("page_no"),
                    listing_url("product_id", "page_no").alias("url")))


def pages_until_empty(requests: DataFrame, page_cards: DataFrame) -> DataFrame:
    """Planned pages before each product's first page without review cards.

    ``page_cards`` has (product_id, page_no, page_id, n_cards) for the stored
    pages; a planned page with no stored page counts as empty. The first empty
    page of each product is an aggregate, so a product with a long backlog of
    pages is not sorted in one task.
    """
    joined = (requests.select("product_id", "page_no")
              .join(page_cards, ["product_id", "page_no"], "left")
              .withColumn("n_cards", F.coalesce(F.col("n_cards"), F.lit(0)).cast("int")))
    stops = (joined.where(F.col("n_cards") == 0)
             .groupBy("product_id").agg(F.min("page_no").alias("_stop")))
    return (joined.join(stops, "product_id", "left")
            .where(F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop")))
            .select("product_id", "page_no", "page_id", "n_cards"))


def stale_watched_products(watched: DataFrame, ledger: DataFrame, run: str) -> DataFrame:
    """Watched products whose newest raw batch (status 1) is older than ``run``, or missing.

    ``days_behind`` counts calendar days from that batch to ``run`` (NULL when
    the product has no batch or the date is malformed).
    """
    latest = latest_of_status(ledger, schemas.STATUS_RAW).select(
        "product_id", F.col("date").alias("last_raw_date"))
    behind = F.datediff(F.to_date(F.lit(run), "yyyyMMdd"),
                        F.when(F.col("last_raw_date").rlike(EIGHT_DIGITS),
                               F.try_to_date(F.col("last_raw_date"), "yyyyMMdd")))
    return (watched.select("product_id").join(latest, "product_id", "left")
            .where(F.col("last_raw_date").isNull() | (F.col("last_raw_date") < F.lit(run)))
            .select("product_id", "last_raw_date", behind.alias("days_behind")))
