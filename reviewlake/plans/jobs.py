"""The daily jobs: extract pages to the raw zone, prepare, load, publish and test.

Each job is a plain function over a ``Workspace`` (the lake tables, the raw and
prep zones, and folders for quarantined rows and reports). Jobs hold no
scheduling logic; any scheduler can call them in order. Every job is safe to
rerun: zone partitions are replaced, and lake and ledger writes are
insert-if-absent, with the data written before the ledger row that records it.

The ``run_*`` functions take a SparkSession and a folder of snapshot tables,
start a fresh workspace on top of that snapshot (nothing is copied) under the
session's shared folder, run the job, and return what it produced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.text import split_dateline, strip_apostrophes
from reviewlake.operators import cleaning, extraction, incremental, marts, merge, quality
from reviewlake.plans.checks import dashboard_marts
from reviewlake.plans.pages import DEFAULT_RUN, placed_pages, run_pages
from reviewlake.session import scratch_path
from reviewlake.sources.pages import parse_pages
from reviewlake.sources.tables import Lake, Tables, clean_watchlist, path_is_missing
from reviewlake.sources.zones import Zone


@dataclass
class Workspace:
    """Where the jobs read and write: lake tables, zones, quarantine and reports."""

    spark: SparkSession
    root: str
    lake: Lake
    raw: Zone
    prep: Zone
    watchlist: DataFrame
    pages: DataFrame
    short_names: DataFrame

    @classmethod
    def over_snapshot(cls, spark: SparkSession, tables_dir: str,
                      root: str | None = None) -> "Workspace":
        """A workspace whose lake and zones start from the tables in ``tables_dir``."""
        root = root or scratch_path(spark, "workspace")
        t = Tables(spark, tables_dir)
        lake = Lake(spark, f"{root}/lake", seed=t)
        return cls(spark, root, lake,
                   Zone(spark, f"{root}/raw", "raw", seed=t.raw_reviews),
                   Zone(spark, f"{root}/prep", "prep", seed=t.prep_reviews),
                   t.watchlist, t.review_pages, t.short_names)

    def watched(self) -> DataFrame:
        return clean_watchlist(self.watchlist)

    def report(self, name: str, run: str, df: DataFrame) -> str:
        """Write a report or quarantine table for one run (replacing a rerun's)."""
        path = f"{self.root}/reports/{name}/run={run}"
        df.write.mode("overwrite").parquet(path)
        return path

    def read_report(self, name: str, run: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/reports/{name}/run={run}")


def _materialise(df: DataFrame) -> DataFrame:
    """Freeze a result before the tables it was computed from change."""
    return df.checkpoint(eager=True)


def record_progress(ws: Workspace, entries: DataFrame) -> DataFrame:
    """Append ledger entries whose (product_id, date, status) is not recorded yet.

    Entries that break a length limit are recorded too: without them, a product with a long
    id would never get a baseline, and each run would read all of its pages again. Returns the rows appended.
    """
    rows = _materialise(merge.new_ledger_rows(entries, ws.lake.read("ledger")))
    ws.lake.append("ledger", rows)
    return rows


def insert_products(ws: Workspace, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append candidate products the lake lacks.

    Returns (rows appended, candidates that break a limit). The latter are
    findings: they are appended too, since their reviews need a product.
    """
    _within, findings = quality.split_constraint_violations(
        candidates, schemas.PRODUCT_LIMITS, schemas.PRODUCT_NOT_NULL)
    new = _materialise(merge.new_products(candidates, ws.lake.read("products")))
    ws.lake.append("products", new)
    return new, findings


# --- extract ---------------------------------------------------------------------------

@dataclass
class IngestResult:
    raw: DataFrame
    new_products: DataFrame
    ledger_rows: DataFrame
    rejected_cards: DataFrame
    rejected_pages: DataFrame
    site_counts: DataFrame | None = None  # (product_id, review_count) of the run's page 1


def _keep_others(zone: Zone, run: str, rows: DataFrame, products: DataFrame | None) -> DataFrame:
    """``rows``, with what the run day already holds of products that a partial run leaves alone."""
    if products is None:
        return rows
    return rows.unionByName(_materialise(zone.read_run(run).join(products, "product_id", "left_anti").select(rows.columns)))


def ingest_listing_pages(ws: Workspace, run: str, country: str | None = "United States",
                         products: DataFrame | None = None) -> IngestResult:
    """Extract the run's new reviews of every watched product into the raw zone.

    Pages are placed by URL (a re-fetch replaces the earlier fetch) and parsed
    once. Page 1 gives the site count; the pages planned from the count gain
    since the last load are read up to the first missing or empty page. Cards
    of the chosen country with all fields become raw reviews; incomplete cards
    and unusable page-1s are quarantined. New products and a status-1 ledger
    entry per product are recorded after the raw zone is written. With ``products``,
    only those (watched ones) are extracted, and the run day keeps its rows of all others.
    """
    ws.lake.init()
    watched = ws.watched() if products is None else products
    pages = placed_pages(run_pages(ws.pages, run)).join(watched, "product_id", "left_semi")
    parsed = parse_pages(pages, keep=("page_id", "product_id", "page_no", "run_date", "fetched_at"))

    first = parsed.where(F.col("page_no") == 1)
    headers = extraction.product_headers(first, "page_id", "product_id", "run_date",
                                         "fetched_at")
    counted = headers.where(F.col("review_count").isNotNull())
    rejected_pages = (first.join(counted.select("page_id"), "page_id", "left_anti")
                      .select("page_id", "product_id", "run_date",
                              F.lit("page1_without_header_or_count").alias("reason")))

    past = incremental.baseline_counts(watched, ws.lake.read("ledger"))
    # One row per watched product: small, and used for the page requests and
    # for the ledger entries.
    plan = _materialise(incremental.plan_pages(
        counted.select("product_id", F.col("review_count").alias("now_count"))
        .join(past.withColumnRenamed("past_review_count", "past_count"), "product_id")))
    requests = incremental.plan_page_requests(plan)
    card_counts = parsed.select("product_id", "page_no", "page_id",
                                F.size("cards").cast("int").alias("n_cards"))
    kept = incremental.pages_until_empty(requests, card_counts)

    cards = _materialise(ws.lake.without_erased(extraction.explode_review_cards(
        parsed.join(kept.select("page_id"), "page_id", "left_semi"), "page_id", "product_id")))
    dated = cards.where(split_dateline("dateline").isNotNull())
    bad_dateline = (cards.where(split_dateline("dateline").isNull())
                    .withColumn("reason", F.lit("dateline_not_two_parts")))
    if country is not None:
        dated = dated.where(split_dateline("dateline")[0].contains(country))
    raw, incomplete = extraction.cards_to_raw(dated, "product_id")
    raw = raw.withColumn("run_date", F.lit(run))
    rejected_cards = incomplete.unionByName(bad_dateline)

    ws.raw.write_run(_keep_others(ws.raw, run, raw, products), run)
    ws.report("rejected_cards", run, rejected_cards)
    ws.report("rejected_pages", run, rejected_pages)

    candidates = extraction.header_products(extraction.latest_header_per_product(counted))
    new_products, bad_products = insert_products(ws, candidates)
    ws.report("rejected_products", run, bad_products)
    entries = plan.select(
        "product_id", F.lit(run).alias("date"), F.col("now_count").alias("review_count"),
        F.lit(schemas.STATUS_RAW).alias("status"))
    ledger_rows = record_progress(ws, entries)
    _within, over_limit = quality.split_constraint_violations(
        entries, schemas.LEDGER_LIMITS, schemas.LEDGER_NOT_NULL)
    ws.report("ledger_over_limit", run, over_limit)
    return IngestResult(ws.raw.read_run(run), new_products, ledger_rows,
                        ws.read_report("rejected_cards", run),
                        ws.read_report("rejected_pages", run),
                        plan.select("product_id", F.col("now_count").alias("review_count")))


# --- prepare ---------------------------------------------------------------------------

@dataclass
class PrepareResult:
    prep: DataFrame
    violations: DataFrame
    rejected: DataFrame
    ledger_rows: DataFrame
    missing_products: DataFrame


def clean_batches(raw_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) cleaned rows; the batch is read and cleaned once."""
    cleaned = _materialise(cleaning.sanitize_reviews(raw_rows))
    return cleaning.split_unparsed(cleaned)


class RejectedRows(ValueError):
    """Raised by a strict job when rows would be quarantined; nothing has been written."""


def _refuse_rejects(rejected: DataFrame, strict: bool, what: str) -> None:
    if strict and rejected.limit(1).count():
        raise RejectedRows(f"{what}: some rows would be quarantined; nothing was written")


def prepare_raw_batches(ws: Workspace, run: str, strict: bool = False,
                        products: DataFrame | None = None) -> PrepareResult:
    """Clean each watched product's newest raw batch into the prep zone (run day ``run``).

    Every row is cleaned; rows whose rating or date do not parse are
    quarantined (with ``strict``, the job stops before writing anything). The
    row-model violations of the written rows are reported without dropping
    any. Every batch, empty ones included, gets a status-2 ledger entry with
    the batch's site count. With ``products``, only those (watched ones) are prepared,
    and the run day keeps its rows of all others.
    """
    watched = ws.watched() if products is None else products
    ledger = ws.lake.read("ledger").join(watched, "product_id", "left_semi")
    batches = incremental.latest_of_status(ledger, schemas.STATUS_RAW)
    missing = watched.join(batches, "product_id", "left_anti")
    rows = incremental.select_batches(ws.raw.read(), batches)
    accepted, rejected = clean_batches(rows)
    _refuse_rejects(rejected, strict, "prepare")
    accepted = accepted.withColumn("run_date", F.lit(run))

    ws.prep.write_run(_keep_others(ws.prep, run, accepted, products), run)
    written = ws.prep.read_run(run)
    ws.report("validation", run, quality.validate_reviews(written))
    ws.report("rejected_raw", run, rejected)
    ws.report("missing_raw_batches", run, missing)
    ledger_rows = record_progress(ws, batches.select(
        "product_id", F.lit(run).alias("date"), "review_count",
        F.lit(schemas.STATUS_PREP).alias("status")))
    return PrepareResult(written, ws.read_report("validation", run),
                         ws.read_report("rejected_raw", run), ledger_rows,
                         ws.read_report("missing_raw_batches", run))


def prepare_pending_raw_batches(ws: Workspace, tag: str = "pending") -> PrepareResult:
    """Restart: clean every raw batch with status 1 and no status 2 into the prep zone.

    Each batch keeps its own run day; each gets its status-2 entry. Batches of
    other products that the zone already holds for those days stay.
    """
    pending = incremental.pending_batches(ws.lake.read("ledger"), schemas.STATUS_RAW,
                                          schemas.STATUS_PREP)
    pending = _materialise(pending)
    rows = incremental.select_batches(ws.raw.read(), pending)
    accepted, rejected = clean_batches(rows)
    batches = pending.select("product_id", F.col("date").alias("run_date"))
    others = _materialise(ws.prep.read().join(batches.select("run_date").distinct(), "run_date", "left_semi")
                          .join(batches, ["product_id", "run_date"], "left_anti"))
    ws.prep.write(accepted.unionByName(others))
    ws.report("rejected_raw", tag, rejected)
    ws.report("validation", tag, quality.validate_reviews(accepted))
    ledger_rows = record_progress(ws, pending.select(
        "product_id", "date", "review_count", F.lit(schemas.STATUS_PREP).alias("status")))
    return PrepareResult(accepted, ws.read_report("validation", tag),
                         ws.read_report("rejected_raw", tag), ledger_rows,
                         ws.spark.createDataFrame([], "product_id STRING"))


# --- load ------------------------------------------------------------------------------

@dataclass
class LoadResult:
    inserted: DataFrame
    rejected: DataFrame
    ledger_rows: DataFrame
    missing_products: DataFrame


def insert_reviews(ws: Workspace, rows: DataFrame, by_run_date: bool,
                    strict: bool = False) -> tuple[DataFrame, DataFrame]:
    # The batch is selected from the zone once; accepted and rejected rows both
    # come from that copy.
    accepted, rejected = quality.split_constraint_violations(_materialise(ws.lake.without_erased(rows)))
    _refuse_rejects(rejected, strict, "load")
    new = _materialise(merge.new_reviews(accepted, ws.lake.read("reviews"), by_run_date)
                       .select(*schemas.REVIEW_COLUMNS))
    ws.lake.append("reviews", new)
    return new, rejected


def load_prep_batches(ws: Workspace, run: str, strict: bool = False,
                      products: DataFrame | None = None) -> LoadResult:
    """Insert each watched product's newest prep batch into the lake, first write wins.

    Rows breaking a NOT NULL or length limit are quarantined with the failed
    rules (with ``strict``, the job stops before writing anything instead).
    Status 3 is recorded per batch after the data is written. With ``products``, only those
    (watched ones) are loaded.
    """
    watched = ws.watched() if products is None else products
    ledger = ws.lake.read("ledger").join(watched, "product_id", "left_semi")
    batches = _materialise(incremental.latest_of_status(ledger, schemas.STATUS_PREP))
    missing = watched.join(batches, "product_id", "left_anti")
    rows = incremental.select_batches(ws.prep.read(), batches)
    new, rejected = insert_reviews(ws, rows, by_run_date=False, strict=strict)
    ws.report("rejected_prep", run, rejected)
    ws.report("missing_prep_batches", run, missing)
    ledger_rows = record_progress(ws, batches.select(
        "product_id", F.lit(run).alias("date"), "review_count",
        F.lit(schemas.STATUS_LOADED).alias("status")))
    return LoadResult(new, ws.read_report("rejected_prep", run), ledger_rows,
                      ws.read_report("missing_prep_batches", run))


def load_pending_prep_batches(ws: Workspace, tag: str = "pending") -> LoadResult:
    """Restart: load every prep batch with status 2 and no status 3, oldest first.

    Of several accepted rows of one key, the earliest run day wins. Each
    pending batch gets its status-3 entry, dated with the batch's own day.
    """
    pending = _materialise(incremental.pending_batches(
        ws.lake.read("ledger"), schemas.STATUS_PREP, schemas.STATUS_LOADED))
    rows = incremental.select_batches(ws.prep.read(), pending)
    new, rejected = insert_reviews(ws, rows, by_run_date=True)
    ws.report("rejected_prep", tag, rejected)
    ledger_rows = record_progress(ws, pending.select(
        "product_id", "date", "review_count", F.lit(schemas.STATUS_LOADED).alias("status")))
    return LoadResult(new, ws.read_report("rejected_prep", tag), ledger_rows,
                      ws.spark.createDataFrame([], "product_id STRING"))


def insert_if_absent_reviews(ws: Workspace, rows: DataFrame) -> DataFrame:
    """Merge prep rows into the lake reviews: keys the lake lacks, earliest run day first."""
    new = _materialise(merge.new_reviews(ws.lake.without_erased(rows), ws.lake.read("reviews"), by_run_date=True)
                       .select(*schemas.REVIEW_COLUMNS))
    ws.lake.append("reviews", new)
    return new


# --- products --------------------------------------------------------------------------

def insert_new_products(ws: Workspace, run: str) -> tuple[DataFrame, DataFrame]:
    """Add products from the run's page-1 headers that the lake lacks.

    Returns (products after the insert, headers lacking a title, byline or count).
    """
    first = placed_pages(run_pages(ws.pages, run)).where(F.col("page_no") == 1)
    parsed = parse_pages(first, keep=("page_id", "product_id", "run_date", "fetched_at"))
    headers = extraction.product_headers(parsed, "page_id", "product_id", "run_date",
                                         "fetched_at")
    incomplete = (parsed.join(headers.select("page_id"), "page_id", "left_anti")
                  .select("page_id", "product_id", "run_date",
                          F.lit("header_incomplete").alias("reason")))
    candidates = extraction.header_products(extraction.latest_header_per_product(headers))
    _new, bad_products = insert_products(ws, candidates)
    ws.report("rejected_products", run, bad_products)
    ws.report("incomplete_headers", run, incomplete)
    return ws.lake.read("products"), ws.read_report("incomplete_headers", run)


def backfill_missing_products(ws: Workspace, tag: str = "backfill"
                              ) -> tuple[DataFrame, DataFrame]:
    """Add products of orphan reviews from any stored page-1 header.

    Returns (products added, orphan ids that remain without a product).
    """
    products = ws.lake.read("products")
    orphans = (ws.lake.read("reviews").select("product_id").distinct()
               .join(products.select("product_id"), "product_id", "left_anti"))
    orphans = _materialise(orphans)
    first = (placed_pages(ws.pages).where(F.col("page_no") == 1)
             .join(orphans, "product_id", "left_semi"))
    headers = extraction.product_headers(
        parse_pages(first, keep=("page_id", "product_id", "run_date", "fetched_at")),
        "page_id", "product_id", "run_date", "fetched_at")
    cleaned = (headers.select("page_id", "product_id", "fetched_at",
                              strip_apostrophes("brand").alias("brand"),
                              strip_apostrophes("title").alias("title"),
                              "review_count")
               .where(F.col("brand").isNotNull() & F.col("title").isNotNull()))
    best = extraction.latest_header_per_product(cleaned).select("product_id", "brand", "title")
    added, _over_limits = insert_products(ws, best)
    remaining = orphans.join(added.select("product_id"), "product_id", "left_anti")
    ws.report("remaining_orphans", tag, remaining)
    return added, ws.read_report("remaining_orphans", tag)


# --- terms mart --------------------------------------------------------------------------

def refresh_terms(ws: Workspace, inserted: DataFrame | None = None) -> DataFrame:
    """Bring the stored (product_id, word, w_count) up to date after ``inserted`` reviews were loaded.

    Reviews are never changed or removed, so their number tells which of them a stored
    version covers. If one covers all but the inserted reviews, only those are
    tokenised; otherwise, as on the first run or after a refresh that was left out, the whole lake is.
    """
    total = ws.lake.read("reviews").count()
    known = total - (0 if inserted is None else inserted.count())
    folder = f"{ws.root}/marts/term_counts"
    try:
        counts = ws.spark.read.parquet(f"{folder}/reviews={known}")
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        counts = marts.term_counts(ws.lake.read("reviews"))
    else:
        if known == total:
            return counts
        counts = marts.merge_term_counts(counts, marts.term_counts(inserted))
    counts.write.mode("overwrite").parquet(f"{folder}/reviews={total}")
    return ws.spark.read.parquet(f"{folder}/reviews={total}")


# --- publish and test ------------------------------------------------------------------

def publish_dashboard_marts(ws: Workspace, materialize: bool = False,
                            prefix: str = "") -> DataFrame:
    """Publish the two staging models and six marts by name.

    Views by default; with ``materialize`` each is written as a Parquet table
    under the workspace and the view reads that table. Returns (name, kind,
    rows) of what was published.
    """
    reviews, products = ws.lake.read("reviews"), ws.lake.read("products")
    objects = {
        "stg__reviews": marts.stage_reviews(reviews),
        "stg__products": marts.stage_products(products),
        **dashboard_marts(reviews, products, ws.short_names),
    }
    summary = []
    for name, df in objects.items():
        if materialize:
            path = f"{ws.root}/warehouse/{name}"
            df.write.mode("overwrite").parquet(path)
            df = ws.spark.read.parquet(path)
        df.createOrReplaceTempView(prefix + name)
        summary.append((prefix + name, "table" if materialize else "view"))
    counted = [ws.spark.table(n).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(n).alias("name"), F.lit(k).alias("kind"), "rows")
               for n, k in summary]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def _still_open(ws: Workspace, run: str, status: int) -> DataFrame:
    """Watched products that have not reached ``status`` on the run day."""
    reached = ws.lake.read("ledger").where(
        (F.col("date") == run) & F.col("status").isin(*schemas.STATUSES) & (F.col("status") >= status))
    return _materialise(ws.watched().join(reached, "product_id", "left_anti"))


def daily_run(ws: Workspace, run: str) -> DataFrame:
    """Extract, prepare, load, publish and test one run day; safe to rerun.

    Each step takes the watched products for which the ledger doesn't record it on the run
    day yet, so a rerun does what is missing and leaves the rest as it is. The data tests
    read the marts as published. Returns one row per step with the rows it produced,
    followed by the tests.
    """
    none = ws.spark.createDataFrame([], "product_id STRING")
    todo = _still_open(ws, run, schemas.STATUS_RAW)
    ingest = IngestResult(ws.raw.read_run(run), none, none, none, none) if todo.isEmpty() else (
        ingest_listing_pages(ws, run, products=todo))
    todo = _still_open(ws, run, schemas.STATUS_PREP)
    prep = PrepareResult(ws.prep.read_run(run), none, none, none, none) if todo.isEmpty() else (
        prepare_raw_batches(ws, run, products=todo))
    todo = _still_open(ws, run, schemas.STATUS_LOADED)
    load = LoadResult(none, none, none, none) if todo.isEmpty() else load_prep_batches(ws, run, products=todo)
    prefix = f"run_{run}_"
    published = publish_dashboard_marts(ws, materialize=True, prefix=prefix)
    tests = quality.quality_report(ws.lake.read("reviews"), ws.lake.read("products"),
                                   {name: ws.spark.table(prefix + name) for name in schemas.MARTS})
    steps = [
        ("extract_raw_reviews", ingest.raw), ("extract_new_products", ingest.new_products),
        ("extract_ledger_rows", ingest.ledger_rows), ("prepare_prep_rows", prep.prep),
        ("prepare_rejected_rows", prep.rejected), ("prepare_ledger_rows", prep.ledger_rows),
        ("load_inserted_reviews", load.inserted), ("load_rejected_rows", load.rejected),
        ("load_ledger_rows", load.ledger_rows),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("step"), "rows", F.lit(None).cast("boolean").alias("passed"))
        for name, df in steps]
    counts.append(published.select(F.concat(F.lit("publish_"), "name").alias("step"), "rows",
                                   F.lit(None).cast("boolean").alias("passed")))
    counts.append(tests.select(F.concat(F.lit("test_"), "test").alias("step"),
                               F.col("failures").alias("rows"), "passed"))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


# Reports a run leaves behind, each with the column that says why a row is there.
QUARANTINE_REPORTS = [
    ("rejected_pages", "reason"), ("rejected_cards", "reason"),
    ("rejected_products", "failed_rules"), ("ledger_over_limit", "failed_rules"), ("rejected_raw", "reason"),
    ("validation", "rule"), ("rejected_prep", "failed_rules"),
    ("missing_raw_batches", None), ("missing_prep_batches", None),
]


def quarantine_summary(ws: Workspace, run: str) -> DataFrame:
    """Rows each report of one run holds, per reason: (report, reason, rows).

    A row failing several limits counts once under each; missing batches count
    under the reason 'no_batch'. Reports the run did not write are left out.
    """
    parts = []
    for name, why in QUARANTINE_REPORTS:
        try:
            df = ws.read_report(name, run)
        except AnalysisException as error:
            if not path_is_missing(error):
                raise
            continue
        if why is None:
            reason = F.lit("no_batch")
        elif why == "failed_rules":
            reason = F.explode(why)
        else:
            reason = F.col(why)
        parts.append(df.select(F.lit(name).alias("report"), reason.alias("reason"))
                     .groupBy("report", "reason").agg(F.count(F.lit(1)).alias("rows")))
    if not parts:
        return ws.spark.createDataFrame([], "report STRING, reason STRING, rows BIGINT")
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


# --- runnable over a snapshot folder ---------------------------------------------------

def run_ingest_listing_pages(spark: SparkSession, tables_dir: str,
                             run: str = DEFAULT_RUN) -> DataFrame:
    return ingest_listing_pages(Workspace.over_snapshot(spark, tables_dir), run).raw


def run_prepare_raw_batches(spark: SparkSession, tables_dir: str,
                            run: str = DEFAULT_RUN) -> DataFrame:
    return prepare_raw_batches(Workspace.over_snapshot(spark, tables_dir), run).prep


def run_load_prep_batches(spark: SparkSession, tables_dir: str,
                          run: str = DEFAULT_RUN) -> DataFrame:
    return load_prep_batches(Workspace.over_snapshot(spark, tables_dir), run).inserted


def run_load_pending_prep_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_pending_prep_batches(Workspace.over_snapshot(spark, tables_dir)).inserted


def run_prepare_pending_raw_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_pending_raw_batches(Workspace.over_snapshot(spark, tables_dir)).prep


def run_insert_if_absent_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.over_snapshot(spark, tables_dir)
    return insert_if_absent_reviews(ws, ws.prep.read())


def run_insert_new_products(spark: SparkSession, tables_dir: str,
                            run: str = DEFAULT_RUN) -> DataFrame:
    products, _incomplete = insert_new_products(Workspace.over_snapshot(spark, tables_dir), run)
    return products


def run_backfill_missing_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    added, _remaining = backfill_missing_products(Workspace.over_snapshot(spark, tables_dir))
    return added


def run_publish_dashboard_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_dashboard_marts(Workspace.over_snapshot(spark, tables_dir))


def run_daily_run(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return daily_run(Workspace.over_snapshot(spark, tables_dir), run)


def run_quarantine_summary(spark: SparkSession, tables_dir: str,
                           run: str = DEFAULT_RUN) -> DataFrame:
    """Run the daily chain on the snapshot, then summarise what it quarantined and reported."""
    ws = Workspace.over_snapshot(spark, tables_dir)
    daily_run(ws, run).collect()
    return quarantine_summary(ws, run)


def run_refresh_terms_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent-terms mart brought up to date after the pending batches are loaded.

    The mart is stored before the load and then takes the inserted rows only, instead
    of tokenising the whole lake again.
    """
    ws = Workspace.over_snapshot(spark, tables_dir)
    refresh_terms(ws)
    counts = refresh_terms(ws, load_pending_prep_batches(ws).inserted)
    return marts.with_product(counts, ws.lake.read("products")).select(
        "product_id", "word", "w_count", "brand", "title")


# --- the same results in SQL, over views named like the snapshot tables ---------------

_WATCHED = r"""SELECT DISTINCT regexp_replace(product_id, '\s+$', '') AS product_id FROM watchlist
             WHERE regexp_replace(product_id, '\s+$', '') <> ''"""
_REVIEW_COLS = ", ".join(schemas.REVIEW_COLUMNS)
_LEAST = ", ".join(f"{c} ASC NULLS FIRST" for c in schemas.REVIEW_VALUE_COLUMNS)
_ACCEPTED = " AND ".join(
    [f"{c} IS NOT NULL" for c in schemas.REVIEW_NOT_NULL]
    + [f"coalesce(length({c}), 0) <= {n}" for c, n in schemas.REVIEW_LIMITS.items()])


def _sanitized(source: str) -> str:
    from reviewlake.plans.checks import SANITIZE_SELECT_SQL
    return f"SELECT {SANITIZE_SELECT_SQL}, run_date FROM ({source})"


PREPARE_RAW_BATCHES_SQL = f"""
WITH w AS ({_WATCHED}),
b AS (SELECT l.product_id, max(l.date) AS date FROM ledger l
      JOIN w ON l.product_id = w.product_id WHERE l.status = 1 GROUP BY 1),
rows AS (SELECT r.* FROM raw_reviews r JOIN b ON r.product_id = b.product_id
         AND r.run_date = b.date),
clean AS ({_sanitized("SELECT * FROM rows")})
SELECT {_REVIEW_COLS}, '20240701' AS run_date FROM clean
WHERE rating IS NOT NULL AND date IS NOT NULL
"""

PREPARE_PENDING_RAW_BATCHES_SQL = f"""
WITH p AS (SELECT DISTINCT product_id, date FROM ledger l WHERE status = 1
           AND NOT EXISTS (SELECT 1 FROM ledger m WHERE m.status = 2
                           AND m.product_id = l.product_id AND m.date = l.date)),
rows AS (SELECT r.* FROM raw_reviews r JOIN p ON r.product_id = p.product_id
         AND r.run_date = p.date),
clean AS ({_sanitized("SELECT * FROM rows")})
SELECT * FROM clean WHERE rating IS NOT NULL AND date IS NOT NULL
"""

LOAD_PREP_BATCHES_SQL = f"""
WITH w AS ({_WATCHED}),
b AS (SELECT l.product_id, max(l.date) AS date FROM ledger l
      JOIN w ON l.product_id = w.product_id WHERE l.status = 2 GROUP BY 1),
rows AS (SELECT * FROM (SELECT p.* FROM prep_reviews p JOIN b ON p.product_id = b.product_id
                        AND p.run_date = b.date) WHERE {_ACCEPTED}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id, review_id
                                        ORDER BY {_LEAST}) AS rn
           FROM rows x WHERE NOT EXISTS (SELECT 1 FROM reviews r
               WHERE r.product_id = x.product_id AND r.review_id = x.review_id))
SELECT {_REVIEW_COLS} FROM ranked WHERE rn = 1
"""

LOAD_PENDING_PREP_BATCHES_SQL = f"""
WITH p AS (SELECT DISTINCT product_id, date FROM ledger l WHERE status = 2
           AND NOT EXISTS (SELECT 1 FROM ledger m WHERE m.status = 3
                           AND m.product_id = l.product_id AND m.date = l.date)),
rows AS (SELECT * FROM (SELECT x.* FROM prep_reviews x JOIN p ON x.product_id = p.product_id
                        AND x.run_date = p.date) WHERE {_ACCEPTED}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id, review_id
                                        ORDER BY run_date ASC NULLS FIRST, {_LEAST}) AS rn
           FROM rows x WHERE NOT EXISTS (SELECT 1 FROM reviews r
               WHERE r.product_id = x.product_id AND r.review_id = x.review_id))
SELECT {_REVIEW_COLS} FROM ranked WHERE rn = 1
"""

REFRESH_TERMS_AFTER_LOAD_SQL = rf"""
WITH lake AS (SELECT {_REVIEW_COLS} FROM reviews
              UNION ALL SELECT * FROM ({LOAD_PENDING_PREP_BATCHES_SQL})),
terms AS (SELECT product_id, lower(unnest(regexp_extract_all(body, '[\p{{L}}\p{{Nd}}_]{{4,}}')))
                 AS word FROM lake),
counts AS (SELECT product_id, word, count(*) AS w_count FROM terms GROUP BY 1, 2)
SELECT c.product_id, c.word, c.w_count, p.brand, p.title
FROM counts c LEFT JOIN products p ON c.product_id = p.product_id
"""


def run_raw_zone_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every raw review in a new raw zone, rewrite one run day, and read the zone back."""
    from reviewlake.sources.zones import read_raw, write_raw
    t = Tables(spark, tables_dir)
    root = scratch_path(spark, "raw-zone")
    raw = t.raw_reviews
    write_raw(raw, root)
    first_day = raw.agg(F.min("run_date")).first()[0]
    if first_day is not None:
        write_raw(raw.where(F.col("run_date") == first_day), root)
    return read_raw(spark, root)


def run_prep_zone_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every prep review as headed CSV by run day, rewrite one day, read back by position."""
    from reviewlake.sources.zones import read_prep, write_prep
    t = Tables(spark, tables_dir)
    root = scratch_path(spark, "prep-zone")
    prep = t.prep_reviews
    write_prep(prep, root)
    first_day = prep.agg(F.min("run_date")).first()[0]
    if first_day is not None:
        write_prep(prep.where(F.col("run_date") == first_day), root)
    return read_prep(spark, root)


RAW_ZONE_ROUND_TRIP_SQL = "SELECT * FROM raw_reviews"
PREP_ZONE_ROUND_TRIP_SQL = "SELECT * FROM prep_reviews"
