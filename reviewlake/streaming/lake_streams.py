"""Structured Streaming versions of the load and counting jobs.

Every stream reads files as they arrive and handles each micro-batch with
``foreachBatch``. Sinks are idempotent, so a micro-batch that is replayed
after a failure (Structured Streaming delivers at least once) changes nothing
twice:

* lake inserts are insert-if-absent against the lake's keys;
* per-batch outputs and state are written to ``.../batch=<id>`` folders with
  overwrite, and state read by a batch only comes from earlier batch ids.

The checkpoint folder records the last committed batch, so a restarted stream
resumes after it without loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewlake import schemas
from reviewlake.operators import cleaning, marts, merge, quality
from reviewlake.sources.tables import Lake, path_is_missing

# The raw zone's rows are checked against the lake limits after cleaning; the
# parsed date is always eight characters, so it needs no length rule.
RAW_LIMITS = {k: v for k, v in schemas.REVIEW_LIMITS.items() if k != "date"}


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int = 1000, **options: str) -> DataFrame:
    """A stream of the rows of files arriving under ``path``, oldest files first.

    A micro-batch takes up to ``max_files_per_trigger`` files: each one also reads
    the keys that the lake holds, so few large ones cost less.
    """
    reader = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("latestFirst", "false"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                        checkpoint: str) -> StreamingQuery:
    """Process everything available now through ``handle`` and stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _earlier_batches(spark: SparkSession, root: str, schema: StructType,
                     batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (none before the first)."""
    try:
        prior = spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        # Nothing was written yet: this is the first batch.
        return spark.createDataFrame([], schema)
    return prior.where(F.col("batch") < batch_id).select(*schema.fieldNames())


# --- raw or prep zone into the lake ---------------------------------------------------

def raw_to_lake_handler(lake: Lake, quarantine: str) -> Callable[[DataFrame, int], None]:
    """Clean each raw micro-batch and insert the reviews the lake lacks.

    Rows whose rating or date does not parse, or that break a NOT NULL or
    length limit, go to the quarantine with a reason. Of several rows of one
    key, the earliest run day wins, then the least row.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed, unparsed = cleaning.split_unparsed(cleaning.sanitize_reviews(batch))
        accepted, violating = quality.split_constraint_violations(parsed, limits=RAW_LIMITS)
        rejected = (unparsed.select(*schemas.REVIEW_COLUMNS, "run_date", "reason")
                    .unionByName(violating.select(
                        *schemas.REVIEW_COLUMNS, "run_date",
                        F.array_join("failed_rules", ",").alias("reason"))))
        rejected.write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        new = merge.new_reviews(lake.without_erased(accepted), lake.read("reviews"), by_run_date=True)
        lake.append("reviews", new.select(*schemas.REVIEW_COLUMNS))
    return handle


def prep_to_lake_handler(lake: Lake, quarantine: str) -> Callable[[DataFrame, int], None]:
    """Insert each prep micro-batch's reviews that the lake lacks (first write wins)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = quality.split_constraint_violations(batch)
        rejected.write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        new = merge.new_reviews(lake.without_erased(accepted), lake.read("reviews"), by_run_date=True)
        lake.append("reviews", new.select(*schemas.REVIEW_COLUMNS))
    return handle


# --- first sightings per raw batch ----------------------------------------------------

SEEN_KEYS = StructType.fromJson({"type": "struct", "fields": [
    {"name": "product_id", "type": "string", "nullable": True, "metadata": {}},
    {"name": "review_id", "type": "string", "nullable": True, "metadata": {}},
    {"name": "batch", "type": "long", "nullable": True, "metadata": {}},
]})


def first_seen_handler(spark: SparkSession, known_keys: DataFrame, state: str,
                       results: str) -> Callable[[DataFrame, int], None]:
    """Count, per (product, run day), the rows and the review ids seen for the first time.

    A key is new when neither the lake (``known_keys``) nor an earlier batch
    had it; within one micro-batch, a key counts at its earliest run day. The
    keys first seen by each micro-batch are the stream's state.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        seen_rows = batch.groupBy("product_id", "run_date").agg(
            F.count(F.lit(1)).alias("seen_rows"))
        first = (batch.where(F.col("review_id").isNotNull())
                 .groupBy("product_id", "review_id").agg(F.min("run_date").alias("run_date")))
        earlier = _earlier_batches(spark, state, SEEN_KEYS, batch_id)
        new = (first.join(known_keys, ["product_id", "review_id"], "left_anti")
               .join(earlier.select("product_id", "review_id"), ["product_id", "review_id"],
                     "left_anti"))
        new = new.checkpoint(eager=True)
        (new.select("product_id", "review_id").write.mode("overwrite")
         .parquet(_batch_path(state, batch_id)))
        new_counts = new.groupBy("product_id", "run_date").agg(
            F.count(F.lit(1)).alias("new_reviews"))
        (seen_rows.join(new_counts, ["product_id", "run_date"], "left")
         .select("product_id", "run_date", "seen_rows",
                 F.coalesce("new_reviews", F.lit(0)).cast("long").alias("new_reviews"))
         .write.mode("overwrite").parquet(_batch_path(results, batch_id)))
    return handle


def first_seen_totals(spark: SparkSession, results: str) -> DataFrame:
    """The first-sighting counts of all processed micro-batches, per (product, run day)."""
    rows = spark.read.parquet(results)
    return (rows.groupBy("product_id", "run_date")
            .agg(F.sum("seen_rows").cast("long").alias("seen_rows"),
                 F.sum("new_reviews").cast("long").alias("new_reviews")))


# --- running word counts ---------------------------------------------------------------

def term_count_handler(deltas: str) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch's (product_id, word) counts as that batch's delta."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        (marts.term_counts(batch).write.mode("overwrite")
         .parquet(_batch_path(deltas, batch_id)))
    return handle


def term_count_totals(spark: SparkSession, deltas: str) -> DataFrame:
    """Current word counts: the sum of all micro-batch deltas."""
    rows = spark.read.parquet(deltas).drop("batch")
    return marts.merge_term_counts(rows)
