"""Insert-if-absent merges into the insert-only lake tables (first write wins).

Parquet tables have no primary key, so "insert if absent" is a left anti-join
against the key columns of the target (only those columns are read), after the
incoming rows are reduced to one row per key. The reduction is an aggregate of
``min(struct(...))``: Spark combines it map-side, so a key repeated many times
never collects its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas


def least_row_per_key(df: DataFrame, key: list[str], order: list[str],
                      values: list[str] | None = None) -> DataFrame:
    """One row per key: the least row comparing ``order`` columns in turn, NULL first.

    Returns the key columns followed by ``values`` (default: ``order``).
    """
    values = order if values is None else values
    packed = F.struct(*[F.col(c) for c in dict.fromkeys(order + values)])
    best = df.groupBy(*key).agg(F.min(packed).alias("_best"))
    return best.select(*key, *[F.col("_best")[c].alias(c) for c in values])


def repair_duplicate_keys(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot with one row per review key, rows dropped for a NULL review_id)."""
    keyed = reviews.where(F.col("review_id").isNotNull())
    dropped = reviews.where(F.col("review_id").isNull())
    snapshot = least_row_per_key(keyed, schemas.REVIEW_KEY, schemas.REVIEW_VALUE_COLUMNS)
    return snapshot, dropped


def new_reviews(incoming: DataFrame, target: DataFrame, by_run_date: bool = True,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Incoming reviews whose key the target lacks, one row per key.

    Of several incoming rows of a key, the earliest ``run_date`` wins (when
    present and ``by_run_date``), then the least row over the eight value columns.
    ``keep`` names further columns of the winning row to return.
    """
    keyed = incoming.where(F.col("product_id").isNotNull() & F.col("review_id").isNotNull())
    order = list(schemas.REVIEW_VALUE_COLUMNS)
    if by_run_date and "run_date" in incoming.columns:
        order = ["run_date"] + order
    winners = least_row_per_key(keyed, schemas.REVIEW_KEY, order, [*schemas.REVIEW_VALUE_COLUMNS, *keep])
    existing = target.select(*schemas.REVIEW_KEY)
    return winners.join(existing, schemas.REVIEW_KEY, "left_anti")


def new_products(candidates: DataFrame, target: DataFrame) -> DataFrame:
    """Candidate products whose id the target lacks; one row per id (the least brand, title)."""
    winners = least_row_per_key(candidates.where(F.col("product_id").isNotNull()),
                                schemas.PRODUCT_KEY, ["brand", "title"])
    return winners.join(target.select("product_id"), "product_id", "left_anti")


def new_ledger_rows(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger entries whose (product_id, date, status) is not recorded; the first count stays."""
    winners = least_row_per_key(entries, schemas.LEDGER_KEY, ["review_count"])
    return (winners.join(ledger.select(*schemas.LEDGER_KEY), schemas.LEDGER_KEY, "left_anti")
            .select("product_id", "date", "review_count", "status"))
