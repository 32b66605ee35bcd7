"""Row-model validation and the lake's data tests.

Every check returns a DataFrame of violations; an empty result is a pass. Row
rules are evaluated in one projection per table: each row yields the array of
the rules it fails, which is exploded into one violation row per rule.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.text import EIGHT_DIGITS, ID_PATTERN, LOCATION_PATTERN


def _text(c: str) -> Column:
    """NULL text counts as the empty string."""
    return F.coalesce(F.col(c), F.lit(""))


def rule_violations(df: DataFrame, keep: Iterable[str],
                    rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per input row and failed rule: the ``keep`` columns and ``rule``.

    Each rule is (name, condition that is true when the row FAILS it).
    """
    failed = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules]))
    return df.select(*keep, F.explode(failed).alias("rule"))


def review_rules() -> list[tuple[str, Column]]:
    return [
        ("product_id_pattern", ~_text("product_id").rlike(ID_PATTERN)),
        ("review_id_pattern", ~_text("review_id").rlike(ID_PATTERN)),
        ("rating_range", ~F.col("rating").between(1, 5)),
        ("location_pattern", ~_text("location").rlike(LOCATION_PATTERN)),
        ("date_pattern", ~_text("date").rlike(EIGHT_DIGITS)),
        ("verified_type", F.col("verified").isNull()),
        ("name_comma", _text("name").contains(",")),
        ("title_comma", _text("title").contains(",")),
        ("other_comma", _text("other").contains(",")),
        ("body_comma", _text("body").contains(",")),
    ]


def validate_reviews(prep: DataFrame) -> DataFrame:
    """Every row-model violation of prep reviews: (product_id, review_id, run_date, rule)."""
    return rule_violations(prep, ["product_id", "review_id", "run_date"], review_rules())


def validate_products(products: DataFrame) -> DataFrame:
    return rule_violations(products, ["product_id"], [
        ("product_id_pattern", ~_text("product_id").rlike(ID_PATTERN)),
        ("brand_apostrophe", _text("brand").contains("'")),
        ("title_apostrophe", _text("title").contains("'")),
    ])


def validate_ledger(ledger: DataFrame) -> DataFrame:
    return rule_violations(ledger, ["product_id", "date", "status"], [
        ("product_id_pattern", ~_text("product_id").rlike(ID_PATTERN)),
        ("date_pattern", ~_text("date").rlike(EIGHT_DIGITS)),
        ("status_range", ~F.col("status").isin(1, 2, 3)),
    ])


def constraint_rules(limits: dict[str, int], not_null: list[str],
                     columns: list[str]) -> list[tuple[Column, Column]]:
    """(struct(column_name, rule), failure condition) for the NOT NULL and length limits."""
    out = []
    for c in columns:
        if c in not_null:
            out.append((F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule")),
                        F.col(c).isNull()))
        if c in limits:
            out.append((F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("rule")),
                        F.coalesce(F.length(c) > limits[c], F.lit(False))))
    return out


def _checked_columns(df: DataFrame, limits, not_null) -> list[str]:
    limits = schemas.REVIEW_LIMITS if limits is None else limits
    not_null = schemas.REVIEW_NOT_NULL if not_null is None else not_null
    return [c for c in df.columns if c in limits or c in not_null]


def _constraint_failures(columns: list[str], limits=None, not_null=None) -> Column:
    limits = schemas.REVIEW_LIMITS if limits is None else limits
    not_null = schemas.REVIEW_NOT_NULL if not_null is None else not_null
    return F.array_compact(F.array(*[
        F.when(cond, tag) for tag, cond in constraint_rules(limits, not_null, columns)]))


def check_table_constraints(df: DataFrame, keep: Iterable[str] = (
        "product_id", "review_id", "run_date"), limits: dict[str, int] | None = None,
        not_null: list[str] | None = None) -> DataFrame:
    """One row per row, column and failed rule (not_null or too_long) of the lake limits.

    The review table's limits apply unless ``limits`` and ``not_null`` are given
    (see ``schemas`` for the products and ledger limits).
    """
    cols = _checked_columns(df, limits, not_null)
    failed = _constraint_failures(cols, limits, not_null)
    return (df.select(*keep, F.explode(failed).alias("_v"))
            .select(*keep, "_v.column_name", "_v.rule"))


def within_lake_limits() -> Column:
    """Whether a review row keeps every NOT NULL and length limit of the lake's reviews table."""
    return F.size(_constraint_failures(schemas.REVIEW_COLUMNS)) == 0


def split_constraint_violations(df: DataFrame, limits: dict[str, int] | None = None,
                                not_null: list[str] | None = None
                                ) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with ``failed_rules``) under the lake limits."""
    cols = _checked_columns(df, limits, not_null)
    failed = _constraint_failures(cols, limits, not_null)
    tagged = df.withColumn(
        "failed_rules",
        F.transform(failed, lambda v: F.concat(v["column_name"], F.lit(":"), v["rule"])))
    accepted = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = tagged.where(F.size("failed_rules") > 0)
    return accepted, rejected


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_accepted_ratings(reviews: DataFrame, accepted=(1, 2, 3, 4, 5)) -> DataFrame:
    """Non-NULL rating values outside the accepted set, with their row counts."""
    return (reviews.where(F.col("rating").isNotNull() & ~F.col("rating").isin(*accepted))
            .groupBy("rating").agg(F.count(F.lit(1)).alias("n")))


def check_reviews_unique(reviews: DataFrame) -> DataFrame:
    """Review keys that occur twice or more (NULL ids group together)."""
    return (reviews.groupBy("product_id", "review_id").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") >= 2))


def check_products_exist(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per review whose product is missing from products."""
    return (reviews.select("product_id")
            .join(products.select("product_id"), "product_id", "left_anti"))


def count_orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row, ``failures``: reviews whose product is missing from products.

    Reviews are counted per product before the anti-join, so the join sees one
    row per product however many reviews a product has.
    """
    per_product = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_product.join(products.select("product_id"), "product_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failures"))


def quality_report(reviews: DataFrame, products: DataFrame,
                   marts: dict[str, DataFrame]) -> DataFrame:
    """The thirteen data tests: (test, failures, passed).

    All counts are evaluated as one union of small aggregates, so the report is
    a single Spark job.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures"))

    # The four row-level tests on reviews share one pass over its small columns.
    bad_rating = F.col("rating").isNotNull() & ~F.col("rating").isin(1, 2, 3, 4, 5)
    source = reviews.agg(
        F.count(F.when(F.col("product_id").isNull(), 1)).alias("a"),
        F.count(F.when(F.col("review_id").isNull(), 1)).alias("b"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("c"),
        F.countDistinct(F.when(bad_rating, F.col("rating"))).alias("d"),
    ).select(F.expr(
        "stack(4, 'source_not_null_reviews_product_id', a, "
        "'source_not_null_reviews_review_id', b, 'source_not_null_reviews_date', c, "
        "'source_accepted_values_reviews_rating', d) AS (test, failures)"))
    parts: list[tuple[str, DataFrame]] = [
        ("source_not_null_products_product_id", rows(check_not_null(products, "product_id"))),
        ("reviews_unique", rows(check_reviews_unique(reviews))),
        ("products_exist", count_orphan_reviews(reviews, products)),
    ]
    for name in schemas.MARTS:
        parts.append((f"not_null_{name}_product_id",
                      rows(check_not_null(marts[name], "product_id"))))
    counted = [source.select("test", F.col("failures").cast("long").alias("failures"))]
    counted += [df.select(F.lit(test).alias("test"), "failures") for test, df in parts]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out.select("test", "failures", (F.col("failures") == 0).alias("passed"))
