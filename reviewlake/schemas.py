"""Fixed schemas, keys and column limits of the review lake.

Every dataset has one explicit schema; nothing is inferred. The column order
is part of the contract because the prep zone's CSV is bound by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

REVIEW_COLUMNS = [
    "product_id", "review_id", "name", "rating", "title",
    "location", "date", "other", "verified", "body",
]

# The eight non-key columns that decide which of several rows of one key wins,
# in comparison order.
REVIEW_VALUE_COLUMNS = REVIEW_COLUMNS[2:]

REVIEW_KEY = ["product_id", "review_id"]
PRODUCT_KEY = ["product_id"]
LEDGER_KEY = ["product_id", "date", "status"]

RAW_REVIEW = T.StructType([T.StructField(c, S) for c in REVIEW_COLUMNS])
RAW_REVIEW_ZONE = T.StructType(RAW_REVIEW.fields + [T.StructField("run_date", S)])

REVIEWS = T.StructType([
    T.StructField("product_id", S),
    T.StructField("review_id", S),
    T.StructField("name", S),
    T.StructField("rating", T.IntegerType()),
    T.StructField("title", S),
    T.StructField("location", S),
    T.StructField("date", S),
    T.StructField("other", S),
    T.StructField("verified", T.BooleanType()),
    T.StructField("body", S),
])
PREP_REVIEW_ZONE = T.StructType(REVIEWS.fields + [T.StructField("run_date", S)])

PRODUCTS = T.StructType([
    T.StructField("product_id", S),
    T.StructField("brand", S),
    T.StructField("title", S),
])

LEDGER = T.StructType([
    T.StructField("product_id", S),
    T.StructField("date", S),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
])

SHORT_NAMES = T.StructType([
    T.StructField("product_id", S),
    T.StructField("short_name", S),
])

LAKE_TABLES = {"reviews": REVIEWS, "products": PRODUCTS, "ledger": LEDGER}

# Ledger status codes: a batch was landed raw, written to prep, loaded.
STATUS_RAW = 1
STATUS_PREP = 2
STATUS_LOADED = 3
STATUSES = (STATUS_RAW, STATUS_PREP, STATUS_LOADED)

# Lake column limits in characters (code points) and NOT NULL columns.
REVIEW_LIMITS = {
    "product_id": 12, "review_id": 15, "name": 200, "title": 200,
    "location": 50, "date": 8, "other": 100, "body": 30000,
}
REVIEW_NOT_NULL = [
    "product_id", "review_id", "name", "rating", "title", "location", "date", "verified",
]
PRODUCT_LIMITS = {"product_id": 12, "brand": 200, "title": 200}
PRODUCT_NOT_NULL = ["product_id", "brand", "title"]
LEDGER_LIMITS = {"product_id": 12, "date": 8}
LEDGER_NOT_NULL = ["product_id", "date", "review_count", "status"]

#: The dashboard marts, in the order in which they are published.
MARTS = ("common_terms", "common_terms_high_low", "products_count",
         "ratings_over_time_avg", "review_length", "reviews_by_location")
