"""The balanced rolling averages against plain product-partitioned windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlake.functions.text import day_timestamp
from reviewlake.operators.ordering import with_position
from reviewlake.operators.rolling import trailing_rows_avg

from .conftest import rows_of


def _rows(spark, folder):
    reviews = spark.read.parquet(f"{folder}/reviews.parquet")
    return reviews.select(day_timestamp("date").alias("date"), "product_id", "review_id",
                          "rating", "location")


@pytest.mark.parametrize("frame,block", [(31, 30), (31, 45), (5, 4), (2, 1), (31, 1 << 16)])
def test_blocked_window_equals_plain_window(spark, odd, frame, block):
    rows = _rows(spark, odd)
    w = (Window.partitionBy("product_id")
         .orderBy(F.col("date").asc_nulls_last(), F.col("review_id").asc_nulls_last(),
                  F.col("rating").asc_nulls_last())
         .rowsBetween(-(frame - 1), 0))
    plain = rows.select("*", F.avg("rating").over(w).alias("avg_rating"))
    assert rows_of(trailing_rows_avg(rows, frame=frame, block_rows=block)) == rows_of(plain)


def test_first_rows_of_a_product(spark):
    # 32 made-up reviews on successive days: the first rated 1, the rest 5.
    import datetime as dt
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=i), "B1", f"R{i:02d}",
             1 if i == 0 else 5, "Spain") for i in range(32)]
    df = spark.createDataFrame(rows, "date TIMESTAMP_NTZ, product_id STRING, review_id STRING,"
                                     " rating INT, location STRING")
    got = {r.review_id: r.avg_rating for r in trailing_rows_avg(df, block_rows=40).collect()}
    assert got["R00"] == 1.0 and got["R01"] == 3.0
    assert abs(got["R30"] - 151 / 31) < 1e-12 and got["R31"] == 5.0


def test_block_smaller_than_frame_is_refused(spark, odd):
    with pytest.raises(ValueError):
        trailing_rows_avg(_rows(spark, odd), frame=31, block_rows=10)


def test_undated_reviews_of_a_product_are_spread(spark):
    # Made-up reviews of one product, all without a date.
    rows = spark.range(0, 40_000, 1, 4).selectExpr(
        "cast(null AS timestamp_ntz) AS date", "'B1' AS product_id", "lpad(id, 6, '0') AS review_id", "cast(id % 5 + 1 AS int) AS rating")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # Spark would merge parts as small as these
    spark.conf.set(merging, "false")
    try:
        placed = with_position(rows, [F.col("product_id"), F.col("date"), F.col("review_id")])
        sizes = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
        averages = {r.review_id: r.avg_rating for r in trailing_rows_avg(rows, frame=5, block_rows=1000).collect()}
    finally:
        spark.conf.unset(merging)
    assert sum(sizes) == 40_000 and max(sizes) < 10_000
    assert len(averages) == 40_000 and all(averages[f"{i:06}"] == 3.0 for i in range(4, 40_000))
