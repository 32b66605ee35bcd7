"""Rolling rating averages that stay balanced when one product is very large.

A window partitioned by product alone sends each product to one task, so a
product holding a third of all reviews would sort a third of the data in one
place. The day-based average windows over per-(product, day) totals; the
row-based average windows over blocks of positions in the order of product and
time, with a small overlap between blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.text import day_of, day_timestamp
from reviewlake.operators.marts import label_products, with_product
from reviewlake.operators.ordering import with_position

def trailing_rows_avg(rows: DataFrame, frame: int = 31, order_col: str = "date",
                      block_rows: int = 1 << 16) -> DataFrame:
    """Add ``avg_rating``: mean non-NULL rating of each row and the ``frame - 1`` rows
    before it in its product, ordered by ``order_col``, then review_id, then rating (NULLs last).

    Equivalent to ``avg(rating) OVER (PARTITION BY product_id ORDER BY ... ROWS
    BETWEEN frame-1 PRECEDING AND CURRENT ROW)``, without sending a product, or one day of
    it, to one task: all rows get their position in the order of product and time,
    positions are cut into blocks of ``block_rows``, and the last ``frame - 1`` rows of a
    block are also copied into the next one. The window then runs per (product, block).
    """
    if block_rows < frame - 1:
        raise ValueError("block_rows must be at least frame - 1")
    order = [F.col("product_id").asc_nulls_last(), F.col(order_col).asc_nulls_last(),
             F.col("review_id").asc_nulls_last(), F.col("rating").asc_nulls_last()]
    block = F.floor(F.col("_pos") / block_rows)
    in_halo = (F.col("_pos") % block_rows) >= (block_rows - (frame - 1))
    blocks = F.when(in_halo, F.array(block, block + 1)).otherwise(F.array(block))
    placed = with_position(rows, order, "_pos").select("*", block.alias("_own"), F.explode(blocks).alias("_blk"))
    w = (Window.partitionBy("product_id", "_blk").orderBy("_pos")
         .rowsBetween(-(frame - 1), Window.currentRow))
    return (placed.withColumn("avg_rating", F.avg("rating").over(w))
            .where(F.col("_own") == F.col("_blk"))
            .select(*rows.columns, "avg_rating"))


def ratings_over_time_avg(reviews: DataFrame, products: DataFrame,
                          short_names: DataFrame, frame: int = 31) -> DataFrame:
    """Rating-trend mart: every review with the mean rating of itself and the 30
    reviews of its product before it, its display name, brand and title."""
    rows = reviews.select(
        day_timestamp("date").alias("date"), "product_id", "review_id",
        F.col("rating").cast("int").alias("rating"), "location")
    averaged = trailing_rows_avg(rows, frame=frame, order_col="date")
    labelled = label_products(averaged, short_names)
    return with_product(labelled, products).select(
        "date", "product_id", "rating", "location", "avg_rating", "short_name", "brand", "title")


def rolling_days_avg(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Every review with the mean rating and row count of its product's reviews
    dated from ``days`` days before its own day up to that day, inclusive."""
    rows = reviews.select("product_id", "review_id", "date",
                          F.col("rating").cast("int").alias("rating"),
                          F.unix_date(day_of("date")).alias("_day"))
    day_stats = (rows.where(F.col("_day").isNotNull())
                 .groupBy("product_id", "_day").agg(
                     F.count(F.lit(1)).alias("n_day"),
                     F.sum("rating").cast("long").alias("s_day"),
                     F.count("rating").alias("c_day")))
    w = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-days, 0)
    windowed = day_stats.select(
        "product_id", "_day",
        F.sum("n_day").over(w).alias("n_in_window"),
        F.sum("s_day").over(w).alias("_s"),
        F.sum("c_day").over(w).alias("_c"))
    avg = F.when(F.col("_c") > 0, F.col("_s").cast("double") / F.col("_c").cast("double"))
    return (rows.join(windowed, ["product_id", "_day"], "left")
            .select("product_id", "review_id", "date", "rating",
                    avg.alias("avg_rating_30d"), F.col("n_in_window").cast("long")))
