"""Numbering the rows of groups of any size without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, order: str, name: str, buckets: int = 256) -> DataFrame:
    """Add ``name``: the row's number in its group, gapless from 0.

    Rows of a group are dealt over ``buckets`` by a hash of ``order``, numbered
    in each bucket by ``order``, and shifted by the size of the buckets before
    theirs. ``order`` should tell a group's rows apart; rows equal in it get
    different numbers in no fixed order. A null group is a group.
    """
    rows = rows.withColumn(name, F.pmod(F.xxhash64(order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy(F.col(group).alias("_group"), F.col(name).alias("_bucket"))
             .agg(F.count(F.lit(1)).alias("_size"))
             .select("_group", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")))
    bucket = Window.partitionBy(group, name).orderBy(order)
    return (rows.withColumn("_row", F.row_number().over(bucket))
            .join(sizes, F.col(group).eqNullSafe(F.col("_group")) & (F.col(name) == F.col("_bucket")))
            .withColumn(name, F.col("_before") + F.col("_row") - 1)
            .drop("_row", "_group", "_bucket", "_before"))
