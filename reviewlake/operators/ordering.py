"""Global positions in a sort order without funnelling the rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import shared_dir


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be a total order).

    A window without a partition would pull every row into one task. Instead the
    rows are range-partitioned by the sort, materialised once (so partition
    contents are fixed), counted per partition, and each row's position is its
    partition's offset plus its index inside the partition. Only one row per
    partition is broadcast.
    """
    shared_dir(df.sparkSession)
    cols = df.columns
    ordered = (df.orderBy(*order)
               .select(*cols, F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_mid"))
               .checkpoint(eager=True))
    per_part = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return (ordered.join(F.broadcast(offsets), "_part")
            .select(pos.cast("long").alias(name), *cols))
