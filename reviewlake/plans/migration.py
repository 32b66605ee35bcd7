"""Move an archive of one file per product and day into the zones, which are partitioned by run day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.sources.zones import read_prep, read_product_day_files, read_raw, write_prep, write_raw


def migrate_batch_files(spark: SparkSession, archive: str, raw_root: str, prep_root: str) -> DataFrame:
    """Write every batch file of ``archive`` to the run day that its name gives, and list what the zones then hold.

    Each run day in the archive replaces that day in the zone, so a migration that stopped can run again, and
    a second one changes nothing. Returns (zone, product_id, run_date, n_reviews, body_chars) for each batch,
    read back from the zones.
    """
    for zone, write, root in (("raw", write_raw, raw_root), ("prep", write_prep, prep_root)):
        # The rows of a day go to few files of even size, however many small ones they come from.
        write(read_product_day_files(spark, archive, zone).hint("rebalance", "run_date"), root)
    batches = [rows.groupBy(F.lit(zone).alias("zone"), "product_id", "run_date").agg(
        F.count("*").alias("n_reviews"), F.coalesce(F.sum(F.length("body")), F.lit(0)).cast("long").alias("body_chars"))
        for zone, rows in (("raw", read_raw(spark, raw_root)), ("prep", read_prep(spark, prep_root)))]
    return batches[0].unionByName(batches[1])
