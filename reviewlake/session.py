"""Session settings and the shared work folder.

Intermediate results that must survive the loss of an executor are written
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only a
session in local mode, whose tasks all run on one machine, falls back to a
fresh local folder when none is set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns sort-merge joins into
# broadcast joins when a side is measured to be small at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after coalescing; with the shuffle
    # partition count set high for the largest stage, adaptive execution merges
    # small partitions up to this size and splits skewed ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Runtime bloom filters let a small side (a day's batch) prune the scan of a
    # large side (the lake's keys) before a shuffle join.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Listing pages are large strings; keep Arrow batches to the HTML parser small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reviewlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings (``extra`` wins over them).

    ``shuffle_partitions`` should fit the largest shuffle: about its size over
    128 MB (thousands on a large cluster); adaptive execution merges the
    partitions that turn out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir).

    A session running in local mode without one gets a fresh local folder, since
    every task of a local session runs on this machine; a cluster session
    without one is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="reviewlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the shared folder for one materialised result."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as a table in the session's shared folder and read it back.

    What follows starts from the table, also after an executor is lost, and reads
    only the columns it needs.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within the block, Spark hands Python functions at most so many rows at once: for rows much longer than usual."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
