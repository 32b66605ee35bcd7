"""The raw zone (JSON Lines) and prep zone (headed CSV), partitioned by run day.

Both zones are folders partitioned by ``run_date``. Writing a run day replaces
that partition only; readers apply the fixed schema (``run_date`` as a string)
and never infer one. A reader can also select the batches the ledger names:
the (product_id, run_date) pairs become a semi-join, and the run days prune
partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.sources.tables import path_is_missing

# CSV options that keep text intact: RFC 4180 quoting (a quote is doubled),
# values with newlines quoted, edge spaces kept, an empty field read as NULL.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def _partition_path(root: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/run_date={run_date}"


def write_raw(df: DataFrame, root: str) -> None:
    """Write raw reviews (with ``run_date``) as JSON Lines, replacing the run days present."""
    cols = [f.name for f in schemas.RAW_REVIEW_ZONE.fields]
    (df.select(*cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").json(root))


def write_raw_run(df: DataFrame, root: str, run_date: str) -> None:
    """Replace one run day of the raw zone with ``df`` (which may be empty)."""
    (df.select(*schemas.REVIEW_COLUMNS).write.mode("overwrite")
     .json(_partition_path(root, run_date)))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_REVIEW_ZONE).json(root)


def write_prep(df: DataFrame, root: str) -> None:
    """Write prep reviews (with ``run_date``) as headed CSV, replacing the run days present."""
    cols = [f.name for f in schemas.PREP_REVIEW_ZONE.fields]
    (df.select(*cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**CSV_WRITE_OPTIONS)
     .partitionBy("run_date").csv(root))


def write_prep_run(df: DataFrame, root: str, run_date: str) -> None:
    """Replace one run day of the prep zone with ``df`` (which may be empty)."""
    (df.select(*schemas.REVIEW_COLUMNS).write.mode("overwrite")
     .options(**CSV_WRITE_OPTIONS).csv(_partition_path(root, run_date)))


def read_prep(spark: SparkSession, root: str) -> DataFrame:
    """Prep rows bound by column position to the prep schema (the header line is skipped)."""
    return (spark.read.schema(schemas.PREP_REVIEW_ZONE).options(**CSV_READ_OPTIONS)
            .option("enforceSchema", "true").csv(root))


# File names of one product's daily batch in the per-product layout:
# <zone>/products/<product_id>/<product_id>-<yyyyMMdd>-reviews.<ext>
_BATCH_FILE = r"/products/([^/]+)/\1-([^/]+)-reviews\.(json|csv)$"


def read_product_day_files(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """Read a zone stored as one file per product and day, adding ``run_date``.

    Raw batches are JSON arrays of review objects; prep batches are headed CSV
    with the ten review columns. The product and day come from each file's
    path (``_metadata.file_path``); files whose name does not follow the
    layout are left out.
    """
    if zone == "raw":
        pattern = f"{root.rstrip('/')}/raw/products/*/*-reviews.json"
        rows = spark.read.schema(schemas.RAW_REVIEW).option("multiLine", "true").json(pattern)
    elif zone == "prep":
        pattern = f"{root.rstrip('/')}/prep/products/*/*-reviews.csv"
        rows = (spark.read.schema(schemas.REVIEWS).options(**CSV_READ_OPTIONS)
                .option("enforceSchema", "true").csv(pattern))
    else:
        raise ValueError(f"unknown zone {zone!r}")
    path = F.col("_metadata.file_path")
    named = rows.select("*", F.regexp_extract(path, _BATCH_FILE, 1).alias("_pid"),
                        F.regexp_extract(path, _BATCH_FILE, 2).alias("run_date"))
    return (named.where(F.col("_pid") != "")
            .select(*schemas.REVIEW_COLUMNS, "run_date"))


class Zone:
    """A run-day partitioned zone folder, optionally on top of a read-only snapshot.

    ``seed`` holds rows already in the zone (for example a snapshot table); a
    run day written to ``root`` replaces the seed's rows of that day, even when
    it was written with no rows. Every write records its run days in a small
    manifest (``<root>/_run_days``, which readers of the zone skip), so finding
    the replaced days never scans the zone's data.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str,
                 seed: DataFrame | None = None) -> None:
        if kind not in ("raw", "prep"):
            raise ValueError(f"unknown zone kind {kind!r}")
        self.spark, self.root, self.kind, self.seed = spark, root.rstrip("/"), kind, seed
        self.schema = schemas.RAW_REVIEW_ZONE if kind == "raw" else schemas.PREP_REVIEW_ZONE
        self.columns = [f.name for f in self.schema.fields]

    def written(self) -> DataFrame:
        """Rows written to this zone's folder; empty before the first write."""
        try:
            if self.kind == "raw":
                return read_raw(self.spark, self.root)
            return read_prep(self.spark, self.root)
        except AnalysisException as error:
            if not path_is_missing(error):
                raise
            # Nothing was written to this zone yet.
            return self.spark.createDataFrame([], self.schema)

    def _manifest(self) -> str:
        return f"{self.root}/_run_days"

    def written_days(self) -> DataFrame:
        """(run_date) of every run day written to this zone."""
        try:
            return self.spark.read.schema("run_date STRING").parquet(self._manifest())
        except AnalysisException as error:
            if not path_is_missing(error):
                raise
            # Nothing was written to this zone yet.
            return self.spark.createDataFrame([], "run_date STRING")

    def _record_days(self, days: DataFrame) -> None:
        days.select("run_date").distinct().coalesce(1).write.mode("append").parquet(
            self._manifest())

    def read(self) -> DataFrame:
        written = self.written()
        if self.seed is None:
            return written
        return (self.seed.select(*self.columns)
                .join(self.written_days().distinct(), "run_date", "left_anti")
                .select(*self.columns)
                .unionByName(written))

    def write(self, df: DataFrame) -> None:
        """Write rows with ``run_date``, replacing each run day present."""
        (write_raw if self.kind == "raw" else write_prep)(df, self.root)
        self._record_days(df)

    def write_run(self, df: DataFrame, run_date: str) -> None:
        """Replace one run day with ``df``, which may be empty."""
        (write_raw_run if self.kind == "raw" else write_prep_run)(df, self.root, run_date)
        self._record_days(self.spark.createDataFrame([(run_date,)], "run_date STRING"))

    def read_run(self, run_date: str) -> DataFrame:
        return self.read().where(F.col("run_date") == run_date)
