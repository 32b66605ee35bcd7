"""Scans of the lake tables and the watchlist.

``Tables`` reads a folder of Parquet tables (``<dir>/<name>.parquet``) with the
fixed schemas; ``Lake`` is a writable folder of insert-only Parquet tables
(``<root>/<name>``) that the load jobs append to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas

# Schemas of the tables a lake snapshot folder holds, beyond the three lake tables.
SNAPSHOT_SCHEMAS = {
    **schemas.LAKE_TABLES,
    "short_names": schemas.SHORT_NAMES,
    "raw_reviews": schemas.RAW_REVIEW_ZONE,
    "prep_reviews": schemas.PREP_REVIEW_ZONE,
    "watchlist": T.StructType([
        T.StructField("line_no", T.LongType()), T.StructField("product_id", T.StringType())]),
    "review_pages": T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
        T.StructField("run_date", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType())]),
}


def path_is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written yet, and not for another reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


@dataclass(frozen=True)
class Tables:
    """A folder of Parquet tables named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SNAPSHOT_SCHEMAS:
            reader = reader.schema(SNAPSHOT_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


@dataclass(frozen=True)
class CatalogTables:
    """Lake tables registered in the session catalog (``<database>.<name>``), read like ``Tables``.

    Columns are selected and cast to the fixed schema, so a catalog table with
    extra columns or wider types reads the same as a snapshot folder.
    """

    spark: SparkSession
    database: str | None = None

    def read(self, name: str) -> DataFrame:
        df = self.spark.table(f"{self.database}.{name}" if self.database else name)
        schema = SNAPSHOT_SCHEMAS.get(name)
        if schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def clean_watchlist(lines: DataFrame, column: str = "product_id") -> DataFrame:
    """Watched product ids from raw watchlist lines.

    Trailing white space (spaces, tabs, carriage returns) is removed; lines that
    are then empty are dropped, and an id on several lines gives one row.
    """
    pid = F.regexp_replace(F.col(column), r"\s+\z", "")
    return (lines.select(pid.alias("product_id"))
            .where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
            .distinct())


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist text file, one product id per line."""
    return clean_watchlist(spark.read.text(path), "value")


@dataclass(frozen=True)
class Lake:
    """A writable set of insert-only lake tables: ``reviews``, ``products``, ``ledger``.

    Appends go to ``<root>/<name>``. A lake may start from a read-only snapshot
    (``seed``): reads return the snapshot's rows plus everything appended since,
    so a new lake over a large existing snapshot needs no copy, and nothing is
    written until there is something to append.
    """

    spark: SparkSession
    root: str
    seed: Tables | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def appended(self, name: str) -> DataFrame:
        """Only the rows appended to this lake (not the seed's); empty before the first append."""
        schema = schemas.LAKE_TABLES[name]
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as error:
            if not path_is_missing(error):
                raise
            # Nothing was appended to this table yet.
            return self.spark.createDataFrame([], schema)

    def read(self, name: str) -> DataFrame:
        if self.seed is None:
            return self.appended(name)
        return self.seed.read(name).unionByName(self.appended(name))

    def init(self) -> "Lake":
        """Create the tables that are absent (neither in the seed nor written yet)."""
        for name, schema in schemas.LAKE_TABLES.items():
            if self.seed is not None:
                continue
            (self.spark.createDataFrame([], schema).coalesce(1)
             .write.mode("ignore").parquet(self.path(name)))
        return self

    def erased(self) -> DataFrame | None:
        """(review_id) of every review erased at its author's request; None before the first erasure."""
        try:
            return self.spark.read.schema("review_id STRING").parquet(self.path("erased_reviews"))
        except AnalysisException as error:
            if not path_is_missing(error):
                raise
            return None

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of erased reviews; rows without a review_id stay."""
        erased = self.erased()
        return rows if erased is None else rows.join(erased, "review_id", "left_anti").select(*rows.columns)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows (in the table's column order) to a lake table."""
        cols = [f.name for f in schemas.LAKE_TABLES[name].fields]
        df.select(*cols).write.mode("append").parquet(self.path(name))
