"""Dashboard relations as catalog tables that outlast the session that wrote them.

A publication writes all relations to new folders first and then moves their names
there, so readers see the old tables until the new ones are complete. Earlier folders
stay for readers that still use them; ``superseded`` lists them for a clean-up. The
database's folder also records what was published: a session whose catalog starts empty
finds the tables again with ``attach``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import marts, quality
from reviewlake.plans.checks import dashboard_marts
from reviewlake.sources.tables import Tables, path_is_missing

DATABASE = "review_dashboard"
RECORD = "version long, relation string, path string"


def _folder(spark: SparkSession, database: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def _publications(spark: SparkSession, database: str) -> DataFrame:
    """(version, relation, path) of everything published in the database's folder."""
    try:
        return spark.read.schema(RECORD).parquet(f"{_folder(spark, database)}/_publications")
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        return spark.createDataFrame([], RECORD)


def attach(spark: SparkSession, database: str = DATABASE) -> list[str]:
    """Let the names in ``database`` stand for the newest publication in its folder, and list them."""
    newest = _publications(spark, database).groupBy("relation").agg(F.max_by("path", "version").alias("path"))
    names = []
    for relation, path in sorted(map(tuple, newest.collect())):  # one row for each published relation
        table = f"{database}.{relation}"
        # The table only names the folder, so dropping it leaves the data.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
        names.append(relation)
    return names


def publish(spark: SparkSession, relations: dict[str, DataFrame], database: str = DATABASE) -> None:
    """Store each relation as a table of its name, in place of an earlier one."""
    folder, tag = _folder(spark, database), uuid.uuid4().hex
    last = _publications(spark, database).agg(F.max("version")).first()[0]
    record = []
    for name, rows in relations.items():
        path = f"{folder}/{name}-{tag}"
        rows.write.parquet(path)
        record.append(((last or 0) + 1, name, path))
    # From here on, the publication counts.
    spark.createDataFrame(record, RECORD).coalesce(1).write.mode("append").parquet(f"{folder}/_publications")
    attach(spark, database)


def superseded(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """(version, relation, path) of stored tables that a later publication has replaced."""
    all_of_them = _publications(spark, database)
    newest = all_of_them.groupBy("relation").agg(F.max("version").alias("version"))
    return all_of_them.join(newest, ["relation", "version"], "left_anti").select("version", "relation", "path")


def publish_marts(spark: SparkSession, reviews: DataFrame, products: DataFrame, short_names: DataFrame,
                  database: str = DATABASE) -> DataFrame:
    """Publish both staging tables and the six marts, then test what is stored.

    The results of the thirteen data tests are published as ``data_tests``. Returns the relations as ``reconcile`` does.
    """
    publish(spark, {"stg__reviews": marts.stage_reviews(reviews), "stg__products": marts.stage_products(products),
                    **dashboard_marts(reviews, products, short_names)}, database)
    publish(spark, {"data_tests": test_published(spark, reviews, products, database)}, database)
    return reconcile(spark, database)


def test_published(spark: SparkSession, reviews: DataFrame, products: DataFrame, database: str = DATABASE) -> DataFrame:
    """The thirteen data tests on the lake tables and the marts as they are stored."""
    return quality.quality_report(reviews, products, {name: spark.table(f"{database}.{name}") for name in schemas.MARTS})


def reconcile(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """(relation, n_rows, n_products, reviews_counted) of each published relation, read by name.

    ``reviews_counted`` is the number of lake reviews that the relation stands for. It is NULL where
    a row stands for a product or a word.
    """
    rows, none = F.count("*"), F.lit(None).cast("long")
    counted = {
        "stg__reviews": rows, "stg__products": none, "common_terms": none, "common_terms_high_low": none,
        "products_count": F.coalesce(F.sum("count"), F.lit(0)), "ratings_over_time_avg": rows,
        "review_length": rows, "reviews_by_location": F.coalesce(F.sum("num_reviews"), F.lit(0)),
    }
    parts = [spark.table(f"{database}.{name}").agg(
        F.lit(name).alias("relation"), rows.alias("n_rows"), F.count_distinct("product_id").alias("n_products"),
        number.cast("long").alias("reviews_counted")) for name, number in counted.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_publish_lasting_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dashboard relations of a tables folder and reconcile them with its reviews."""
    t = Tables(spark, tables_dir)
    return publish_marts(spark, t.reviews, t.products, t.short_names)


PUBLISH_LASTING_MARTS_SQL = r"""
WITH terms AS (SELECT product_id, rating, lower(unnest(regexp_extract_all(body, '[\p{L}\p{Nd}_]{4,}'))) AS word FROM reviews),
named AS (SELECT r.*, p.product_id IS NOT NULL AS known FROM reviews r LEFT JOIN products p USING (product_id))
SELECT 'stg__reviews' AS relation, count(*) AS n_rows, count(DISTINCT product_id) AS n_products, count(*) AS reviews_counted FROM reviews
UNION ALL SELECT 'stg__products', count(*), count(DISTINCT product_id), NULL FROM products
UNION ALL SELECT 'common_terms', count(*), count(DISTINCT product_id), NULL FROM (SELECT DISTINCT product_id, word FROM terms)
UNION ALL SELECT 'common_terms_high_low', count(*), count(DISTINCT product_id), NULL FROM (
    SELECT DISTINCT product_id, word, rating > 3 FROM terms WHERE rating <> 3)
UNION ALL SELECT 'products_count', (SELECT count(*) FROM products), (SELECT count(DISTINCT product_id) FROM products),
    count(*) FILTER (known) FROM named
UNION ALL SELECT 'ratings_over_time_avg', count(*), count(DISTINCT product_id), count(*) FROM reviews
UNION ALL SELECT 'review_length', count(*), count(DISTINCT product_id), count(*) FROM reviews
UNION ALL SELECT 'reviews_by_location', count(*), count(DISTINCT product_id), coalesce(sum(n), 0)::BIGINT FROM (
    SELECT product_id, location, count(*) AS n FROM reviews GROUP BY ALL)
"""
