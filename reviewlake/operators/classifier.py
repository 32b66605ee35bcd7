"""A rating classifier over review bodies, with Spark ML.

Bodies are tokenised into lower-cased word runs plus word pairs (so "not
good" differs from "good"), hashed into a sparse space of term counts and fed
to a multinomial naive Bayes model. Training is one aggregation of term
counts per class (a single pass, where an iterative model would pass over the
data once per iteration); scoring is a per-row transform. Only the per-class
term weights reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


HIGH_RATINGS = (4, 5)
LOW_RATINGS = (1, 2)


def training_rows(reviews: DataFrame) -> DataFrame:
    """Reviews with a body and a rating of 1, 2, 4 or 5, labelled 1.0 when rated 4 or 5.

    Rows are placed by a hash of their content and sorted within each
    partition. Spark ML averages term counts in the order of the rows, so
    without this the last digits of the model would depend on that order.
    """
    rows = (reviews.where(F.col("body").isNotNull()
                          & F.col("rating").isin(*LOW_RATINGS, *HIGH_RATINGS))
            .select("body", (F.col("rating") >= 4).cast("double").alias("label")))
    cores = reviews.sparkSession.sparkContext.defaultParallelism
    return (rows.repartition(cores, F.xxhash64("body", "label"))
            .sortWithinPartitions("body", "label"))


def rating_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="body", outputCol="_words", pattern=r"[\p{L}\p{Nd}_']+",
                       gaps=False, toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _tokens FROM __THIS__"),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features),
        NaiveBayes(featuresCol="_features", labelCol="label", smoothing=smoothing,
                   modelType="multinomial"),
    ])


def train_rating_model(reviews: DataFrame, **params) -> PipelineModel:
    return rating_pipeline(**params).fit(training_rows(reviews))


def score_high_rating(model: PipelineModel, rows: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus ``p_high``, the model's chance of a 4-5 star rating."""
    columns = list(dict.fromkeys([*keep, "body"]))
    scored = model.transform(rows.where(F.col("body").isNotNull()).select(*columns))
    return scored.select(*keep, vector_to_array("probability")[1].alias("p_high"))
