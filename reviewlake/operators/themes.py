"""Themes of reviews: groups of words that reviewers use together, found by a topic model (LDA)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.text import review_terms
from reviewlake.operators.topics import blocks, learn_topics, mixtures, word_chances
from reviewlake.session import written


def theme_vocabulary(terms: DataFrame, size: int, max_share: float) -> list[str]:
    """The ``size`` terms that most reviews use, without those in more than ``max_share`` of all reviews.

    Words that nearly everyone uses say nothing about a theme; words in one review only can't link any.
    """
    n_reviews = terms.count()
    used = (terms.select(F.explode(F.array_distinct("terms")).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") > 1) & (F.col("n") <= max_share * n_reviews))
            .orderBy(F.desc("n"), "term").limit(size))
    return [row.term for row in used.collect()]  # at most ``size`` words


def count_words(terms: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The rows with a word of the vocabulary: ``words``, the numbers of the different ones, and ``counts`` instead of terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            numbers = pc.index_in(batch["terms"].flatten(), known)
            texts = pc.list_parent_indices(batch["terms"]).to_numpy().astype(np.int64)
            there = numbers.is_valid().to_numpy(zero_copy_only=False)
            keys, counts = np.unique(
                texts[there] * len(known) + numbers.drop_null().to_numpy(), return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) * len(known)), pa.int32())
            rows = pa.record_batch({
                "product_id": batch["product_id"], "rating": batch["rating"],
                "words": pa.ListArray.from_arrays(ends, pa.array(keys % len(known), pa.int32())),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))})
            yield rows.filter(pc.greater(pc.list_value_length(rows["words"]), 0))

    kinds = [f"{c} {terms.schema[c].dataType.simpleString()}" for c in ("product_id", "rating")]
    return terms.select("product_id", "rating", "terms").mapInArrow(count, f"{', '.join(kinds)}, words array<int>, counts array<int>")


def strongest_topics(counted: DataFrame, weights: np.ndarray, prior: np.ndarray) -> DataFrame:
    """(product_id, rating, theme): the topic, from 1, that most words of each row speak for."""
    chances = word_chances(weights)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            theme = np.zeros(len(batch), np.int32)
            for texts, words, counts in blocks(batch):
                theme[texts] = mixtures(chances[words], counts, prior).argmax(axis=1) + 1
            yield pa.record_batch({"product_id": batch["product_id"], "rating": batch["rating"], "theme": pa.array(theme)})

    kinds = [f"{c} {counted.schema[c].dataType.simpleString()}" for c in ("product_id", "rating")]
    return counted.mapInArrow(choose, f"{', '.join(kinds)}, theme int")


def telling_words(weights: np.ndarray, vocabulary: list[str], n: int) -> list[list[str]]:
    """For each column of ``weights`` (term x theme), the ``n`` words that are frequent in that theme and rarer in others."""
    shares = weights / weights.sum(axis=0)
    scores = shares * np.log(shares / shares.mean(axis=1, keepdims=True))
    return [[vocabulary[i] for i in np.argsort(-column, kind="stable")[:n]] for column in scores.T]


def review_themes(reviews: DataFrame, n_themes: int = 8, vocabulary_size: int = 20_000, max_share: float = 0.5,
                  words_per_theme: int = 8, iterations: int = 8, seed: int = 1) -> DataFrame:
    """Each product's reviews per theme: (product_id, theme, words, n_reviews, share, avg_rating).

    A review belongs to the theme that most of its words speak for. Reviews without a word of the
    vocabulary have no theme and count nowhere. ``share`` is the theme's part of the product's reviews that
    have one; ``words`` are those that set the theme apart. Every iteration learns from all reviews. What reaches the driver is
    the vocabulary and its weight in each theme, whose size the parameters bound.
    """
    terms = reviews.select("product_id", "rating", review_terms("body").alias("terms")).where(F.size("terms") > 0)
    # All steps read the terms, so they are stored, and spread over as many tasks as a shuffle.
    terms = written(terms.repartition(int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "review-terms")
    vocabulary = theme_vocabulary(terms, vocabulary_size, max_share)
    schema = "theme INT, words ARRAY<STRING>"
    if not vocabulary:
        themed, names = terms.select("product_id", "rating", F.lit(0).alias("theme")).limit(0), []
    else:
        counted = written(count_words(terms, vocabulary), "review-words")
        weights, prior = learn_topics(counted, len(vocabulary), n_themes, iterations, seed)
        themed = strongest_topics(counted, weights, prior)
        names = list(enumerate(telling_words(weights, vocabulary, words_per_theme), 1))
    per_theme = themed.groupBy("product_id", "theme").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"))
    share = F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy("product_id"))
    return (per_theme.withColumn("share", share)
            .join(reviews.sparkSession.createDataFrame(names, schema), "theme")
            .select("product_id", "theme", "words", "n_reviews", "share", "avg_rating"))
