"""Choose documents that read like known good ones, by importance resampling.

Two generative models, of good texts and of the whole corpus, give each word and
word pair a probability, hashed into a fixed number of buckets. A document's
weight is the ratio of its likelihoods under the two. Adding Gumbel noise to the
log-weights and taking the top k draws k documents without replacement, each
with a probability in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.text_arrays import WORDS, hash_ngrams, hash_words, small_batches, split_words
from reviewlake.session import shared_dir

BUCKETS = 10_000

#: Words and runs of punctuation are tokens of their own.
TOKENS = WORDS.copy()
TOKENS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 2


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every token and token pair, and the text that each belongs to."""
    words = split_words(texts, TOKENS)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    hashes = hash_words(words)
    pairs = hash_ngrams(hashes, 2)
    same = owner[1:] == owner[:-1]
    buckets = np.concatenate([hashes, pairs[same[:len(pairs)]]]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([owner, owner[1:][same]])


def fit_weights(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log-ratio of each bucket's probability in good texts and in all of ``docs``.

    ``good`` holds the doc_id of texts known to be good; it is broadcast, so keep it bounded.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in small_batches(batches):
            buckets, owner = _features(batch["text"])
            known = batch["good"].to_numpy(zero_copy_only=False)[owner]
            totals += [np.bincount(buckets, minlength=BUCKETS), np.bincount(buckets[known], minlength=BUCKETS)]
        yield pa.record_batch({"bucket": pa.array(np.arange(BUCKETS)), "n": totals[0], "n_good": totals[1]})

    flagged = docs.select("doc_id", "text").join(
        F.broadcast(good.select("doc_id").distinct().withColumn("good", F.lit(True))), "doc_id", "left")
    counts = (flagged.select("text", F.coalesce("good", F.lit(False)).alias("good"))
              .mapInArrow(count, "bucket long, n long, n_good long")
              .groupBy("bucket").agg(F.sum("n"), F.sum("n_good")).orderBy("bucket").toPandas())
    if counts.empty:
        return np.zeros(BUCKETS)
    smooth = counts.iloc[:, 1:].to_numpy(np.float64) + 1
    raw, target = (smooth / smooth.sum(axis=0)).T
    return np.log(target) - np.log(raw)


def weigh_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, log_weight): the log-ratio of each text's likelihoods. Null and empty texts have 0."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            buckets, owner = _features(batch["text"])
            total = np.bincount(owner, weights[buckets], len(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "log_weight": pa.array(total)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_weight double")


def _gumbel(key: str, seed: int) -> Column:
    """Noise that depends on the key alone, so that a task that runs again draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def top_k(rows: DataFrame, score: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest scores, and those that tie with the last of them.

    Scores count to six decimals. The k-th is found 16 bits at a time, from counts of
    at most 65,536 values, so no task ever sorts or gathers the rows.
    """
    if k <= 0:
        return rows.limit(0)
    value = F.round(F.col(score) * 1_000_000).cast("long")
    left, prefix = rows.select(value.alias("value")), None
    for shift in (48, 32, 16, 0):
        if prefix is not None:
            left = left.where(F.shiftright("value", shift + 16) == prefix)
        counts = left.groupBy(F.shiftright("value", shift).alias("prefix")).count().orderBy(F.desc("prefix"))
        for prefix, n in counts.collect():
            if k <= n:
                break
            k -= n
        else:
            return rows
    return rows.where(value >= prefix)


def resample(docs: DataFrame, good: DataFrame, k: int | None = None, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """(doc_id, log_weight): ``k`` documents drawn by importance.

    The result names documents by the column ``key``. Rows that share one are drawn one by one, so
    a key of their own tells which of them were.

    By default ``k`` is the number of documents that are at least as likely among
    good texts as in the whole corpus. Weights of whole documents differ by far
    more than the noise, so such a draw takes those documents, give or take a few
    near the border.
    """
    shared_dir(docs.sparkSession)
    weighed = weigh_documents(docs.select(F.col(key).alias("doc_id"), "text"), fit_weights(docs, good)).withColumn(
        "score", F.col("log_weight") + _gumbel("doc_id", seed)).checkpoint()
    if k is None:
        k = weighed.where("log_weight >= 0").count()
    return top_k(weighed, "score", k).drop("score")


def good_documents(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Up to ``most`` documents labelled as good, drawn evenly by a hash of their id."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(most)


def resample_documents(spark, tables_dir: str) -> DataFrame:
    """The documents that resemble those labelled as good, with their weights."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                    good_documents(spark.read.parquet(f"{tables_dir}/labels.parquet")))
