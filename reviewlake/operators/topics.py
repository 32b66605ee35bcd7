"""A topic model (latent Dirichlet allocation) learned by online variational Bayes, with every text in every pass.

Spark spreads the texts and sums what they teach. A task works on blocks of texts of similar length at once,
and reaches each text's mixture of topics in few steps, where plain updates creep towards it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

#: Most words of the texts in a block, which bounds its arrays.
BLOCK = 1 << 14
#: A text's mixture is found when an update moves less than this part of a word between topics, on average.
TOLERANCE = 1e-3
#: Steps that may go beyond plain updates. Those always arrive, so they follow if these haven't.
LONG_STEPS = 100


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the logarithm of the gamma function, for positive numbers."""
    y = x + 6
    r = 1 / (y * y)
    return np.log(y) - 0.5 / y - r * (1 / 12 - r * (1 / 120 - r / 252)) - sum(1 / (x + i) for i in range(6))


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ``digamma``."""
    y = x + 6
    r = 1 / (y * y)
    return (1 + 0.5 / y + r * (1 / 6 - r * (1 / 30 - r / 42))) / y + sum(1 / (x + i) ** 2 for i in range(6))


def word_chances(weights: np.ndarray) -> np.ndarray:
    """How likely each topic (column) brings up each word (row)."""
    return np.exp(digamma(weights) - digamma(weights.sum(axis=0)))


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts of a batch by length: their places, and text by text their words and how often each occurs (0: none)."""
    sizes = pc.list_value_length(batch["words"]).to_numpy().astype(np.int64)
    words, counts = (batch[c].flatten().to_numpy() for c in ("words", "counts"))
    starts, order = np.cumsum(sizes) - sizes, np.argsort(-sizes, kind="stable")
    while len(order):
        longest = sizes[order[0]]
        texts, order = np.split(order, [max(1, BLOCK // longest)])
        there = np.arange(longest) < sizes[texts, None]
        at = np.where(there, starts[texts, None] + np.arange(longest), 0)
        yield texts, words[at], counts[at] * there


def mixtures(chances: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How many words of each text belong to each topic, plus ``prior``.

    ``chances`` (text x word x topic) are those of the text's words.
    """
    def update(found: np.ndarray) -> np.ndarray:
        share = np.exp(digamma(found))
        return share * np.matmul(held(chances, counts, share)[:, None], chances)[:, 0] + prior

    result = np.empty((len(counts), len(prior)))
    left, step = np.arange(len(counts)), 0
    found = prior + counts.sum(axis=1, keepdims=True) / len(prior)
    while len(left):
        once = update(found)
        moved = once - found
        near = np.abs(moved).mean(axis=1) < TOLERANCE
        result[left[near]] = once[near]
        twice = update(once)
        turned = twice - once - moved
        # Two updates tell how fast the moves shrink, and so where they lead (SQUAREM).
        far = np.sqrt((moved ** 2).sum(axis=1) / np.maximum((turned ** 2).sum(axis=1), 1e-20))[:, None]
        far = np.maximum(far, 1) if step < LONG_STEPS else 1
        found = update(np.maximum(found + 2 * far * moved + far ** 2 * turned, prior))
        if near.any():
            left, found, chances, counts = (x[~near] for x in (left, found, chances, counts))
        step += 1
    return result


def held(chances: np.ndarray, counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Each word's count over its chance in its text."""
    return counts / (np.matmul(chances, share[:, :, None])[:, :, 0] + 1e-100)


def learn_topics(texts: DataFrame, n_words: int, n_topics: int, iterations: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each word in each topic (word x topic), and that of each topic before a text is known.

    ``texts`` has the arrays ``words``, the numbers of a text's different words, and ``counts``. Spark's driver gets one
    sum of the size of the result in each iteration.
    """
    # The first weights are random, and those of Spark ML's own model for this seed.
    any_text = texts.sparkSession.createDataFrame([(Vectors.sparse(n_words, {0: 1.0}),)], ["features"])
    start = LDA(k=n_topics, maxIter=0, seed=seed, optimizer="online").fit(any_text)
    weights = start.topicsMatrix().toArray()
    prior = np.full(n_topics, 1 / n_topics)
    for iteration in range(1, iterations + 1):
        chances = word_chances(weights)

        def count(batches: Iterator[pa.RecordBatch], chances=chances, prior=prior) -> Iterator[pa.RecordBatch]:
            total, logs, n = np.zeros_like(chances), np.zeros(n_topics), 0
            for batch in batches:
                for _, words, counts in blocks(batch):
                    own = chances[words]
                    found = mixtures(own, counts, prior)
                    share = np.exp(digamma(found))
                    parts = held(own, counts, share)
                    for topic in range(n_topics):
                        total[:, topic] += np.bincount(words.ravel(), (parts * share[:, topic, None]).ravel(), n_words)
                    logs += (digamma(found) - digamma(found.sum(axis=1, keepdims=True))).sum(axis=0)
                    n += len(found)
            yield pa.record_batch({"sums": pa.array([np.concatenate([total.ravel(), logs, [n]]).tobytes()], pa.binary())})

        sums = (texts.select("words", "counts").mapInArrow(count, "sums binary")
                .rdd.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add))
        total, logs, n = np.split(sums, [weights.size, weights.size + n_topics])
        # Later iterations change less, so that the topics settle.
        pace = (1 + iteration) ** -0.51
        weights = (1 - pace) * weights + pace * (total.reshape(weights.shape) * chances + 1 / n_topics)
        # A Newton step towards the most likely prior.
        slope = digamma(prior.sum()) - digamma(prior) + logs / n
        bend = -trigamma(prior)
        shift = (slope / bend).sum() / (1 / trigamma(prior.sum()) + (1 / bend).sum())
        moved = prior - pace * (slope - shift) / bend
        prior = moved if (moved > 0).all() else prior
    return weights, prior
