"""Find copies of benchmark items in training documents, edited ones too.

Three successive words that hardly ever meet by chance are a seed. A document
passage that shares a seed with an item is aligned with it word by word
(Smith-Waterman), so replaced, missing and added words lower the score instead
of hiding the copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.text_arrays import (
    Words, count_words, hash_ngrams, hash_words, reduce_vectors, small_batches, split_words)
from reviewlake.session import shared_dir

SEED_WORDS = 3
#: Most occurrences of a seed that chance may bring about, per word of text.
RARE = 1e-7
#: Least share of an item that must align: its matching words less the edited ones.
LEAST_SCORE = 0.5
COUNTERS, SEED_BITS = 1 << 20, 24

#: Letters, digits and every byte of a character beyond ASCII form words.
PLAIN = np.zeros(256, np.uint8)
PLAIN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def plain_words(texts: pa.Array) -> Words:
    """Lower-cased words without punctuation."""
    return split_words(pc.utf8_lower(texts), PLAIN)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _find_seeds(benchmark: DataFrame, counts: np.ndarray) -> DataFrame:
    """(item_id, words, seeds) of every different text: hashes of all its words and of its seeds.

    An item of only common words keeps its rarest seed. One of fewer than three words has none.
    """
    logs = np.log((counts + 1) / (counts.sum() + 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = plain_words(batch["text"])
            hashes = hash_words(words)
            chance = np.convolve(logs[(hashes % np.uint64(COUNTERS)).astype(np.int64)], np.ones(SEED_WORDS), "valid") \
                if len(hashes) >= SEED_WORDS else np.empty(0)
            ngrams = hash_ngrams(hashes, SEED_WORDS)
            seeds = []
            for a, b in zip(words.bounds, words.bounds[1:]):
                own = slice(a, max(a, b - SEED_WORDS + 1))
                rare = chance[own] <= max(np.log(RARE), chance[own].min(initial=0))
                seeds.append(np.unique(ngrams[own][rare]))
            yield pa.record_batch({
                "item_id": batch["item_id"], "words": _lists(hashes, np.diff(words.bounds)),
                "seeds": _lists(np.concatenate(seeds), np.array([len(s) for s in seeds]))})

    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(
        find, f"item_id {kind}, words array<long>, seeds array<long>")


def _find_passages(docs: DataFrame, seeds: np.ndarray, reach: int) -> DataFrame:
    """(doc_id, first, words, seeds) of the passages that may hold one of ``seeds`` (a bit map).

    Passages have ``4 * reach`` words and overlap by half, so a copy of up to
    ``2 * reach`` words lies in one.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = plain_words(batch["text"])
            hashes = hash_words(words)
            ngrams = hash_ngrams(hashes, SEED_WORDS)
            at = np.flatnonzero(seeds[(ngrams & np.uint64((1 << SEED_BITS) - 1)).astype(np.int64)])
            text = np.searchsorted(words.bounds, at, "right") - 1
            inside = at + SEED_WORDS <= words.bounds[text + 1]
            at, text = at[inside], text[inside]
            if not len(at):
                continue
            # Each seed lies in the passage that starts at its step, and in the one before.
            step = (at - words.bounds[text]) // (2 * reach)
            text, step, found = np.concatenate([text, text]), np.concatenate([step, step - 1]), np.concatenate([at, at])
            text, step, found = (x[step >= 0] for x in (text, step, found))
            order = np.lexsort((step, text))
            text, step, found = text[order], step[order], found[order]
            new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(step, prepend=-1))
            first = words.bounds[text[new]] + step[new] * 2 * reach
            end = np.minimum(first + 4 * reach, words.bounds[text[new] + 1])
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(text[new])),
                "first": pa.array(step[new] * 2 * reach, pa.int64()),
                "words": _lists(np.concatenate([hashes[a:b] for a, b in zip(first, end)]), end - first),
                "seeds": _lists(ngrams[found], np.diff(np.append(new, len(found))))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, first long, words array<long>, seeds array<long>")


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Local alignment scores of pairs of word lists, and where in the passage each alignment ends.

    A matching word counts 1; a replaced, missing or added one counts -1.
    """
    rows, columns = max(map(len, items)), max(map(len, passages))
    # Padding is 0 in one and 1 in the other, so it never matches.
    a, b = np.zeros((len(items), rows), np.int64), np.ones((len(items), columns), np.int64)
    for i, (x, y) in enumerate(zip(items, passages)):
        a[i, :len(x)], b[i, :len(y)] = x, y
    steps = np.arange(columns, dtype=np.int32)
    scores, best, ends = np.zeros((len(items), columns + 1), np.int32), np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for row in range(rows):
        now = np.maximum(scores[:, :-1] + np.where(a[:, row:row + 1] == b, 1, -1), scores[:, 1:] - 1)
        # Added words: the best score to the left, less one for each word since.
        now = np.maximum(np.maximum.accumulate(np.maximum(now, 0) + steps, axis=1) - steps, 0)
        scores[:, 1:] = now
        top = now.argmax(axis=1)
        value = now[np.arange(len(items)), top]
        ends = np.where(value > best, top + 1, ends)
        best = np.maximum(best, value)
    return best, ends


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, end_word): documents that hold a copy of a benchmark item.

    ``score`` is the share of the item's words that align, less edits; ``end_word``
    is where the best copy ends. Items of equal text count as the one with the least
    item_id. Null texts hold nothing. Rows that share a doc_id, or have none, are one document.
    """
    shared_dir(docs.sparkSession)
    items = _find_seeds(benchmark, count_words(docs, plain_words, COUNTERS)).checkpoint()
    reach = items.agg(F.max(F.size("words"))).first()[0] or 1

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(1 << SEED_BITS, bool)
        for batch in batches:
            marked[batch["seeds"].flatten().to_numpy() & (1 << SEED_BITS) - 1] = True
        yield pa.record_batch({"vector": pa.array([np.packbits(marked).tobytes()], pa.binary())})

    marked = reduce_vectors(items.select("seeds").mapInArrow(mark, "vector binary"),
                            (1 << SEED_BITS) // 8, np.uint8, np.bitwise_or)
    passages = _find_passages(docs, np.unpackbits(marked).astype(bool), reach).withColumn(
        "passage", F.monotonically_increasing_id()).checkpoint()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                some = batch.slice(first, 256)
                lists = [[x.values.to_numpy() for x in some[c]] for c in ("item", "words")]
                best, ends = align(*lists)
                yield pa.record_batch({
                    "doc_id": some["doc_id"], "item_id": some["item_id"],
                    "score": pa.array(best / np.array([len(x) for x in lists[0]])),
                    "end_word": pa.array(some["first"].to_numpy() + ends)})

    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    pairs = (passages.select("passage", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .select("passage", "item_id").distinct())
    both = (pairs.join(passages.drop("seeds"), "passage")
            .join(items.select("item_id", F.col("words").alias("item")), "item_id")
            .select("doc_id", "item_id", "first", "words", "item"))
    kinds = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}"
    scored = both.mapInArrow(score, f"{kinds}, score double, end_word long")
    return (scored.where(F.col("score") >= LEAST_SCORE).groupBy("doc_id", "item_id")
            .agg(F.max("score").alias("score"), F.max_by("end_word", "score").alias("end_word")))


def find_benchmark_copies(spark, tables_dir: str) -> DataFrame:
    """Copies of the benchmark's items in all documents."""
    return find_contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
