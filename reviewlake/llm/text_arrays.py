"""Words of Arrow text columns as numpy arrays, for vectorised work on whole batches.

A batch's texts lie in one run of UTF-8 bytes. Splitting and hashing all words
of a batch takes a few numpy passes over those bytes, however long its texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Class of each byte: 0 separates words (space, \t, \n, \v, \f, \r), 1 belongs to a word.
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    data: np.ndarray  #: UTF-8 bytes of all texts
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    bounds: np.ndarray  #: first word of each text, and the number of words at the end


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text",
                  max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, which bounds the arrays made of them."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and the offset of each text, one more at the end. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, classes: np.ndarray = WORDS) -> Words:
    """The runs of bytes of one class other than 0; a run never spans two texts."""
    data, offsets = text_bytes(texts)
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    word = np.flatnonzero(kind[edges[:-1]]) if len(data) else np.empty(0, np.int64)
    starts = edges[word]
    return Words(data, starts, edges[word + 1] if len(word) else starts, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MULTIPLIER
    return h ^ (h >> np.uint64(29))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight of them at a time."""
    data = np.append(words.data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,))
    at, left = words.starts, words.ends - words.starts
    hashes, open_words = left.astype(np.uint64), slice(None)
    while len(at):
        hashes[open_words] = mix(hashes[open_words] * _MULTIPLIER ^ (eights[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        open_words = np.flatnonzero(more) if isinstance(open_words, slice) else open_words[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every n successive words; the caller leaves out those that span two texts."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    h = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        h = mix(h + hashes[i:len(hashes) - n + 1 + i])
    return h


def reduce_vectors(rows: DataFrame, size: int, kind: type, combine: np.ufunc) -> np.ndarray:
    """Combine the arrays of ``size`` numbers in the binary column ``vector``, slice by slice, on the executors.

    Spark's driver gets one array, whatever the number of rows. Without rows, it is all 0.
    """
    width = -(-size // 64)

    def slices(row) -> list[tuple[int, np.ndarray]]:
        return [(i, np.frombuffer(row[0], kind)[i * width:(i + 1) * width]) for i in range(64)]

    result = np.zeros(size, kind)
    for i, part in rows.rdd.flatMap(slices).reduceByKey(combine, 64).collect():
        result[i * width:(i + 1) * width] = part
    return result


def count_words(docs: DataFrame, words_of: Callable[[pa.Array], Words], counters: int) -> np.ndarray:
    """How often words occur in all texts, by the counter that ``hash % counters`` gives a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, np.int64)
        for batch in small_batches(batches):
            hashes = hash_words(words_of(batch["text"]))
            total += np.bincount((hashes % np.uint64(counters)).astype(np.int64), minlength=counters)
        yield pa.record_batch({"vector": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    return reduce_vectors(docs.select("text").mapInArrow(count, "vector binary"), counters, np.float32, np.add)
