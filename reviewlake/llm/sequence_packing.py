"""Pack pieces of token streams into as few fixed-length sequences as possible.

Lengths are whole numbers up to the capacity, so the number of pieces of each
length is all that a plan needs, however many pieces there are. Large lengths are
rounded up within groups of equal cardinality, which leaves few sizes. Column
generation finds how often to use which combination of them. Real pieces take
the places of rounded ones, and small pieces fill the gaps, each where it fits best.
The plan says where every piece goes by its length and its number among those of that length.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.numbering import number_within
from reviewlake.llm.text_arrays import small_batches
from reviewlake.llm.tokenizing import encoder
from reviewlake.session import shared_dir

#: Sizes that large lengths are rounded to. Lengths up to an eighth of the capacity are small.
GROUPS, SMALL_SHARE = 24, 8


def best_patterns(sizes: np.ndarray, needed: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Combinations of sizes, and how often each is used, that cover the needed numbers in fewest sequences.

    Solves the linear programme by columns: a knapsack over the current prices of
    the sizes finds the next combination, until none is worth more than a sequence.
    """
    columns = np.diag(capacity // sizes).astype(float)
    used = needed / columns.diagonal()
    while True:
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            values = worth[room - sizes[fits]] + prices[fits]
            best = values.argmax()
            if values[best] > worth[room - 1]:
                worth[room], last[room] = values[best], fits[best]
            else:
                worth[room] = worth[room - 1]
        if worth[capacity] <= 1 + 1e-7:
            return list(zip(columns.T.round().astype(int), used))
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
                continue
            column[last[room]] += 1
            room -= sizes[last[room]]
        change = np.linalg.solve(columns, column)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = ratios.argmin()
        used = np.maximum(used - ratios[leaves] * change, 0)
        used[leaves] = ratios[leaves]
        columns[:, leaves] = column


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first, end, sequence, start): where the pieces of each length go.

    The pieces numbered ``first`` to ``end - 1`` of that length go to the sequences
    from ``sequence`` on, one each, ``start`` tokens into them. The number of
    runs depends on the capacity, not on the number of pieces.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    placed: dict[int, int] = defaultdict(int)
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c and n > 0}
    opened = 0
    #: Sequences with equal room: (first of them, how many), by room.
    rooms: dict[int, deque] = defaultdict(deque)

    def place(length: int, sequence: int, number: int, room: int) -> None:
        runs.append((length, placed[length], placed[length] + number, sequence, capacity - room))
        placed[length] += number
        left[length] -= number

    large = [n for n in left if n > capacity // SMALL_SHARE]
    if large:
        total = np.cumsum([left[n] for n in large])
        group = (total - 1) * GROUPS // total[-1]
        members = [[n for n, g in zip(large, group) if g == k] for k in np.unique(group)]
        sizes = np.array([m[0] for m in members])
        needed = np.array([sum(left[n] for n in m) for m in members])
        for pattern, times in best_patterns(sizes, needed, capacity):
            times = int(min([times + 1e-6, *(sum(left[n] for n in m) // k for m, k in zip(members, pattern) if k)]))
            if not times:
                continue
            lots, opened = [(opened, times, capacity)], opened + times
            places = [m for m, k in zip(members, pattern) for _ in range(k)]
            # Rounding leaves room, so the last place takes the largest piece of any group that fits.
            for own in [*places[:-1], large]:
                split = []
                for sequence, number, room in lots:
                    while number:
                        length = next(n for n in own if left[n] and n <= room)
                        now = min(number, left[length])
                        place(length, sequence, now, room)
                        split.append((sequence, now, room - length))
                        sequence, number = sequence + now, number - now
                lots = split
            for sequence, number, room in lots:
                rooms[room].append((sequence, number))

    for length in left:
        room = length
        while left[length]:
            while room <= capacity and not rooms[room]:
                room += 1
            if room > capacity:
                number = -(-left[length] // (capacity // length))
                rooms[capacity].append((opened, number))
                opened, room = opened + number, capacity
            sequence, number = rooms[room].popleft()
            now = min(number, left[length])
            if number > now:
                rooms[room].appendleft((sequence + now, number - now))
            place(length, sequence, now, room)
            rooms[room - length].append((sequence, now))
            room = min(room, max(length, room - length))
    return runs


def pack(pieces: DataFrame, key: str, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of each piece, by its ``length`` from 1 to ``capacity``.

    ``key`` should tell pieces apart. The pieces of a sequence follow one another without gaps.
    """
    counts = dict(pieces.groupBy("length").count().collect())
    runs = plan_packing(counts, capacity)
    plan = pieces.sparkSession.createDataFrame(
        runs or [(0, 0, 0, 0, 0)], "_length long, _first long, _end long, _sequence long, offset long")
    numbered = number_within(pieces, "length", key, "sequence_id")
    # The plan's size is bounded by the capacity (see plan_packing).
    return (numbered.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                          & (F.col("sequence_id") >= F.col("_first")) & (F.col("sequence_id") < F.col("_end")))
            .withColumn("sequence_id", F.col("_sequence") + F.col("sequence_id") - F.col("_first"))
            .drop("_length", "_first", "_end", "_sequence"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): token streams cut where they pass ``capacity``.

    A document's stream is the ids of its text, then ``end_id``; a null text is empty.
    Only the last piece of a document may be shorter than ``capacity``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, bounds = encoder(tokenizer).encode([t or "" for t in batch["text"].to_pylist()])
            ids = np.insert(ids.astype("<u4"), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            pieces = -(-np.diff(bounds) // capacity)
            owner = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = bounds[owner] + piece * capacity
            end = np.minimum(first + capacity, bounds[owner + 1])
            view = memoryview(ids).cast("B")
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(owner)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * capacity), "length": pa.array(end - first),
                "ids_crc32": pa.array([crc32(view[4 * a:4 * b]) for a, b in zip(first, end)], pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` tokens."""
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("key", F.struct("doc_id", "piece")).checkpoint()
    return pack(pieces, "key", capacity).drop("key")


def pack_corpus(spark, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens. The tokenizer's folder is in TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
