"""How two tokenizers cut the same texts: where their tokens end together, and which of them overlap.

The ends of a text's tokens form an ascending list for each tokenizer. The shorter list is
sought in the longer one by galloping: steps that double, then a binary search within the last
step. Places where both end cut the tokens into groups, and the difference between two
successive places in the longer list tells which of its tokens a token of the shorter overlaps.
All texts of a batch are aligned at once, as their lists follow one another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.sentence_pieces import SPACE, PieceEncoder
from reviewlake.llm.tables import LISTS
from reviewlake.llm.text_arrays import small_batches
from reviewlake.llm.tokenizing import REMEMBERED_CHARS, TextEncoder, WordMemory, take_runs, words_after_space
from reviewlake.session import arrow_batches, written

#: Most id pairs whose counts are sent to every task. The counts of all others are joined.
SENT_PAIRS = 1 << 20
#: A pair of ids is one number: the first id times this, plus the second.
FIRST = 1 << 32


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short``, the place of the first value of ``long`` that isn't less.

    Both ascend, and ``long`` reaches as far as ``short``. Every 16th value is located
    first, and the search for those that follow it starts from there. All values take their steps together.
    """
    low = np.zeros(len(short), np.int64)
    if len(short) > 16:
        low = np.repeat(gallop(short[::16], long), 16)[:len(short)]
    step, last = 1, len(long) - 1
    while (less := long[np.minimum(low + step - 1, last)] < short).any():
        low += less * step
        step *= 2
    while step := step // 2:
        low += (long[np.minimum(low + step - 1, last)] < short) * step
    return low


class Alignment(NamedTuple):
    ends_a: np.ndarray  #: of the tokens where both lists end together, the place in the first list
    ends_b: np.ndarray  #: and in the second
    link_a: np.ndarray  #: of every overlapping pair, the place in the first list
    link_b: np.ndarray  #: and in the second


def align(a: np.ndarray, b: np.ndarray) -> Alignment:
    """Compare two ascending lists of token ends that reach equally far."""
    if len(a) > len(b):
        found = align(b, a)
        return Alignment(found.ends_b, found.ends_a, found.link_b, found.link_a)
    place = gallop(a, b)
    both = b[place] == a if len(a) else np.empty(0, bool)
    # A token overlaps those from the first that ends after its start to the first that ends at its end or later.
    first = np.append(0, (place + both)[:-1])[:len(a)]
    sizes = place - first + 1
    return Alignment(np.flatnonzero(both), place[both], np.repeat(np.arange(len(a)), sizes),
                     take_runs(np.arange(len(b)), first, sizes))


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of byte-level vocabularies: printable bytes stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Tokens:
    """The bytes of each token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([*map(len, tokens)], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each list of ids."""
        data = take_runs(self.data, self.starts[ids], self.sizes[ids]).tobytes()
        ends = np.append(0, np.cumsum(self.sizes[ids]))[bounds].tolist()
        return [data[x:y] for x, y in zip(ends, ends[1:])]


class TokenizerPair:
    """A byte-level tokenizer file, whose texts follow a space, and a SentencePiece model, which adds that space."""

    def __init__(self, tokenizer: str, model: str):
        self.text, self.pieces = TextEncoder(tokenizer, special=False), PieceEncoder(model)
        # One memory holds the ids of both. Their number leaves room for half the words only.
        self.memory = WordMemory(self.learn, REMEMBERED_CHARS // 2) if self.pieces.by_word else None
        letters, vocabulary = _byte_letters(), self.text.tokenizer.get_vocab()
        library = self.pieces.library
        self.a = _Tokens([bytes(letters.get(c, 0) for c in name) for name in sorted(vocabulary, key=vocabulary.get)])
        self.b = _Tokens([bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
                          else library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(library))])
        #: Each id followed by each mark.
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a.sizes), len(self.b.sizes)))]

    def learn(self, words: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """The ids of words by both."""
        return {"a": self.text.learn(words)["ids"], "b": self.pieces.word_ids(words)}

    def find(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """For both, the ids of a space and each text, and the offset of each text, one more at the end."""
        if not self.memory:
            ids, _, bounds = self.pieces.encode(texts)
            return self.text.encode([f" {t}" for t in texts]), (ids, bounds)
        words = [[f"  {t}"] if any(n in t for n in self.text.names) else words_after_space(t) if t else [] for t in texts]
        numbers, ends = self.memory.find(chain.from_iterable(words)), np.cumsum([0, *map(len, words)])
        found = (self.memory.take(column, numbers) for column in "ab")
        return tuple((ids, np.append(0, np.cumsum(sizes))[ends]) for ids, sizes in found)

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of both; none for an empty text, or one that a tokenizer changes."""
        after_space = [f" {t}" for t in texts]
        (ids_a, bounds_a), (ids_b, bounds_b) = self.find(texts)
        kept = np.array([len(t) > 1 and t.encode() == x == y for t, x, y in zip(
            after_space, self.a.spell(ids_a, bounds_a), self.b.spell(ids_b, bounds_b))], bool)
        return tuple(_lists(ids[np.repeat(kept, np.diff(bounds))].astype(np.int32), np.diff(bounds) * kept)
                     for ids, bounds in ((ids_a, bounds_a), (ids_b, bounds_b)))

    def align(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Alignment]:
        """The ids in columns ``a`` and ``b``, and the alignment of all their texts."""
        a, b = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("a", "b"))
        return a, b, align(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]))

    def groups(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> list[str]:
        """All ids with a mark after each, by group: those of the first list, then those of the second."""
        before_a, before_b = np.append(0, found.ends_a + 1), np.append(0, found.ends_b + 1)
        order, width = np.empty(len(a) + len(b), np.int64), len(self.names) // 3
        order[np.arange(len(a)) + np.repeat(before_b[:-1], np.diff(before_a))] = a
        order[np.arange(len(b)) + np.repeat(before_a[1:], np.diff(before_b))] = b
        order[found.ends_a + before_b[:-1]] += width
        order[found.ends_b + before_a[1:]] += 2 * width
        return [*map(self.names.__getitem__, order.tolist())]


@lru_cache(maxsize=1)
def tokenizer_pair(tokenizer: str, model: str) -> TokenizerPair:
    """The worker's pair of tokenizers, with the words they have seen so far."""
    return TokenizerPair(tokenizer, model)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values of each run, by where the runs end."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends], prepend=0)


def _parts(batches: Iterator[pa.RecordBatch], tokens: int = 200_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about so many tokens."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch["a"]).to_numpy(), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // tokens)) + 1), len(ends)]
        yield from (batch.slice(x, y - x) for x, y in zip(cuts, cuts[1:]) if y > x)


def encode_twice(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """(doc_id, a, b): the ids of every text by both tokenizers."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            a, b = tokenizer_pair(tokenizer, model).encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.record_batch({"doc_id": batch["doc_id"], "a": a, "b": b})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, a array<int>, b array<int>")


def count_links(encoded: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """(pair, n, best): how many links of all texts hold each pair of ids, and whether no pair of its second id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def total() -> pa.RecordBatch:
            pairs, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(pairs, kind="stable")
            first = np.flatnonzero(np.diff(pairs[order], prepend=-1))
            return pa.record_batch({"pair": pa.array(pairs[order][first]), "n": pa.array(np.add.reduceat(n[order], first))})

        for batch in _parts(batches):
            a, b, found = tokenizer_pair(tokenizer, model).align(batch)
            held.append(np.unique(a[found.link_a] * FIRST + b[found.link_b], return_counts=True))
            size += len(held[-1][0])
            if size > 4_000_000:
                yield total()
                held, size = [], 0
        if size:
            yield total()

    sums = encoded.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # A second id has at most as many pairs as the first vocabulary has ids.
    return sums.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.col("pair") % FIRST)))


def _most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that occur at least so often that there are at most ``most`` of them, to whole powers of two."""
    size = F.length(F.bin("n"))
    digits, left = 64, most
    for row in counts.groupBy(size.alias("digits")).count().orderBy(F.desc("digits")).collect():
        left -= row["count"]
        if left < 0:
            break
        digits = row["digits"]
    found = counts.where(size >= digits).toArrow().sort_by("pair")
    # A pair that no ids form ends the list.
    return tuple(np.append(found[c].to_numpy(), end) for c, end in (("pair", -1), ("n", 0), ("best", False)))


def align_documents(docs: DataFrame, tokenizer: str, model: str, groups: str = "groups") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every row.

    Compares the tokens of a space and the text by ``tokenizer`` (a) with those of the text by ``model`` (b), which
    adds the space itself. ``groups`` names the ids between places where both end, as ``a1,a2|b1;a3|b2``; it is
    several times as long as the text, so an SQL expression can shorten it before it is stored. A link is a pair of
    overlapping tokens, and its count is the number of links in all texts with the same two ids. ``n_best`` counts
    the links that no other with their second id outnumbers. Null and empty texts, and those that a tokenizer
    changes, have no tokens.
    """
    encoded = written(encode_twice(docs, tokenizer, model), "encoded-twice")
    with arrow_batches(docs.sparkSession, LISTS):
        counts = written(count_links(encoded, tokenizer, model), "link-counts")
    sent = docs.sparkSession.sparkContext.broadcast(_most_frequent(counts, SENT_PAIRS))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, (pairs, n, best) = tokenizer_pair(tokenizer, model), sent.value
        for batch in _parts(batches):
            a, b, found = pair.align(batch)
            ends_a, ends_b = (np.cumsum(pc.list_value_length(batch[c]).to_numpy(), dtype=np.int64) for c in ("a", "b"))
            links = a[found.link_a] * FIRST + b[found.link_b]
            # Links come in the order of their texts.
            ends = np.searchsorted(found.link_a, ends_a)
            at = np.searchsorted(pairs[:-1], links)
            known = pairs[at] == links
            marked, text_ends = pair.groups(a, b, found), (ends_a + ends_b).tolist()
            numbers = (np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0), np.diff(np.searchsorted(found.ends_a, ends_a), prepend=0),
                       np.diff(ends, prepend=0), _sums(known & best[at], ends), _sums(n[at] * known, ends))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], **{name: pa.array(x) for name, x in zip(names, numbers)},
                "groups": pa.array(["".join(marked[x:y])[:-1] for x, y in zip([0, *text_ends], text_ends)], pa.string()),
                "unknown": _lists(links[~known], _sums(~known, ends))})

    kinds = [f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *(f"{name} long" for name in names)]
    rows = encoded.mapInArrow(compare, f"{', '.join(kinds)}, groups string, unknown array<long>")
    with arrow_batches(docs.sparkSession, LISTS):
        rows = written(rows.withColumn("groups", F.expr(groups)).withColumn("_row", F.monotonically_increasing_id()), "aligned")
    others = (rows.select("_row", F.explode("unknown").alias("pair")).groupBy("_row", "pair").count().join(counts, "pair")
              .groupBy("_row").agg(F.sum(F.col("count") * F.col("n")).alias("more"),
                                   F.sum(F.when(F.col("best"), F.col("count")).otherwise(0)).alias("more_best")))
    return (rows.join(others, "_row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0)))
            .select("doc_id", *names, "groups"))


def align_corpus(spark, tables_dir: str) -> DataFrame:
    """Compare two tokenizers over all documents, with a digest of each document's groups.

    The tokenizers' folder is in TOKENIZER_DIR.
    """
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"), "if(groups = '', '', sha2(groups, 256))").withColumnRenamed("groups", "groups_sha256")
